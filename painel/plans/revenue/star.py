"""The revenue star schema: wide monthly revenue -> calendar, state, tax, fact.

Sizes: the calendar is bounded by its date range, the tax dimension by the
nine declared taxes and the state dimension by the states in the data.  Only
the fact grows with the data; it is produced by a narrow unpivot plus
dimension lookups, so building it never shuffles the fact rows except for the
state-key join, which adaptive execution turns into a broadcast once it has
measured the (tiny) state dimension.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.codes import TAX_COLUMNS
from painel.functions.dates import date_key, english_month_name, month_key, month_start
from painel.functions.text import tax_label
from painel.operators.join import join_dimension
from painel.operators.quality import fail_if_null, require_columns
from painel.operators.reshape import unpivot_measures
from painel.operators.window import number_rows

FIRST_YEAR = 2016
LAST_YEAR = 2024
CALENDAR_START = "2016-01-01"
CALENDAR_END = "2025-12-31"
VALID_FROM = "2016-01-01"
VALID_TO = "9999-12-31"


def scan_revenue(
    revenue_wide: DataFrame,
    state_directory: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Revenue rows of a year range with state name and region attached.

    Repeated revenue rows are kept; the directory is de-duplicated first, so
    its repeated rows never multiply revenue rows.  A row with no directory
    match, or with a null state, keeps null name and region.
    """
    require_columns(revenue_wide, ["ano", "mes", "sigla_uf", *TAX_COLUMNS], "revenue table")
    # One row per state code, so repeated directory rows cannot multiply
    # revenue rows.  A code listed with two different names or regions is
    # ambiguous (it would give the state dimension two rows), so it fails the
    # job inside this aggregation.
    names = F.count_distinct(F.col("nome"), F.col("regiao"))
    states = state_directory.groupBy(F.col("sigla").alias("sigla_uf")).agg(
        F.when(names > 1, F.raise_error(F.lit("state code appears with two names or regions")))
        .otherwise(F.max("nome")).alias("nome_uf"),
        F.max("regiao").alias("regiao"),
    )
    rows = revenue_wide.where(F.col("ano").between(first_year, last_year))
    joined = rows.join(states, "sigla_uf", "left")
    return joined.select("ano", "mes", "sigla_uf", "nome_uf", "regiao", *TAX_COLUMNS)


def scan_population(
    population: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Population estimates ``(ano, sigla_uf, populacao)`` of a year range."""
    return population.where(F.col("ano").between(first_year, last_year)).select("ano", "sigla_uf", "populacao")


def calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Daily calendar dimension, ``start`` to ``end`` inclusive.

    ``SK_Tempo`` is the integer ``YYYYMMDD``; dates are ``DateType`` and the
    key is computed arithmetically, so nothing depends on the session time
    zone.
    """
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))
        ).alias("data")
    )
    d = F.col("data")
    return days.select(
        d,
        date_key(d).alias("SK_Tempo"),
        d.alias("BK_Data"),
        F.year(d).alias("ano"),
        F.month(d).alias("mes"),
        F.dayofmonth(d).alias("dia"),
        F.quarter(d).alias("trimestre"),
        english_month_name(d).alias("nome_mes"),
    )


def calendar_days(start: str = CALENDAR_START, end: str = CALENDAR_END) -> int:
    """Number of rows of :func:`calendar`, a proven bound for broadcasting it."""
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1


def tax_dimension(spark: SparkSession, taxes: list[str] = TAX_COLUMNS) -> DataFrame:
    """The taxes with surrogate keys 1..n in declared order and display labels."""
    keyed = spark.range(1).select(
        F.posexplode(F.array(*[F.lit(t) for t in taxes])).alias("pos", "BK_Tributo")
    )
    return keyed.select(
        "BK_Tributo",
        (F.col("pos") + 1).cast("int").alias("SK_Tributo"),
        tax_label("BK_Tributo").alias("descricao"),
    )


def location_dimension(scanned: DataFrame, valid_from: str = VALID_FROM) -> DataFrame:
    """One versioned row per state found in the scanned revenue.

    Keys number states by code, null state last.  Initial load: every row is
    current from ``valid_from`` to 9999-12-31.  A state code with two names or
    regions fails the job in :func:`scan_revenue`, so each code has one row
    here by construction.
    """
    states = scanned.select("sigla_uf", "nome_uf", "regiao").distinct()
    keyed = number_rows(states, [F.col("sigla_uf").asc_nulls_last()], "SK_Localidade")
    return keyed.select(
        "sigla_uf",
        "nome_uf",
        "regiao",
        "SK_Localidade",
        F.to_date(F.lit(valid_from)).alias("data_inicio"),
        F.to_date(F.lit(VALID_TO)).alias("data_fim"),
        F.lit(1).alias("is_current"),
    )


def state_revenue(scanned: DataFrame, taxes: list[str] = TAX_COLUMNS) -> DataFrame:
    """Fact rows that still carry their state's code instead of a key: nine per scanned row.

    The unpivot is narrow; the tax key comes from the declared order (the same
    numbering as :func:`tax_dimension`), so it needs no join.
    """
    tax_keys = F.create_map(*[x for i, t in enumerate(taxes) for x in (F.lit(t), F.lit(i + 1))])
    long = unpivot_measures(scanned, ["ano", "mes", "sigla_uf"], taxes, "BK_Tributo", "valor")
    return long.select(
        month_key("ano", "mes").alias("SK_Tempo"),
        "sigla_uf",
        F.element_at(tax_keys, F.col("BK_Tributo")).cast("int").alias("SK_Tributo"),
        F.col("valor").cast("double").alias("valor"),
    )


def revenue_fact(
    scanned: DataFrame,
    locations: DataFrame,
    taxes: list[str] = TAX_COLUMNS,
) -> DataFrame:
    """Fact rows at state, tax and month grain: nine per scanned row.

    The state key is joined null-safely, so a null state finds the null-state row.
    """
    long = state_revenue(scanned, taxes)
    keys = locations.select(F.col("sigla_uf").alias("_uf"), "SK_Localidade")
    joined = long.join(keys, long["sigla_uf"].eqNullSafe(keys["_uf"]), "inner")
    return joined.select("SK_Tempo", "SK_Localidade", "SK_Tributo", "valor")


def clean_fact(fact: DataFrame, loaded_at: dt.datetime, source: str) -> DataFrame:
    """The fact as published: null values to 0.0, load time and source stamped.

    Fails the job (so nothing is committed) if any time key is null.
    """
    checked = fail_if_null(fact, "SK_Tempo", "fact row without a time key")
    return checked.select(
        "SK_Tempo",
        "SK_Localidade",
        "SK_Tributo",
        F.coalesce(F.col("valor"), F.lit(0.0)).alias("valor"),
        F.lit(loaded_at).cast("timestamp").alias("dt_carga"),
        F.lit(source).alias("origem_extracao"),
    )


class Star:
    """The four tables of the revenue star built from the wide table.

    Each table is built when first used, so a report that needs only the
    star's rows does not pay for analysing the dimensions and the fact.
    """

    def __init__(
        self,
        spark: SparkSession,
        revenue_wide: DataFrame,
        state_directory: DataFrame,
        first_year: int = FIRST_YEAR,
        last_year: int = LAST_YEAR,
        calendar_start: str = CALENDAR_START,
        calendar_end: str = CALENDAR_END,
    ) -> None:
        self.spark = spark
        self.scanned = scan_revenue(revenue_wide, state_directory, first_year, last_year)
        self.calendar_start, self.calendar_end = calendar_start, calendar_end
        self.calendar_rows = calendar_days(calendar_start, calendar_end)

    @cached_property
    def dim_time(self) -> DataFrame:
        return calendar(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def dim_tax(self) -> DataFrame:
        return tax_dimension(self.spark)

    @cached_property
    def dim_location(self) -> DataFrame:
        return location_dimension(self.scanned)

    @cached_property
    def fact(self) -> DataFrame:
        return revenue_fact(self.scanned, self.dim_location)

    def joined(self) -> DataFrame:
        """Every fact row with its calendar, state and tax attributes.

        Equal to joining the fact with the three dimensions (inner joins, so a
        month outside the calendar drops out), but computed without joins: the
        scanned rows already carry the state attributes, the calendar is a
        contiguous date range (a range filter replaces the join) and the tax
        attributes come from the declared tax list.  The plan is the scan, a
        broadcast of the (tiny) state directory, a narrow unpivot and the
        reports' own aggregation.
        """
        return star_rows(self.scanned, self.calendar_start, self.calendar_end)


def join_star(
    fact: DataFrame,
    dim_time: DataFrame,
    dim_location: DataFrame,
    dim_tax: DataFrame,
    calendar_rows: int | None = None,
) -> DataFrame:
    """The fact joined to its three dimensions on the surrogate keys (inner joins).

    The general form, for stars read back from storage: the calendar and tax
    dimensions are broadcast under their bounds, the state dimension is left
    to adaptive execution.  :func:`star_rows` gives the same rows straight from
    the scanned wide table, without joins.
    """
    time_cols = dim_time.select("SK_Tempo", "data", "ano", "mes", "dia", "trimestre", "nome_mes")
    out = join_dimension(fact, time_cols, "SK_Tempo", "inner", row_bound=calendar_rows)
    out = join_dimension(out, dim_location.select("SK_Localidade", "sigla_uf", "nome_uf", "regiao"), "SK_Localidade")
    out = join_dimension(out, dim_tax, "SK_Tributo", "inner", row_bound=len(TAX_COLUMNS))
    return out.select(
        "SK_Tempo", "SK_Tributo", "valor", "data", "ano", "mes", "dia", "trimestre", "nome_mes",
        "sigla_uf", "nome_uf", "regiao", "BK_Tributo", "descricao",
    )


def star_rows(
    scanned: DataFrame,
    calendar_start: str = CALENDAR_START,
    calendar_end: str = CALENDAR_END,
    taxes: list[str] = TAX_COLUMNS,
) -> DataFrame:
    """Fact rows of ``scanned`` with the attributes of their dimension rows."""
    tax_keys = F.create_map(*[x for i, t in enumerate(taxes) for x in (F.lit(t), F.lit(i + 1))])
    long = unpivot_measures(
        scanned, ["ano", "mes", "sigla_uf", "nome_uf", "regiao"], taxes, "BK_Tributo", "valor"
    )
    day = month_start("ano", "mes")
    in_calendar = day.between(F.to_date(F.lit(calendar_start)), F.to_date(F.lit(calendar_end)))
    return long.where(in_calendar).select(
        date_key(day).alias("SK_Tempo"),
        F.element_at(tax_keys, F.col("BK_Tributo")).cast("int").alias("SK_Tributo"),
        F.col("valor").cast("double").alias("valor"),
        day.alias("data"),
        "ano",
        "mes",
        F.dayofmonth(day).alias("dia"),
        F.quarter(day).alias("trimestre"),
        english_month_name(day).alias("nome_mes"),
        "sigla_uf",
        "nome_uf",
        "regiao",
        "BK_Tributo",
        tax_label("BK_Tributo").alias("descricao"),
    )
