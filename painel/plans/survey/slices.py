"""The survey and census slices the labour reports request.

Each slice is a filter over a payload's cells, written with higher-order
functions on the parsed array, so choosing a territorial level "per table"
needs no aggregation or join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.codes import (
    CENSUS_PERIOD,
    CENSUS_TABLES,
    DEFAULT_STATE_CODES,
    SURVEY_PERIODS,
    SURVEY_REGION_SOUTH,
)
from painel.functions.dates import expand_period_spec
from painel.operators.join import join_dimension
from painel.sources.sidra import parse_payloads, role_key, header_roles

STATE_LEVEL = "3"
NATIONAL_LEVEL = "1"
SEX_CODES = ["4", "5"]


def slice_specs(spark: SparkSession) -> DataFrame:
    """Period specification of every table the slices request."""
    specs = [(t, s) for t, s in SURVEY_PERIODS.items()] + [(t, CENSUS_PERIOD) for t in CENSUS_TABLES]
    return spark.createDataFrame(specs, "tabela_id string, spec string")


def period_spine(payloads: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per (table, period) the slices request, for the tables landed.

    ``seq`` is the period's 1-based position in its specification.
    """
    tables = payloads.select("tabela_id").distinct()
    wanted = join_dimension(tables, specs, "tabela_id", "inner", row_bound=len(SURVEY_PERIODS) + len(CENSUS_TABLES))
    return wanted.select(
        "tabela_id", F.posexplode(expand_period_spec("spec")).alias("seq", "periodo")
    ).select("tabela_id", (F.col("seq") + 1).cast("int").alias("seq"), F.col("periodo").cast("int"))


def _value(cell: Column, key: Column) -> Column:
    return F.when(key.isNotNull(), F.try_element_at(cell, key))


def _cells_with_keys(payloads: DataFrame) -> DataFrame:
    parsed = parse_payloads(payloads.select("payload_id", "tabela_id", "body"))
    roles = header_roles("header")
    return parsed.select(
        "payload_id",
        "tabela_id",
        "rows",
        role_key(roles, "uf_cod").alias("k_uf"),
        role_key(roles, "regiao_cod").alias("k_regiao"),
        role_key(roles, "periodo").alias("k_periodo"),
        role_key(roles, "sexo_cod").alias("k_sexo"),
    )


def _keep(keyed: DataFrame, predicate, with_header: bool) -> DataFrame:
    """Cells (with 1-based positions) of each payload that satisfy ``predicate``; its header, if wanted, is 0."""
    indexed = F.transform(
        F.slice(F.col("rows"), 2, F.greatest(F.size("rows") - 1, F.lit(0))),
        lambda c, i: F.struct((i + 1).cast("int").alias("pos"), c.alias("cell")),
    )
    kept = F.filter(indexed, lambda x: predicate(x["cell"]))
    if with_header:
        header = F.struct(F.lit(0).alias("pos"), F.get(F.col("rows"), 0).alias("cell"))
        kept = F.concat(F.array(header), kept)
    return keyed.select("payload_id", "tabela_id", F.inline(kept))


def survey_slice(
    payloads: DataFrame, state_codes: Sequence[str] = DEFAULT_STATE_CODES, with_header: bool = False
) -> DataFrame:
    """Cells of the survey tables that the labour reports need.

    Tables 4093 and 5436: the listed states, their quarters and both sexes;
    table 7322: the South region, its years and both sexes, every schooling
    level and variable.  Output: ``payload_id, tabela_id, pos, cell``.
    """
    states = list(state_codes)
    keyed = _cells_with_keys(payloads.where(F.col("tabela_id").isin(list(SURVEY_PERIODS))))
    periods = F.create_map(
        *[x for t, spec in SURVEY_PERIODS.items() for x in (F.lit(t), expand_period_spec(F.lit(spec)))]
    )
    table_periods = F.element_at(periods, F.col("tabela_id"))

    def wanted(c: Column) -> Column:
        period = _value(c, F.col("k_periodo")).try_cast("int")
        by_state = F.col("tabela_id").isin("4093", "5436") & _value(c, F.col("k_uf")).isin(states)
        by_region = (F.col("tabela_id") == "7322") & (_value(c, F.col("k_regiao")) == SURVEY_REGION_SOUTH)
        keep = (
            (by_state | by_region)
            & F.array_contains(table_periods, period)
            & _value(c, F.col("k_sexo")).isin(SEX_CODES)
        )
        return F.coalesce(keep, F.lit(False))

    return _keep(keyed, wanted, with_header)


def census_slice(payloads: DataFrame, with_header: bool = False) -> DataFrame:
    """Cells of the 2022 census tables by sex, at state level where offered.

    A table with any state-level cell keeps its state cells; otherwise its
    national cells.  Output: ``payload_id, tabela_id, pos, cell``.
    """
    keyed = _cells_with_keys(payloads.where(F.col("tabela_id").isin(CENSUS_TABLES)))
    data = F.slice(F.col("rows"), 2, F.greatest(F.size("rows") - 1, F.lit(0)))
    has_state = F.exists(data, lambda c: F.try_element_at(c, F.lit("NC")) == STATE_LEVEL)
    # The level is chosen per table, across its payloads.  Only one flag a payload
    # leaves its task; the parsed cells stay where they are.
    level = F.when(F.max(has_state), STATE_LEVEL).otherwise(NATIONAL_LEVEL)
    levels = keyed.groupBy("tabela_id").agg(level.alias("_level"))
    keyed = join_dimension(keyed, levels, "tabela_id", row_bound=len(CENSUS_TABLES))

    def wanted(c: Column) -> Column:
        return F.coalesce(
            (F.try_element_at(c, F.lit("NC")) == F.col("_level"))
            & (_value(c, F.col("k_periodo")).try_cast("int") == int(CENSUS_PERIOD))
            & _value(c, F.col("k_sexo")).isin(SEX_CODES),
            F.lit(False),
        )

    return _keep(keyed, wanted, with_header)
