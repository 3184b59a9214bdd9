"""Reports that combine labour sources: survey with job flows, stock with flows, coverage of all."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from painel.codes import FEMALE, MALE
from painel.functions.numbers import gap_pct, round_half_even
from painel.operators.join import join_dimension
from painel.plans.labour.gold import BALANCE_KEYS
from painel.plans.survey.gold import WAGE_TABLE

EMPLOYMENT_TABLE, EMPLOYED_PERSONS = "4093", "4092"
QUARTER = ["uf_cod", "ano", "trimestre", "sexo"]


def _states(directory: DataFrame) -> DataFrame:
    """One row per state: its number, code and name."""
    return directory.select(F.col("id_uf").alias("uf_cod"), "sigla", "nome").dropDuplicates(["uf_cod"])


def _quarterly(silver_survey: DataFrame) -> DataFrame:
    """Survey values of a state and quarter, the period split into ``ano`` and ``trimestre``."""
    quarter = F.col("periodo") % 100
    return silver_survey.where(
        F.col("valor").isNotNull() & F.col("uf_cod").isNotNull() & quarter.between(1, 4)
    ).select("*", F.floor(F.col("periodo") / 100).cast("int").alias("ano"), quarter.alias("trimestre"))


def labour_consolidated(silver_survey: DataFrame, silver_movements: DataFrame, directory: DataFrame) -> DataFrame:
    """Survey wages and employed persons beside hires and separations, by state, quarter and sex.

    A row exists where either side has a value; what the other lacks is null.
    Both sides are aggregated before they meet.
    """
    wage = F.col("tabela_id") == WAGE_TABLE
    employed = (F.col("tabela_id") == EMPLOYMENT_TABLE) & (F.col("variavel_cod") == EMPLOYED_PERSONS)
    survey = (
        _quarterly(silver_survey)
        .where((wage | employed) & F.col("sexo").isNotNull())
        .groupBy(*QUARTER)
        .agg(
            F.avg(F.when(wage, F.col("valor"))).alias("rendimento_medio"),
            F.avg(F.when(employed, F.col("valor"))).alias("pessoas_ocupadas"),
        )
    )
    states = _states(directory)
    flows = (
        silver_movements.dropna(subset=BALANCE_KEYS)
        .groupBy("sigla_uf", "ano", F.ceil(F.col("mes") / 3).cast("int").alias("trimestre"), "sexo")
        .agg(
            F.coalesce(F.sum("saldo_movimentacao"), F.lit(0)).cast("long").alias("saldo_empregos"),
            F.avg(F.when(F.col("saldo_movimentacao") == 1, F.col("salario_mensal"))).alias("salario_medio_admissao"),
        )
        .join(states.select("uf_cod", F.col("sigla").alias("sigla_uf")), "sigla_uf")
        .drop("sigla_uf")
    )
    quarter = Window.partitionBy("uf_cod", "ano", "trimestre")
    wage_of = lambda sex: F.max(F.when(F.col("sexo") == sex, F.col("rendimento_medio"))).over(quarter)
    return (
        survey.join(flows, QUARTER, "full")
        .withColumn("gap_salarial_pct", round_half_even(gap_pct(wage_of(MALE), wage_of(FEMALE))))
        .join(states.select("uf_cod", F.col("nome").alias("uf_nome")), "uf_cod", "left")
        .select(
            "uf_cod", "uf_nome", "ano", "trimestre", "sexo", "rendimento_medio", "pessoas_ocupadas",
            "gap_salarial_pct", "saldo_empregos", "salario_medio_admissao",
        )
    )


def yearly_stock(silver_jobs: DataFrame) -> DataFrame:
    """Active contracts on 31 December by state, sex and year."""
    return silver_jobs.groupBy("sigla_uf", "sexo", "ano").agg(F.count("*").alias("estoque"))


def monthly_flows(silver_movements: DataFrame) -> DataFrame:
    """Net jobs by state, sex and month of the movement."""
    return silver_movements.groupBy("sigla_uf", "sexo", "ano", "mes").agg(
        F.coalesce(F.sum("saldo_movimentacao"), F.lit(0)).cast("long").alias("saldo")
    )


def job_stock_series(stock: DataFrame, flows: DataFrame, by: Sequence[str] = ("sigla_uf", "sexo")) -> DataFrame:
    """Monthly active jobs: the latest earlier year's stock carried forward with the flows since.

    Takes :func:`yearly_stock` and :func:`monthly_flows`, or tables like them
    with other groups (``by``).  Covers every month from the January after the
    first stock year to the last month with flows, for every group in either.
    In December of a stock year the observed stock stands beside the estimate.
    """
    years = stock.select(F.collect_set("ano")).scalar()
    last = flows.select(F.max(F.col("ano") * 12 + F.col("mes") - 1)).scalar()
    start = (F.array_min("years") + 1) * 12
    months = (
        stock.select(*by).union(flows.select(*by)).dropna().distinct()
        .select(*by, years.alias("years"), last.alias("last"))
        .select(*by, "years", F.explode(F.when(F.col("last") >= start, F.sequence(start, "last"))).alias("month"))
        .select(*by, "years", F.floor(F.col("month") / 12).cast("int").alias("ano"), (F.col("month") % 12 + 1).alias("mes"))
        .withColumn("base", F.array_max(F.filter("years", lambda y: y < F.col("ano"))))
    )
    carried = stock.select(*by, F.col("ano").alias("base"), F.col("estoque").alias("carried"))
    since = F.sum(F.coalesce("saldo", F.lit(0))).over(Window.partitionBy(*by, "base").orderBy("ano", "mes"))
    observed = F.when((F.col("mes") == 12) & F.array_contains("years", F.col("ano")), F.coalesce("estoque", F.lit(0)))
    return (
        months.join(carried, [*by, "base"], "left")
        .join(stock, [*by, "ano"], "left")
        .join(flows, [*by, "ano", "mes"], "left")
        .select(
            *by, "ano", "mes",
            (F.coalesce("carried", F.lit(0)) + since).alias("estoque_estimado"),
            observed.alias("estoque_observado"),
        )
    )


def source_coverage(
    silver_survey: DataFrame,
    movements: DataFrame,
    active_contracts: DataFrame,
    directory: DataFrame,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Periods that each labour source holds per state and year, against those expected.

    Every state of the directory has a row for every source and year, also
    where the source has nothing.
    """
    states = _states(directory)
    expected = {"pnad": 4, "caged": 12, "rais": 1}

    def held(source: str, rows: DataFrame, period: Column) -> DataFrame:
        return (
            rows.where(F.col("ano").between(first_year, last_year))
            .groupBy("sigla_uf", "ano")
            .agg(F.count_distinct(period).cast("int").alias("n_periodos"), F.count("*").alias("n_rows"))
            .withColumn("source", F.lit(source))
        )

    survey = join_dimension(
        _quarterly(silver_survey.where(F.col("tabela_id") == WAGE_TABLE)),
        states.select("uf_cod", F.col("sigla").alias("sigla_uf")),
        "uf_cod",
    )
    found = reduce(
        DataFrame.unionByName,
        [
            held("pnad", survey, F.col("trimestre")),
            held("caged", movements, F.col("mes")),
            held("rais", active_contracts, F.col("ano")),
        ],
    )
    sources = F.array(*(F.struct(F.lit(s).alias("source"), F.lit(n).alias("n_esperado")) for s, n in expected.items()))
    wanted = (
        states.select(F.col("sigla").alias("sigla_uf"), F.inline(sources))
        .select("*", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("ano"))
    )
    n = F.coalesce("n_periodos", F.lit(0))
    status = F.when(n == 0, "ausente").when(n == F.col("n_esperado"), "completo").otherwise("parcial")
    return wanted.join(found, ["source", "sigla_uf", "ano"], "left").select(
        "source", "sigla_uf", "ano", n.alias("n_periodos"), "n_esperado",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), status.alias("status"),
    )
