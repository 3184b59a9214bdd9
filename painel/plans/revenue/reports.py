"""OLAP queries, KPIs and business-question reports over the revenue star.

Every function takes the joined star (:meth:`Star.joined`) and returns a
small DataFrame.  Each is one aggregation (partial on the map side, one
shuffle of at most one row per group and partition); orderings and shares
over the handful of result rows are then computed on the reduced result.

Two null rules coexist, as in the source reports: the OLAP queries follow SQL
(a sum with no value is null), the KPIs and business questions follow the
tabular rule (a sum with no value is 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from painel.functions.codes import month_abbrev_pt, season
from painel.functions.dates import month_start
from painel.functions.numbers import growth_pct, ratio_pct
from painel.operators.aggregate import (
    coefficient_of_variation,
    sum_or_zero,
    sum_where,
)
from painel.operators.reshape import pivot_sum
from painel.operators.window import best_per_group, cumulative_share, number_rows, top_k
from painel.plans.revenue.star import FIRST_YEAR, LAST_YEAR, scan_population

BILLION = 1e9
TRILLION = 1e12


def _uf() -> F.Column:
    return F.col("sigla_uf")


def _valor() -> F.Column:
    return F.col("valor")


def _desc() -> F.Column:
    return F.col("descricao")


# --- OLAP (SQL null rule) ---------------------------------------------------

def olap_slice(star: DataFrame, state: str = "SP", year: int = 2023) -> DataFrame:
    """One state and one year: total revenue per month."""
    return (
        star.where((_uf() == state) & (F.col("ano") == year))
        .groupBy("mes", "nome_mes")
        .agg(F.sum(_valor()).alias("total"))
    )


def olap_dice(
    star: DataFrame,
    states: Sequence[str] = ("SP", "RJ"),
    taxes: Sequence[str] = ("irpf", "ipi_fumo"),
) -> DataFrame:
    """Chosen states by chosen taxes: total revenue over all years."""
    return (
        star.where(_uf().isin(list(states)) & F.col("BK_Tributo").isin(list(taxes)))
        .groupBy("sigla_uf", "descricao")
        .agg(F.sum(_valor()).alias("total"))
    )


def olap_rollup(star: DataFrame) -> DataFrame:
    """National total per year (a plain grouping, no subtotal rows)."""
    return star.groupBy("ano").agg(F.sum(_valor()).alias("total_nacional"))


def olap_drilldown(star: DataFrame, year: int = 2023) -> DataFrame:
    """A year broken down into its months."""
    return star.where(F.col("ano") == year).groupBy("ano", "mes").agg(F.sum(_valor()).alias("total"))


def revenue_by_state_year(star: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """States by years: one column a year, 0 where a state has rows but no value, null where it has no row."""
    years = list(range(first_year, last_year + 1))
    named = star.where(_uf().isNotNull() & F.col("ano").isin(years)).withColumn("valor", F.coalesce(_valor(), F.lit(0.0)))
    return pivot_sum(named, ["sigla_uf"], "ano", years, "valor")


def revenue_region_rollup(star: DataFrame) -> DataFrame:
    """Revenue by state and month with the subtotals of states, regions and the country, marked by ``nivel``.

    The rows are summed by month first; the subtotals are grouping sets over
    those sums.  The level comes from the grouping itself, so a missing region
    in the data isn't taken for a subtotal.
    """
    place, month = ["regiao", "sigla_uf"], ["ano", "mes"]
    monthly = star.groupBy(*place, *month).agg(F.count("*").alias("n"), F.sum(_valor()).alias("valor"))
    # One bit for each of the four columns that a row is a subtotal over.
    level = F.create_map(*(F.lit(x) for x in (0b0000, "mes", 0b0011, "uf", 0b0111, "regiao", 0b1111, "total")))
    columns = [F.col(c) for c in (*place, *month)]
    return monthly.groupingSets([columns, columns[:2], columns[:1], []], *columns).agg(
        level[F.grouping_id().cast("int")].alias("nivel"), F.sum("n").alias("n_rows"), F.sum("valor").alias("total")
    ).select("nivel", *place, *month, "n_rows", "total")


# --- KPIs -------------------------------------------------------------------

def kpi_total(star: DataFrame) -> DataFrame:
    """Grand total of revenue, also in trillions."""
    total = star.agg(sum_or_zero(_valor()).alias("total"))
    return total.select("total", (F.col("total") / F.lit(TRILLION)).alias("total_trilhoes"))


def kpi_yoy_growth(star: DataFrame, base_year: int = 2022, year: int = 2023) -> DataFrame:
    """Growth of the yearly total from ``base_year`` to ``year``, in percent."""
    ano = F.col("ano")
    sums = star.where(ano.isin(base_year, year)).agg(
        sum_where(ano == base_year, _valor()).alias("total_base"),
        sum_where(ano == year, _valor()).alias("total"),
    )
    return sums.select(
        F.lit(base_year).alias("ano_base"),
        F.lit(year).alias("ano"),
        "total_base",
        "total",
        growth_pct("total", "total_base").alias("growth_pct"),
    )


def _share_of_all(df: DataFrame, col: str, name: str) -> DataFrame:
    """``col`` as a percentage of its (exact) sum over the reduced result."""
    total = F.sum(col).over(Window.partitionBy()).cast("double")
    return df.withColumn(name, ratio_pct(F.col(col), total))


def kpi_state_share(star: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the largest share of the grand total.

    The null state stays in the denominator but gets no row.
    """
    per_state = star.groupBy("sigla_uf").agg(sum_or_zero(_valor()).alias("total"))
    shared = _share_of_all(per_state, "total", "share_pct").where(_uf().isNotNull())
    return top_k(shared, k, [F.col("share_pct").desc_nulls_last(), _uf().asc()]).select(
        "posicao", "sigla_uf", "total", "share_pct"
    )


def kpi_tax_mix(star: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` taxes with the largest share of the grand total."""
    per_tax = star.groupBy("descricao").agg(sum_or_zero(_valor()).alias("total"))
    shared = _share_of_all(per_tax, "total", "share_pct")
    return top_k(shared, k, [F.col("share_pct").desc_nulls_last(), _desc().asc()]).select(
        "posicao", "descricao", "total", "share_pct"
    )


def population_by_state_year(population: DataFrame) -> DataFrame:
    """One population figure per (ano, sigla_uf): repeats collapse, the largest wins."""
    return population.groupBy("ano", "sigla_uf").agg(F.max("populacao").alias("populacao"))


def revenue_per_capita(star: DataFrame, population: DataFrame) -> DataFrame:
    """Revenue per inhabitant by state and year.

    Revenue is aggregated to (state, year) before the population is attached,
    so the join is between two tables of state-year size and repeated
    population rows cannot multiply revenue.
    """
    per_state_year = (
        star.where(_uf().isNotNull()).groupBy("sigla_uf", "ano").agg(sum_or_zero(_valor()).alias("valor"))
    )
    pop = population_by_state_year(scan_population(population))
    joined = per_state_year.join(pop, ["ano", "sigla_uf"], "left")
    return joined.withColumn("per_capita", F.try_divide(F.col("valor"), F.col("populacao").cast("double")))


def kpi_per_capita(star: DataFrame, population: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest state-years by revenue per inhabitant."""
    rows = revenue_per_capita(star, population)
    order = [F.col("per_capita").desc_nulls_last(), _uf().asc(), F.col("ano").asc()]
    return top_k(rows, k, order).select("posicao", "sigla_uf", "ano", "valor", "populacao", "per_capita")


def kpi_per_capita_latest(star: DataFrame, population: DataFrame) -> DataFrame:
    """Every state of the latest year, ranked by revenue per inhabitant."""
    rows = revenue_per_capita(star, population)
    latest = rows.withColumn("_latest", F.max("ano").over(Window.partitionBy()))
    latest = latest.where(F.col("ano") == F.col("_latest")).drop("_latest")
    ranked = number_rows(latest, [F.col("per_capita").desc_nulls_last(), _uf().asc()], "ranking")
    return ranked.select("ranking", "sigla_uf", "ano", "populacao", "per_capita")


# --- Views and business questions (tabular null rule) -----------------------

def revenue_seasonality(star: DataFrame) -> DataFrame:
    """Total revenue per year and month, also in billions."""
    out = star.groupBy("ano", "mes").agg(sum_or_zero(_valor()).alias("valor"))
    return out.withColumn("valor_B", F.col("valor") / F.lit(BILLION))


def top_states(star: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the largest cumulative revenue."""
    per_state = star.where(_uf().isNotNull()).groupBy("sigla_uf").agg(sum_or_zero(_valor()).alias("valor"))
    out = top_k(per_state, k, [F.col("valor").desc(), _uf().asc()])
    return out.select("posicao", "sigla_uf", "valor", (F.col("valor") / F.lit(BILLION)).alias("valor_B"))


def tax_ranking(star: DataFrame) -> DataFrame:
    """All taxes by cumulative revenue, smallest first."""
    per_tax = star.groupBy("descricao").agg(sum_or_zero(_valor()).alias("valor"))
    out = number_rows(per_tax, [F.col("valor").asc(), _desc().asc()])
    return out.select("posicao", "descricao", "valor", (F.col("valor") / F.lit(BILLION)).alias("valor_B"))


def state_monthly_revenue(star: DataFrame) -> DataFrame:
    """Monthly revenue per state (null state left out), also in billions."""
    out = star.where(_uf().isNotNull()).groupBy("ano", "mes", "sigla_uf").agg(sum_or_zero(_valor()).alias("valor"))
    return out.withColumn("valor_B", F.col("valor") / F.lit(BILLION))


def state_growth(
    star: DataFrame, base_year: int = 2022, year: int = 2023, last_month: int = 12, k: int = 5
) -> DataFrame:
    """The ``k`` states with the highest growth from ``base_year`` to ``year``.

    Months after ``last_month`` are left out of both years.  A state with no
    row in a year has a null total for it (and a null growth).
    """
    ano = F.col("ano")
    rows = star.where(_uf().isNotNull() & ano.isin(base_year, year) & (F.col("mes") <= last_month))

    def year_total(y: int) -> F.Column:
        return F.when(F.count_if(ano == y) > 0, sum_where(ano == y, _valor()))

    per_state = rows.groupBy("sigla_uf").agg(
        year_total(base_year).alias("valor_base"), year_total(year).alias("valor")
    )
    per_state = per_state.withColumn("pct_growth", growth_pct("valor", "valor_base"))
    out = top_k(per_state, k, [F.col("pct_growth").desc_nulls_last(), _uf().asc()])
    return out.select("posicao", "sigla_uf", "valor_base", "valor", "pct_growth")


def import_tax_share(star: DataFrame, pattern: str = "IMPORTACAO") -> DataFrame:
    """Share of the import tax in each region's revenue, largest first."""
    per_region = star.where(F.col("regiao").isNotNull()).groupBy("regiao").agg(
        sum_where(_desc().contains(pattern), _valor()).alias("valor_importacao"),
        sum_or_zero(_valor()).alias("total"),
    )
    per_region = per_region.withColumn("percentual", ratio_pct("valor_importacao", "total"))
    out = number_rows(per_region, [F.col("percentual").desc_nulls_last(), F.col("regiao").asc()])
    return out.select("posicao", "regiao", "valor_importacao", "total", "percentual")


def ipi_seasonality(star: DataFrame, pattern: str = "AUTOMOVEIS|BEBIDAS|FUMO") -> DataFrame:
    """Monthly revenue of the excise taxes on cars, beverages and tobacco."""
    return (
        star.where(_desc().rlike(pattern))
        .groupBy("ano", "mes", "descricao")
        .agg(sum_or_zero(_valor()).alias("valor"))
    )


def state_concentration(
    star: DataFrame, threshold: float = 55.0, include_crossing: bool = False
) -> DataFrame:
    """Largest states whose running share of the (non-null-state) total stays within ``threshold``.

    The list may stop short of the threshold or be empty.  With
    ``include_crossing`` the first state whose running share passes the
    threshold is kept too, so the states listed always reach it.
    """
    per_state = star.where(_uf().isNotNull()).groupBy("sigla_uf").agg(sum_or_zero(_valor()).alias("valor"))
    order = [F.col("valor").desc(), _uf().asc()]
    shares = cumulative_share(per_state, "valor", order, "share_acumulado")
    within = F.col("share_acumulado") <= threshold
    if include_crossing:
        before = F.lag("share_acumulado").over(Window.orderBy(*order))
        within = within | (before.isNull() | (before <= threshold))
    kept = shares.withColumn("_keep", within).where(F.col("_keep")).drop("_keep")
    return number_rows(kept, order).select("posicao", "sigla_uf", "valor", "share_acumulado")


def beverage_monthly_weight(star: DataFrame, pattern: str = "BEBIDAS") -> DataFrame:
    """Each month's weight of the beverage tax in total revenue, with its season.

    A month with no beverage row at all gives no row.
    """
    is_bev = _desc().contains(pattern)
    per_month = (
        star.groupBy("ano", "mes")
        .agg(
            sum_or_zero(_valor()).alias("total_geral"),
            sum_where(is_bev, _valor()).alias("valor_bebidas"),
            F.count_if(is_bev).alias("_n_bev"),
        )
        .where(F.col("_n_bev") > 0)
    )
    return per_month.select(
        "ano",
        "mes",
        season("mes").alias("estacao"),
        month_start("ano", "mes").alias("data"),
        "total_geral",
        "valor_bebidas",
        ratio_pct("valor_bebidas", "total_geral").alias("peso_pct"),
    )


def beverage_season_contrast(weights: DataFrame) -> DataFrame:
    """Mean monthly beverage weight in summer and in winter, and their difference."""
    est = F.col("estacao")
    means = weights.agg(
        F.avg(F.when(est == "Verão", F.col("peso_pct"))).alias("media_verao"),
        F.avg(F.when(est == "Inverno", F.col("peso_pct"))).alias("media_inverno"),
    )
    return means.withColumn("diferenca_pp", F.col("media_verao") - F.col("media_inverno"))


def dominant_tax(star: DataFrame) -> DataFrame:
    """Each state's largest tax and its share of the state's revenue."""
    per_pair = star.where(_uf().isNotNull()).groupBy("sigla_uf", "descricao").agg(
        sum_or_zero(_valor()).alias("valor")
    )
    state_total = F.sum("valor").over(Window.partitionBy("sigla_uf")).cast("double")
    shares = per_pair.withColumn("share_pct", ratio_pct(F.col("valor"), state_total))
    best = best_per_group(shares, ["sigla_uf"], [F.col("share_pct").desc_nulls_last(), _desc().asc()])
    return best.select("sigla_uf", _desc().alias("tributo_dominante"), "share_pct")


def most_dependent_states(dominant: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states whose dominant tax has the largest share."""
    out = top_k(dominant, k, [F.col("share_pct").desc_nulls_last(), _uf().asc()])
    return out.select("posicao", "sigla_uf", "tributo_dominante", "share_pct")


def month_by_year_revenue(star: DataFrame, first_year: int = 2016, last_year: int = 2024) -> DataFrame:
    """Revenue per month of each year in range, with the month's all-year total."""
    per_month = (
        star.where(F.col("ano").between(first_year, last_year))
        .groupBy("ano", "mes")
        .agg(sum_or_zero(_valor()).alias("valor"))
    )
    return per_month.select(
        "ano",
        "mes",
        month_abbrev_pt("mes").alias("nome_mes"),
        "valor",
        (F.col("valor") / F.lit(BILLION)).alias("valor_B"),
        F.sum("valor").over(Window.partitionBy("mes")).cast("double").alias("total_mes"),
    )


def tax_volatility(star: DataFrame, k: int = 5, by_month: bool = False) -> DataFrame:
    """The ``k`` taxes with the highest coefficient of variation of their fact values.

    By default every fact value counts (one per state, month and repeated
    row), so spread between states counts as well as spread over time.  With
    ``by_month`` each tax is first totalled per month, measuring volatility
    over time only.
    """
    values = star
    if by_month:
        values = star.groupBy("descricao", "ano", "mes").agg(F.sum(_valor()).alias("valor"))
    per_tax = values.groupBy("descricao").agg(coefficient_of_variation(_valor()).alias("cv"))
    return top_k(per_tax, k, [F.col("cv").desc_nulls_last(), _desc().asc()]).select("posicao", "descricao", "cv")
