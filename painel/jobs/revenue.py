"""Revenue jobs: star schema, OLAP queries, KPIs and reports over the source tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.operators.quality import duplicate_keys
from painel.plans.revenue import reports
from painel.plans.revenue.seasonal import seasonal_adjustment
from painel.plans.revenue.star import Star, clean_fact
from painel.sources.tables import read_table

log = logging.getLogger(__name__)


def build_star(spark: SparkSession, base_dir: str) -> Star:
    """The revenue star from the wide revenue table and the state directory."""
    return Star(spark, read_table(spark, base_dir, "revenue_wide"), read_table(spark, base_dir, "state_directory"))


def _joined(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_star(spark, base_dir).joined()


def scan_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue rows 2016-2024 with state name and region."""
    return build_star(spark, base_dir).scanned


def dim_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily calendar dimension of the star."""
    return build_star(spark, base_dir).dim_time


def dim_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax dimension of the star."""
    return build_star(spark, base_dir).dim_tax


def dim_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """State dimension of the star."""
    return build_star(spark, base_dir).dim_location


def fact_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue fact at state, tax and month grain."""
    return build_star(spark, base_dir).fact


def fact_revenue_clean(
    spark: SparkSession,
    base_dir: str,
    loaded_at: dt.datetime | None = None,
    source: str = "revenue_wide",
) -> DataFrame:
    """The fact as published: nulls to zero, stamped with load time and source."""
    when = loaded_at or dt.datetime.now().replace(microsecond=0)
    return clean_fact(build_star(spark, base_dir).fact, when, source)


def olap_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.olap_slice(_joined(spark, base_dir))


def olap_dice(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.olap_dice(_joined(spark, base_dir))


def olap_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.olap_rollup(_joined(spark, base_dir))


def olap_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.olap_drilldown(_joined(spark, base_dir))


def revenue_by_state_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_by_state_year(_joined(spark, base_dir))


def revenue_region_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_region_rollup(_joined(spark, base_dir))


def revenue_seasonal_adjustment(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal_adjustment(_joined(spark, base_dir))


def kpi_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_total(_joined(spark, base_dir))


def kpi_yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_yoy_growth(_joined(spark, base_dir))


def kpi_state_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_state_share(_joined(spark, base_dir))


def kpi_tax_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_tax_mix(_joined(spark, base_dir))


def check_population_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """State-years that appear more than once in the population table."""
    pop = read_table(spark, base_dir, "population")
    return duplicate_keys(pop, ["ano", "sigla_uf"], "populacao")


def report_population_conflicts(spark: SparkSession, base_dir: str) -> int:
    """Log state-years whose population rows disagree; returns how many.

    The conflicts are few (bounded by states x years), so they are fetched to
    the driver for the log.
    """
    dups = check_population_unique(spark, base_dir).where(F.col("n_values") > 1)
    rows = dups.select("ano", "sigla_uf", "min_populacao", "max_populacao").collect()
    for r in rows:
        log.warning(
            "population of %s in %s has conflicting estimates %s and %s; the largest is used",
            r["sigla_uf"], r["ano"], r["min_populacao"], r["max_populacao"],
        )
    return len(rows)


def kpi_per_capita(spark: SparkSession, base_dir: str) -> DataFrame:
    report_population_conflicts(spark, base_dir)
    return reports.kpi_per_capita(_joined(spark, base_dir), read_table(spark, base_dir, "population"))


def kpi_per_capita_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_per_capita_latest(_joined(spark, base_dir), read_table(spark, base_dir, "population"))


def revenue_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_seasonality(_joined(spark, base_dir))


def top_states(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_states(_joined(spark, base_dir))


def tax_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tax_ranking(_joined(spark, base_dir))


def state_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.state_monthly_revenue(_joined(spark, base_dir))


def state_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.state_growth(_joined(spark, base_dir))


def import_tax_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.import_tax_share(_joined(spark, base_dir))


def ipi_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.ipi_seasonality(_joined(spark, base_dir))


def state_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.state_concentration(_joined(spark, base_dir))


def beverage_monthly_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.beverage_monthly_weight(_joined(spark, base_dir))


def beverage_season_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.beverage_season_contrast(reports.beverage_monthly_weight(_joined(spark, base_dir)))


def dominant_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dominant_tax(_joined(spark, base_dir))


def most_dependent_states(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.most_dependent_states(reports.dominant_tax(_joined(spark, base_dir)))


def month_by_year_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.month_by_year_revenue(_joined(spark, base_dir))


def tax_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tax_volatility(_joined(spark, base_dir))
