"""Labour jobs over the job-flow and job-stock tables: Silver, Gold and summaries.

Silver and Gold outputs are written under the shared work folder; each call
writes a fresh run folder, so a job never replaces files it did not make in
the same run (:mod:`painel.jobs.publish` replaces the published copies).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.codes import DEFAULT_STATES
from painel.jobs.landing import landed_name
from painel.operators.quality import require_path
from painel.operators.sample import limit_per_group
from painel.plans.labour import distribution, explore, gold, hiring, occupation, revisions, silver
from painel.plans.survey.gold import female_share_by_education
from painel.schemas import LANDED_CONTRACTS, LANDED_MOVEMENTS, MOVEMENT_COLUMNS
from painel.sources.landing import read_landed
from painel.session import run_dir
from painel.sources.sinks import materialize
from painel.sources.tables import read_table, table_path


def _source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    require_path(spark, table_path(base_dir, name), f"landed table {name}")
    return read_table(spark, base_dir, name)


def silver_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver job-flow rows, as a lazy plan over the landed table."""
    return silver.normalize_movements(_source(spark, base_dir, "job_movements"))


def silver_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver active-contract rows, as a lazy plan over the landed table."""
    return silver.normalize_jobs(_source(spark, base_dir, "job_contracts"))


def _year_partitions(years: list[int] | None) -> list[str] | None:
    return None if years is None else [f"ano={y}" for y in years]


def landed_silver_movements(
    spark: SparkSession, bronze: str, years: list[int] | None = None, states: Sequence[str] = DEFAULT_STATES
) -> DataFrame:
    """Silver job-flow rows from the landed Bronze years (all, or only ``years``)."""
    folder = f"{bronze}/{landed_name('caged', states)}"
    require_path(spark, folder, "landed job flows")
    landed = read_landed(spark, folder, LANDED_MOVEMENTS, partitions=_year_partitions(years))
    return silver.normalize_movements(landed)


def landed_silver_jobs(
    spark: SparkSession, bronze: str, years: list[int] | None = None, states: Sequence[str] = DEFAULT_STATES
) -> DataFrame:
    """Silver active-contract rows from the landed Bronze years (all, or only ``years``).

    Landed contracts are already the active ones, so the flag is not needed.
    """
    folder = f"{bronze}/{landed_name('rais', states)}"
    require_path(spark, folder, "landed contracts")
    landed = read_landed(spark, folder, LANDED_CONTRACTS, partitions=_year_partitions(years))
    return silver.normalize_jobs(landed.withColumn("vinculo_ativo_3112", F.lit(silver.ACTIVE_FLAG)))


def normalize_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the Silver job-flow table and return it."""
    return materialize(spark, silver_movements(spark, base_dir), f"{run_dir(spark, 'silver')}/movimentacoes")


def normalize_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the Silver active-contract table and return it."""
    return materialize(spark, silver_jobs(spark, base_dir), f"{run_dir(spark, 'silver')}/vinculos")


def employment_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the monthly employment-balance Gold table and return it."""
    out = gold.employment_balance(silver_movements(spark, base_dir))
    return materialize(spark, out, f"{run_dir(spark, 'gold')}/employment_balance")


def employment_balance_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly balance as known at each past release date, with the revisions since."""
    return revisions.employment_balance_as_of(_source(spark, base_dir, "job_movements"))


def hiring_wage_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender gap of the mean hiring wage by state, year and month."""
    return gold.hiring_wage_gap(silver_movements(spark, base_dir))


def hiring_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly hires by sector and in total: trend, seasonal factor and seasonally adjusted hires."""
    return hiring.hiring_seasonality(silver_movements(spark, base_dir))


def late_declaration_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of job-flow rows declared after their movement month, by state and month."""
    return gold.late_declaration_share(_source(spark, base_dir, "job_movements"))


def annual_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.annual_balance(gold.employment_balance(silver_movements(spark, base_dir)))


def occupation_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the occupational-distribution Gold table and return it."""
    out = gold.occupation_distribution(silver_jobs(spark, base_dir))
    return materialize(spark, out, f"{run_dir(spark, 'gold')}/occupation_distribution")


def occupation_gap_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender pay gap of each occupation in its first and last year, and the change between them."""
    return occupation.occupation_gap_trend(silver_jobs(spark, base_dir))


def occupation_segregation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far men and women work in different occupations, and its part in the pay gap, by state and year."""
    return occupation.occupation_segregation(silver_jobs(spark, base_dir))


def wage_gap_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the sector wage-gap Gold table and return it."""
    out = gold.wage_gap_by_sector(silver_jobs(spark, base_dir))
    return materialize(spark, out, f"{run_dir(spark, 'gold')}/wage_gap_by_sector")


def education_gap_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The schooling wage-gap report (with the survey share) as a lazy plan."""
    share = female_share_by_education(read_table(spark, base_dir, "survey_payloads"))
    return gold.wage_gap_by_education(silver_jobs(spark, base_dir), share)


def wage_gap_by_education(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the schooling wage-gap Gold table (with the survey share) and return it."""
    return materialize(spark, education_gap_plan(spark, base_dir), f"{run_dir(spark, 'gold')}/wage_gap_by_education")


def wage_gap_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender wage gap of active contracts by state, year and age band."""
    return gold.wage_gap_by_age_band(silver_jobs(spark, base_dir))


def wage_gap_by_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender wage gap at each decile of pay by state, year and sector."""
    return distribution.wage_gap_by_decile(silver_jobs(spark, base_dir))


def wage_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of total pay by tenths of contracts, and the Gini coefficient, per year."""
    levels = distribution.pay_levels(_source(spark, base_dir, "job_contracts"))
    return distribution.wage_concentration(materialize(spark, levels, f"{run_dir(spark, 'pay')}/levels"))


def wage_gap_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender pay gap by state and year, split into what age, schooling and sector explain and the rest."""
    return distribution.wage_gap_decomposition(_source(spark, base_dir, "job_contracts"))


def industry_section(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.industry_sections(read_table(spark, base_dir, "job_contracts"))


def education_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.education_summary(education_gap_plan(spark, base_dir))


def _sector_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.sector_female_share(gold.wage_gap_by_sector(silver_jobs(spark, base_dir)))


def sector_female_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sector_share(spark, base_dir)


def sector_gap_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.sector_gap_ranking(_sector_share(spark, base_dir))


def share_gap_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.share_gap_regression(_sector_share(spark, base_dir))


def limit_per_year(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """At most ``n`` job-flow rows per year, the same rows on every run."""
    rows = read_table(spark, base_dir, "job_movements").select(*[c for c, _ in MOVEMENT_COLUMNS])
    return limit_per_group(rows, ["ano"], n)
