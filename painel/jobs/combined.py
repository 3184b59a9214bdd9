"""Jobs that combine the labour sources: consolidated dataset, stock series, coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.codes import DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR
from painel.jobs.labour import silver_jobs, silver_movements
from painel.operators.profile import describe_columns
from painel.plans.labour import combined, turnover
from painel.plans.labour.silver import active_contracts
from painel.plans.survey.gold import WAGE_TABLE
from painel.plans.survey.silver import normalize_survey
from painel.session import run_dir
from painel.sources.sinks import materialize
from painel.sources.tables import read_table


def _survey(spark: SparkSession, base_dir: str, *tables: str) -> DataFrame:
    return normalize_survey(read_table(spark, base_dir, "survey_payloads").where(F.col("tabela_id").isin(*tables)))


def labour_consolidated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the consolidated survey and job-flow table by state, quarter and sex, and return it."""
    out = combined.labour_consolidated(
        _survey(spark, base_dir, WAGE_TABLE, combined.EMPLOYMENT_TABLE),
        silver_movements(spark, base_dir),
        read_table(spark, base_dir, "state_directory"),
    )
    return materialize(spark, out, f"{run_dir(spark, 'gold')}/labour_consolidated")


def job_stock_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly active jobs by state and sex; each source is summed once and read back small."""
    folder = run_dir(spark, "stock-series")
    stock = materialize(spark, combined.yearly_stock(silver_jobs(spark, base_dir)), f"{folder}/stock")
    flows = materialize(spark, combined.monthly_flows(silver_movements(spark, base_dir)), f"{folder}/flows")
    return combined.job_stock_series(stock, flows)


def job_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly hires and separations by state and sector, relative to the jobs at the start of the month."""
    folder = run_dir(spark, "turnover")
    stock = materialize(spark, turnover.sector_stock(silver_jobs(spark, base_dir)), f"{folder}/stock")
    flows = materialize(spark, turnover.sector_flows(silver_movements(spark, base_dir)), f"{folder}/flows")
    return turnover.job_turnover(stock, flows)


def source_coverage(
    spark: SparkSession, base_dir: str, first_year: int = DEFAULT_FIRST_YEAR, last_year: int = DEFAULT_LAST_YEAR
) -> DataFrame:
    """Periods each labour source holds per state and year, against those expected."""
    return combined.source_coverage(
        _survey(spark, base_dir, WAGE_TABLE),
        read_table(spark, base_dir, "job_movements"),
        active_contracts(read_table(spark, base_dir, "job_contracts")),
        read_table(spark, base_dir, "state_directory"),
        first_year,
        last_year,
    )


def variable_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every variable of the three Silver tables: type, gaps, distinct values, range and examples."""
    tables = {
        "normalize_survey": normalize_survey(read_table(spark, base_dir, "survey_payloads")),
        "normalize_movements": silver_movements(spark, base_dir),
        "normalize_jobs": silver_jobs(spark, base_dir),
    }
    described = [describe_columns(table).select(F.lit(name).alias("tabela"), "*") for name, table in tables.items()]
    return reduce(DataFrame.unionByName, described)
