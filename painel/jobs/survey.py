"""Survey jobs over the landed statistics payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.plans.survey import gold, slices
from painel.plans.survey.silver import SURVEY_PREFIX
from painel.plans.survey.silver import normalize_survey as survey_silver
from painel.session import run_dir
from painel.sources import sidra
from painel.sources.sinks import materialize
from painel.sources.tables import read_table


def _payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "survey_payloads")


def read_sidra(spark: SparkSession, base_dir: str) -> DataFrame:
    return sidra.read_sidra(_payloads(spark, base_dir))


def resolve_sidra_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return sidra.resolve_sidra_columns(_payloads(spark, base_dir))


def normalize_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the Silver survey table and return it; fails if no survey payload exists."""
    payloads = _payloads(spark, base_dir)
    if payloads.where(F.col("file_name").startswith(SURVEY_PREFIX)).select("payload_id").isEmpty():
        raise ValueError(f"no survey payload under {base_dir}")
    return materialize(spark, survey_silver(payloads), f"{run_dir(spark, 'silver')}/pesquisa")


def check_both_sexes(silver_survey: DataFrame) -> None:
    """Fail when the mean-wage table has no male or no female value at all."""
    flags = gold.sexes_present(silver_survey).first()
    if not (flags["has_male"] and flags["has_female"]):
        raise ValueError("the mean-wage survey table lacks one sex entirely; collect it again")


def state_gap_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state wage-gap report as a lazy plan, after checking both sexes are present.

    Only the mean-wage table's payloads are parsed: the table filter reaches
    the payload scan.
    """
    table = _payloads(spark, base_dir).where(F.col("tabela_id") == gold.WAGE_TABLE)
    cells = survey_silver(table)
    check_both_sexes(cells)
    return gold.wage_gap_by_state(cells)


def wage_gap_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the state wage-gap Gold table and return it."""
    return materialize(spark, state_gap_plan(spark, base_dir), f"{run_dir(spark, 'gold')}/wage_gap_by_state")


def wage_gap_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.wage_gap_extremes(state_gap_plan(spark, base_dir))


def gap_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.gap_trend(state_gap_plan(spark, base_dir))


def female_share_by_education(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.female_share_by_education(_payloads(spark, base_dir))


def period_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    return slices.period_spine(_payloads(spark, base_dir), slices.slice_specs(spark))
