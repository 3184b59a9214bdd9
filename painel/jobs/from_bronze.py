"""The labour job from landed data: Bronze is filled first, then cleaned and reported on."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.jobs import landing
from painel.jobs.labour import landed_silver_jobs, landed_silver_movements
from painel.jobs.publish import gold_builders, run_side_by_side
from painel.plans.survey import gold as survey_gold
from painel.plans.survey import silver as survey_silver
from painel.schemas import LANDED_CELLS, LANDED_CONTRACTS, LANDED_MOVEMENTS
from painel.session import job_dir, run_dir
from painel.sources.landing import FAILED, LandingResult, committed_attempts, read_landed
from painel.sources.sinks import materialize, write_csv, write_parquet

log = logging.getLogger(__name__)


def landed_payloads(spark: SparkSession, bronze: str, source: str) -> DataFrame:
    """Landed cells and headers of ``source`` (``pnad`` or ``censo``); fails if nothing is landed."""
    if not committed_attempts(spark, f"{bronze}/{source}"):
        raise FileNotFoundError(f"nothing landed under {bronze}/{source}")
    return read_landed(spark, f"{bronze}/{source}", LANDED_CELLS, "json")


def landed_survey(spark: SparkSession, bronze: str) -> DataFrame:
    """Typed survey cells read back from the landed JSON."""
    cells = survey_silver.landed_cells(landed_payloads(spark, bronze, "pnad"))
    return survey_silver.typed_cells(cells).drop("payload_id", "pos")


def landed_census(spark: SparkSession, bronze: str) -> DataFrame:
    """Typed census cells read back from the landed JSON."""
    return survey_silver.census_by_state_sex(landed_payloads(spark, bronze, "censo"))


def _fail_if_any_failed(results: list[LandingResult]) -> None:
    failed = [r.partition for r in results if r.status == FAILED]
    if failed:
        raise RuntimeError(f"could not land {', '.join(failed)}")


def survey_silver_from_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the survey tables not landed yet, then write the Silver survey table from the landed JSON."""
    _fail_if_any_failed(landing.land_survey_tables(spark, base_dir))
    cells = landed_survey(spark, landing.bronze_dir(spark, base_dir))
    return materialize(spark, cells, f"{run_dir(spark, 'silver')}/pesquisa")


def census_by_state_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the census tables not landed yet, then write the Silver census table from the landed JSON."""
    _fail_if_any_failed(landing.land_census_tables(spark, base_dir))
    cells = landed_census(spark, landing.bronze_dir(spark, base_dir))
    return materialize(spark, cells, f"{run_dir(spark, 'silver')}/censo")


def labour_run_from_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land all sources, clean what is landed, report on it; one row per dataset with its row count.

    A Silver or Gold table that can't be built has a null count and the others
    are still written.  Each run writes folders of its own; the ledger beside
    them names the current ones.
    """
    landing.collect_bronze(spark, base_dir)
    bronze = landing.bronze_dir(spark, base_dir)
    root = job_dir(spark, "labour-from-bronze", base_dir)
    run = f"{root}/run-{uuid.uuid4().hex[:16]}"
    ledger: list[tuple[str, str, int | None, str | None]] = []

    landed = {"caged": (LANDED_MOVEMENTS, "parquet"), "rais": (LANDED_CONTRACTS, "parquet"),
              "pnad": (LANDED_CELLS, "json"), "censo": (LANDED_CELLS, "json")}
    for source, (schema, fmt) in landed.items():
        rows = read_landed(spark, f"{bronze}/{source}", schema, fmt)
        n_rows = (rows.where("pos > 0") if fmt == "json" else rows).count()
        ledger.append(("bronze", source, n_rows, f"{bronze}/{source}"))

    def build(layer: str, plans: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame | Exception]:
        def write(name: str) -> tuple[int, DataFrame]:
            rows, path = plans[name](), f"{run}/{layer}/{name}"
            return write_parquet(rows, path), spark.read.schema(rows.schema).parquet(path)

        tables: dict[str, DataFrame | Exception] = {}
        for name, result in run_side_by_side([(name, lambda name=name: write(name)) for name in plans]).items():
            if isinstance(result, Exception):
                log.error("%s table %s could not be built: %s", layer, name, result)
                ledger.append((layer, name, None, None))
                tables[name] = result
            else:
                n_rows, tables[name] = result
                ledger.append((layer, name, n_rows, f"{run}/{layer}/{name}"))
        return tables

    silver = build(
        "silver",
        {
            "normalize_movements": lambda: landed_silver_movements(spark, bronze),
            "normalize_jobs": lambda: landed_silver_jobs(spark, bronze),
            "survey_silver_from_bronze": lambda: landed_survey(spark, bronze),
            "census_by_state_sex": lambda: landed_census(spark, bronze),
        },
    )

    def schooling_share() -> DataFrame:
        table = landed_payloads(spark, bronze, "pnad").where(F.col("tabela_id") == survey_gold.SCHOOLING_TABLE)
        return survey_gold.female_share_of_cells(survey_silver.landed_cells(table))

    inputs = {
        "pesquisa": silver["survey_silver_from_bronze"],
        "movimentacoes": silver["normalize_movements"],
        "vinculos": silver["normalize_jobs"],
    }
    build("gold", gold_builders(inputs, schooling_share))
    frame = spark.createDataFrame(ledger, "layer string, dataset string, n_rows bigint, path string")
    write_csv(frame.coalesce(1), f"{root}/_ledger")
    return frame.drop("path")
