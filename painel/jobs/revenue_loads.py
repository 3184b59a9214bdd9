"""Loads that keep the stored revenue star up to date instead of replacing it.

The state dimension is stored whole after each change, the fact by month.
Readers see only committed folders, so a load that stops half-way leaves the
earlier state in place and is made up by the next one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from painel.jobs.landing import REPLACED, UNCHANGED
from painel.operators.digest import rows_digest
from painel.plans.revenue import history
from painel.plans.revenue.star import VALID_FROM, clean_fact, revenue_fact, scan_revenue
from painel.session import job_dir
from painel.sources.landing import FAILED, WRITTEN, committed_attempts, read_landed, write_together
from painel.sources.sinks import materialize, write_parquet
from painel.sources.tables import read_table

FACT = T.StructType(
    [
        T.StructField("SK_Tempo", T.IntegerType()),
        T.StructField("SK_Localidade", T.IntegerType()),
        T.StructField("SK_Tributo", T.IntegerType()),
        T.StructField("valor", T.DoubleType()),
        T.StructField("dt_carga", T.TimestampType()),
        T.StructField("origem_extracao", T.StringType()),
    ]
)
EXTRACTION = "origem string, data_coleta timestamp, versao_api string"
API_VERSION = "v2"


def stored_versions(spark: SparkSession, root: str) -> DataFrame:
    """The state dimension as last stored under ``root``; empty before the first load."""
    folders = committed_attempts(spark, f"{root}/dim_localidade")
    return spark.read.schema(history.VERSIONS).parquet(folders[-1]) if folders else history.no_versions(spark)


def _store_versions(spark: SparkSession, root: str, name: str, versions: DataFrame) -> DataFrame:
    return materialize(spark, versions.coalesce(1), f"{root}/dim_localidade/{name}/attempt={uuid.uuid4().hex}")


def apply_location_delivery(spark: SparkSession, root: str, states: DataFrame, delivery: DataFrame, valid_from: dt.date) -> DataFrame:
    """Apply one delivery of state names and regions to the dimension stored under ``root``, and return it.

    Deliveries come in date order; one applied before changes nothing.
    """
    name = f"entrega={valid_from.isoformat()}"
    applied = [folder.split("/")[-2] for folder in committed_attempts(spark, f"{root}/dim_localidade")]
    if name not in applied:
        if applied and name < applied[-1]:
            raise ValueError(f"a delivery later than {valid_from} was applied before")
        _store_versions(spark, root, name, history.apply_delivery(stored_versions(spark, root), states, delivery, valid_from))
    return stored_versions(spark, root)


def load_location_history(
    spark: SparkSession, base_dir: str, deliveries: Sequence[tuple[dt.date, DataFrame]], target: str | None = None
) -> DataFrame:
    """Keep the state dimension's history and key the revenue fact by it; one row per version with its facts.

    Each delivery is a date and the states' ``sigla_uf, nome_uf, regiao`` valid from it.
    """
    root = target or job_dir(spark, "location-history", base_dir)
    scanned = scan_revenue(read_table(spark, base_dir, "revenue_wide"), read_table(spark, base_dir, "state_directory"))
    run = f"run-{uuid.uuid4().hex[:16]}"
    states = materialize(spark, scanned.select("sigla_uf").distinct().coalesce(1), f"{root}/states/{run}")
    for valid_from, delivery in sorted(deliveries, key=lambda d: d[0]):
        apply_location_delivery(spark, root, states, delivery, valid_from)
    versions = stored_versions(spark, root)
    fact = materialize(spark, history.versioned_fact(scanned, versions), f"{root}/fato_arrecadacao/{run}")
    return history.version_totals(versions, fact)


def stored_months(spark: SparkSession, root: str) -> DataFrame:
    """The revenue fact as stored under ``root`` by :func:`load_revenue_months`."""
    return read_landed(spark, f"{root}/fato_arrecadacao", FACT)


def extractions(spark: SparkSession, root: str) -> DataFrame:
    """One row per load under ``root``: source, time and version of the interface it came from."""
    return spark.read.schema(EXTRACTION).parquet(f"{root}/extracoes")


def _months(fact: DataFrame) -> dict[int, Row]:
    """Rows, sum and digest of each month; as many as the calendar has months."""
    digest = rows_digest(["SK_Localidade", "SK_Tributo", "valor"])
    rows = fact.groupBy("SK_Tempo").agg(F.count("*").alias("n_rows"), F.sum("valor").alias("valor"), digest.alias("digest"))
    return {row["SK_Tempo"]: row for row in rows.collect()}


def load_revenue_months(
    spark: SparkSession,
    revenue_wide: DataFrame,
    state_directory: DataFrame,
    root: str,
    loaded_at: dt.datetime | None = None,
    source: str = "revenue_wide",
    api_version: str = API_VERSION,
) -> DataFrame:
    """Load revenue into the fact stored under ``root``, writing only new and changed months; one row per month.

    States keep the keys of earlier loads.  Unchanged months keep their files
    and load time.  A row without a time key fails the load before it writes.
    """
    when = loaded_at or dt.datetime.now().replace(microsecond=0)
    scanned = scan_revenue(revenue_wide, state_directory)
    versions = stored_versions(spark, root)
    new = history.states_without_version(versions, scanned.select("sigla_uf", "nome_uf", "regiao").distinct())
    known = history.open_versions(versions, new, dt.date.fromisoformat(VALID_FROM))
    fact = lambda locations: clean_fact(revenue_fact(scanned, locations), when, source)
    current = _months(fact(known))
    if not new.isEmpty():
        number = len(committed_attempts(spark, f"{root}/dim_localidade"))
        known = _store_versions(spark, root, f"carga={number:06d}", known)
    before = _months(stored_months(spark, root))
    same = lambda month: month in before and before[month]["digest"] == current[month]["digest"]
    changed = [month for month in sorted(current) if not same(month)]
    if changed:
        results = write_together(spark, f"{root}/fato_arrecadacao", lambda: fact(known), "SK_Tempo", changed, gather=True)
        failed = [r.partition for r in results if r.status == FAILED]
        if failed:
            raise RuntimeError(f"could not load {', '.join(failed)}")
    write_parquet(spark.createDataFrame([(source, when, api_version)], EXTRACTION).coalesce(1), f"{root}/extracoes", "append")
    status = lambda month: UNCHANGED if month not in changed else REPLACED if month in before else WRITTEN
    report = [(m // 10000, m // 100 % 100, status(m), row["n_rows"], row["valor"]) for m, row in sorted(current.items())]
    return spark.createDataFrame(report, "ano int, mes int, status string, n_rows bigint, valor double")
