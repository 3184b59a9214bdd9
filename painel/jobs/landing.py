"""Bronze landing of the labour job: job flows, active contracts, survey and census.

Each source lands one dataset per year (job flows, contracts) or per table
(survey, census) through :mod:`painel.sources.landing`, so reruns skip what is
landed, a stopped run resumes without duplicates and one failing partition does
not stop the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from painel.codes import (
    CENSUS_TABLES,
    DEFAULT_FIRST_YEAR,
    DEFAULT_LAST_YEAR,
    DEFAULT_STATE_CODES,
    DEFAULT_STATES,
    SURVEY_PERIODS,
)
from painel.operators.digest import group_digests
from painel.operators.sample import limit_per_group
from painel.plans.labour.bronze import scan_active_jobs, scan_movements
from painel.plans.survey.slices import census_slice, survey_slice
from painel.schemas import LANDED_CELLS, LANDED_MOVEMENTS, MOVEMENT_COLUMNS
from painel.session import job_dir
from painel.sources.landing import (
    EMPTY,
    FAILED,
    WRITTEN,
    LandingResult,
    land_partitions,
    land_together,
    read_landed,
    write_partition,
    write_together,
)
from painel.sources.tables import read_table

YEAR_STATUS = T.StructType(
    [
        T.StructField("ano", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def bronze_dir(spark: SparkSession, base_dir: str) -> str:
    """Default Bronze folder for the sources under ``base_dir``."""
    return job_dir(spark, "bronze", base_dir)


def landed_name(source: str, states: Sequence[str] = DEFAULT_STATES, limit: int | None = None) -> str:
    """Folder of a landed source.

    Reduced runs and other choices of states get folders of their own, so none
    of them counts as the default states' full years.
    """
    chosen = "" if set(states) == set(DEFAULT_STATES) else f"-{'-'.join(sorted(set(states)))}"
    return f"{source}{chosen}{f'-limit{limit}' if limit else ''}"


def _years(first_year: int, last_year: int, test_year: int | None) -> list[int]:
    return [test_year] if test_year is not None else list(range(first_year, last_year + 1))


def _land_years(
    spark: SparkSession, scan: Callable[[], DataFrame], root: str, years: list[int], limit: int | None
) -> list[LandingResult]:
    """Land the rows of ``scan()`` as one dataset per year, all missing years from one read."""

    def rows() -> DataFrame:
        return limit_per_group(scan(), ["ano"], limit) if limit else scan()

    return land_together(spark, root, rows, "ano", years)


def _year_frame(spark: SparkSession, results: list[LandingResult]) -> DataFrame:
    rows = [(int(r.partition.split("=")[1]), r.status, int(r.n_rows)) for r in results]
    return spark.createDataFrame(rows, YEAR_STATUS)


def land_movement_years(
    spark: SparkSession,
    base_dir: str,
    target: str | None = None,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
    test_year: int | None = None,
    states: Sequence[str] = DEFAULT_STATES,
    limit: int | None = None,
) -> list[LandingResult]:
    """Land job-flow rows per year for ``states``; returns one result per year."""
    root = f"{target or bronze_dir(spark, base_dir)}/{landed_name('caged', states, limit)}"

    def scan() -> DataFrame:
        return scan_movements(read_table(spark, base_dir, "job_movements"), first_year, last_year, states, test_year)

    return _land_years(spark, scan, root, _years(first_year, last_year, test_year), limit)


def land_contract_years(
    spark: SparkSession,
    base_dir: str,
    target: str | None = None,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
    test_year: int | None = None,
    states: Sequence[str] = DEFAULT_STATES,
    limit: int | None = None,
) -> list[LandingResult]:
    """Land contracts active on 31 December per year for ``states``."""
    root = f"{target or bronze_dir(spark, base_dir)}/{landed_name('rais', states, limit)}"

    def scan() -> DataFrame:
        return scan_active_jobs(read_table(spark, base_dir, "job_contracts"), first_year, last_year, states, test_year)

    return _land_years(spark, scan, root, _years(first_year, last_year, test_year), limit)


def land_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land job flows 2020-2025 for PR, SC and RS; one status row per year."""
    return _year_frame(spark, land_movement_years(spark, base_dir))


def land_active_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land active contracts 2020-2025 for PR, SC and RS; one status row per year."""
    return _year_frame(spark, land_contract_years(spark, base_dir))


UNCHANGED, REPLACED = "unchanged", "replaced"
REFRESH_STATUS = T.StructType(
    [
        T.StructField("ano", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_before", T.LongType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def refresh_movement_years(
    spark: SparkSession,
    base_dir: str,
    target: str | None = None,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
    states: Sequence[str] = DEFAULT_STATES,
) -> DataFrame:
    """Land again the job-flow years whose source rows changed since; one status row per year.

    Late declarations keep changing past years.  Landed and source rows are
    compared by a digest per year, so both are read once and only changed and
    new years are written.  A year whose write fails keeps its earlier rows.
    """
    root = f"{target or bronze_dir(spark, base_dir)}/{landed_name('caged', states)}"
    years = list(range(first_year, last_year + 1))
    columns = [c for c, _ in MOVEMENT_COLUMNS]

    def source() -> DataFrame:
        return scan_movements(read_table(spark, base_dir, "job_movements"), first_year, last_year, states)

    def digests(rows: DataFrame) -> dict[int, tuple[int, Decimal]]:
        return {row["ano"]: (row["n_rows"], row["digest"]) for row in group_digests(rows, ["ano"], columns).collect()}

    landed = digests(read_landed(spark, root, LANDED_MOVEMENTS, partitions=[f"ano={year}" for year in years]))
    current = digests(source())
    changed = [year for year in years if current.get(year) != landed.get(year)]
    filled = [year for year in changed if year in current]
    results = dict(zip(filled, write_together(spark, root, source, "ano", filled))) if filled else {}
    for year in set(changed) - set(filled):  # no rows any more
        nothing = lambda: spark.createDataFrame([], LANDED_MOVEMENTS)
        results[year] = write_partition(spark, root, f"ano={year}", nothing, even_empty=True)

    def report(year: int) -> tuple[int, str, int, int]:
        before = landed.get(year, (0, None))[0]
        if year not in results:
            return year, UNCHANGED if before else EMPTY, before, before
        if results[year].status == FAILED:
            return year, FAILED, before, before
        return year, REPLACED if before else WRITTEN, before, results[year].n_rows

    return spark.createDataFrame([report(year) for year in years], REFRESH_STATUS)


def _payload_tables(
    spark: SparkSession,
    base_dir: str,
    tables: Sequence[str],
    slicer,
    root: str,
) -> list[LandingResult]:
    def build(table: str) -> DataFrame:
        return slicer(read_table(spark, base_dir, "survey_payloads").where(F.col("tabela_id") == table))

    parts = [(f"tabela_id={t}", lambda t=t: build(t)) for t in tables]
    return land_partitions(spark, root, parts, fmt="json", count_when=F.col("pos") > 0, reuse=True)


def land_survey_tables(
    spark: SparkSession,
    base_dir: str,
    target: str | None = None,
    state_codes: Sequence[str] = DEFAULT_STATE_CODES,
) -> list[LandingResult]:
    """Land the survey slices, one raw JSON dataset per table, header included."""
    root = f"{target or bronze_dir(spark, base_dir)}/pnad"
    return _payload_tables(
        spark, base_dir, list(SURVEY_PERIODS), lambda p: survey_slice(p, state_codes, with_header=True), root
    )


def land_census_tables(
    spark: SparkSession, base_dir: str, target: str | None = None
) -> list[LandingResult]:
    """Land the 2022 census slices, one raw JSON dataset per table, header included."""
    root = f"{target or bronze_dir(spark, base_dir)}/censo"
    return _payload_tables(spark, base_dir, CENSUS_TABLES, lambda p: census_slice(p, with_header=True), root)


def _landed_cells(spark: SparkSession, results: list[LandingResult]) -> DataFrame:
    paths = [r.path for r in results if r.path]
    if not paths:
        return spark.createDataFrame([], LANDED_CELLS)
    return spark.read.schema(LANDED_CELLS).json(paths).where(F.col("pos") > 0)


def land_survey_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the survey slices; returns the data cells this run landed."""
    return _landed_cells(spark, land_survey_tables(spark, base_dir))


def land_census_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the census slices; returns the data cells this run landed."""
    return _landed_cells(spark, land_census_tables(spark, base_dir))


COLLECT_STATUS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("partition", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def collect_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land all four sources; one status row per requested partition, ``failed`` where its source is missing."""
    steps = [
        ("caged", land_movement_years),
        ("rais", land_contract_years),
        ("pnad", land_survey_tables),
        ("censo", land_census_tables),
    ]

    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        outcomes = [(source, pool.submit(step, spark, base_dir)) for source, step in steps]
        rows = [
            (source, r.partition.split("=", 1)[1], r.status, int(r.n_rows))
            for source, future in outcomes
            for r in future.result()
        ]
    return spark.createDataFrame(rows, COLLECT_STATUS)
