"""End-to-end jobs that publish: the labour Gold bundle, CSV exports, the
revenue reports and the revenue warehouse.

These replace their previous outputs (Spark's overwrite of the job's own
target), as a rerun must never append.  Intermediate layers are written once
and read back, so each source table is scanned once per job however many
reports read it.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from painel.jobs.revenue import report_population_conflicts
from painel.operators.quality import require_path
from painel.plans.labour import gold as labour_gold
from painel.plans.labour import silver as labour_silver
from painel.plans.revenue import reports
from painel.plans.revenue.star import Star, clean_fact
from painel.plans.survey import gold as survey_gold
from painel.plans.survey.silver import normalize_survey
from painel.session import job_dir, run_dir, shared_dir
from painel.sources.sinks import materialize, read_csv, write_csv, write_parquet
from painel.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

# Themes of the labour bundle and the Gold table each one publishes.
THEMES: list[tuple[str, str]] = [
    ("Gap Salarial UF", "wage_gap_by_state"),
    ("Gap Escolaridade", "wage_gap_by_education"),
    ("Gap Setor", "wage_gap_by_sector"),
    ("Ocupacao", "occupation_distribution"),
    ("Vagas Saldo", "employment_balance"),
]

MANIFEST = T.StructType(
    [
        T.StructField("theme", T.StringType()),
        T.StructField("gold_table", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)
COUNTS = T.StructType([T.StructField("name", T.StringType()), T.StructField("n_rows", T.LongType())])


# Independent writes submitted side by side: Spark schedules the jobs of
# several threads on the same executors, so small outputs do not queue.
CONCURRENT_WRITES = 8


def run_side_by_side(tasks: list[tuple[str, Callable[[], object]]], workers: int = CONCURRENT_WRITES) -> dict[str, object]:
    """Run independent Spark actions from a few threads; results (or errors) by name."""
    def attempt(fn):
        try:
            return fn()
        except Exception as exc:
            return exc

    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(attempt, fn) for name, fn in tasks}
        return {name: f.result() for name, f in futures.items()}


def _raise_first(results: dict[str, object]) -> None:
    for value in results.values():
        if isinstance(value, Exception):
            raise value


def _counts(spark: SparkSession, rows: list[tuple[str, int]], name_col: str) -> DataFrame:
    return spark.createDataFrame(rows, COUNTS).withColumnRenamed("name", name_col)


# Silver tables: the source of each and the plan that cleans it.
SILVER = {
    "pesquisa": ("survey_payloads", normalize_survey),
    "movimentacoes": ("job_movements", labour_silver.normalize_movements),
    "vinculos": ("job_contracts", labour_silver.normalize_jobs),
}


def silver_plan(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Silver table as a lazy plan over its source; fails if the source is missing."""
    source, clean = SILVER[name]
    require_path(spark, table_path(base_dir, source), f"landed table {source}")
    return clean(read_table(spark, base_dir, source))


def build_silver(spark: SparkSession, base_dir: str, root: str) -> dict[str, DataFrame | Exception]:
    """Write the three Silver tables under ``root``; each read back, or the error that stopped it."""

    def build(name: str) -> DataFrame:
        return materialize(spark, silver_plan(spark, base_dir, name), f"{root}/silver/{name}")

    return run_side_by_side([(name, lambda name=name: build(name)) for name in SILVER])


def gold_builders(
    silver: dict[str, DataFrame | Exception], schooling_share: Callable[[], DataFrame]
) -> dict[str, Callable[[], DataFrame]]:
    """The five Gold tables as deferred builds over the Silver tables.

    ``schooling_share`` gives women's survey share by schooling level.  A build whose Silver table could not be written raises that table's error.
    """

    def layer(name: str) -> DataFrame:
        value = silver[name]
        if isinstance(value, Exception):
            raise value
        return value

    def by_state() -> DataFrame:
        flags = survey_gold.sexes_present(layer("pesquisa")).first()
        if not (flags["has_male"] and flags["has_female"]):
            raise ValueError("the mean-wage survey table lacks one sex entirely")
        return survey_gold.wage_gap_by_state(layer("pesquisa"))

    def by_education() -> DataFrame:
        return labour_gold.wage_gap_by_education(layer("vinculos"), schooling_share())

    return {
        "wage_gap_by_state": by_state,
        "wage_gap_by_education": by_education,
        "wage_gap_by_sector": lambda: labour_gold.wage_gap_by_sector(layer("vinculos")),
        "occupation_distribution": lambda: labour_gold.occupation_distribution(layer("vinculos")),
        "employment_balance": lambda: labour_gold.employment_balance(layer("movimentacoes")),
    }


def _survey_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_gold.female_share_by_education(read_table(spark, base_dir, "survey_payloads"))


def labour_gold_refresh(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Silver tables, the five Gold tables and a themed bundle with its manifest.

    A Gold table that cannot be built is recorded as ``missing`` and the
    others are still published.  Each run publishes to a folder of its own,
    which the manifest names, so a missing table never shows older rows.
    """
    root = target or job_dir(spark, "labour", base_dir)
    run = f"{root}/gold/run-{uuid.uuid4().hex[:16]}"
    silver = build_silver(spark, base_dir, run)
    builders = gold_builders(silver, lambda: _survey_share(spark, base_dir))
    results = run_side_by_side(
        [(name, lambda name=name: write_parquet(builders[name](), f"{run}/{name}")) for _, name in THEMES]
    )
    manifest = []
    for theme, name in THEMES:
        if isinstance(results[name], Exception):
            log.error("Gold table %s could not be built: %s", name, results[name])
            manifest.append((theme, name, "missing", None))
        else:
            manifest.append((theme, name, "ok", results[name]))
    frame = spark.createDataFrame(manifest, MANIFEST)
    folder = F.when(F.col("status") == "ok", F.concat(F.lit(f"{run}/"), F.col("gold_table")))
    write_csv(frame.withColumn("path", folder).coalesce(1), f"{root}/gold/_manifest")
    return frame


def published_gold(spark: SparkSession, root: str, gold_table: str) -> DataFrame | None:
    """The current rows of a Gold table under ``root``, as its manifest names them; None if missing."""
    listed = read_csv(spark, f"{root}/gold/_manifest", T.StructType([*MANIFEST.fields, T.StructField("path", T.StringType())]))
    path = listed.where(F.col("gold_table") == gold_table).first()["path"]
    return spark.read.parquet(path) if path else None


def export_gold_csv(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Export the five labour Gold tables as UTF-8 CSV with a header, replacing earlier exports."""
    root = target or job_dir(spark, "export", base_dir)
    silver = {name: silver_plan(spark, base_dir, name) for name in SILVER}  # each report reads only its own columns
    builders = gold_builders(silver, lambda: _survey_share(spark, base_dir))
    results = run_side_by_side(
        [(name, lambda name=name: write_csv(builders[name](), f"{root}/{name}")) for name in builders]
    )
    _raise_first(results)
    return _counts(spark, [(name, results[name]) for name in builders], "gold_table")


REVENUE_REPORTS: list[str] = [
    "olap_slice", "olap_dice", "olap_rollup", "olap_drilldown", "kpi_total", "kpi_yoy_growth",
    "kpi_state_share", "kpi_tax_mix", "kpi_per_capita", "kpi_per_capita_latest",
    "revenue_seasonality", "top_states", "tax_ranking", "state_monthly_revenue", "state_growth",
    "import_tax_share", "ipi_seasonality", "state_concentration", "beverage_monthly_weight",
    "beverage_season_contrast", "dominant_tax", "most_dependent_states", "month_by_year_revenue",
    "tax_volatility",
]


def revenue_report_frames(star: DataFrame, population: DataFrame) -> dict[str, DataFrame]:
    """Every revenue report over one (persisted) star, with default parameters."""
    weights = reports.beverage_monthly_weight(star)
    dominant = reports.dominant_tax(star)
    out = {}
    for name in REVENUE_REPORTS:
        if name in ("kpi_per_capita", "kpi_per_capita_latest"):
            out[name] = getattr(reports, name)(star, population)
        elif name == "beverage_monthly_weight":
            out[name] = weights
        elif name == "beverage_season_contrast":
            out[name] = reports.beverage_season_contrast(weights)
        elif name == "dominant_tax":
            out[name] = dominant
        elif name == "most_dependent_states":
            out[name] = reports.most_dependent_states(dominant)
        else:
            out[name] = getattr(reports, name)(star)
    return out


def revenue_reports_refresh(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build the star once, then compute and write every revenue report.

    The joined star (fact with its dimension attributes, unfilled values) is
    written once and every report reads it back, instead of re-joining the
    star for each of the 24 reports.
    """
    root = target or job_dir(spark, "revenue", base_dir)
    star = Star(spark, read_table(spark, base_dir, "revenue_wide"), read_table(spark, base_dir, "state_directory"))
    joined = materialize(spark, star.joined(), f"{root}/star")
    report_population_conflicts(spark, base_dir)
    population = read_table(spark, base_dir, "population")
    frames = revenue_report_frames(joined, population)
    results = run_side_by_side(
        [(name, lambda name=name: write_parquet(frames[name].coalesce(1), f"{root}/reports/{name}")) for name in frames]
    )
    _raise_first(results)
    return _counts(spark, [(name, results[name]) for name in frames], "report")


WAREHOUSE_TABLES = ["dim_tempo", "dim_localidade", "dim_tributo", "fato_arrecadacao"]


def revenue_warehouse_load(
    spark: SparkSession,
    base_dir: str,
    database: str = "arrecadacao",
    loaded_at: dt.datetime | None = None,
    source: str = "revenue_wide",
) -> DataFrame:
    """Build the star and load its four tables into ``database``, replacing earlier copies.

    The published fact is staged first; its time-key check runs inside that
    staging job, so a null key fails the load before any table is replaced.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise ValueError(f"not a valid namespace name: {database!r}")
    when = loaded_at or dt.datetime.now().replace(microsecond=0)
    log.info("loading %s, extracted from %s at %s", database, source, when)
    root = job_dir(spark, "warehouse", base_dir)
    star = Star(spark, read_table(spark, base_dir, "revenue_wide"), read_table(spark, base_dir, "state_directory"))
    fact = materialize(spark, clean_fact(star.fact, when, source), f"{root}/_staging/fato_arrecadacao")
    location = f"{shared_dir(spark)}/painel/warehouse/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    tables = {
        "dim_tempo": star.dim_time,
        "dim_localidade": star.dim_location,
        "dim_tributo": star.dim_tax,
        "fato_arrecadacao": fact,
    }
    tables_dir = run_dir(spark, f"warehouse/{database}")
    counts = []
    for name in WAREHOUSE_TABLES:
        frame = tables[name]
        # A new path each time: data of an earlier session's catalog may lie where the table would go.
        frame.write.mode("overwrite").format("parquet").option("path", f"{tables_dir}/{name}").saveAsTable(f"{database}.{name}")
        counts.append((name, spark.table(f"{database}.{name}").count()))
    return _counts(spark, counts, "table_name")


DEFAULT_SQL = """
SELECT l.regiao, t.ano, SUM(f.valor) AS total
FROM fato_arrecadacao f
JOIN dim_tempo t ON f.SK_Tempo = t.SK_Tempo
JOIN dim_localidade l ON f.SK_Localidade = l.SK_Localidade
WHERE t.ano BETWEEN :ano_inicio AND :ano_fim
GROUP BY l.regiao, t.ano
"""


def register_star(spark: SparkSession, base_dir: str) -> Star:
    """Register the star's tables as temporary views under their warehouse names."""
    star = Star(spark, read_table(spark, base_dir, "revenue_wide"), read_table(spark, base_dir, "state_directory"))
    star.dim_time.createOrReplaceTempView("dim_tempo")
    star.dim_location.createOrReplaceTempView("dim_localidade")
    star.dim_tax.createOrReplaceTempView("dim_tributo")
    star.fact.createOrReplaceTempView("fato_arrecadacao")
    return star


def run_sql(
    spark: SparkSession,
    base_dir: str,
    query: str = DEFAULT_SQL,
    args: dict | None = None,
) -> DataFrame:
    """Run ad hoc SQL over the star's tables with bound (named) parameters.

    The default query totals revenue by region and year for 2016-2024.
    """
    register_star(spark, base_dir)
    return spark.sql(query, args=args if args is not None else {"ano_inicio": 2016, "ano_fim": 2024})
