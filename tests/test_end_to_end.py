"""End-to-end checks on small tables, direct reports and reruns."""

import pytest
from pyspark.sql import functions as F

from painel.jobs import landing, publish, revenue
from painel.plans.labour import gold, silver
from painel.plans.revenue import reports
from painel.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows

def test_wage_gap_by_education_on_a_small_table(spark):
    # Made-up contracts: schooling codes 2 and 3 share a level, code 9 has only men, 12 is unknown.
    contracts = spark.createDataFrame(
        [
            (2022, "PR", 1, 30, 100.0, 2, "1"), (2022, "PR", 1, 41, 140.0, 3, "1"), (2022, "PR", 2, 35, 96.0, 2, "1"),
            (2022, "PR", 2, 35, 9999.0, 2, "0"), (2022, "PR", 9, 35, 9999.0, 2, "1"), (2022, "PR", 2, 35, None, 2, "1"),
            (2022, "SC", 1, 50, 300.0, 9, "1"),
        ],
        "ano int, sigla_uf string, sexo int, idade int, valor_remuneracao_media double,"
        " grau_instrucao_apos_2005 int, vinculo_ativo_3112 string",
    ).withColumns({"cbo_2002": F.lit("411005"), "cnae_2_subclasse": F.lit("4711302")})
    share = spark.createDataFrame([("Fund. incompleto", 48.5)], "escolaridade string, participacao_feminina_pct double")
    got = gold.wage_gap_by_education(silver.normalize_jobs(contracts), share).collect()
    assert sorted(tuple(r) for r in got) == [
        ("PR", 2022, "Fund. incompleto", 96.0, 120.0, 25.0, 48.5),
        ("SC", 2022, "Superior completo", None, 300.0, None, None),
    ]


def test_reports_refresh_writes_the_direct_reports(spark, scratch):
    base = f"{data_root()}/odd"
    counts = {r["report"]: r["n_rows"] for r in publish.revenue_reports_refresh(spark, base, scratch).collect()}
    assert len(counts) == 24
    star = revenue.build_star(spark, base).joined()
    population = read_table(spark, base, "population")
    direct = publish.revenue_report_frames(star, population)
    for name in ("kpi_state_share", "state_concentration", "dominant_tax", "kpi_per_capita_latest", "olap_dice"):
        written = spark.read.parquet(f"{scratch}/reports/{name}")
        assert counts[name] == written.count()
        assert_same_rows([tuple(r) for r in written.collect()], [tuple(r) for r in direct[name].collect()], name)
    again = {r["report"]: r["n_rows"] for r in publish.revenue_reports_refresh(spark, base, scratch).collect()}
    assert again == counts
    assert spark.read.parquet(f"{scratch}/reports/olap_dice").count() == counts["olap_dice"]


def test_run_sql_binds_parameters(spark):
    base = f"{data_root()}/sf0.01"
    out = publish.run_sql(spark, base, args={"ano_inicio": 2020, "ano_fim": 2020})
    by_region = {r["regiao"]: r["total"] for r in out.collect()}
    star = revenue.build_star(spark, base).joined()
    expected = {r["regiao"]: r["t"] for r in star.where("ano = 2020").groupBy("regiao").agg({"valor": "sum"})
                .withColumnRenamed("sum(valor)", "t").collect()}
    assert set(by_region) == set(expected)
    for k, v in expected.items():
        assert by_region[k] == pytest.approx(v, rel=1e-9)
    custom = publish.run_sql(spark, base, "SELECT COUNT(*) AS n FROM dim_tributo WHERE SK_Tributo <= :k", {"k": 3})
    assert custom.first()["n"] == 3


def test_collect_bronze_reports_every_partition_and_reruns_cleanly(spark):
    base = f"{data_root()}/odd"
    first = landing.collect_bronze(spark, base).collect()
    assert {r["source"] for r in first} == {"caged", "rais", "pnad", "censo"}
    assert {(r["source"], r["partition"]) for r in first} >= {("caged", "2020"), ("rais", "2025"), ("pnad", "5436"), ("censo", "10268")}
    assert all(r["status"] in ("written", "empty", "skipped") for r in first)
    second = landing.collect_bronze(spark, base).collect()
    assert all(r["status"] in ("skipped", "empty") and r["n_rows"] == 0 for r in second)
    assert len(second) == len(first)


def test_tax_volatility_default_matches_fact_rows(spark):
    star = revenue.build_star(spark, f"{data_root()}/odd").joined()
    out = reports.tax_volatility(star, k=9).collect()
    assert [r["posicao"] for r in out] == list(range(1, 10))


def test_collect_bronze_reports_each_partition_of_a_missing_source(spark, scratch):
    base = f"{data_root()}/odd"
    for name in ("job_movements", "survey_payloads"):
        read_table(spark, base, name).write.parquet(f"{scratch}/{name}.parquet")
    rows = landing.collect_bronze(spark, scratch).collect()
    assert [(r["partition"], r["status"]) for r in rows if r["source"] == "rais"] == [(str(y), "failed") for y in range(2020, 2026)]
    assert all(r["status"] in ("written", "empty") for r in rows if r["source"] != "rais")
