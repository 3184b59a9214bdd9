"""Shapes of the physical plans: scans, pushed filters, joins and Python use."""

import pytest

from painel.jobs import labour, revenue, survey
from painel.plans.labour import gold
from painel.plans.revenue import reports
from painel.plans.revenue.star import Star, join_star
from painel.sources.tables import read_table
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_join_free_star_equals_joined_star(spark, dataset):
    base = f"{data_root()}/{dataset}"
    s = Star(spark, read_table(spark, base, "revenue_wide"), read_table(spark, base, "state_directory"))
    joined = join_star(s.fact, s.dim_time, s.dim_location, s.dim_tax, s.calendar_rows)
    direct = s.joined().select(*joined.columns)
    assert joined.exceptAll(direct).count() == 0 and direct.exceptAll(joined).count() == 0


def test_gold_reports_scan_their_input_once_without_python(spark):
    base = f"{data_root()}/sf0.01"
    for df in (gold.wage_gap_by_sector(labour.silver_jobs(spark, base)),
               gold.employment_balance(labour.silver_movements(spark, base)),
               gold.occupation_distribution(labour.silver_jobs(spark, base))):
        text = plan(df)
        assert text.count("FileScan parquet") == 1
        assert "Python" not in text
        assert text.count("Exchange hashpartitioning") == 1


def test_revenue_reports_push_years_and_avoid_joins_of_fact_rows(spark):
    base = f"{data_root()}/sf0.01"
    for name in ("kpi_state_share", "dominant_tax", "olap_slice", "state_growth", "tax_volatility"):
        text = plan(getattr(revenue, name)(spark, base))
        assert "SortMergeJoin" not in text and "Python" not in text
    for name in ("kpi_state_share", "dominant_tax", "tax_volatility"):
        text = plan(getattr(revenue, name)(spark, base))
        assert "GreaterThanOrEqual(ano,2016)" in text and "LessThanOrEqual(ano,2024)" in text
    star = revenue.build_star(spark, base).joined()
    text = plan(reports.olap_slice(star))
    assert "EqualTo(sigla_uf,SP)" in text and "EqualTo(ano,2023)" in text


def test_only_gzip_bodies_go_through_python(spark):
    text = plan(survey.read_sidra(spark, f"{data_root()}/sf0.01"))
    assert text.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in text


def test_table_id_from_file_name(spark):
    from painel.functions import table_id_from_file_name

    df = spark.createDataFrame([("pnad_5436.json",), ("censo_10268",), ("pnad_7322.json.gz",), ("notes.txt",)], "f string")
    assert [r[0] for r in df.select(table_id_from_file_name("f")).collect()] == ["5436", "10268", "7322", None]


def test_large_yearly_limits_cut_rows_before_the_shuffle(spark):
    df = labour.limit_per_year(spark, f"{data_root()}/sf0.01", n=5000)
    lines = plan(df).splitlines()
    shuffle = max(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("WindowGroupLimit" in line for line in lines[shuffle:])
    assert df.groupBy("ano").count().where("count > 5000").isEmpty()
