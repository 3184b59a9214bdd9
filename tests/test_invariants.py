"""Invariants that must hold whatever the data and however it is partitioned."""

import pytest
from pyspark.sql import functions as F

from painel.plans.labour import gold, silver
from painel.plans.revenue import reports
from painel.plans.revenue.star import Star
from painel.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows


def same(a, b, name=""):
    """Equal rows, up to the last digits of sums taken in another order."""
    assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], name)


def _star(spark, base, parts=None):
    wide = read_table(spark, base, "revenue_wide")
    if parts:
        wide = wide.repartition(parts)
    return Star(spark, wide, read_table(spark, base, "state_directory")).joined()


def test_revenue_reports_do_not_depend_on_partitioning(spark):
    base = f"{data_root()}/sf0.01"
    one, many = _star(spark, base), _star(spark, base, 7)
    for report in (reports.kpi_state_share, reports.state_concentration, reports.dominant_tax,
                   reports.month_by_year_revenue, reports.kpi_total, reports.import_tax_share):
        same(report(one), report(many), report.__name__)


def test_labour_reports_do_not_depend_on_partitioning(spark):
    base = f"{data_root()}/sf0.01"
    contracts = read_table(spark, base, "job_contracts")
    a = gold.wage_gap_by_sector(silver.normalize_jobs(contracts))
    b = gold.wage_gap_by_sector(silver.normalize_jobs(contracts.repartition(9, "cbo_2002")))
    same(a, b)
    movements = read_table(spark, base, "job_movements")
    x = gold.employment_balance(silver.normalize_movements(movements))
    y = gold.employment_balance(silver.normalize_movements(movements.repartition(5)))
    same(x, y)


def test_drilldown_sums_to_rollup(spark):
    star = _star(spark, f"{data_root()}/sf0.01")
    rollup = {r["ano"]: r["total_nacional"] for r in reports.olap_rollup(star).collect()}
    for year in (2016, 2020, 2024):
        months = reports.olap_drilldown(star, year).agg(
            F.sum(F.col("total").cast("decimal(38,2)")).cast("double")).first()[0]
        assert months == pytest.approx(rollup[year])


def test_balance_identity_and_share_totals(spark):
    base = f"{data_root()}/odd"
    movements = silver.normalize_movements(read_table(spark, base, "job_movements"))
    only_unit = movements.where(F.col("saldo_movimentacao").isin(1, -1))
    bal = gold.employment_balance(only_unit)
    assert bal.where(F.col("saldo") != F.col("admissoes") - F.col("desligamentos")).count() == 0
    occ = gold.occupation_distribution(silver.normalize_jobs(read_table(spark, base, "job_contracts")))
    per_occ = occ.groupBy("ano", "sigla_uf", "cbo_2002").agg(
        F.sum("n_vinculos").alias("n"), F.max("total_vinculos").alias("t"), F.sum("share_pct").alias("s"))
    assert per_occ.where(F.col("n") != F.col("t")).count() == 0
    assert per_occ.where(F.abs(F.col("s") - 100) > 0.011).count() == 0


def test_fact_has_nine_rows_per_scanned_row(spark):
    base = f"{data_root()}/odd"
    star = Star(spark, read_table(spark, base, "revenue_wide"), read_table(spark, base, "state_directory"))
    assert star.fact.count() == 9 * star.scanned.count()
    assert star.joined().count() == 9 * star.scanned.count()
