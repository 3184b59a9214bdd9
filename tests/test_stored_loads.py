"""Loads that keep stored data up to date: landed years, revenue months and the state dimension's versions."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from painel.jobs import landing, revenue_loads
from painel.jobs.revenue import build_star
from painel.operators.digest import group_digests
from painel.schemas import LANDED_MOVEMENTS, MOVEMENT_COLUMNS, REVENUE_WIDE
from painel.sources.landing import committed_attempts, land_together, read_landed, write_together
from painel.sources.tables import read_table, table_path
from tests.conftest import data_root
from tests.test_jobs import same_multiset

STATE = "sigla_uf string, nome_uf string, regiao string"


def _files(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*") if p.is_file()}


def test_digest_tells_rows_apart_in_any_order(spark):
    rows = [(1, "a", None), (1, None, "a"), (2, "b", "b")]
    digest = lambda rows: group_digests(spark.createDataFrame(rows, "k int, x string, y string"), ["k"]).collect()
    assert sorted(digest(rows)) == sorted(digest(rows[::-1]))
    assert digest(rows[:1]) != digest(rows[1:2])
    assert digest([rows[0]] * 2 + [rows[1]]) != digest([rows[0]] + [rows[1]] * 2)


def test_one_bad_year_of_a_joint_landing_stops_no_other(spark, scratch):
    rows = spark.createDataFrame([(2020, 1), (2020, 2), (2021, 3), (2022, 4)], "ano int, x int")
    build = lambda: rows.withColumn("x", F.when(F.col("ano") == 2021, F.raise_error(F.lit("unreadable"))).otherwise(F.col("x")).cast("int"))
    land = lambda build: [(r.status, r.n_rows) for r in land_together(spark, scratch, build, "ano", range(2020, 2024))]
    assert land(build) == [("written", 2), ("failed", 0), ("written", 1), ("empty", 0)]
    assert land(lambda: rows) == [("skipped", 0), ("written", 1), ("skipped", 0), ("empty", 0)]
    assert same_multiset(read_landed(spark, scratch, rows.schema), rows)
    # A year that can't be landed again keeps its earlier rows.
    again = write_together(spark, scratch, lambda: build().withColumn("ano", F.col("ano")), "ano", [2021, 2022])
    assert [r.status for r in again] == ["failed", "written"]
    assert same_multiset(read_landed(spark, scratch, rows.schema), rows)


def test_refresh_lands_changed_years_again_and_no_others(spark, scratch):
    movements = read_table(spark, f"{data_root()}/odd", "job_movements")
    names = [c for c, _ in MOVEMENT_COLUMNS]
    late = movements.where("ano = 2021 and sigla_uf = 'PR'").limit(1)
    states = {
        "first": movements.where("ano between 2020 and 2022"),
        "late": movements.where("ano between 2020 and 2022").union(late),  # equal to a row landed before
        "gone": movements.where("ano between 2021 and 2023"),
    }
    for name, rows in states.items():
        rows.write.parquet(table_path(f"{scratch}/{name}", "job_movements"))
    bronze = f"{scratch}/bronze"
    refresh = lambda name: {r["ano"]: r["status"] for r in landing.refresh_movement_years(spark, f"{scratch}/{name}", bronze, 2020, 2024).collect()}
    landed = lambda: read_landed(spark, f"{bronze}/caged", LANDED_MOVEMENTS)
    wanted = lambda name: states[name].where(F.col("sigla_uf").isin("PR", "SC", "RS")).select(names)

    assert refresh("first") == {2020: "written", 2021: "written", 2022: "written", 2023: "empty", 2024: "empty"}
    before = committed_attempts(spark, f"{bronze}/caged")
    assert refresh("late") == {2020: "unchanged", 2021: "replaced", 2022: "unchanged", 2023: "empty", 2024: "empty"}
    after = committed_attempts(spark, f"{bronze}/caged")
    assert [a == b for a, b in zip(before, after)] == [True, False, True]
    assert same_multiset(landed(), wanted("late"))
    files = _files(bronze)
    assert set(refresh("late").values()) == {"unchanged", "empty"} and _files(bronze) == files
    assert refresh("gone") == {2020: "replaced", 2021: "replaced", 2022: "unchanged", 2023: "written", 2024: "empty"}
    assert same_multiset(landed(), wanted("gone"))
    assert set(refresh("gone").values()) == {"unchanged", "empty"}


def _revenue(spark, rows):
    """Wide revenue rows of which only the first tax has a value."""
    return spark.createDataFrame([(*row, *[None] * 8) for row in rows], REVENUE_WIDE)


@pytest.fixture
def directory(spark):
    rows = [(41, "PR", "Paraná", "Sul"), (35, "SP", "São Paulo", "Sudeste"), (12, "AC", "Acre", "Norte")]
    return spark.createDataFrame(rows, "id_uf int, sigla string, nome string, regiao string")


def test_revenue_months_are_written_only_when_they_change(spark, scratch, directory):
    first = [(2020, 1, "SP", 1.0), (2020, 1, "PR", None), (2020, 2, "SP", 2.0)]
    later = [*first[1:], (2020, 1, "SP", 1.0), (2020, 3, "AC", 5.0), (2020, 2, None, 4.0)]
    load = lambda rows, day: [
        tuple(r) for r in revenue_loads.load_revenue_months(spark, _revenue(spark, rows), directory, scratch, dt.datetime(2024, 1, day)).collect()
    ]
    assert load(first, 1) == [(2020, 1, "written", 18, 1.0), (2020, 2, "written", 9, 2.0)]
    stored = {r["sigla_uf"]: r["SK_Localidade"] for r in revenue_loads.stored_versions(spark, scratch).collect()}
    january = _files(committed_attempts(spark, f"{scratch}/fato_arrecadacao")[0])
    assert load(later, 2) == [(2020, 1, "unchanged", 18, 1.0), (2020, 2, "replaced", 18, 6.0), (2020, 3, "written", 9, 5.0)]
    assert _files(committed_attempts(spark, f"{scratch}/fato_arrecadacao")[0]) == january
    assert {r[2] for r in load(later, 3)} == {"unchanged"}
    # Keys given earlier stay, new states come after them.
    keys = {r["sigla_uf"]: r["SK_Localidade"] for r in revenue_loads.stored_versions(spark, scratch).collect()}
    assert stored == {"PR": 1, "SP": 2} and keys == {**stored, "AC": 3, None: 4}
    fact = revenue_loads.stored_months(spark, scratch)
    assert {(r[0], r[1].day) for r in fact.select("SK_Tempo", "dt_carga").distinct().collect()} == {(20200101, 1), (20200201, 2), (20200301, 2)}
    loads = revenue_loads.extractions(spark, scratch).orderBy("data_coleta").collect()
    assert [tuple(r) for r in loads] == [("revenue_wide", dt.datetime(2024, 1, day), "v2") for day in (1, 2, 3)]


def test_revenue_without_a_month_fails_before_writing(spark, scratch, directory):
    with pytest.raises(PySparkException, match="time key"):
        revenue_loads.load_revenue_months(spark, _revenue(spark, [(2020, 1, "SP", 1.0), (2020, 13, "SP", 1.0)]), directory, scratch)
    assert not os.listdir(scratch)


def _history(spark, scratch, revenue, deliveries, directory):
    revenue.write.mode("overwrite").parquet(table_path(f"{scratch}/tables", "revenue_wide"))
    directory.write.mode("overwrite").parquet(table_path(f"{scratch}/tables", "state_directory"))
    dated = [(dt.date.fromisoformat(day), spark.createDataFrame(rows, STATE)) for day, rows in deliveries]
    return revenue_loads.load_location_history(spark, f"{scratch}/tables", dated, f"{scratch}/star")


def test_changed_states_get_versions_and_facts_find_theirs(spark, scratch, directory):
    # Made-up deliveries: Paraná changes its region and back, São Paulo its name; Acre is in none.
    parana, capital = ("PR", "Paraná", "Sul"), ("SP", "São Paulo", "Sudeste")
    deliveries = [
        ("2016-01-01", [parana, capital]),
        ("2020-03-01", [("PR", "Paraná", "Centro"), capital, ("XX", "elsewhere", "Sul")]),
        ("2022-01-01", [parana]),
        ("2023-01-01", [parana, ("SP", "SÃO PAULO", "Sudeste")]),
    ]
    revenue = _revenue(
        spark, [(2020, 2, "PR", 1.0), (2020, 3, "PR", 2.0), (2021, 12, "PR", 4.0), (2024, 1, "PR", None), (2022, 1, "SP", 8.0), (2020, 1, "AC", 16.0), (2020, 1, None, 32.0)]
    )
    load = lambda: sorted(tuple(map(str, r)) for r in _history(spark, scratch, revenue, deliveries, directory).collect())
    expected = [
        ("1", "AC", "None", "None", "2016-01-01", "9999-12-31", "1", "9", "16.0"),
        ("2", "PR", "Paraná", "Sul", "2016-01-01", "2020-02-29", "0", "9", "1.0"),
        ("3", "SP", "São Paulo", "Sudeste", "2016-01-01", "2022-12-31", "0", "9", "8.0"),
        ("4", "None", "None", "None", "2016-01-01", "9999-12-31", "1", "9", "32.0"),
        ("5", "PR", "Paraná", "Centro", "2020-03-01", "2021-12-31", "0", "18", "6.0"),
        ("6", "PR", "Paraná", "Sul", "2022-01-01", "9999-12-31", "1", "9", "0.0"),
        ("7", "SP", "SÃO PAULO", "Sudeste", "2023-01-01", "9999-12-31", "1", "0", "0.0"),
    ]
    assert load() == expected
    dimension = _files(f"{scratch}/star/dim_localidade")
    assert load() == expected and _files(f"{scratch}/star/dim_localidade") == dimension
    with pytest.raises(ValueError, match="later"):
        _history(spark, scratch, revenue, [("2021-01-01", [parana])], directory)
    with pytest.raises(Exception, match="two entries"):
        _history(spark, scratch, revenue, [("2024-01-01", [parana, ("PR", "Parana", "Sul")])], directory)
    assert load() == expected


def test_history_without_changes_gives_the_plain_dimension(spark, scratch):
    base = f"{data_root()}/odd"
    star = build_star(spark, base)
    states = star.dim_location.where("sigla_uf is not null").select("sigla_uf", "nome_uf", "regiao")
    report = revenue_loads.load_location_history(spark, base, [(dt.date(2016, 1, 1), states)], scratch)
    assert same_multiset(report.select(star.dim_location.columns), star.dim_location)
    assert report.agg(F.sum("n_fatos")).first()[0] == star.fact.count()
