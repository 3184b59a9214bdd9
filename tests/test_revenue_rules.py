"""Revenue star and reports on small hand-built tables, including odd rows.

Every revenue, directory and population row in this module is made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row

from painel.codes import TAX_COLUMNS
from painel.plans.revenue import reports
from painel.plans.revenue.star import Star, clean_fact
from painel.schemas import REVENUE_WIDE, STATE_DIRECTORY


def wide(spark, rows):
    """Rows of (ano, mes, sigla_uf, {tax: value})."""
    data = [(a, m, uf, *[taxes.get(t) for t in TAX_COLUMNS]) for a, m, uf, taxes in rows]
    return spark.createDataFrame(data, REVENUE_WIDE)


def directory(spark, rows=None):
    rows = rows or [(35, "SP", "São Paulo", "Sudeste"), (33, "RJ", "Rio de Janeiro", "Sudeste"),
                    (33, "RJ", "Rio de Janeiro", "Sudeste"), (41, "PR", "Paraná", "Sul")]
    return spark.createDataFrame(rows, STATE_DIRECTORY)


def star(spark, rows, dir_rows=None):
    return Star(spark, wide(spark, rows), directory(spark, dir_rows))


def test_fact_has_nine_rows_per_wide_row_and_keeps_nulls(spark):
    s = star(spark, [(2023, 1, "SP", {"irpf": 10.0, "cofins": 5.0}), (2023, 1, "SP", {"irpf": 10.0, "cofins": 5.0})])
    fact = s.fact.collect()
    assert len(fact) == 18
    assert sum(r["valor"] is None for r in fact) == 14
    clean = clean_fact(s.fact, dt.datetime(2024, 5, 1, 12, 0), "test").collect()
    assert sum(r["valor"] == 0.0 for r in clean) == 14
    assert {r["origem_extracao"] for r in clean} == {"test"}
    assert {r["SK_Tempo"] for r in clean} == {20230101}


def test_repeated_directory_rows_do_not_multiply_revenue(spark):
    s = star(spark, [(2023, 1, "RJ", {"irpf": 1.0})])
    rows = s.scanned.collect()
    assert len(rows) == 1 and rows[0]["nome_uf"] == "Rio de Janeiro"


def test_conflicting_directory_fails(spark):
    conflicting = [(35, "SP", "São Paulo", "Sudeste"), (35, "SP", "Sao Paulo", "Sul")]
    s = star(spark, [(2023, 1, "SP", {"irpf": 1.0})], conflicting)
    with pytest.raises(PySparkException):
        s.dim_location.collect()


def test_null_time_key_fails_the_clean_fact(spark):
    s = star(spark, [(2023, 13, "SP", {"irpf": 1.0})])
    with pytest.raises(PySparkException):
        clean_fact(s.fact, dt.datetime(2024, 1, 1), "test").collect()


def test_null_state_matches_its_dimension_row(spark):
    s = star(spark, [(2023, 1, None, {"irpf": 1.0}), (2023, 1, "SP", {"irpf": 2.0})])
    dims = {r["sigla_uf"]: r["SK_Localidade"] for r in s.dim_location.collect()}
    assert dims == {"SP": 1, None: 2}
    keys = {(r["SK_Localidade"], r["valor"]) for r in s.fact.collect() if r["valor"] is not None}
    assert keys == {(2, 1.0), (1, 2.0)}


def test_month_without_values_is_zero_in_reports_and_null_in_olap(spark):
    s = star(spark, [(2023, 1, "SP", {}), (2023, 2, "SP", {"irpf": 3.0})]).joined()
    seas = {r["mes"]: r["valor"] for r in reports.revenue_seasonality(s).collect()}
    drill = {r["mes"]: r["total"] for r in reports.olap_drilldown(s, 2023).collect()}
    assert seas == {1: 0.0, 2: 3.0}
    assert drill == {1: None, 2: 3.0}


def test_state_share_keeps_null_state_in_denominator(spark):
    s = star(spark, [(2023, 1, "SP", {"irpf": 60.0}), (2023, 1, None, {"irpf": 40.0})]).joined()
    out = reports.kpi_state_share(s).collect()
    assert [(r["posicao"], r["sigla_uf"], r["share_pct"]) for r in out] == [(1, "SP", 60.0)]


def _states(spark, totals):
    names = ["AA", "BB", "CC", "DD", "EE", "FF"]
    rows = [(2023, 1, names[i], {"irpf": float(v)}) for i, v in enumerate(totals)]
    dirs = [(i, names[i], f"State {i}", "R") for i in range(len(totals))]
    return star(spark, rows, dirs).joined()


def test_concentration_threshold(spark):
    out = reports.state_concentration(_states(spark, [40, 14, 13, 12, 11, 10])).collect()
    assert [(r["posicao"], r["sigla_uf"]) for r in out] == [(1, "AA"), (2, "BB")]
    assert reports.state_concentration(_states(spark, [60, 40])).count() == 0


def test_dominant_tax_tie_goes_to_first_label(spark):
    s = star(spark, [(2023, 1, "SP", {"irpf": 5.0, "cofins": 5.0, "ipi_fumo": 1.0})]).joined()
    out = reports.dominant_tax(s).collect()
    assert [(r["sigla_uf"], r["tributo_dominante"]) for r in out] == [("SP", "COFINS")]


def test_volatility(spark):
    rows = [(2023, m, "SP", {"irpf": v}) for m, v in [(1, 10.0), (2, 20.0), (3, 30.0), (4, None)]]
    rows.append((2023, 1, "SP", {"cofins": 7.0}))
    out = {r["descricao"]: r["cv"] for r in reports.tax_volatility(star(spark, rows).joined(), k=9).collect()}
    assert out["IRPF"] == pytest.approx(0.5)
    assert out["COFINS"] is None


def test_growth_needs_rows_in_both_years(spark):
    rows = [(2022, 1, "SP", {"irpf": 100.0}), (2023, 1, "SP", {"irpf": 110.0}), (2023, 1, "RJ", {"irpf": 5.0}),
            (2022, 1, "PR", {}), (2023, 1, "PR", {"irpf": 1.0})]
    out = {r["sigla_uf"]: r for r in reports.state_growth(star(spark, rows).joined()).collect()}
    assert out["SP"]["pct_growth"] == pytest.approx(10.0)
    assert out["RJ"]["valor_base"] is None and out["RJ"]["pct_growth"] is None
    assert out["PR"]["valor_base"] == 0.0 and out["PR"]["pct_growth"] is None
    assert [r["sigla_uf"] for r in sorted(out.values(), key=lambda r: r["posicao"])] == ["SP", "PR", "RJ"]


def test_beverage_weight_and_contrast(spark):
    rows = [(2023, 1, "SP", {"ipi_bebidas": 10.0, "irpf": 90.0}), (2023, 7, "SP", {"ipi_bebidas": 5.0, "irpf": 95.0}),
            (2023, 3, "SP", {"irpf": 1.0})]
    s = star(spark, rows).joined()
    w = {r["mes"]: r for r in reports.beverage_monthly_weight(s).collect()}
    assert w[1]["estacao"] == "Verão" and w[1]["peso_pct"] == pytest.approx(10.0)
    assert w[1]["data"] == dt.date(2023, 1, 1)
    assert w[3]["valor_bebidas"] == 0.0
    c = reports.beverage_season_contrast(reports.beverage_monthly_weight(s)).first()
    assert c["diferenca_pp"] == pytest.approx(5.0)


def test_per_capita_collapses_repeated_population(spark):
    s = star(spark, [(2023, 1, "SP", {"irpf": 100.0}), (2023, 1, "RJ", {"irpf": 50.0})]).joined()
    pop = spark.createDataFrame(
        [Row(ano=2023, sigla_uf="SP", populacao=10), Row(ano=2023, sigla_uf="SP", populacao=10),
         Row(ano=2023, sigla_uf="RJ", populacao=4), Row(ano=2023, sigla_uf="RJ", populacao=5)],
        "ano int, sigla_uf string, populacao bigint",
    )
    out = {r["sigla_uf"]: r for r in reports.kpi_per_capita(s, pop).collect()}
    assert out["SP"]["valor"] == 100.0 and out["SP"]["per_capita"] == 10.0
    assert out["RJ"]["populacao"] == 5 and out["RJ"]["per_capita"] == 10.0


def test_concentration_can_include_the_crossing_state(spark):
    out = reports.state_concentration(_states(spark, [40, 14, 13, 12, 11, 10]), include_crossing=True).collect()
    assert [r["sigla_uf"] for r in out] == ["AA", "BB", "CC"]
    assert [r["sigla_uf"] for r in reports.state_concentration(_states(spark, [60, 40]), include_crossing=True).collect()] == ["AA"]


def test_volatility_over_monthly_totals(spark):
    rows = [(2023, 1, "SP", {"irpf": 10.0}), (2023, 1, "RJ", {"irpf": 30.0}), (2023, 2, "SP", {"irpf": 20.0}),
            (2023, 2, "RJ", {"irpf": 20.0})]
    s = star(spark, rows, [(35, "SP", "São Paulo", "Sudeste"), (33, "RJ", "Rio de Janeiro", "Sudeste")]).joined()
    monthly = {r["descricao"]: r["cv"] for r in reports.tax_volatility(s, by_month=True).collect()}
    assert monthly["IRPF"] == 0.0
    assert {r["descricao"]: r["cv"] for r in reports.tax_volatility(s).collect()}["IRPF"] > 0
