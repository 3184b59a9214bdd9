"""Column expressions and operators on small hand-built rows, odd values included.

The rows are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from painel import functions as fn
from painel.operators.aggregate import least_squares, mean_of_rounded, rounded_mean, sex_breakdown, wage_gap


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, values, dtype, expr):
    df = one_col(spark, values, dtype).select(expr(F.col("v")).alias("out"))
    return [r["out"] for r in df.collect()]


def test_fold_accents(spark):
    out = apply(spark, ["Unidade da Federação (Código)", "Grande Região", "NÍVEL DE INSTRUÇÃO", None], "string", fn.fold_accents)
    assert out == ["unidade da federacao (codigo)", "grande regiao", "nivel de instrucao", None]


def test_parse_survey_value(spark):
    values = ["4529", "12,5", "-", "...", "X", "", "1.234,5", "1d", " 7 ", "x", "C", "NaN", "1e5", None]
    out = apply(spark, values, "string", fn.parse_survey_value)
    assert out == [4529.0, 12.5, None, None, None, None, None, None, 7.0, None, None, None, None, None]


def test_parse_survey_value_without_comma(spark):
    out = apply(spark, ["12,5", "12.5", "300"], "string", lambda c: fn.parse_survey_value(c, decimal_comma=False))
    assert out == [None, 12.5, 300.0]


def test_decode_sex_per_source(spark):
    assert apply(spark, [1, 2, 3, 9, None], "int", lambda c: fn.decode_sex(c, "caged")) == [
        "Masculino", None, "Feminino", None, None]
    assert apply(spark, [1, 2, 3, 9, None], "int", lambda c: fn.decode_sex(c, "rais")) == [
        "Masculino", "Feminino", None, None, None]
    assert apply(spark, ["4", "5", "6", None], "string", lambda c: fn.decode_sex(c, "sidra")) == [
        "Masculino", "Feminino", None, None]


def test_age_band(spark):
    ages = [0, 1, 17, 18, 24, 25, 59, 60, 120, 121, -3, None]
    assert apply(spark, ages, "int", fn.age_band) == [
        None, "<18", "<18", "18-24", "18-24", "25-29", "50-59", "60+", "60+", None, None, None]


def test_industry_section_ladder(spark):
    codes = ["0161099", "161099", "3400000", "8300000", "9900800", "XX00000", "", " 512345", "-112345",
             "3512345", "6812345", "8412345", "8512345", "9712345", "6712345", None]
    out = apply(spark, codes, "string", fn.industry_section)
    assert out == ["Agropecuária", "Ind. transformação", "Água e saneamento", "Saúde", "Outros",
                   "Desconhecido", "Desconhecido", "Ind. extrativa", "Agropecuária", "Eletricidade e gás",
                   "Imobiliário", "Adm. pública", "Educação", "Serv. domésticos", "Prof. e técnico",
                   "Desconhecido"]
    divisions = apply(spark, ["0161099", "XX1", " 5", "1.5"], "string", fn.industry_division)
    assert divisions == [1, None, 5, None]


def test_education_levels(spark):
    out = apply(spark, [1, 3, 9, 10, 11, 12, 80, None], "int", fn.education_from_rais)
    assert out == ["Analfabeto", "Fund. incompleto", "Superior completo", "Pós-graduação", "Pós-graduação",
                   None, None, None]
    assert apply(spark, ["120715", "120704", "99713"], "string", fn.education_from_sidra) == [
        "Médio completo", None, "Superior completo"]


def test_round_half_even_matches_tabular_rounding(spark):
    out = apply(spark, [0.125, 2.665, 8.345, -0.001, None], "double", fn.round_half_even)
    assert out == [0.12, 2.66, 8.35, 0.0, None]
    assert str(out[3]) == "0.0"


def test_period_spec_expansion(spark):
    specs = ["202003-202102", "2020-2022", "2020,2024", "2022-2020", "2022", "202101-202003"]
    out = apply(spark, specs, "string", fn.expand_period_spec)
    assert out == [[202003, 202004, 202101, 202102], [2020, 2021, 2022], [2020, 2024], [], [2022], []]


def test_period_label_and_state_label(spark):
    assert apply(spark, [202001, 202304], "int", fn.period_label) == ["T1 2020", "T4 2023"]
    assert apply(spark, [41, 42, 43, 35], "int", fn.state_label) == [
        "Paraná", "Santa Catarina", "Rio Grande do Sul", "35"]


def test_season_and_months(spark):
    assert apply(spark, [12, 1, 3, 6, 9, 13], "int", fn.season) == [
        "Verão", "Verão", "Outono", "Inverno", "Primavera", None]
    assert apply(spark, [1, 2, 12, 0], "int", fn.month_abbrev_pt) == ["Jan", "Fev", "Dez", None]


def test_wage_gap_rules(spark):
    rows = [
        ("a", "Masculino", 3000.0), ("a", "Masculino", 5000.0), ("a", "Feminino", 3200.0),
        ("only_men", "Masculino", 1000.0),
        ("zero_f", "Masculino", 10.0), ("zero_f", "Feminino", 0.0),
        ("unknown", None, 10.0),
    ]
    df = spark.createDataFrame(rows, "k string, sexo string, w double")
    out = {r["k"]: r for r in wage_gap(df, ["k"], "sexo", "w").collect()}
    assert out["a"]["gap_pct"] == 25.0
    assert out["only_men"]["gap_pct"] is None and out["only_men"]["salario_feminino"] is None
    assert out["zero_f"]["gap_pct"] is None
    assert "unknown" not in out


def test_sex_breakdown_shares_sum_to_100(spark):
    rows = [("a", "Masculino", 1.0)] * 2 + [("a", "Feminino", 4.0)] + [("b", "Feminino", 2.0)]
    df = spark.createDataFrame(rows, "k string, sexo string, w double")
    out = sex_breakdown(df, ["k"], "sexo", "w", with_gap=True).collect()
    a = {r["sexo"]: r for r in out if r["k"] == "a"}
    assert a["Masculino"]["n_vinculos"] == 2 and a["Feminino"]["total_vinculos"] == 3
    assert a["Masculino"]["share_pct"] == 66.67 and a["Feminino"]["share_pct"] == 33.33
    assert a["Masculino"]["gap_pct"] == a["Feminino"]["gap_pct"] == -75.0
    b = [r for r in out if r["k"] == "b"]
    assert len(b) == 1 and b[0]["share_pct"] == 100.0 and b[0]["gap_pct"] is None


def test_means_are_rounded_once(spark):
    mean = lambda values, fn: spark.createDataFrame([(v,) for v in values], "v double").agg(fn("v")).first()[0]
    assert mean([12.3450004], rounded_mean) == 12.35
    assert mean([0.125], rounded_mean) == 0.12
    assert mean([24.0, 24.01, None], mean_of_rounded) == 24.0
    assert mean([24.01, 24.02], mean_of_rounded) == 24.02
    assert mean([-1.0, -1.01], mean_of_rounded) == -1.0
    assert mean([None], mean_of_rounded) is None and mean([None], rounded_mean) is None


def test_amounts_below_a_cent_count(spark):
    rows = [("a", "Masculino", 0.004), ("a", "Masculino", 0.004), ("a", "Feminino", 10.125), ("a", "Feminino", 10.124)]
    out = wage_gap(spark.createDataFrame(rows, "k string, sexo string, w double"), ["k"], "sexo", "w").first()
    assert out["salario_masculino"] == pytest.approx(0.004) and out["salario_feminino"] == pytest.approx(10.1245)


def test_least_squares(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0), (None, 1.0)], "x double, y double")
    r = least_squares(df, "y", "x").first()
    assert r["n"] == 3 and r["slope"] == pytest.approx(2.0) and r["intercept"] == pytest.approx(1.0)
    assert r["r2"] == pytest.approx(1.0)
    flat = spark.createDataFrame([(1.0, 3.0), (1.0, 5.0)], "x double, y double")
    r = least_squares(flat, "y", "x").first()
    assert r["n"] == 2 and r["slope"] is None and r["r2"] is None


def test_pivot_sum_leaves_empty_cells_null(spark):
    from painel.operators.reshape import pivot_sum

    df = spark.createDataFrame([("SP", 2022, 1.0), ("SP", 2022, 2.0), ("RJ", 2023, None)], "uf string, ano int, v double")
    out = {r["uf"]: (r["2022"], r["2023"]) for r in pivot_sum(df, ["uf"], "ano", [2022, 2023], "v").collect()}
    assert out == {"SP": (3.0, None), "RJ": (None, None)}


def test_industry_section_optional_padding(spark):
    out = apply(spark, ["161099", "0161099", "XX"], "string", lambda c: fn.industry_section(c, pad=True))
    assert out == ["Agropecuária", "Agropecuária", "Desconhecido"]
