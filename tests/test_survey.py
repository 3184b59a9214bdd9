"""Survey payload jobs against a plain-Python decoding of the same payloads."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from painel.jobs import survey
from painel.plans.survey import gold, slices
from painel.plans.survey.silver import normalize_survey
from painel.schemas import SURVEY_PAYLOADS
from painel.sources import sidra
from tests import survey_reference as ref
from tests.conftest import data_root
from tests.oracle import assert_same_rows

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_read_sidra_cells(spark, dataset):
    base = f"{data_root()}/{dataset}"
    expected = []
    for p in ref.payloads(base):
        for pos, cell in enumerate(p["rows"][1:], start=1):
            expected.append((p["payload_id"], pos, len(p["rows"]) - 1, tuple(sorted(cell.items())),
                             tuple(sorted(p["rows"][0].items()))))
    got = [
        (r["payload_id"], r["pos"], r["n_records"], tuple(sorted(r["cell"].items())), tuple(sorted(r["header"].items())))
        for r in survey.read_sidra(spark, base).collect()
    ]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_resolve_roles(spark, dataset):
    base = f"{data_root()}/{dataset}"
    expected = sorted((p["payload_id"], role, key) for p in ref.payloads(base) for role, key in ref.roles(p["rows"][0]).items())
    got = sorted((r["payload_id"], r["role"], r["source_key"]) for r in survey.resolve_sidra_columns(spark, base).collect())
    assert got == expected


@pytest.mark.parametrize("dataset", DATASETS)
def test_normalize_survey(spark, dataset):
    base = f"{data_root()}/{dataset}"
    df = survey.normalize_survey(spark, base)
    assert_same_rows([tuple(r) for r in df.collect()], ref.survey_rows(base), f"normalize_survey {dataset}")


@pytest.mark.parametrize("dataset", DATASETS)
def test_wage_gap_by_state(spark, dataset):
    base = f"{data_root()}/{dataset}"
    sums = defaultdict(lambda: {"Masculino": [], "Feminino": []})
    for row in ref.survey_rows(base):
        _, _, tabela, uf, uf_nome, _, _, periodo, _, sexo, _, _, valor = row
        if tabela == "5436" and valor is not None and uf is not None and uf_nome is not None and periodo is not None and sexo:
            sums[(uf, uf_nome, periodo)][sexo].append(valor)
    expected = []
    for (uf, nome, periodo), v in sums.items():
        f = sum(v["Feminino"]) / len(v["Feminino"]) if v["Feminino"] else None
        m = sum(v["Masculino"]) / len(v["Masculino"]) if v["Masculino"] else None
        gap = round((m - f) / f * 100, 2) if f and m is not None else None
        expected.append((uf, nome, periodo, f, m, gap))
    got = [tuple(r) for r in survey.wage_gap_by_state(spark, base).collect()]
    assert_same_rows(got, expected, f"wage_gap_by_state {dataset}")
    top = survey.wage_gap_extremes(spark, base).collect()
    assert [r["posicao"] for r in top] == list(range(1, 11))
    ranked = sorted(expected, key=lambda e: (e[5] is None, -(e[5] or 0), e[0], e[2]))[:10]
    assert [(r["uf_cod"], r["periodo"]) for r in top] == [(e[0], e[2]) for e in ranked]


@pytest.mark.parametrize("dataset", DATASETS)
def test_female_share_by_education(spark, dataset):
    base = f"{data_root()}/{dataset}"
    levels = {"18837": "Analfabeto", "120712": "Fund. incompleto", "120713": "Fund. completo",
              "120714": "Médio incompleto", "120715": "Médio completo", "99712": "Superior incompleto",
              "99713": "Superior completo"}
    sums = defaultdict(lambda: defaultdict(float))
    for p in ref.payloads(base):
        if p["tabela_id"] != "7322":
            continue
        r = ref.roles(p["rows"][0])
        for cell in p["rows"][1:]:
            if cell.get(r["variavel_cod"]) != "140" or cell.get(r["instrucao_cod"]) == "120704":
                continue
            v = ref.number(cell.get("V"), comma=False)
            sex = ref.SEX.get(cell.get(r["sexo_cod"]))
            level = levels.get(cell.get(r["instrucao_cod"]))
            if v is not None and sex and level:
                sums[level][sex] += v
                sums[level]["n_" + sex] += 1
    expected = [
        (lvl, round(s["Feminino"] / (s["Feminino"] + s["Masculino"]) * 100, 2) if (s["Feminino"] + s["Masculino"]) else None)
        for lvl, s in sums.items() if s["n_Feminino"] > 0
    ]
    got = [tuple(r) for r in survey.female_share_by_education(spark, base).collect()]
    assert_same_rows(got, expected, f"female_share {dataset}")


def test_period_spine(spark):
    base = f"{data_root()}/sf0.01"
    rows = survey.period_spine(spark, base).collect()
    per = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["tabela_id"], r["seq"])):
        per[r["tabela_id"]].append(r["periodo"])
    assert per["5436"][0] == 202001 and per["5436"][-1] == 202504 and len(per["5436"]) == 24
    assert per["7322"] == [2020, 2021, 2022, 2023, 2024]
    assert per["10264"] == [2022]
    assert "20000" not in per


def _payload(spark, payload_id, table, rows, file_name=None):
    import json
    body = json.dumps(rows, ensure_ascii=False).encode("utf-8")
    return spark.createDataFrame(
        [(payload_id, table, file_name or f"pnad_{table}.json", None, bytearray(body))], SURVEY_PAYLOADS
    )


def test_permuted_dimensions_give_the_same_roles(spark):
    # Made-up payloads for the test: the same cells with dimensions in two orders.
    first = [
        {"V": "Valor", "D1C": "Unidade da Federação (Código)", "D1N": "Unidade da Federação",
         "D2C": "Trimestre (Código)", "D3C": "Sexo (Código)"},
        {"V": "2.500,0", "D1C": "41", "D1N": "Paraná", "D2C": "202001", "D3C": "4"},
        {"V": "12,5", "D1C": "41", "D1N": "Paraná", "D2C": "202001", "D3C": "5"},
    ]
    second = [
        {"V": "Valor", "D1C": "Sexo (Código)", "D2C": "TRIMESTRE (CÓDIGO)", "D3N": "Unidade da Federação",
         "D3C": "Unidade da Federação (Código)"},
        {"V": " 2500 ", "D1C": "4", "D2C": "202001", "D3N": "Paraná", "D3C": "41"},
        {"V": "...", "D1C": "5", "D2C": "202001", "D3N": "Paraná", "D3C": "41"},
    ]
    payloads = _payload(spark, 1, "5436", first).unionByName(_payload(spark, 2, "5436", second))
    rows = normalize_survey(payloads).orderBy("payload_id", "pos").collect()
    assert [(r["uf_cod"], r["uf_nome"], r["periodo"], r["sexo"], r["valor"]) for r in rows] == [
        (41, "Paraná", 202001, "Masculino", None),
        (41, "Paraná", 202001, "Feminino", 12.5),
        (41, "Paraná", 202001, "Masculino", 2500.0),
        (41, "Paraná", 202001, "Feminino", None),
    ]


def test_header_only_payload_gives_no_cells(spark):
    # Made-up payload for the test: a header and no data cells.
    df = _payload(spark, 9, "5436", [{"V": "Valor", "D1C": "Sexo (Código)"}])
    assert sidra.read_sidra(df).count() == 0


def test_missing_sex_fails_wage_gap_by_state(spark):
    # Made-up payload for the test: only men in the mean-wage table.
    rows = [{"V": "Valor", "D1C": "Unidade da Federação (Código)", "D1N": "Unidade da Federação",
             "D2C": "Trimestre (Código)", "D3C": "Sexo (Código)"},
            {"V": "10", "D1C": "41", "D1N": "Paraná", "D2C": "202001", "D3C": "4"}]
    cells = normalize_survey(_payload(spark, 1, "5436", rows))
    with pytest.raises(ValueError):
        survey.check_both_sexes(cells)


def test_fixture_payload_for_schooling_share(spark):
    # Made-up payload for the test, in the layout of the regional schooling table.
    rows = [
        {"V": "Valor", "D1C": "Grande Região (Código)", "D1N": "Grande Região", "D2C": "Ano (Código)",
         "D3C": "Variável (Código)", "D4C": "Sexo (Código)", "D5C": "Nível de instrução (Código)"},
        {"V": "600", "D1C": "4", "D1N": "Sul", "D2C": "2020", "D3C": "140", "D4C": "4", "D5C": "120715"},
        {"V": "400", "D1C": "4", "D1N": "Sul", "D2C": "2020", "D3C": "140", "D4C": "5", "D5C": "120715"},
        {"V": "...", "D1C": "4", "D1N": "Sul", "D2C": "2021", "D3C": "140", "D4C": "5", "D5C": "120715"},
        {"V": "900", "D1C": "4", "D1N": "Sul", "D2C": "2020", "D3C": "140", "D4C": "5", "D5C": "120704"},
        {"V": "12,5", "D1C": "4", "D1N": "Sul", "D2C": "2020", "D3C": "140", "D4C": "5", "D5C": "99713"},
    ]
    out = gold.female_share_by_education(_payload(spark, 3, "7322", rows)).collect()
    assert [tuple(r) for r in out] == [("Médio completo", 40.0)]


def test_survey_slice_keeps_requested_cells(spark):
    base = f"{data_root()}/sf0.01"
    payloads = spark.read.schema(SURVEY_PAYLOADS).parquet(f"{base}/survey_payloads.parquet")
    got = slices.survey_slice(payloads).select("payload_id", "pos").collect()
    expected = set()
    quarters = {y * 100 + q for y in range(2020, 2026) for q in range(1, 5) if y * 100 + q <= 202504}
    for p in ref.payloads(base):
        r = ref.roles(p["rows"][0])
        for pos, cell in enumerate(p["rows"][1:], start=1):
            sex_ok = cell.get(r.get("sexo_cod")) in ("4", "5")
            per = ref.to_int(cell.get(r.get("periodo")))
            if p["tabela_id"] in ("4093", "5436"):
                keep = cell.get(r.get("uf_cod")) in ("41", "42", "43") and per in quarters and sex_ok
            elif p["tabela_id"] == "7322":
                keep = cell.get(r.get("regiao_cod")) == "4" and per in range(2020, 2025) and sex_ok
            else:
                keep = False
            if keep:
                expected.add((p["payload_id"], pos))
    assert {(r["payload_id"], r["pos"]) for r in got} == expected
    census = slices.census_slice(payloads).where(F.col("tabela_id") == "10264").count()
    assert census > 0


def test_census_level_is_chosen_per_table(spark):
    # Made-up census payloads for the test: one table in two payloads, only one with state cells.
    header = {"V": "Valor", "NC": "Nível Territorial (Código)", "D1C": "Ano (Código)", "D2C": "Sexo (Código)",
              "D3C": "Unidade da Federação (Código)"}
    national = [header, {"V": "1", "NC": "1", "D1C": "2022", "D2C": "4", "D3C": ""}]
    by_state = [header, {"V": "2", "NC": "3", "D1C": "2022", "D2C": "5", "D3C": "41"},
                {"V": "3", "NC": "1", "D1C": "2022", "D2C": "4", "D3C": ""}]
    other = [header, {"V": "4", "NC": "1", "D1C": "2022", "D2C": "4", "D3C": ""},
             {"V": "5", "NC": "1", "D1C": "2021", "D2C": "4", "D3C": ""}]
    payloads = (_payload(spark, 1, "10264", national, "censo_10264").unionByName(
        _payload(spark, 2, "10264", by_state, "censo_10264")).unionByName(
        _payload(spark, 3, "10266", other, "censo_10266")))
    kept = sorted((r["payload_id"], r["pos"]) for r in slices.census_slice(payloads).collect())
    assert kept == [(2, 1), (3, 1)]


def test_truncated_payload_fails_with_its_id(spark):
    # Made-up damaged downloads: a JSON array cut short, plain and gzip.
    import gzip

    whole = b'[{"V": "Valor"}, {"V": "1"}, {"V": "2"}]'
    for body in (whole[:-9], gzip.compress(whole)[:-12]):
        one = spark.createDataFrame([(77, "5436", "pnad_5436.json", None, bytearray(body))], SURVEY_PAYLOADS)
        with pytest.raises(Exception, match="payload does not parse: 77"):
            sidra.read_sidra(one).collect()


def test_payloads_are_read_once(spark):
    plan = sidra.read_sidra(spark.read.schema(SURVEY_PAYLOADS).parquet(f"{data_root()}/sf0.01/survey_payloads.parquet"))
    assert plan._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_inflated_bodies_are_handed_on_in_parts():
    import gzip

    import pyarrow as pa

    # Made-up bodies for the test: each inflates to 3 MB.
    whole = b" " * 3_000_000
    batch = pa.array([gzip.compress(whole), None, b"damaged", *[gzip.compress(whole)] * 4], pa.binary())
    parts = [part.to_pylist() for part in sidra.inflate_gzip.func(iter([batch]))]
    assert [body for part in parts for body in part] == [whole, None, b"", *[whole] * 4]
    assert max(sum(len(body or b"") for body in part) for part in parts) == 6_000_000


def test_large_payloads_keep_their_cells(spark):
    import gzip
    import json

    # Made-up payloads for the test, plain and gzip in turn, each padded to 3 MB.
    bodies = [json.dumps([{"V": "Valor"}, {"V": f"{i}" + " " * 3_000_000}]).encode() for i in range(6)]
    rows = [(i, "5436", "pnad_5436.json", None, bytearray(gzip.compress(b) if i % 2 else b)) for i, b in enumerate(bodies)]
    cells = sidra.read_sidra(spark.createDataFrame(rows, SURVEY_PAYLOADS).coalesce(1))
    got = cells.select("payload_id", F.trim(F.col("cell")["V"]), F.length(F.col("cell")["V"])).collect()
    assert sorted(tuple(r) for r in got) == [(i, str(i), 3_000_001) for i in range(6)]


def test_payloads_in_many_splits_are_distributed_before_inflating(spark):
    # Made-up payloads for the test, one a split.
    n = 2 * spark.sparkContext.defaultParallelism
    rows = [(i, "5436", "pnad_5436.json", None, bytearray(b'[{"V": "Valor"}, {"V": "%d"}]' % i)) for i in range(n)]
    cells = sidra.read_sidra(spark.createDataFrame(spark.sparkContext.parallelize(rows, n), SURVEY_PAYLOADS))
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(payload_id" in plan[plan.index("ArrowEvalPython"):]
    assert sorted((r["payload_id"], r["cell"]["V"]) for r in cells.collect()) == [(i, str(i)) for i in range(n)]
