"""Landed data to reports, and reports over several labour sources."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from painel.codes import CENSUS_TABLES
from painel.jobs import combined as jobs
from painel.jobs import from_bronze, labour, landing, survey
from painel.plans.labour import combined, gold, turnover
from painel.plans.survey.slices import survey_slice
from painel.session import job_dir
from painel.sources.sinks import read_csv
from painel.sources.tables import read_table
from tests.oracle import assert_same_rows
from tests.survey_reference import census_rows


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_landed_survey_equals_source_cells_of_the_slice(spark, dataset, request):
    base = request.getfixturevalue(dataset)
    kept = survey_slice(read_table(spark, base, "survey_payloads")).select("payload_id", "pos")
    expected = survey.normalize_survey(spark, base).join(kept, ["payload_id", "pos"]).drop("payload_id", "pos")
    first = from_bronze.survey_silver_from_bronze(spark, base)
    assert first.count() > 0
    assert same_rows(first, expected)
    assert same_rows(from_bronze.survey_silver_from_bronze(spark, base), expected)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_census_cells_carry_their_own_classes(spark, dataset, request):
    base = request.getfixturevalue(dataset)
    rows = from_bronze.census_by_state_sex(spark, base).collect()
    found = Counter((*r[:8], tuple(tuple(c) for c in r["classes"]), r["valor"]) for r in rows)
    assert found == Counter(census_rows(base, CENSUS_TABLES))
    assert {(r["tabela_id"], *(c["classe"] for c in r["classes"])) for r in rows} == {
        ("10264", "Grupo de idade"), ("10266", "Cor ou raça"), ("10268", "Situação do domicílio"),
    }


def test_run_from_landed_data_equals_reports_on_the_same_states(spark, sf001):
    got = {(r["layer"], r["dataset"]): r["n_rows"] for r in from_bronze.labour_run_from_bronze(spark, sf001).collect()}
    south = F.col("sigla_uf").isin("PR", "SC", "RS")
    balance = gold.employment_balance(labour.silver_movements(spark, sf001).where(south & F.col("ano").between(2020, 2025)))
    sectors = gold.wage_gap_by_sector(labour.silver_jobs(spark, sf001).where(south & F.col("ano").between(2020, 2025)))
    assert len(got) == 13 and None not in got.values()
    assert got["gold", "employment_balance"] == balance.count()
    assert got["gold", "wage_gap_by_sector"] == sectors.count()
    assert got["bronze", "pnad"] == got["silver", "survey_silver_from_bronze"]
    assert got["bronze", "censo"] == got["silver", "census_by_state_sex"]
    ledger = read_csv(
        spark, f"{job_dir(spark, 'labour-from-bronze', sf001)}/_ledger",
        StructType.fromDDL("layer string, dataset string, n_rows bigint, path string"),
    )
    paths = {r["dataset"]: r["path"] for r in ledger.collect()}
    for name, expected in (("employment_balance", balance), ("wage_gap_by_sector", sectors)):
        written = spark.read.parquet(paths[name]).select(expected.columns).collect()
        assert_same_rows([tuple(r) for r in written], [tuple(r) for r in expected.collect()], name)
    again = from_bronze.labour_run_from_bronze(spark, sf001)
    assert {(r["layer"], r["dataset"]): r["n_rows"] for r in again.collect()} == got


def test_stock_series_carries_stock_with_flows(spark):
    stock = spark.createDataFrame(
        [("PR", "Feminino", 2020, 10), ("PR", "Feminino", 2021, 20), ("SC", "Feminino", 2021, 5), (None, "Feminino", 2020, 9)],
        "sigla_uf string, sexo string, ano int, estoque bigint",
    )
    flows = spark.createDataFrame(
        [("PR", "Feminino", 2020, 5, 100), ("PR", "Feminino", 2021, 2, 3), ("PR", "Feminino", 2022, 1, -4), ("RS", "Masculino", 2022, 2, 1)],
        "sigla_uf string, sexo string, ano int, mes int, saldo bigint",
    )
    rows = combined.job_stock_series(stock, flows).collect()
    at = {(r["sigla_uf"], r["ano"], r["mes"]): (r["estoque_estimado"], r["estoque_observado"]) for r in rows}
    assert len(rows) == 3 * 14
    assert at["PR", 2021, 1] == (10, None) and at["PR", 2021, 2] == (13, None) and at["PR", 2021, 12] == (13, 20)
    assert at["PR", 2022, 1] == (16, None) and at["PR", 2022, 2] == (16, None)
    assert at["SC", 2021, 12] == (0, 5) and at["SC", 2022, 2] == (5, None)
    assert at["RS", 2021, 12] == (0, 0) and at["RS", 2022, 2] == (1, None)
    assert combined.job_stock_series(stock.limit(0), flows).count() == 0


def test_turnover_relates_moves_to_the_jobs_before_them(spark):
    jobs = spark.createDataFrame(
        [("PR", "4711301", 2020)] * 10 + [("PR", None, 2020), (None, "4711301", 2020)], "sigla_uf string, cnae_2_subclasse string, ano int"
    )
    moves = spark.createDataFrame(
        [("PR", "4520001", 2021, 1, 1)] * 4 + [("PR", "4711301", 2021, 1, -1)] * 2 + [("PR", "4711301", 2021, 3, -1)] * 3
        + [("PR", "4711301", 2021, 3, None), ("SC", "4711301", 2021, 2, -1)],
        "sigla_uf string, cnae_2_subclasse string, ano int, mes int, saldo_movimentacao int",
    )
    stock, flows = turnover.sector_stock(jobs), turnover.sector_flows(moves)
    at = {(r["sigla_uf"], r["setor"], r["mes"]): tuple(r)[4:] for r in turnover.job_turnover(stock, flows).collect()}
    assert len(at) == 3 * 3
    assert at["PR", "Comércio", 1] == (10, 4, 2, 40.0, 20.0, 20.0)
    assert at["PR", "Comércio", 2] == (12, 0, 0, 0.0, 0.0, 0.0)
    assert at["PR", "Comércio", 3] == (12, 0, 3, 0.0, 25.0, 0.0)
    assert at["PR", "Desconhecido", 1] == (1, 0, 0, 0.0, 0.0, 0.0)
    assert at["SC", "Comércio", 2] == (0, 0, 1, None, None, None) and at["SC", "Comércio", 3] == (-1, 0, 0, None, None, None)
    assert turnover.job_turnover(stock.limit(0), flows).count() == 0


def test_consolidated_rows_join_survey_and_flows(spark):
    survey_rows = spark.createDataFrame(
        [
            ("5436", "5929", 41, 202003, "Masculino", 120.0), ("5436", "5935", 41, 202003, "Masculino", 130.0),
            ("5436", "5929", 41, 202003, "Feminino", 100.0), ("4093", "4092", 42, 202001, "Feminino", 7.0),
            ("4093", "4090", 43, 202001, "Feminino", 9.0), ("5436", "5929", 41, 202004, None, 1.0),
        ],
        "tabela_id string, variavel_cod string, uf_cod int, periodo int, sexo string, valor double",
    )
    flows = spark.createDataFrame(
        [
            (2020, 7, "PR", "Feminino", "25-29", 1, 10.0), (2020, 9, "PR", "Feminino", "30-39", 1, 20.0),
            (2020, 9, "PR", "Feminino", "30-39", -1, 90.0), (2020, 10, "PR", "Feminino", "30-39", None, 5.0),
            (2020, 9, "XX", "Feminino", "30-39", 1, 1.0), (2020, 9, "PR", "Feminino", None, 1, 1.0),
        ],
        "ano int, mes int, sigla_uf string, sexo string, faixa_etaria string, saldo_movimentacao int, salario_mensal double",
    )
    states = spark.createDataFrame(
        [(41, "PR", "Paraná", "Sul"), (41, "PR", "Paraná", "Sul"), (42, "SC", "Santa Catarina", "Sul")],
        "id_uf int, sigla string, nome string, regiao string",
    )
    got = combined.labour_consolidated(survey_rows, flows, states).collect()
    assert sorted(tuple(r) for r in got) == [
        (41, "Paraná", 2020, 3, "Feminino", 100.0, None, 25.0, 1, 15.0),
        (41, "Paraná", 2020, 3, "Masculino", 125.0, None, 25.0, None, None),
        (41, "Paraná", 2020, 4, "Feminino", None, None, None, 0, None),
        (42, "Santa Catarina", 2020, 1, "Feminino", None, 7.0, None, None, None),
    ]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_coverage_against_pandas(spark, dataset, request):
    base = request.getfixturevalue(dataset)
    got = jobs.source_coverage(spark, base).toPandas()
    states = set(pd.read_parquet(f"{base}/state_directory.parquet")["sigla"])
    assert len(got) == 3 * len(states) * 6
    flows = pd.read_parquet(f"{base}/job_movements.parquet")
    months = flows[flows["sigla_uf"].isin(states)].groupby(["sigla_uf", "ano"])["mes"].agg(["nunique", "size"])
    caged = got[(got["source"] == "caged") & (got["n_rows"] > 0)].set_index(["sigla_uf", "ano"])
    assert {k: (r["n_periodos"], r["n_rows"]) for k, r in caged.iterrows()} == {
        k: (r["nunique"], r["size"]) for k, r in months.iterrows()
    }
    right = {"pnad": 4, "caged": 12, "rais": 1}
    for r in got.itertuples():
        whole = "ausente" if r.n_periodos == 0 else "completo" if r.n_periodos == right[r.source] else "parcial"
        assert r.status == whole
