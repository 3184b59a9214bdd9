"""Deciles, concentration and decomposition of pay, and column descriptions, against plain Python."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from painel.codes import FEMALE, MALE
from painel.jobs import combined, labour
from painel.operators.profile import describe_columns
from painel.plans.labour.gold import contracts_by_sector, employment_balance
from painel.schemas import JOB_CONTRACTS
from tests.conftest import data_root


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
def test_deciles_are_pay_values_of_about_their_rank(spark, dataset):
    base = f"{data_root()}/{dataset}"
    pay = defaultdict(list)
    columns = ["sigla_uf", "ano", "setor", "sexo", "valor_remuneracao_media"]
    for *group, value in contracts_by_sector(labour.silver_jobs(spark, base)).select(columns).toPandas().itertuples(index=False):
        pay[tuple(group)].append(value)
    pay = {group: np.sort(values) for group, values in pay.items()}
    rows = labour.wage_gap_by_decile(spark, base).collect()
    assert len(rows) == 9 * len({group[:3] for group in pay})
    for r in rows:
        for sex, n, value in ((MALE, r["n_masculino"], r["salario_masculino"]), (FEMALE, r["n_feminino"], r["salario_feminino"])):
            values = pay.get((r["sigla_uf"], r["ano"], r["setor"], sex), [])
            assert n == len(values) and (value is None) == (n == 0)
            if n:
                less, up_to = np.searchsorted(values, value), np.searchsorted(values, value, side="right")
                assert less < up_to and less <= (r["decil"] / 10 + 0.01) * n and up_to >= (r["decil"] / 10 - 0.01) * n


def _contracts(spark, rows):
    """Active contracts ``(state, year, sex, age, schooling, industry code, pay)``."""
    return spark.createDataFrame([(ano, uf, sex, age, "x", code, pay, level, "1") for uf, ano, sex, age, level, code, pay in rows], JOB_CONTRACTS)


def test_latest_known_balance_equals_the_whole_balance(spark):
    base = f"{data_root()}/odd"
    keys = ["ano", "mes", "sigla_uf", "sexo", "faixa_etaria"]
    last = labour.employment_balance_as_of(spark, base).groupBy(keys).agg(F.max_by(F.struct("admissoes", "desligamentos", "saldo"), "corte").alias("now"))
    whole = employment_balance(labour.silver_movements(spark, base)).select(*keys, "admissoes", "desligamentos", "saldo")
    assert last.select(*keys, "now.*").exceptAll(whole).count() == 0 and last.count() == whole.count()


def test_columns_are_described(spark):
    df = spark.createDataFrame([(1, "a", 0.0), (2, "A", -0.0), (2, "", float("nan")), (None, None, 7.5)], "x int, `b c` string, v double")
    expected = {
        "x": ("int", 4, 1, 2, 1.0, 2.0, {"1", "2"}),
        "b c": ("string", 4, 1, 3, None, None, None),
        "v": ("double", 4, 1, 2, 0.0, 7.5, {"0.0", "7.5"}),
    }
    for r in describe_columns(df).collect():
        *measures, examples = expected[r["variavel"]]
        assert list(r)[2:8] == measures and (examples is None or set(r["exemplos"]) == examples)
        assert len(set(r["exemplos"])) == len(r["exemplos"]) <= 3
    nothing = describe_columns(df.limit(0)).collect()
    assert [tuple(r)[3:] for r in nothing] == [(0, 0, 0, None, None, [])] * 3


def test_variable_dictionary_of_the_tables(spark):
    base = f"{data_root()}/odd"
    jobs = labour.silver_jobs(spark, base).toPandas()
    rows = {r["variavel"]: r for r in combined.variable_dictionary(spark, base).where("tabela = 'normalize_jobs'").collect()}
    assert [r["variavel"] for r in sorted(rows.values(), key=lambda r: r["posicao"])] == list(jobs.columns)
    for name, r in rows.items():
        assert (r["n_linhas"], r["n_nulos"], r["n_distintos"]) == (len(jobs), jobs[name].isna().sum(), jobs[name].nunique())
