"""End-to-end jobs: landing, publishing, exports, warehouse load, streaming."""

import os
import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from painel.jobs import labour, landing, publish
from painel.operators.sample import limit_per_group
from painel.plans.labour import gold, silver
from painel.schemas import JOB_MOVEMENTS, LANDED_CONTRACTS, LANDED_MOVEMENTS, MOVEMENT_COLUMNS, REVENUE_WIDE
from painel.sources.csv import read_yearly_csv
from painel.sources.landing import committed_attempts, land_partitions, read_landed
from painel.sources.sinks import read_csv, write_csv
from painel.sources.tables import read_table
from painel.streaming.movements import ingest_movements, latest_balance, maintain_employment_balance
from tests.conftest import data_root

MOVEMENT_NAMES = [c for c, _ in MOVEMENT_COLUMNS]


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_writes_skips_and_reports_empty(spark, scratch):
    base = f"{data_root()}/odd"
    first = landing.land_movement_years(spark, base, scratch, 2019, 2021, states=["SP", "RJ"])
    assert [(r.partition, r.status) for r in first] == [("ano=2019", "empty"), ("ano=2020", "written"), ("ano=2021", "written")]
    landed = read_landed(spark, f"{scratch}/caged-RJ-SP", LANDED_MOVEMENTS)
    src = read_table(spark, base, "job_movements").where(
        F.col("ano").between(2020, 2021) & F.col("sigla_uf").isin("SP", "RJ")
    ).select(*MOVEMENT_NAMES)
    assert same_multiset(landed, src)
    assert sum(r.n_rows for r in first) == src.count()
    again = landing.land_movement_years(spark, base, scratch, 2019, 2021, states=["SP", "RJ"])
    assert [r.status for r in again] == ["empty", "skipped", "skipped"]
    assert read_landed(spark, f"{scratch}/caged-RJ-SP", LANDED_MOVEMENTS).count() == src.count()


def test_landing_active_contracts_uses_exact_flag(spark, scratch):
    base = f"{data_root()}/odd"
    results = landing.land_contract_years(spark, base, scratch, test_year=2022)
    landed = read_landed(spark, f"{scratch}/rais", LANDED_CONTRACTS)
    src = read_table(spark, base, "job_contracts").where(
        (F.col("ano") == 2022) & F.col("sigla_uf").isin("PR", "SC", "RS") & (F.col("vinculo_ativo_3112") == "1")
    ).drop("vinculo_ativo_3112")
    assert [r.status for r in results] == ["written"]
    assert same_multiset(landed, src)


def test_failed_partition_does_not_stop_others_and_partial_attempt_is_redone(spark, scratch):
    rows = spark.createDataFrame([(1,), (2,)], "x int")

    def broken():
        raise RuntimeError("source unavailable")

    os.makedirs(f"{scratch}/t/p=stale/attempt=old/_temporary")
    results = land_partitions(spark, f"{scratch}/t", [("p=bad", broken), ("p=stale", lambda: rows), ("p=ok", lambda: rows)])
    assert [(r.partition, r.status, r.n_rows) for r in results] == [
        ("p=bad", "failed", 0), ("p=stale", "written", 2), ("p=ok", "written", 2)]
    assert len(committed_attempts(spark, f"{scratch}/t")) == 2


def test_survey_landing_keeps_header_and_skips_on_rerun(spark, scratch):
    base = f"{data_root()}/sf0.01"
    results = landing.land_survey_tables(spark, base, scratch)
    assert {r.partition: r.status for r in results} == {
        "tabela_id=4093": "written", "tabela_id=5436": "written", "tabela_id=7322": "written"}
    written = spark.read.json(f"{scratch}/pnad/tabela_id=5436/attempt=*")
    assert written.where(F.col("pos") == 0).count() == 1
    assert written.where(F.col("pos") > 0).count() == [r.n_rows for r in results if r.partition.endswith("5436")][0]
    assert all(r.status == "skipped" for r in landing.land_survey_tables(spark, base, scratch))
    census = landing.land_census_tables(spark, base, scratch)
    assert all(r.status == "written" and r.n_rows > 0 for r in census)


def test_labour_gold_refresh_manifest_and_rerun(spark, scratch):
    base = f"{data_root()}/odd"
    first = {r["theme"]: r for r in publish.labour_gold_refresh(spark, base, scratch).collect()}
    assert set(first) == {"Gap Salarial UF", "Gap Escolaridade", "Gap Setor", "Ocupacao", "Vagas Saldo"}
    expected = gold.employment_balance(silver.normalize_movements(read_table(spark, base, "job_movements"))).count()
    assert first["Vagas Saldo"]["status"] == "ok" and first["Vagas Saldo"]["n_rows"] == expected
    assert publish.published_gold(spark, scratch, "employment_balance").count() == expected
    second = {r["theme"]: r for r in publish.labour_gold_refresh(spark, base, scratch).collect()}
    assert second == first
    assert publish.published_gold(spark, scratch, "employment_balance").count() == expected


def test_gold_refresh_records_a_missing_table(spark, scratch):
    base = f"{data_root()}/odd"
    copy = f"{scratch}/tables"
    for name in ["job_movements", "job_contracts", "revenue_wide", "state_directory", "population"]:
        read_table(spark, base, name).write.parquet(f"{copy}/{name}.parquet")
    read_table(spark, base, "survey_payloads").where(F.col("tabela_id") != "5436").write.parquet(
        f"{copy}/survey_payloads.parquet")
    manifest = {r["gold_table"]: r for r in publish.labour_gold_refresh(spark, copy, f"{scratch}/out").collect()}
    assert manifest["wage_gap_by_state"]["status"] == "missing" and manifest["wage_gap_by_state"]["n_rows"] is None
    assert manifest["employment_balance"]["status"] == "ok"


def test_gold_refresh_without_a_source_hides_older_rows(spark, scratch):
    base = f"{data_root()}/odd"
    publish.labour_gold_refresh(spark, base, f"{scratch}/out")
    for name in ("job_movements", "survey_payloads"):
        read_table(spark, base, name).write.parquet(f"{scratch}/tables/{name}.parquet")
    manifest = publish.labour_gold_refresh(spark, f"{scratch}/tables", f"{scratch}/out").collect()
    assert {r["gold_table"] for r in manifest if r["status"] == "ok"} == {"wage_gap_by_state", "employment_balance"}
    assert publish.published_gold(spark, f"{scratch}/out", "occupation_distribution") is None


def test_reduced_landing_does_not_count_as_a_full_year(spark, scratch):
    base = f"{data_root()}/odd"
    assert landing.land_movement_years(spark, base, scratch, test_year=2021, limit=5)[0].n_rows == 5
    full = landing.land_movement_years(spark, base, scratch, test_year=2021)[0]
    assert full.status == "written" and full.n_rows > 5


def test_csv_export_round_trip(spark, scratch):
    base = f"{data_root()}/odd"
    occ = gold.occupation_distribution(silver.normalize_jobs(read_table(spark, base, "job_contracts")))
    n = write_csv(occ, f"{scratch}/occ")
    back = read_csv(spark, f"{scratch}/occ", occ.schema)
    assert n == occ.count() and same_multiset(back, occ)
    # Made-up rows for the test: codes with a leading zero, a trailing space, accents and nulls.
    odd_rows = spark.createDataFrame(
        [("012345", "Água e saneamento", None), ("012345 ", "Médio completo", 1.5), ("", None, 0.0)],
        "cbo_2002 string, setor string, v double")
    write_csv(odd_rows, f"{scratch}/odd_rows")
    write_csv(odd_rows, f"{scratch}/odd_rows")
    assert same_multiset(read_csv(spark, f"{scratch}/odd_rows", odd_rows.schema), odd_rows)


def test_export_gold_csv_counts(spark, scratch):
    base = f"{data_root()}/odd"
    counts = {r["gold_table"]: r["n_rows"] for r in publish.export_gold_csv(spark, base, scratch).collect()}
    assert set(counts) == {"wage_gap_by_state", "wage_gap_by_education", "wage_gap_by_sector",
                           "occupation_distribution", "employment_balance"}
    assert spark.read.option("header", True).csv(f"{scratch}/wage_gap_by_sector").count() == counts["wage_gap_by_sector"]


def test_warehouse_load_and_failure_on_null_time_key(spark, scratch):
    base = f"{data_root()}/odd"
    counts = {r["table_name"]: r["n_rows"] for r in publish.revenue_warehouse_load(spark, base, "painel_test").collect()}
    scanned = read_table(spark, base, "revenue_wide").where(F.col("ano").between(2016, 2024))
    assert counts["dim_tempo"] == 3653 and counts["dim_tributo"] == 9
    assert counts["fato_arrecadacao"] == 9 * scanned.count()
    assert counts["dim_localidade"] == scanned.select("sigla_uf").distinct().count()
    assert spark.table("painel_test.fato_arrecadacao").where(F.col("valor").isNull()).count() == 0
    bad = f"{scratch}/tables"
    for name in ["state_directory", "population"]:
        read_table(spark, base, name).write.parquet(f"{bad}/{name}.parquet")
    wrong_month = spark.createDataFrame([(2020, 13, "SP", *([1.0] * 9))], REVENUE_WIDE)
    read_table(spark, base, "revenue_wide").unionByName(wrong_month).write.parquet(f"{bad}/revenue_wide.parquet")
    with pytest.raises(PySparkException):
        publish.revenue_warehouse_load(spark, bad, "painel_test", loaded_at=dt.datetime(2024, 1, 1))
    assert spark.table("painel_test.fato_arrecadacao").count() == counts["fato_arrecadacao"]


def test_limit_per_year_properties(spark):
    base = f"{data_root()}/odd"
    rows = read_table(spark, base, "job_movements").select(*MOVEMENT_NAMES)
    out = labour.limit_per_year(spark, base, n=50)
    per_year = {r["ano"]: r["count"] for r in out.groupBy("ano").count().collect()}
    totals = {r["ano"]: r["count"] for r in rows.groupBy("ano").count().collect()}
    assert per_year == {y: min(50, c) for y, c in totals.items()}
    assert out.exceptAll(rows).count() == 0
    shuffled = limit_per_group(rows.repartition(7, "mes"), ["ano"], 50, fanout=3)
    assert same_multiset(out, shuffled)
    big = labour.limit_per_year(spark, base, n=10**6)
    assert same_multiset(big, rows)


def test_yearly_csv_aligned_by_header(spark, scratch):
    # Made-up files for the test: two header orders, integers written as floats, empty fields.
    os.makedirs(scratch, exist_ok=True)
    with open(f"{scratch}/caged_2020.csv", "w", encoding="utf-8") as f:
        f.write(",".join(MOVEMENT_NAMES) + "\n")
        f.write('2020,1,PR,1,41,7,012345 ,0161099,10,1,1500.5\n')
        f.write('2020,2,,3,,,"",,31,-1,\n')
    order = list(reversed(MOVEMENT_NAMES))
    with open(f"{scratch}/caged_2021.csv", "w", encoding="utf-8") as f:
        f.write(",".join(order) + "\n")
        values = dict(zip(MOVEMENT_NAMES, ["2021.0", "3.0", "SC", "1.0", "41.0", "9.0", "000123", "4711302", "10.0", "1.0", "2000"]))
        f.write(",".join(values[c] for c in order) + "\n")
    with open(f"{scratch}/rais_2021.csv", "w", encoding="utf-8") as f:
        f.write("ano\n2021\n")
    rows = sorted(read_yearly_csv(spark, scratch).collect(), key=lambda r: (r["ano"], r["mes"]))
    assert [tuple(r) for r in rows] == [
        (2020, 1, "PR", 1, 41, 7, "012345 ", "0161099", 10, 1, 1500.5),
        (2020, 2, None, 3, None, None, "", None, 31, -1, None),
        (2021, 3, "SC", 1, 41, 9, "000123", "4711302", 10, 1, 2000.0),
    ]


def _land_in_order(spark, base, folder, parts):
    rows = read_table(spark, base, "job_movements")
    cuts = rows.select(F.percentile_approx("data_carga", [i / parts for i in range(1, parts)])).first()[0]
    bounds = [None, *cuts, None]
    chunks = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("data_carga") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("data_carga") <= F.lit(hi))
        chunks.append(rows.where(cond))
    return chunks


def test_streaming_ingest_and_balance_resume_without_double_counting(spark, scratch):
    base = f"{data_root()}/odd"
    chunks = _land_in_order(spark, base, scratch, 4)
    landing_dir = f"{scratch}/landing"
    for chunk in chunks[:2]:
        chunk.write.mode("append").parquet(landing_dir)
    ingest_movements(spark, landing_dir, f"{scratch}/silver", f"{scratch}/ck1", files_per_batch=1).awaitTermination()
    maintain_employment_balance(spark, landing_dir, f"{scratch}/bal", f"{scratch}/ck2", files_per_batch=1).awaitTermination()
    for chunk in chunks[2:]:
        chunk.write.mode("append").parquet(landing_dir)
    ingest_movements(spark, landing_dir, f"{scratch}/silver", f"{scratch}/ck1", files_per_batch=1).awaitTermination()
    maintain_employment_balance(spark, landing_dir, f"{scratch}/bal", f"{scratch}/ck2", files_per_batch=1).awaitTermination()
    batch_silver = silver.normalize_movements(read_table(spark, base, "job_movements"))
    streamed = spark.read.parquet(f"{scratch}/silver").select(*batch_silver.columns)
    assert same_multiset(streamed, batch_silver)
    expected = gold.employment_balance(batch_silver)
    got = latest_balance(spark, f"{scratch}/bal", expected.schema)
    def rounded(df):
        return df.withColumn("salario_medio_admissao", F.round("salario_medio_admissao", 6))

    assert same_multiset(rounded(got), rounded(expected))


def test_silver_from_landed_years_prunes_by_path(spark, scratch):
    base = f"{data_root()}/odd"
    landing.land_movement_years(spark, base, scratch, 2020, 2022, states=["SP", "MG"])
    landing.land_contract_years(spark, base, scratch, 2020, 2022, states=["SP", "MG"])
    src = read_table(spark, base, "job_movements").where(
        (F.col("ano") == 2021) & F.col("sigla_uf").isin("SP", "MG"))
    got = labour.landed_silver_movements(spark, scratch, years=[2021], states=["SP", "MG"])
    assert same_multiset(got, silver.normalize_movements(src))
    jobs = labour.landed_silver_jobs(spark, scratch, states=["SP", "MG"])
    src_jobs = read_table(spark, base, "job_contracts").where(
        F.col("ano").between(2020, 2022) & F.col("sigla_uf").isin("SP", "MG"))
    assert same_multiset(jobs, silver.normalize_jobs(src_jobs))
    assert got.inputFiles() and all("/landed_ano=2021/" in f for f in got.inputFiles())


def test_balance_changelog_keeps_latest_row_per_group(spark, scratch):
    import datetime as dt

    from painel.schemas import JOB_MOVEMENTS

    # Made-up job-flow rows for the test: one hire in March 2024, then a late
    # separation for the same month declared in June and landed later.
    first = [(2024, 3, "PR", 1, 30, 7, "123456", "4711302", 10, 1, 2000.0, 202403, dt.datetime(2024, 4, 2))]
    late = [(2024, 3, "PR", 1, 30, 7, "123456", "4711302", 31, -1, 2500.0, 202406, dt.datetime(2024, 7, 5))]
    other = [(2024, 4, "SC", 3, 45, 9, "654321", "8411600", 10, 1, 3000.0, 202404, dt.datetime(2024, 7, 6))]
    landing_dir, out, ck = f"{scratch}/landing", f"{scratch}/bal", f"{scratch}/ck"
    spark.createDataFrame(first, JOB_MOVEMENTS).write.mode("append").parquet(landing_dir)
    maintain_employment_balance(spark, landing_dir, out, ck).awaitTermination()
    spark.createDataFrame(late + other, JOB_MOVEMENTS).write.mode("append").parquet(landing_dir)
    maintain_employment_balance(spark, landing_dir, out, ck).awaitTermination()
    expected = gold.employment_balance(silver.normalize_movements(spark.createDataFrame(first + late + other, JOB_MOVEMENTS)))
    changelog = spark.read.parquet(f"{out}/batch-0", f"{out}/batch-1")
    assert changelog.where((F.col("mes") == 3) & (F.col("sigla_uf") == "PR")).count() == 2
    got = {(r["mes"], r["sigla_uf"]): r for r in latest_balance(spark, out, expected.schema).collect()}
    assert (got[(3, "PR")]["admissoes"], got[(3, "PR")]["desligamentos"], got[(3, "PR")]["saldo"]) == (1, 1, 0)
    assert got[(3, "PR")]["salario_medio_admissao"] == 2000.0
    assert got[(4, "SC")]["admissoes"] == 1


def test_failed_batch_write_stops_the_balance_and_is_made_up_on_restart(spark, scratch):
    # Made-up hires: one file per month; the output folder is blocked by a file during the first run.
    row = (2024, 1, "PR", 1, 30, 7, "411005", "4711302", 10, 1, 1500.0, 202401, dt.datetime(2024, 2, 1))
    spark.createDataFrame([row], JOB_MOVEMENTS).coalesce(1).write.parquet(f"{scratch}/in")
    blocked = f"{scratch}/blocked"
    open(blocked, "w").close()
    with pytest.raises(Exception):
        maintain_employment_balance(spark, f"{scratch}/in", blocked, f"{scratch}/ck").awaitTermination()
    out = f"{scratch}/out"
    maintain_employment_balance(spark, f"{scratch}/in", out, f"{scratch}/ck", snapshot_every=1).awaitTermination()
    schema = gold.employment_balance(silver.normalize_movements(spark.createDataFrame([row], JOB_MOVEMENTS))).schema
    assert [r["admissoes"] for r in latest_balance(spark, out, schema).collect()] == [1]
    assert os.path.exists(f"{out}/snapshot-0/_SUCCESS")


def test_balance_stopped_after_a_snapshot_resumes_at_once(spark, scratch):
    # Made-up hires landed in two steps; the second batch's progress record is lost, as if the run had stopped before it.
    row = lambda month: (2024, month, "PR", 1, 30, 7, "411005", "4711302", 10, 1, 1500.0, 202401, dt.datetime(2024, 2, 1))
    source, out, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    run = lambda: maintain_employment_balance(spark, source, out, checkpoint, snapshot_every=1).awaitTermination()
    for month in (1, 2):
        spark.createDataFrame([row(month)], JOB_MOVEMENTS).coalesce(1).write.mode("append").parquet(source)
        run()
    for name in ("1", ".1.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    run()
    schema = gold.employment_balance(silver.normalize_movements(spark.createDataFrame([row(1)], JOB_MOVEMENTS))).schema
    assert sorted((r["mes"], r["admissoes"]) for r in latest_balance(spark, out, schema).collect()) == [(1, 1), (2, 1)]


def test_warehouse_load_replaces_tables_of_a_forgotten_catalog(spark):
    base = f"{data_root()}/odd"
    first = publish.revenue_warehouse_load(spark, base, "arrecadacao_test").collect()
    for name in publish.WAREHOUSE_TABLES:
        spark.sql(f"DROP TABLE arrecadacao_test.{name}")
    assert publish.revenue_warehouse_load(spark, base, "arrecadacao_test").collect() == first
