"""The corpus pipeline end to end over small tables."""

import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_the_documents_table_and_packing_places_all_of_it(spark, scratch):
    base = f"{data_root()}/odd"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(f"{scratch}/{i}")
        out = spark.read.parquet(f"{scratch}/{i}")
        if i < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == columns and 0 < out.count() <= before, name
            docs, before = out, out.count()
    assert docs.where("length(text) <> n_chars").count() == 0
    assert docs.where("text rlike '[0-9a-f]{24}'").count() == 0
    assert out.select("doc_id").distinct().count() == before


def test_secret_scans_are_remembered_in_a_lasting_ledger(spark, scratch):
    # A made-up credential.
    docs = spark.createDataFrame([(1, "AKIA" + "Q" * 16, 20)], "doc_id int, text string, n_chars long")
    for _ in range(2):
        assert corpus_pipeline.redact_secrets(spark, docs, "", f"{scratch}/lasting").first()["text"] == "[SECRET]"
        assert spark.read.parquet(f"{scratch}/lasting").count() == 1
