"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.llm import language, packing, quality, secrets, simhash
from painel.llm.vocabulary import tokenizer_file
from painel.session import run_dir
from painel.sources.tables import table_path

SEQUENCE_TOKENS = 2048


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality.keep_good(docs)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; labels are learned from, not changed."""
    called = language.identify(docs.select(F.struct("*").alias("row"), "text"), language.learn(docs))
    return called.where("language.accepted").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one(docs, shingle_words=3, max_bits=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str, ledger: str | None = None) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows the new length.

    Texts that a lasting ``ledger`` (a folder) knows aren't scanned again.
    """
    found = secrets.findings(docs.select(F.struct("*").alias("row"), "text"), ledger or f"{run_dir(spark, 'secrets')}/ledger")
    # Named apart from "text": inside a lambda, Spark would take the new column of that name for the old one.
    clean = found.select(
        "row", (F.size("secret_spans") > 0).alias("changed"), secrets.redact(F.col("text"), F.col("secret_spans")).alias("redacted")
    )
    length = F.when(F.col("changed"), F.length("redacted").cast("long")).otherwise(F.col("row.n_chars"))
    new = {"text": F.col("redacted"), "n_chars": length}
    return clean.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, ledger: str | None = None) -> DataFrame:
    """All stages over ``documents``, each written to the shared work folder.

    ``ledger`` is the folder in which secret scans are remembered from run to run.
    """
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        options = {"ledger": ledger} if stage is redact_secrets else {}
        stage(spark, docs, sf_dir, **options).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
