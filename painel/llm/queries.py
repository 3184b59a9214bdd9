"""The text operators applied to whole tables: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.llm import bpe, chat, language, lexical, licenses, main_text, packing, quality, secrets, simhash, spelling, token_counts
from painel.llm.top_k import top_k
from painel.llm.vocabulary import tokenizer_file
from painel.session import run_dir
from painel.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document; ``base_failed`` marks short or repetitive texts."""
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.assess(_table(spark, base_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
    )


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and a digest of the spans."""
    found = secrets.findings(
        _table(spark, base_dir, "documents").select("doc_id", "text"), f"{run_dir(spark, 'secrets')}/ledger"
    )
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = F.array_join(F.transform("secret_spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what reads back: all turns, and the text to learn from."""
    joined = lambda parts: F.array_join(parts, "")
    learned = joined(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]))
    return (
        chat.format_conversations(turns)
        .withColumn("learned", learned)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))), 256).alias(
                "turns_sha256"
            ),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)
    return packing.pack(pieces, 2048)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode_documents(_table(spark, base_dir, "documents"), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    counted = token_counts.count_tokens(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its near-duplicate component (3 bits)."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, in 1/64 steps."""
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, base_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return top_k(vectors.where("id % 20 = 0"), vectors, k=20)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_pages(_table(spark, base_dir, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    dictionaries = language.learn(documents.where(~held_out))
    return language.identify(documents.select("doc_id", "text"), dictionaries).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item by its words, to find items that leaked into the corpus."""
    index = lexical.index_documents(_table(spark, base_dir, "documents"))
    return lexical.search(_table(spark, base_dir, "benchmark"), index, k=20)


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Words of at least five letters and three occurrences, each with its more frequent form one edit away and its root."""
    return spelling.group_variants(spelling.count_words(documents, least_letters=5, least_count=3))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """License names and notices of every document: how many names, where, which labels, and how much of a notice stands there."""
    names = F.filter("licenses", lambda span: span["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")
    starts = F.transform(names, lambda span: span["first_word"])
    return licenses.scan_licenses(_table(spark, base_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda span: span["covered"])), F.lit(0.0)).alias("score"),
    )
