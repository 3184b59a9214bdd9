"""Ranked lexical search: an inverted index in shards, scored one term at a time.

Documents are indexed once, in shards of bounded size.  For each query a shard
adds up scores term by term, rarest first.  As soon as the remaining terms
together can't lift a new document to the k-th best score so far, no more
documents are taken up; those already there are scored to the end, exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from painel.session import run_dir

#: Postings (a term in a document) after which a shard is closed; one document is never split.
SHARD_POSTINGS = 1_000_000
#: Query terms in one block, on average.
BLOCK_TERMS = 200_000
FAN_IN = 32

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bytes of UTF-8 text to bytes of terms: ASCII other than letters and digits separates terms.
TERM_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() and not chr(b).isupper() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)
SHARD = (
    "n_words bigint, doc_ids array<bigint>, doc_words array<bigint>,"
    " terms array<string>, n_docs array<bigint>, docs array<int>, counts array<bigint>"
)


def terms_of(text: Column) -> Column:
    """The terms of a text: runs of letters, digits and characters beyond ASCII, A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return F.regexp_extract_all(lowered, F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"))


class _Shard:
    """Postings of some documents, collected in document order."""

    def __init__(self):
        self.doc_ids, self.doc_words, self.numbers = [], [], {}
        self.docs, self.terms, self.counts = [], [], []

    def add(self, doc_id: int, words: list[bytes]) -> None:
        found = Counter(words)
        numbers = self.numbers
        self.terms.extend([numbers.setdefault(term, len(numbers)) for term in found])
        self.counts.extend(found.values())
        self.docs.extend([len(self.doc_ids)] * len(found))
        self.doc_ids.append(doc_id)
        self.doc_words.append(len(words))

    def batch(self) -> pa.RecordBatch:
        terms = np.array(self.terms, np.int32)
        order = np.argsort(terms, kind="stable")
        columns = [
            pa.array(self.doc_ids, pa.int64()),
            pa.array(self.doc_words, pa.int64()),
            pa.array(list(self.numbers), pa.string()),
            pa.array(np.bincount(terms, minlength=len(self.numbers)), pa.int64()),
            pa.array(np.array(self.docs, np.int32)[order]),
            pa.array(np.array(self.counts, np.int64)[order]),
        ]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
        names = ["n_words", "doc_ids", "doc_words", "terms", "n_docs", "docs", "counts"]
        return pa.RecordBatch.from_arrays([pa.array([sum(self.doc_words)], pa.int64()), *lists], names)


def index_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """An inverted index of ``documents``: one row per shard, in whole texts and with all terms.

    Written to the shared work folder, so any number of searches may read it.
    Null and blank texts, which hold no term, and rows without a key are left
    out; each of several rows with one key is a document of its own.
    """
    source = documents.where(F.col(key).isNotNull() & F.col(text).isNotNull())
    path = f"{run_dir(documents.sparkSession, 'lexical')}/index"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_py().encode().translate(TERM_BYTES).split()
                if words:
                    shard.add(doc_id, words)
                if len(shard.docs) >= shard_postings:
                    yield shard.batch()
                    shard = _Shard()
        if shard.doc_ids:
            yield shard.batch()

    shards = source.select(F.col(key).cast("bigint"), text).mapInArrow(build, SHARD)
    # Parquet buffers and reads back whole row groups, so each holds one shard, however many a task writes.
    shards.write.option("parquet.block.row.count.limit", 1).parquet(path)
    return documents.sparkSession.read.schema(SHARD).parquet(path)


def weigh_queries(queries: DataFrame, index: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Query terms with their weights, packed into one row per block of queries.

    A term's weight is ``floor(1000 * ln((2 N + 2) / (2 df + 1)))`` for ``df`` of
    ``N`` documents, times its occurrences in the query.
    """
    terms = queries.select(F.col(key).cast("bigint").alias("item"), F.explode(terms_of(F.col(text))).alias("term"))
    wanted = terms.groupBy("item", "term").agg(F.count("*").alias("repeats"))
    held = (
        index.select(F.inline(F.arrays_zip("terms", "n_docs")))
        .withColumnRenamed("terms", "term")
        .join(wanted.select("term").distinct(), "term")
        .groupBy("term")
        .agg(F.sum("n_docs").alias("df"))
    )
    totals = index.agg(F.sum(F.size("doc_ids")).alias("n"), F.sum("n_words").alias("l")).first()
    n, length = totals["n"] or 0, totals["l"] or 0
    weight = F.floor(1000 * F.ln(F.lit(2.0 * n + 2) / (2 * F.col("df") + 1))) * F.col("repeats")
    blocks = max(1, wanted.count() // BLOCK_TERMS)
    return (
        wanted.join(held, "term")
        .groupBy(F.pmod(F.hash("item"), F.lit(blocks)).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("item", "term", weight.alias("weight")))).alias("entry"))
        .select("block", "entry.item", "entry.term", "entry.weight", F.lit(n).alias("n"), F.lit(length).alias("l"))
    )


class _Postings:
    """One shard's postings with what each adds to a score per unit of term weight."""

    def __init__(self, shard: dict[str, pa.Array], n: int, length: int):
        self.doc_ids = shard["doc_ids"].to_numpy(zero_copy_only=False)
        self.terms = shard["terms"]
        self.docs = shard["docs"].to_numpy(zero_copy_only=False)
        counts = shard["counts"].to_numpy(zero_copy_only=False)
        words = shard["doc_words"].to_numpy(zero_copy_only=False)
        long = 75 + 25 * words * n // length
        self.gains = 1_000_000_000 * counts // (1000 * counts + 12 * long[self.docs])
        self.ends = np.cumsum(shard["n_docs"].to_numpy(zero_copy_only=False))
        self.starts = np.concatenate(([0], self.ends[:-1]))
        self.most = np.maximum.reduceat(self.gains, self.starts)
        self.scores = np.zeros(len(self.doc_ids), np.int64)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best, and their scores; none of them scores below ``least``.

        ``terms`` are positions in this shard's list of terms.
        """
        order = np.argsort(self.ends[terms] - self.starts[terms], kind="stable")
        terms, weights = terms[order], weights[order]
        bounds = weights * self.most[terms]
        left = np.concatenate((np.cumsum(bounds[::-1])[::-1][1:], [0]))  # what the terms after each can add at most
        scores, alive = self.scores, None
        for term, weight, more in zip(terms.tolist(), weights.tolist(), left.tolist()):
            docs, gains = self.docs[self.starts[term] : self.ends[term]], self.gains[self.starts[term] : self.ends[term]]
            if alive is None:
                scores[docs] += weight * gains
                if len(scores) >= k:
                    least = max(least, int(np.partition(scores, -k)[-k]))
                if more < least:  # a document not seen yet stays below: take up no more
                    alive = np.flatnonzero(scores + more >= least)
            else:
                at = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
                hit = docs[at] == alive
                scores[alive[hit]] += weight * gains[at[hit]]
                if len(alive) >= k:
                    least = max(least, int(np.partition(scores[alive], -k)[-k]))
                alive = alive[scores[alive] + more >= least]
        if alive is None:
            alive = np.flatnonzero(scores >= max(least, 1))
        alive = alive[scores[alive] > 0]
        found = self.doc_ids[alive], scores[alive]
        scores[:] = 0
        return found


def search(queries: DataFrame, index: DataFrame, k: int = 20, key: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each query, equal scores by ``doc_id``.

    Only scores above 0 count, so a query without a known term (null and empty
    ones included) has no rows.  Rows of ``queries`` with one key are one query.
    Each task merges the lists of its shards, so it passes on ``k`` rows a query.
    """
    blocks = weigh_queries(queries, index, key, text)
    path = f"{run_dir(queries.sparkSession, 'lexical')}/queries"
    blocks.write.parquet(path)
    blocks = queries.sparkSession.read.schema(blocks.schema).parquet(path)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int | None, tuple[np.ndarray, np.ndarray]] = {}
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                cells = {name: batch.column(name)[row] for name in batch.schema.names}
                postings = _Postings(
                    {name: cells[name].values for name in ("doc_ids", "doc_words", "terms", "n_docs", "docs", "counts")},
                    cells["n"].as_py(),
                    cells["l"].as_py(),
                )
                known = pc.index_in(cells["term"].values, value_set=postings.terms)
                known = pc.fill_null(known, -1).to_numpy(zero_copy_only=False)
                weights = cells["weight"].values.to_numpy(zero_copy_only=False)
                items = cells["item"].values.to_pylist()
                cuts = [0, *(i for i in range(1, len(items)) if items[i] != items[i - 1]), len(items)]
                for start, end in zip(cuts, cuts[1:]):
                    held = known[start:end] >= 0
                    if held.any():
                        ids, scores = best.get(items[start], nothing)
                        least = int(scores[-1]) if len(scores) == k else 0
                        more = postings.best(known[start:end][held], weights[start:end][held], k, least)
                        ids, scores = np.concatenate((ids, more[0])), np.concatenate((scores, more[1]))
                        first = np.lexsort((ids, -scores))[:k]
                        best[items[start]] = ids[first], scores[first]
        for item, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"]
            )

    # Rows here are whole shards and whole blocks of queries, not documents and queries.
    lists = index.drop("n_words").crossJoin(blocks.drop("block")).mapInArrow(rank, "item_id bigint, doc_id bigint, score bigint")
    place = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id"))
    branch = F.pmod(F.hash("doc_id"), F.lit(FAN_IN))
    merged = lists.withColumn("branch", branch).withColumn("rank", place("item_id", "branch")).where(F.col("rank") <= k)
    return merged.withColumn("rank", place("item_id")).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
