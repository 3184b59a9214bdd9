"""Token counts without token ids.

Byte-pair encoding never merges across pre-tokens, so a document's token count
is the sum over its pre-tokens.  Each task lists in which documents a pre-token
occurs; the lists of one pre-token then meet in one place, where its pieces are
counted once and joined to all its occurrences; sums per document follow.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from painel.llm.bpe import PRE_TOKEN, byte_alphabet
from painel.llm.vocabulary import BoundedCache

#: Occurrences gathered before they are handed on, which bounds a task's memory.
OCCURRENCES = 2_000_000
#: Tasks among which the occurrences of one pre-token are dealt.
TASKS_PER_PRE_TOKEN = 8


class PieceCounter:
    """Counts the pieces of single pre-tokens; knows those that are one piece from the vocabulary."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec, alphabet = json.loads(tokenizer_json), byte_alphabet()
        special = [t["content"] for t in spec["added_tokens"]]
        self.cut_special = re.compile("|".join(map(re.escape, special))) if special else None
        words = (bytes(map(alphabet.get, t)) for t in spec["model"]["vocab"] if t not in special)
        words = sorted(w.decode() for w in words if w.decode(errors="ignore").encode() == w)
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.whole = {w for w, e in zip(words, encoded) if len(e) == 1} | set(special)
        self.known = BoundedCache(self.pieces, most=200_000)

    def pieces(self, pre_token: str) -> int:
        return len(self.tokenizer.encode(pre_token, add_special_tokens=False).ids)

    def pre_tokens(self, text: str) -> list[str]:
        """The pre-tokens of a text; special tokens written in it stay whole."""
        if not (self.cut_special and self.cut_special.search(text)):
            return PRE_TOKEN.findall(text)
        found, at = [], 0
        for m in self.cut_special.finditer(text):
            found += [*PRE_TOKEN.findall(text[at : m.start()]), m[0]]
            at = m.end()
        return found + PRE_TOKEN.findall(text[at:])


@lru_cache(maxsize=2)
def counter(tokenizer_json: str) -> PieceCounter:
    """The counter of a tokenizer, one per worker process."""
    return PieceCounter(tokenizer_json)


def count_tokens(documents: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document's whole text.

    Null and empty texts count zero.  Repeated rows and repeated or null keys
    are counted row by row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    key_type = rows.schema["key"].dataType.simpleString()
    # A row holds either a pre-token and the documents it occurs in, as offsets from ``row``, or one document.
    schema = f"pre_token string, row bigint, at array<int>, key {key_type}, n_bytes bigint, n_whole bigint"

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(shared.value)
        whole, found, first, size = tokens.whole, defaultdict(list), None, 0

        def gathered() -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, found.values())], dtype=np.int32)
            flat = np.fromiter(chain.from_iterable(found.values()), np.int32, ends[-1])
            n = len(found)
            columns = [
                pa.array(found.keys(), pa.string()),
                pa.array(np.full(n, first or 0)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                pa.nulls(n, keys.type),
                pa.array(np.zeros(n, np.int64)),
                pa.array(np.zeros(n, np.int64)),
            ]
            return pa.RecordBatch.from_arrays(columns, names)

        names = ["pre_token", "row", "at", "key", "n_bytes", "n_whole"]
        for batch in batches:
            ids, keys, texts = batch.columns
            ids, sizes, n_whole = ids.to_numpy(), [], []
            for row, text in zip(ids.tolist(), texts):
                text = text.as_py()
                all_tokens = tokens.pre_tokens(text)
                rest = [t for t in all_tokens if t not in whole]
                sizes.append(len(text.encode()))
                n_whole.append(len(all_tokens) - len(rest))
                first = row if first is None else first
                at = row - first
                for t in rest:
                    found[t].append(at)
                size += len(rest)
                if size >= OCCURRENCES:
                    yield gathered()
                    found.clear()
                    first, size = None, 0
            n = len(ids)
            here = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32)), pa.array(np.zeros(n, np.int32)))
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, pa.string()), pa.array(ids), here, keys, pa.array(sizes, pa.int64()), pa.array(n_whole, pa.int64())], names
            )
        if found:
            yield gathered()

    @F.arrow_udf("int")
    def pieces(pre_tokens: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = counter(shared.value).known
        for batch in pre_tokens:
            yield pa.array([0 if t is None else known[t] for t in batch.to_pylist()], pa.int32())

    # Lots of a common pre-token go to several tasks, each of which counts its pieces once.
    lot = F.pmod(F.hash("row"), F.lit(TASKS_PER_PRE_TOKEN))
    met = rows.mapInArrow(occurrences, schema).repartition(F.coalesce("pre_token", F.col("row").cast("string")), lot)
    counted = met.select("row", "at", "key", "n_bytes", "n_whole", pieces("pre_token").alias("pieces"))
    return (
        counted.select("row", "key", "n_bytes", "n_whole", "pieces", F.explode("at").alias("at"))
        .groupBy((F.col("row") + F.col("at")).alias("row"))
        .agg(
            F.max("key").alias(key),
            F.sum("n_bytes").alias("n_bytes"),
            (F.sum("n_whole") + F.sum("pieces")).alias("n_tokens"),
        )
        .drop("row")
    )
