"""Best-fit packing of documents into sequences, with certified counts.

Pieces are dealt into groups of bounded size and each group is packed by
best-fit decreasing.  Dual-feasible functions give a lower bound on the
sequences that any packing of a group needs: a group that meets its bound is
certified.  Groups with a gap give up the documents of their unfilled
sequences, certified ones those of their emptiest; these documents are dealt
anew and packed again, until the exchange saves nothing.
"""

from __future__ import annotations

import logging
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from painel.llm.vocabulary import BoundedCache
from painel.session import run_dir

log = logging.getLogger(__name__)

GROUP_PIECES = 100_000


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, remembering words.

    White space separates the tokens of such a tokenizer, so a text's ids are
    those of its words in turn.  Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        self.known = BoundedCache(self._word)

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():
            ids = [t.id for t in self.tokenizer.model.tokenize(word)]  # letters need no further preparation
        elif word[-1:] in (".", ",") and word[:-1].isascii() and word[:-1].isalpha():
            return self.known[word[:-1]] + self.known[word[-1]]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        text = text.lower() if text.isascii() else text
        return b"".join([self.known[w] if len(w) <= 64 else self._word(w) for w in text.replace("\n", " ").split(" ")])


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a tokenizer, one per worker process."""
    return WordEncoder(tokenizer_json)


def token_pieces(
    documents: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Documents as token pieces: ``key``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its token ids followed by ``end_id``; only longer ones are cut,
    every ``capacity`` tokens.  A null or empty text is ``end_id`` alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = source.schema["key"].dataType.simpleString()
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            of, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for n, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    of.append(i)
                    piece.append(n)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(of, pa.int32())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                ],
                [key, "piece", "start", "length", "ids_crc32"],
            )

    return source.mapInArrow(cut, f"`{key}` {key_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item: longest first, each into the fullest bin that has room."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, n = 0, 0  # bit f of ``free`` is set while a bin with f tokens of room exists
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                free ^= 1 << room
        else:
            room, chosen, n = capacity, n, n + 1
        bins[item] = chosen
        if room > size:
            open_bins[room - size].append(chosen)
            free |= 1 << (room - size)
    return bins


def least_bins(count: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins of any packing: the best of two families of dual-feasible functions.

    ``count`` holds the number of items of each length from 0 to ``capacity``.
    """
    sizes = np.arange(capacity + 1)
    best = 0
    for cut in range(1, capacity // 2 + 1, max(1, capacity // 256)):
        # Items above capacity - cut fill a bin, those below cut count nothing.
        weight = np.where(sizes > capacity - cut, capacity, np.where(sizes < cut, 0, sizes))
        best = max(best, -(-int(count @ weight) // capacity))
    for k in range(1, 33):
        # Sizes rounded down to multiples of capacity / (k + 1), in units that sum to k a bin.
        scaled = (k + 1) * sizes
        exact = scaled % capacity == 0
        weight = np.where(exact, scaled * k, scaled // capacity * capacity * (k + 1))
        best = max(best, -(-int(count @ weight) // (k * (k + 1) * capacity)))
    return best


def _pack_round(pieces: DataFrame, capacity: int, round_no: int, first_group: int, n_groups: int) -> DataFrame:
    """Deal pieces into groups and pack each; ``stays`` marks sequences that need no exchange.

    A piece's group and its place there follow from the row and the round, not
    from how rows lie in the input, so the result can be repeated anywhere.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        group = pd.concat(rows, ignore_index=True)
        lengths = group["length"].to_numpy()
        bins = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths).astype(np.int64)
        stays = filled == capacity
        if len(filled) == least_bins(np.bincount(lengths, minlength=capacity + 1), capacity):
            stays[:] = True
            stays[filled.argmin()] = filled.min() == capacity
        group["sequence_id"] = (first_group + TaskContext.get().partitionId() << 32) + bins
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        firsts = np.cumsum(filled) - filled
        group.loc[order, "offset"] = before - firsts[bins[order]]
        group["offset"] = group["offset"].astype("int64")
        group["stays"] = stays[bins]
        yield group

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.repartition(n_groups, *pieces.columns, F.lit(round_no)).sortWithinPartitions(F.desc("length"), *pieces.columns)
    return dealt.mapInPandas(pack, f"{schema}, sequence_id bigint, offset bigint, stays boolean")


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES, most_rounds: int | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most ``capacity`` tokens.

    ``pieces`` needs a column ``length`` of 1 to ``capacity``.  Every row is
    placed once, repeated rows too; columns of its own that are named like the new
    ones are replaced.  Documents are exchanged until the
    sequences are as few as the bound for all lengths together allows, until a
    round saves nothing, or for ``most_rounds``.  Each round is written to the
    shared work folder, so a lost executor costs no more than its own tasks.
    """
    pieces = pieces.drop("sequence_id", "offset", "stays")
    spark, columns = pieces.sparkSession, pieces.columns
    folder = run_dir(spark, "packing")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    left = written(pieces, "pieces")
    of_length = np.zeros(capacity + 1, np.int64)
    for length, n in left.groupBy("length").count().collect():  # at most one row for each length
        of_length[length] = n
    n, fewest = int(of_length.sum()), least_bins(of_length, capacity)
    placed, before, settled, groups = None, None, 0, 0
    for round_no in count():
        n_groups = max(1, -(-n // group_pieces))
        packed = written(_pack_round(left.select(columns), capacity, round_no, groups, n_groups), f"round-{round_no}")
        groups += n_groups
        used = packed.groupBy("stays").agg(F.count_if(F.col("offset") == 0).alias("bins"), F.count("*").alias("n"))
        used = {row["stays"]: row for row in used.collect()}
        bins = sum(row["bins"] for row in used.values())
        if before is not None and bins >= before:
            bins = before  # the exchange saved nothing: keep the earlier places
            break
        kept = packed.where("stays").select(*columns, "sequence_id", "offset")
        placed = kept if placed is None else placed.unionByName(kept)
        left = packed.where("not stays")
        if n <= group_pieces or settled + bins <= fewest or False not in used or round_no + 1 == most_rounds:
            break
        settled += used[True]["bins"] if True in used else 0
        before, n = used[False]["bins"], used[False]["n"]
    log.info("%d sequences; no packing needs fewer than %d", settled + bins, fewest)
    return placed.unionByName(left.select(placed.columns))
