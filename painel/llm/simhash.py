"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint's distances to a fixed set of reference fingerprints (pivots) are
computed once.  By the triangle inequality, two fingerprints within ``k`` bits
differ by at most ``k`` in every such distance.  Fingerprints meet where they
agree on two of five bit blocks (within 3 bits, two at least stay equal) and
lie in the same band of distances to the first pivot; there, pairs whose other
distances differ by more than ``k`` are discarded and the survivors are
verified bit by bit.  A crowded place is split by further equal bits until each
part is small, which loses no pair.  Each meeting place hands on a spanning
forest of its links, never all pairs, so large groups of near copies stay linear
in output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from painel.llm.components import connected_components, with_least
from painel.session import run_dir

SEED = 42
PIVOTS = 8
CHUNK = 1 << 15
#: Most fingerprints compared in one place.
PLACE_ROWS = 1 << 14


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Letters A-Z are lower-cased and words split at ASCII white space.  A bit is
    set when more than half of the shingles' XXH64 hashes have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle_words, len(words))
    stops = (ends[size - 1 :] - 1).tolist()
    starts = [0, *ends[: len(words) - size].tolist()]
    digest = partial(xxh64_intdigest, seed=SEED)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(stops), CHUNK):
        hashes = np.array([digest(joined[a:b]) for a, b in zip(starts[at : at + CHUNK], stops[at : at + CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (as a signed long) per document; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def simhash(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            bits = np.array([fingerprint(text.as_py() or "", shingle_words) for text in batch], np.uint64)
            yield pa.array(bits.view(np.int64))

    return documents.select(F.col(key), simhash(text).alias("fingerprint"))


def _masks(max_bits: int) -> list[int]:
    """Bit masks of which two fingerprints within ``max_bits`` agree on one at least: all pairs of blocks."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _distance(fingerprint: Column, pivot: int) -> Column:
    return F.bit_count(fingerprint.bitwiseXOR(F.lit(_signed(pivot)).cast("long")))


def _forest(fps: np.ndarray, place: np.ndarray, table: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``max_bits`` in each place; equal places are adjacent."""
    root = np.arange(len(fps))
    here, step = np.arange(len(fps)), 1

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    firsts = np.flatnonzero(np.diff(place, prepend=-1))
    while True:
        if step & (step - 1) == 0 and len(here):
            joined = np.minimum.reduceat(root, firsts) == np.maximum.reduceat(root, firsts)
            here = here[~joined[place[here]]]
        here = here[here + step < len(fps)]
        here = here[place[here] == place[here + step]]
        if not len(here):
            break
        apart = here[root[here] != root[here + step]]
        near = np.abs(table[apart] - table[apart + step]).max(axis=1, initial=0) <= max_bits
        apart = apart[near]
        linked = apart[np.bitwise_count(fps[apart] ^ fps[apart + step]) <= max_bits]
        for i in linked.tolist():
            a, b = find(i), find(i + step)
            root[max(a, b)] = min(a, b)
        if len(linked):
            while (root[root] != root).any():
                root = root[root]
        step += 1
    moved = np.flatnonzero(root != np.arange(len(fps)))
    return fps[moved], fps[root[moved]]


def _split(places: DataFrame, max_bits: int, place_rows: int) -> DataFrame:
    """``places`` with at most ``place_rows`` rows in each place.

    The 64 bits are dealt into ``max_bits + 1`` sets; two fingerprints within
    reach agree on one set at least, so they meet again where a crowded place is
    divided by each set in turn.  Every level deals the bits anew.
    """
    spark, folder = places.sparkSession, run_dir(places.sparkSession, "crowded")
    rng, sets, first = np.random.default_rng(SEED), max_bits + 1, len(_masks(max_bits))
    no, bits = F.col("place.no"), F.col("place.bits")
    new = F.lit(True)
    for level in count():
        crowded = places.where(new).groupBy("place").count().where(F.col("count") > place_rows).select("place", F.lit(True).alias("crowded"))
        crowded.write.parquet(f"{folder}/{level}")
        crowded = spark.read.schema(crowded.schema).parquet(f"{folder}/{level}")
        if crowded.isEmpty():
            return places
        dealt = rng.permutation(64) % sets
        masks = [sum(1 << b for b in np.flatnonzero(dealt == j).tolist()) for j in range(sets)]
        # Numbered like a heap's children, so no two divisions share a number.
        parts = F.array(
            *(
                F.struct(
                    (first + sets * no + j).alias("no"),
                    bits.bitwiseOR(F.col("fingerprint").bitwiseAND(F.lit(_signed(m)).cast("long"))).alias("bits"),
                    F.col("place.band").alias("band"),
                )
                for j, m in enumerate(masks)
            )
        )
        places = places.join(crowded, "place", "left").select(
            "fingerprint", "distances", F.explode(F.when(F.col("crowded"), parts).otherwise(F.array("place"))).alias("place")
        )
        start = first if level == 0 else first + sets * start
        new = no >= start


def links(distinct: DataFrame, max_bits: int, place_rows: int = PLACE_ROWS) -> DataFrame:
    """Edges ``(a, b)`` that connect every two of ``distinct.fingerprint`` within ``max_bits`` of each other."""
    return _linked(_split(_places(distinct, max_bits), max_bits, place_rows), max_bits)


def _places(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint``, ``distances`` to the further pivots and ``place``, for every place a fingerprint visits."""
    pivots = np.random.default_rng(SEED).integers(0, 1 << 64, PIVOTS, np.uint64).tolist()
    width = max_bits + 1
    fp = F.col("fingerprint")
    first = _distance(fp, pivots[0])
    measured = distinct.select(
        "fingerprint",
        first.alias("first"),
        F.array(*(_distance(fp, p).cast("byte") for p in pivots[1:])).alias("distances"),
    )
    # Of two fingerprints within reach, the nearer to the first pivot also visits the other's band.
    bands = F.array_distinct(F.array(F.floor(F.col("first") / width), F.floor((F.col("first") + max_bits) / width)))
    blocks = F.array(*(F.struct(F.lit(i).cast("long").alias("no"), fp.bitwiseAND(F.lit(_signed(m)).cast("long")).alias("bits")) for i, m in enumerate(_masks(max_bits))))
    return (
        measured.select("fingerprint", "distances", bands.alias("bands"), F.explode(blocks).alias("block"))
        .select("fingerprint", "distances", "block", F.explode("bands").alias("band"))
        .select("fingerprint", "distances", F.struct("block.no", "block.bits", "band").alias("place"))
    )


def _linked(places: DataFrame, max_bits: int) -> DataFrame:
    """Edges that join the fingerprints within ``max_bits`` in each place."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            parts = [f.to_numpy() for f in rows["place"].combine_chunks().flatten()]
            change = np.any([p[1:] != p[:-1] for p in parts], axis=0)
            place = np.concatenate([[0], np.cumsum(change)])
            table = rows["distances"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            a, b = _forest(rows["fingerprint"].to_numpy().view(np.uint64), place, table, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        # Rows come sorted by place; the last place of a batch may go on in the next.
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            if held and batch["place"][0] != held[-1]["place"][-1]:
                yield linked(pa.Table.from_batches(held))
                held = []
            held.append(batch)
            if batch["place"][0] != batch["place"][-1]:
                place = [f.to_numpy() for f in batch["place"].flatten()]
                cut = int(np.flatnonzero(np.any([p != p[-1] for p in place], axis=0))[-1]) + 1
                yield linked(pa.Table.from_batches([*held[:-1], batch.slice(0, cut)]))
                held = [batch.slice(cut)]
        if held:
            yield linked(pa.Table.from_batches(held))

    # The least fingerprint of a group becomes its root in every place, so no other one gathers links.
    return places.repartition("place").sortWithinPartitions("place", "fingerprint").mapInArrow(join, "a bigint, b bigint")


def near_duplicates(
    documents: DataFrame, shingle_words: int, max_bits: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the least key among all documents linked to this one.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    links chain.  Texts without words share fingerprint 0.  Repeated rows stay;
    a component without any key has a null ``component_id``.
    """
    spark = documents.sparkSession
    marked_at = f"{run_dir(spark, 'simhash')}/fingerprints"
    marked = fingerprints(documents, shingle_words, key, text)
    marked.write.parquet(marked_at)
    marked = spark.read.schema(marked.schema).parquet(marked_at)
    firsts = marked.groupBy("fingerprint").agg(F.min(key).alias("first_key"))
    roots = connected_components(links(firsts.select("fingerprint"), max_bits))
    rooted = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_key", F.coalesce("root", "fingerprint").alias("root")
    )
    named = with_least(rooted, "root", "first_key", "component_id").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one(documents: DataFrame, shingle_words: int, max_bits: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each near-duplicate component: that of its least key.

    Of rows that share that key, one stays; documents without a key all stay.
    """
    least = (
        near_duplicates(documents, shingle_words, max_bits, key, text)
        .where(F.col(key) == F.col("component_id"))
        .select(F.col(key).alias("kept_key"))
        .distinct()
    )
    rows = documents.select(F.struct("*").alias("row"), F.col(key).alias("kept_key"))
    named = rows.where(F.col("kept_key").isNotNull()).join(least, "kept_key", "left_semi")
    single = named.dropDuplicates(["kept_key"])
    return single.select("row.*").unionByName(documents.where(F.col(key).isNull()))
