"""Exact top-k search by inner product over integer vectors.

Queries and candidates are cut into tiles.  Every pair of tiles is one matrix
product, from which each query keeps its best candidates of that tile; the
short lists are then merged per query in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from painel.session import run_dir

TILE_ROWS = 16_384
QUERY_ROWS = 4_096
FAN_IN = 32


def _tiles(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Pack rows ``(id, vector array<bigint>)`` into tiles: one row with the ids and one flat vector array."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            while len(batch):
                part, batch = batch.iloc[: rows - n], batch.iloc[rows - n :]
                held.append(part)
                n += len(part)
                if n == rows:
                    yield tile(held)
                    held, n = [], 0
        if n:
            yield tile(held)

    def tile(parts: list[pd.DataFrame]) -> pd.DataFrame:
        whole = pd.concat(parts)
        if whole["vector"].str.len().nunique() > 1:
            raise ValueError("vectors of different lengths")
        return pd.DataFrame({f"{name}_ids": [whole["id"].to_numpy()], name: [np.concatenate(whole["vector"].to_numpy())]})

    return vectors.mapInPandas(pack, f"{name}_ids array<bigint>, {name} array<bigint>")


def _products(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point only where no rounding can occur."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(tile).max(initial=0)) * queries.shape[1]
    if most < 1 << 24:
        return (queries.astype(np.float32) @ tile.astype(np.float32).T).astype(np.int64)
    if most < 1 << 53:
        return (queries.astype(np.float64) @ tile.astype(np.float64).T).astype(np.int64)
    return queries @ tile.T


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, tile: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of one tile for each query, ties to smaller ids, without the query itself."""
    order = np.argsort(ids, kind="stable")
    ids, tile = ids[order], tile[order]
    keep, found = min(k, len(ids)), []
    for at in range(0, len(query_ids), 512):
        own = query_ids[at : at + 512]
        scores = _products(queries[at : at + 512], tile)
        lowest = scores.min(initial=0) - 1
        if float(scores.max(initial=0)) - float(lowest) >= (1 << 62) / len(ids):
            scores_ranked = np.unique(scores, return_inverse=True)[1].reshape(scores.shape) + 1
        else:
            scores_ranked = scores - lowest
        # One number ranks by score, then by position, which follows the ids.
        rank = scores_ranked * len(ids) + np.arange(len(ids))[::-1]
        left, right = np.searchsorted(ids, own), np.searchsorted(ids, own, side="right")
        for i in np.flatnonzero(left < right):
            rank[i, left[i] : right[i]] = -1
        best = np.argpartition(rank, len(ids) - keep, axis=1)[:, len(ids) - keep :]
        row = np.repeat(np.arange(len(own)), keep)
        best = best.ravel()
        taken = rank[row, best] >= 0
        found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[best], "score": scores[row, best]})[taken])
    return pd.concat(found)


def merge_best(lists: list[pd.DataFrame], k: int) -> pd.DataFrame:
    """The ``k`` best rows of each query over several lists, ties to smaller ids."""
    ranked = pd.concat(lists).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return ranked.groupby("query_id", sort=False).head(k)


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` candidates of highest inner product.

    Both inputs hold ``id`` and ``vector array<bigint>`` of one length, else the
    job fails; rows with null in either take no part.  A query never finds its own id.  With
    fewer candidates than ``k``, all are returned.  An id stands for one vector:
    repeated rows count once, and of several vectors the least is used.
    """
    spark, folder = queries.sparkSession, run_dir(queries.sparkSession, "top-k")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A task merges the lists of its tiles, so it passes on k rows a query however many tiles it gets.
        best: dict[int, pd.DataFrame] = {}
        for batch in batches:
            for block, q_ids, q, ids, c in batch[["block", "query_ids", "query", "cand_ids", "cand"]].itertuples(index=False):
                found = best_of_tile(q_ids, q.reshape(len(q_ids), -1), ids, c.reshape(len(ids), -1), k)
                best[block] = merge_best([best[block], found], k) if block in best else found
        yield from best.values()

    def tiled(vectors: DataFrame, rows: int, name: str) -> DataFrame:
        known = vectors.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
        tiles = _tiles(known, rows, name)
        tiles.write.parquet(f"{folder}/{name}")
        return spark.read.schema(tiles.schema).parquet(f"{folder}/{name}")

    blocks = tiled(queries, QUERY_ROWS, "query").withColumn("block", F.monotonically_increasing_id())
    tiles = tiled(candidates, TILE_ROWS, "cand")
    # Rows here are whole tiles: this pairs each block of queries with each tile, not row with row.
    lists = blocks.crossJoin(tiles).mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    best = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id"))
    branch = F.pmod(F.hash("vec_id"), F.lit(FAN_IN))
    merged = lists.withColumn("branch", branch).withColumn("rank", best("query_id", "branch")).where(F.col("rank") <= k)
    return merged.withColumn("rank", best("query_id")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
