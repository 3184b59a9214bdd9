"""Ordering operators: positions, top-k, running shares, best row per group.

Windows without a partition key run in one task.  They are only ever applied
here to results already reduced to dimension size (states, taxes, months,
sectors), never to fact rows.  Per-group windows are applied to aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "posicao") -> DataFrame:
    """Add a 1-based position by ``order`` (which must be a total order).

    For a reduced result only: an unpartitioned window runs in one task.
    """
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(name), "*")


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "posicao") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a take-ordered (per-partition top-k, then a
    merge of k rows per partition), so only ``k`` rows reach the numbering.
    """
    return number_rows(df.orderBy(*order).limit(k), order, name)


def cumulative_share(df: DataFrame, value: str, order: Sequence[Column], name: str) -> DataFrame:
    """Running sum of ``value`` in ``order`` as a percentage of its total.

    ROWS framing, so tied values do not merge into one step.  For a
    reduced result only (one task).
    """
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    v = F.col(value)
    return df.withColumn(
        name,
        F.try_divide(F.sum(v).over(running), F.sum(v).over(everything))
        * F.lit(100.0),
    )


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group by ``order`` (a total order within the group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
