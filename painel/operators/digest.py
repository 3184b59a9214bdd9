"""Comparing sets of rows by a digest that doesn't depend on their order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_digest(columns: Sequence[str]) -> Column:
    """Aggregate over a group of rows: equal for equal rows in any order, each repeated row counting.

    The sum of one 64-bit hash a row.  Nulls equal each other and nothing else:
    Spark's hash passes over nulls, so their places are hashed too.
    """
    row = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    return F.sum(row.cast("decimal(38,0)"))


def group_digests(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """``keys``, ``n_rows`` and ``digest`` of each group of rows; one aggregation, whatever a group's size."""
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"), rows_digest(columns or df.columns).alias("digest"))
