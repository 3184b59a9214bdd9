"""Joining facts to dimensions.

A dimension is broadcast only when its size has a proven bound (a calendar
range, a declared key list, a code table).  Dimensions derived from the data
are joined plainly: adaptive execution measures them at run time and turns the
join into a broadcast when they are small, and keeps a shuffled join when not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows above which a bounded dimension is no longer broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    row_bound: int | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim``; broadcast ``dim`` when ``row_bound`` proves it small.

    ``row_bound`` is the caller's guarantee of the dimension's maximum row
    count (for example 9 taxes, or the days of a calendar range).  Without it,
    or above :data:`BROADCAST_MAX_ROWS`, the choice is left to adaptive
    execution.
    """
    if row_bound is not None and row_bound <= BROADCAST_MAX_ROWS:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)