"""Reshaping: wide measure columns to long rows and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_measures(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """One row per input row and measure column; null cells are kept.

    A narrow transformation: the measures become an array of (name, value)
    structs that ``inline`` expands, one output row per measure in the order
    of ``measures``.  Unlike ``DataFrame.unpivot`` (an ``Expand``), a
    ``Generate`` lets filters on the ``ids`` columns be pushed below it, down
    to the scan.  The expression is handed over as one SQL string, so building
    it costs one call however many measures there are.
    """
    cells = ", ".join(f"named_struct('{name_col}', '{m}', '{value_col}', `{m}`)" for m in measures)
    return df.selectExpr(*[f"`{c}`" for c in ids], f"inline(array({cells}))")


def pivot_sum(df: DataFrame, keys: Sequence[str], pivot_col: str, values: Sequence, value_col: str) -> DataFrame:
    """Sum of ``value_col`` per ``keys`` with one column per declared pivot value.

    The pivot values are declared, so Spark does not run a job to discover
    them; a cell with no rows stays null.
    """
    return df.groupBy(*keys).pivot(pivot_col, list(values)).agg(F.sum(value_col))
