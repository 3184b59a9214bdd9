"""Data-quality checks.

Checks that guard a write are expressed inside the plan with ``raise_error``,
so they run in the same job as the write and fail it before anything is
committed; no separate pass over the data is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fail_if_null(df: DataFrame, col: str, message: str) -> DataFrame:
    """Pass rows through, failing the job on the first null ``col``."""
    return df.withColumn(
        col, F.when(F.col(col).isNull(), F.raise_error(F.lit(message))).otherwise(F.col(col))
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keys that appear on two or more rows, with how many distinct values they hold.

    Output: ``keys``, ``n_rows``, ``n_values`` (distinct non-null ``value``),
    ``min_<value>`` and ``max_<value>``.  One aggregation; a key with one row
    gives no output, so an empty result means the keys are unique.
    """
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.col(value)).alias("n_values"),
            F.min(value).alias(f"min_{value}"),
            F.max(value).alias(f"max_{value}"),
        )
        .where(F.col("n_rows") > 1)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Fail with a clear message when an input dataset is missing."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")


def require_columns(df: DataFrame, columns: Sequence[str], what: str) -> None:
    """Fail when an input lacks a required column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}")
