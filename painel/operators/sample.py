"""Deterministic per-group row limits (reduced test runs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def limit_per_group(
    df: DataFrame,
    group: Sequence[str],
    n: int,
    columns: Sequence[str] | None = None,
    fanout: int = 64,
) -> DataFrame:
    """At most ``n`` rows per group, the same rows on every run.

    The rows kept are the first ``n`` of each group by the order of all
    ``columns`` (nulls first), which is a total order up to identical rows, so
    the choice does not depend on partitioning.  Two stages keep every task
    small even when one group holds a third of the data: each input partition
    goes to one of ``fanout`` sub-groups per group, where the first ``n`` are
    kept (Spark also applies this limit before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), then the first
    ``n`` of the at most ``n * fanout`` survivors are kept per group.
    """
    cols = list(columns or df.columns)
    order = [F.col(c).asc_nulls_first() for c in cols]
    staged = df.select(*cols).withColumn("_part", F.pmod(F.spark_partition_id(), F.lit(fanout)))
    first = Window.partitionBy(*group, "_part").orderBy(*order)
    second = Window.partitionBy(*group).orderBy(*order)
    return (
        staged.withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") <= n)
        .drop("_rn", "_part")
        .withColumn("_rn", F.row_number().over(second))
        .where(F.col("_rn") <= n)
        .drop("_rn")
    )
