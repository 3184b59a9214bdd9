"""Connected components of an edge list by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from painel.session import run_dir


#: The rows of one key are dealt over up to this many tasks.
SHARES = 64


def with_least(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with a column ``name``: the least ``value`` among all rows of the same ``key``.

    A key that holds many of the rows doesn't gather them in one task: they are
    dealt into shares, and only one row for each share meets the others.  Rows
    without a key are left out; null values don't count.
    """
    dealt = rows.withColumn("share", F.pmod(F.xxhash64(value), F.lit(SHARES)))
    shares = dealt.groupBy(key, "share").agg(F.min(value).alias(name))
    least = shares.select(key, "share", F.min(name).over(Window.partitionBy(key)).alias(name))
    return dealt.join(least, [key, "share"]).drop("share")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node of ``edges(a, b)``.

    Every round links each node's larger neighbours, then its smaller ones, to
    its least neighbour, until only stars are left; rounds grow with the
    logarithm of a component's size.  Each is written to the shared work folder,
    which cuts the lineage and survives lost executors.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")

    def written(df: DataFrame, round_no: int) -> tuple[DataFrame, tuple]:
        df.distinct().write.parquet(f"{folder}/round-{round_no}")
        table = spark.read.schema(df.schema).parquet(f"{folder}/round-{round_no}")
        return table, tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    a, b = F.greatest("a", "b"), F.least("a", "b")
    stars, state = written(edges.where("a <> b").select(a.alias("a"), b.alias("b")), 0)
    for round_no in range(1, 100):
        both = stars.select(F.col("a").alias("u"), F.col("b").alias("v")).union(stars.select("b", "a"))
        large = with_least(both, "u", "v", "m").where("v > u").select(F.col("v").alias("a"), F.least("u", "m").alias("b"))
        small = (
            with_least(large, "a", "b", "m")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
        )
        earlier = state
        stars, state = written(small, round_no)
        if state == earlier:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
    raise RuntimeError("components did not settle")
