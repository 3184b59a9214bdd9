"""Writing datasets and counting what was written, without a second pass.

Row counts come from an :class:`~pyspark.sql.Observation` attached to the
write itself, so reporting "rows written" never re-reads the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that make an export read back to the same rows: UTF-8, a header,
# no trimming of leading or trailing spaces (codes such as '012345 ' keep them),
# nulls as empty fields and empty texts as a quoted "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# On reading, an unquoted empty field must become null and a quoted "" the
# empty text, so the null marker is a character that never occurs in text.
CSV_NULL_MARKER = "\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_counted(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
    count_when: Column | None = None,
) -> int:
    """Write ``df`` to ``path`` and return the number of rows written.

    With ``count_when`` only the rows satisfying it are counted.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    counter = F.count(F.lit(1)) if count_when is None else F.count_if(count_when)
    writer = df.observe(obs, counter.alias("n")).write.mode(mode).format(fmt)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get.get("n", 0))


def write_csv(df: DataFrame, path: str) -> int:
    """Export as UTF-8 CSV with a header, replacing an earlier export at ``path``."""
    return write_counted(df, path, "csv", "overwrite", CSV_WRITE_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`write_csv` back with its declared types."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet, replacing an earlier dataset at ``path``."""
    return write_counted(df, path, "parquet", mode)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the dataset read back.

    Cuts the lineage: later plans start from the written files, and a lost
    executor re-reads them instead of recomputing the whole plan.
    """
    schema = df.schema
    write_parquet(df, path)
    return spark.read.schema(schema).parquet(path)
