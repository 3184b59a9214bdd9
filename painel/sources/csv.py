"""Reading landed yearly CSV files whose column order differs between files.

Spark's CSV reader maps columns by position, so files are grouped by their
header line and each group is read with its own column order; the groups are
then aligned by name and cast to the declared types.  Only the first line of
each file is read on the driver; the rows themselves are read by executors.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from painel.schemas import LANDED_MOVEMENTS
from painel.sources.sinks import CSV_READ_OPTIONS

# Files whose first line is read at once (the reads wait on storage, not CPU).
HEADER_READERS = 16

# An integer written by a float-typed writer ('41.0') is still an integer.
INTEGRAL_TEXT = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def csv_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Data files matching ``folder/pattern``; a matching folder contributes its files."""
    jvm, conf = _hadoop(spark)
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    fs = path.getFileSystem(conf)
    files = []
    for status in fs.globStatus(path) or []:
        inner = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
        for f in inner:
            name = f.getPath().getName()
            if f.isFile() and not name.startswith(("_", ".")) and f.getLen() > 0:
                files.append(f.getPath().toString())
    return sorted(files)


def header_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, decoded as UTF-8."""
    jvm, conf = _hadoop(spark)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(conf).open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine() or ""
    finally:
        stream.close()
    return line.lstrip("﻿")


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(text.rlike(INTEGRAL_TEXT), F.trim(text).try_cast("double").try_cast(dtype.simpleString()))
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype.simpleString())


def read_yearly_csv(
    spark: SparkSession,
    folder: str,
    pattern: str = "caged_[0-9]*.csv",
    schema: T.StructType = LANDED_MOVEMENTS,
) -> DataFrame:
    """All rows of the CSV files matching ``pattern``, aligned by header name.

    Text columns keep leading zeros and spaces; an empty field is null and a
    quoted empty field is the empty text; integers written as ``41.0`` read
    as 41.  Columns absent from a file are null.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    paths = csv_files(spark, folder, pattern)
    with ThreadPoolExecutor(max_workers=HEADER_READERS) as pool:
        headers = list(pool.map(lambda p: header_line(spark, p), paths))
    for path, line in zip(paths, headers):
        names = tuple(c.strip().strip('"') for c in line.split(","))
        groups.setdefault(names, []).append(path)
    if not groups:
        return spark.createDataFrame([], schema)
    parts = []
    for names, paths in groups.items():
        as_text = T.StructType([T.StructField(n, T.StringType()) for n in names])
        raw = spark.read.options(**CSV_READ_OPTIONS).schema(as_text).csv(paths)
        parts.append(
            raw.select(
                *[
                    (_typed(F.col(f.name), f.dataType) if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name)
                    for f in schema.fields
                ]
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
