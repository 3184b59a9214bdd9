"""Idempotent landing of partitions (years, tables) into a Bronze folder.

Several years of one source are landed together, from one read and in one
write, into ``<root>/load=<id>/landed_<column>=<year>``.  A partition landed on
its own goes into ``<root>/<partition>/attempt=<id>``.  Either way, Spark's
commit protocol makes the ``_SUCCESS`` marker appear only once every file is in
place.  A partition counts as landed once a folder with that marker holds it, so:

* a rerun skips landed partitions and rewrites nothing;
* a run that stopped mid-write left no marker, so its partitions are landed
  again on the next run, into a new folder (readers only ever see committed
  folders, so no row is duplicated);
* one partition failing is reported and the others still run;
* a partition landed again takes the place of its earlier rows at once, when
  its marker appears.

Nothing is ever deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from painel.sources.sinks import write_counted

log = logging.getLogger(__name__)

WRITTEN, SKIPPED, EMPTY, FAILED = "written", "skipped", "empty", "failed"
#: Prefix of the folders of partitions landed together.  The partition's own column stays in its files.
TOGETHER = "landed_"


@dataclass
class LandingResult:
    partition: str
    status: str
    n_rows: int
    path: str | None = None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_attempts(spark: SparkSession, root: str, partition: str = "*") -> list[str]:
    """The committed folder of each partition landed under ``root``, by the partition's name.

    Of several, the one committed last is the one read.
    """
    fs, jvm = _fs(spark, root)
    glob = lambda pattern: fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/{pattern}")) or []
    found = []
    for marker in glob(f"{partition}/attempt=*/_SUCCESS"):
        folder = marker.getPath().getParent()
        found.append((folder.getParent().getName(), marker.getModificationTime(), folder.toString()))
    loads = {m.getPath().getParent().getName(): m.getModificationTime() for m in glob("load=*/_SUCCESS")}
    for status in glob(f"load=*/{TOGETHER}{partition}") if loads else []:
        load = status.getPath().getParent().getName()
        if load in loads:
            found.append((status.getPath().getName().removeprefix(TOGETHER), loads[load], status.getPath().toString()))
    return list({name: folder for name, _, folder in sorted(found)}.values())


def write_partition(
    spark: SparkSession,
    root: str,
    name: str,
    build: Callable[[], DataFrame],
    fmt: str = "parquet",
    count_when: Column | None = None,
    reuse: bool = False,
    even_empty: bool = False,
) -> LandingResult:
    """Land one partition, in place of earlier rows; options as for :func:`land_partitions`.

    With ``even_empty`` a partition without rows is written too, as the state it is now in.
    """
    rows = None
    try:
        rows = build()
        if reuse:
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        probe = rows if count_when is None else rows.where(count_when)
        if not even_empty and probe.isEmpty():
            return LandingResult(name, EMPTY, 0)
        target = f"{root}/{name}/attempt={uuid.uuid4().hex}"
        n = write_counted(rows, target, fmt, mode="errorifexists", count_when=count_when)
        return LandingResult(name, WRITTEN, n, target)
    except Exception as exc:
        log.error("landing %s under %s failed: %s", name, root, exc)
        return LandingResult(name, FAILED, 0)
    finally:
        if reuse and rows is not None:
            rows.unpersist()


def land_partitions(
    spark: SparkSession,
    root: str,
    partitions: Iterable[tuple[str, Callable[[], DataFrame]]],
    fmt: str = "parquet",
    count_when: Column | None = None,
    reuse: bool = False,
    workers: int = 4,
) -> list[LandingResult]:
    """Land each ``(name, build)`` partition not yet landed under ``root``.

    ``build`` returns the partition's rows.  Statuses: ``written`` with the
    row count, ``skipped`` when already landed, ``empty`` when no row
    matched (nothing is written), ``failed`` when its job failed.  With
    ``count_when``, only rows satisfying it are counted and make a partition
    non-empty (a payload header alone does not).  With ``reuse`` a partition's
    rows are kept (memory, then disk) between the emptiness probe and the
    write, so they are computed once; meant for partitions of bounded size,
    such as one statistics table.  Partitions are independent jobs, submitted
    from up to ``workers`` threads so small ones run side by side.
    """

    def land_one(name: str, build: Callable[[], DataFrame]) -> LandingResult:
        if committed_attempts(spark, root, name):
            return LandingResult(name, SKIPPED, 0)
        return write_partition(spark, root, name, build, fmt, count_when, reuse)

    parts = list(partitions)
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(parts) or 1))) as pool:
        futures = [pool.submit(land_one, name, build) for name, build in parts]
        return [f.result() for f in futures]


def write_together(
    spark: SparkSession, root: str, build: Callable[[], DataFrame], column: str, values: list[int], gather: bool = False
) -> list[LandingResult]:
    """Land one partition for each of ``values`` of ``column``, in place of earlier rows.

    All come from one read of the source and one write.  With ``gather``, rows
    of a partition are brought together first, which keeps many small partitions
    from ending up in many tiny files.  If the write fails, each is
    landed on its own, so that one bad partition doesn't stop the others.
    """
    names = {value: f"{column}={value}" for value in values}
    target = f"{root}/load={uuid.uuid4().hex}"
    try:
        rows = build().where(F.col(column).isin(values))
        if rows.isEmpty():
            return [LandingResult(name, EMPTY, 0) for name in names.values()]
        counts = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        counted = rows.observe(counts, *(F.count_if(F.col(column) == value).alias(name) for value, name in names.items()))
        together = counted.withColumn(f"{TOGETHER}{column}", F.col(column))
        if gather:
            together = together.hint("rebalance", f"{TOGETHER}{column}")
        together.write.partitionBy(f"{TOGETHER}{column}").parquet(target)
        written = counts.get
        return [
            LandingResult(name, WRITTEN, written[name], f"{target}/{TOGETHER}{name}") if written[name] else LandingResult(name, EMPTY, 0)
            for name in names.values()
        ]
    except Exception as exc:
        log.error("landing %s under %s together failed, each is tried on its own: %s", ", ".join(names.values()), root, exc)
        only = lambda value: lambda: build().where(F.col(column) == value)
        return [write_partition(spark, root, name, only(value)) for value, name in names.items()]


def land_together(
    spark: SparkSession, root: str, build: Callable[[], DataFrame], column: str, values: Iterable[int]
) -> list[LandingResult]:
    """Land the partitions not yet landed under ``root``, one for each of ``values`` of ``column``; statuses as above."""
    values = list(values)
    landed = {value for value in values if committed_attempts(spark, root, f"{column}={value}")}
    missing = [value for value in values if value not in landed]
    new = dict(zip(missing, write_together(spark, root, build, column, missing))) if missing else {}
    return [new.get(value, LandingResult(f"{column}={value}", SKIPPED, 0)) for value in values]


def read_landed(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    fmt: str = "parquet",
    partitions: Iterable[str] | None = None,
) -> DataFrame:
    """Committed partitions under ``root`` as one dataset.

    With ``partitions`` (names such as ``ano=2021``) only those partitions'
    folders are listed and read: pruning happens on paths, before any file
    is opened.
    """
    if partitions is None:
        paths = committed_attempts(spark, root)
    else:
        paths = [p for name in partitions for p in committed_attempts(spark, root, name)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(paths)