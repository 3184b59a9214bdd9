"""Continuous ingestion of job-flow rows and a continuously maintained balance.

Both read landed Parquet files of job-flow rows as a stream, in landing order
(the file source takes files oldest first), and keep their progress in a
checkpoint folder, so a stopped job resumes where it stopped and every input
row counts exactly once.

* :func:`ingest_movements` cleans each row with the same plan as the batch
  Silver job and appends it to the Silver table (file sink: exactly once).
* :func:`maintain_employment_balance` keeps the monthly balance per profile
  as streaming aggregation state.  There is no watermark: a late declaration
  updates the group of its own month however late it lands.  The state holds
  one row per (year, month, state, sex, age band), so it grows with calendar
  time and geography, not with the number of rows.  Each micro-batch writes
  only the groups it changed, to a folder of its own; a replayed batch writes
  that folder again, and a failed write stops the stream.  Now and then the
  whole balance is written too, so :func:`latest_balance` reads one snapshot
  and the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from painel.plans.labour.gold import BALANCE_KEYS, employment_balance
from painel.plans.labour.silver import normalize_movements
from painel.schemas import JOB_MOVEMENTS


def movement_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType = JOB_MOVEMENTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Job-flow Parquet files under ``source_dir`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source_dir)


def ingest_movements(
    spark: SparkSession,
    source_dir: str,
    silver_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append cleaned job-flow rows to the Silver table as files land."""
    cleaned = normalize_movements(movement_stream(spark, source_dir, files_per_batch=files_per_batch))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(silver_dir)


BATCH_ID = "batch_id"
#: Batches between two snapshots of the whole balance.
SNAPSHOT_EVERY = 100


def _written(spark: SparkSession, output_dir: str, kind: str) -> dict[int, str]:
    """Completely written folders ``<kind>-<batch id>`` under ``output_dir``, by batch id."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{output_dir}/{kind}-*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = [status.getPath().getParent() for status in found]
    return {int(f.getName().rpartition("-")[2]): f.toString() for f in folders}


def maintain_employment_balance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep the monthly employment balance up to date as job-flow files land.

    Output: under ``output_dir``, one dataset per micro-batch holding the
    groups that batch changed, with a ``batch_id`` column, and every
    ``snapshot_every`` batches one holding the whole balance.
    """
    balance = employment_balance(normalize_movements(movement_stream(spark, source_dir, files_per_batch=files_per_batch)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Written even when replayed: Spark commits the batch's state only if its rows are computed.
        changed = batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        changed.write.mode("overwrite").parquet(f"{output_dir}/batch-{batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            # From earlier snapshots only: a stopped run may have left this one, which is about to be replaced.
            whole = latest_balance(batch.sparkSession, output_dir, batch.schema, before=batch_id)
            whole.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
                f"{output_dir}/snapshot-{batch_id}"
            )

    writer = (
        balance.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_balance(spark: SparkSession, output_dir: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The current balance: the latest written row of every group.

    With ``before``, snapshots of that batch and later ones aren't used.  One aggregation over the changed groups written so far (``max_by`` on the
    batch id), so its size follows the number of updates, not of input rows.
    """
    snapshots = _written(spark, output_dir, "snapshot")
    newest = max((batch_id for batch_id in snapshots if before is None or batch_id < before), default=-1)
    batches = [path for batch_id, path in _written(spark, output_dir, "batch").items() if batch_id > newest]
    if newest >= 0:
        batches.append(snapshots[newest])
    if not batches:
        return spark.createDataFrame([], schema)
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    written = spark.read.schema(with_batch).parquet(*batches)
    values = [f.name for f in schema.fields if f.name not in BALANCE_KEYS]
    latest = written.groupBy(*BALANCE_KEYS).agg(
        F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_latest")
    )
    return latest.select(*BALANCE_KEYS, *[F.col(f"_latest.{v}").alias(v) for v in values])
