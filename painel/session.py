"""Session helpers: building a session and finding the shared work folder.

Jobs that write (landing, Silver, Gold, exports, streaming checkpoints) need a
folder every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session, never invented.  Only a
local-mode session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Per-year limits cut rows before the shuffle up to this many rows a year (default 1,000).
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Call-site capture for error messages costs several driver round trips per
    # column expression; the jobs build plans of hundreds of expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "painel",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared work folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a local-mode session gets a new private folder,
    registered as the context's checkpoint folder (so later calls, and
    ``DataFrame.checkpoint``, use it too); any other session fails, since a
    machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="painel-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A stable folder for one job's outputs under the shared work folder.

    ``source`` (the input location) is hashed into the path, so the same job run
    on different inputs never shares landed state.
    """
    tag = hashlib.sha1((source or "").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/painel/{job}/{tag}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of a job, unique per call."""
    return f"{shared_dir(spark)}/painel/{job}/run-{uuid.uuid4().hex[:16]}"
