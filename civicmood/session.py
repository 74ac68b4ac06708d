"""Session settings and the shared folder for checkpoints and staged writes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clocks (all timestamps are UTC), adaptive
# execution for runtime re-planning, partition coalescing and skew-join splits.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "civicmood",
                  shuffle_partitions: int | None = None, max_partition_bytes: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset and let the launcher decide. Size
    ``shuffle_partitions`` so that one shuffle partition stays near 128 MB of
    the largest shuffle (the comment top-N or a merge): about shuffled bytes /
    128 MB; adaptive execution coalesces smaller ones. ``max_partition_bytes``
    (for example "256m") sets the input split size of file scans.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if max_partition_bytes:
        builder = builder.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


_local_root: str | None = None


def ensure_utc(spark: SparkSession) -> None:
    """Dates and hours are computed in UTC; the session zone must say so."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged writes and job outputs.

    Read from ``spark.checkpoint.dir`` as the cluster sets it. Only a local
    session (tests, a laptop) falls back to a fresh local folder when it is
    unset; on a cluster an unset folder is an error, because executors on
    other machines could not read a folder local to this one.
    """
    global _local_root
    root = spark.conf.get("spark.checkpoint.dir", None) or _local_root
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        root = _local_root = tempfile.mkdtemp(prefix="civicmood-")
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one job's written table."""
    return f"{checkpoint_root(spark)}/out/{name}-{uuid.uuid4().hex[:12]}"
