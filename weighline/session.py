"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for large histories. AQE re-plans joins and shuffle sizes at run time
# from real statistics (broadcasting a side only when it is measured to be under
# the threshold), splits skewed shuffle partitions, and the runtime Bloom filter
# lets the check-scale join skip history rows whose element cannot match.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (the daily counts) lives in RocksDB on local disk, checkpointed to the shared folder, not in the
    # executors' memory. Set before a stream's first start.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_scale_settings(spark: SparkSession) -> SparkSession:
    """Set the session options the reports are tuned for."""
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job tables and checkpoints.

    Read from ``spark.checkpoint.dir`` or else the context's checkpoint directory.
    There is no other default: a machine-local folder would lose work with its
    executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/weighline/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a checkpoint folder below the shared folder when it has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
