"""Session helpers: recommended settings and the shared folder for stage tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a cluster deployment should start from. Adaptive execution re-plans
# joins from measured shuffle sizes (so a side is broadcast only once its real
# size is known) and splits skewed partitions, which matters because one artist
# name can hold a large share of all track rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming deduplication keeps one entry per distinct feature row; RocksDB
    # keeps that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stage tables, models and streaming checkpoints.

    It is the session's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh temporary folder; a cluster session must name a shared
    folder, since executors cannot see a machine-local one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stage tables")
    base = tempfile.mkdtemp(prefix="tunefair-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared folder, for one job run."""
    return f"{shared_dir(spark)}/tunefair/{job}-{uuid.uuid4().hex[:12]}"
