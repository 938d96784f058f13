"""Session settings and the shared folder where jobs keep their tables.

Jobs write tables, checkpoints and streaming state under one root folder that
every executor can reach.  The root is the cluster's ``spark.checkpoint.dir``
(or ``adfunnel.warehouse.dir`` when set).  Only in local mode, where there is
a single machine, is a fresh temporary folder used when neither is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "adfunnel.warehouse.dir"

# Settings the jobs are tuned for; ``configure`` applies them to a session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Day-partitioned writes replace only the days they write.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (deduplication keys, running aggregates) kept in RocksDB
    # on local disk with checkpointed changes, instead of executor heap.  Only
    # takes effect for streaming queries started with a new checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Files of about this size per written partition when rebalancing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` to a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, checkpoints and streaming state."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or adfunnel.warehouse.dir) to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="adfunnel-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    sc.setCheckpointDir(f"{root}/checkpoints")
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
