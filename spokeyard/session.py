"""Session settings and shared working folders.

Jobs that write tables, or cut lineage with ``DataFrame.checkpoint``, use
the shared folder the cluster names in ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Adaptive execution re-plans joins
# from runtime sizes (broadcasting a side only when it is measured small),
# coalesces small shuffle partitions and splits skewed join partitions.
# Streams remember every key they have seen, on disk rather than on the heap.
# A micro-batch saves its changes to that state, not the files of all of it,
# and keys aren't looked up once more only to count them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings that can change at runtime."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="spokeyard-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_root(spark: SparkSession, label: str = "warehouse") -> str:
    """A new, unused folder for one run's tables, beside the checkpoints."""
    base = ensure_checkpoint_dir(spark)
    if ":" not in base:
        base = os.path.abspath(base)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
