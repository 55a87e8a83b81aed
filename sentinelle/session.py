"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job relies on: timestamps have no zone, ANSI errors are avoided
# with try_* functions, and adaptive execution re-plans joins and splits skewed
# partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Shuffles start with this many times ``spark.sql.shuffle.partitions``, up to a limit.
# Adaptive execution merges the small ones, so a task's share stays bounded as tables grow.
FINER_SHUFFLES, MOST_PARTITIONS = 20, 2000
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# They are merged up to this size, unless the session names its own.  In memory, rows take many times their shuffled size.
MERGED_SIZE = "8m"
PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

WAREHOUSE_CONF = "spark.sentinelle.warehouse"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(INITIAL_PARTITIONS, str(max(partitions, min(FINER_SHUFFLES * partitions, MOST_PARTITIONS))))
    if not spark.conf.get(PARTITION_SIZE, None):
        spark.conf.set(PARTITION_SIZE, MERGED_SIZE)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (spark.checkpoint.dir).

    The setting is read from the session.  When the context has no checkpoint
    folder yet, the configured one is installed so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession, source_root: str) -> str:
    """Folder where jobs publish the tables they derive from ``source_root``.

    ``spark.sentinelle.warehouse`` names it when set; otherwise it lives under the
    shared checkpoint folder.  Each source root gets its own sub-folder so runs
    over different inputs never overwrite each other.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/sentinelle-warehouse"
    tag = hashlib.sha1(os.path.abspath(source_root).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}"
