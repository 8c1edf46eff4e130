"""Where jobs keep their intermediate and staged data, and size-checked broadcasts.

Staged tables, quarantine tables and iteration checkpoints live under the
shared folder the cluster names in `spark.checkpoint.dir`. When a local
session has none, a fresh folder is created for the session; on a cluster the
setting is required, since a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("shopstream")

# A side is broadcast only when a count proves it holds at most this many rows.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Session settings for large clusters. Adaptive execution sizes shuffle
# partitions from the data (start wide, coalesce to ~256 MB), splits skewed join
# partitions, and switches joins to broadcast only from measured sizes. Scans
# are cut into 256 MB splits.
# Sketch aggregates stay in memory for up to 100,000 groups per task. Apply
# them when building the session, e.g.
#     SparkSession.builder.config(map=CLUSTER_SETTINGS)
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "2048",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="shopstream-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path, unique to this call, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/shopstream/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast `df` only after a count shows it is within `max_rows`; otherwise leave
    the join strategy to the planner (a shuffle join)."""
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    log.warning("not broadcasting a %d-row side (limit %d)", n, max_rows)
    return df
