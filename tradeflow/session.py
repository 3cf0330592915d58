"""Session-level helpers: where to write intermediate tables, and broadcasts
that are only taken behind a size bound."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count we accept on the broadcast side of a join.
BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write their intermediate and state tables below it, so they survive
    the loss of an executor. Raises when no folder is configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint folder configured: set spark.checkpoint.dir to a shared path"
        )
    return str(root).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def broadcast_bounded(df: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its proven row bound is small enough.

    ``row_bound`` must be an upper bound known without scanning ``df`` (for
    instance the number of configured files, or of calendar days between two
    dates); beyond ``limit`` the join falls back to a shuffle.
    """
    return F.broadcast(df) if row_bound <= limit else df
