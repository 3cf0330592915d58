"""Exactly-once tables written from ``foreachBatch``.

Every micro-batch writes its output to a folder named after its batch id,
with overwrite. Spark re-runs a batch with the same id after a failure, so a
re-run replaces its own partial output and never adds to it. Readers only
look at batch folders of completed batches (ids below the running one), so
state left by an interrupted batch is invisible until it is redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.session import delete_own


class BatchTable:
    """A table made of one folder per micro-batch: ``<root>/batch=<id>``, divided further by the columns in ``by``."""

    def __init__(self, spark: SparkSession, root: str, schema, by: tuple[str, ...] = ()):
        self.by = by
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.columns = spark.createDataFrame([], schema).columns
        self._copies: list[int] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").partitionBy(*self.by).parquet(f"{self.root}/batch={batch_id}")

    def write_state(self, df: DataFrame, batch_id: int) -> None:
        """Write the full state after a batch and drop the copies no batch can need again.

        The copy before this one stays, as a redone batch starts from it. Only
        copies written by this object are removed, so each restart leaves at
        most two behind.
        """
        self.write(df, batch_id)
        for old in [i for i in self._copies if i < batch_id - 1]:
            delete_own(self.spark, f"{self.root}/batch={old}")
            self._copies.remove(old)
        if batch_id not in self._copies:
            self._copies.append(batch_id)

    def _batch_ids(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        ids = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch="):
                done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(done):
                    ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)

    def last_batch(self) -> int:
        """The highest id of a completed batch, 0 before the first."""
        return max(self._batch_ids(), default=0)

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch as written."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch={batch_id}").select(*self.columns)

    def read_before(self, batch_id: int | None = None) -> DataFrame:
        """All rows of completed batches below ``batch_id`` (all when None)."""
        ids = [i for i in self._batch_ids() if batch_id is None or i < batch_id]
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/batch={i}" for i in ids]
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths).select(*self.columns)

    def latest_before(self, batch_id: int | None = None) -> DataFrame:
        """The most recent completed batch below ``batch_id``: for state
        tables where each batch holds the full current state."""
        ids = [i for i in self._batch_ids() if batch_id is None or i < batch_id]
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch={ids[-1]}")


def merge_sums(previous: DataFrame, delta: DataFrame, keys: list[str], exact: list[str], plain: list[str]) -> DataFrame:
    """Add a batch's partial sums to the running state, key by key.

    ``exact`` columns are decimals summed without loss, null where a key has
    no such values; ``plain`` columns are counts or doubles.
    """
    both = previous.unionByName(delta)
    aggs = [F.try_sum(c).alias(c) for c in exact] + [F.sum(c).alias(c) for c in plain]
    return both.groupBy(*keys).agg(*aggs)
