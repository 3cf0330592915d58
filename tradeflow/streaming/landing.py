"""Deliver source files into an inbox folder, one arrival at a time.

A stream consumes the inbox with Spark's file source. Each delivered file
is written to a private landing folder and then renamed into the inbox in
one step, so a micro-batch always sees whole files: the per-file rules
(missing, too narrow) can be decided inside the batch. Arrivals are numbered
in ``arrived_at`` order and exposed as the ``arrival`` partition column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.sources.lines import LINE_SCHEMA

INBOX_SCHEMA = T.StructType(list(LINE_SCHEMA.fields) + [T.StructField("arrival", T.IntegerType())])


@dataclass(frozen=True)
class Arrival:
    seq: int
    file_name: str
    source: str


def arrival_order(source_files: DataFrame, sources: tuple[str, ...]) -> list[Arrival]:
    """Configured files of the given sources in delivery order (collects one
    short row per configured file)."""
    rows = (
        source_files.where(F.col("source").isin(*sources))
        .select("file_name", "source", "arrived_at")
        .collect()
    )
    rows.sort(key=lambda r: (r.arrived_at, r.file_name))
    return [Arrival(i + 1, r.file_name, r.source) for i, r in enumerate(rows)]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def deliver(spark: SparkSession, lines: DataFrame, arrival: Arrival, inbox: str, landing: str) -> bool:
    """Put one file's lines into the inbox unless already delivered.

    Lines are written in ``line_no`` order within each task. Returns whether
    the file had to be delivered now (so a restarted replay skips files that
    already arrived).
    """
    folder = f"arrival={arrival.seq:05d}"
    target, fs = _fs_path(spark, f"{inbox}/{folder}")
    if fs.exists(target):
        return False
    staged = f"{landing}/{folder}"
    (
        lines.where(F.col("file_name") == arrival.file_name)
        .select(*LINE_SCHEMA.fieldNames())
        .sortWithinPartitions("line_no")
        .write.mode("overwrite")
        .parquet(staged)
    )
    src, _ = _fs_path(spark, staged)
    parent, _ = _fs_path(spark, inbox)
    fs.mkdirs(parent)
    if not fs.rename(src, target):
        raise RuntimeError(f"could not move {staged} into {inbox}")
    return True


def inbox_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """The inbox as a stream of lines with their arrival number."""
    _, fs = _fs_path(spark, inbox)
    p, _ = _fs_path(spark, inbox)
    fs.mkdirs(p)
    return spark.readStream.schema(INBOX_SCHEMA).parquet(inbox)
