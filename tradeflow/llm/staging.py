"""Tables written once and read again, so that later steps neither repeat the work nor depend on lost executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeflow.llm.arrays import SLICE_BYTES, slices
from tradeflow.session import delete_own, scratch_path


# Rows handed to Python at once. Spark and the Python worker both hold such batches for each
# task, and thousands of whole texts take more memory than the work on them.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000

# Folders that the innermost cleared() block removes at its end.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def cleared(spark: SparkSession) -> Iterator[None]:
    """Remove every table that :func:`staged` writes inside the block when it ends, also after an error.

    Whatever needs these tables has to be written inside the block too.
    """
    written: list[str] = []
    token = _WRITTEN.set(written)
    try:
        yield
    finally:
        _WRITTEN.reset(token)
        for path in written:
            delete_own(spark, path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    Meanwhile rows go to Python in batches of ``BATCH_ROWS``.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    if (written := _WRITTEN.get()) is not None:
        written.append(path)
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def set_apart(df: DataFrame, *used: str) -> DataFrame:
    """The same rows with all columns but ``used`` renamed by their place, so that no added column can clash with them."""
    return df.toDF(*[c if c in used else f"column {i}" for i, c in enumerate(df.columns)])


def restored(df: DataFrame, like: DataFrame, *used: str) -> DataFrame:
    """The columns of ``like`` again, under their own names, from rows made with :func:`set_apart`."""
    return df.select(*[F.col(f"`{a}`").alias(b) for a, b in zip(set_apart(like, *used).columns, like.columns)])


def with_text_columns(
    df: DataFrame, column: str, fields: str, make: Callable[[pa.RecordBatch], Iterable[pa.Array]], keep: list[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns that ``make`` derives from slices of whole texts, in one pass without a shuffle.

    ``fields`` names and types the new columns as in a DDL string; a column of
    ``df`` with such a name is replaced. ``keep`` limits the other columns that
    pass through, ``slice_bytes`` the text handled at once.
    """
    added = StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    source = df.select(*dict.fromkeys([*kept, column]))
    schema = StructType([*source.select(*kept).schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column, slice_bytes):
            new = [pa.array(x) if not isinstance(x, pa.Array) else x for x in make(part)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *new], names=[*kept, *added.names])

    return source.mapInArrow(run, schema)
