"""Token id files: documents in key order, ids ranked by frequency, in variable-length bytes.

A token folder holds two Parquet tables. ``ranks`` lists every token id that
occurs with its count and rank (the most frequent id has rank 0). ``documents``
has one row per document in ascending key order, file after file: ``part`` and
``before`` (the ids ahead of the document in its part), ``n_tokens``, and the
ranks as ``controls`` and ``data`` (see ``varbyte``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeflow.llm import varbyte
from tradeflow.llm.arrays import binaries, starts_of, text_column
from tradeflow.llm.staging import staged, with_text_columns
from tradeflow.llm.tokens import tokenizer


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, and where each value starts."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _bounded(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _counts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of all ids of a partition, one row per id."""
        total = np.zeros(0, np.int64)
        for batch in _bounded(batches):
            seen = np.bincount(_flat(batch.column(0))[0].view(f"<u{width}"))
            total = np.pad(total, (0, max(0, len(seen) - len(total))))
            total[: len(seen)] += seen
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "count"])

    return run


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> None:
    """Tokenise every whole text and write a token folder.

    ``end_id`` closes each document, so null and empty texts have one id.
    Repeated rows and keys are kept, side by side; null keys come first.
    """
    size = tokenizer(tokenizer_path).full.get_vocab_size()
    width = 2 if max(size, end_id + 1) <= 1 << 16 else 4

    def ids(part: pa.RecordBatch):
        found, first = tokenizer(tokenizer_path).encode(text_column(part.column(text)), end_id)
        return [binaries(found.astype(f"<u{width}").view(np.uint8), first * width)]

    plain = staged(with_text_columns(docs.select(key, text), text, "ids binary", ids, [key]), "token-ids")
    counts = plain.select("ids").mapInArrow(_counts(width), "id bigint, count bigint").groupBy("id").agg(F.sum("count").alias("count"))
    # At most one row for each entry of the vocabulary.
    ranked = counts.toPandas().sort_values(["count", "id"], ascending=[False, True], ignore_index=True)
    ranked["rank"] = ranked.index
    docs.sparkSession.createDataFrame(ranked, "id bigint, count bigint, rank bigint").coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(max(size, end_id + 1), np.uint32)
    rank_of[ranked["id"].to_numpy()] = ranked["rank"].to_numpy()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in _bounded(batches):
            raw, first = _flat(batch.column("ids"))
            controls, control_first, data, data_first = varbyte.encode(rank_of[raw.view(f"<u{width}")], first // width)
            count = np.diff(first) // width
            ahead = before + starts_of(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(np.full(len(count), part, np.int32)), pa.array(ahead[:-1]), pa.array(count),
                 binaries(controls, control_first), binaries(data, data_first)],
                names=[key, "part", "before", "n_tokens", "controls", "data"],
            )
            before = int(ahead[-1])

    schema = StructType([plain.schema[key], *StructType.fromDDL("part int, before bigint, n_tokens bigint, controls binary, data binary").fields])
    ordered = plain.repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(f"{folder}/documents")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Documents of a token folder: key, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum covers the decoded ids as little-endian unsigned 32-bit
    integers; ``with_ids`` adds the ids themselves as ``ids``.
    """
    ranks = spark.read.parquet(f"{folder}/ranks").select("id", "rank").toPandas().sort_values("rank")
    id_of = ranks["id"].to_numpy().astype(np.uint32)
    stored = spark.read.parquet(f"{folder}/documents")
    key = stored.columns[0]
    fields = "part int, before bigint, n_tokens bigint, ids_crc32 bigint" + (", ids array<int>" if with_ids else "")
    schema = StructType([stored.schema[key], *StructType.fromDDL(fields).fields])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _bounded(batches):
            count = batch.column("n_tokens").to_numpy()
            controls, control_first = _flat(batch.column("controls"))
            ids = id_of[varbyte.decode(controls, control_first, _flat(batch.column("data"))[0], count)]
            first = starts_of(count)
            raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            columns = [*(batch.column(c) for c in (key, "part", "before", "n_tokens")), pa.array(sums, pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.view(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    totals = stored.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("total")).orderBy("part").toPandas()
    ahead = spark.createDataFrame(
        [(int(p), int(a)) for p, a in zip(totals["part"], starts_of(totals["total"].to_numpy(np.int64)))], "part int, ahead bigint"
    )
    found = stored.mapInArrow(decode, schema).join(F.broadcast(ahead), "part")
    return found.select(key, (F.col("ahead") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *(["ids"] if with_ids else []))
