"""Packing of tokenised documents into fixed-length training sequences.

Documents are tokenised once and cut into pieces: as many full sequences as
they fill, and the rest in pieces of at most a quarter sequence. The pieces are
dealt at random into groups of a few thousand; within each, Karmarkar-Karp
differencing deals them into windows of near-equal length that all fit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tradeflow.llm.arrays import slices, starts_of, text_column
from tradeflow.llm.differencing import windows
from tradeflow.llm.staging import staged
from tradeflow.llm.tokens import tokenizer

# Pieces dealt into windows together.
GROUP_PIECES = 2048
# Where a piece lies: in its document, and in its sequence.
PLACE = ("start", "length", "offset")


def cut(lengths: np.ndarray, capacity: int, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, start and length of every piece of documents of these lengths."""
    full, rest = np.divmod(lengths, capacity)
    parts = -(-rest // piece)
    doc = np.repeat(np.arange(len(lengths)), full + parts)
    place = np.arange(len(doc)) - np.repeat(starts_of(full + parts)[:-1], full + parts)
    whole = full[doc]
    start = np.where(place < whole, place * capacity, whole * capacity + (place - whole) * piece)
    return doc, start, np.where(place < whole, capacity, np.minimum(piece, lengths[doc] - start))


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, piece: int, end_id: int, key: str = "doc_id", text: str = "text", with_ids: bool = False
) -> DataFrame:
    """One row per piece: ``key``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, and ``ids`` on request."""
    source = docs.select(key, text)
    fields = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + (", ids array<int>" if with_ids else "")
    schema = StructType([source.schema[key], *StructType.fromDDL(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        for part in slices(batches, text):
            ids, first = encoder.encode(text_column(part.column(text)), end_id)
            doc, start, length = cut(np.diff(first), capacity, piece)
            at = first[doc] + start
            raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            columns = [part.column(key).take(pa.array(doc)), start, length, np.array(sums, np.int64), np.diff(first)[doc]]
            if with_ids:  # pieces adjoin, in order, so they share one buffer of values
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.view(np.int32))))
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=schema.names)

    return source.mapInArrow(run, schema)


def _deal(capacity: int):
    def run(group: pa.Table) -> pa.Table:
        """Full pieces are sequences of their own; differencing deals out the others."""
        group = group.combine_chunks()
        length = group["length"].to_numpy()
        window = np.zeros(len(length), np.int64)
        full = length == capacity
        window[~full] = windows(length[~full], capacity)
        taken = window[~full].max() + 1 if (~full).any() else 0
        window[full] = taken + np.arange(full.sum())
        order = np.argsort(window, kind="stable")
        before = starts_of(length[order])[:-1]
        heads = np.diff(window[order], prepend=-1) > 0
        offset = np.empty_like(length)
        offset[order] = before - np.maximum.accumulate(np.where(heads, before, 0))
        sequence = (group["_group"].to_numpy() << 32) + window
        return group.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return run


def _joined(capacity: int, key: str, schema: StructType):
    deal = _deal(capacity)

    def run(group: pa.Table) -> pa.Table:
        """One row per sequence of the group, with its ids and the place of every piece."""
        placed = deal(group).sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).combine_chunks()
        sequence, tokens = placed["sequence_id"].to_numpy(), starts_of(placed["length"].to_numpy())
        first = np.append(np.flatnonzero(np.diff(sequence, prepend=-1)), len(sequence))
        pieces = pa.StructArray.from_arrays([placed[name].combine_chunks() for name in (key, *PLACE)], names=["doc_id", *PLACE])
        return pa.table([
            pa.array(sequence[first[:-1]]),
            pa.array(np.diff(tokens[first])),
            pa.ListArray.from_arrays(pa.array(tokens[first], pa.int32()), pc.list_flatten(placed["ids"]).combine_chunks()),
            pa.ListArray.from_arrays(pa.array(first, pa.int32()), pieces),
        ], names=schema.names)

    return run


def _grouped(docs: DataFrame, tokenizer_path: str, capacity: int, piece: int | None, end_id: int, key: str, text: str, with_ids: bool) -> DataFrame:
    """All pieces, dealt at random into groups (``_group``) of about ``GROUP_PIECES``."""
    pieces = token_pieces(docs, tokenizer_path, capacity, piece or max(1, capacity // 4), end_id, key, text, with_ids)
    pieces = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "token-pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    return pieces.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups))).drop("_row")


def pack(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, piece: int | None = None, end_id: int = 1,
    key: str = "doc_id", text: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Every piece of every document and its place in a sequence of at most ``capacity`` tokens.

    Returns ``key``, ``start`` (tokens of its document before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    (the piece's gapless place in the sequence); with ``with_ids`` also ``ids``.
    ``end_id`` closes every document, so null and empty texts have one token.
    Repeated rows are documents of their own. ``piece`` bounds the pieces that
    share a sequence (a quarter of ``capacity``, unless given): shorter pieces
    leave less padding and cut documents more often.
    """
    dealt = _grouped(docs, tokenizer_path, capacity, piece, end_id, key, text, with_ids)
    schema = StructType([f for f in dealt.schema.fields if f.name != "_group"]).add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("_group").applyInArrow(_deal(capacity), schema)


def sequences(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, piece: int | None = None, end_id: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The packed sequences themselves, under the rules of :func:`pack`.

    One row each: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``, the
    documents in it (``doc_id``) with start, length and offset. All pieces of a
    sequence lie in one group, so their ids are shuffled only once.
    """
    dealt = _grouped(docs, tokenizer_path, capacity, piece, end_id, key, text, with_ids=True)
    part = StructType([StructField("doc_id", dealt.schema[key].dataType)])
    for name in PLACE:
        part = part.add(name, "long")
    schema = StructType.fromDDL("sequence_id bigint, n_tokens bigint, ids array<int>").add("pieces", ArrayType(part))
    return dealt.groupBy("_group").applyInArrow(_joined(capacity, key, schema), schema)
