"""Passages that several documents share, removed wherever an earlier document has them too.

Passages are compared as windows of a fixed number of words. Hashing every
window of a corpus would move more bytes than the texts themselves, so short
runs of words are hashed first, at the places of a difference cover only: the
residues 0, 1 and 3 modulo 7 differ by every number modulo 7, so two equal
windows always have such a run in the same place within them, wherever they
begin. Only windows around runs that occur twice are then compared whole.

Texts are kept in compressed blocks. A block asks about its runs, and later
about its windows, in buckets of hashes; each bucket answers every block with
one bit for each hash. So a passage found in a third of all documents costs a
bucket one row for each block, and no pairs are ever made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeflow.llm.arrays import Words, byte_table, mixed, ranges, slices, starts_of, strings, text_bytes, text_column, words_of
from tradeflow.llm.staging import staged
from tradeflow.session import scratch_path

PERIOD, COVER = 7, (0, 1, 3)
COVERED = np.isin(np.arange(PERIOD), COVER)
# Text in a block, and text whose hashes meet in one bucket.
BLOCK_BYTES, BUCKET_BYTES = 4 << 20, 16 << 20
EXACT = byte_table(bytes(b for b in range(128) if b != 32 and not 9 <= b <= 13), lower=False)
ADDED = "n_words bigint, n_removed bigint"
# A document without an id comes after all others.
NO_ID = np.iinfo(np.int64).max


def _blocks(docs: DataFrame, text: str) -> DataFrame:
    """All rows of ``docs`` in compressed blocks: ``block``, ``size`` (bytes of text) and ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
        for part in slices(batches, text, BLOCK_BYTES):
            out = pa.BufferOutputStream()
            # A slice of its own, so that the block holds no bytes of its neighbours.
            own = pa.Table.from_batches([part]).take(pa.array(np.arange(part.num_rows))).combine_chunks()
            with pa.ipc.new_stream(out, own.schema, options=options) as stream:
                stream.write_table(own)
            yield pa.RecordBatch.from_pydict({"block": [number], "size": [own.nbytes], "rows": [out.getvalue().to_pybytes()]})
            number += 1

    path = scratch_path(docs.sparkSession, "text-blocks")
    found = docs.mapInArrow(run, "block bigint, size bigint, rows binary")
    # Blocks are compressed already; small row groups let several tasks read one file.
    found.write.option("compression", "none").option("parquet.block.size", 4 * BLOCK_BYTES).parquet(path)
    return docs.sparkSession.read.schema(found.schema).parquet(path)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words. A run is made of two shorter ones, which may overlap."""
    done = 1
    while done < length:
        step = min(done, length - done)
        words = mixed(words[:-step] * np.uint64(0x9E3779B97F4A7C15) ^ words[step:])
        done += step
    return words


def buckets_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, by its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)


def _marked(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` places lie in a range of ``length`` from one of the ``starts``."""
    edges = np.zeros(size + length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges)[:size] > 0


class Block:
    """The words of a block's texts, with what is asked about them and what the answers mean."""

    def __init__(self, rows: bytes, key: str, text: str, window: int, buckets: int):
        self.rows = pa.ipc.open_stream(rows).read_all().combine_chunks()
        self.window, self.buckets = window, buckets
        texts = self.rows[text].chunk(0) if self.rows.num_rows else pa.array([], pa.string())
        self.words: Words = words_of(text_column(texts), EXACT)
        data, offsets = text_bytes(self.words.distinct)
        view, edges = memoryview(data), offsets.tolist()
        distinct = np.fromiter((xxhash.xxh64_intdigest(view[a:b], 42) for a, b in zip(edges, edges[1:])), np.uint64, len(edges) - 1)
        self.hashes = distinct[self.words.codes]
        self.until = np.repeat(self.words.first[1:], np.diff(self.words.first))  # where each word's text ends
        self.ids = self.rows[key].cast(pa.int64()).fill_null(NO_ID).to_numpy()[self.words.texts]

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places of hashed runs; their different hashes as sent, each one's count, and each place's hash among these."""
        length = self.window - PERIOD + 1
        hashes = run_hashes(self.hashes, length)
        from_start = np.arange(len(hashes)) - self.words.first[self.words.texts[: len(hashes)]]
        at = np.flatnonzero(COVERED[from_start % PERIOD])
        at = at[at + length <= self.until[at]]
        # Sorted hashes are sorted by bucket too.
        found, place, counts = np.unique(hashes[at], return_inverse=True, return_counts=True)
        return at, found, counts, place.ravel()

    def windows(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places of windows around shared runs; their different hashes, checks and first documents as sent, and each place's among these."""
        at, _, counts, place = self.anchors()
        runs = at[(shared | (counts > 1))[place]]
        near = _marked(len(self.hashes), np.maximum(runs - PERIOD + 1, 0), PERIOD)
        at = np.flatnonzero(near)
        at = at[at + self.window <= self.until[at]]
        hashes = run_hashes(self.hashes, self.window)[at]
        order = np.argsort(hashes)
        heads = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
        least = np.minimum.reduceat(self.ids[at][order], heads) if len(heads) else np.zeros(0, np.int64)
        # Sent by bucket and then in the order of the texts, so that ids come in runs, which compress well.
        chosen = order[heads]
        sent = np.argsort(chosen)
        sent = sent[np.argsort(buckets_of(hashes[chosen[sent]], self.buckets), kind="stable")]
        rank = np.empty(len(sent), np.int64)
        rank[sent] = np.arange(len(sent))
        place = np.empty(len(order), np.int64)
        place[order] = np.repeat(rank, np.diff(np.append(heads, len(order))))
        chosen = chosen[sent]
        # A second hash: with 64 bits alone, different windows of a very large corpus would meet.
        checks = run_hashes(mixed(self.hashes + np.uint64(1)), self.window)[at[chosen]].astype(np.uint16)
        return at, hashes[chosen], checks, least[sent], place

    def kept(self, shared: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Which words stay: those in no window that an earlier document has too."""
        at, _, _, first, place = self.windows(shared)
        repeats = at[earlier[place] | (self.ids[at] > first[place])]
        return ~_marked(len(self.hashes), repeats, self.window)


def _answer(answers: list | None) -> np.ndarray:
    """The bits of all buckets' answers, in the order in which the block asked."""
    bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["asked"]) for a in answers or ()]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


def _questions(hashes: np.ndarray, buckets: int, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each bucket with its share of the columns, which are sorted by bucket, one after the other."""
    bucket = buckets_of(hashes, buckets)
    heads = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1]) != 0)
    for a, b in zip(heads.tolist(), [*heads[1:].tolist(), len(bucket)]):
        yield int(bucket[a]), b"".join(c[a:b].tobytes() for c in columns)


def _ask_runs(block: Block, answers: dict) -> Iterator[tuple[int, bytes]]:
    _, hashes, _, _ = block.anchors()
    return _questions(hashes, block.buckets, hashes.astype(np.uint32))


def _ask_windows(block: Block, answers: dict) -> Iterator[tuple[int, bytes]]:
    _, hashes, checks, first, _ = block.windows(_answer(answers["shared"]))
    return _questions(hashes, block.buckets, hashes, checks, first)


def _columns(asked: pa.ChunkedArray, *types: type) -> tuple[np.ndarray, list[np.ndarray]]:
    """How many entries each block asked about, and all blocks' columns."""
    width = sum(np.dtype(t).itemsize for t in types)
    values = [v.as_buffer() for v in asked]
    counts = np.array([v.size // width for v in values], np.int64)
    columns, at = [], np.zeros(len(values), np.int64)
    for kind in types:
        columns.append(np.concatenate([np.frombuffer(v, kind, n, a) for v, n, a in zip(values, counts.tolist(), at.tolist())]))
        at += counts * np.dtype(kind).itemsize
    return counts, columns


def _answers(asked: pa.Table, counts: np.ndarray, bits: np.ndarray) -> pa.Table:
    first = starts_of(counts)
    packed = [np.packbits(bits[a:b]).tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    return pa.table({"block": asked["block"], "bucket": asked["bucket"], "asked": pa.array(counts, pa.int32()), "bits": pa.array(packed, pa.binary())})


def _in_two_blocks(asked: pa.Table) -> pa.Table:
    """Which runs of words another block has too."""
    counts, (hashes,) = _columns(asked["keys"], np.uint32)
    _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
    return _answers(asked, counts, (times > 1)[place.ravel()])


def _in_earlier_document(asked: pa.Table) -> pa.Table:
    """Which windows another block has in a document with a smaller id."""
    counts, (hashes, checks, ids) = _columns(asked["keys"], np.uint64, np.uint16, np.int64)
    order = np.lexsort((ids, checks, hashes))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)
    least = ids[order[new]][np.cumsum(new) - 1]
    earlier = np.empty(len(order), bool)
    earlier[order] = least < ids[order]
    return _answers(asked, counts, earlier)


def remove_repeats(docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the passages that a document with a smaller id has too.

    A passage is any ``window`` (7 or more) consecutive words of one document,
    words being runs without ASCII white space, compared as they are. Passages are
    judged on the given texts, not on what is left of them. ``text`` becomes the words
    that stay, joined by single spaces; ``n_words`` and ``n_removed`` are added and
    replace columns of that name; all other columns stay as they are.

    Null and empty texts have no words and become empty. Rows that share an id never
    remove each other's passages; rows without an id come after all others. An empty
    table gives an empty one.
    """
    if window < PERIOD:
        raise ValueError(f"window must be {PERIOD} words or more")
    docs = docs.drop(*[c for c in ("n_words", "n_removed") if c in docs.columns])
    blocks = _blocks(docs, text)
    size = blocks.agg(F.sum("size")).first()[0] or 0
    opened = partial(Block, key=key, text=text, window=window, buckets=1 + size // BUCKET_BYTES)

    def answered(asking: DataFrame, ask: Callable, settle: Callable, name: str) -> DataFrame:
        """Ask about all blocks and return, for each, its buckets' answers as the column ``name``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    values = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                    found = list(ask(opened(values["rows"]), values))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([b for b, _ in found], pa.int32()), pa.array([values["block"]] * len(found), pa.int64()), pa.array([k for _, k in found], pa.binary())],
                        names=["bucket", "block", "keys"],
                    )

        asked = asking.mapInArrow(run, "bucket int, block bigint, keys binary")
        bits = asked.groupBy("bucket").applyInArrow(settle, "block bigint, bucket int, asked int, bits binary")
        answers = bits.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "asked", "bits"))).alias(name))
        return staged(answers, f"{name}-passages")

    shared = blocks.join(answered(blocks, _ask_runs, _in_two_blocks, "shared"), "block", "left")
    judged = shared.join(answered(shared, _ask_windows, _in_earlier_document, "earlier"), "block", "left")
    names = docs.columns

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = opened(batch.column("rows")[row].as_py())
                kept = block.kept(_answer(batch.column("shared")[row].as_py()), _answer(batch.column("earlier")[row].as_py()))
                words, stay = block.words, starts_of(kept)[block.words.first]
                columns = {c: block.rows[c] for c in names}
                columns[text] = pa.chunked_array([_joined(words, kept, stay)]).cast(block.rows.schema.field(text).type)
                counts = np.diff(words.first)
                columns |= {"n_words": pa.array(counts), "n_removed": pa.array(counts - np.diff(stay))}
                yield from pa.table(columns).combine_chunks().to_batches()

    return judged.mapInArrow(cleaned, StructType([*docs.schema.fields, *StructType.fromDDL(ADDED).fields]))


def _joined(words: Words, kept: np.ndarray, first: np.ndarray) -> pa.StringArray:
    """The kept words of each text, joined by single spaces; ``first`` is the place of a text's first kept word."""
    at, lengths = words.at[kept], (words.until - words.at)[kept]
    begin = starts_of(lengths + 1)
    flat = np.full(begin[-1], 32, np.uint8)
    flat[ranges(begin[:-1], lengths)] = words.data[ranges(at, lengths)]
    # The space after a text's last word goes.
    last = first[1:][np.diff(first) > 0]
    flat = np.delete(flat, begin[last] - 1)
    return strings(flat, begin[first] - np.searchsorted(last, first, side="right"))
