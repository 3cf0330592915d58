"""Near-copies by SimHash: fingerprints within a few bits of each other form groups.

Two fingerprints that differ in at most three bits differ in at most one bit of
one of their 32-bit halves. For each half, every fingerprint emits the values
at which it can meet such a partner half-way: the half itself, and the half with
any one of its set bits cleared (of two halves that differ in one bit, exactly
one has that bit set, and clearing it gives the other). Rows are shuffled on
these values; colliding fingerprints are compared over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.arrays import text_column
from tradeflow.llm.fingerprints import simhash
from tradeflow.llm.graph import components
from tradeflow.llm.staging import staged, with_text_columns

MOST_BITS = 3
# Beyond this many fingerprints at one meeting value, compare those that meet in the other half too.
WIDE_RUN = 2048
QUARTER_BITS = np.uint64(1) << np.arange(16, dtype=np.uint64)


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add each text's SimHash as the bigint column ``fingerprint`` (same bits, signed)."""
    return with_text_columns(
        docs, text, "fingerprint bigint",
        lambda part: [simhash(text_column(part.column(text)), shingle_words).view(np.int64)], keep,
    )


def _meeting_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each fingerprint, both halves and each half with one set bit cleared."""
    flips = np.uint64(1) << np.arange(32, dtype=np.uint64)
    for batch in batches:
        whole = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for k, half in enumerate((whole & np.uint64(0xFFFFFFFF), whole >> np.uint64(32))):
            row, bit = np.nonzero(half[:, None] & flips)
            values = np.concatenate([half, half[row] ^ flips[bit]]) | np.uint64(k << 32)
            owners = np.concatenate([whole, whole[row]])
            yield pa.RecordBatch.from_arrays([values.view(np.int64), owners.view(np.int64)], names=["value", "fingerprint"])


def _within(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= bits


def _close_pairs(marks: np.ndarray, bits: int, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within ``bits`` of each other among adjoining rows of the same group."""
    same = np.arange(len(groups))
    for step in range(1, len(groups)):
        # Rows whose partner one step nearer was of another group have none further on.
        same = same[same + step < len(groups)]
        same = same[groups[same + step] == groups[same]]
        if not len(same):
            return
        near = same[_within(marks[same], marks[same + step], bits)]
        if len(near):
            yield near, near + step


def _spanning(size: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index that each index reaches over the pairs."""
    label = np.arange(size)
    if pairs:
        a, b = (np.concatenate(x) for x in zip(*pairs))
        while True:
            low = np.minimum(label[a], label[b])
            new = label.copy()
            np.minimum.at(new, a, low)
            np.minimum.at(new, b, low)
            np.minimum.at(new, label[a], low)
            np.minimum.at(new, label[b], low)
            new = new[new]
            if np.array_equal(new, label):
                break
            label = new
    return label


def _links_of(values: np.ndarray, marks: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough links between the fingerprints that share a value to keep all of their connections."""
    heads = np.flatnonzero(np.diff(values, prepend=values[:1] - 1))
    sizes = np.diff(np.append(heads, len(values)))
    wide = np.repeat(sizes > WIDE_RUN, sizes)
    pairs = list(_close_pairs(marks[~wide], bits, values[~wide]))
    places = np.flatnonzero(~wide)
    pairs = [(places[a], places[b]) for a, b in pairs]
    for head, size in zip(heads[sizes > WIDE_RUN], sizes[sizes > WIDE_RUN]):
        # They all share one half, so only the other one tells them apart: of its two
        # quarters, one differs in at most one bit, and again they meet half-way.
        run = marks[head : head + size]
        other = run >> np.uint64(32) if values[head] >> 32 == 0 else run
        for quarter in range(2):
            key = (other >> np.uint64(16 * quarter)) & np.uint64(0xFFFF)
            row, bit = np.nonzero(key[:, None] & QUARTER_BITS)
            owner, key = np.append(np.arange(size), row), np.append(key, key[row] ^ QUARTER_BITS[bit])
            order = np.argsort(key, kind="stable")
            owner = head + owner[order]
            pairs += [(owner[a], owner[b]) for a, b in _close_pairs(marks[owner], bits, key[order])]
    root = _spanning(len(values), pairs)
    linked = np.flatnonzero(root != np.arange(len(values)))
    return marks[linked], marks[root[linked]]


def _links(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by value; a value's rows may go on in the next batch."""
        values, marks = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def found(values: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
            a, b = _links_of(values, marks, bits)
            return pa.RecordBatch.from_arrays([a.view(np.int64), b.view(np.int64)], names=["a", "b"])

        for batch in batches:
            values = np.concatenate([values, batch.column(0).to_numpy(zero_copy_only=False)])
            marks = np.concatenate([marks, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if len(values):
                done = np.searchsorted(values, values[-1])
                yield found(values[:done], marks[:done])
                values, marks = values[done:], marks[done:]
        yield found(values, marks)

    return run


def fingerprint_groups(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Linked fingerprints and the smallest one they reach, as ``node`` and ``root``.

    ``distinct`` has one bigint column of different fingerprints; those that
    differ in at most ``most_bits`` (three or fewer) bits are linked.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("most_bits must lie between 0 and 3: two halves leave one bit to a half")
    met = distinct.mapInArrow(_meeting_values, "value bigint, fingerprint bigint")
    near = met.repartition("value").sortWithinPartitions("value", "fingerprint").mapInArrow(_links(most_bits), "a bigint, b bigint")
    return components(near)


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, most_bits: int = MOST_BITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint and group, as ``key``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key reachable over links. Null and empty
    texts have fingerprint zero and link like any other; repeated rows stay,
    in one group. Rows without a key get the group of their fingerprint.
    Equal fingerprints are merged before any link is looked for, so a large
    group of copies costs one row.
    """
    marked = staged(fingerprints(docs.select(key, text), shingle_words, text, [key]), "fingerprints")
    least = staged(marked.groupBy("fingerprint").agg(F.min(key).alias("least")), "distinct-fingerprints")
    groups = fingerprint_groups(least.select("fingerprint"), most_bits)
    rooted = least.join(groups, least.fingerprint == groups.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )
