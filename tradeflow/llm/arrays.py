"""Numpy views of Arrow text columns, shared by the operators that run over whole texts.

Every helper works on one Arrow batch inside a Spark task. Words are found on
the UTF-8 bytes of the whole batch at once, and repeated words are looked at
once per batch, so no Python code runs per character or per word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a longer single text is a slice of its own.
SLICE_BYTES = 8 << 20


def text_column(column: pa.Array) -> pa.StringArray:
    """The column as 32-bit-offset strings, nulls as empty texts."""
    if not pa.types.is_string(column.type):
        column = column.cast(pa.string())
    return pc.fill_null(column, "") if column.null_count else column


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts, and where each text starts (one more entry than texts)."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Arrow strings over adjoining slices of UTF-8 ``data``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)), pa.py_buffer(np.ascontiguousarray(data))
    )


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Arrow binary values over adjoining slices of ``data``."""
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)), pa.py_buffer(np.ascontiguousarray(data))],
    )


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices holding at most ``limit`` bytes of ``column``, one row at least."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(text_column(batch.column(column)))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Running total of ``counts`` with a leading zero."""
    out = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=out[1:])
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of each range, one range after the other."""
    offsets = starts_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass
class Words:
    """The words of a batch of texts.

    ``codes`` gives each word's place in ``distinct``; ``first`` gives the index
    of each text's first word (one more entry than texts); ``at`` and ``until``
    are byte positions in ``data``, the batch's own bytes.
    """

    codes: np.ndarray
    distinct: pa.StringArray
    first: np.ndarray
    at: np.ndarray
    until: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def byte_table(kept: bytes, lower: bool = True) -> np.ndarray:
    """A 256-entry map: kept bytes and all beyond ASCII stay (A-Z in lower case), others become 0."""
    table = np.zeros(256, np.uint8)
    for byte in [*kept, *range(128, 256)]:
        table[byte] = byte + 32 if lower and 65 <= byte <= 90 else byte
    return table


LETTERS = byte_table(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
NOT_SPACE = byte_table(bytes(b for b in range(128) if b != 32 and not 9 <= b <= 13))


def _apart() -> np.ndarray:
    """For each code point, whether it is punctuation, a symbol, a space or a control character beyond ASCII."""
    table = np.zeros(0x110000, bool)
    # Later planes hold letters, marks and private characters only.
    table[128:0x20000] = [unicodedata.category(chr(point))[0] in "PSZ" or 128 <= point < 160 for point in range(128, 0x20000)]
    table[[0x200B, 0x2060, 0xFEFF]] = True  # spaces without width
    return table


APART = _apart()


def _separators(data: np.ndarray) -> np.ndarray:
    """Where the bytes of separators beyond ASCII are."""
    at = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[at] >= 0xE0) + (data[at] >= 0xF0)
    point = data[at].astype(np.int32) & (0x7F >> size)
    for step in range(1, 4):
        longer = np.flatnonzero(size > step)
        point[longer] = point[longer] << 6 | data[at[longer] + step] & 0x3F
    found = APART[point]
    return ranges(at[found], size[found])


def words_of(texts: pa.StringArray, table: np.ndarray = LETTERS) -> Words:
    """Split texts into runs of the bytes that ``table`` keeps; words never cross texts.

    With ``LETTERS``, punctuation, symbols and spaces beyond ASCII part words too.
    """
    data, offsets = text_bytes(texts)
    mapped = table[data]
    kept = mapped != 0
    if table is LETTERS:
        kept[_separators(data)] = False
    begins = kept.copy()
    begins[1:] &= ~kept[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = kept[heads]
    at = np.flatnonzero(begins)
    packed = starts_of(kept)
    compact = np.append(packed[at], packed[-1])
    words = strings(mapped[kept], compact).dictionary_encode() if len(at) else pa.array([], pa.string()).dictionary_encode()
    return Words(
        codes=words.indices.to_numpy(zero_copy_only=False).astype(np.int64), distinct=words.dictionary,
        first=np.searchsorted(at, offsets), at=at, until=at + np.diff(compact), data=data, offsets=offsets,
    )
