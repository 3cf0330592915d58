"""SimHash fingerprints of whole texts from hashed word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from tradeflow.llm.arrays import NOT_SPACE, starts_of, words_of

# Hash bits counted at once (rows of 64 bytes).
SHINGLE_BLOCK = 1 << 18


def simhash(texts: pa.StringArray, shingle_words: int, seed: int = 42) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text.

    Words are maximal runs without ASCII white space, A-Z in lower case. A
    shingle is ``shingle_words`` words joined by single spaces, or all words of
    a shorter text; its hash is XXH64. A fingerprint bit is set when it is set
    in more than half of the text's shingle hashes. A text without words gets 0.
    """
    words = words_of(texts, NOT_SPACE)
    lengths = words.until - words.at
    spaced = starts_of(lengths + 1)
    flat = np.full(spaced[-1], 32, np.uint8)
    inner = np.ones(len(flat), bool)
    inner[spaced[1:] - 1] = False
    mapped = NOT_SPACE[words.data]
    flat[inner] = mapped[mapped != 0]

    per_text = np.diff(words.first)
    shingles = np.where(per_text > 0, np.maximum(per_text - shingle_words + 1, 1), 0)
    first = starts_of(shingles)
    begin = np.repeat(words.first[:-1] - first[:-1], shingles) + np.arange(first[-1])
    last = np.minimum(begin + shingle_words, np.repeat(words.first[1:], shingles))
    view, digest = memoryview(flat), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(view[a:b], seed) for a, b in zip(spaced[begin].tolist(), (spaced[last] - 1).tolist())), np.uint64, len(begin)
    )
    return majority_bits(hashes, first)


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per group of adjoining hashes, the bits that are set in more than half of them."""
    totals = np.zeros((len(first) - 1, 64), np.int64)
    group = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for at in range(0, len(hashes), SHINGLE_BLOCK):
        part, owner = hashes[at : at + SHINGLE_BLOCK], group[at : at + SHINGLE_BLOCK]
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        heads = np.flatnonzero(np.diff(owner, prepend=-1))
        totals[owner[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
    set_bits = totals * 2 > np.diff(first)[:, None]
    return np.packbits(set_bits, axis=1).view(">u8").ravel().astype(np.uint64)
