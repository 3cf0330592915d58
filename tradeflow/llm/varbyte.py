"""Byte-aligned variable-length coding of integers with separate control bytes.

Each number takes one to four little-endian bytes. The byte counts, less one,
are two-bit codes; four of them make one control byte, lowest bits first. A
text's controls and data are stored apart, so both are read by table lookup.
"""

from __future__ import annotations

import numpy as np

from tradeflow.llm.arrays import ranges, starts_of

# The four byte counts that each control byte stands for.
BYTE_COUNTS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode(numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Controls, where each text's begin, data, and where each text's begin.

    ``first`` gives each text's place in ``numbers``, with the end as last entry.
    """
    extra = (numbers > 0xFF).astype(np.int64) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    count = np.diff(first)
    controls = starts_of(-(-count // 4))
    codes = np.zeros(4 * controls[-1], np.uint8)
    codes[ranges(4 * controls[:-1], count)] = extra
    packed = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return packed, controls, data, starts_of(extra + 1)[first]


def decode(controls: np.ndarray, control_first: np.ndarray, data: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the texts, one text after the other; ``count`` tells how many each has."""
    lengths = BYTE_COUNTS[controls].ravel()[ranges(4 * control_first[:-1], count)]
    at = starts_of(lengths)[:-1]
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    numbers = padded[at]
    for byte in range(1, 4):
        more = lengths > byte
        numbers[more] |= padded[at[more] + byte] << np.uint32(8 * byte)
    return numbers
