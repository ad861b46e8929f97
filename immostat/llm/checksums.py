"""CRC-32C of many byte strings at once, as numpy arrays.

The checksum of a string is linear in its bits, so the strings are cut into lanes
of equal length that advance side by side, and the lanes' results are joined in
the same way. All strings consist of whole 32-bit words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

POLYNOMIAL = 0x82F63B78  # Castagnoli, lowest bit first
LANE = 64
MASK_DELTA = 0xA282EAD8


def advance(value: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """What the tables make of each value; one table for each byte."""
    return tables[0][value & 255] ^ tables[1][value >> 8 & 255] ^ tables[2][value >> 16 & 255] ^ tables[3][value >> 24]


@lru_cache
def past_words(level: int) -> np.ndarray:
    """Tables that carry a checksum past ``LANE`` to the power of ``level`` words of zeros."""
    if level:
        tables = steps = past_words(level - 1)
        for _ in range(LANE - 1):
            tables = advance(tables, steps)
        return tables
    value = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(32):
        value = value >> 1 ^ np.where(value & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    return value


def crc32c(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32C of each string; ``words`` has all strings one after the other, ``sizes`` their numbers of words (one at least)."""
    if not len(sizes):
        return np.zeros(0, np.uint32)
    words = words.astype(np.uint32, copy=True)
    words[np.cumsum(sizes) - sizes] ^= np.uint32(0xFFFFFFFF)
    values, level = advance(words, past_words(0)), 0
    while level == 0 or sizes.max() > 1:
        lanes = -(-sizes // LANE)
        ends = np.cumsum(lanes) * LANE
        # Strings stand at the end of their lanes: zeros in front change nothing.
        padded = np.zeros(ends[-1], np.uint32)
        padded[np.arange(len(values)) + np.repeat(ends - np.cumsum(sizes), sizes)] = values
        padded = padded.reshape(-1, LANE)
        values = padded[:, 0]
        for i in range(1, LANE):
            values = advance(values, past_words(level)) ^ padded[:, i]
        sizes, level = lanes, level + 1
    return values ^ np.uint32(0xFFFFFFFF)


def masked(checksum: np.ndarray) -> np.ndarray:
    """Checksums in a form that is safe to store beside data that holds checksums itself."""
    return (checksum >> 15 | checksum << 17) + np.uint32(MASK_DELTA)
