"""Vectorized hashes of words and word windows for whole Arrow columns of text.

Words are what stands between ASCII white space. Hashes depend on the text
alone, so all workers agree on them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
_random = np.random.default_rng(20240607)
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[[32, *range(9, 14)]] = 0
_LOWER = _CODES.copy()
_LOWER[65:91] = _CODES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((BASE, UNBASE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column in order, and for each text the end of its words.

    ``lower`` treats A-Z as a-z. NULL texts have no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    values = (_LOWER if lower else _CODES)[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    ends = np.searchsorted(starts, offsets[1:])
    if not len(starts):
        return np.zeros(0, np.uint64), ends
    powers, inverse = _power_tables(len(data))
    values *= powers[:len(data)]
    return mix(np.add.reduceat(values, starts) * inverse[starts]), ends


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, also of runs across two texts."""
    count = max(0, len(words) - size + 1)
    total, done, block, width = np.zeros(count, np.uint64), 0, words, 1
    while done < size:  # join blocks of 1, 2, 4, ... words as the bits of the size ask for
        if size & width:
            total = total * np.uint64(pow(BASE, width, 1 << 64)) + block[done:done + count]
            done += width
        if done < size:
            block = block[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + block[width:]
            width *= 2
    return mix(total)


def text_of(ends: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
