"""Vectorised word and shingle hashes of whole texts.

Words are runs of bytes other than blanks (0x20 and 0x09 to 0x0D), compared
with A-Z in lower case. All rows of an Arrow column are hashed at once: a
running polynomial sum over the bytes gives every word's hash from two
lookups, without a Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_CASED_VALUES = _BYTE_VALUES.copy()
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z as a-z
_STEP = np.uint64(0xD1342543DE82EF95)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = max(n + n // 8, 1 << 18)
        for k, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in a row, and where each text begins; null is empty."""
    col = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = col.buffers()
    if not len(col):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[col.offset : col.offset + len(col) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    return data, at - at[0]


def word_hashes(texts: pa.Array, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word. ``cased`` tells A-Z from a-z."""
    data, at = column_bytes(texts)
    blank = _BLANK[data]
    border = np.zeros(len(data) + 1, bool)
    border[at] = True
    padded = np.concatenate(([True], blank, [True]))
    starts = np.flatnonzero(~blank & (padded[:-2] | border[:-1]))
    ends = np.flatnonzero(~blank & (padded[2:] | border[1:])) + 1
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CASED_VALUES if cased else _BYTE_VALUES)[data] * powers[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, at)


def shingle_sets(texts: pa.Array, size: int = 5):
    """Yield each text's distinct hashes of ``size`` consecutive words, ascending.

    A text of fewer words has its whole sequence as one shingle; a text
    without words, or null, has none.
    """
    words, first = word_hashes(texts)
    whole = max(0, len(words) - size + 1)
    runs = np.zeros(whole, np.uint64)
    for j in range(size):
        runs = runs * _STEP + words[j : j + whole]
    runs = mixed(runs)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            short = 0
            for word in words[a:b].tolist():
                short = (short * int(_STEP) + word + 1) % (1 << 64)
            yield mixed(np.array([short], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
