"""Fingerprints of words and word shingles, computed on whole Arrow text columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Words are hashed from their UTF-8 bytes with
numpy, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# A random 64-bit value per byte; separators count nothing.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
BYTE_VALUES[SEPARATORS] = 0

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)

PIECE_BYTES = 4 << 20


_POWERS = [np.ones(1, dtype=np.uint64)] * 2


def powers(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of ``BASE`` and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        for k, factor in enumerate((BASE, BASE_INVERSE)):
            row = np.full(n, factor, dtype=np.uint64)
            row[0] = 1
            _POWERS[k] = np.cumprod(row, dtype=np.uint64)
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (SplitMix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's start in them, plus the end; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or bounds[-1] == bounds[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of ``text`` each, or one longer row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def word_starts(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SEPARATORS) -> np.ndarray:
    """Byte positions where words start; a row's end also ends its last word."""
    inside = ~separators[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    rows = bounds[:-1][bounds[:-1] < len(data)]
    starts[rows] = inside[rows]
    return np.flatnonzero(starts)


def hash_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of the word at each start."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = powers(len(data))
    return mix(np.add.reduceat(BYTE_VALUES[data] * up[: len(data)], starts) * down[starts])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint per word, A-Z in lower case, and each row's first word, plus the end."""
    data, bounds = text_bytes(column)
    starts = word_starts(data, bounds)
    return hash_words(LOWER[data], starts), np.searchsorted(starts, bounds)


def shingle_hashes(column: pa.Array, size: int, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each row's ``size``-word shingles in text order, and each row's first one, plus the end.

    A row with fewer words has its whole sequence as one shingle if ``short``, else none.
    """
    words, rows = word_hashes(column)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n_words = np.diff(rows)
    counts = np.maximum(n_words - size + 1, 0)
    tiny = np.flatnonzero((n_words > 0) & (n_words < size)) if short else np.empty(0, dtype=np.int64)
    counts[tiny] = 1
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(first[-1], dtype=np.uint64)
    if len(words) >= size:
        rolled = np.zeros(len(words) - size + 1, dtype=np.uint64)
        for k in range(size):
            rolled += words[k : len(words) - size + 1 + k] * factors[k]
        whole = np.repeat(n_words >= size, counts)
        where = np.arange(first[-1]) + np.repeat(rows[:-1] - first[:-1], counts)
        out[whole] = mix(rolled[where[whole]])
    for row in tiny:
        own = words[rows[row] : rows[row + 1]]
        out[first[row]] = mix((own * factors[: len(own)]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(own)))[0]
    return out, first
