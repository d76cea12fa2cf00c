"""Vectorised hashing of words and shingles in batches of UTF-8 text.

A batch is handled as one array of bytes.  Words are hashed with a polynomial
over 64-bit byte codes modulo 2**64; the prefix sums of the whole array give
every word's hash with two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; longer texts are cut between words.
SEGMENT_BYTES = 1 << 19

_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Multipliers of the words of a shingle, by position.
_PLACES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32
#: White space between words: blank and the ASCII controls tab to carriage return.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SEGMENT_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n+1 offsets of its rows; a null has
    no bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_runs(column: pa.Array, most: int = SEGMENT_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most`` bytes of text each."""
    _, offsets = text_bytes(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word, with ASCII letters in lower case."""
    starts, hashes, at = [], [], 0
    while at < len(data):
        stop = min(at + SEGMENT_BYTES, len(data))
        if stop < len(data):
            gap = np.flatnonzero(_IS_SPACE[data[at:stop]])
            while not len(gap) and stop < len(data):
                stop = min(stop + SEGMENT_BYTES, len(data))
                gap = np.flatnonzero(_IS_SPACE[data[at:stop]])
            if len(gap) and stop < len(data):
                stop = at + int(gap[-1]) + 1
        part = data[at:stop]
        inside = np.zeros(len(part) + 2, dtype=np.int8)
        inside[1:-1] = ~_IS_SPACE[part]
        edge = np.diff(inside)
        s, e = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[_ASCII_LOWER[part]] * _power_table(_BASE, len(part))[: len(part)], out=sums[1:])
        starts.append(s + at)
        hashes.append(mix((sums[e] - sums[s]) * _power_table(_INVERSE, len(part) + 1)[s]))
        at = stop
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every row.

    A row with fewer words than ``width``, but not none, has its whole word
    sequence as its only shingle.  Rows without words have an empty set.
    """
    data, offsets = text_bytes(column)
    # a blank between the rows keeps their words apart
    spaced = np.full(len(data) + len(column), 0x20, dtype=np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.arange(len(column)), np.diff(offsets))] = data
    starts, words = word_hashes(spaced)
    bounds = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    whole = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        whole += words[k : k + len(whole)] * _PLACES[k]
    whole = mix(whole)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        n = last - first
        if n >= width:
            found = np.sort(whole[first : last - width + 1])
            keep = np.empty(len(found), dtype=bool)
            keep[0] = True
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        elif n:
            # the count tells a short sequence from the start of a longer one
            short = np.sum(words[first:last] * _PLACES[:n], dtype=np.uint64) + np.uint64(n)
            yield mix(np.array([short], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
