"""Periodic runs: stretches of a text that repeat one block of words over and over.

A run with period q is a stretch in which words q apart are equal.  For every period,
a grid as wide as two periods meets every run that repeats its block four times, so
comparing three words at each grid point leaves few candidates.  How far a candidate
reaches is answered exactly by longest common extensions on a grammar of the text.

The grammar comes from recompression: equal neighbours are merged into one symbol with
a count, then pairs of neighbours into one symbol, in turns, until little is left.
Equal stretches get equal symbols but for their edges, so two places are compared by
climbing from symbol to symbol and back.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadweave.llm.rows import with_text_columns

_WORD = re.compile("[^\x20\x09-\x0d]+")
#: Words up to which the grid of all periods is kept ready.
GRID_WORDS = 1 << 17
#: A run repeats its block this many times, and has this many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6


class _Level(NamedTuple):
    """One pass of compression over ``symbols``."""

    symbols: np.ndarray
    block: np.ndarray
    """The symbol of the next level that each one is merged into."""
    first: np.ndarray
    """The first symbol of each block, and the end of the last one."""
    equal: bool
    """Whether blocks are equal neighbours, of any number, or else pairs."""


def _merged(symbols: np.ndarray, equal: bool) -> tuple[_Level, np.ndarray]:
    """One pass, and the symbols that it makes."""
    if equal:
        starts = np.append(True, symbols[1:] != symbols[:-1])
    else:  # a symbol of one half of the alphabet is merged with a next one of the other half
        half = ((symbols.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) & np.uint64(1)
        joined = [(half[:-1] == k) & (half[1:] != k) for k in (0, 1)]
        starts = np.append(True, ~max(joined, key=np.count_nonzero))
    first = np.append(np.flatnonzero(starts), len(symbols))
    sizes, heads = np.diff(first), symbols[first[:-1]]
    rest = sizes if equal else np.where(sizes > 1, symbols[first[1:] - 1] + 1, 0)
    names = np.unique((heads << 32) | rest, return_inverse=True)[1]
    return _Level(symbols, np.cumsum(starts) - 1, first, equal), names


class Grammar:
    """Answers how far two places of a sequence of symbols go on alike.  The sequence must
    end with a symbol that occurs nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[_Level] = []
        current, equal = symbols, True
        while len(current) > 64 and len(self.levels) < 80:
            level, current = _merged(current, equal)
            self.levels.append(level)
            equal = not equal
        self.top = current

    def _advance(self, level: _Level, a: np.ndarray, b: np.ndarray, rows: np.ndarray) -> None:
        """Step over the equal symbols at these rows' places."""
        if level.equal:
            step = np.minimum(*(level.first[level.block[x[rows]] + 1] - x[rows] for x in (a, b)))
        else:
            step = 1
        a[rows] += step
        b[rows] += step

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols from the places ``a`` and ``b`` on, pair by pair."""
        begin, a, b = a, a.copy(), b.copy()
        climbing, stopped = np.arange(len(a)), []
        for level in self.levels:  # up, past equal symbols, as long as both stand where a block starts
            inside, stops = climbing, [climbing[:0]]
            while len(inside):
                starts = (level.first[level.block[a[inside]]] == a[inside]) & (level.first[level.block[b[inside]]] == b[inside])
                inside = inside[~starts]
                same = level.symbols[a[inside]] == level.symbols[b[inside]]
                stops.append(inside[~same])
                inside = inside[same]
                self._advance(level, a, b, inside)
            stopped.append(np.concatenate(stops))
            climbing = np.setdiff1d(climbing, stopped[-1], assume_unique=True)
            a[climbing], b[climbing] = level.block[a[climbing]], level.block[b[climbing]]
        rows = climbing
        while len(rows := rows[self.top[a[rows]] == self.top[b[rows]]]):
            a[rows] += 1
            b[rows] += 1
        for level, more in zip(reversed(self.levels), reversed(stopped), strict=True):  # down to the first difference
            a[climbing], b[climbing] = level.first[a[climbing]], level.first[b[climbing]]
            rows = climbing
            while len(rows := rows[level.symbols[a[rows]] == level.symbols[b[rows]]]):
                self._advance(level, a, b, rows)
            climbing = np.concatenate([climbing, more])
        return a - begin


@lru_cache(maxsize=1)
def _grid(words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grid points and periods for texts of up to so many words, by the least number of
    words that a text needs to have them."""
    periods = np.arange(1, words // LEAST_REPEATS + 1)
    counts = np.maximum(0, (words - 2 * periods - 1) // (2 * periods) + 1)
    period = np.repeat(periods, counts)
    place = (np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)) * 2 * period
    needs = np.maximum(place + 2 * period + 1, LEAST_REPEATS * period)
    order = np.argsort(needs, kind="stable")
    return needs[order], place[order].astype(np.int32), period[order].astype(np.int32)


def _candidates(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid points and periods at which three words, one period apart, are equal."""
    if len(words) <= GRID_WORDS:
        needs, place, period = _grid(min(GRID_WORDS, 1 << max(10, (len(words) - 1).bit_length())))
        many = np.searchsorted(needs, len(words), side="right")
        place, period = place[:many], period[:many]
        found = np.flatnonzero(words[place] == words[place + period])
        place, period = place[found].astype(np.int64), period[found].astype(np.int64)
        same = words[place] == words[place + 2 * period]
        return place[same], period[same]
    places, periods = [], []
    for period in range(1, len(words) // LEAST_REPEATS + 1):
        some = words[::period]
        end = (len(some) - 1) // 2 * 2
        found = np.flatnonzero((some[:end:2] == some[1 : end + 1 : 2]) & (some[:end:2] == some[2 : end + 1 : 2]))
        if len(found):
            places.append(found * 2 * period)
            periods.append(np.full(len(found), period))
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in (places, periods))


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Start, length and smallest period of every run of each text, given as numbers that
    stand for words, by start and then period."""
    found = {k: c for k, words in enumerate(texts) if len((c := _candidates(words))[0])}
    runs = [np.zeros((0, 3), dtype=np.int64)] * len(texts)
    if not found:
        return runs
    # a symbol of its own before and after every text stops the extensions there
    mark, parts, at, places, periods = max(int(texts[k].max()) for k in found) + 1, [], 1, [], []
    owner = []
    for n, (k, (place, period)) in enumerate(found.items()):
        parts += [[mark + n], texts[k]]
        places.append(place + at)
        periods.append(period)
        owner.append(np.full(len(place), k))
        at += len(texts[k]) + 1
    whole = np.concatenate([*parts, [mark + len(found)]]).astype(np.int64)
    place, period, owner = map(np.concatenate, (places, periods, owner))
    after = Grammar(whole).extension(place, place + period)
    before = Grammar(whole[::-1].copy()).extension(len(whole) - place, len(whole) - place - period)
    start, length = place - before, before + period + after
    enough = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    start, length, period, owner = start[enough], length[enough], period[enough], owner[enough]
    order = np.lexsort((period, length, start))
    start, length, period, owner = start[order], length[order], period[order], owner[order]
    # of equal stretches, the one with the smallest period
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])) if len(start) else np.zeros(0, bool)
    start, length, period, owner = start[new], length[new], period[new], owner[new]
    at = 1
    for k in found:
        own = owner == k
        rows = np.stack([start[own] - at, length[own], period[own]], axis=1)
        runs[k] = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
        at += len(texts[k]) + 1
    return runs


def collapse_runs(words: list[str], runs: np.ndarray) -> list[str]:
    """The words without those that a run repeats after its first period."""
    if not len(runs):
        return words
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(depth, runs[:, 0] + runs[:, 1], 1)
    return [w for w, d in zip(words, np.cumsum(depth).tolist()) if not d]


def mark_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``runs``, every maximal stretch of at least six words that repeats a block of words
    four times or more, and ``collapsed``, the words that stay, joined by blanks, when each run
    is cut to its first block.

    A run has its first word's number (from 0), its length in words and its smallest period.
    Runs may overlap.  Null, empty and blank texts have none, and an empty ``collapsed``.  Repeated
    rows get equal results.  Columns named ``runs`` or ``collapsed`` are replaced.
    """

    def compute(texts: pa.Array) -> list:
        numbers: dict[str, int] = {}
        words = [_WORD.findall(t or "") for t in texts.to_pylist()]
        found = find_runs([np.array([numbers.setdefault(w, len(numbers)) for w in ws], dtype=np.int64) for ws in words])
        runs = [[{"start": s, "length": n, "period": q} for s, n, q in rows.tolist()] for rows in found]
        return [runs, [" ".join(collapse_runs(w, r)) for w, r in zip(words, found, strict=True)]]

    kind = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return with_text_columns(docs, text, kind, compute, keep)
