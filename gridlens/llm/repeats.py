"""Passages that repeat themselves: periodic runs of words.

A run is a stretch of words in which words one period apart are equal and that no
neighbouring word extends.  A run of period p that lasts three periods covers
three points of the grid 0, p, 2p, ..., so equal words on the grids of all periods
give every run that may exist, at harmonic cost.  How far each one reaches is a
longest common extension: only suffixes that start on a difference cover are
sorted; any two positions reach such a pair after a few direct comparisons, and a
sparse table of minima answers the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridlens.session import ship_package

LEAST_WORDS = 24
LEAST_PERIODS = 3
# Every difference modulo 31 lies between two of these residues.
MODULUS = 31
COVER = np.array([1, 5, 11, 24, 25, 27])
_IN_COVER = np.isin(np.arange(MODULUS), COVER)
# The steps after which two positions are both on the cover, by their residues.
_STEPS = np.array([[next(k for k in range(MODULUS) if _IN_COVER[(a + k) % MODULUS] and _IN_COVER[(b + k) % MODULUS])
                    for b in range(MODULUS)] for a in range(MODULUS)])
# Texts are searched together until they have so many words.
_BATCH_WORDS = 1 << 16


class Extensions:
    """Longest common extensions within one sequence of whole numbers."""

    def __init__(self, codes: np.ndarray) -> None:
        n, v = len(codes), MODULUS
        self.n = n
        self.codes = np.append(codes, np.arange(-1, -2 - v, -1))  # an end that equals nothing
        at = np.flatnonzero(_IN_COVER[np.arange(n) % v])
        place = np.full(n + v, -1)
        place[at] = np.arange(len(at))
        # Sort by the first v words, then by twice as many, until all suffixes differ.
        blocks = self.codes[at[:, None] + np.arange(v)]
        _, rank = np.unique(blocks, axis=0, return_inverse=True)
        self.levels, reach = [rank.ravel()], v
        while len(at) and self.levels[-1].max() + 1 < len(at):
            rank, later = self.levels[-1], at + reach
            after = np.where(later < n, place[np.minimum(later, n)], -1)
            pair = rank * (len(at) + 1) + np.where(after >= 0, rank[after] + 1, 0)
            self.levels.append(np.unique(pair, return_inverse=True)[1])
            reach *= 2
        self.place, order = place, np.argsort(self.levels[-1], kind="stable")
        self.rank = np.empty(len(at), np.int64)
        self.rank[order] = np.arange(len(at))
        self.minima = [self._neighbours(at[order[:-1]], at[order[1:]])]
        while 2 * (width := 1 << len(self.minima) - 1) <= len(self.minima[0]):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-width], last[width:]))
        self.levels = []

    def _neighbours(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words of suffixes that are next to each other in order."""
        length, a, b = np.zeros(len(a), np.int64), a.copy(), b.copy()
        for level in reversed(range(len(self.levels))):
            inside = (a < self.n) & (b < self.n)
            i, j = (self.place[np.where(inside, x, 0)] for x in (a, b))
            same = inside & (self.levels[level][i] == self.levels[level][j])
            step = np.where(same, MODULUS << level, 0)
            length, a, b = length + step, a + step, b + step
        return length + self._few(a, b, np.full(len(a), MODULUS))

    def _few(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words from ``a`` and ``b`` on, at most so many."""
        length, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(int(most.max(initial=0))):
            ends = len(self.codes) - 1
            open_ = open_[(k < most[open_]) & (self.codes[np.minimum(a[open_] + k, ends)] == self.codes[np.minimum(b[open_] + k, ends)])
                          & (np.maximum(a[open_], b[open_]) + k < self.n)]
            if not len(open_):
                break
            length[open_] += 1
        return length

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from ``a`` and from ``b`` on, for arrays of different positions."""
        steps = _STEPS[a % MODULUS, b % MODULUS]
        length = self._few(a, b, steps)
        go = np.flatnonzero((length == steps) & (np.maximum(a, b) + steps < self.n))
        i, j = (self.rank[self.place[x[go] + steps[go]]] for x in (a, b))
        lo, hi = np.minimum(i, j), np.maximum(i, j)
        level = np.frexp(hi - lo)[1] - 1
        for k in np.unique(level):
            one = level == k
            length[go[one]] += np.minimum(self.minima[k][lo[one]], self.minima[k][hi[one] - (1 << int(k))])
        return length


def _grid_hits(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """``(position, period)`` of grid points that may lie in a run: one, at least, for every run."""
    found, periods = [], []
    for p in range(1, longest // LEAST_PERIODS + 1):
        grid = codes[::p]
        # So many points of the grid lie in every run of this period.
        points = max(LEAST_PERIODS, LEAST_WORDS // p)
        equal = grid[1:] == grid[:-1]
        hits = np.flatnonzero(equal)
        for k in range(1, points - 1):
            hits = hits[hits + k < len(equal)]
            hits = hits[equal[hits + k]]
            if not len(hits):
                break
        if len(hits):
            hits *= p
            # A run goes on for more than a period after its first point of the grid.
            for k in {p // 2, p // 3, p - 1} - {0}:
                hits = hits[codes[hits + k] == codes[hits + k + p]]
            found.append(hits)
            periods.append(np.full(len(hits), p))
    return np.concatenate([np.empty(0, np.int64), *found]), np.concatenate([np.empty(0, np.int64), *periods])


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of the runs of every sequence of word numbers, by start, then period."""
    sizes = np.array([len(t) for t in texts])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    # A number of its own ends every text, so no run goes on into the next.
    joined = np.concatenate([np.append(t, -1 - i) for i, t in enumerate(texts)])
    starts = np.cumsum(sizes + 1) - sizes - 1
    hits, _ = _grid_hits(joined, int(sizes.max(initial=0)))
    if not len(hits):
        return runs
    # Only texts with hits are sorted.
    some = np.unique(np.searchsorted(starts, hits, "right") - 1)
    joined = np.concatenate([np.append(texts[i], -1 - i) for i in some.tolist()])
    starts = np.cumsum(sizes[some] + 1) - sizes[some] - 1
    at, period = _grid_hits(joined, int(sizes[some].max()))
    after = Extensions(joined).common(at, at + period)
    n = len(joined)
    before = Extensions(joined[::-1]).common(n - at, n - at - period)
    length = before + after + period
    kept = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = sorted(set(zip((at - before)[kept].tolist(), length[kept].tolist(), period[kept].tolist())))
    last = None
    for start, size, p in found:
        # A run is also found with multiples of its period, which follow the period itself.
        if (start, size) != last:
            text = int(np.searchsorted(starts, start, "right")) - 1
            runs[some[text]].append((start - int(starts[text]), size, p))
        last = start, size
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, each run cut to its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()])


def mark_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every row of ``docs``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and smallest
    ``period`` in words, by start, then period; ``collapsed`` is the text with
    each run cut to its first period and single spaces between words.  Null,
    empty and blank texts have no runs and collapse to an empty text.
    """
    ship_package(docs.sparkSession)
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size, first = [], 0, 0
            for row, text in enumerate(batch.column("text")):
                held.append((text.as_py() or "").encode().split())
                size += len(held[-1])
                if size >= _BATCH_WORDS or row == len(batch) - 1:
                    yield answer(batch.column("doc_id").slice(first, len(held)), held)
                    held, size, first = [], 0, row + 1

    def answer(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        new = count()
        codes = []
        for words in texts:
            for word in set(words).difference(numbers):
                numbers[word] = next(new)
            codes.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        runs = find_runs(codes)
        rows = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(rows, pa.list_(run)), pa.array([collapse(w, r).decode() for w, r in zip(texts, runs)], pa.string())],
            ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
