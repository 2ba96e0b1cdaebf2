"""Benchmark passages in a corpus, verbatim or paraphrased, by latent semantic retrieval.

Texts are cut into overlapping passages, weighted by TF-IDF over hashed words
and projected on the leading singular vectors of the whole corpus and of the
benchmark, found by a randomised decomposition: every task adds up its
own part, and only sums of fixed size leave it.  All passages of all texts are searched.  Passages whose projection is close to that of a
benchmark item are candidates; a longest common subsequence of words then
confirms them, and a paraphrase must also hold the item's answer.

Spark cuts texts into words and hashes them, so Python only sees numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.session import ship_package

BUCKETS = 1 << 13
RANK = 96
# Least cosine of a candidate, and what is taken off it for the share of an item that a passage may cut.
MIN_COSINE = 0.66
CUT_ALLOWANCE = 0.4
# Share of an item's words found in order: a copy, and a paraphrase that also holds the answer.
COPY_SHARE = 0.8
PARAPHRASE_SHARE = 0.6
ANSWER_SHARE = 0.6
# Passages start and end at multiples of so many words.
UNIT = 4
FIT_WORDS = 64
# Shorter items say too little: a single name would be found in every document that mentions it.
LEAST_WORDS = 5
BLOCK_ITEMS = 2000
# Words that are weighed and projected together.
_PIECE = 1 << 15
# Candidates whose words are compared together.
_CHECKED = 1 << 13


class Item(NamedTuple):
    """A benchmark item: its words, and those of its answer."""

    item_id: int
    words: list[int]
    answer: list[int]


def words(text: Column) -> Column:
    """32-bit hashes of the runs of letters and digits in ``text``, whatever their case; none for null."""
    runs = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(runs, ""), lambda w: F.hash(w))


def _pieces(batch: pa.RecordBatch, overlap: int = 0) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The rows of ``batch`` with their words, about ``_PIECE`` words at a time; long texts are cut with an overlap."""
    lists = batch.column("words")
    ends, values = lists.offsets.to_numpy().tolist(), lists.values.to_numpy()
    held, size = [], 0
    for row, (start, end) in enumerate(zip(ends, ends[1:])):
        for at in range(start, end, _PIECE):
            held.append((row, values[at:min(at + _PIECE + overlap, end)]))
            size += len(held[-1][1])
            if size >= _PIECE:
                yield held
                held, size = [], 0
    if held:
        yield held


def _sums(docs: DataFrame, width: int, add: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> np.ndarray:
    """The sum over all tasks of a ``BUCKETS x width`` table that ``add(table, buckets, sizes)`` fills from passages."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((BUCKETS, width))
        for batch in batches:
            for piece in _pieces(batch):
                sizes = np.concatenate([np.diff(np.append(np.arange(0, len(w), FIT_WORDS), len(w))) for _, w in piece])
                if len(sizes := sizes[sizes > 0]):
                    add(table, np.concatenate([w for _, w in piece]) & BUCKETS - 1, sizes)
        at = np.flatnonzero(table.any(axis=1))
        parts = pa.FixedSizeListArray.from_arrays(table[at].astype(np.float32).ravel(), width)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), parts.cast(pa.list_(pa.float32()))], ["bucket", "part"])

    summed = np.zeros((BUCKETS, width))
    columns = [F.sum(F.get("part", F.lit(i))).alias(f"c{i}") for i in range(width)]
    parts = docs.select(words(F.col("text")).alias("words")).mapInArrow(part, "bucket int, part array<float>")
    for row in parts.groupBy("bucket").agg(*columns).collect():
        summed[row[0]] = row[1:]
    return summed


def fit(docs: DataFrame, rank: int = RANK, seed: int = 11) -> np.ndarray:
    """The latent vector of every word bucket, TF-IDF weight included, from the passages of ``docs``."""
    ship_package(docs.sparkSession)

    def holding(table: np.ndarray, buckets: np.ndarray, sizes: np.ndarray) -> None:
        passage = np.repeat(np.arange(len(sizes)) * BUCKETS, sizes) + buckets
        table[:, 0] += np.bincount(np.unique(passage) & BUCKETS - 1, minlength=BUCKETS)
        table[0, 1] += len(sizes)

    counts = _sums(docs, 2, holding)
    weights = np.log((1 + counts[0, 1]) / (1 + counts[:, 0])).clip(0).astype(np.float32)
    draws = np.random.default_rng(seed).normal(size=(BUCKETS, rank))
    probe = (draws * weights[:, None]).astype(np.float32)

    def ranged(table: np.ndarray, buckets: np.ndarray, sizes: np.ndarray) -> None:
        # Passages that lie together share most of their words, so their counts make a small dense table.
        present, place = np.unique(buckets, return_inverse=True)
        cells = np.repeat(np.arange(len(sizes)) * len(present), sizes) + place
        counts = np.bincount(cells, minlength=len(sizes) * len(present)).astype(np.float32).reshape(len(sizes), -1)
        table[present] += counts.T @ (counts @ probe[present])

    # One pass gives the singular vectors and values: the range is solved against its own probe.
    found = _sums(docs, rank, ranged) * weights[:, None]
    core = draws.T @ found
    values, turned = np.linalg.eigh((core + core.T) / 2)
    kept = values > 1e-6 * max(values[-1], 1e-30)
    if not kept.any():
        # Nothing tells passages apart, so every passage is a candidate.
        return np.zeros((BUCKETS, 1), np.float32)
    vectors, sizes, _ = np.linalg.svd(found @ turned[:, kept] / np.sqrt(values[kept]), full_matrices=False)
    # Equal weight for every direction keeps what all texts of a language share from hiding what a passage is about.
    return (vectors / np.maximum(sizes, 1e-6 * sizes[0]) * weights[:, None] * sizes[0]).astype(np.float32)


def fitting_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The texts of all documents and of the benchmark."""
    return docs.select("text").union(benchmark.select("text"))


def short_items(benchmark: DataFrame) -> DataFrame:
    """The items that are not searched because they have fewer than ``LEAST_WORDS`` words."""
    return benchmark.where(F.size(words(F.col("text"))) < LEAST_WORDS)


def common_words(item: Sequence, passage: Sequence) -> int:
    """Length of the longest common subsequence, with one machine word per item."""
    places: dict = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for word in passage:
        if hits := places.get(word):
            both = row & hits
            row = (row + both | row - both) & full
    return len(item) - row.bit_count()


def matches(item: Item, passage: list[int]) -> float | None:
    """The share of the item's words that the passage holds in order, if that makes it a copy or a paraphrase."""
    share = common_words(item.words, passage) / len(item.words)
    if share >= COPY_SHARE:
        return share
    if share >= PARAPHRASE_SHARE and common_words(item.answer, passage) >= ANSWER_SHARE * len(item.answer):
        return share
    return None


class _Group:
    """Items of similar length, searched with passages of one length."""

    def __init__(self, items: list[Item], vectors: np.ndarray) -> None:
        self.items = items
        # A passage is as long as the items, so little else blurs its projection.
        self.size = -(-max(len(i.words) for i in items) // UNIT)
        sums = np.stack([vectors[np.array(i.words) & BUCKETS - 1].sum(axis=0) for i in items])
        self.least = np.array([MIN_COSINE - CUT_ALLOWANCE * UNIT / max(len(i.words), UNIT) for i in items], np.float32)
        self.vectors = sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1e-9)
        self.holds = np.zeros((len(items), BUCKETS + 1), np.bool_)
        for row, item in zip(self.holds, items):
            row[np.array(item.words) & BUCKETS - 1] = True
        self.shared = np.array([PARAPHRASE_SHARE * len(i.words) for i in items])

    def _close(self, passages: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and item numbers of the passages ``inside`` a text that point the way of an item."""
        norms = np.sqrt(np.einsum("ij,ij->j", passages, passages))
        norms[~inside] = np.inf
        item, at = np.divmod(np.flatnonzero(self.vectors @ passages >= self.least[:, None] * norms), max(len(norms), 1))
        return starts[at], item

    def candidates(self, buckets: np.ndarray, totals: np.ndarray, first: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, Item]]:
        """Passage starts, in units, with items whose projections are close and that may share enough words.

        ``buckets`` has the words of every unit, ``totals`` the running sums of
        unit vectors, one column each; ``first`` and ``end`` bound the text of every unit.
        """
        units = np.arange(len(first))
        # Passages of full length lie side by side; a shorter text is one passage.
        full = totals[:, self.size:] - totals[:, :-self.size]
        short = np.flatnonzero((units == first) & (units + self.size > end))
        n = full.shape[1]
        found = [self._close(full, units[:n] + self.size <= end[:n], units),
                 self._close(totals[:, end[short]] - totals[:, short], np.ones(len(short), np.bool_), short)]
        starts, item = (np.concatenate(part) for part in zip(*found))
        around = np.arange(-1, self.size + 1)
        for i in range(0, len(starts), _CHECKED):
            start, which = starts[i:i + _CHECKED], item[i:i + _CHECKED]
            near = buckets[np.clip(start[:, None] + around, 0, len(first) - 1)].reshape(len(start), -1)
            # No common subsequence is longer than the number of words that the item has anywhere.
            enough = self.holds[which[:, None], near].sum(axis=1) >= self.shared[which]
            yield from zip(start[enough].tolist(), map(self.items.__getitem__, which[enough].tolist()))


def _search(piece: list[tuple[int, np.ndarray]], groups: list[_Group], vectors: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """``(row, item_id, share)`` of the confirmed candidates of a piece; ``vectors`` ends with one for no word."""
    units = np.array([-(-len(w) // UNIT) for _, w in piece])
    ends = np.cumsum(units)
    buckets = np.full((ends[-1], UNIT), BUCKETS)
    for (_, tokens), end, n in zip(piece, ends.tolist(), units.tolist()):
        buckets[end - n:end].reshape(-1)[:len(tokens)] = tokens & BUCKETS - 1
    totals = np.zeros((vectors.shape[1], ends[-1] + 1), np.float32)
    np.cumsum(np.ascontiguousarray(sum(vectors.take(buckets[:, i], axis=0) for i in range(UNIT)).T), axis=1, out=totals[:, 1:])
    first, end = np.repeat(ends - units, units), np.repeat(ends, units)
    text = np.repeat(np.arange(len(piece)), units)
    for group in groups:
        for start, item in group.candidates(buckets, totals, first, end):
            row, tokens = piece[text[start]]
            at = UNIT * (start - int(first[start]))
            if share := matches(item, tokens[max(at - UNIT, 0):at + UNIT * (group.size + 1)].tolist()):
                yield row, item.item_id, share


def find_leaks(docs: DataFrame, benchmark: DataFrame, vectors: np.ndarray | None = None) -> DataFrame:
    """``doc_id, item_id, share`` of every document that holds a benchmark item.

    ``benchmark`` has ``item_id``, ``text`` and may have ``answer``; without
    one, the last quarter of the text is taken as the answer.  Null ids and
    ``short_items`` are left out; the set is searched in blocks of
    ``BLOCK_ITEMS``, each against all documents.  Repeated documents give one row
    per item and id.  ``vectors`` come from ``fit``, by default on ``fitting_texts``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if vectors is None:
        vectors = fit(fitting_texts(docs, benchmark))
    vectors = np.vstack((vectors, np.zeros_like(vectors[:1])))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    rows = benchmark.where("item_id is not null").select(
        "item_id", words(F.col("text")).alias("words"), words(answer.cast("string")).alias("answer")).toLocalIterator()
    found, block = spark.createDataFrame([], "doc_id long, item_id long, share double"), []
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), words(F.col("text")).alias("words"))

    def search(items: list[Item]) -> DataFrame:
        shared = spark.sparkContext.broadcast((vectors, items))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vectors, items = shared.value
            by_size: dict[int, list[Item]] = {}
            for item in items:
                by_size.setdefault(int(4 * np.log2(len(item.words))), []).append(item)
            groups = [_Group(group, vectors) for group in by_size.values()]
            overlap = 2 * UNIT * max(g.size for g in groups)
            for batch in batches:
                best: dict[tuple[int, int], float] = {}
                for piece in _pieces(batch, overlap):
                    for row, item_id, share in _search(piece, groups, vectors):
                        best[row, item_id] = max(share, best.get((row, item_id), 0.0))
                hits = pa.array([row for row, _ in best], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(hits), pa.array([i for _, i in best], pa.int64()), pa.array(best.values(), pa.float64())],
                    ["doc_id", "item_id", "share"])

        return texts.mapInArrow(scan, found.schema)

    for row in rows:
        if len(row.words) >= LEAST_WORDS:
            block.append(Item(row.item_id, row.words, row.answer or row.words[-max(1, len(row.words) // 4):]))
        if len(block) == BLOCK_ITEMS:
            found, block = found.unionByName(search(block)), []
    if block:
        found = found.unionByName(search(block))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without ``doc_id`` stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
