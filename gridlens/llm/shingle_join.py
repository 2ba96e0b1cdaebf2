"""Texts that share nearly all their word n-grams, joined exactly through prefix trees.

A text is the set of its distinct word n-grams.  Two texts link when they have at
least ``percent`` per cent of their joint n-grams in common.

Linked sets of a size differ in a bounded number of n-grams.  Every set is dealt
into more parts than that, so two linked sets have a whole part in common: equal
parts decide which sets meet in a shard, and texts without one never travel.  A
shard stores its sets, all in one global order, in a prefix tree and walks it once
for all of them: the overlap found on the way to a node serves every set below it,
and a subtree is left as soon as what remains of the sets cannot reach the overlap
that a link needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.near_dedup import components
from gridlens.session import checkpoint_root, ship_package

SHINGLE_WORDS = 3
PERCENT = 90
# Sets are dealt into equally many parts within a range of sizes, each so many times as wide as the one before.
SIZE_STEP = 1.5
# Parts beyond those that must be equal, so that empty parts need not be compared.
_SPARE_PARTS = 1
# N-grams of the sets that one prefix tree holds; a larger group is compared in pairs of blocks.
SHARD_GRAMS = 1 << 21


class _Hashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 19:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def gram_set(text: str | None, width: int, hashes: _Hashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of ``text``; a shorter text is one n-gram, an empty one none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(len(words) - width + 1, 1)
    grams = np.full(n, min(len(words), width), np.uint64)
    for at in range(min(width, len(words))):
        grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + single[at:at + n]
    return np.unique(_mixed(grams))


def parts(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set: sets that link have one in common.

    Two linked sets meet in the size range of the larger one, so a set close to
    the end of its range is also dealt into the parts of the next.
    """
    found, n = [], len(grams)
    level = int(np.log(max(n, 1)) / np.log(SIZE_STEP))
    for at in (level - 1, level, level + 1, level + 2):
        first, last = -(-SIZE_STEP**at // 1), -(-SIZE_STEP ** (at + 1) // 1) - 1
        if not n or n > last or 100 * n < percent * first:
            continue
        differ = int(2 * last * (100 - percent)) // (100 + percent)
        count = differ + 1 + _SPARE_PARTS
        own = (grams % np.uint64(count)).astype(np.int64)
        sums, filled = np.zeros(count, np.uint64), np.zeros(count, bool)
        np.add.at(sums, own, grams)
        filled[own] = True
        keys = _mixed(sums + np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(at + 99))
        found.append(keys[filled] if count - filled.sum() <= _SPARE_PARTS else keys)
    return np.concatenate([np.empty(0, np.uint64), *found])


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint64), *rows]).view(np.int64)))


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set, the first position of its linked group.  Sets are sorted numbers, none of them empty."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    tokens, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    # The prefix tree is the sorted list of sets with the lengths of the prefixes that neighbours share.
    order = sorted(range(m), key=lambda i: codes[ends[i] - sizes[i]:ends[i]].astype(">u4").tobytes())
    paths = [codes[ends[i] - sizes[i]:ends[i]] for i in order]
    sizes, starts = sizes[order], np.cumsum([0, *sizes[order]])
    flat, owner = np.concatenate(paths), np.repeat(np.arange(m), sizes)
    places = flat + owner * len(tokens)
    by_token = np.argsort(flat, kind="stable")
    holders, first = owner[by_token], np.searchsorted(flat[by_token], np.arange(len(tokens) + 1))
    shared = np.zeros(m + 1, np.int64)
    for i in range(1, m):
        n = min(sizes[i - 1], sizes[i])
        differ = paths[i - 1][:n] != paths[i][:n]
        shared[i] = differ.argmax() if differ.any() else n
    label = np.arange(m)

    def held(part: np.ndarray, who: np.ndarray) -> np.ndarray:
        """How many n-grams of ``part`` each of the sets ``who`` holds."""
        if (first[part + 1] - first[part]).sum() <= sizes[who].sum():
            found = np.concatenate([holders[first[t]:first[t + 1]] for t in part.tolist()])
            return np.bincount(found, minlength=m)[who]
        marks = np.zeros(len(tokens), np.int64)
        marks[part] = 1
        return np.array([marks[paths[i]].sum() for i in who.tolist()], np.int64)

    # A node: the sets below it, its depth, and the sets that may link to them with the overlap so far.
    todo = [(0, m, 0, np.arange(m), np.zeros(m, np.int64))]
    while todo:
        lo, hi, depth, who, overlap = todo.pop()
        below = sizes[lo:hi]
        branch = int(sizes[lo] if hi - lo == 1 else shared[lo + 1:hi].min())
        while depth < branch and len(who):
            open_ = who < hi if hi - lo > 1 else (who < lo) & (label[who] != label[lo])
            who, overlap = who[open_], overlap[open_]
            part = paths[lo][depth:min(branch, depth + max(16, int(sizes[lo]) // 8))]
            if not len(who):
                break
            overlap = overlap + held(part, who)
            depth += len(part)
            passed = np.searchsorted(places, who * len(tokens) + part[-1], "right") - starts[who]
            most = overlap + np.minimum(sizes[who] - passed, below.max() - depth)
            near = (100 + percent) * most >= percent * (sizes[who] + below.min())
            who, overlap = who[near], overlap[near]
        if not len(who):
            continue
        if sizes[lo] == branch:
            for other in who[(who < lo) & ((100 + percent) * overlap >= percent * (sizes[who] + sizes[lo]))].tolist():
                if label[other] != label[lo]:
                    label[label == label[lo]] = label[other]
            lo += 1
        cuts = [lo, *(lo + 1 + np.flatnonzero(shared[lo + 1:hi] == branch)).tolist(), hi]
        todo += [(a, b, branch, who, overlap) for a, b in reversed(list(zip(cuts, cuts[1:]))) if a < b]
    least = np.full(m, m)
    np.minimum.at(least, label, np.array(order))
    result = np.empty(m, np.int64)
    result[order] = least[label]
    return result


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, int, np.ndarray]]:
    """``(shard, id, set)`` of every row."""
    for batch in batches:
        lists = batch.column("grams")
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        keys = zip(*(batch.column(c).to_pylist() for c in ("hub", "one", "other")))
        for row, (key, doc) in enumerate(zip(keys, batch.column("id").to_pylist())):
            yield key, doc, values[ends[row]:ends[row + 1]]


def link_texts(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT, shard_grams: int = SHARD_GRAMS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's
    own included.  Null, empty and blank texts have no n-grams and link with
    nothing.  Rows without ``doc_id`` get the group of an equal set, else null.
    Links run between ids, so texts that repeat a ``doc_id`` join their groups.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch.column("text"):
                grams = gram_set(text.as_py(), width, hashes)
                sizes.append(len(grams))
                digests.append(xxhash.xxh128_digest(grams.tobytes()))
                keys.append(parts(grams, percent))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                              _lists(keys)], ["doc_id", "n", "digest", "parts"])

    marked = texts.mapInArrow(describe, "doc_id long, n long, digest binary, parts array<long>").checkpoint()
    sets = marked.where("n > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("parts").alias("parts")).checkpoint()
    dealt = sets.select("id", "n", F.explode("parts").alias("part"))
    hubs = dealt.groupBy("part").agg(F.min("id").alias("hub"), F.count("*").alias("sets")).where("sets > 1").drop("sets")
    near = dealt.join(hubs, "part").select("hub", "id", "n").distinct().checkpoint()
    # A group too large for one tree is dealt into blocks, and every two blocks meet in a shard.
    blocks = near.groupBy("hub").agg(F.ceil(F.sum("n") / F.lit(shard_grams / 2)).cast("int").alias("blocks"), F.count("*").alias("sets"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") <= 2, F.array(F.struct(F.lit(0).alias("one"), F.lit(0).alias("other")))).otherwise(
        F.transform(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own),
                    lambda b: F.struct(F.least(b, own).alias("one"), F.greatest(b, own).alias("other"))))
    shards = near.join(blocks.where("sets > 1"), "hub").select("id", "hub", F.explode(pairs).alias("pair")).groupBy("id").agg(
        F.collect_list(F.struct("hub", "pair.one", "pair.other")).alias("shards"))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            grams = _lists([gram_set(t.as_py(), width, hashes) for t in batch.column("text")])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("shards"), grams], ["id", "shards", "grams"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, members in groupby(_members(batches), key=lambda member: member[0]):
            _, ids, grams = zip(*members)
            roots = np.array(ids)[link_sets(list(grams), percent)]
            linked = roots != np.array(ids)
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(np.array(ids)[linked]), pa.array(roots[linked])], ["a", "b"])

    full = texts.where("text is not null").join(shards, F.col("doc_id") == F.col("id")).select("id", "shards", "text")
    placed = full.mapInArrow(order, f"id long, shards {shards.schema['shards'].dataType.simpleString()}, grams array<long>")
    placed = placed.where("size(grams) > 0").select("id", "grams", F.inline("shards")).repartition("hub", "one", "other")
    links = placed.sortWithinPartitions("hub", "one", "other").mapInArrow(join, "a long, b long").distinct()
    groups = sets.join(components(links).withColumnRenamed("component", "least"), "id", "left").select(
        "digest", F.coalesce("least", "id").alias("least"))
    return marked.join(groups, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
