"""SimHash near-duplicates: fingerprints, shards of BK-trees, and linked groups.

Two texts are near copies when their 64-bit fingerprints differ in at most
``radius`` bits.  Only distinct fingerprints are compared.  With the 64 bits cut
into ``radius + 2`` blocks, two near fingerprints agree on at least two blocks,
so a shard for every pair of blocks brings each near pair together without a
comparison of all with all.  A shard's fingerprints form a BK-tree (children
keyed by their Hamming distance to the parent) that is searched along the edges
within the radius.  Trees are built where the shuffle brings the shard: they grow
with the corpus, so they are not broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.session import checkpoint_root, ship_package

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
# Larger shards are cut again by the bits they do not share.
SHARD_ROWS = 4096
_CHUNK = 1 << 15


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Majority vote of the shingle hashes, bit by bit; 0 for a text without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(width))) if len(tokens) >= width else iter([tokens])
    ones, n = np.zeros(64, dtype=np.int64), 0
    digest = xxhash.xxh64_intdigest
    while True:
        part = np.fromiter((digest(b" ".join(s), SEED) for s in islice(shingles, _CHUNK)), dtype="<u8")
        if not len(part):
            break
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
        n += len(part)
        if len(part) < _CHUNK:
            break
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


class BKTree:
    """Fingerprints with children keyed by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> int:
        """Insert ``value`` and return its position."""
        new = len(self.values)
        self.values.append(value)
        self.children.append({})
        at = 0
        while at != new:
            at = self.children[at].setdefault((self.values[at] ^ value).bit_count(), new)
        return new

    def near(self, value: int, radius: int) -> list[int]:
        """Positions of all values within ``radius`` bits of ``value``."""
        found, todo = [], [0] if self.values else []
        while todo:
            at = todo.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            children = self.children[at]
            if children:
                todo += [children[d] for d in range(max(distance - radius, 0), distance + radius + 1) if d in children]
        return found


def _links(values: list[int], radius: int) -> list[int]:
    """For each value, the first position in its linked group: a group's links need one row per member."""
    tree, root = BKTree(), list(range(len(values)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, value in enumerate(values):
        for j in tree.near(value, radius):
            a, b = top(i), top(j)
            root[max(a, b)] = min(a, b)
        tree.add(value)
    return [top(i) for i in range(len(values))]


def _shards(fp: Column, bits: list[int], radius: int, prefix: Column) -> Column:
    """A key for every pair of blocks of ``bits``: near fingerprints share at least one key."""
    parts = np.array_split(np.array(bits), radius + 2)
    masks = [sum(1 << int(b) for b in np.concatenate(pair)) for pair in combinations(parts, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(prefix, F.lit(i), fp.bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)])


def near_pairs(nodes: DataFrame, radius: int = RADIUS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links ``(a, b)`` between the ids of near fingerprints, enough to connect every group.

    ``nodes`` has one row per distinct fingerprint: ``fp`` (long) and ``id``.
    """
    bits = list(range(64))
    keyed = nodes.withColumn("shard", F.explode(_shards(F.col("fp"), bits, radius, F.lit(0))))
    sizes = keyed.groupBy("shard").count()
    shared = keyed.join(sizes.where((F.col("count") > 1) & (F.col("count") <= shard_rows)).select("shard"), "shard", "left_semi")
    # A crowded shard is cut by other blocks, offset by half a block, so its members spread again.
    crowded = keyed.join(sizes.where(F.col("count") > shard_rows).select("shard"), "shard", "left_semi")
    mixed = [b for step in range(8) for b in range(step, 64, 8)]
    cut = crowded.withColumn("shard", F.explode(_shards(F.col("fp"), mixed, radius, F.col("shard"))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            edge = len(batch) - int((batch["shard"].to_numpy() == batch["shard"].iat[-1])[::-1].cumprod().sum()) if len(batch) else 0
            if edge or (held and len(batch) and held[-1]["shard"].iat[-1] != batch["shard"].iat[0]):
                yield link(pd.concat([*held, batch.iloc[:edge]]))
                held = []
            held.append(batch.iloc[edge:])
        if held:
            yield link(pd.concat(held))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        shard, fps, ids = (rows[c].to_numpy() for c in ("shard", "fp", "id"))
        cuts = np.flatnonzero(np.diff(shard)) + 1
        a, b = [], []
        for lo, hi in zip([0, *cuts], [*cuts, len(shard)]):
            if hi - lo > 1:
                for i, j in enumerate(_links([int(x) & (1 << 64) - 1 for x in fps[lo:hi]], radius)):
                    if i != j:
                        a.append(ids[lo + i])
                        b.append(ids[lo + j])
        return pd.DataFrame({"a": np.array(a, dtype="int64"), "b": np.array(b, dtype="int64")})

    return (shared.unionByName(cut).repartition("shard").sortWithinPartitions("shard")
            .mapInPandas(search, "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id reachable from every linked id.

    Each pass takes the smallest label among an id's neighbours and then the
    label of that label, so long chains shrink fast.  A pass is written to the
    checkpoint folder, which cuts the lineage.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")).checkpoint()
    while True:
        seen = labels.select(F.col("id").alias("b"), F.col("component").alias("c"))
        least = both.join(seen, "b").groupBy(F.col("a").alias("id")).agg(F.min("c").alias("c"))
        nearer = labels.join(least, "id").select("id", F.col("component").alias("was"), F.least("component", "c").alias("b"))
        new = nearer.join(seen, "b").select("id", "was", F.least("b", "c").alias("component")).checkpoint()
        if new.where("component < was").isEmpty():
            return labels
        labels = new.select("id", "component")


def group_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``radius`` bits.  Null, empty and blank texts have fingerprint 0 and link
    like any other.  Rows without ``doc_id`` carry no id into a group; they get
    the group of a fingerprint they share, else null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([fingerprint(t, width) for t in batch["text"]], dtype="<u8").view("<i8")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": fps})

    ids = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), "text")
    marked = ids.mapInPandas(prints, "doc_id string, fp long").withColumn("doc_id", F.col("doc_id").cast("long")).checkpoint()
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("id")).where("id is not null").checkpoint()
    groups = nodes.join(components(near_pairs(nodes, radius)), "id", "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return marked.join(groups, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each near-copy group: the one with the smallest id.

    Rows without ``doc_id`` stay, since no group can name them.  Of rows that
    repeat a kept ``doc_id`` one stays.
    """
    groups = group_near_copies(docs, width, radius)
    ids = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.min("component_id").alias("component_id")).checkpoint()
    single = docs.join(ids.where("n > 1 or component_id <> doc_id").select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(ids.where("n > 1 and component_id = doc_id").select("doc_id"), "doc_id", "left_semi")
    return single.unionByName(repeated.dropDuplicates(["doc_id"])).select(docs.columns)
