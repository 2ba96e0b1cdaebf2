"""Fingerprints and near-copy groups against plain versions."""

from __future__ import annotations

import random

import xxhash

from gridlens.llm import near_dedup


def _plain(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values: list[int], radius: int) -> list[int]:
    root = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_fingerprint_equals_a_plain_vote():
    draw = random.Random(2)
    for _ in range(300):
        text = "".join(draw.choices(["a ", "B", "Éx ", "\n", " ", "c\t", "dd "], k=draw.randrange(40)))
        assert near_dedup.fingerprint(text) == _plain(text)
    assert near_dedup.fingerprint(None) == 0


def test_long_texts_count_every_shingle(monkeypatch):
    draw = random.Random(8)
    text = " ".join(f"w{draw.randrange(10**6)}" for _ in range(near_dedup._CHUNK + 500))
    assert near_dedup.fingerprint(text) == _plain(text)
    monkeypatch.setattr(near_dedup, "_CHUNK", 8)
    for n in range(1, 60):
        text = " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
        assert near_dedup.fingerprint(text) == _plain(text), n


def test_links_join_every_near_pair(spark):
    draw = random.Random(3)
    values = {0, 1}
    for _ in range(40):
        value = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 12)):  # chains of near values
            values.add(value)
            for _ in range(draw.randrange(1, 4)):
                value ^= 1 << draw.randrange(64)
    values = sorted(values)
    nodes = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)], "fp long, id long")
    for shard_rows in (near_dedup.SHARD_ROWS, 3):
        found = {r.id: r.component for r in near_dedup.components(near_dedup.near_pairs(nodes, 2, shard_rows)).collect()}
        assert [found.get(i, i) for i in range(len(values))] == _groups(values, 2)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(5, text, 1), (3, text, 2), (3, text, 2), (9, None, 3), (8, "", 4), (None, text, 5), (7, "other words here now", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    groups = sorted((r.doc_id or 0, r.component_id) for r in near_dedup.group_near_copies(docs).collect())
    assert groups == [(0, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 7, 8]
    assert near_dedup.group_near_copies(docs.limit(0)).count() == 0
