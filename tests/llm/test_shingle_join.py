"""The n-gram set join against a comparison of all pairs.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridlens.llm import shingle_join


def _grams(text: str | None) -> set[str]:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def _groups(sets: list[set], ids: list[int]) -> list[int]:
    least = list(ids)
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 90 * len(a | b) and least[i] != least[j]:
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = [new if x == old else x for x in least]
    return least


def _texts(draw: random.Random, families: int, copies: int) -> list[str]:
    texts = []
    for _ in range(families):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([1, 2, 3, 9, 12, 40, 90, 200]))]
        for _ in range(draw.randrange(1, copies)):
            words = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, 3, 5])):
                at = draw.randrange(len(words) + 1)
                words[at:at + draw.randrange(2)] = [f"x{draw.randrange(60)}"][:draw.randrange(2)]
            texts.append(" ".join(words))
            base = words if draw.random() < 0.2 else base  # chains of near texts
    return texts


def test_trees_find_the_links_of_all_pairs():
    draw = random.Random(4)
    for _ in range(150):
        sets = {frozenset(s) for t in _texts(draw, 3, 9) if (s := _grams(t))}
        sets = sorted(sets, key=lambda s: (len(s), sorted(s)))
        numbers = {g: i for i, g in enumerate(sorted({g for s in sets for g in s}, key=lambda g: (sum(g in s for s in sets), g)))}
        found = shingle_join.link_sets([np.array(sorted(numbers[g] for g in s)) for s in sets])
        assert found.tolist() == _groups(sets, list(range(len(sets))))


@pytest.mark.parametrize("shard_grams", [shingle_join.SHARD_GRAMS, 300])
def test_texts_are_linked_whatever_the_shard_size(spark, shard_grams):
    texts = _texts(random.Random(5), 30, 14)
    ids = random.Random(6).sample(range(1000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.link_texts(docs, shard_grams=shard_grams).collect()}
    sets = [_grams(t) for t in texts]
    assert [found[i] for i in ids] == list(zip(map(len, sets), _groups(sets, ids)))


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60_000))
    rows = [(5, "A b\tc d", 1), (3, "a B c\nd", 2), (3, "a B c\nd", 2), (9, None, 3), (8, " \n", 4), (None, "a b c d", 5), (None, "alone", 6),
            (12, "a b", 7), (11, "a  B", 8), (20, long, 9), (21, long + " end", 10), (22, "a b", 11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in shingle_join.link_texts(docs).collect()), key=str)
    assert found == sorted([(5, 2, 3), (3, 2, 3), (3, 2, 3), (9, 0, 9), (8, 0, 8), (0, 2, 3), (0, 1, None), (12, 1, 11), (11, 1, 11),
                            (20, 59_998, 20), (21, 59_999, 20), (22, 1, 22)], key=str)
    assert shingle_join.link_texts(docs.limit(0)).collect() == []


def test_linked_sets_have_a_part_in_common():
    draw = np.random.default_rng(7)
    for n in [*range(1, 80), 300, 301, 2000] * 6:
        grams = draw.integers(0, 1 << 64, n + n // 3 + 2, np.uint64)
        lost = draw.integers(0, n // 10 + 1)
        more = next(m for m in range(n, -1, -1) if 100 * (n - lost) >= 90 * (n + m)) if 100 * (n - lost) >= 90 * n else None
        if more is not None:
            a, b = np.sort(grams[:n]), np.sort(grams[lost:n + min(more, n // 3 + 2)])
            assert set(shingle_join.parts(a, 90).tolist()) & set(shingle_join.parts(b, 90).tolist())
