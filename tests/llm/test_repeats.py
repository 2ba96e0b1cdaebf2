"""Periodic runs against a comparison of all starts and periods.  All texts are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from gridlens.llm import queries, repeats


def _plain(words: list) -> list[tuple[int, int, int]]:
    runs, seen = [], set()
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(p, len(words) + 1):
            if end == len(words) or words[end] != words[end - p]:
                if end - start >= max(24, 3 * p) and (start, end) not in seen:
                    seen.add((start, end))
                    runs.append((start, end - start, p))
                start = end - p + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _words(draw: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(draw.randrange(6)):
        kinds = draw.choice([1, 2, 3, 50])
        part = [draw.randrange(kinds) for _ in range(draw.randrange(1, 40))]
        words += (part * 9)[:draw.randrange(len(part) * 7)]
    return words


def test_cover_has_every_difference():
    assert {(a - b) % repeats.MODULUS for a in repeats.COVER.tolist() for b in repeats.COVER.tolist()} == set(range(repeats.MODULUS))


def test_extensions_equal_direct_comparison():
    draw = random.Random(1)
    for _ in range(60):
        words = np.array(_words(draw) or [0])
        a, b = (np.array([draw.randrange(len(words) + 1) for _ in range(200)]) for _ in range(2))
        a, b = a[a != b], b[a != b]
        found = repeats.Extensions(words).common(a, b)
        for i, j, n in zip(a.tolist(), b.tolist(), found.tolist()):
            same = 0
            while max(i, j) + same < len(words) and words[i + same] == words[j + same]:
                same += 1
            assert n == same


def test_runs_equal_a_plain_search():
    draw = random.Random(2)
    for _ in range(150):
        texts = [_words(draw) for _ in range(draw.randrange(1, 6))]
        assert repeats.find_runs([np.array(t, np.int64) for t in texts]) == [_plain(t) for t in texts]


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(70_000))
    rows = [(1, None, 1), (2, "", 1), (2, " \n", 1), (None, "one  two\nthree", 1), (4, "go On " * 12 + "end", 1), (4, "go On " * 12 + "end", 1),
            (5, f"{long} {long}\t{long}", 1), (6, "a b " * 23, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in repeats.mark_runs(docs).collect()), key=str)
    assert found == sorted([(1, [], ""), (2, [], ""), (2, [], ""), (0, [], "one two three"), (4, [(0, 24, 2)], "go On end"), (4, [(0, 24, 2)], "go On end"),
                            (5, [(0, 210_000, 70_000)], long), (6, [], " ".join(["a b"] * 23))], key=str)
    assert repeats.mark_runs(docs.limit(0)).collect() == []


def test_report_names_the_run_with_most_periods(spark):
    three, four = "a b c d e f g h i " * 3, "k l m n o p q " * 4
    docs = spark.createDataFrame([(1, f"{three}- {four}+ {four}"), (2, None)], "doc_id long, text string")
    first, empty = sorted(queries.repeated_passages(docs).collect())
    assert first[:6] == (1, 3, 28, 28, 7, 4000) and empty[:6] == (2, 0, None, None, None, None)
    assert first.runs_sha256 == sha256(b"0,27,9\n28,28,7\n57,28,7\n").hexdigest()
    assert first.collapsed_sha256 == sha256(b"a b c d e f g h i - k l m n o p q + k l m n o p q").hexdigest()
    assert empty.runs_sha256 == empty.collapsed_sha256 == sha256(b"").hexdigest()
