"""Whitening against a plain decomposition and exact integers.  The vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gridlens.llm import whitening


@pytest.mark.parametrize("values", [[5, 3, 1], [4, 4, 4, 1], [1e8, 1, 1e-3, 1e-3], [0, 0, 2, 0], [7], [1, 1], [*range(1, 65)], [0, 0]])
def test_divide_and_conquer_finds_the_eigenvectors(values):
    draw = np.random.default_rng(1)
    turn, _ = np.linalg.qr(draw.normal(size=(len(values), len(values))))
    for a in (turn * values @ turn.T, np.diag(np.array(values, float))):
        found = whitening.eigenvectors((a + a.T) / 2)
        assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-13)
        inner = found.T @ a @ found
        assert np.abs(inner - np.diag(np.diag(inner))).max() <= 1e-13 * max(max(values), 1e-9)
        assert np.allclose(sorted(np.diag(inner)), sorted(values), atol=1e-13 * max(values))


def _plain(vectors: list[list[float]]) -> tuple[list[int], np.ndarray, np.ndarray]:
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = np.array(x) - np.array(sums) / n
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    white = centred @ turned[:, ::-1] / np.sqrt(values[::-1])
    return [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for v in x], white, values[::-1] / values.sum()


def test_whitened_rows_equal_a_plain_decomposition(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(300, 12)) * np.linspace(1, 3, 12) + 5).tolist()
    nan, inf = float("nan"), float("inf")
    odd = [(1000, None), (1001, []), (1002, [None] * 12), (1003, [nan] * 12), (1004, [inf] + [0.0] * 11), (1005, [1.0])]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(None, vectors[0], 1)] + [(i, v, 1) for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").repartition(7)
    found = {(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}
    away, white, explained = _plain([*vectors, vectors[0]])
    assert len(found) == 301 * 8
    signs = [math.copysign(1, found[0, k + 1].whitened * white[0, k]) for k in range(8)]
    for i in range(300):
        for k in range(8):
            row = found[i, k + 1]
            assert (row.n, row.deviation) == (301, away[i]) and row.identity_error < 1e-9
            assert math.isclose(row.whitened, signs[k] * white[i, k], abs_tol=1e-9) and math.isclose(row.explained, explained[k], rel_tol=1e-9)


def test_odd_tables(spark):
    def whiten(vectors):
        return whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()

    assert whiten([]) == whiten([None]) == whiten([[1.0, 2.0]]) == whiten([[1.0, 2.0]] * 3) == []
    assert [round(r.whitened, 9) for r in whiten([[1.0, 2.0], [3.0, 2.0]])] in ([1, -1], [-1, 1])
    assert {abs(round(r.whitened, 9)) for r in whiten([[1.0], [3.0]])} == {1}


def test_large_deviations_stay_exact():
    x, n = np.array([[1, 2], [10**8, -5]]), 10**12
    sums = [10**12 + 7, 3 * 10**12 - 1]
    assert whitening.deviations(x, n, sums) == [sum((n * int(c) - s) ** 2 for c, s in zip(v, sums)) for v in x]
