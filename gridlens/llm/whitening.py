"""Whitened embeddings: principal components by spectral divide and conquer.

Entries are put on a grid of whole numbers, so sums and squared distances are
exact.  Tasks add up their own part of the covariance; only sums of its fixed
size leave them.  Its eigenvectors are found by polar decompositions: the polar
factor of the covariance less a shift projects on the eigenvectors above the
shift, which splits the space in two until every part is one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import ship_package

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
_EPS = np.finfo(float).eps


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps on QR factors."""
    d = len(a)
    x = a / np.linalg.norm(a)
    least = max(float(np.linalg.norm(x, -2)), _EPS) * 0.9
    for _ in range(30):
        gap = np.cbrt(4 * (1 - least**2) / least**4)
        u = np.sqrt(1 + gap) + np.sqrt(max(8 - 4 * gap + 8 * (2 - least**2) / (least**2 * np.sqrt(1 + gap)), 0)) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(w) * x, np.eye(d))))
        new = v / w * x + (u - v / w) / np.sqrt(w) * q[:d] @ q[d:].T
        new = (new + new.T) / 2
        least = min(least * (u + v * least**2) / (1 + w * least**2), 1.0)
        change, x = np.linalg.norm(new - x), new
        if change <= 10 * d * _EPS or (1 - least <= 10 * _EPS and change <= np.cbrt(_EPS)):
            break
    return x


def eigenvectors(a: np.ndarray, seed: int = 3) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix as columns, in any order."""
    d, scale = len(a), np.linalg.norm(a)
    draws = np.random.default_rng(seed)
    vectors, todo = np.eye(d), [(0, d)]
    while todo:
        lo, hi = todo.pop()
        own = vectors[:, lo:hi]
        part = own.T @ a @ own
        part = (part + part.T) / 2
        size, middle = hi - lo, np.sort(np.diag(part))
        if size == 1 or np.linalg.norm(part - np.diag(np.diag(part))) <= size * _EPS * scale:
            continue
        best = None
        for shift in (middle[size // 2], middle.mean(), *draws.uniform(middle[0], middle[-1], 6), *draws.normal(middle.mean(), np.linalg.norm(part), 6)):
            moved = part - shift * np.eye(size)
            if not np.linalg.norm(moved):
                continue
            above = (polar(moved) + np.eye(size)) / 2
            k = round(np.trace(above))
            if not 0 < k < size:
                continue
            # Two passes over drawn vectors find the projector's range, and its complement with it.
            start, _ = np.linalg.qr(above @ draws.normal(size=(size, k)))
            turned, _ = np.linalg.qr(above @ start, mode="complete")
            rest = np.linalg.norm(turned[:, :k].T @ part @ turned[:, k:])
            if best is None or rest < best[0]:
                best = rest, k, turned
            if rest <= 10 * size * _EPS * scale:
                break
        if best is None:
            continue  # equal eigenvalues: any basis will do
        _, k, turned = best
        vectors[:, lo:hi] = own @ turned
        todo += [(lo, lo + k), (lo + k, hi)]
    return vectors


class Whitening(NamedTuple):
    """What a fit over ``n`` vectors leaves: exact sums, and components by falling eigenvalue."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float


def _grid(lists: pa.Array, d: int) -> np.ndarray:
    """The entries as whole numbers, one row per vector."""
    entries = np.asarray(lists.flatten(), dtype=np.float64).reshape(-1, d)
    return np.floor(SCALE * entries).astype(np.int64) + OFFSET


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vec`` of the vectors that can be compared.

    Left out are null and empty vectors, vectors with a null or non-finite
    entry, and vectors of another length than most (the longer at a tie).
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vec")).where(
        F.forall("vec", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size("vec") > 0))
    common = rows.groupBy(F.size("vec").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return rows.where(F.size("vec") == (common.d if common else 0))


def _total(rows: DataFrame, d: int, height: int, part) -> np.ndarray:
    """The sum over all tasks of ``height x d`` tables that ``part(table, vectors)`` adds to."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            new = part(_grid(batch.column("vec"), d))
            table = new if table is None else table + new
        if table is not None:
            lists = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), d)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(height, dtype=np.int32)), lists.cast(pa.list_(lists.type.value_type))], ["row", "part"])

    kind = "long" if height == 1 else "double"
    parts = rows.select("vec").mapInArrow(add, f"row int, part array<{kind}>")
    found = parts.groupBy("row").agg(*[F.sum(F.get("part", F.lit(i))).alias(f"c{i}") for i in range(d)]).orderBy("row").collect()
    return np.array([row[1:] for row in found])


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``usable`` vectors, or None without any.

    Components without variance are left out, since nothing can scale them.
    """
    ship_package(rows.sparkSession)
    first = rows.first()
    if first is None:
        return None
    d, n = len(first.vec), rows.count()
    sums = [int(s) for s in _total(rows, d, 1, lambda x: x.sum(axis=0, keepdims=True))[0]]
    mean = np.array([s / n for s in sums])

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = (_total(rows, d, d, scatter) if d > 1 else _total(rows, 1, 1, lambda x: (n * x - sums[0]) ** 2) / n**2) / n
    vectors = eigenvectors(covariance)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > d * _EPS * max(np.trace(covariance), 0)]
    vectors, values = vectors[:, order], values[order]
    whitened = (vectors / np.sqrt(values)).T @ covariance @ (vectors / np.sqrt(values))
    error = float(np.abs(whitened - np.eye(len(order))).max()) if len(order) else 0.0
    return Whitening(n, sums, vectors, values, values / np.trace(covariance), error)


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """The exact sum of ``(n * x - sums) ** 2`` over every row of ``x``."""
    near = [round(s / n) for s in sums]
    rest = [s - n * m for s, m in zip(sums, near)]
    away = x - np.array(near)
    # Small numbers are summed by machine; the few large products are left to Python's own integers.
    if away.size and (np.abs(away).max() >= 1 << 20 or n >= 1 << 31):
        away = away.astype(object)
    squares, mixed, fixed = (away * away).sum(axis=1), (away * np.array(rest, away.dtype)).sum(axis=1), sum(r * r for r in rest)
    return [n * n * int(s) - 2 * n * int(m) + fixed for s, m in zip(squares, mixed)]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector of ``embeddings`` on its leading whitened components.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``, one row per vector and component.  ``deviation`` is the
    exact squared distance from the sums, null where a long cannot hold it.
    Repeated rows count as often as they come.  An empty table gives no rows.
    """
    schema = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    spark, rows = embeddings.sparkSession, usable(embeddings)
    model = fit(rows, components)
    if model is None or not len(model.values):
        return spark.createDataFrame([], schema)
    shared = spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        k, mean = len(m.values), np.array([s / m.n for s in m.sums])
        for batch in batches:
            x = _grid(batch.column("vec"), len(mean))
            rows = len(x)
            away = [v if v < 1 << 63 else None for v in deviations(x, m.n, m.sums)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * k, m.n)), pa.array(away, pa.int64()).take(pa.array(np.repeat(np.arange(rows), k))),
                 pa.array(((x - mean) @ m.vectors / np.sqrt(m.values)).ravel()), pa.array(np.tile(m.explained, rows)),
                 pa.array(np.full(rows * k, m.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
