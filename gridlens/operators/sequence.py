"""A linear sequence model on telemetry: the last rows of a series, learned and scored without storing them.

The score of a window is the sum of its features, each times the weight of its
place.  Over a whole series that is a sliding dot product, so a row costs its own
seven features instead of a window of 1,680.  The slope of the loss is a sliding
product as well, of the features with every window's miss.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridlens.operators.features import SEQUENCE_FEATURES
from gridlens.operators.series import DEVICE_KEYS, READING_ORDER, drop_blocks, position_blocks
from gridlens.session import ship_package


class SequenceWeights(NamedTuple):
    """A linear sequence model: one weight for every feature of every row of the window, oldest first."""

    weights: np.ndarray
    bias: float

    @classmethod
    def of(cls, model: PipelineModel, width: int = len(SEQUENCE_FEATURES)) -> SequenceWeights:
        """The weights of a fitted logistic regression over flattened windows."""
        fitted = model.stages[-1]
        return cls(fitted.coefficients.toArray().reshape(-1, width), float(fitted.intercept))

    def to_model(self) -> PipelineModel:
        """The weights as a fitted logistic regression over flattened windows, which can be saved."""
        context = SparkContext.getOrCreate()
        fitted = JavaWrapper._new_java_obj("org.apache.spark.ml.classification.LogisticRegressionModel", f"sequence_{uuid.uuid4().hex[:12]}",
                                           _py2java(context, Vectors.dense(self.weights.ravel())), self.bias)
        return PipelineModel(stages=[LogisticRegressionModel(fitted)])

    def flags(self, features: np.ndarray) -> np.ndarray:
        """1 where the window that ends at a row scores above one half; 0 while there is no full window."""
        length, flags = len(self.weights), np.zeros(len(features), np.int32)
        if len(features) >= length:
            score = sum(np.correlate(features[:, i], self.weights[:, i], "valid") for i in range(features.shape[1])) + self.bias
            flags[length - 1:] = score > 0
        return flags


def flag_sequences(
    df: DataFrame,
    model: SequenceWeights,
    features: Sequence[str] = SEQUENCE_FEATURES,
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = READING_ORDER,
    out: str = "is_anom_lstm",
    layout: str = "auto",
) -> DataFrame:
    """``df`` with the model's flag on every row; a null feature counts as 0.

    Long series are scored in blocks that also see the rows before them, so no
    task holds a whole one.
    """
    ship_package(df.sparkSession)
    rows, _, keep = position_blocks(df, keys, order, halo=len(model.weights) - 1, layout=layout)
    split = "__pblock" in rows.columns
    by = [(name, "ascending") for name in (["__pos"] if split else order)]

    def score(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, by, null_placement="at_start"))
        values = np.column_stack([table.column(f).cast(pa.float64()).to_numpy() for f in features])
        return table.append_column(out, pa.array(model.flags(np.nan_to_num(values, nan=0.0))))

    schema = T.StructType([*rows.schema.fields, T.StructField(out, T.IntegerType())])
    scored = rows.groupBy(*keys, *(["__pblock"] if split else [])).applyInArrow(score, schema)
    return drop_blocks(scored.filter(keep))


# Most rows of a stretch of a series that is learned from at once.
STRETCH_ROWS = 32_768


def _stretches(
    df: DataFrame, length: int, features: Sequence[str], label: str, keys: Sequence[str], order: Sequence[str], layout: str
) -> RDD:
    """``(values, labels)`` of short stretches of all series, with a label for every full window that ends in one.

    Stretches overlap by a window less one row, so each window lies in exactly one.
    """
    needed = list(dict.fromkeys([*keys, *order, *features, label]))
    rows, _, keep = position_blocks(df.select(*needed), keys, order, halo=length - 1, layout=layout)
    split = "__pblock" in rows.columns
    by = [(name, "ascending") for name in (["__pos"] if split else order)]

    def cut(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, by, null_placement="at_start"))
        values = np.column_stack([table.column(f).cast(pa.float64()).to_numpy() for f in features])
        values, labels = np.nan_to_num(values, nan=0.0), table.column(label).cast(pa.float64()).to_numpy()
        # The copies of earlier rows come first, and no window of this block ends in one.
        first = max(length - 1, len(labels) - pc.sum(table.column("__own")).as_py())
        ends = [(i, min(i + STRETCH_ROWS - length + 1, len(labels))) for i in range(first, len(labels), STRETCH_ROWS - length + 1)]
        return pa.table({"values": pa.array([values[a - length + 1:b].tobytes() for a, b in ends], pa.binary()),
                         "labels": pa.array([labels[a:b].tobytes() for a, b in ends], pa.binary())})

    cuts = rows.withColumn("__own", keep).groupBy(*keys, *(["__pblock"] if split else [])).applyInArrow(cut, "values binary, labels binary")
    width = len(features)
    return cuts.repartition(2 * df.sparkSession.sparkContext.defaultParallelism).rdd.map(
        lambda r: (np.frombuffer(r["values"]).reshape(-1, width), np.frombuffer(r["labels"])))


def _total(stretches: RDD, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(values, labels)`` over all stretches; one sum leaves each task."""

    def add(own: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        total = 0.0
        for values, labels in own:
            total = total + part(values, labels)
        yield total

    return sum(stretches.mapPartitions(add).collect())


def _moments(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For every place in the window, the sum of each feature over all windows, then that of its square."""
    running = np.vstack((np.zeros(2 * values.shape[1]), np.cumsum(np.hstack((values, values**2)), axis=0)))
    return running[len(labels):] - running[:-len(labels)]


def _loss(values: np.ndarray, labels: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    """The logistic loss over all windows, its slope in the bias and its slope in every weight."""
    size = 1 << (len(values) - 1).bit_length()
    waves = np.fft.rfft(values, size, axis=0)
    score = np.fft.irfft((waves * np.fft.rfft(weights, size, axis=0).conj()).sum(axis=1), size)[:len(labels)] + bias
    miss = (1 + np.tanh(score / 2)) / 2 - labels
    slopes = np.fft.irfft(waves * np.fft.rfft(miss, size).conj()[:, None], size, axis=0)[:len(weights)]
    return np.concatenate(([np.sum(np.logaddexp(0, score) - labels * score), miss.sum()], slopes.ravel()))


def _lowest(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int, tolerance: float = 1e-7) -> np.ndarray:
    """Where a smooth convex ``loss``, given with its slope, is lowest (L-BFGS with the last ten steps)."""
    value, slope = loss(x)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        way, shares = -slope, []
        for moved, turned in reversed(steps):
            shares.append(moved @ way / (moved @ turned))
            way = way - shares[-1] * turned
        way = way * (steps[-1][0] @ steps[-1][1] / (steps[-1][1] @ steps[-1][1]) if steps else 1 / max(np.linalg.norm(slope), 1.0))
        for (moved, turned), share in zip(steps, reversed(shares)):
            way = way + (share - turned @ way / (moved @ turned)) * moved
        pace = 1.0
        new_value, new_slope = loss(x + way)
        while new_value > value + 1e-4 * pace * (slope @ way) and pace > 1e-6:
            pace /= 2
            new_value, new_slope = loss(x + pace * way)
        gain = value - new_value
        if gain <= 0:
            break
        steps = [*steps, (pace * way, new_slope - slope)][-10:]
        x, value, slope = x + pace * way, new_value, new_slope
        if gain <= tolerance * abs(value):
            break
    return x


def fit_sequences(
    df: DataFrame,
    length: int,
    features: Sequence[str] = SEQUENCE_FEATURES,
    label: str = "label",
    max_iter: int = 50,
    reg: float = 0.01,
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = READING_ORDER,
    layout: str = "auto",
) -> PipelineModel:
    """Logistic regression over the last ``length`` feature vectors of every row, from rows instead of windows.

    The model is that of :func:`gridlens.operators.train.fit_sequence_model` on
    stored windows: features are scaled to unit deviation, ``reg`` holds down the
    scaled weights, and a null feature counts as 0.  It learns from every full window.
    """
    ship_package(df.sparkSession)
    stretches = _stretches(df, length, features, label, keys, order, layout).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, positive, rows, *sums = _total(stretches, lambda v, y: np.array([len(y), y.sum(), len(v), *v.sum(axis=0)])) if not stretches.isEmpty() else (0, 0, 0)
        if not n:
            raise ValueError(f"no series has {length} rows to learn from")
        centre = np.array(sums) / rows
        mean, square = np.hsplit(_total(stretches, lambda v, y: _moments(v - centre, y)) / n, 2)
        spread = np.sqrt(np.maximum(square - mean**2, 0) * n / max(n - 1, 1))
        scale = np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 1e-12 * (1 + np.abs(centre)))

        def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
            scaled = x[1:].reshape(scale.shape)
            weights = scaled * scale
            bias = x[0] - np.sum(weights * mean)
            value, miss, *slopes = _total(stretches, lambda v, y: _loss(v - centre, y, weights, bias)) / n
            slope = (np.reshape(slopes, scale.shape) - miss * mean) * scale + reg * scaled
            return value + reg / 2 * np.sum(scaled**2), np.append(miss, slope)

        if 0 < positive < n:
            x = _lowest(loss, np.append(np.log(positive / (n - positive)), np.zeros(scale.size)), max_iter)
        else:
            x = np.append(np.inf if positive else -np.inf, np.zeros(scale.size))
    finally:
        stretches.unpersist()
    weights = x[1:].reshape(scale.shape) * scale
    return SequenceWeights(weights, float(x[0] - np.sum(weights * (mean + centre)))).to_model()
