"""The sliding score of the sequence model against stored windows.  The readings are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.operators import features as feat
from gridlens.operators import sequence, series, train
from gridlens.operators.sequence import SequenceWeights, fit_sequences, flag_sequences


@pytest.mark.parametrize("layout", ["plain", "split"])
def test_flags_equal_a_product_with_every_window(spark, layout, monkeypatch):
    monkeypatch.setattr(series, "POSITION_BLOCK_ROWS", 25)
    draw = random.Random(1)
    rows = [(i, datetime(2024, 3, 1) + timedelta(seconds=i // 2), draw.choice(["hot", "hot", "a", None]), draw.choice([None, draw.gauss(0, 1)]), draw.gauss(0, 1))
            for i in range(900)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, node_id string, x double, y double").repartition(5)
    model = SequenceWeights(np.random.default_rng(2).normal(size=(12, 2)), 0.1)
    found = {r.seq: r.flag for r in flag_sequences(df, model, ["x", "y"], out="flag", layout=layout).collect()}
    dense = F.transform("window", lambda v: F.coalesce(v, F.lit(0.0)))
    windows = feat.sequence_windows(df, ["x", "y"], 12, layout="plain").select("seq", dense.alias("window")).collect()
    assert found == {r.seq: int(r.window is not None and np.dot(r.window, model.weights.ravel()) + 0.1 > 0) for r in windows}
    assert 100 < sum(found.values()) < 800


@pytest.mark.parametrize("layout", ["plain", "split"])
def test_a_model_learned_from_rows_equals_one_learned_from_stored_windows(spark, layout, monkeypatch):
    monkeypatch.setattr(series, "POSITION_BLOCK_ROWS", 150)
    monkeypatch.setattr(sequence, "STRETCH_ROWS", 64)
    draw = random.Random(3)
    rows = [(i, datetime(2024, 3, 1) + timedelta(seconds=i // 2), draw.choice(["hot", "hot", "a", None]), draw.choice([None, *[60 + draw.gauss(0, 1)] * 9]),
             draw.gauss(5, 0.01)) for i in range(1500)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, node_id string, x double, y double").repartition(5)
    df = df.withColumn("label", (F.coalesce("x", F.lit(60.0)) + 50 * F.col("y") > 310.5).cast("double")).cache()
    # Stored windows are the size that long tables cannot afford, so learning must not build any.
    want = SequenceWeights.of(train.fit_sequence_model(feat.sequence_windows(df, ["x", "y"], 12, layout="plain"), max_iter=200), 2)
    monkeypatch.setattr(feat, "sequence_windows", None)
    found = SequenceWeights.of(fit_sequences(df, 12, ["x", "y"], max_iter=200, layout=layout), 2)
    spread = np.array([6.0, 0.01])
    assert np.allclose(found.weights * spread, want.weights * spread, atol=2e-3)
    assert found.bias == pytest.approx(want.bias, rel=1e-3)
