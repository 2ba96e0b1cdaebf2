"""Saved models on live telemetry: any cut of the stream, a restart, and the batch features give the same flags."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridlens.operators import detect, inject, train
from gridlens.operators import features as feat
from gridlens.operators.series import with_position
from gridlens.sources.tables import read_table
from gridlens.streaming import judge

LENGTH = 240


def _readings(n: int, seed: int) -> pd.DataFrame:
    """Made-up readings of one device, with gaps, a night and jumps."""
    draw = random.Random(seed)
    values = [float("nan") if draw.random() < 0.1 else 0.0 if 400 < i < 500 else 60 + draw.gauss(0, 0.02) for i in range(n)]
    return pd.DataFrame({"seq": range(n), "ts": pd.Timestamp("2024-03-01"), "node_id": "n", "frequency_hz": values})


def _model(seed: int = 1) -> judge.SequenceWeights:
    weights = np.random.default_rng(seed).normal(size=(LENGTH, 7))
    weights[:, :5] -= weights[:, :5].mean()  # a steady signal of any height scores near 0
    return judge.SequenceWeights(weights, 0.0)


def test_a_device_is_judged_alike_however_its_rows_are_cut():
    rows, model = _readings(1500, 2), _model()
    whole, _ = judge.judge_device(rows, 0, np.zeros(0), np.zeros(0), model)
    assert 100 < whole["is_anom_lstm"].sum() < 1400 and not whole["is_anom_lstm"][:LENGTH - 1].any()
    draw = random.Random(3)
    for _ in range(5):
        cuts = sorted({0, 1500, *(draw.randrange(1500) for _ in range(draw.randrange(30)))})
        state, parts = (0, [], []), []
        for a, b in zip(cuts, cuts[1:]):
            part, state = judge.judge_device(rows[a:b].sample(frac=1, random_state=1), state[0], np.array(state[1], float), np.array(state[2], float), model)
            parts.append(part)
            assert len(state[1]) + len(state[2]) <= 2 * LENGTH
        pd.testing.assert_frame_equal(pd.concat(parts, ignore_index=True), whole, check_exact=True)


def test_features_and_windows_equal_the_batch_operators(spark):
    rows, model = _readings(700, 4), _model(5)
    found, _ = judge.judge_device(rows, 0, np.zeros(0), np.zeros(0), model)
    table = feat.signal_column(spark.createDataFrame(rows))
    batch = feat.horizon_features(inject.inject_pulse(with_position(table, order=("seq",)), "x", "idx"), "Hz_adjusted", order=("seq",))
    batch = feat.sequence_windows(batch.withColumn("x", F.col("Hz_adjusted")), feat.SEQUENCE_FEATURES, LENGTH, order=("seq",)).toPandas().sort_values("seq")
    for name, _ in judge.HORIZONS:
        assert np.allclose(found[name], batch[name], atol=1e-9), name
    for i, (window, flag) in enumerate(zip(batch["window"], found["is_anom_lstm"])):
        if window is None or np.isnan(found["Hz_adjusted"][i]):
            assert flag == 0
            continue
        score = float(np.nan_to_num(np.array(window, float)) @ model.weights.ravel()) + model.bias
        assert flag == (score > 0) or abs(score) < 1e-6


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    """Four small fitted models, saved by path."""
    folder = str(tmp_path_factory.mktemp("models"))
    rows = feat.signal_column(read_table(spark, sf001, "telemetry_readings"))
    rows = feat.horizon_features(inject.inject_pulse(with_position(rows), "x", "idx"), "Hz_adjusted")
    rows = feat.trend_features(feat.deviation_features(rows, "Hz_adjusted")).withColumn("label", F.col("gt_anomaly").cast("double"))
    rows = rows.dropna(subset=[*detect.BOOSTED_FEATURES]).cache()
    fitted = {
        "forest": train.fit_forest(rows, n_estimators=3),
        "boosted": train.fit_boosted(rows, n_estimators=3),
        "linear": train.fit_svm(rows, max_iter=5),
        "sequence": train.fit_sequence_model(feat.sequence_windows(rows.withColumn("x", F.col("Hz_adjusted")), feat.SEQUENCE_FEATURES), max_iter=5),
    }
    for name, model in fitted.items():
        model.write().save(os.path.join(folder, name))
    return {name: os.path.join(folder, name) for name in fitted}
