"""Saved models on live telemetry.

A sequence model looks back over the features of a device's last 240 readings,
each of which looks back over up to 240 values itself.  So the state of a device
holds the values of its last 239 rows and the 240 non-null values before them.
Every statistic is summed over its own window of values, never updated from the
window before, so a result does not depend on where the stream was cut.

The sequence model is linear in its window: its score is a sliding dot product of
the features with the model's weights, and no window is ever stored or sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridlens.operators import detect
from gridlens.operators.features import deviation_features
from gridlens.operators.sequence import SequenceWeights
from gridlens.streaming.runner import arrivals

HORIZONS = (("ma60", 60), ("ma120", 120), ("ma180", 180), ("ma240", 240), ("ms60", 60), ("ms120", 120))
LONGEST = 240
LIVE_SCHEMA = (
    "seq long, ts timestamp, node_id string, frequency_hz double, Hz_adjusted double, gt_anomaly int, anomaly_type string, "
    "anomaly_mag double, ma60 double, ma120 double, ma180 double, ma240 double, ms60 double, ms120 double, "
    "rate_of_change_60 double, is_anom_lstm int"
)
STATE_SCHEMA = "arrived long, before array<double>, recent array<double>"
_ROWS = 4096


def trailing(values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample deviation of the last ``length`` values at every value, over fewer at the start."""
    padded = np.concatenate((np.zeros(length - 1), values))
    mean, std = np.zeros(len(values)), np.zeros(len(values))
    for at in range(0, len(values), _ROWS):
        part = sliding_window_view(padded[at:at + _ROWS + length - 1], length)
        n = np.minimum(np.arange(at + 1, at + len(part) + 1), length)
        mean[at:at + _ROWS] = part.sum(axis=1) / n
        away = np.where(np.arange(length) >= length - n[:, None], part - mean[at:at + _ROWS, None], 0.0)
        std[at:at + _ROWS] = np.sqrt((away * away).sum(axis=1) / np.maximum(n - 1, 1))
    return mean, std


def judge_device(rows: pd.DataFrame, arrived: int, before: np.ndarray, recent: np.ndarray, model: SequenceWeights,
                 period: int = 300, duration: int = 20, mag: float = 0.08) -> tuple[pd.DataFrame, tuple]:
    """A device's new rows with a labelled pulse, rolling features and the sequence flag, and its new state.

    ``recent`` has the adjusted values of the device's last rows, NaN for null,
    and ``before`` the non-null values ahead of them.
    """
    rows = rows.sort_values("seq", kind="stable").reset_index(drop=True)
    hit = (arrived + np.arange(len(rows))) % period < duration
    offset = np.where(hit, mag, 0.0)
    signal = np.concatenate((recent, rows["frequency_hz"].to_numpy("float64") + offset))
    valid = ~np.isnan(signal)
    values = np.concatenate((before, signal[valid]))
    # The number of non-null values up to every row; a null row keeps the statistics of the row before.
    k = len(before) + np.cumsum(valid)
    stats = {h: trailing(values, h) for _, h in HORIZONS}
    columns = {}
    for name, horizon in HORIZONS:
        known = np.append(stats[horizon][name.startswith("ms")], 0.0)
        columns[name] = known[np.where(k > 0, k - 1, len(values))]
    features = np.column_stack((np.where(valid, signal, 0.0), *columns.values()))
    new = slice(len(recent), None)
    change = np.diff(signal - columns["ma60"], prepend=np.nan)
    if not arrived:
        change[0] = 0.0
    result = rows[["seq", "ts", "node_id", "frequency_hz"]].assign(
        Hz_adjusted=signal[new], gt_anomaly=hit.astype("int32"), anomaly_type=np.where(hit, "pulse", "none"), anomaly_mag=offset,
        **{name: column[new] for name, column in columns.items()}, rate_of_change_60=change[new],
        is_anom_lstm=np.where(valid, model.flags(features), 0)[new].astype("int32"))
    cut = max(len(signal) - (len(model.weights) - 1), 0)
    older = values[:len(before) + int(valid[:cut].sum())]
    return result, (arrived + len(rows), older[-LONGEST:].tolist(), signal[cut:].tolist())


def judge_stream(readings: DataFrame, forest: PipelineModel, boosted: PipelineModel, linear: PipelineModel,
                 sequence: PipelineModel) -> DataFrame:
    """Live readings, in arrival order per device, with the flags of four fitted models and their vote.

    A null signal has no flag, the linear model is silent at night, and the
    sequence flag is 0 until a device has sent a full window.
    """
    model = SequenceWeights.of(sequence)

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arrived, before, recent = state.get if state.exists else (0, [], [])
        for rows in arrivals(chunks):
            result, (arrived, before, recent) = judge_device(rows, arrived, np.array(before, float), np.array(recent, float), model)
            yield result
        state.update((arrived, before, recent))

    live = readings.select("seq", "ts", "node_id", "frequency_hz").groupBy("node_id").applyInPandasWithState(
        update, LIVE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return vote(live, forest, boosted, linear)


def vote(live: DataFrame, forest: PipelineModel, boosted: PipelineModel, linear: PipelineModel) -> DataFrame:
    """Rows with rolling features and a sequence flag, judged by the three other models and the vote."""
    rows = deviation_features(live, "Hz_adjusted")
    rows = rows.withColumn("deviation_ratio_60_240", F.col("deviation_from_ma60") / (F.abs("deviation_from_ma240") + F.lit(1e-8)))
    rows = detect.detect_forest(rows, forest, signal="Hz_adjusted")
    rows = detect.detect_boosted(rows, boosted, signal="Hz_adjusted")
    return detect.ensemble_vote(detect.detect_svm(rows, linear, gate="frequency_hz"))
