"""Live enrichment of telemetry: labelled pulses, rolling features and trend.

Row-frame windows cannot run on a stream, so the per-device work is one
``applyInPandasWithState`` keyed by device.  The state of a device is small
and bounded: its arrival counter, the last ``cap - 1`` non-null adjusted
values, and the previous row's 60-row deviation.  Within a micro-batch a
device's rows are sorted by ``seq`` (arrival order), so the result equals the
batch form over ``seq`` order however the stream is cut into micro-batches,
and across a restart from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridlens.operators import features as feat
from gridlens.operators import inject
from gridlens.operators.series import with_position
from gridlens.streaming.runner import arrivals

PASS_THROUGH = ("seq", "ts", "ingest_ts", "node_id", "type", "power_kw", "voltage", "frequency_hz")
ENRICHED_SCHEMA = (
    "seq long, ts timestamp, ingest_ts timestamp, node_id string, type string, power_kw double, voltage double, "
    "frequency_hz double, Hz_adjusted double, gt_anomaly int, anomaly_type string, anomaly_mag double, "
    "ma60 double, ma120 double, ma180 double, ma240 double, ms60 double, ms120 double, "
    "deviation_from_ma60 double, rate_of_change_60 double"
)
ENRICHED_SCHEMA_COLUMNS = tuple(part.strip().split(" ")[0] for part in ENRICHED_SCHEMA.split(","))
STATE_SCHEMA = "count long, tail array<double>, prev_dev double, has_prev boolean"
ENRICH_COLUMNS = (
    "seq", "node_id", "Hz_adjusted", "gt_anomaly", "anomaly_type", "anomaly_mag", "ma60", "ma120", "ma180", "ma240",
    "ms60", "ms120", "deviation_from_ma60", "rate_of_change_60",
)


def _trailing(values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling mean and sample std over the last ``length`` values, partial windows allowed."""
    if len(values) == 0:
        return np.zeros(0), np.zeros(0)
    roll = pd.Series(values).rolling(length, min_periods=1)
    mean = roll.mean().to_numpy()
    std = roll.std(ddof=1).fillna(0.0).to_numpy()
    return mean, std


def enrich_device(
    pdf: pd.DataFrame,
    count: int,
    tail: np.ndarray,
    prev_dev: float | None,
    has_prev: bool,
    period: int = 300,
    duration: int = 20,
    mag: float = 0.08,
    cap: int = 240,
) -> tuple[pd.DataFrame, tuple]:
    """Enrich one device's new rows (sorted by seq) and return them with the new state."""
    pdf = pdf.sort_values("seq", kind="mergesort").reset_index(drop=True)
    n = len(pdf)
    x = pdf["frequency_hz"].astype("float64").to_numpy()
    idx = count + np.arange(n, dtype="int64")
    hit = (idx % period) < duration if (period > 0 and duration > 0) else np.zeros(n, dtype=bool)
    offset = np.where(hit, mag, 0.0)
    hz = x + offset
    valid = ~np.isnan(hz)
    values = np.concatenate([tail, hz[valid]])
    # Number of non-null values (tail included) up to and including each new row.
    k = len(tail) + np.cumsum(valid)
    out = {c: pdf[c] for c in PASS_THROUGH}
    out.update(
        {
            "Hz_adjusted": hz,
            "gt_anomaly": hit.astype("int32"),
            "anomaly_type": np.where(hit, "pulse", "none"),
            "anomaly_mag": offset,
        }
    )
    for name, kind, horizon in (
        ("ma60", "mean", 60), ("ma120", "mean", 120), ("ma180", "mean", 180), ("ma240", "mean", 240),
        ("ms60", "std", 60), ("ms120", "std", 120),
    ):
        mean, std = _trailing(values, min(horizon, cap))
        series = mean if kind == "mean" else std
        picked = np.where(k > 0, series[np.maximum(k - 1, 0)] if len(series) else 0.0, 0.0)
        out[name] = picked.astype("float64")
    dev = np.where(valid, hz - out["ma60"], np.nan)
    prev = np.concatenate([[np.nan if prev_dev is None else prev_dev], dev[:-1]])
    rate = dev - prev
    if not has_prev:
        rate[0] = 0.0
    out["deviation_from_ma60"] = dev
    out["rate_of_change_60"] = rate
    result = pd.DataFrame(out)
    new_tail = values[-(cap - 1):] if cap > 1 else values[:0]
    last_dev = None if np.isnan(dev[-1]) else float(dev[-1])
    return result, (int(count + n), new_tail.tolist(), last_dev, True)


def _enrich_state(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    count, tail, prev_dev, has_prev = state.get if state.exists else (0, [], None, False)
    for rows in arrivals(chunks):
        tail = np.asarray(tail if tail is not None else [], dtype="float64")
        result, (count, tail, prev_dev, has_prev) = enrich_device(rows, count, tail, prev_dev, has_prev)
        yield result
    state.update((count, tail, prev_dev, has_prev))


def enrich_stream(readings: DataFrame) -> DataFrame:
    """Enrich a telemetry stream (or batch) per device with state carried across micro-batches."""
    rows = readings.select(*PASS_THROUGH)
    return rows.groupBy("node_id").applyInPandasWithState(
        _enrich_state, ENRICHED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def enrich_batch(readings: DataFrame) -> DataFrame:
    """The batch form of :func:`enrich_stream`: the same columns over each device in ``seq`` order."""
    order = ("seq",)
    df = feat.signal_column(readings.select(*PASS_THROUGH))
    df = inject.inject_pulse(with_position(df, order=order), "x", "idx")
    df = feat.horizon_features(df, "Hz_adjusted", order=order)
    df = df.withColumn("deviation_from_ma60", F.col("Hz_adjusted") - F.col("ma60"))
    df = df.withColumn("deviation_from_ma240", F.col("Hz_adjusted") - F.col("ma240"))
    df = feat.trend_features(df, "zero", order=order)
    return df.select(*ENRICHED_SCHEMA_COLUMNS)



def detect_live(enriched: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Threshold-based flags and the 3-of-4 vote on enriched live rows (no models).

    Forest and boosted flags fall back to the threshold rule on
    ``Hz_adjusted`` against ``ma60``; the linear and sequence flags are 0.
    """
    hz, m = F.col("Hz_adjusted"), F.col("ma60")
    flag = F.when(hz.isNotNull() & m.isNotNull() & (F.abs(hz - m) > F.lit(threshold)), F.lit(1)).otherwise(F.lit(0))
    out = enriched.withColumns(
        {"is_anom_rf": flag.cast("int"), "is_anom_xgb": flag.cast("int"), "is_anom_svm": F.lit(0), "is_anom_lstm": F.lit(0)}
    )
    votes = (F.col("is_anom_rf") + F.col("is_anom_xgb") + F.col("is_anom_svm") + F.col("is_anom_lstm")).cast("int")
    return out.withColumn("vote_sum", votes).withColumn(
        "ensemble_3of4", F.when(votes >= 3, F.lit(1)).otherwise(F.lit(0)).cast("int")
    )


PUBLISH_FIELDS = (
    "timestamp", "node_id", "type", "power_kw", "voltage", "frequency_hz", "stream_id", "Hz_adjusted", "gt_anomaly",
    "anomaly_type", "anomaly_mag", "moving_avg_frequency_hz", "moving_std_frequency_hz",
    "is_anom_rf", "is_anom_lstm", "is_anom_svm", "is_anom_xgb",
)


def publish_messages(detected: DataFrame, prefix: str = "grid", stream: str = "stream_1") -> DataFrame:
    """Detected live readings as broker messages, one per reading."""
    from gridlens.sources.messages import encode_messages

    df = detected.withColumns(
        {"stream_id": F.lit(stream), "moving_avg_frequency_hz": F.col("ma60"), "moving_std_frequency_hz": F.col("ms60")}
    )
    return encode_messages(df, fields=PUBLISH_FIELDS, prefix=prefix)
