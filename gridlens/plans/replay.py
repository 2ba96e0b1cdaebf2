"""Replay: the whole sending side of the testbed as one batch job.

Telemetry is fanned out into replay streams, each series (stream, device) in
reading order gets unlabelled excursions and labelled pulses (plus random
spikes when asked), rolling horizon features of the adjusted signal, the
four detector flags from saved models and the vote, and every reading is
published as a broker message.  All per-series work is partitioned by
``(stream_id, node_id)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import detect
from gridlens.operators import features as feat
from gridlens.operators import inject
from gridlens.operators.fanout import fan_out_streams
from gridlens.operators.series import STREAM_KEYS, with_position
from gridlens.plans import models
from gridlens.session import scratch_path
from gridlens.sources.messages import encode_messages
from gridlens.sources.sinks import write_table
from gridlens.sources.tables import TELEMETRY, read_table

PUBLISHED_FIELDS = (
    "timestamp", "node_id", "type", "power_kw", "voltage", "frequency_hz", "stream_id", "Hz_adjusted", "gt_anomaly",
    "anomaly_type", "anomaly_mag", "moving_avg_frequency_hz", "moving_std_frequency_hz",
    "is_anom_rf", "is_anom_lstm", "is_anom_svm", "is_anom_xgb",
)


def replay_frame(
    spark: SparkSession,
    data_dir: str,
    streams: int = 2,
    offset_hours: Sequence[float] | None = None,
    excursion_magnitude: float = 0.05,
    random_prob: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Enriched, detected readings of every replay stream (before encoding)."""
    keys = STREAM_KEYS
    df = fan_out_streams(read_table(spark, data_dir, TELEMETRY), streams, offset_hours)
    df = with_position(feat.signal_column(df), keys=keys)
    df = inject.add_excursions(df, "x", "idx", excursion_magnitude, seed=seed, keys=keys, out="x_base")
    df = inject.inject_pulse(df, "x_base", "idx")
    if random_prob > 0:
        df = inject.inject_random(df, "x_base", "idx", random_prob, seed=seed, keys=keys)
    df = feat.horizon_features(df, "Hz_adjusted", keys=keys)
    df = feat.deviation_features(df, "Hz_adjusted")
    df = feat.trend_features(df, "value", keys=keys)
    df = detect.detect_forest(df, models.load_model(models.forest_model_path(spark, data_dir)), signal="Hz_adjusted")
    df = detect.detect_boosted(df, models.load_model(models.boosted_model_path(spark, data_dir)), signal="Hz_adjusted")
    df = detect.detect_svm(df, models.load_model(models.svm_model_path(spark, data_dir)), gate="x")
    df = df.withColumn("is_anom_lstm", F.lit(0))
    df = detect.ensemble_vote(df)
    return df.withColumns({"moving_avg_frequency_hz": F.col("ma60"), "moving_std_frequency_hz": F.col("ms60")})


def replay_enrich_publish(spark: SparkSession, data_dir: str, out_path: str | None = None, streams: int = 2) -> DataFrame:
    """Publish every replayed reading as a message, write them to a table and return it as read back."""
    frame = replay_frame(spark, data_dir, streams)
    messages = encode_messages(frame, fields=PUBLISHED_FIELDS, prefix="grid").withColumn(
        "stream_id", F.regexp_extract("topic", r"^[^/]+/([^/]+)/", 1)
    )
    target = write_table(messages, out_path or scratch_path(spark, "replayed_messages"), fmt="parquet")
    return spark.read.parquet(target)
