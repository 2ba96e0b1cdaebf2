"""Jobs over the normalized telemetry table.

Each job takes a session and the folder holding the tables, reads what it
needs lazily and returns a DataFrame; nothing is collected.  Device series
are ``node_id`` in reading order (``ts`` then ``seq``); ``x`` is the
frequency with NaN as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import features as feat
from gridlens.operators import inject
from gridlens.operators.detect import detect_threshold, threshold_flag
from gridlens.operators.fanout import fan_out_streams, limit_per_stream
from gridlens.operators.monitor import ingest_delay, pivot_nodes, top_nodes
from gridlens.operators.scoring import confusion_metrics
from gridlens.operators.series import with_position
from gridlens.session import scratch_path
from gridlens.sources.messages import encode_messages
from gridlens.sources.sinks import write_table
from gridlens.sources.tables import TELEMETRY, read_table

LABEL_OUTPUT = ("seq", "node_id", "Hz_adjusted", "gt_anomaly", "anomaly_type", "anomaly_mag")
CONFUSION_OUTPUT = ("tp", "fp", "tn", "fn", "precision", "recall", "f1", "accuracy", "fpr")


def telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry table with the signal ``x`` (frequency, NaN as null)."""
    return feat.signal_column(read_table(spark, data_dir, TELEMETRY))


def moving_stats(spark: SparkSession, data_dir: str, window: int = 60, ddof: int = 1) -> DataFrame:
    """Trailing mean and sample std of each device's frequency."""
    out = feat.moving_stats(telemetry(spark, data_dir), "x", window, ddof,
                            mean_col="moving_avg_frequency_hz", std_col="moving_std_frequency_hz")
    return out.select("seq", "node_id", "moving_avg_frequency_hz", "moving_std_frequency_hz")


def horizon_table(spark: SparkSession, data_dir: str, cap: int = 240) -> DataFrame:
    """Telemetry with the six horizon features."""
    return feat.horizon_features(telemetry(spark, data_dir), "x", cap)


def horizon_features(spark: SparkSession, data_dir: str, cap: int = 240) -> DataFrame:
    """Means over 60-240 rows and stds over 60 and 120 rows per device."""
    return horizon_table(spark, data_dir, cap).select("seq", "node_id", "ma60", "ma120", "ma180", "ma240", "ms60", "ms120")


def deviation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry with horizon, deviation and trend features."""
    return feat.trend_features(feat.deviation_features(horizon_table(spark, data_dir), "x"))


def deviation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation of each reading from its four trailing means."""
    out = feat.deviation_features(horizon_table(spark, data_dir), "x")
    return out.select("seq", *[f"deviation_from_ma{h}" for h in feat.MEAN_HORIZONS])


def trend_features(spark: SparkSession, data_dir: str, first: str = "zero") -> DataFrame:
    """Change of the 60-row deviation and its ratio to the 240-row deviation."""
    out = feat.trend_features(feat.deviation_features(horizon_table(spark, data_dir), "x"), first)
    return out.select("seq", "rate_of_change_60", "deviation_ratio_60_240")


def frequency_features(spark: SparkSession, data_dir: str, window: int = 20, nominal: float = 60.0) -> DataFrame:
    """Deviation from nominal, 20-row rolling stats and rate of change per device."""
    out = feat.frequency_features(telemetry(spark, data_dir), "x", window, nominal)
    return out.select("seq", "freq_deviation", "freq_rolling_mean", "freq_rolling_std",
                      "freq_rate_change", "freq_abs_rate_change")


def control_band(spark: SparkSession, data_dir: str, k: float = 1.0, window: int = 60) -> DataFrame:
    """Band of ``k`` standard deviations around each reading's trailing mean."""
    stats = feat.moving_stats(telemetry(spark, data_dir), "x", window, mean_col="__mean", std_col="__std")
    return feat.control_band(stats, "__mean", "__std", k).select("seq", "upper", "lower")


def detect_threshold_job(spark: SparkSession, data_dir: str, threshold: float = 0.005) -> DataFrame:
    """Flag readings departing from their trailing 60-row mean by more than ``threshold``."""
    stats = feat.moving_stats(telemetry(spark, data_dir), "x", 60, mean_col="ma60", std_col="__std")
    return detect_threshold(stats, "x", "ma60", threshold).select("seq", "is_anom")


def positioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry with each reading's 0-based position in its device series."""
    return with_position(telemetry(spark, data_dir))


def inject_step(spark: SparkSession, data_dir: str, start: int = 200, duration: int = 80, mag: float = 0.08) -> DataFrame:
    """A labelled constant step on each device's frequency."""
    return inject.inject_step(positioned(spark, data_dir), "x", "idx", start, duration, mag).select(*LABEL_OUTPUT)


def inject_drift(spark: SparkSession, data_dir: str, start: int = 200, duration: int = 300, mag: float = 0.12) -> DataFrame:
    """A labelled linear drift on each device's frequency."""
    return inject.inject_drift(positioned(spark, data_dir), "x", "idx", start, duration, mag).select(*LABEL_OUTPUT)


def inject_pulse(spark: SparkSession, data_dir: str, period: int = 300, duration: int = 20, mag: float = 0.08) -> DataFrame:
    """Labelled periodic pulses on each device's frequency."""
    return inject.inject_pulse(positioned(spark, data_dir), "x", "idx", period, duration, mag).select(*LABEL_OUTPUT)


def inject_random(spark: SparkSession, data_dir: str, prob: float = 0.01, mag: float = 0.05, seed: int = 0) -> DataFrame:
    """Labelled spikes hitting each reading with probability ``prob``."""
    return inject.inject_random(positioned(spark, data_dir), "x", "idx", prob, mag, seed).select(*LABEL_OUTPUT)


def add_excursions(
    spark: SparkSession, data_dir: str, magnitude: float = 0.05, shape: str = "gaussian", period: int = 300, seed: int = 0
) -> DataFrame:
    """Unlabelled recurring bumps on each device's frequency."""
    out = inject.add_excursions(positioned(spark, data_dir), "x", "idx", magnitude, shape, period, seed=seed,
                                out="frequency_adjusted")
    return out.select("seq", "node_id", "idx", "x", "frequency_adjusted")


def inject_attack_mix(spark: SparkSession, data_dir: str, ratio: float = 0.15, seed: int = 0) -> DataFrame:
    """Bias, drift, spike and oscillation attacks on each device's frequency."""
    df = positioned(spark, data_dir).withColumn("frequency_hz", F.col("x"))
    out = inject.inject_attack_mix(df, "frequency_hz", "idx", ratio, seed)
    return out.select("seq", "node_id", "idx", "frequency_hz", "label", "anomaly_type")


def attack_training_set(spark: SparkSession, data_dir: str, ratio: float = 0.15, seed: int = 0) -> DataFrame:
    """Attack-mix telemetry with the frequency features detectors learn from."""
    df = positioned(spark, data_dir).withColumn("frequency_hz", F.col("x"))
    attacked = inject.inject_attack_mix(df, "frequency_hz", "idx", ratio, seed)
    out = feat.frequency_features(attacked, "frequency_hz")
    return out.select(
        "seq", "ts", "node_id", "type", "power_kw", "voltage", "frequency_hz", "label", "anomaly_type",
        "freq_deviation", "freq_rolling_mean", "freq_rolling_std", "freq_rate_change", "freq_abs_rate_change",
    )


def build_attack_training_set(
    spark: SparkSession, data_dir: str, out_path: str | None = None, ratio: float = 0.15, seed: int = 0
) -> DataFrame:
    """Write the attack training set as a CSV table with a header and return it as read back."""
    target = out_path or scratch_path(spark, "attack_training_set")
    write_table(attack_training_set(spark, data_dir, ratio, seed), target, fmt="csv")
    schema = attack_training_set(spark, data_dir, ratio, seed).schema
    return spark.read.schema(schema).option("header", "true").csv(target)


def pulse_flags(df: DataFrame, duration: int = 20, period: int = 300, mag: float = 0.08,
                keys: Sequence[str] = ("node_id",), threshold: float = 0.005) -> DataFrame:
    """Inject pulses, take the 60-row moving mean of the result and apply the threshold rule."""
    labelled = inject.inject_pulse(df, "x", "idx", period, duration, mag)
    stats = feat.moving_stats(labelled, "Hz_adjusted", 60, keys=keys, mean_col="__mean", std_col="__std")
    return stats.withColumn("flag", threshold_flag("Hz_adjusted", "__mean", threshold))


def pulse_threshold_accuracy_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per device of the threshold detector against injected pulses."""
    flagged = pulse_flags(positioned(spark, data_dir))
    return confusion_metrics(flagged, "gt_anomaly", "flag", ["node_id"]).select("node_id", *CONFUSION_OUTPUT)


def pulse_duration_sweep(spark: SparkSession, data_dir: str, durations: Sequence[int] = (10, 15, 20, 30)) -> DataFrame:
    """Threshold detector quality against pulses of several durations, over all devices.

    The table is replicated once per duration with ``explode`` and the series
    key becomes ``(duration, node_id)``, so all sweeps share one scan, one
    exchange and one sort.
    """
    base = telemetry(spark, data_dir).withColumn("duration", F.explode(F.array(*[F.lit(int(d)) for d in durations])))
    keys = ("duration", "node_id")
    df = with_position(base, keys=keys)
    # Pulse labels read the duration column, so every sweep is one projection.
    hit = F.pmod(F.col("idx"), F.lit(300)) < F.col("duration")
    x = F.col("x")
    df = df.withColumns(
        {
            "anomaly_mag": F.when(hit, F.lit(0.08)).otherwise(F.lit(0.0)),
            "gt_anomaly": hit.cast("int"),
        }
    ).withColumn("Hz_adjusted", x + F.col("anomaly_mag"))
    stats = feat.moving_stats(df, "Hz_adjusted", 60, keys=keys, mean_col="__mean", std_col="__std")
    flagged = stats.withColumn("flag", threshold_flag("Hz_adjusted", "__mean"))
    out = confusion_metrics(flagged, "gt_anomaly", "flag", ["duration"])
    return out.select(F.col("duration").cast("int"), *CONFUSION_OUTPUT).orderBy("duration")


def sequence_windows(spark: SparkSession, data_dir: str, length: int = 240) -> DataFrame:
    """The last ``length`` seven-value feature vectors of each reading's device."""
    out = feat.sequence_windows(horizon_table(spark, data_dir), feat.SEQUENCE_FEATURES, length)
    return out.select("seq", "window")


def fan_out(spark: SparkSession, data_dir: str, streams: int = 3, offset_hours: Sequence[float] | None = None) -> DataFrame:
    """Telemetry copied into ``streams`` replay streams shifted by whole hours."""
    out = fan_out_streams(read_table(spark, data_dir, TELEMETRY), streams, offset_hours)
    return out.select("stream_id", "seq", "ts", "ingest_ts", "node_id", "type", "power_kw", "voltage", "frequency_hz")


def limit_per_stream_job(spark: SparkSession, data_dir: str, streams: int = 3, n: int = 1000) -> DataFrame:
    """The first ``n`` readings of every replay stream after fan-out."""
    out = limit_per_stream(fan_out(spark, data_dir, streams), n)
    return out.select("stream_id", "seq", "node_id", "ts")


def encode_telemetry(spark: SparkSession, data_dir: str, prefix: str = "grid", stream: str = "stream_1") -> DataFrame:
    """Telemetry rows as broker messages of one stream."""
    df = read_table(spark, data_dir, TELEMETRY).withColumn("stream_id", F.lit(stream))
    return encode_messages(df, prefix=prefix).select("seq", "topic", "value")


def pivot_nodes_job(spark: SparkSession, data_dir: str, nodes: Sequence[str] | None = None, scenario: str = "normal") -> DataFrame:
    """Power, voltage and frequency of the listed devices side by side per time."""
    df = read_table(spark, data_dir, TELEMETRY)
    chosen = list(nodes) if nodes is not None else top_nodes(df, 5)
    return pivot_nodes(df, chosen, scenario)


def replay_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: how long readings take from reading time to arrival, in seconds."""
    return ingest_delay(read_table(spark, data_dir, TELEMETRY))
