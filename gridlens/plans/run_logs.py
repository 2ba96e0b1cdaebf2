"""Jobs over detector run logs: loading, votes, scores, segments and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import scoring
from gridlens.operators.detect import ensemble_vote as vote
from gridlens.session import scratch_path
from gridlens.sources.log_lines import file_headers, read_log_lines
from gridlens.sources.run_logs import RUN_LOG_COLUMNS, file_run_ids, read_run_logs
from gridlens.sources.sinks import write_table
from gridlens.sources.tables import RUN_LOG, RUN_LOG_LINES, read_table

EVENT_COLUMNS = (
    "run_id", "file", "stream_id", "node_id", "seg_id", "anomaly_type", "seg_len_samples", "seg_start_ts",
    "seg_end_ts", "model", "latency_seconds", "latency_samples", "detected",
)


def typed_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-log table typed: coerced labels and flags, reading times, file run ids."""
    return read_run_logs(read_table(spark, data_dir, RUN_LOG))


def read_run_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All run-log rows, typed and tagged with file and file run id."""
    return typed_run_log(spark, data_dir).select(*RUN_LOG_COLUMNS)


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote count, 3-of-4 flag and severity of every logged reading."""
    out = vote(typed_run_log(spark, data_dir).drop("vote_sum", "ensemble_3of4"))
    return out.select("file", "line_no", "vote_sum", "ensemble_3of4", "severity")


def score_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates per run-log file and model."""
    return scoring.score_summary(typed_run_log(spark, data_dir))


def write_score_run_logs(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Score the run logs, write the summary under a UTC-stamped name and return it as read back."""
    summary = score_run_logs(spark, data_dir)
    target = write_table(summary, out_path or scratch_path(spark, "score_summary"), fmt="parquet", stamp=True)
    return spark.read.parquet(target)


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of detectors agrees per run-log file, with Cohen's kappa."""
    return scoring.detector_agreement(typed_run_log(spark, data_dir))


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detectors ranked within each run by F1, recall and precision."""
    return scoring.rank_models(score_run_logs(spark, data_dir))


def anomaly_segments(spark: SparkSession, data_dir: str, min_len: int = 3) -> DataFrame:
    """Runs of true anomalies per file and series."""
    segs = scoring.anomaly_segments(typed_run_log(spark, data_dir), min_len=min_len)
    return segs.select(
        "file", "stream_id", "node_id", "seg_id", "start_pos", "end_pos", "seg_start_ts", "seg_end_ts",
        "seg_len_samples", "anomaly_type",
    )


def score_detection_latency(spark: SparkSession, data_dir: str, min_len: int = 3) -> DataFrame:
    """Per true-anomaly segment and model: detected or not, and how fast."""
    raw = read_table(spark, data_dir, RUN_LOG)
    events = scoring.detection_latency(read_run_logs(raw), min_len=min_len)
    # One row per file from a partial aggregate; adaptive execution picks the join.
    runs = file_run_ids(raw).select(F.col("source_file").alias("file"), F.col("file_run_id").alias("run_id"))
    return events.join(runs, on="file", how="left").select(*EVENT_COLUMNS)


def write_detection_latency(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the latency event table under a UTC-stamped name and return it as read back."""
    events = score_detection_latency(spark, data_dir)
    target = write_table(events, out_path or scratch_path(spark, "score_events"), fmt="parquet", stamp=True)
    return spark.read.parquet(target)


ALERT_EPISODE_COLUMNS = (
    "run_id", "file", "stream_id", "node_id", "episode_id", "start_pos", "end_pos", "start_ts", "end_ts", "length",
    "hits_truth", "truth_offset_samples",
)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of the 3-of-4 alert per file and series, each marked by whether it overlaps a true anomaly."""
    raw = read_table(spark, data_dir, RUN_LOG)
    episodes = scoring.alert_episodes(read_run_logs(raw))
    runs = file_run_ids(raw).select(F.col("source_file").alias("file"), F.col("file_run_id").alias("run_id"))
    return episodes.join(runs, on="file", how="left").select(*ALERT_EPISODE_COLUMNS)


def event_scores(spark: SparkSession, data_dir: str, min_len: int = 3) -> DataFrame:
    """Per file and model: event recall over true segments, event precision over the model's alert runs."""
    return scoring.event_scores(typed_run_log(spark, data_dir), min_len=min_len)


def latency_by_anomaly_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection rate and mean delay per model and anomaly type."""
    return scoring.latency_by_anomaly_type(score_detection_latency(spark, data_dir))


def confusion_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates of the 3-of-4 ensemble per node across all logs."""
    out = scoring.confusion_metrics(typed_run_log(spark, data_dir), "gt_anomaly", "ensemble_3of4", ["node_id"])
    return out.select("node_id", "tp", "fp", "tn", "fn", "precision", "recall", "f1", "accuracy", "fpr")


def anomaly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged readings per anomaly type, largest first."""
    return scoring.anomaly_distribution(read_table(spark, data_dir, RUN_LOG))


LOG_FILE_ROW_COLUMNS = (
    "file", "file_run_id", "run_id", "topic", "stream_id", "node_id", "reading_ts", "gt_anomaly", "anomaly_type",
    "is_anom_rf", "is_anom_lstm", "is_anom_svm", "is_anom_xgb", "ensemble_3of4",
)
FOLDER_SCORE_COLUMNS = ("tp", "fp", "tn", "fn", "precision", "recall", "f1", "fpr", "segments", "detected")


def read_run_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log files with differing headers as one typed table."""
    return read_log_lines(read_table(spark, data_dir, RUN_LOG_LINES)).select(*LOG_FILE_ROW_COLUMNS)


def score_run_log_folder(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Quality and detection delay of every detector per run-log file, files with a header only included.

    The segments per model and the summary are written as two tables with a UTC
    stamp in their names; the summary is returned as read back.
    """
    lines = read_table(spark, data_dir, RUN_LOG_LINES)
    headers = file_headers(lines)
    log, base = read_log_lines(lines, headers), out_path or scratch_path(spark, "folder_scores")
    events = spark.read.parquet(write_table(scoring.detection_latency(log), f"{base}_events", fmt="parquet", stamp=True))
    delays = events.groupBy("file", "model").agg(
        F.count("*").alias("segments"), F.sum("detected").alias("detected"), F.avg("latency_seconds").alias("mean_latency_seconds"))
    models = F.explode(F.array(*[F.lit(name) for name, _ in scoring.MODEL_FLAGS])).alias("model")
    scores = headers.where(F.size("missing") == 0).select("file", models).join(
        scoring.score_summary(log).select("run_id", "file", "model", "rows", *FOLDER_SCORE_COLUMNS[:-2]), ["file", "model"], "left"
    ).join(delays, ["file", "model"], "left")
    named = F.when(F.col("rows").isNull(), F.regexp_replace("file", r"\.csv$", "")).otherwise(F.col("run_id"))
    summary = scores.fillna(0, subset=list(FOLDER_SCORE_COLUMNS)).select(
        named.alias("run_id"), "file", "model", F.coalesce("rows", F.lit(0)).alias("rows"), *FOLDER_SCORE_COLUMNS, "mean_latency_seconds")
    return spark.read.parquet(write_table(summary, f"{base}_summary", fmt="parquet", stamp=True))
