"""Detector run logs.

A run log has one row per logged telemetry message of a detector run; a log
folder holds many files.  Loading coerces the text truth labels and flags,
parses reading times, and tags each row with its file and the file's run id
(the run id on the file's first line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.coerce import to_flag, to_timestamp_iso

FLAG_TEXT_COLUMNS = ("gt_anomaly", "is_anom_rf", "is_anom_lstm", "is_anom_svm", "is_anom_xgb")
# The 13 columns a run-log file must have to be scored; files lacking any are skipped.
REQUIRED_COLUMNS = (
    "run_id", "topic", "stream_id", "node_id", "payload_ts", "gt_anomaly", "anomaly_type", "vote_sum",
    "ensemble_3of4", "is_anom_rf", "is_anom_lstm", "is_anom_svm", "is_anom_xgb",
)


def file_run_ids(log: DataFrame, file: str = "source_file") -> DataFrame:
    """One row per file with the run id of its lowest line number.

    A partial aggregate per input partition, then one small shuffle; the
    result has one row per file, and joining it back is left to adaptive
    execution (broadcast when the measured size is small, else a shuffle).
    """
    return log.groupBy(file).agg(F.min_by("run_id", "line_no").alias("file_run_id"))


def read_run_logs(log: DataFrame, file: str = "source_file") -> DataFrame:
    """Typed run log: coerced truth and flags, parsed reading time, file run id.

    Fails when the log has no rows from any file, and skips files whose rows
    lack any required column (in a table every row has the same columns, so a
    missing column fails the whole read).
    """
    missing = [c for c in (*REQUIRED_COLUMNS, "line_no") if c not in log.columns]
    if missing:
        raise ValueError(f"run log lacks required columns: {', '.join(missing)}")
    if log.isEmpty():
        raise ValueError("run log has no rows from any file")
    typed = log.withColumnRenamed(file, "file").withColumns(
        {c: to_flag(F.col(c)) for c in FLAG_TEXT_COLUMNS}
    ).withColumns(
        {
            "reading_ts": to_timestamp_iso(F.col("payload_ts")),
            "ensemble_3of4": F.coalesce(F.col("ensemble_3of4").cast("int"), F.lit(0)),
        }
    )
    runs = file_run_ids(log, file).withColumnRenamed(file, "file")
    return typed.join(runs, on="file", how="left")


RUN_LOG_COLUMNS = (
    "file", "line_no", "file_run_id", "run_id", "stream_id", "node_id", "reading_ts", "gt_anomaly",
    "anomaly_type", "is_anom_rf", "is_anom_lstm", "is_anom_svm", "is_anom_xgb", "ensemble_3of4",
)


# Run-log columns as written by the logger, with the type each is read as.
LOG_FILE_COLUMNS = (
    ("ingest_ts_utc", "timestamp"), ("run_id", "string"), ("topic", "string"), ("stream_id", "string"),
    ("node_id", "string"), ("payload_ts", "string"), ("power_kw", "double"), ("voltage", "double"),
    ("frequency_hz", "double"), ("hz_adjusted", "double"), ("gt_anomaly", "string"), ("anomaly_type", "string"),
    ("anomaly_mag", "double"), ("is_anom_rf", "string"), ("is_anom_lstm", "string"), ("is_anom_svm", "string"),
    ("is_anom_xgb", "string"), ("vote_sum", "int"), ("ensemble_3of4", "int"),
)


def read_run_log_files(spark, folder: str, glob: str = "benchmark_*.csv") -> DataFrame:
    """Run-log CSV files in ``folder`` matching ``glob`` as one run-log table.

    Files may order their columns differently: every line is split into
    cells, each file's header row (found by its column names) maps names to
    positions, and values are picked by name, all in one scan.  Files whose
    header lacks a required column are skipped; no matching file is an
    error.  ``line_no`` numbers the data lines of each file from 1 in file
    order, counted per file split so no file is numbered in one task.
    Names compare case-insensitively (``Hz_adjusted`` is ``hz_adjusted``).
    """
    from gridlens.operators.series import with_position

    lines = spark.read.option("pathGlobFilter", glob).text(folder)
    if lines.isEmpty():
        raise FileNotFoundError(f"no run-log files match {glob} in {folder}")
    heads = lines.where(F.lower("value").contains("gt_anomaly") & F.lower("value").contains("run_id"))
    width = 1 + (heads.agg(F.max(F.regexp_count("value", F.lit(",")))).first()[0] or 0)
    parsed = F.from_csv(F.col("value"), ", ".join(f"c{i} string" for i in range(width)), {"escape": '"'})
    cells = F.transform(F.array(*[parsed[f"c{i}"] for i in range(width)]), lambda c: F.trim(c))
    rows = lines.where(F.trim("value") != "").select(
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__mono"),
        cells.alias("__cells"),
    )
    lowered = F.transform(F.col("__cells"), lambda c: F.lower(c))
    # Cells past the last column are null, so a failed search is null; treat it as false.
    is_header = F.coalesce(F.array_contains(lowered, "gt_anomaly") & F.array_contains(lowered, "run_id"), F.lit(False))
    rows = rows.withColumn("__lower", lowered).withColumn("__is_header", is_header)
    headers = rows.filter("__is_header").groupBy("__path").agg(
        F.min_by("__lower", F.struct("__block", "__mono")).alias("__header")
    )
    complete = F.lit(True)
    for c in REQUIRED_COLUMNS:
        complete = complete & F.coalesce(F.array_contains(F.col("__header"), c), F.lit(False))
    # One row per file; adaptive execution broadcasts it when its measured size is small.
    data = rows.filter(~F.col("__is_header")).join(headers.filter(complete), on="__path", how="inner")
    picked = []
    for name, dtype in LOG_FILE_COLUMNS:
        pos = F.array_position(F.col("__header"), name)
        value = F.when(pos > 0, F.element_at(F.col("__cells"), pos.cast("int")))
        picked.append(value.try_cast(dtype).alias(name) if dtype != "string" else value.alias(name))
    typed = data.select("__path", "__block", "__mono", *picked)
    numbered = with_position(typed, keys=("__path",), order=("__block", "__mono"), name="__idx")
    return numbered.select(
        F.element_at(F.split(F.col("__path"), "/"), -1).alias("source_file"),
        (F.col("__idx") + 1).alias("line_no"),
        *[name for name, _ in LOG_FILE_COLUMNS],
    )
