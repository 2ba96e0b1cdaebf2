"""Run-log CSV files kept line by line in a table.

Every file has its own header, so values are picked by column name, never by
position.  One row per file says where its columns are; lines are parsed where
they lie and meet only that row.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.coerce import to_flag, to_timestamp_iso
from gridlens.sources.run_logs import FLAG_TEXT_COLUMNS, REQUIRED_COLUMNS

TEXT_COLUMNS = ("run_id", "topic", "stream_id", "node_id", "anomaly_type")
_REPORTED_FILES = 20


def _cells(text: Column, width: int) -> Column:
    """The first ``width`` fields of a CSV line as written; an empty field is null.

    The CSV parser starts afresh for every line, so only lines that quote or escape go through it.
    """
    parsed = F.from_csv(text, ", ".join(f"c{i} string" for i in range(width)), {"escape": '"'})
    # As the one element of an array, a parsed line is read field by field without being parsed again for each.
    quoted = F.transform(F.array(parsed), lambda line: F.array(*[line[f"c{i}"] for i in range(width)]))[0]
    fields = F.when(text.rlike(r'["\r\n\x00]'), quoted).otherwise(F.slice(F.split(text, ","), 1, width))
    return F.transform(fields, lambda c: F.nullif(c, F.lit("")))


def file_headers(lines: DataFrame) -> DataFrame:
    """``file, header, missing``: the column names of every file and the required ones that it lacks."""
    first = lines.where("line_no = 1")
    width = 1 + (first.agg(F.max(F.regexp_count("text", F.lit(",")))).first()[0] or 0)
    heads = first.groupBy(F.col("source_file").alias("file")).agg(F.min("text").alias("text")).select("file", _cells(F.col("text"), width).alias("header"))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return heads.withColumn("missing", F.array_except(required, "header"))


def read_log_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Typed run log of the data lines of all complete files.

    ``lines`` has ``source_file, line_no, text``, with the header on line 1.
    Files that lack a required column give no rows and are named in a warning;
    a table without lines fails.  Empty lines give no row.  Truth and flags are
    coerced and reading times parsed; other values stay as written.
    ``file_run_id`` is the run id of a file's first data line.
    """
    if lines.isEmpty():
        raise FileNotFoundError("no run-log file matches: the table has no lines")
    headers = file_headers(lines) if headers is None else headers
    for row in headers.where(F.size("missing") > 0).orderBy("file").limit(_REPORTED_FILES).collect():
        logging.getLogger(__name__).warning("skipped %s: it lacks %s", row.file, ", ".join(row.missing))
    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    data = lines.where("line_no > 1 and text <> ''").select(F.col("source_file").alias("file"), "line_no", _cells(F.col("text"), width).alias("__cells"))
    data = data.join(headers.where(F.size("missing") == 0).select("file", "header"), "file")

    def value(name: str) -> Column:
        return F.get("__cells", F.array_position("header", F.lit(name)).cast("int") - 1)

    typed = data.select(
        "file", "line_no", *[value(c).alias(c) for c in TEXT_COLUMNS], to_timestamp_iso(value("payload_ts")).alias("reading_ts"),
        *[to_flag(value(c)).alias(c) for c in (*FLAG_TEXT_COLUMNS, "ensemble_3of4")])
    runs = typed.groupBy("file").agg(F.min(F.struct("line_no", "run_id")).alias("__first")).select("file", F.col("__first.run_id").alias("file_run_id"))
    return typed.join(runs, "file")
