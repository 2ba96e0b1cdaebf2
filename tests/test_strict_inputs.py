"""Inputs just outside the usual: odd payloads, times, wide files, null keys and other session zones."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridlens.functions.coerce import to_timestamp_iso
from gridlens.operators.series import split_positions, with_position
from gridlens.sources.exports import parse_export_time
from gridlens.sources.run_logs import LOG_FILE_COLUMNS, read_run_log_files, read_run_logs
from gridlens.sources.sinks import write_table

# Payloads made up for the test.
GOOD = ['{"power_kw":1}', '{"power_kw":1}\n', '\t {"power_kw":1} ', "{}"]
BAD = ["{'power_kw':1}", '{"power_kw":1}{"a":2}', '{"power_kw":1} x}', '{"power_kw":1},{"a":2}', "[1]", "[{}]", "1", "null", "", "{",
       '{"power_kw":1}]', '{"power_kw":1}] junk', '{"power_kw":NaN}', '{"power_kw":1},{}]']


def _messages(spark, rows):
    return spark.createDataFrame([(i, t, v, datetime(2024, 3, 1)) for i, (t, v) in enumerate(rows)],
                                 "seq long, topic string, value string, ingest_ts timestamp")


def test_times_need_a_date_and_a_clock(spark):
    texts = ["12:30:00", "2024", "2024-03-01", "2024-03-01 12:30:00", "2024-03-01T12:30:00Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_timestamp_iso("t").isNotNull()).collect()
    assert [r[0] for r in rows] == [False, False, False, True, True]


def test_times_without_a_zone_are_utc_in_any_session(spark):
    texts = spark.createDataFrame([("2024-03-02 00:00:05",), ("2024-03-02T00:00:05.0",), ("2024-03-02 00:00:05Z",), ("2024-03-01 19:00:05-05:00",)], "t string")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert {r[0] for r in texts.select(F.unix_seconds(to_timestamp_iso("t"))).collect()} == {1709337605}
            export = texts.select(F.unix_seconds(parse_export_time(F.col("t")))).collect()
            assert [r[0] for r in export] == [None, None, 1709337605, 1709337605]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_run_log_without_rows_fails(spark, sf0001):
    log = spark.read.parquet(os.path.join(sf0001, "run_log.parquet"))
    with pytest.raises(ValueError, match="no rows"):
        read_run_logs(log.limit(0))


def test_blocks_keep_null_keys_and_times(spark):
    rows = [("a", 3.0), ("a", None), (None, 1.0), (None, 2.0), ("a", 70_000.0)]
    df = spark.createDataFrame(rows, "k string, t double")
    plain = with_position(df, keys=("k",), order=("t",), name="idx")
    split = split_positions(df, None, keys=("k",), order=("t",))
    key = lambda r: (r.k or "", r.t or -1.0, r.idx)
    assert sorted(map(key, split.collect())) == sorted(map(key, plain.collect()))


def test_wide_files_are_read_whole(spark, scratch):
    extra = [f"probe_{i}" for i in range(90)]
    names = [n for n, _ in LOG_FILE_COLUMNS]
    with open(os.path.join(scratch, "benchmark_a_1.csv"), "w") as f:
        f.write(",".join(extra + names) + "\n\n")
        f.write(",".join(["0"] * 90 + [r'"a ""b"", \c"' if n == "topic" else "1" for n in names]) + "\n")
    (row,) = read_run_log_files(spark, scratch).collect()
    assert row.gt_anomaly == "1" and row.line_no == 1 and row.topic == r'a "b", \c'


def test_csv_keeps_padding_and_microseconds(spark, scratch):
    df = spark.sql("select ' inv ' as n, timestamp'2024-03-01 00:00:00.123456' as t")
    path = write_table(df, os.path.join(scratch, "out"))
    (line,) = spark.read.text(path).where(~F.col("value").startswith("n,")).collect()
    assert line.value.strip('"').startswith(" inv ") and "00:00:00.123456" in line.value
