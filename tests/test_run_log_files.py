"""Run-log CSV files with different layouts load into one table; incomplete files are skipped."""

from __future__ import annotations

import os

import pytest

from gridlens.sources.run_logs import read_run_log_files, read_run_logs

HEADER = ["ingest_ts_utc", "run_id", "topic", "stream_id", "node_id", "payload_ts", "power_kw", "voltage",
          "frequency_hz", "Hz_adjusted", "gt_anomaly", "anomaly_type", "anomaly_mag", "is_anom_rf", "is_anom_lstm",
          "is_anom_svm", "is_anom_xgb", "vote_sum", "ensemble_3of4"]


def _row(i, run):
    return {
        "ingest_ts_utc": f"2024-03-31T03:25:{i:02d}+00:00", "run_id": run, "topic": "grid/stream_1/n1/telemetry",
        "stream_id": "stream_1", "node_id": "n1", "payload_ts": f"2024-03-31T03:25:{i:02d}Z", "power_kw": "1.5",
        "voltage": "240.0", "frequency_hz": "60.0", "Hz_adjusted": "60.08", "gt_anomaly": " yes " if i % 2 else "0",
        "anomaly_type": "pulse", "anomaly_mag": "0.08", "is_anom_rf": "1", "is_anom_lstm": "0", "is_anom_svm": "",
        "is_anom_xgb": "true", "vote_sum": "2", "ensemble_3of4": "0",
    }


def _write(path, columns, rows):
    with open(path, "w") as f:
        f.write(",".join(columns) + "\n")
        for r in rows:
            f.write(",".join(r[c] for c in columns) + "\n")


def test_layouts_are_aligned_by_header(spark, scratch):
    _write(os.path.join(scratch, "benchmark_a_1.csv"), HEADER, [_row(i, "runA") for i in range(5)])
    _write(os.path.join(scratch, "benchmark_b_1.csv"), list(reversed(HEADER)), [_row(i, "runB") for i in range(7)])
    _write(os.path.join(scratch, "benchmark_c_1.csv"), [c for c in HEADER if c != "payload_ts"],
           [_row(i, "runC") for i in range(3)])
    _write(os.path.join(scratch, "other.csv"), HEADER, [_row(i, "runD") for i in range(2)])
    df = read_run_log_files(spark, scratch)
    got = {(r.source_file, r.line_no): r for r in df.collect()}
    assert {f for f, _ in got} == {"benchmark_a_1.csv", "benchmark_b_1.csv"}
    assert len(got) == 12
    b3 = got[("benchmark_b_1.csv", 4)]
    assert (b3.run_id, b3.hz_adjusted, b3.gt_anomaly, b3.vote_sum, b3.payload_ts) == (
        "runB", 60.08, " yes ".strip(), 2, "2024-03-31T03:25:03Z")
    typed = {(r.file, r.line_no): r for r in read_run_logs(df).collect()}
    assert typed[("benchmark_b_1.csv", 4)].gt_anomaly == 1
    assert typed[("benchmark_a_1.csv", 1)].file_run_id == "runA"


def test_no_matching_file_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_run_log_files(spark, scratch, glob="benchmark_*.csv")
