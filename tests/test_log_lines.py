"""Run-log files kept as lines, against Python's own CSV reader and a plain scorer.  The logs are made up for the test."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridlens.plans import run_logs
from gridlens.sources.log_lines import _cells, file_headers, read_log_lines
from gridlens.sources.run_logs import REQUIRED_COLUMNS

FLAGS = {"rf": "is_anom_rf", "lstm": "is_anom_lstm", "svm": "is_anom_svm", "xgb": "is_anom_xgb", "ens3of4": "ensemble_3of4"}


def _files(draw):
    """``name: (columns, rows)`` of logs whose columns come in different orders, with further and missing ones."""
    files = {}
    for k in range(6):
        columns = draw.sample([*REQUIRED_COLUMNS, "note", "Gt_Anomaly"], len(REQUIRED_COLUMNS) + 2)
        if k == 4:
            columns.remove("vote_sum")
        rows = []
        for i in range(0 if k == 5 else 60):
            row = {c: draw.choice("01") for c in columns} | {
                "run_id": f"run{k}{i // 50}", "stream_id": "s", "node_id": draw.choice("ab"), "note": draw.choice(['a,"b"', " \\x ", ""]),
                "topic": draw.choice(['x "y", z', " padded ", "back\\slash", ""]), "anomaly_type": "pulse",
                "payload_ts": (datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(seconds=i // 2)).isoformat(), "gt_anomaly": "1" if i // 7 % 2 else "0"}
            rows.append([row[c] for c in columns])
        files[f"benchmark_{k}.csv"] = columns, rows
    return files


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    files, lines = _files(random.Random(1)), []
    for name, (columns, rows) in files.items():
        text = io.StringIO()
        csv.writer(text, lineterminator="\n").writerows([columns, *rows])
        written = text.getvalue().splitlines()
        lines += [(name, i + 1, line) for i, line in enumerate([*written[:9], "", *written[9:]])]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(lines, "source_file string, line_no long, text string").repartition(4).write.parquet(f"{path}/run_log_lines.parquet")
    return path, files


def test_values_belong_to_the_names_of_the_header(spark, folder):
    path, files = folder
    lines = spark.read.parquet(f"{path}/run_log_lines.parquet")
    found = sorted((r.file, r.run_id, r.topic, r.node_id, r.gt_anomaly, r.is_anom_svm, r.file_run_id, r.reading_ts.isoformat()) for r in (
        read_log_lines(lines).na.fill("-").collect()))
    want = []
    for name, (columns, rows) in files.items():
        for values in rows if "vote_sum" in columns else []:
            row = dict(zip(columns, values))
            want.append((name, row["run_id"], row["topic"] or "-", row["node_id"], int(row["gt_anomaly"]), int(row["is_anom_svm"]),
                         rows[0][columns.index("run_id")], row["payload_ts"][:19]))
    assert found == sorted(want)
    assert {r.file: r.missing for r in file_headers(lines).collect() if r.missing} == {"benchmark_4.csv": ["vote_sum"]}
    with pytest.raises(FileNotFoundError):
        read_log_lines(lines.limit(0))


def test_folder_scores_equal_a_plain_count(spark, folder, scratch):
    path, files = folder
    found = {(r.file, r.model): r for r in run_logs.score_run_log_folder(spark, path, f"{scratch}/scores").collect()}
    assert len(found) == 25
    for (name, model), r in found.items():
        columns, values = files[name]
        rows = [dict(zip(columns, v)) for v in values]
        if not rows:
            assert (r.run_id, r.rows, r.tp, r.f1, r.segments, r.mean_latency_seconds) == ("benchmark_5", 0, 0, 0.0, 0, None)
            continue
        pairs = [(x["gt_anomaly"], x[FLAGS[model]]) for x in rows]
        assert (r.rows, r.tp, r.fp, r.tn, r.fn) == (60, *[pairs.count(p) for p in (("1", "1"), ("0", "1"), ("0", "0"), ("1", "0"))])
        delays = []
        for node in "ab":
            own, run = [x for x in rows if x["node_id"] == node], []
            for x in [*own, {"gt_anomaly": "0"}]:
                if x["gt_anomaly"] == "1":
                    run.append(x)
                    continue
                if len(run) >= 3:
                    times = [datetime.fromisoformat(y["payload_ts"]) for y in run if y[FLAGS[model]] == "1"]
                    delays.append((times[0] - datetime.fromisoformat(run[0]["payload_ts"])).total_seconds() if times else None)
                run = []
        caught = [d for d in delays if d is not None]
        assert (r.segments, r.detected) == (len(delays), len(caught))
        assert r.mean_latency_seconds == (pytest.approx(sum(caught) / len(caught)) if caught else None)


def test_a_line_is_parsed_once_whatever_its_width(spark):
    lines = [("f", 1, ",".join([*REQUIRED_COLUMNS, *"abcdef"])), ("f", 2, ",".join("1" * 19))]
    df = spark.createDataFrame(lines, "source_file string, line_no long, text string")
    heads = file_headers(df)
    plan = heads._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") + plan.count("csvtostructs") == 1


def test_quoted_and_plain_lines_have_the_same_fields(spark):
    texts = ["a,b,c", "a,,c,", ",,", "a", "", " a , b\\,c", "a,b,c,d,e", 'a,"b, ""x""",c', '"a",,"c"', '"a,b",c,d,e,f']
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", _cells(F.col("text"), 4).alias("cells"))
    for text, cells in rows.collect():
        want = [c or None for c in next(csv.reader([text]), [])][:4]
        assert (cells + [None] * 4)[:4] == (want + [None] * 4)[:4], text
