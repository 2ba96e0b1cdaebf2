"""Hand-worked cases for features, injection, scoring, messages, normalization and coercion."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridlens.functions.coerce import to_flag, to_number, to_timestamp_iso
from gridlens.operators import features as feat
from gridlens.operators import inject
from gridlens.operators.scoring import confusion_metrics, detection_latency
from gridlens.sources.exports import conform_columns, normalize_export

T0 = datetime(2024, 3, 1, 0, 0, 0)


def series(spark, values, node="n1"):
    rows = [(i + 1, T0 + timedelta(seconds=i), node, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq long, ts timestamp, node_id string, x double")


def test_moving_stats_window_three(spark):
    out = feat.moving_stats(series(spark, [1, 2, 3, 4, 10]), "x", 3, mean_col="m", std_col="s").orderBy("seq").collect()
    assert [round(r.m, 6) for r in out] == [1.0, 1.5, 2.0, 3.0, 5.666667]
    assert [round(r.s, 6) for r in out] == [0.0, 0.707107, 1.0, 1.0, 3.785939]


def test_moving_stats_null_and_nan_take_no_slot(spark):
    out = feat.moving_stats(series(spark, [None, 1, float("nan"), 2, None, 3]), "x", 2, mean_col="m", std_col="s")
    got = [(r.m, r.s) for r in out.orderBy("seq").collect()]
    assert got[0] == (0.0, 0.0)
    assert got[1] == (1.0, 0.0)
    assert got[2] == got[1]
    assert got[3][0] == 1.5
    assert got[4] == got[3]
    assert got[5][0] == 2.5


def test_horizon_cap_makes_means_equal(spark):
    df = feat.horizon_features(series(spark, [float(i % 7) for i in range(100)]), "x", cap=60)
    for r in df.collect():
        assert r.ma60 == r.ma120 == r.ma180 == r.ma240


def labelled(df, kind, **kw):
    fn = {"step": inject.inject_step, "drift": inject.inject_drift, "pulse": inject.inject_pulse}[kind]
    return fn(df, "x", "idx", **kw)


def mags(df):
    return [None if r.gt_anomaly == 0 else round(r.anomaly_mag, 6) for r in df.orderBy("idx").collect()]


@pytest.fixture()
def seven(spark):
    from gridlens.operators.series import with_position

    return with_position(series(spark, [60.0] * 7))


def test_injection_table(seven):
    assert mags(labelled(seven, "step", start=2, duration=3)) == [None, None, 0.08, 0.08, 0.08, None, None]
    assert mags(labelled(seven, "drift", start=2, duration=4)) == [None, None, 0.0, 0.04, 0.08, 0.12, None]
    assert mags(labelled(seven, "drift", start=2, duration=1)) == [None, None, 0.12, None, None, None, None]
    assert mags(labelled(seven, "pulse", period=4, duration=2)) == [0.08, 0.08, None, None, 0.08, 0.08, None]


def test_pulse_then_random(seven):
    both = inject.inject_random(labelled(seven, "pulse", period=4, duration=2), "x", "idx", prob=1.0, mag=0.05)
    rows = both.orderBy("idx").collect()
    assert [round(r.anomaly_mag, 6) for r in rows] == [0.13, 0.13, 0.05, 0.05, 0.13, 0.13, 0.05]
    assert [r.anomaly_type for r in rows] == ["pulse", "pulse", "random", "random", "pulse", "pulse", "random"]
    assert all(math.isclose(r.Hz_adjusted, 60.0 + r.anomaly_mag) for r in rows)


def test_injection_off_for_non_positive_duration(seven):
    assert mags(labelled(seven, "pulse", period=4, duration=0)) == [None] * 7
    assert mags(labelled(seven, "step", start=2, duration=-1)) == [None] * 7


def test_excursion_gaussian_shape(spark):
    from gridlens.operators.series import with_position

    df = with_position(series(spark, [60.0] * 400))
    offs = {r.idx: r.excursion for r in inject.excursion_offsets(df, magnitude=0.05, period=300).collect()}
    assert round(offs[0], 6) == 0.0005
    assert round(offs[75], 6) == 0.015811
    assert round(offs[150], 6) == 0.05
    assert 299 in offs and 300 not in offs


def test_excursion_gaps_are_bounded(spark):
    from gridlens.operators.series import with_position

    df = with_position(series(spark, [60.0] * 20000))
    idx = sorted(r.idx for r in inject.excursion_offsets(df, period=50).collect())
    starts = [i for i in idx if i - 1 not in idx]
    gaps = [b - a - 50 for a, b in zip(starts, starts[1:])]
    assert gaps and all(10 <= g <= 1000 for g in gaps)


def test_attack_mix_counts_and_labels(spark):
    from gridlens.operators.series import with_position

    df = with_position(series(spark, [60.0] * 2000)).withColumn("frequency_hz", F.col("x"))
    out = inject.inject_attack_mix(df, "frequency_hz", "idx", ratio=0.02, seed=3)
    rows = out.collect()
    assert len(rows) == 2000
    labelled_rows = [r for r in rows if r.label == 1]
    assert all(r.anomaly_type in ("bias", "drift", "spike", "oscillation") for r in labelled_rows)
    assert all(r.anomaly_type == "normal" and r.frequency_hz == 60.0 for r in rows if r.label == 0)
    assert all(abs(r.frequency_hz - 60.0) <= 2.0 for r in rows)
    assert 40 <= len(labelled_rows) <= 40 * 30


SCORING_TRUTH = [0, 1, 1, 1, 0, 1, 1, 0, 0, 1, 1, 1]
SCORING_FLAG = [0, 0, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0]


@pytest.fixture()
def scored_log(spark):
    rows = [
        ("f.csv", "s1", "n1", i + 1, T0 + timedelta(seconds=2 * i), t, fl, fl, fl, fl, fl, "pulse")
        for i, (t, fl) in enumerate(zip(SCORING_TRUTH, SCORING_FLAG))
    ]
    schema = ("file string, stream_id string, node_id string, line_no long, reading_ts timestamp, gt_anomaly int, "
              "is_anom_rf int, is_anom_lstm int, is_anom_svm int, is_anom_xgb int, ensemble_3of4 int, anomaly_type string")
    return spark.createDataFrame(rows, schema)


def test_confusion_golden(scored_log):
    r = confusion_metrics(scored_log, "gt_anomaly", "is_anom_rf", ["file"]).collect()[0]
    assert (r.tp, r.fp, r.tn, r.fn) == (3, 1, 3, 5)
    assert (r.precision, r.recall, r.f1, r.accuracy, r.fpr) == (0.75, 0.375, 0.5, 0.5, 0.25)


def test_segments_and_latency_golden(scored_log):
    ev = detection_latency(scored_log).filter(F.col("model") == "rf").orderBy("seg_id").collect()
    assert [(e.seg_id, e.seg_len_samples, e.detected) for e in ev] == [(1, 3, 1), (2, 3, 0)]
    assert ev[0].latency_samples == 1 and ev[0].latency_seconds == 2.0
    assert ev[1].latency_samples is None and ev[1].latency_seconds is None


def test_segment_carries_other_labels(spark):
    truth = [1, 1, 2, 1, 0, 2, 1, 1, 1, 2]
    rows = [("f", "s", "n", i, T0 + timedelta(seconds=i), t, 0, 0, 0, 0, 0, None) for i, t in enumerate(truth)]
    schema = ("file string, stream_id string, node_id string, line_no long, reading_ts timestamp, gt_anomaly int, "
              "is_anom_rf int, is_anom_lstm int, is_anom_svm int, is_anom_xgb int, ensemble_3of4 int, anomaly_type string")
    from gridlens.operators.scoring import anomaly_segments

    segs = anomaly_segments(spark.createDataFrame(rows, schema)).orderBy("seg_id").collect()
    assert [(s.start_pos, s.end_pos, s.seg_len_samples, s.anomaly_type) for s in segs] == [
        (0, 3, 4, "unknown"), (6, 9, 4, "unknown")]


# Messages made up for the test: odd topics and payloads a broker may carry.
MESSAGES = [
    (1, "site/s2/n1/telemetry", "{}"),
    (2, "site/s2/n1/telemetry", '{"node_id":"n9"}'),
    (3, "site/s2/n1/telemetry", '{"node_id":"unknown"}'),
    (4, "site/n1/telemetry", "{}"),
    (5, "site/s2/n1/anomaly", '{"anomaly":true}'),
    (6, "site/s2/n1/telemetry", "{bad"),
    (7, "site/s2/n1/telemetry", '{"is_anom_rf":" YES ","is_anom_lstm":"1.9","is_anom_svm":true,"is_anom_xgb":"?"}'),
    (8, "site/s2/n1/telemetry", "[1,2]"),
    (9, "site/s2/n1/anomaly", '{"anomaly":"0.5"}'),
    (10, "site/s2/n1/anomaly", '{"anomaly":0.5}'),
]


@pytest.fixture()
def messages(spark):
    rows = [(s, t, v, T0 + timedelta(seconds=s)) for s, t, v in MESSAGES]
    return spark.createDataFrame(rows, "seq long, topic string, value string, ingest_ts timestamp")


def test_normalization_golden(spark):
    raw = spark.createDataFrame(
        [("e.csv", 2, "2024-02-22 13:33:33-06:00", "4500", "238.5", "59.99"),
         ("e.csv", 3, "2024-02-22 13:33:34-06:00", "oops", "239.1", "60.01"),
         ("e.csv", 4, "not a time", "100", "240.0", "60.0"),
         ("e.csv", 5, "2024-02-22 18:00:00-0600", "0", "", "0")],
        "export_file string, line_no long, time string, ` w ` string, PhVphA string, TmsHz string",
    )
    out = normalize_export(raw).orderBy("line_no").collect()
    assert [r.line_no for r in out] == [2, 5]
    assert out[0].timestamp == datetime(2024, 2, 22, 19, 33, 33)
    assert (out[0].node_id, out[0].type, out[0].power_kw, out[0].voltage, out[0].frequency_hz) == (
        "inverter_1", "solar", 4.5, 238.5, 59.99)
    assert out[1].timestamp == datetime(2024, 2, 23, 0, 0, 0)
    assert out[1].voltage is None and out[1].frequency_hz == 0.0


def test_conform_defaults_and_missing_power(spark):
    raw = spark.createDataFrame([("e", 2, "2024-02-22 13:33:33-06:00", "1")], "export_file string, line_no long, Time string, W string")
    row = conform_columns(raw).collect()[0]
    assert (row.voltage_text, row.frequency_text) == ("120.0", "60.0")
    with pytest.raises(KeyError, match="power"):
        conform_columns(raw.drop("W"))
    with pytest.raises(KeyError, match="time"):
        conform_columns(raw.drop("Time"))


FLAG_CASES = [
    ("1", 1), ("0", 0), ("true", 1), ("TRUE", 1), (" yes ", 1), ("Y", 1), ("t", 1), ("false", 0), ("no", 0),
    ("1.0", 1), ("0.0", 0), ("1.9", 1), ("-1", -1), ("2", 2), ("", 0), ("n/a", 0), ("?", 0), (None, 0), ("1d", 0),
]


def test_flag_coercion(spark):
    df = spark.createDataFrame([(v,) for v, _ in FLAG_CASES], "v string")
    got = [r[0] for r in df.select(to_flag("v")).collect()]
    assert got == [want for _, want in FLAG_CASES]


def test_number_and_time_parsing(spark):
    df = spark.createDataFrame([(" 4.5 ",), ("oops",), ("1e3",), ("NaN",)], "v string")
    assert [r[0] for r in df.select(to_number("v")).collect()] == [4.5, None, 1000.0, None]
    ts = spark.createDataFrame(
        [("2024-03-01T00:00:00Z",), ("2024-03-01T00:00:00+00:00",), ("2024-03-01 01:00:00+0100",), ("2024-13-45T99:00:00Z",), ("",)],
        "v string",
    )
    got = [r[0] for r in ts.select(to_timestamp_iso("v")).collect()]
    assert got[:3] == [datetime(2024, 3, 1)] * 3 and got[3:] == [None, None]
