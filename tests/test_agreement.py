"""Detector agreement and event scores on small hand-built run logs, against counts worked out by hand."""

from __future__ import annotations

import pytest

from gridlens.operators.scoring import detector_agreement

SCHEMA = "file string, line_no long, run_id string, is_anom_rf int, is_anom_lstm int, is_anom_svm int, is_anom_xgb int"


def test_agreement_counts_and_kappa(spark):
    rows = [
        # File a: rf and lstm agree on three of four rows; 2 and -1 are not raised flags.
        ("a", 1, "run-a", 1, 1, 0, 0),
        ("a", 2, "run-a", 1, 0, 0, 0),
        ("a", 3, "run-a", 0, 0, 2, 0),
        ("a", 4, "run-a", 0, 0, -1, 0),
        # File b: every detector is silent, so chance agreement is 1 and kappa is undefined.
        ("b", 2, "run-b2", 0, 0, 0, 0),
        ("b", 1, "run-b1", 0, 0, 0, 0),
        ("b", 1, "run-b1", 0, 0, 0, 0),
    ]
    out = detector_agreement(spark.createDataFrame(rows, SCHEMA))
    got = {(r.file, r.model_a, r.model_b): r for r in out.collect()}
    assert len(got) == 12

    rf_lstm = got[("a", "rf", "lstm")]
    assert (rf_lstm.run_id, rf_lstm.rows) == ("run-a", 4)
    assert (rf_lstm.both, rf_lstm.only_a, rf_lstm.only_b, rf_lstm.neither) == (1, 1, 0, 2)
    assert rf_lstm.agreement == pytest.approx(0.75)
    # Flag rates 1/2 and 1/4: chance agreement 1/2 * 1/4 + 1/2 * 3/4 = 1/2, kappa (3/4 - 1/2) / (1/2).
    assert rf_lstm.kappa == pytest.approx(0.5)

    svm_xgb = got[("a", "svm", "xgb")]
    assert (svm_xgb.both, svm_xgb.only_a, svm_xgb.only_b, svm_xgb.neither) == (0, 0, 0, 4)
    assert svm_xgb.kappa is None

    for pair in (("rf", "lstm"), ("lstm", "svm"), ("svm", "xgb")):
        b = got[("b", *pair)]
        assert (b.run_id, b.rows, b.neither, b.agreement, b.kappa) == ("run-b1", 3, 3, 1.0, None)


def test_event_scores_on_hand_built_runs(spark):
    from datetime import datetime, timedelta

    from gridlens.operators.scoring import event_scores

    t0 = datetime(2024, 6, 1)
    # Made-up log of one series per file.  File a: truth 1 on rows 2-5 (one segment of 4 rows);
    # rf alerts on rows 3-4 (inside it) and row 8 (outside it); the other flags stay 0.
    # File b: no truth at all; rf alerts once.
    truth_a = [0, 0, 1, 1, 1, 1, 0, 0, 0, 0]
    rf_a = [0, 0, 0, 1, 1, 0, 0, 0, 1, 0]
    rows = [("a", i, "r", "s", "n", t0 + timedelta(seconds=i), truth_a[i], None, rf_a[i], 0, 0, 0, 0) for i in range(10)]
    rows += [("b", i, "r", "s", "n", t0 + timedelta(seconds=i), 0, None, int(i == 1), 0, 0, 0, 0) for i in range(4)]
    schema = ("file string, line_no long, run_id string, stream_id string, node_id string, reading_ts timestamp, "
              "gt_anomaly int, anomaly_type string, is_anom_rf int, is_anom_lstm int, is_anom_svm int, "
              "is_anom_xgb int, ensemble_3of4 int")
    got = {(r.file, r.model): r for r in event_scores(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 10

    rf = got[("a", "rf")]
    assert (rf.segments, rf.detected_segments, rf.episodes, rf.true_episodes) == (1, 1, 2, 1)
    assert (rf.event_recall, rf.event_precision) == (1.0, 0.5)
    assert rf.event_f1 == pytest.approx(2 / 3)

    silent = got[("a", "svm")]
    assert (silent.segments, silent.detected_segments, silent.episodes, silent.true_episodes) == (1, 0, 0, 0)
    assert (silent.event_recall, silent.event_precision, silent.event_f1) == (0.0, 0.0, 0.0)

    b = got[("b", "rf")]
    assert (b.segments, b.episodes, b.true_episodes, b.event_recall, b.event_precision) == (0, 1, 0, 0.0, 0.0)
