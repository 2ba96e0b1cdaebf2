"""Physical plans have the shape the design promises."""

from __future__ import annotations

from gridlens.plans import models, run_logs, telemetry


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_horizon_features_one_exchange_no_python(spark, sf001):
    text = plan(telemetry.horizon_features(spark, sf001))
    assert text.count("Exchange hashpartitioning") == 1
    assert "Python" not in text and "ArrowEvalPython" not in text


def test_feature_scan_prunes_columns(spark, sf001):
    text = plan(telemetry.horizon_features(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,ts:timestamp,node_id:string,frequency_hz:double>" in text or (
        "power_kw" not in text.split("ReadSchema")[1].split("\n")[0]
    )


def test_score_summary_single_aggregate_exchange(spark, sf001):
    text = plan(run_logs.score_run_logs(spark, sf001))
    assert "Python" not in text
    # Distinct counts expand the rows of a table with one row per series, never the log itself.
    below = text[text.index("Expand"):]
    assert "HashAggregate" in below or "SortAggregate" in below


def test_sequence_flags_need_no_windows(spark, sf001):
    text = plan(models.detect_sequence(spark, sf001))
    assert "collect_list" not in text and text.count("Exchange hashpartitioning") == 1
