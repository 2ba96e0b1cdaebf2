"""Training, splitting, weighting and model-backed detection laws on small built tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gridlens.operators import detect, train


@pytest.fixture(scope="module")
def labelled(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(1, 1201):
        anomalous = rnd.random() < 0.2
        base = 60 + rnd.gauss(0, 0.002)
        hz = base + (rnd.choice([-1, 1]) * 0.08 if anomalous else 0.0)
        label = rnd.choice(["TRUE", "True", "true"]) if anomalous else rnd.choice(["FALSE", "False", "false"])
        rows.append((i, hz, label, base, base, base, None if i == 7 else base))
    return spark.createDataFrame(rows, "sample_id long, hz_adj double, hz_modified string, ma60 double, ma120 double, ma180 double, ma240 double")


def test_prepare_labels_and_bad_label(spark, labelled):
    prepared = train.prepare_labels(labelled)
    assert prepared.count() == 1199
    bad = labelled.withColumn("hz_modified", F.when(F.col("sample_id") == 3, F.lit("maybe")).otherwise(F.col("hz_modified")))
    with pytest.raises(Exception, match="label outside true/false"):
        train.prepare_labels(bad).collect()


def test_split_is_exact_disjoint_and_repeatable(labelled):
    prepared = train.prepare_labels(labelled)
    split = train.stratified_split(prepared, 0.2, 42)
    counts = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    for label in (0, 1):
        n = counts[(label, "test")] + counts[(label, "train")]
        assert counts[(label, "test")] == round(0.2 * n)
    assert split.count() == prepared.count() == split.select("sample_id").distinct().count()
    again = train.stratified_split(prepared.repartition(7), 0.2, 42)
    a = {r.sample_id: r.split for r in split.collect()}
    b = {r.sample_id: r.split for r in again.collect()}
    assert a == b


def test_split_needs_two_classes(labelled):
    one = train.prepare_labels(labelled).filter(F.col("label") == 0)
    with pytest.raises(ValueError, match="two classes"):
        train.stratified_split(one)


def test_class_weights(labelled):
    w = {(r.scheme, r.label): (r.rows, r.weight) for r in train.class_weights(train.prepare_labels(labelled)).collect()}
    n0, n1 = w[("balanced", 0)][0], w[("balanced", 1)][0]
    assert w[("balanced", 1)][1] == pytest.approx((n0 + n1) / (2 * n1))
    assert w[("pos_ratio", 1)][1] == pytest.approx(n0 / n1)
    assert w[("pos_ratio", 0)][1] == 1.0


def test_forest_learns_reloads_and_reports(spark, labelled, scratch):
    split = train.stratified_split(train.prepare_labels(labelled))
    model = train.fit_forest(split.filter("split = 'train'"), n_estimators=20)
    held = model.transform(split.filter("split = 'test'"))
    report = {r["class"]: r for r in train.classification_report(held).collect()}
    assert report["Anomaly"].f1 >= 0.9
    assert report["accuracy"].support == split.filter("split = 'test'").count()
    imp = train.feature_importance(model, detect.FOREST_FEATURES, spark).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-6)
    assert [r.importance for r in imp] == sorted((r.importance for r in imp), reverse=True)
    path = f"{scratch}/forest"
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = [r.prediction for r in model.transform(split).orderBy("sample_id").collect()]
    b = [r.prediction for r in again.transform(split).orderBy("sample_id").collect()]
    assert a == b


def test_trees_learn_from_alike_rows_at_once(spark, labelled):
    rows = train.with_weights(train.prepare_labels(labelled), "pos_ratio")
    many = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20))))
    ranges = train.feature_ranges(many, detect.FOREST_FEATURES)
    assert all(len(cuts) <= train.MAX_BINS + 1 for cuts in ranges.getSplitsArray())
    columns = ranges.getOutputCols()
    few = train.condensed_rows(ranges.transform(many), columns, 2)
    assert few.count() <= 2 * rows.count()
    assert few.groupBy("label", *columns).count().where("count <> 2").isEmpty()
    for label in (0, 1):
        total = [df.where(F.col("label") == label).agg(F.sum("weight")).first()[0] for df in (many, few)]
        assert total[1] == pytest.approx(total[0])


def test_boosted_trees_judge_raw_features_after_a_reload(labelled, scratch):
    rows = train.prepare_labels(labelled)
    model = train.fit_boosted(rows, detect.FOREST_FEATURES, n_estimators=5)
    model.write().save(f"{scratch}/boosted")
    report = train.classification_report(PipelineModel.load(f"{scratch}/boosted").transform(rows)).collect()
    assert {r["class"]: r.f1 for r in report}["Anomaly"] >= 0.9


def test_detectors_fall_back_and_gate(spark):
    rows = [(1, 60.0, 60.0), (2, 60.01, 60.0), (3, None, 60.0), (4, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "seq long, x double, ma60 double")
    got = {r.seq: r.is_anom_rf for r in detect.detect_forest(df, None).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 0}
    with pytest.raises(ValueError):
        detect.detect_svm(df, None)


def test_sequence_detector_with_batch_predictor(spark):
    from gridlens.operators import features as feat

    rows = [(i, f"2024-03-01 00:00:{i:02d}", "n1", 60.0 + (0.1 if i % 4 == 0 else 0.0)) for i in range(40)]
    df = spark.createDataFrame(rows, "seq long, ts string, node_id string, x double").withColumn("ts", F.col("ts").cast("timestamp"))
    windows = feat.sequence_windows(df, ["x"], length=4)

    def factory():
        # A stand-in predictor for the test: scores a window by its last value.
        return lambda batch: (batch[:, -1, 0] > 0).astype(float)

    out = {r.seq: r.is_anom_lstm for r in detect.detect_sequence(windows, factory, length=4, width=1, mean=[60.05]).collect()}
    assert [out[i] for i in range(3)] == [0, 0, 0]
    assert all(out[i] == (1 if i % 4 == 0 else 0) for i in range(3, 40))


def test_ensemble_vote(spark):
    df = spark.createDataFrame([(1, 1, 1, 0), (1, 1, 0, 0), (0, 0, 0, 0), (2, 1, None, 0)],
                               "is_anom_rf int, is_anom_lstm int, is_anom_svm int, is_anom_xgb int")
    got = [(r.vote_sum, r.ensemble_3of4, r.severity) for r in detect.ensemble_vote(df).collect()]
    assert got == [(3, 1, "alert"), (2, 0, "warning"), (0, 0, "ok"), (3, 1, "alert")]


def test_saved_forest_scores_every_labelled_run_log_row(spark, labelled, scratch, sf001):
    from gridlens.plans import models, run_logs

    split = train.stratified_split(train.prepare_labels(labelled))
    path = f"{scratch}/forest-on-run-logs"
    train.fit_forest(split.filter("split = 'train'"), n_estimators=10).write().overwrite().save(path)
    got = {r.file: r for r in models.evaluate_saved_model_on_run_logs(spark, sf001, path).collect()}
    typed = run_logs.read_run_logs_job(spark, sf001)
    labelled_rows = typed.groupBy("file").agg(F.count_if(F.col("gt_anomaly").isin(0, 1)).alias("n"))
    want = {r.file: r.n for r in labelled_rows.collect()}
    assert set(got) == set(want)
    for file, n in want.items():
        r = got[file]
        # Each row with truth 0 or 1 gets a 0/1 flag, so it falls in exactly one cell.
        assert r.tp + r.fp + r.tn + r.fn == n
        assert r.precision == pytest.approx(r.tp / (r.tp + r.fp) if r.tp + r.fp else 0.0)
        assert r.recall == pytest.approx(r.tp / (r.tp + r.fn) if r.tp + r.fn else 0.0)
