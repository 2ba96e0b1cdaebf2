"""The block layout for long series gives exactly the plain layout's results."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridlens.operators import series
from gridlens.operators.series import block_width, order_block, ordered_lag, split_positions, trailing_stats, with_position

STATS = [("m3", "mean", 3), ("m7", "mean", 7), ("s5", "std", 5), ("s7", "std", 7)]


@pytest.fixture(scope="module")
def readings(spark):
    rnd = random.Random(7)
    rows, seq = [], 0
    t0 = datetime(2024, 3, 1)
    for node, n in (("hot", 900), ("a", 40), ("b", 3)):
        t = t0
        for _ in range(n):
            seq += 1
            t += timedelta(seconds=rnd.choice([0, 1, 2, 5, 70]))
            value = None if rnd.random() < 0.15 else (float("nan") if rnd.random() < 0.02 else 60 + rnd.gauss(0, 0.01))
            rows.append((seq, t, node, value))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "seq long, ts timestamp, node_id string, x double")
    return df.withColumn("x", F.nanvl("x", F.lit(None).cast("double")))


def _rows(df, cols):
    return {r.seq: tuple(r[c] for c in cols) for r in df.collect()}


def test_split_trailing_stats_equal_plain(readings):
    plain = trailing_stats(readings, "x", STATS, layout="plain")
    split = trailing_stats(readings, "x", STATS, layout="split", time_block_seconds=30, value_block_rows=11)
    a, b = _rows(plain, [s[0] for s in STATS]), _rows(split, [s[0] for s in STATS])
    assert a.keys() == b.keys()
    for seq in a:
        assert a[seq] == pytest.approx(b[seq], rel=1e-12, abs=1e-12), seq


def test_split_positions_equal_row_numbers(readings):
    plain = with_position(readings, layout="plain")
    split = split_positions(readings, None, ("node_id",), ("ts", "seq"), block_seconds=17)
    assert _rows(plain, ["idx"]) == _rows(split, ["idx"])


def test_split_positions_by_numeric_order(readings):
    plain = with_position(readings, order=("seq",), layout="plain")
    split = with_position(readings, order=("seq",), layout="split")
    assert _rows(plain, ["idx"]) == _rows(split, ["idx"])


def test_ordered_lag_equals_global_lag(spark):
    rows = [(i * 3 + (i % 5), float(i) if i % 7 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "sample_id long, v double")
    got = {r.sample_id: (r.prev, r.has_prev) for r in ordered_lag(df, "v", "sample_id", block_width=50).collect()}
    ordered = sorted(rows)
    for i, (sid, _) in enumerate(ordered):
        want = (ordered[i - 1][1], True) if i else (None, False)
        assert got[sid] == want


def test_split_row_frame_features_equal_plain(readings):
    from gridlens.operators import features as feat
    from gridlens.operators import series

    base = readings.withColumns({"deviation_from_ma60": F.col("x") - 60.0, "deviation_from_ma240": F.col("x") - 59.99})
    old = series.POSITION_BLOCK_ROWS
    series.POSITION_BLOCK_ROWS = 23
    try:
        for fn, cols in (
            (lambda d, lay: feat.frequency_features(d, "x", layout=lay), ["freq_rolling_mean", "freq_rolling_std", "freq_rate_change"]),
            (lambda d, lay: feat.trend_features(d, layout=lay), ["rate_of_change_60", "deviation_ratio_60_240"]),
            (lambda d, lay: feat.sequence_windows(d, ["x"], length=5, layout=lay), ["window"]),
        ):
            a = _rows(fn(base, "plain"), cols)
            b = _rows(fn(base, "split"), cols)
            assert a.keys() == b.keys()
            for seq in a:
                for u, v in zip(a[seq], b[seq]):
                    if isinstance(u, float) and isinstance(v, float):
                        assert u == pytest.approx(v, rel=1e-12, abs=1e-12), seq
                    else:
                        assert u == v, seq
    finally:
        series.POSITION_BLOCK_ROWS = old


def test_measured_block_width_sizes_blocks_of_the_hot_series(readings):
    width = block_width(readings, ("node_id",), "ts", target_rows=100, min_rows=500)
    assert width is not None
    hot = readings.filter(F.col("node_id") == "hot").withColumn("b", order_block(readings, "ts", width))
    sizes = [r["count"] for r in hot.groupBy("b").count().collect()]
    assert sum(sizes) == 900
    assert 6 <= len(sizes) <= 12
    assert block_width(readings, ("node_id",), "ts", target_rows=100, min_rows=900) is None


def test_measured_blocks_equal_plain(readings, monkeypatch):
    monkeypatch.setattr(series, "SPLIT_THRESHOLD_ROWS", 500)
    monkeypatch.setattr(series, "BLOCK_TARGET_ROWS", 50)
    plain = trailing_stats(readings, "x", STATS, layout="plain")
    measured = trailing_stats(readings, "x", STATS, layout="auto", value_block_rows=11)
    a, b = _rows(plain, [s[0] for s in STATS]), _rows(measured, [s[0] for s in STATS])
    assert a.keys() == b.keys()
    for seq in a:
        assert a[seq] == pytest.approx(b[seq], rel=1e-12, abs=1e-12), seq
    assert _rows(with_position(readings, layout="plain"), ["idx"]) == _rows(with_position(readings, layout="auto"), ["idx"])
    by_seq = with_position(readings, order=("seq",), layout="auto")
    assert _rows(with_position(readings, order=("seq",), layout="plain"), ["idx"]) == _rows(by_seq, ["idx"])


def test_excursions_built_in_small_blocks_equal_a_plain_build(spark, monkeypatch):
    import hashlib
    import math

    from gridlens.operators import inject

    def gap(node, j):
        u = int(hashlib.md5(f"0|gap|{node}|{j}".encode()).hexdigest()[:8], 16) / 2**32
        return math.floor(u * 991) + 10

    period, magnitude = 50, 0.05
    sig = (period / 2) / math.sqrt(2 * math.log(100.0))
    sizes = {"hot": 20000, "a": 700, "b": 1}
    want = {}
    for node, n in sizes.items():
        start, j = 0, 0
        while j <= n // (period + 10) and start < n:
            for t in range(period):
                if start + t < n:
                    want[(node, start + t)] = magnitude * math.exp(-((t - period / 2) ** 2) / (2 * sig * sig))
            start += period + gap(node, j)
            j += 1
    rows = [(node, i) for node, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "node_id string, idx long")
    monkeypatch.setattr(inject, "EPISODE_BLOCK", 3)
    got = {(r.node_id, r.idx): r.excursion for r in inject.excursion_offsets(df, period=period).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12, abs=1e-15), k


def test_rank_by_draw_equals_a_whole_group_sort(spark):
    from gridlens.operators.series import rank_by_draw

    rnd = random.Random(11)
    # Draws rounded to two places, so many rows tie and the tie-break decides.
    rows = [(g, i, round(rnd.random(), 2)) for g, n in (("hot", 3000), ("a", 50)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i long, u double")
    ranked = {(r.g, r.i): r["rank"] for r in rank_by_draw(df, ["g"], "u", "i", buckets=8).collect()}
    want = {}
    for g in ("hot", "a"):
        ordered = sorted((u, i) for gg, i, u in rows if gg == g)
        want.update({(g, i): r for r, (_, i) in enumerate(ordered)})
    assert ranked == want
    limits = df.withColumn("lim", F.when(F.col("g") == "hot", F.lit(37)).otherwise(F.lit(5)))
    limited = {(r.g, r.i): r["rank"] for r in rank_by_draw(limits, ["g"], "u", "i", limit="lim", buckets=8).collect()}
    assert limited == {k: v for k, v in want.items() if v < (37 if k[0] == "hot" else 5)}


def test_split_segments_and_latency_equal_plain(spark, monkeypatch):
    from gridlens.operators import scoring

    rnd = random.Random(5)
    rows, line = [], 0
    t0 = datetime(2024, 5, 1)
    for node, n in (("hot", 700), ("a", 60), (None, 80)):
        label = 0
        for i in range(n):
            line += 1
            if rnd.random() < 0.15:
                label = 1 - label
            # Labels other than 0/1 and missing times, as sloppy run logs carry them.
            truth = rnd.choice([2, -1, None]) if rnd.random() < 0.08 else label
            ts = None if rnd.random() < 0.03 else t0 + timedelta(seconds=i * rnd.choice([1, 2, 90]) // 2 + i)
            flags = [int(rnd.random() < 0.3) for _ in range(5)]
            rows.append(("f1", "s1", node, line, ts, truth, "spike" if truth == 1 else None, *flags))
    schema = ("file string, stream_id string, node_id string, line_no long, reading_ts timestamp, gt_anomaly int, "
              "anomaly_type string, is_anom_rf int, is_anom_lstm int, is_anom_svm int, is_anom_xgb int, ensemble_3of4 int")
    log = spark.createDataFrame(rows, schema)
    monkeypatch.setattr(series, "POSITION_BLOCK_ROWS", 7)

    def as_set(df):
        return {tuple(r) for r in df.collect()}

    for min_len in (1, 3):
        plain = scoring.anomaly_segments(log, min_len=min_len, layout="plain")
        split = scoring.anomaly_segments(log, min_len=min_len, layout="split")
        assert as_set(plain.select(sorted(plain.columns))) == as_set(split.select(sorted(plain.columns)))
    plain = scoring.detection_latency(log, layout="plain")
    split = scoring.detection_latency(log, layout="split")
    assert plain.count() > 20
    assert as_set(plain.select(sorted(plain.columns))) == as_set(split.select(sorted(plain.columns)))
    plain = scoring.alert_episodes(log, layout="plain")
    split = scoring.alert_episodes(log, layout="split")
    assert plain.count() > 20
    assert as_set(plain.select(sorted(plain.columns))) == as_set(split.select(sorted(plain.columns)))
