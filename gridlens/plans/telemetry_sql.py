"""Reference SQL (DuckDB dialect) for the telemetry jobs.

Each constant states what one job in :mod:`gridlens.plans.telemetry` returns,
written independently of the Spark plan (for example, trailing statistics
are computed over the non-null rows alone and carried forward to null rows),
so tests can compare the two over the same tables.
"""

# The signal: frequency with NaN as null, and each reading's 0-based position.
SIGNAL = """
  sig AS (
    SELECT *, CASE WHEN isnan(frequency_hz) THEN NULL ELSE frequency_hz END AS x,
           row_number() OVER (PARTITION BY node_id ORDER BY ts, seq) - 1 AS idx
    FROM telemetry_readings)"""


def trailing_sql(source: str, value: str, stats: list[tuple[str, str, int]], keys: str = "node_id",
                 order: str = "ts, seq") -> str:
    """CTEs ``nn`` (stats over the non-null rows) and ``carried`` (carried forward to every row)."""
    exprs = []
    for name, kind, length in stats:
        frame = f"(PARTITION BY {keys} ORDER BY {order} ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW)"
        if kind == "mean":
            exprs.append(f"avg({value}) OVER {frame} AS {name}")
        else:
            exprs.append(f"CASE WHEN count({value}) OVER {frame} > 1 THEN stddev_samp({value}) OVER {frame} ELSE 0.0 END AS {name}")
    carry = ", ".join(
        f"coalesce(last_value(nn.{n} IGNORE NULLS) OVER (PARTITION BY {source}.{keys.split(',')[0].strip()}"
        + "".join(f", {source}.{k.strip()}" for k in keys.split(",")[1:])
        + " ORDER BY " + ", ".join(f"{source}.{o.strip()}" for o in order.split(","))
        + f" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS {n}"
        for n, _, _ in stats
    )
    key_list = ", ".join(k.strip() for k in keys.split(","))
    return f"""
  nn AS (SELECT {key_list}, seq, {", ".join(exprs)} FROM {source} WHERE {value} IS NOT NULL),
  carried AS (SELECT {source}.*, {carry}
              FROM {source} LEFT JOIN nn ON nn.seq = {source}.seq AND {" AND ".join(f"nn.{k.strip()} = {source}.{k.strip()}" for k in keys.split(","))})"""


HORIZONS = [("ma60", "mean", 60), ("ma120", "mean", 120), ("ma180", "mean", 180), ("ma240", "mean", 240),
             ("ms60", "std", 60), ("ms120", "std", 120)]

MOVING_STATS_SQL = f"""
WITH {SIGNAL},{trailing_sql("sig", "x", [("m", "mean", 60), ("s", "std", 60)])}
SELECT seq, node_id, m AS moving_avg_frequency_hz, s AS moving_std_frequency_hz FROM carried
"""

HORIZON_FEATURES_SQL = f"""
WITH {SIGNAL},{trailing_sql("sig", "x", HORIZONS)}
SELECT seq, node_id, ma60, ma120, ma180, ma240, ms60, ms120 FROM carried
"""

DEVIATION_FEATURES_SQL = f"""
WITH {SIGNAL},{trailing_sql("sig", "x", HORIZONS)}
SELECT seq, x - ma60 AS deviation_from_ma60, x - ma120 AS deviation_from_ma120,
       x - ma180 AS deviation_from_ma180, x - ma240 AS deviation_from_ma240
FROM carried
"""

TREND_FEATURES_SQL = f"""
WITH {SIGNAL},{trailing_sql("sig", "x", HORIZONS)},
  dev AS (SELECT seq, node_id, ts, idx, x - ma60 AS d60, x - ma240 AS d240 FROM carried)
SELECT seq,
       CASE WHEN idx = 0 THEN 0.0 ELSE d60 - lag(d60) OVER (PARTITION BY node_id ORDER BY ts, seq) END AS rate_of_change_60,
       d60 / (abs(d240) + 1e-8) AS deviation_ratio_60_240
FROM dev
"""

FREQUENCY_FEATURES_SQL = f"""
WITH {SIGNAL},
  f AS (SELECT seq, x - 60.0 AS freq_deviation,
          avg(x) OVER w AS freq_rolling_mean,
          stddev_samp(x) OVER w AS freq_rolling_std,
          x - lag(x) OVER (PARTITION BY node_id ORDER BY ts, seq) AS freq_rate_change
        FROM sig
        WINDOW w AS (PARTITION BY node_id ORDER BY ts, seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT seq, coalesce(freq_deviation, 0.0) AS freq_deviation, coalesce(freq_rolling_mean, 0.0) AS freq_rolling_mean,
       coalesce(freq_rolling_std, 0.0) AS freq_rolling_std, coalesce(freq_rate_change, 0.0) AS freq_rate_change,
       coalesce(abs(freq_rate_change), 0.0) AS freq_abs_rate_change
FROM f
"""

CONTROL_BAND_SQL = f"""
WITH {SIGNAL},{trailing_sql("sig", "x", [("m", "mean", 60), ("s", "std", 60)])}
SELECT seq, m + 1.0 * s AS upper, m - 1.0 * s AS lower FROM carried
"""

DETECT_THRESHOLD_SQL = f"""
WITH {SIGNAL},{trailing_sql("sig", "x", [("m", "mean", 60), ("s", "std", 60)])}
SELECT seq, CASE WHEN abs(x - m) > 0.005 THEN 1 ELSE 0 END AS is_anom FROM carried
"""

INJECT_STEP_SQL = f"""
WITH {SIGNAL},
  hit AS (SELECT *, idx >= 200 AND idx < 280 AS h FROM sig)
SELECT seq, node_id, x + CASE WHEN h THEN 0.08 ELSE 0.0 END AS Hz_adjusted,
       CASE WHEN h THEN 1 ELSE 0 END AS gt_anomaly, CASE WHEN h THEN 'step' ELSE 'none' END AS anomaly_type,
       CASE WHEN h THEN 0.08 ELSE 0.0 END AS anomaly_mag
FROM hit
"""

INJECT_DRIFT_SQL = f"""
WITH {SIGNAL},
  hit AS (SELECT *, idx >= 200 AND idx < 500 AS h, 0.12 * (idx - 200) / 299.0 AS off FROM sig)
SELECT seq, node_id, x + CASE WHEN h THEN off ELSE 0.0 END AS Hz_adjusted,
       CASE WHEN h THEN 1 ELSE 0 END AS gt_anomaly, CASE WHEN h THEN 'drift' ELSE 'none' END AS anomaly_type,
       CASE WHEN h THEN off ELSE 0.0 END AS anomaly_mag
FROM hit
"""

INJECT_PULSE_SQL = f"""
WITH {SIGNAL},
  hit AS (SELECT *, idx % 300 < 20 AS h FROM sig)
SELECT seq, node_id, x + CASE WHEN h THEN 0.08 ELSE 0.0 END AS Hz_adjusted,
       CASE WHEN h THEN 1 ELSE 0 END AS gt_anomaly, CASE WHEN h THEN 'pulse' ELSE 'none' END AS anomaly_type,
       CASE WHEN h THEN 0.08 ELSE 0.0 END AS anomaly_mag
FROM hit
"""


def _confusion(source: str, truth: str, flag: str, by: str) -> str:
    return f"""
  cells AS (SELECT {by},
      count(*) FILTER (WHERE {truth} = 1 AND {flag} = 1) AS tp, count(*) FILTER (WHERE {truth} = 0 AND {flag} = 1) AS fp,
      count(*) FILTER (WHERE {truth} = 0 AND {flag} = 0) AS tn, count(*) FILTER (WHERE {truth} = 1 AND {flag} = 0) AS fn
    FROM {source} GROUP BY {by}),
  rates AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                      CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM cells)
SELECT {by}, tp, fp, tn, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr
FROM rates"""


PULSE_THRESHOLD_ACCURACY_BY_NODE_SQL = f"""
WITH {SIGNAL},
  pulsed AS (SELECT seq, node_id, ts, CASE WHEN idx % 300 < 20 THEN 1 ELSE 0 END AS gt,
                    x + CASE WHEN idx % 300 < 20 THEN 0.08 ELSE 0.0 END AS hz FROM sig),{trailing_sql("pulsed", "hz", [("m", "mean", 60)])},
  flagged AS (SELECT node_id, gt, CASE WHEN abs(hz - m) > 0.005 THEN 1 ELSE 0 END AS flag FROM carried),{_confusion("flagged", "gt", "flag", "node_id")}
"""

PULSE_DURATION_SWEEP_SQL = f"""
WITH {SIGNAL},
  swept AS (SELECT sig.*, d.duration FROM sig, (SELECT unnest([10, 15, 20, 30]) AS duration) d),
  pulsed AS (SELECT seq, node_id, duration, ts, CASE WHEN idx % 300 < duration THEN 1 ELSE 0 END AS gt,
                    x + CASE WHEN idx % 300 < duration THEN 0.08 ELSE 0.0 END AS hz FROM swept),{trailing_sql("pulsed", "hz", [("m", "mean", 60)], keys="node_id, duration")},
  flagged AS (SELECT duration, gt, CASE WHEN abs(hz - m) > 0.005 THEN 1 ELSE 0 END AS flag FROM carried),{_confusion("flagged", "gt", "flag", "duration")}
"""

FAN_OUT_STREAMS_SQL = """
SELECT 'stream_' || CAST(k + 1 AS VARCHAR) AS stream_id, seq,
       ts + to_hours(CAST(24 * k AS BIGINT)) AS ts, ingest_ts + to_hours(CAST(24 * k AS BIGINT)) AS ingest_ts,
       node_id, type, power_kw, voltage, frequency_hz
FROM telemetry_readings, (SELECT unnest([0, 1, 2]) AS k) copies
"""

LIMIT_PER_STREAM_SQL = f"""
WITH fan AS ({FAN_OUT_STREAMS_SQL}),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY stream_id ORDER BY ts, seq) AS rn FROM fan)
SELECT stream_id, seq, node_id, ts FROM ranked WHERE rn <= 1000
"""
