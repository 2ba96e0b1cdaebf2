"""Reference SQL (DuckDB dialect) for the streaming jobs in :mod:`gridlens.plans.live`.

A streaming job's final result equals a batch computation over the whole
table; these constants state that batch result.
"""

from gridlens.plans.messages_sql import TELEMETRY_ROWS
from gridlens.plans.telemetry_sql import HORIZONS, trailing_sql

# Each device's readings in arrival (seq) order with a labelled pulse.
_PULSED = """
  arrivals AS (
    SELECT *, CASE WHEN isnan(frequency_hz) THEN NULL ELSE frequency_hz END AS x,
           row_number() OVER (PARTITION BY node_id ORDER BY seq) - 1 AS idx
    FROM telemetry_readings),
  pulsed AS (
    SELECT seq, node_id, idx, idx % 300 < 20 AS hit, x + CASE WHEN idx % 300 < 20 THEN 0.08 ELSE 0.0 END AS hz
    FROM arrivals)"""

ENRICH_STREAM_SQL = f"""
WITH {_PULSED},{trailing_sql("pulsed", "hz", HORIZONS, order="seq")},
  dev AS (SELECT *, hz - ma60 AS d60 FROM carried)
SELECT seq, node_id, hz AS Hz_adjusted, CASE WHEN hit THEN 1 ELSE 0 END AS gt_anomaly,
       CASE WHEN hit THEN 'pulse' ELSE 'none' END AS anomaly_type, CASE WHEN hit THEN 0.08 ELSE 0.0 END AS anomaly_mag,
       ma60, ma120, ma180, ma240, ms60, ms120, d60 AS deviation_from_ma60,
       CASE WHEN idx = 0 THEN 0.0 ELSE d60 - lag(d60) OVER (PARTITION BY node_id ORDER BY seq) END AS rate_of_change_60
FROM dev
"""

DETECT_STREAM_SQL = f"""
WITH {_PULSED},{trailing_sql("pulsed", "hz", [("ma60", "mean", 60)], order="seq")},
  flagged AS (SELECT seq, CASE WHEN abs(hz - ma60) > 0.005 THEN 1 ELSE 0 END AS f FROM carried)
SELECT seq, f AS is_anom_rf, f AS is_anom_xgb, 0 AS is_anom_svm, 0 AS is_anom_lstm, 2 * f AS vote_sum, 0 AS ensemble_3of4
FROM flagged
"""

LIVE_FLEET_STATUS_SQL = f"""
WITH {TELEMETRY_ROWS},
  latest AS (SELECT *, row_number() OVER (PARTITION BY stream_id, node_id ORDER BY ingest_ts DESC, seq DESC) AS rn FROM tele),
  card AS (SELECT stream_id, node_id, ingest_ts AS last_ingest_ts, power_kw, voltage, frequency_hz,
                  CAST(is_anom_rf + is_anom_lstm + is_anom_svm + is_anom_xgb AS INTEGER) AS votes,
                  (epoch_us((SELECT max(ingest_ts) FROM broker_messages)) - epoch_us(ingest_ts)) / 1e6 AS age_seconds
           FROM latest WHERE rn = 1)
SELECT stream_id, node_id, last_ingest_ts, power_kw, voltage, frequency_hz, votes,
       CAST(votes AS VARCHAR) || '/4 votes' AS votes_text,
       CASE WHEN votes >= 3 THEN 'alert' WHEN votes = 2 THEN 'warning' ELSE 'ok' END AS severity,
       age_seconds, CASE WHEN age_seconds > 5 THEN 'STALE' ELSE 'LIVE' END AS status
FROM card ORDER BY stream_id, node_id
"""

HISTORY_STREAM_SQL = f"""
WITH {TELEMETRY_ROWS},
  msgs AS (
    SELECT stream_id, node_id, 'telemetry' AS kind, seq, ingest_ts FROM tele
    UNION ALL
    SELECT stream_id, node_id, 'anomaly' AS kind, seq, ingest_ts FROM routed WHERE kind = 'anomaly'),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY stream_id, node_id, kind ORDER BY ingest_ts DESC, seq DESC) AS rn FROM msgs)
SELECT stream_id, node_id, kind, seq, ingest_ts FROM ranked WHERE rn <= 2400
"""
