"""Reference SQL (DuckDB dialect) for the broker-message jobs in :mod:`gridlens.plans.messages`.

Payload types are read with DuckDB's JSON type functions rather than text
patterns, an independent route to the same answers.
"""

from gridlens.plans.run_logs_sql import flag_sql

NUMBER_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({expr}), '{NUMBER_TEXT}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END)"


FILTER_TOPICS_SQL = r"""
SELECT seq, topic, value, ingest_ts FROM broker_messages
WHERE regexp_full_match(topic, 'grid/[^/]*/[^/]*/telemetry') OR regexp_full_match(topic, 'grid/[^/]*/anomaly')
"""

# Well-formed messages: three- or four-part topics and JSON-object payloads, with ids resolved.
ROUTED = """
  m AS (SELECT *, TRY_CAST(value AS JSON) AS j, list_filter(string_split(topic, '/'), lambda p: p <> '') AS parts
        FROM broker_messages),
  ok AS (SELECT * FROM m WHERE len(parts) IN (3, 4) AND j IS NOT NULL AND json_type(j) = 'OBJECT'),
  routed AS (
    SELECT seq, ingest_ts, j, parts[len(parts)] AS kind,
           coalesce(nullif(j->>'stream_id', ''), CASE WHEN len(parts) = 4 THEN nullif(parts[2], '') END, 'stream_1') AS stream_id,
           coalesce(CASE WHEN nullif(j->>'node_id', '') <> 'unknown' THEN j->>'node_id' END,
                    nullif(CASE WHEN len(parts) = 4 THEN parts[3] ELSE parts[2] END, ''), 'unknown') AS node_id
    FROM ok)"""

TELEMETRY_ROWS = f"""{ROUTED},
  tele AS (
    SELECT seq, stream_id, node_id,
           CASE WHEN nullif(j->>'timestamp', '') IS NULL THEN ingest_ts ELSE TRY_CAST(trim(j->>'timestamp') AS TIMESTAMPTZ) END AS reading_ts,
           ingest_ts,
           {_num("j->>'power_kw'")} AS power_kw, {_num("j->>'voltage'")} AS voltage,
           {_num("j->>'frequency_hz'")} AS frequency_hz, {_num("j->>'Hz_adjusted'")} AS Hz_adjusted,
           {flag_sql("j->>'is_anom_rf'")} AS is_anom_rf, {flag_sql("j->>'is_anom_lstm'")} AS is_anom_lstm,
           {flag_sql("j->>'is_anom_svm'")} AS is_anom_svm, {flag_sql("j->>'is_anom_xgb'")} AS is_anom_xgb,
           {_num("j->>'moving_avg_frequency_hz'")} AS moving_avg_frequency_hz,
           {_num("j->>'moving_std_frequency_hz'")} AS moving_std_frequency_hz
    FROM routed WHERE kind = 'telemetry')"""

ALERT_ROWS = f"""{ROUTED},
  alerts AS (
    SELECT seq, stream_id, node_id, ingest_ts,
           CASE json_type(j->'anomaly')
             WHEN 'BOOLEAN' THEN (j->>'anomaly') = 'true'
             WHEN 'VARCHAR' THEN lower(trim(j->>'anomaly')) IN ('true', '1', 'yes')
             WHEN 'BIGINT' THEN CAST(j->>'anomaly' AS DOUBLE) <> 0
             WHEN 'UBIGINT' THEN CAST(j->>'anomaly' AS DOUBLE) <> 0
             WHEN 'DOUBLE' THEN CAST(j->>'anomaly' AS DOUBLE) <> 0
             ELSE false END AS anomaly
    FROM routed WHERE kind = 'anomaly')"""

ROUTE_TELEMETRY_MESSAGES_SQL = f"""
WITH {TELEMETRY_ROWS}
SELECT seq, stream_id, node_id, reading_ts, ingest_ts, power_kw, voltage, frequency_hz, Hz_adjusted,
       is_anom_rf, is_anom_lstm, is_anom_svm, is_anom_xgb
FROM tele
"""

ROUTE_ALERT_MESSAGES_SQL = f"""
WITH {ALERT_ROWS}
SELECT * FROM alerts
"""

FLEET_OVERVIEW_SQL = f"""
WITH {TELEMETRY_ROWS},
  latest AS (SELECT *, row_number() OVER (PARTITION BY stream_id, node_id ORDER BY ingest_ts DESC, seq DESC) AS rn FROM tele),
  card AS (SELECT stream_id, node_id, ingest_ts AS last_ingest_ts,
                  CAST(is_anom_rf + is_anom_lstm + is_anom_svm + is_anom_xgb AS INTEGER) AS votes,
                  (epoch_us((SELECT max(ingest_ts) FROM broker_messages)) - epoch_us(ingest_ts)) / 1e6 AS age_seconds
           FROM latest WHERE rn = 1)
SELECT stream_id, node_id, last_ingest_ts, votes, CAST(votes AS VARCHAR) || '/4 votes' AS votes_text,
       CASE WHEN votes >= 3 THEN 'alert' WHEN votes = 2 THEN 'warning' ELSE 'ok' END AS severity,
       age_seconds, CASE WHEN age_seconds > 5 THEN 'STALE' ELSE 'LIVE' END AS status
FROM card ORDER BY stream_id, node_id
"""

STATUS_SQL = f"""
WITH {TELEMETRY_ROWS},
  latest AS (SELECT *, row_number() OVER (PARTITION BY stream_id, node_id ORDER BY ingest_ts DESC, seq DESC) AS rn FROM tele)
SELECT stream_id, node_id, seq, ingest_ts, reading_ts, power_kw, voltage, frequency_hz,
       is_anom_rf, is_anom_lstm, is_anom_svm, is_anom_xgb
FROM latest WHERE rn = 1
"""

LIVE_SERIES_HISTORY_SQL = f"""
WITH {TELEMETRY_ROWS},
  recent AS (SELECT *, row_number() OVER (PARTITION BY stream_id, node_id ORDER BY ingest_ts DESC, seq DESC) AS rn FROM tele),
  kept AS (SELECT *, ingest_ts AS chart_ts FROM recent WHERE rn <= 600),
  marked AS (SELECT *, first_value(chart_ts) OVER (PARTITION BY stream_id, node_id ORDER BY rn) AS latest FROM kept)
SELECT seq, stream_id, node_id, chart_ts, coalesce(power_kw, 0.0) AS power_kw, coalesce(voltage, 0.0) AS voltage,
       coalesce(frequency_hz, 0.0) AS frequency_hz, moving_avg_frequency_hz, moving_std_frequency_hz,
       is_anom_rf, is_anom_lstm, is_anom_svm, is_anom_xgb,
       chart_ts >= latest - INTERVAL 120 SECOND AND chart_ts <= latest AS in_window
FROM marked
"""

RECENT_ALERTS_SQL = f"""
WITH {TELEMETRY_ROWS},
  al AS (
    SELECT seq, stream_id, node_id, ingest_ts,
           CASE json_type(j->'anomaly')
             WHEN 'BOOLEAN' THEN (j->>'anomaly') = 'true'
             WHEN 'VARCHAR' THEN lower(trim(j->>'anomaly')) IN ('true', '1', 'yes')
             WHEN 'BIGINT' THEN CAST(j->>'anomaly' AS DOUBLE) <> 0
             WHEN 'UBIGINT' THEN CAST(j->>'anomaly' AS DOUBLE) <> 0
             WHEN 'DOUBLE' THEN CAST(j->>'anomaly' AS DOUBLE) <> 0
             ELSE false END AS anomaly,
           row_number() OVER (PARTITION BY stream_id, node_id ORDER BY ingest_ts DESC, seq DESC) AS rn
    FROM routed WHERE kind = 'anomaly'),
  known AS (SELECT stream_id, node_id FROM tele UNION SELECT stream_id, node_id FROM al),
  recent AS (SELECT stream_id, node_id, bool_or(anomaly) AS any_anomaly FROM al WHERE rn <= 50 GROUP BY ALL)
SELECT k.stream_id, k.node_id, coalesce(r.any_anomaly, false) AS recent_anomaly
FROM known k LEFT JOIN recent r USING (stream_id, node_id)
"""

DECODE_RUN_LOG_SQL = f"""
WITH m AS (SELECT *, TRY_CAST(value AS JSON) AS j FROM broker_messages
           WHERE regexp_full_match(topic, '[^/]+/[^/]+/[^/]+/telemetry')),
  ok AS (SELECT * FROM m WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
  d AS (SELECT seq, ingest_ts AS ingest_ts_utc, 'run' AS run_id, topic,
               coalesce(nullif(j->>'stream_id', ''), split_part(topic, '/', 2)) AS stream_id,
               coalesce(nullif(j->>'node_id', ''), split_part(topic, '/', 3)) AS node_id,
               coalesce(j->>'timestamp', '') AS payload_ts,
               coalesce({_num("j->>'power_kw'")}, 0.0) AS power_kw, coalesce({_num("j->>'voltage'")}, 0.0) AS voltage,
               coalesce({_num("j->>'frequency_hz'")}, 0.0) AS frequency_hz, coalesce({_num("j->>'Hz_adjusted'")}, 0.0) AS Hz_adjusted,
               {flag_sql("j->>'gt_anomaly'")} AS gt_anomaly, coalesce(nullif(j->>'anomaly_type', ''), 'none') AS anomaly_type,
               coalesce({_num("j->>'anomaly_mag'")}, 0.0) AS anomaly_mag,
               {flag_sql("j->>'is_anom_rf'")} AS is_anom_rf, {flag_sql("j->>'is_anom_lstm'")} AS is_anom_lstm,
               {flag_sql("j->>'is_anom_svm'")} AS is_anom_svm, {flag_sql("j->>'is_anom_xgb'")} AS is_anom_xgb
        FROM ok)
SELECT *, CAST(is_anom_rf + is_anom_lstm + is_anom_svm + is_anom_xgb AS INTEGER) AS vote_sum,
       CASE WHEN is_anom_rf + is_anom_lstm + is_anom_svm + is_anom_xgb >= 3 THEN 1 ELSE 0 END AS ensemble_3of4
FROM d
"""
