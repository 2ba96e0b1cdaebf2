"""Reference SQL (DuckDB dialect) for the run-log jobs in :mod:`gridlens.plans.run_logs`."""


def flag_sql(col: str) -> str:
    """Truth/flag coercion: true/t/yes/y 1, false/f/no/n 0, else a number truncated toward zero, else 0."""
    t = f"lower(trim({col}))"
    num = (
        f"CASE WHEN regexp_full_match(trim({col}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trim({col}) AS DOUBLE) END"
    )
    return (
        f"(CASE WHEN {t} IN ('true', 't', 'yes', 'y') THEN 1 WHEN {t} IN ('false', 'f', 'no', 'n') THEN 0 "
        f"ELSE coalesce(TRY_CAST(trunc({num}) AS INTEGER), 0) END)"
    )


TYPED_RUN_LOG = f"""
  typed AS (
    SELECT source_file AS file, line_no,
           arg_min(run_id, line_no) OVER (PARTITION BY source_file) AS file_run_id,
           run_id, stream_id, node_id, TRY_CAST(NULLIF(trim(payload_ts), '') AS TIMESTAMPTZ) AS reading_ts,
           {flag_sql("gt_anomaly")} AS gt_anomaly, anomaly_type,
           {flag_sql("is_anom_rf")} AS is_anom_rf, {flag_sql("is_anom_lstm")} AS is_anom_lstm,
           {flag_sql("is_anom_svm")} AS is_anom_svm, {flag_sql("is_anom_xgb")} AS is_anom_xgb,
           CAST(ensemble_3of4 AS INTEGER) AS ensemble_3of4
    FROM run_log)"""

READ_RUN_LOGS_SQL = f"""
WITH {TYPED_RUN_LOG}
SELECT * FROM typed
"""

ENSEMBLE_VOTE_SQL = f"""
WITH {TYPED_RUN_LOG},
  v AS (SELECT file, line_no, CAST(is_anom_rf + is_anom_lstm + is_anom_svm + is_anom_xgb AS INTEGER) AS vote_sum FROM typed)
SELECT file, line_no, vote_sum, CASE WHEN vote_sum >= 3 THEN 1 ELSE 0 END AS ensemble_3of4,
       CASE WHEN vote_sum >= 3 THEN 'alert' WHEN vote_sum = 2 THEN 'warning' ELSE 'ok' END AS severity
FROM v
"""

SCORE_RUN_LOGS_SQL = f"""
WITH {TYPED_RUN_LOG},
  longform AS (
    SELECT t.*, m.model,
           CASE m.model WHEN 'rf' THEN is_anom_rf WHEN 'lstm' THEN is_anom_lstm WHEN 'svm' THEN is_anom_svm
                        WHEN 'xgb' THEN is_anom_xgb ELSE ensemble_3of4 END AS pred
    FROM typed t, (SELECT unnest(['rf', 'lstm', 'svm', 'xgb', 'ens3of4']) AS model) m),
  cells AS (
    SELECT file, model, any_value(file_run_id) AS run_id, count(*) AS rows,
           count(DISTINCT stream_id) AS streams, count(DISTINCT node_id) AS nodes,
           count(*) FILTER (WHERE gt_anomaly = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE gt_anomaly = 0 AND pred = 1) AS fp,
           count(*) FILTER (WHERE gt_anomaly = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE gt_anomaly = 1 AND pred = 0) AS fn,
           avg(gt_anomaly) AS gt_rate, avg(pred) AS pred_rate
    FROM longform GROUP BY file, model),
  rates AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                      CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM cells)
SELECT run_id, file, model, rows, streams, nodes, tp, fp, tn, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN rows = 0 THEN 0.0 ELSE (tp + tn) / rows END AS accuracy,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr,
       gt_rate, pred_rate
FROM rates
"""

# Every pair of the four detectors, flags raised where the value is 1, counted per file.
_RAISED = "CASE {0} WHEN 'rf' THEN rf WHEN 'lstm' THEN lstm WHEN 'svm' THEN svm ELSE xgb END"
DETECTOR_AGREEMENT_SQL = f"""
WITH {TYPED_RUN_LOG},
  flags AS (
    SELECT file, file_run_id, is_anom_rf = 1 AS rf, is_anom_lstm = 1 AS lstm, is_anom_svm = 1 AS svm,
           is_anom_xgb = 1 AS xgb
    FROM typed),
  pairs AS (
    SELECT * FROM (VALUES ('rf', 'lstm'), ('rf', 'svm'), ('rf', 'xgb'), ('lstm', 'svm'), ('lstm', 'xgb'),
                          ('svm', 'xgb')) v(model_a, model_b)),
  longform AS (
    SELECT f.file, f.file_run_id, p.model_a, p.model_b, {_RAISED.format("p.model_a")} AS a, {_RAISED.format("p.model_b")} AS b
    FROM flags f, pairs p),
  cells AS (
    SELECT file, model_a, model_b, any_value(file_run_id) AS run_id, count(*) AS rows,
           count(*) FILTER (WHERE a AND b) AS "both", count(*) FILTER (WHERE a AND NOT b) AS only_a,
           count(*) FILTER (WHERE NOT a AND b) AS only_b, count(*) FILTER (WHERE NOT a AND NOT b) AS neither
    FROM longform GROUP BY file, model_a, model_b),
  rates AS (
    SELECT *, ("both" + neither) / rows AS agreement,
           (("both" + only_a) / rows) * (("both" + only_b) / rows)
             + (1 - ("both" + only_a) / rows) * (1 - ("both" + only_b) / rows) AS chance
    FROM cells)
SELECT run_id, file, model_a, model_b, rows, "both", only_a, only_b, neither, agreement,
       CASE WHEN chance < 1 THEN (agreement - chance) / (1 - chance) END AS kappa
FROM rates
"""

MODEL_RANKING_SQL = f"""
WITH scores AS ({SCORE_RUN_LOGS_SQL})
SELECT run_id, file, model,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, recall DESC, precision DESC, file, model) AS INTEGER) AS rank,
       f1, recall, precision
FROM scores
"""

# Rows of each series in time order; the 0/1 state carried over other labels; a run opens where the state turns 1.
_RUNS = f"""
WITH {TYPED_RUN_LOG},
  ordered AS (
    SELECT *, row_number() OVER s - 1 AS pos,
           last_value(CASE WHEN gt_anomaly IN (0, 1) THEN gt_anomaly END IGNORE NULLS) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
    FROM typed WHERE reading_ts IS NOT NULL
    WINDOW s AS (PARTITION BY file, stream_id, node_id ORDER BY reading_ts, line_no)),
  opened AS (
    SELECT *, CASE WHEN state = 1 AND coalesce(lag(state) OVER s, 0) <> 1 THEN 1 ELSE 0 END AS opens
    FROM ordered WINDOW s AS (PARTITION BY file, stream_id, node_id ORDER BY pos)),
  numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY file, stream_id, node_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM opened),
  segs AS (
    SELECT file, stream_id, node_id, run, any_value(file_run_id) AS run_id,
           min(pos) AS start_pos, max(pos) AS end_pos, arg_min(reading_ts, pos) AS seg_start_ts,
           arg_max(reading_ts, pos) AS seg_end_ts, count(*) AS seg_len_samples,
           arg_min(coalesce(anomaly_type, 'unknown'), pos) AS anomaly_type,
           min(pos) FILTER (WHERE is_anom_rf = 1) AS p_rf, min(pos) FILTER (WHERE is_anom_lstm = 1) AS p_lstm,
           min(pos) FILTER (WHERE is_anom_svm = 1) AS p_svm, min(pos) FILTER (WHERE is_anom_xgb = 1) AS p_xgb,
           min(pos) FILTER (WHERE ensemble_3of4 = 1) AS p_ens
    FROM numbered WHERE state = 1 GROUP BY file, stream_id, node_id, run HAVING count(*) >= 3),
  ided AS (SELECT *, CAST(row_number() OVER (PARTITION BY file, stream_id, node_id ORDER BY start_pos) AS INTEGER) AS seg_id FROM segs)"""

ANOMALY_SEGMENTS_SQL = f"""{_RUNS}
SELECT file, stream_id, node_id, seg_id, start_pos, end_pos, seg_start_ts, seg_end_ts, seg_len_samples, anomaly_type
FROM ided
"""

SCORE_DETECTION_LATENCY_SQL = f"""{_RUNS},
  longform AS (
    SELECT ided.*, m.model,
           CASE m.model WHEN 'rf' THEN p_rf WHEN 'lstm' THEN p_lstm WHEN 'svm' THEN p_svm WHEN 'xgb' THEN p_xgb ELSE p_ens END AS hit_pos
    FROM ided, (SELECT unnest(['rf', 'lstm', 'svm', 'xgb', 'ens3of4']) AS model) m),
  timed AS (
    SELECT l.*, n.reading_ts AS hit_ts FROM longform l
    LEFT JOIN numbered n ON n.file = l.file AND n.stream_id = l.stream_id AND n.node_id = l.node_id AND n.pos = l.hit_pos)
SELECT run_id, file, stream_id, node_id, seg_id, anomaly_type, seg_len_samples, seg_start_ts, seg_end_ts, model,
       (epoch_us(hit_ts) - epoch_us(seg_start_ts)) / 1e6 AS latency_seconds,
       hit_pos - start_pos AS latency_samples,
       CASE WHEN hit_pos IS NULL THEN 0 ELSE 1 END AS detected
FROM timed
"""

# Runs of the 3-of-4 alert per series, by the same gaps-and-islands rules as the anomaly segments.
ALERT_EPISODES_SQL = f"""
WITH {TYPED_RUN_LOG},
  ordered AS (
    SELECT *, row_number() OVER s - 1 AS pos,
           last_value(CASE WHEN ensemble_3of4 IN (0, 1) THEN ensemble_3of4 END IGNORE NULLS) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
    FROM typed WHERE reading_ts IS NOT NULL
    WINDOW s AS (PARTITION BY file, stream_id, node_id ORDER BY reading_ts, line_no)),
  opened AS (
    SELECT *, CASE WHEN state = 1 AND coalesce(lag(state) OVER s, 0) <> 1 THEN 1 ELSE 0 END AS opens
    FROM ordered WINDOW s AS (PARTITION BY file, stream_id, node_id ORDER BY pos)),
  numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY file, stream_id, node_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM opened),
  episodes AS (
    SELECT file, stream_id, node_id, any_value(file_run_id) AS run_id,
           min(pos) AS start_pos, max(pos) AS end_pos, arg_min(reading_ts, pos) AS start_ts,
           arg_max(reading_ts, pos) AS end_ts, count(*) AS length,
           min(pos) FILTER (WHERE gt_anomaly = 1) AS truth_pos
    FROM numbered WHERE state = 1 GROUP BY file, stream_id, node_id, run)
SELECT run_id, file, stream_id, node_id,
       CAST(row_number() OVER (PARTITION BY file, stream_id, node_id ORDER BY start_pos) AS INTEGER) AS episode_id,
       start_pos, end_pos, start_ts, end_ts, length,
       CASE WHEN truth_pos IS NULL THEN 0 ELSE 1 END AS hits_truth, truth_pos - start_pos AS truth_offset_samples
FROM episodes
"""

# Recall over true segments from the latency events; precision over each model's own alert runs.
_MODELS = "(SELECT unnest(['rf', 'lstm', 'svm', 'xgb', 'ens3of4']) AS model)"
EVENT_SCORES_SQL = f"""
WITH lat AS ({SCORE_DETECTION_LATENCY_SQL}),
  recall AS (SELECT file, model, count(*) AS segments, sum(detected) AS detected_segments FROM lat GROUP BY file, model),
  prec AS (
    WITH {TYPED_RUN_LOG},
      stacked AS (
        SELECT t.file, t.stream_id, t.node_id, t.reading_ts, t.line_no, t.gt_anomaly, m.model,
               CASE m.model WHEN 'rf' THEN is_anom_rf WHEN 'lstm' THEN is_anom_lstm WHEN 'svm' THEN is_anom_svm
                            WHEN 'xgb' THEN is_anom_xgb ELSE ensemble_3of4 END AS flag
        FROM typed t, {_MODELS} m),
      ordered AS (
        SELECT *, row_number() OVER s - 1 AS pos,
               last_value(CASE WHEN flag IN (0, 1) THEN flag END IGNORE NULLS) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
        FROM stacked WHERE reading_ts IS NOT NULL
        WINDOW s AS (PARTITION BY file, stream_id, node_id, model ORDER BY reading_ts, line_no)),
      opened AS (
        SELECT *, CASE WHEN state = 1 AND coalesce(lag(state) OVER s, 0) <> 1 THEN 1 ELSE 0 END AS opens
        FROM ordered WINDOW s AS (PARTITION BY file, stream_id, node_id, model ORDER BY pos)),
      numbered AS (
        SELECT *, sum(opens) OVER (PARTITION BY file, stream_id, node_id, model ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
        FROM opened),
      episodes AS (
        SELECT file, model, max(CASE WHEN gt_anomaly = 1 THEN 1 ELSE 0 END) AS hit
        FROM numbered WHERE state = 1 GROUP BY file, stream_id, node_id, model, run)
    SELECT file, model, count(*) AS episodes, sum(hit) AS true_episodes FROM episodes GROUP BY file, model),
  base AS (SELECT f.file, m.model FROM (SELECT DISTINCT source_file AS file FROM run_log) f, {_MODELS} m),
  counts AS (
    SELECT b.file, b.model, coalesce(r.segments, 0) AS segments, coalesce(r.detected_segments, 0) AS detected_segments,
           coalesce(p.episodes, 0) AS episodes, coalesce(p.true_episodes, 0) AS true_episodes
    FROM base b LEFT JOIN recall r ON r.file = b.file AND r.model = b.model
    LEFT JOIN prec p ON p.file = b.file AND p.model = b.model),
  rates AS (
    SELECT *, CASE WHEN segments = 0 THEN 0.0 ELSE detected_segments / segments END AS event_recall,
              CASE WHEN episodes = 0 THEN 0.0 ELSE true_episodes / episodes END AS event_precision
    FROM counts)
SELECT *, CASE WHEN event_precision + event_recall = 0 THEN 0.0
               ELSE 2 * event_precision * event_recall / (event_precision + event_recall) END AS event_f1
FROM rates
"""

LATENCY_BY_ANOMALY_TYPE_SQL = f"""
WITH events AS ({SCORE_DETECTION_LATENCY_SQL})
SELECT model, anomaly_type, count(*) AS segments, sum(detected) AS detected,
       sum(detected) / count(*) AS detection_rate,
       avg(latency_samples) FILTER (WHERE detected = 1) AS mean_latency_samples,
       avg(latency_seconds) FILTER (WHERE detected = 1) AS mean_latency_seconds
FROM events GROUP BY model, anomaly_type
"""

CONFUSION_BY_NODE_SQL = f"""
WITH {TYPED_RUN_LOG},
  cells AS (SELECT node_id,
      count(*) FILTER (WHERE gt_anomaly = 1 AND ensemble_3of4 = 1) AS tp, count(*) FILTER (WHERE gt_anomaly = 0 AND ensemble_3of4 = 1) AS fp,
      count(*) FILTER (WHERE gt_anomaly = 0 AND ensemble_3of4 = 0) AS tn, count(*) FILTER (WHERE gt_anomaly = 1 AND ensemble_3of4 = 0) AS fn
    FROM typed GROUP BY node_id),
  rates AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                      CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM cells)
SELECT node_id, tp, fp, tn, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr
FROM rates
"""

ANOMALY_DISTRIBUTION_SQL = """
SELECT anomaly_type, count(*) AS rows FROM run_log GROUP BY anomaly_type ORDER BY rows DESC, anomaly_type NULLS FIRST
"""
