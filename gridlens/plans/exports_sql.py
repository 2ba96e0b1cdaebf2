"""Reference SQL (DuckDB dialect) for the export jobs in :mod:`gridlens.plans.exports`."""

from gridlens.plans.messages_sql import NUMBER_TEXT

_PARSED = f"""
  parsed AS (
    SELECT export_file, line_no,
           date_trunc('second', coalesce(TRY_CAST(trim(time) AS TIMESTAMPTZ),
                                         try_strptime(trim(time), '%Y-%m-%d %H:%M:%S%z'))) AS ts,
           CASE WHEN regexp_full_match(trim(w), '{NUMBER_TEXT}') THEN TRY_CAST(trim(w) AS DOUBLE) / 1000.0 END AS power_kw,
           CASE WHEN regexp_full_match(trim(phvpha), '{NUMBER_TEXT}') THEN TRY_CAST(trim(phvpha) AS DOUBLE) END AS voltage,
           CASE WHEN regexp_full_match(trim(tmshz), '{NUMBER_TEXT}') THEN TRY_CAST(trim(tmshz) AS DOUBLE) END AS frequency_hz
    FROM inverter_export)"""

CONFORM_EXPORT_COLUMNS_SQL = """
SELECT export_file, line_no, time AS time_text, w AS power_text, phvpha AS voltage_text, tmshz AS frequency_text
FROM inverter_export
"""

NORMALIZE_INVERTER_EXPORT_SQL = f"""
WITH {_PARSED}
SELECT export_file, line_no, ts AS timestamp, 'inverter_1' AS node_id, 'solar' AS type, power_kw, voltage, frequency_hz
FROM parsed WHERE ts IS NOT NULL AND power_kw IS NOT NULL
"""

EXPORT_QUALITY_REPORT_SQL = f"""
WITH {_PARSED}
SELECT export_file, count(*) AS lines,
       count(*) FILTER (WHERE ts IS NOT NULL AND power_kw IS NOT NULL) AS kept,
       count(*) FILTER (WHERE ts IS NULL) AS bad_time,
       count(*) FILTER (WHERE ts IS NOT NULL AND power_kw IS NULL) AS bad_power,
       count(*) FILTER (WHERE ts IS NOT NULL AND power_kw IS NOT NULL AND voltage IS NULL) AS null_voltage,
       count(*) FILTER (WHERE ts IS NOT NULL AND power_kw IS NOT NULL AND frequency_hz IS NULL) AS null_frequency
FROM parsed GROUP BY export_file
"""
