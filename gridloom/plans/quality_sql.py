"""DuckDB SQL for the data quality checks and feed quality reports."""

from gridloom.plans.feeds_sql import DAILY_TOTALS
from gridloom.plans.marts_sql import ACTUALS_AND_PREDICTIONS, FINAL_MART
from gridloom.sources.current_sql import (
    DATED_RECORDS,
    LOADS,
    READINGS,
    MEASURE_COLUMNS,
    WEATHER,
    parse_iso_date,
)

HISTORY_PERIOD_REPORT = f"""
SELECT parent, count(*) AS tested_rows, count(*) FILTER (period IS NULL) AS null_periods,
       count(*) FILTER (period IS NOT NULL AND {parse_iso_date("period")} IS NULL) AS unreadable_periods,
       null_periods = 0 AND unreadable_periods = 0 AS passed
FROM (SELECT DISTINCT parent, subba, period FROM electricity_daily) GROUP BY parent
"""

UNION_PERIOD_REPORT = f"""
SELECT parent, count(*) AS tested_rows, count(*) - count(period) AS failing_rows, failing_rows = 0 AS passed
FROM ({ACTUALS_AND_PREDICTIONS}) GROUP BY parent
"""

DUPLICATE_KEYS = """
SELECT table_name, parent, subba, period, count(*) AS row_count, count(DISTINCT landed) AS landings
FROM (
    SELECT 'electricity_daily' AS table_name, parent, subba, period, fetched_at AS landed FROM electricity_daily
    UNION ALL
    SELECT 'weather_daily', parent, NULL, period::VARCHAR, fetched_at FROM weather_daily
    UNION ALL
    SELECT 'weather_forecasts', parent, NULL, period::VARCHAR, run_at FROM weather_forecasts
    QUALIFY run_at = max(run_at) OVER (PARTITION BY parent)
)
GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_MART_IDS = f"""
SELECT parent, unique_id,
       count(*) FILTER (actual_predicted_flag = 'Actual') AS actual_rows,
       count(*) FILTER (actual_predicted_flag = 'Predicted') AS predicted_rows,
       max(electricity_value_gwh) FILTER (actual_predicted_flag = 'Actual') AS actual_gwh,
       max(electricity_value_gwh) FILTER (actual_predicted_flag = 'Predicted') AS predicted_gwh
FROM ({FINAL_MART}) WHERE unique_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

SUB_AREA_DIRECTORY = f"""
SELECT parent, subba,
       first(subba_name ORDER BY fetched_at DESC, subba_name DESC) FILTER (subba_name IS NOT NULL) AS subba_name,
       count(DISTINCT subba_name) AS name_count,
       min({parse_iso_date("period")}) AS first_day, max({parse_iso_date("period")}) AS last_day
FROM electricity_daily GROUP BY parent, subba
"""

RESTATEMENTS_BY_MONTH = f"""
WITH landings AS (
    SELECT *, row_number() OVER by_fetch > 1 AND value IS DISTINCT FROM lag(value) OVER by_fetch AS differs
    FROM (SELECT DISTINCT * FROM ({DATED_RECORDS}))
    WINDOW by_fetch AS (PARTITION BY parent, subba, period ORDER BY fetched_at)
), days AS (
    SELECT parent, period, min(fetched_at)::DATE - period AS first_wait, max(fetched_at)::DATE - period AS last_wait,
           bool_or(differs) AS restated,
           abs(last(value ORDER BY fetched_at) - first(value ORDER BY fetched_at)) / 1000 AS revision
    FROM landings GROUP BY parent, subba, period
)
SELECT parent, date_trunc('month', period)::DATE AS month, count(*) AS keys,
       count(*) FILTER (first_wait > 2) AS late_keys, count(*) FILTER (restated) AS restated_keys,
       coalesce(sum(revision), 0) AS revision_gwh, max(last_wait)::INT AS max_settle_days
FROM days GROUP BY ALL
"""

HOURLY_DAILY_RECONCILIATION = f"""
SELECT parent, subba, period, h.value AS hourly_mwh, d.value AS daily_mwh,
       CASE WHEN d.value IS NULL THEN 'no_daily' WHEN NOT complete THEN 'incomplete'
            WHEN 50 * abs(h.value - d.value) > abs(d.value) THEN 'mismatch' ELSE 'ok' END AS verdict
FROM ({DAILY_TOTALS}) h
LEFT JOIN (SELECT * FROM ({READINGS}) WHERE timezone = 'Pacific') d USING (parent, subba, period)
"""

LOAD_GAPS = f"""
WITH gaps AS (
    SELECT parent, subba, period + 1 AS first_day,
           lead(period) OVER (PARTITION BY parent, subba ORDER BY period) - 1 AS last_day
    FROM ({LOADS}) QUALIFY last_day >= first_day
)
SELECT g.parent, g.subba, first_day, last_day, (last_day - first_day + 1)::INT AS days,
       count(r.period)::INT AS null_days
FROM gaps g
LEFT JOIN ({READINGS}) r ON r.parent = g.parent AND r.subba = g.subba AND r.period BETWEEN first_day AND last_day
GROUP BY ALL
"""

INTERPOLATED_WEATHER = f"""
WITH neighbours AS (
    SELECT parent, measure, period, known, lead(known) OVER by_day AS next_known,
           lead(period) OVER by_day - period AS apart
    FROM ({WEATHER}) UNPIVOT (known FOR measure IN ({MEASURE_COLUMNS}))
    WINDOW by_day AS (PARTITION BY parent, measure ORDER BY period)
)
SELECT parent, period + step::INT AS period, measure,
       round(known + (next_known - known) * step / apart, 6) AS value, (apart - 1)::INT AS hole_days
FROM (SELECT *, unnest(range(1, apart)) AS step FROM neighbours WHERE apart BETWEEN 2 AND 8)
"""

OUTLIER_DAYS = f"""
SELECT parent, subba, period, gwh, median(gwh) OVER around AS median_gwh, (count(*) OVER around)::INT AS window_days,
       CASE WHEN gwh > 2 * median_gwh THEN 'high' WHEN gwh < median_gwh / 2 THEN 'low' END AS kind
FROM ({LOADS})
WINDOW around AS (
    PARTITION BY parent, subba ORDER BY period RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS FOLLOWING
)
QUALIFY window_days >= 8 AND median_gwh > 0 AND kind IS NOT NULL
"""
