"""DuckDB reference queries for the final state of the tables derived from streams of typed records."""

from gridloom.plans.forecasts_sql import TEMPERATURE_REGRESSIONS
from gridloom.plans.marts_sql import JOINED_HISTORY
from gridloom.sources.current_sql import (
    EXTRACT_RUNS,
    FORECAST_RUNS,
    HOURLY_READINGS,
    MEASURE_COLUMNS,
)

LIVE_HISTORY = f"SELECT parent, subba, period, electricity_value_gwh, {MEASURE_COLUMNS}, unique_id FROM ({JOINED_HISTORY})"

DAILY_PEAKS = f"""
SELECT parent, local_day AS period, sum(readings)::BIGINT AS readings, sum(mwh) AS total_mwh,
       first(hour_start ORDER BY round(mwh, 3) DESC, hour_start) AS peak_hour,
       first(mwh ORDER BY round(mwh, 3) DESC, hour_start) AS peak_mwh
FROM (
    SELECT parent, local_day, hour_start, count(*) AS readings, sum(value) AS mwh FROM ({HOURLY_READINGS}) GROUP BY ALL
)
GROUP BY parent, local_day
"""

EXTRACT_CHANGE_LOG = f"""
WITH extracts AS ({EXTRACT_RUNS}), runs AS (
    SELECT run_at, lead(run_at) OVER (ORDER BY run_at) AS next_run_at
    FROM (SELECT DISTINCT run_at FROM electricity_extracts)
), earlier AS (
    SELECT next_run_at AS run_at, parent, subba, period, electricity_value_gwh AS old_gwh, true AS was_there
    FROM extracts JOIN runs USING (run_at) WHERE next_run_at IS NOT NULL
), later AS (
    SELECT run_at, parent, subba, period, electricity_value_gwh AS new_gwh, true AS is_there FROM extracts
)
SELECT run_at, parent, subba, period,
       CASE WHEN was_there AND is_there THEN 'update' WHEN is_there THEN 'insert' ELSE 'delete' END AS change,
       old_gwh, new_gwh
FROM earlier FULL JOIN later USING (run_at, parent, subba, period)
WHERE was_there IS DISTINCT FROM is_there OR old_gwh IS DISTINCT FROM new_gwh
"""

LINEAR_FORECASTS_BY_RUN = f"""
SELECT parent, subba, run_at, period, intercept + slope * avg_temperature AS forecast
FROM ({TEMPERATURE_REGRESSIONS}) JOIN ({FORECAST_RUNS}) USING (parent) WHERE avg_temperature IS NOT NULL
"""
