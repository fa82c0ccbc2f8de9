"""DuckDB SQL for evaluating issued predictions and weather forecasts against actuals."""

from gridloom.plans.snapshots_sql import MART_VERSIONS
from gridloom.sources.current_sql import (
    EXTRACT_RUNS,
    FORECAST_RUNS,
    ISSUED_PREDICTIONS,
    LOADS,
    MEASURE_COLUMNS,
    WEATHER,
)

PREDICTIONS_WITH_ACTUALS = f"""
SELECT parent, series, ts, run_at, subba, period, lead_days, forecast, gwh AS actual_gwh, forecast - gwh AS error_gwh,
       CASE WHEN lower_bound IS NOT NULL AND upper_bound IS NOT NULL
            THEN gwh BETWEEN lower_bound AND upper_bound END AS in_band
FROM ({ISSUED_PREDICTIONS}) JOIN ({LOADS}) USING (parent, subba, period)
"""

MART_PREDICTIONS_WITH_ACTUALS = f"""
WITH extracts AS MATERIALIZED ({EXTRACT_RUNS}), shown AS (
    SELECT parent, subba, period, valid_from AS run_at, electricity_value_gwh AS forecast, lower_bound, upper_bound
    FROM ({MART_VERSIONS})
), actuals AS (
    SELECT parent, subba, period, run_at AS actual_at, electricity_value_gwh AS actual_gwh
    FROM extracts QUALIFY run_at = max(run_at) OVER (PARTITION BY parent, subba, period)
)
SELECT parent, subba, period, run_at, (period - run_at::DATE)::INT AS lead_days, forecast, lower_bound, upper_bound,
       actual_at, actual_gwh, forecast - actual_gwh AS error_gwh,
       CASE WHEN lower_bound IS NOT NULL AND upper_bound IS NOT NULL
            THEN actual_gwh BETWEEN lower_bound AND upper_bound END AS in_band
FROM shown ANTI JOIN extracts USING (parent, subba, period, run_at) JOIN actuals USING (parent, subba, period)
WHERE run_at < actual_at AND forecast IS NOT NULL AND actual_gwh IS NOT NULL
"""

ACCURACY_BY_LEAD = f"""
SELECT CASE grouping(parent, subba) WHEN 0 THEN 'series' WHEN 1 THEN 'parent' ELSE 'all' END AS level,
       parent, subba, lead_days, count(*) AS pairs, avg(e) AS mae, sqrt(avg(e * e)) AS rmse,
       avg(e / nullif(abs(actual_gwh), 0)) AS mape,
       avg(2 * e / nullif(abs(forecast) + abs(actual_gwh), 0)) AS smape, avg(in_band::INT) AS coverage
FROM (SELECT *, abs(error_gwh) AS e FROM ({PREDICTIONS_WITH_ACTUALS}))
GROUP BY lead_days, ROLLUP (parent, subba)
"""

CALIBRATED_BANDS = f"""
WITH margins AS (
    SELECT parent, lead_days, count(*) AS scores,
           list_sort(list(abs(gwh - forecast) / abs(forecast)))[(19 * (count(*) + 1) + 19) // 20] AS margin
    FROM ({ISSUED_PREDICTIONS}) JOIN ({LOADS}) USING (parent, subba, period)
    WHERE NOT is_newest AND forecast <> 0 GROUP BY parent, lead_days
)
SELECT parent, series, ts, lead_days, forecast, coalesce(scores, 0) AS scores, margin,
       forecast - margin * abs(forecast) AS lower_bound, forecast + margin * abs(forecast) AS upper_bound
FROM ({ISSUED_PREDICTIONS}) LEFT JOIN margins USING (parent, lead_days) WHERE is_newest
"""

WEATHER_ERROR_BY_LEAD = f"""
WITH expected AS (SELECT * FROM ({FORECAST_RUNS}) UNPIVOT (value FOR measure IN ({MEASURE_COLUMNS}))),
     observed AS (SELECT * FROM ({WEATHER}) UNPIVOT (value FOR measure IN ({MEASURE_COLUMNS})))
SELECT measure, lead_days, count(*) AS pairs, round(avg(e), 9) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM (
    SELECT measure, (period - run_at::DATE)::INT AS lead_days, expected.value - observed.value AS e
    FROM expected JOIN observed USING (parent, period, measure)
)
GROUP BY measure, lead_days
"""
