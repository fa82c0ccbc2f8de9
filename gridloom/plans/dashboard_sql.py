"""DuckDB SQL for the dashboard metrics."""

from gridloom.plans.marts_sql import FINAL_MART
from gridloom.sources.current_sql import (
    DATED_RECORDS,
    ISSUED_PREDICTIONS,
    LOADS,
    WEATHER,
)

DAILY_TIMELINE = f"""
SELECT parent, period, actual_predicted_flag, count(DISTINCT subba) AS sub_areas,
       sum(electricity_value_gwh) AS total_gwh, sum(lower_bound) AS lower_gwh, sum(upper_bound) AS upper_gwh,
       avg(avg_temperature) AS avg_temperature, max(is_extreme_weather_day) AS is_extreme_weather_day
FROM ({FINAL_MART}) WHERE period IS NOT NULL GROUP BY parent, period, actual_predicted_flag
"""

MONTHLY_TOTALS = f"""
WITH totals AS (
    SELECT CASE grouping(parent, subba) WHEN 0 THEN 'series' WHEN 1 THEN 'parent' ELSE 'all' END AS level,
           parent, subba, month, count(*) AS load_days, sum(gwh) AS total_gwh
    FROM (SELECT *, date_trunc('month', period)::DATE AS month FROM ({LOADS}))
    GROUP BY month, ROLLUP (parent, subba)
)
SELECT t.*,
       t.total_gwh / nullif(CASE t.level WHEN 'series' THEN p.total_gwh WHEN 'parent' THEN g.total_gwh END, 0) AS share,
       earlier.total_gwh AS prior_year_gwh
FROM totals t
LEFT JOIN (SELECT * FROM totals WHERE level = 'parent') p ON p.month = t.month AND p.parent = t.parent
LEFT JOIN (SELECT * FROM totals WHERE level = 'all') g ON g.month = t.month
LEFT JOIN totals earlier ON earlier.month = t.month - INTERVAL 12 MONTHS
     AND earlier.parent IS NOT DISTINCT FROM t.parent AND earlier.subba IS NOT DISTINCT FROM t.subba
"""

PEAK_DAYS = f"""
WITH days AS (
    SELECT parent, period, sum(gwh) AS total_gwh, count(*) AS sub_areas,
           first(subba ORDER BY gwh DESC, subba) AS top_subba
    FROM ({LOADS}) GROUP BY parent, period
)
SELECT parent, year(period)::INT AS year,
       (row_number() OVER (PARTITION BY parent, year(period) ORDER BY round(total_gwh, 6) DESC, period))::INT
           AS day_rank,
       period, total_gwh, sub_areas, top_subba, avg_temperature
FROM days LEFT JOIN ({WEATHER}) USING (parent, period) QUALIFY day_rank <= 10
"""

WEEK_AHEAD = f"""
SELECT p.parent, p.period, count(*) AS predictions, sum(forecast) AS forecast_gwh, count(gwh) AS compared,
       sum(gwh) AS week_before_gwh, sum(forecast) FILTER (gwh IS NOT NULL) / nullif(sum(gwh), 0) AS week_ratio
FROM ({ISSUED_PREDICTIONS}) p
LEFT JOIN ({LOADS}) l ON l.parent = p.parent AND l.subba = p.subba AND l.period = p.period - 7
WHERE is_newest GROUP BY p.parent, p.period
"""

LOAD_TRENDS = f"""
WITH loads AS ({LOADS}), means AS (
    SELECT *, avg(gwh) OVER last_week AS mean_7d, avg(gwh) OVER last_four_weeks AS mean_28d,
           (count(*) OVER last_four_weeks)::INT AS days_28d
    FROM loads
    WINDOW last_week AS (PARTITION BY parent, subba ORDER BY period RANGE INTERVAL 6 DAYS PRECEDING),
           last_four_weeks AS (PARTITION BY parent, subba ORDER BY period RANGE INTERVAL 27 DAYS PRECEDING)
)
SELECT m.parent, m.subba, m.period, m.gwh, w.gwh AS week_before_gwh, y.gwh AS year_before_gwh,
       mean_7d, mean_28d, days_28d
FROM means m
LEFT JOIN loads w ON w.parent = m.parent AND w.subba = m.subba AND w.period = m.period - 7
LEFT JOIN loads y ON y.parent = m.parent AND y.subba = m.subba AND y.period = m.period - 364
"""

EXACT_COVERAGE = f"""
SELECT span, count(*) AS row_count, count(DISTINCT (parent, subba)) AS series,
       count(DISTINCT (parent, subba, period)) AS day_keys
FROM (
    SELECT *, unnest([strftime(period, '%Y-%m'), strftime(period, '%Y'), 'all']) AS span
    FROM ({DATED_RECORDS}) WHERE value IS NOT NULL
)
GROUP BY span
"""
