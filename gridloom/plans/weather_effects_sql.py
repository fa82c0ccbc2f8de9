"""DuckDB SQL for the reports on how demand responds to weather."""

from gridloom.sources.current_sql import (
    IS_EXTREME,
    LOADS,
    LOADS_WITH_WEATHER,
    MEASURE_COLUMNS,
    TEMPERATURE_CATEGORY,
    WEATHER,
    WIND_CATEGORY,
)

DEMAND_BY_CATEGORY = f"""
SELECT parent, subba, {TEMPERATURE_CATEGORY} AS temperature_category, {WIND_CATEGORY} AS wind_category,
       count(*) AS days, avg(gwh) AS mean_gwh, max(gwh) AS max_gwh,
       avg(gwh) / nullif(any_value(series_mean), 0) AS relative_load
FROM (SELECT *, avg(gwh) OVER (PARTITION BY parent, subba) AS series_mean FROM ({LOADS_WITH_WEATHER}))
GROUP BY ALL
"""

EXTREME_DAY_IMPACT = f"""
WITH days AS (
    SELECT parent, subba, gwh, {IS_EXTREME} AS extreme, date_trunc('month', period) AS month
    FROM ({LOADS_WITH_WEATHER})
)
SELECT parent, subba, count(*) AS extreme_days, avg(gwh) AS extreme_mean_gwh, avg(baseline) AS baseline_mean_gwh,
       avg(gwh) / nullif(avg(baseline), 0) AS load_ratio
FROM days
JOIN (SELECT parent, subba, month, avg(gwh) AS baseline FROM days WHERE NOT extreme GROUP BY ALL)
USING (parent, subba, month)
WHERE extreme GROUP BY parent, subba
"""

EXTREME_SPELLS = f"""
WITH extreme AS (
    SELECT * FROM ({WEATHER}) WHERE {IS_EXTREME}
), starts AS (
    SELECT parent, period AS first_day FROM extreme d
    WHERE NOT EXISTS (SELECT 1 FROM extreme eve WHERE eve.parent = d.parent AND eve.period = d.period - 1)
), totals AS (
    SELECT parent, period, sum(gwh) AS gwh FROM ({LOADS}) GROUP BY ALL
)
SELECT d.parent, first_day, max(d.period) AS last_day, count(*)::INT AS days, max(windspeed_10m_max) AS max_wind,
       sum(precipitation_sum) AS total_precipitation, sum(gwh) AS total_gwh
FROM extreme d
ASOF JOIN starts s ON s.parent = d.parent AND d.period >= s.first_day
LEFT JOIN totals t ON t.parent = d.parent AND t.period = d.period
GROUP BY d.parent, first_day
"""

WEATHER_CORRELATIONS = f"""
SELECT parent, subba, measure, days,
       CASE WHEN telling THEN correlation END AS correlation, CASE WHEN telling THEN slope END AS slope
FROM (
    SELECT parent, subba, measure, count(*) AS days, corr(gwh, x) AS correlation, regr_slope(gwh, x) AS slope,
           count(*) >= 3 AND count(DISTINCT gwh) > 1 AND count(DISTINCT x) > 1 AS telling
    FROM ({LOADS_WITH_WEATHER}) UNPIVOT (x FOR measure IN ({MEASURE_COLUMNS}))
    GROUP BY parent, subba, measure
)
"""
