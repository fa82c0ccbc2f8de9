"""DuckDB SQL for the training set, training eligibility checks and closed-form forecasts."""

from gridloom.sources.current_sql import (
    FORECAST_DAYS,
    LOADS,
    LOADS_WITH_WEATHER,
    MEASURE_COLUMNS,
    SUB_AREAS,
    TRAINING_DAYS,
)

TRAINING_SET = f"""
SELECT period::TIMESTAMP AS date, gwh AS electricity_value_gwh, parent, subba, {MEASURE_COLUMNS}
FROM ({LOADS_WITH_WEATHER})
"""

SERIES_VERDICTS = f"""
SELECT s.parent, s.subba, count(l.gwh) AS load_days, count(t.gwh) AS training_days,
       min(t.period) AS first_day, max(t.period) AS last_day,
       CASE WHEN load_days = 0 THEN 'no_load' WHEN training_days = 0 THEN 'no_weather'
            WHEN training_days < 28 THEN 'too_short' WHEN count(DISTINCT t.gwh) = 1 THEN 'constant'
            ELSE 'ok' END AS verdict
FROM ({SUB_AREAS}) s
LEFT JOIN ({LOADS}) l ON l.parent = s.parent AND l.subba = s.subba
LEFT JOIN ({TRAINING_DAYS}) t ON t.parent = l.parent AND t.subba = l.subba AND t.period = l.period
GROUP BY s.parent, s.subba
"""

MEAN_FORECASTS = f"""
SELECT parent, subba, period, days, forecast,
       forecast - 1.96 * sigma AS lower_bound, forecast + 1.96 * sigma AS upper_bound
FROM (
    SELECT parent, subba, count(*) AS days, avg(gwh) AS forecast, stddev_samp(gwh) AS sigma
    FROM ({LOADS}) GROUP BY ALL HAVING count(*) >= 2
)
JOIN ({FORECAST_DAYS}) USING (parent)
"""

TEMPERATURE_REGRESSIONS = f"""
WITH points AS (
    SELECT parent, subba, gwh, avg_temperature AS x FROM ({LOADS_WITH_WEATHER}) WHERE avg_temperature IS NOT NULL
), fits AS (
    SELECT parent, subba, regr_intercept(gwh, x) AS intercept, regr_slope(gwh, x) AS slope
    FROM points GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT x) > 1
)
SELECT parent, subba, intercept, slope, count(*) AS days,
       sqrt(sum((gwh - intercept - slope * x) ** 2) / (count(*) - 2)) AS sigma
FROM points JOIN fits USING (parent, subba) GROUP BY ALL
"""

LINEAR_FORECASTS = f"""
SELECT parent, subba, period, days, intercept + slope * avg_temperature AS forecast,
       forecast - 1.96 * sigma AS lower_bound, forecast + 1.96 * sigma AS upper_bound
FROM ({TEMPERATURE_REGRESSIONS}) JOIN ({FORECAST_DAYS}) USING (parent)
"""

HEATING_SERIES = f"""
SELECT parent, subba FROM ({TRAINING_DAYS}) WHERE avg_temperature < 10
GROUP BY ALL HAVING count(*) >= 28 AND corr(gwh, avg_temperature) < -0.5
"""
