"""DuckDB SQL for the joined history, the forecast scaffold and the dashboard mart."""

from gridloom.sources.current_sql import (
    FORECAST_DAYS,
    IS_EXTREME,
    ORIGIN_FLAG,
    SERVICE_FORECASTS,
    MEASURE_COLUMNS,
    SUB_AREAS,
    TEMPERATURE_CATEGORY,
    UNIQUE_ID,
    WIND_CATEGORY,
    build_history_query,
)

JOINED_HISTORY = build_history_query()

SCAFFOLD = f"""
SELECT parent, period, {MEASURE_COLUMNS}, subba, {UNIQUE_ID} FROM ({FORECAST_DAYS}) JOIN ({SUB_AREAS}) USING (parent)
"""

MATCHED_PREDICTIONS = f"""
SELECT p.parent, series, ts, forecast AS electricity_value_gwh, lower_bound, upper_bound,
       s.period, {MEASURE_COLUMNS}, s.subba, unique_id
FROM ({SERVICE_FORECASTS}) p
LEFT JOIN ({SCAFFOLD}) s ON s.parent = p.parent AND s.subba = p.subba AND s.period = p.period
WHERE is_newest
"""

ACTUALS_AND_PREDICTIONS = f"""
SELECT DISTINCT parent, period, electricity_value_gwh, subba, {MEASURE_COLUMNS}, lower_bound, upper_bound, unique_id
FROM (({JOINED_HISTORY}) UNION ALL BY NAME ({MATCHED_PREDICTIONS}))
"""

FINAL_MART = f"""
SELECT *, {TEMPERATURE_CATEGORY} AS temperature_category, {WIND_CATEGORY} AS wind_category,
       {IS_EXTREME}::INT AS is_extreme_weather_day, {ORIGIN_FLAG} AS actual_predicted_flag
FROM ({ACTUALS_AND_PREDICTIONS})
"""

UNION_NEWEST_FIRST = f"""
SELECT row_number() OVER (
           ORDER BY period DESC NULLS FIRST, parent, subba NULLS FIRST,
                    electricity_value_gwh NULLS FIRST, lower_bound NULLS FIRST, upper_bound NULLS FIRST
       ) AS row_rank,
       period, parent, subba, electricity_value_gwh, lower_bound, upper_bound
FROM ({ACTUALS_AND_PREDICTIONS})
"""
