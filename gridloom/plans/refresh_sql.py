"""DuckDB SQL for the output of a single daily run, excluding the predicted values."""

from gridloom.plans.feeds_sql import FORECAST_WEATHER, PAST_WEATHER
from gridloom.sources.current_sql import MEASURE_COLUMNS, format_measures
from gridloom.streaming.feeds_sql import LATEST_ELECTRICITY

ACTUALS = f"""
SELECT parent, subba, period, value / 1000 AS electricity_value_gwh, {MEASURE_COLUMNS}
FROM ({LATEST_ELECTRICITY}) LEFT JOIN ({PAST_WEATHER}) USING (parent, period)
"""

STORED_ROW_COUNTS = f"""
WITH actuals AS MATERIALIZED ({LATEST_ELECTRICITY}),
past AS MATERIALIZED ({PAST_WEATHER}),
coming AS MATERIALIZED ({FORECAST_WEATHER}),
scaffold AS (
    SELECT parent, subba, period FROM coming JOIN (SELECT DISTINCT parent, subba FROM actuals) USING (parent)
), fitted AS (
    SELECT parent, subba FROM actuals JOIN past USING (parent, period)
    WHERE {format_measures("{m} IS NOT NULL", " AND ")}
    GROUP BY parent, subba HAVING count(value) >= 28 AND count(DISTINCT value) > 1
), predicted AS (
    SELECT parent, subba, period FROM scaffold JOIN fitted USING (parent, subba)
), mart AS (
    SELECT parent, subba, period FROM actuals UNION ALL SELECT * FROM predicted
)
SELECT table_name, parent, count(*) AS row_count
FROM (
    SELECT unnest(['raw_electricity', 'joined_history', 'history_snapshot']) AS table_name, parent FROM actuals
    UNION ALL SELECT 'raw_past_weather', parent FROM past
    UNION ALL SELECT 'raw_forecast_weather', parent FROM coming
    UNION ALL SELECT unnest(['scaffold', 'scaffold_snapshot']), parent FROM scaffold
    UNION ALL SELECT 'predictions', parent FROM predicted
    UNION ALL SELECT 'final_mart', parent FROM mart
    UNION ALL SELECT 'mart_snapshot', parent FROM (SELECT DISTINCT * FROM mart)
)
GROUP BY table_name, parent
"""
