"""DuckDB SQL for the output tables of the feed streams."""

from gridloom.plans.feeds_sql import ELECTRICITY_RECORDS, FORECAST_WEATHER, PAST_WEATHER

LATEST_ELECTRICITY = f"""
SELECT parent, subba, try_cast(period AS DATE) AS period, subba_name, value, response_id FROM ({ELECTRICITY_RECORDS})
QUALIFY row_number() OVER (
    PARTITION BY parent, subba, period ORDER BY fetched_at DESC, response_id DESC, position DESC
) = 1
"""

LATEST_WEATHER = f"""
SELECT 'archive' AS feed, * FROM ({PAST_WEATHER}) UNION ALL SELECT 'forecast', * FROM ({FORECAST_WEATHER})
"""
