"""DuckDB SQL for the output tables of the streaming monitors."""

from gridloom.sources.current_sql import (
    DATED_RECORDS,
    SERVICE_FORECASTS,
    finite_or_null,
    parse_iso_date,
)

FEED_FRESHNESS = f"""
SELECT parent, landing_day, count(*) AS records, count(*) - count(day) AS bad_periods,
       count(*) - count({finite_or_null("value")}) AS null_values, count(*) FILTER (landing_day - day > 2) AS late_records,
       max(day) AS newest_period
FROM (SELECT DISTINCT *, fetched_at::DATE AS landing_day, {parse_iso_date("period")} AS day FROM electricity_daily)
GROUP BY parent, landing_day
"""

BAND_BREACHES = f"""
SELECT *, if(actual_gwh < lower_bound, 'below', 'above') AS direction
FROM (
    SELECT parent, subba, period, fetched_at, value / 1000 AS actual_gwh, run_at, lower_bound, upper_bound
    FROM ({DATED_RECORDS}) JOIN ({SERVICE_FORECASTS}) USING (parent, subba, period)
    WHERE lower_bound IS NOT NULL AND upper_bound IS NOT NULL AND run_at < fetched_at
    QUALIFY row_number() OVER (PARTITION BY parent, subba, period, fetched_at ORDER BY run_at DESC, ts, series) = 1
)
WHERE actual_gwh < lower_bound OR actual_gwh > upper_bound
"""
