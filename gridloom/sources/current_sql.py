"""Reusable DuckDB SQL fragments for the cleaned tables, used to compose each job's queries."""

from gridloom.columns import WEATHER_MEASURES


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_iso_date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({expr} AS DATE) END"


def format_measures(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(m=measure) for measure in WEATHER_MEASURES)


def build_readings_query(predicate: str = "true") -> str:
    """Build a query for the latest electricity record per series and day among those matching `predicate`."""
    return f"""
    SELECT * FROM ({DATED_RECORDS}) WHERE {predicate}
    QUALIFY row_number() OVER (PARTITION BY parent, subba, period ORDER BY fetched_at DESC) = 1
    """


def weather(predicate: str = "true") -> str:
    """Build a query for the latest weather record per parent and day among those matching `predicate`."""
    return f"""
    SELECT parent, period, {FINITE_MEASURES} FROM weather_daily WHERE {predicate}
    QUALIFY row_number() OVER (PARTITION BY parent, period ORDER BY fetched_at DESC) = 1
    """


def build_history_query(predicate: str = "true") -> str:
    return f"""
    SELECT period, subba, subba_name, parent, parent_name, timezone, value / 1000 AS electricity_value_gwh,
           {MEASURE_COLUMNS}, {UNIQUE_ID}
    FROM ({build_readings_query(predicate)}) LEFT JOIN ({weather(predicate)}) USING (parent, period)
    """


MEASURE_COLUMNS = format_measures("{m}")
FINITE_MEASURES = format_measures(finite_or_null("{m}") + " AS {m}")
UNIQUE_ID = "period::VARCHAR || subba AS unique_id"

TEMPERATURE_CATEGORY = """
CASE WHEN avg_temperature IS NULL THEN 'Unknown'
     ELSE ['Cold', 'Cool', 'Warm'][1 + (avg_temperature >= 0)::INT + (avg_temperature > 15)::INT] END
"""
WIND_CATEGORY = """
['Low Wind', 'Moderate Wind', 'High Wind']
    [1 + coalesce((windspeed_10m_max >= 10)::INT + (windspeed_10m_max > 20)::INT, 0)]
"""
IS_EXTREME = "list_contains([precipitation_sum > 50, snowfall_sum > 10, windspeed_10m_max > 25], true)"
ORIGIN_FLAG = "if(upper_bound IS NOT NULL, 'Predicted', 'Actual')"

DATED_RECORDS = f"""
SELECT e.* REPLACE ({parse_iso_date("e.period")} AS period, {finite_or_null("e.value")} AS value)
FROM electricity_daily e WHERE {parse_iso_date("e.period")} IS NOT NULL
"""
READINGS = build_readings_query()
WEATHER = weather()
LOADS = f"SELECT parent, subba, period, value / 1000 AS gwh FROM ({READINGS}) WHERE value IS NOT NULL"
LOADS_WITH_WEATHER = (
    f"SELECT * FROM ({LOADS}) LEFT JOIN ({WEATHER}) USING (parent, period)"
)
TRAINING_DAYS = f"SELECT * FROM ({LOADS_WITH_WEATHER}) WHERE {format_measures('{m} IS NOT NULL', ' AND ')}"
SUB_AREAS = "SELECT DISTINCT parent, subba FROM electricity_daily"

HOURLY_READINGS = """
SELECT parent, subba, period AS hour_start, value,
       timezone('America/Los_Angeles', timezone('UTC', period))::DATE AS local_day
FROM (
    SELECT * FROM electricity_hourly
    QUALIFY row_number() OVER (PARTITION BY parent, subba, period ORDER BY fetched_at DESC) = 1
)
WHERE isfinite(value)
"""

FORECAST_RUNS = (
    f"SELECT DISTINCT parent, period, {FINITE_MEASURES}, run_at FROM weather_forecasts"
)
FORECAST_DAYS = f"""
SELECT * EXCLUDE (run_at) FROM ({FORECAST_RUNS}) QUALIFY run_at = max(run_at) OVER (PARTITION BY parent)
"""

EXTRACT_RUNS = f"""
SELECT DISTINCT run_at, parent, subba, {parse_iso_date("e.period")} AS period, subba_name, parent_name, timezone,
       {finite_or_null("value")} / 1000 AS electricity_value_gwh
FROM electricity_extracts e WHERE {parse_iso_date("e.period")} IS NOT NULL
"""

SERVICE_FORECASTS = f"""
SELECT DISTINCT parent, series, ts, run_at, replace(series, '"', '') AS subba, ts::DATE AS period,
       (ts::DATE - run_at::DATE)::INT AS lead_days, {finite_or_null("forecast")} AS forecast,
       {finite_or_null("lower_bound")} AS lower_bound, {finite_or_null("upper_bound")} AS upper_bound,
       run_at = (SELECT max(run_at) FROM service_forecasts) AS is_newest
FROM service_forecasts
"""
ISSUED_PREDICTIONS = f"SELECT * FROM ({SERVICE_FORECASTS}) WHERE forecast IS NOT NULL"
