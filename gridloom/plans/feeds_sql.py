"""DuckDB SQL for the results of the jobs that load and audit the feeds."""

from gridloom.sources.current_sql import (
    HOURLY_READINGS,
    READINGS,
    MEASURE_COLUMNS,
    finite_or_null,
    parse_iso_date,
)

_JSON_BODY = "CASE WHEN json_valid(body) THEN body::JSON END"

_VALIDATED_ELECTRICITY = f"""
SELECT *, CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
               WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
               WHEN json_type(document, '$.response.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
               ELSE 'ok' END AS verdict
FROM (SELECT *, {_JSON_BODY} AS document FROM electricity_responses)
"""

_VALIDATED_RECORDS = f"""
WITH elements AS (
    SELECT response_id, fetched_at, parent, timezone,
           unnest(records) AS element, (generate_subscripts(records, 1) - 1)::INT AS position
    FROM (SELECT *, json_extract(document, '$.response.data[*]') AS records FROM ({_VALIDATED_ELECTRICITY}))
    WHERE verdict = 'ok'
), texts AS (
    SELECT *, element ->> 'period' AS period, element ->> 'subba' AS subba, element ->> 'subba-name' AS subba_name,
           element ->> 'parent-name' AS parent_name, element ->> 'value-units' AS value_units,
           element ->> 'value' AS value_text, element ->> 'parent' AS own_parent, element ->> 'timezone' AS own_timezone
    FROM elements
), typed AS (
    SELECT *, {parse_iso_date("period")} AS day,
           CASE WHEN regexp_full_match(value_text, '[-+.0-9eE]+')
                THEN {finite_or_null("try_cast(value_text AS DOUBLE)")} END AS value
    FROM texts
)
SELECT *, CASE WHEN day IS NULL THEN 'bad_period'
               WHEN subba IS NULL THEN 'no_subba'
               WHEN value IS NULL AND value_text <> 'NaN' THEN 'bad_value'
               WHEN own_parent IS DISTINCT FROM parent OR own_timezone IS DISTINCT FROM timezone THEN 'other_facet'
               WHEN day < DATE '2022-01-01' OR day > fetched_at::DATE THEN 'out_of_range' END AS reason
FROM typed
"""

_VALIDATED_WEATHER = f"""
WITH documents AS (
    SELECT *, {_JSON_BODY} AS document FROM weather_responses
), arrays AS (
    SELECT *, json_extract(document, [
        '$.daily.time', '$.daily.temperature_2m_min', '$.daily.temperature_2m_max',
        '$.daily.precipitation_sum', '$.daily.snowfall_sum', '$.daily.windspeed_10m_max'
    ]) AS six
    FROM documents
), entries AS (
    SELECT *, json_extract_string(six[1], '$[*]') AS days, [json_extract(one, '$[*]') FOR one IN six[2:]] AS measures
    FROM arrays
)
SELECT *, CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
               WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
               WHEN json_type(document, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
               WHEN len([one FOR one IN six IF json_type(one) = 'ARRAY']) < 6 THEN 'missing_array'
               WHEN list_unique([json_array_length(one) FOR one IN six]) > 1 THEN 'uneven_arrays'
               WHEN len([one FOR one IN days IF {parse_iso_date("one")} IS NULL]) > 0
                 OR len([one FOR one IN flatten(measures)
                         IF json_type(one) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')]) > 0 THEN 'bad_entry'
               ELSE 'ok' END AS verdict
FROM entries
"""


def _build_weather_days_query(responses_query: str) -> str:
    return f"""
    WITH places AS (
        SELECT parent, fetched_at, response_id, generate_subscripts(days, 1) AS position,
               try_cast(unnest(days) AS DATE) AS period,
               try_cast(unnest(measures[1]) AS DOUBLE) AS min_temperature,
               try_cast(unnest(measures[2]) AS DOUBLE) AS max_temperature,
               try_cast(unnest(measures[3]) AS DOUBLE) AS precipitation_sum,
               try_cast(unnest(measures[4]) AS DOUBLE) AS snowfall_sum,
               try_cast(unnest(measures[5]) AS DOUBLE) AS windspeed_10m_max
        FROM ({responses_query})
    )
    SELECT parent, period, {MEASURE_COLUMNS}, response_id
    FROM (SELECT *, (min_temperature + max_temperature) / 2 AS avg_temperature FROM places)
    QUALIFY row_number() OVER (
        PARTITION BY parent, period ORDER BY fetched_at DESC, response_id DESC, position DESC
    ) = 1
    """


ELECTRICITY_RECORDS = f"""
SELECT response_id, position, period, subba, subba_name, parent, parent_name, timezone, value, value_units, fetched_at
FROM ({_VALIDATED_RECORDS}) WHERE reason IS NULL
"""

REJECTED_RECORDS = f"""
SELECT response_id, position, reason, period, subba FROM ({_VALIDATED_RECORDS}) WHERE reason IS NOT NULL
"""

ELECTRICITY_VERDICTS = f"""
SELECT response_id, parent, verdict,
       CASE WHEN verdict = 'ok' THEN json_array_length(document, '$.response.data')::INT END AS record_count
FROM ({_VALIDATED_ELECTRICITY})
"""

WEATHER_VERDICTS = f"""
SELECT response_id, parent, feed, verdict, CASE WHEN verdict = 'ok' THEN len(days)::INT END AS day_count
FROM ({_VALIDATED_WEATHER})
"""

PAST_WEATHER = _build_weather_days_query(
    f"SELECT * FROM ({_VALIDATED_WEATHER}) WHERE verdict = 'ok' AND feed = 'archive'"
)

FORECAST_WEATHER = _build_weather_days_query(f"""
    SELECT * FROM ({_VALIDATED_WEATHER}) WHERE verdict = 'ok' AND feed = 'forecast'
    QUALIFY row_number() OVER (PARTITION BY parent ORDER BY fetched_at DESC, response_id DESC) = 1
""")

LATEST_CAPPED_ROWS = f"""
SELECT parent, subba, period, value,
       (row_number() OVER (PARTITION BY parent ORDER BY period DESC, subba))::INT AS row_rank,
       greatest(count(*) OVER (PARTITION BY parent) - 10000, 0) AS dropped_rows
FROM ({READINGS})
WHERE timezone = 'Pacific' AND period BETWEEN DATE '2022-01-01' AND DATE '2024-12-15'
QUALIFY row_rank <= 10000
"""

DAILY_TOTALS = f"""
SELECT parent, subba, local_day AS period, sum(value) AS value, count(*)::INT AS hours,
       ((epoch(timezone('America/Los_Angeles', (local_day + 1)::TIMESTAMP))
         - epoch(timezone('America/Los_Angeles', local_day::TIMESTAMP))) / 3600)::INT AS expected_hours,
       count(*) = expected_hours AS complete
FROM ({HOURLY_READINGS}) GROUP BY parent, subba, local_day
"""
