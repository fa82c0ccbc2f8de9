"""DuckDB SQL for the snapshots, each computed over all runs in a single query."""

from gridloom.sources.current_sql import (
    EXTRACT_RUNS,
    FINITE_MEASURES,
    FORECAST_RUNS,
    ORIGIN_FLAG,
    SERVICE_FORECASTS,
    MEASURE_COLUMNS,
    UNIQUE_ID,
    format_measures,
)


def _build_versions_query(
    source_query: str, runs_relation: str, tracked_column: str
) -> str:
    """Build a query that derives SCD Type 2 versions from each run's rows.

    A version opens when the previous run has no row with the same key and value, and closes at the first
    later run that has none.
    """
    match_condition = f"""
    other.parent = s.parent AND other.subba = s.subba AND other.period = s.period
    AND other.{tracked_column} IS NOT DISTINCT FROM s.{tracked_column}
    """
    return f"""
    WITH runs AS (
        SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS run_before FROM (SELECT DISTINCT run_at FROM {runs_relation})
    ), delivered_rows AS MATERIALIZED (
        SELECT * FROM ({source_query}) JOIN runs USING (run_at)
    )
    SELECT s.* EXCLUDE (run_at, run_before), s.run_at AS valid_from, (
        SELECT min(later.run_at) FROM runs later
        WHERE later.run_at > s.run_at
          AND NOT EXISTS (SELECT 1 FROM delivered_rows other WHERE other.run_at = later.run_at AND {match_condition})
    ) AS valid_to
    FROM delivered_rows s
    WHERE NOT EXISTS (SELECT 1 FROM delivered_rows other WHERE other.run_at = s.run_before AND {match_condition})
    """


_HISTORY_BY_RUN = f"""
SELECT parent, {UNIQUE_ID}, period, subba, subba_name, parent_name, timezone, electricity_value_gwh,
       {MEASURE_COLUMNS}, run_at
FROM ({EXTRACT_RUNS})
ASOF LEFT JOIN (SELECT parent, period, {FINITE_MEASURES}, fetched_at AS run_at FROM weather_daily)
USING (parent, period, run_at)
"""

_SCAFFOLD_BY_RUN = f"""
SELECT parent, {UNIQUE_ID}, period, subba, {MEASURE_COLUMNS}, run_at
FROM ({FORECAST_RUNS})
JOIN (SELECT parent, subba, min(fetched_at) AS first_seen FROM electricity_daily GROUP BY ALL) USING (parent)
WHERE first_seen <= run_at
"""

_MART_BY_RUN = f"""
SELECT parent, {UNIQUE_ID}, period, subba, electricity_value_gwh, lower_bound, upper_bound,
       {ORIGIN_FLAG} AS actual_predicted_flag, run_at
FROM (({EXTRACT_RUNS}) UNION ALL BY NAME (SELECT *, forecast AS electricity_value_gwh FROM ({SERVICE_FORECASTS})))
QUALIFY row_number() OVER (PARTITION BY parent, subba, period, run_at ORDER BY ts NULLS FIRST, series) = 1
"""

_VALUES_BY_RUN = (
    f"SELECT parent, subba, period, electricity_value_gwh, run_at FROM ({EXTRACT_RUNS})"
)
_MART_RUNS = "(SELECT run_at FROM electricity_extracts UNION SELECT run_at FROM service_forecasts)"

HISTORY_VERSIONS = _build_versions_query(
    _HISTORY_BY_RUN, "electricity_extracts", "electricity_value_gwh"
)
SCAFFOLD_VERSIONS = _build_versions_query(
    _SCAFFOLD_BY_RUN, "weather_forecasts", "period"
)
MART_VERSIONS = _build_versions_query(_MART_BY_RUN, _MART_RUNS, "electricity_value_gwh")

VALUES_AS_OF = f"""
SELECT * FROM (
    SELECT unnest(['2024-12-05 12:00:00', '2024-12-10 20:40:00', '2024-12-31 00:00:00'])::TIMESTAMP AS as_of, *
    FROM ({_build_versions_query(_VALUES_BY_RUN, "electricity_extracts", "electricity_value_gwh")})
)
WHERE valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
"""

WEATHER_REVISIONS = f"""
WITH revisions AS (
    SELECT * FROM ({FORECAST_RUNS})
    WINDOW by_run AS (PARTITION BY parent, period ORDER BY run_at)
    QUALIFY row_number() OVER by_run = 1 OR {format_measures("{m} IS DISTINCT FROM lag({m}) OVER by_run", " OR ")}
)
SELECT parent, period, (row_number() OVER by_version)::INT AS version, {MEASURE_COLUMNS},
       run_at AS valid_from, lead(run_at) OVER by_version AS valid_to
FROM revisions WINDOW by_version AS (PARTITION BY parent, period ORDER BY run_at)
"""

LATEST_CHANGE_SET = f"""
WITH aged AS (
    SELECT * FROM ({EXTRACT_RUNS})
    JOIN (SELECT DISTINCT run_at, dense_rank() OVER (ORDER BY run_at DESC) AS age FROM electricity_extracts)
    USING (run_at)
)
SELECT parent, subba, period, o.electricity_value_gwh AS old_gwh, n.electricity_value_gwh AS new_gwh,
       CASE WHEN o.age IS NULL THEN 'insert' WHEN n.age IS NULL THEN 'delete'
            WHEN old_gwh IS DISTINCT FROM new_gwh THEN 'update' ELSE 'same' END AS change
FROM (SELECT * FROM aged WHERE age = 2) o FULL JOIN (SELECT * FROM aged WHERE age = 1) n USING (parent, subba, period)
"""
