"""DuckDB SQL that reproduces the result of each incremental job with a full recomputation."""

from gridloom.sources.current_sql import (
    READINGS,
    MEASURE_COLUMNS,
    format_measures,
    build_history_query,
    parse_iso_date,
    build_readings_query,
)

_BEFORE_CUTOFF = "fetched_at < TIMESTAMP '2024-12-01'"

MERGED_READINGS = f"""
SELECT parent, subba, period, n.subba_name, n.parent_name, n.timezone, n.value, n.value_units, n.fetched_at,
       CASE WHEN o.fetched_at IS NULL THEN 'inserted' WHEN n.fetched_at > o.fetched_at THEN 'updated'
            ELSE 'kept' END AS action
FROM ({READINGS}) n LEFT JOIN ({build_readings_query(_BEFORE_CUTOFF)}) o USING (parent, subba, period)
"""

HISTORY_CHANGES = f"""
WITH compared AS (
    SELECT n.*, o.unique_id IS NULL AS is_new,
           n.electricity_value_gwh IS DISTINCT FROM o.electricity_value_gwh AS load_differs,
           {format_measures("n.{m} IS DISTINCT FROM o.{m}", " OR ")} AS weather_differs
    FROM ({build_history_query()}) n LEFT JOIN ({build_history_query(_BEFORE_CUTOFF)}) o USING (parent, subba, period)
)
SELECT parent, subba, period, electricity_value_gwh, {MEASURE_COLUMNS},
       CASE WHEN is_new THEN 'new' WHEN NOT weather_differs THEN 'load' WHEN NOT load_differs THEN 'weather'
            ELSE 'both' END AS change
FROM compared WHERE is_new OR load_differs OR weather_differs
"""

EXTRACT_CHECKS = f"""
WITH copies AS (
    SELECT parent, run_at, {parse_iso_date("period")} IS NOT NULL AS dated,
           row_number() OVER (PARTITION BY parent, run_at, subba, period) AS occurrence
    FROM electricity_extracts
), checks AS (
    SELECT parent, run_at, count(*) AS row_count, count(*) FILTER (NOT dated) AS bad_periods,
           count(*) FILTER (dated AND occurrence = 2) AS duplicate_keys,
           bad_periods = 0 AND duplicate_keys = 0 AS published
    FROM copies GROUP BY parent, run_at
)
SELECT c.*, live.run_at AS live_run_at, live.row_count AS live_rows
FROM checks c
ASOF LEFT JOIN (SELECT * FROM checks WHERE published) live ON c.parent = live.parent AND c.run_at >= live.run_at
"""
