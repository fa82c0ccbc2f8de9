"""DuckDB SQL for the backtest steps that do not require a fitted model."""

from gridloom.sources.current_sql import LOADS, MEASURE_COLUMNS, build_history_query

_FETCHED_BY_FIRST_RUN = "fetched_at <= (SELECT min(run_at) FROM service_forecasts)"

DAYS_KNOWN_AT_FIRST_RUN = f"""
SELECT parent, subba, electricity_value_gwh AS gwh, {MEASURE_COLUMNS} FROM ({build_history_query(_FETCHED_BY_FIRST_RUN)})
"""

SEASONAL_NAIVE_ERRORS = f"""
WITH loads AS (
    SELECT *, period > max(period) OVER (PARTITION BY parent, subba) - 28 AS held_out FROM ({LOADS})
), paired AS (
    SELECT l.parent, l.subba, l.held_out, l.gwh AS y, w.gwh AS f, abs(l.gwh - w.gwh) AS e
    FROM loads l JOIN loads w ON w.parent = l.parent AND w.subba = l.subba AND w.period = l.period - 7
)
SELECT parent, subba, count(*) AS pairs, avg(e) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
       avg(e / nullif(abs(y), 0)) AS mape, avg(2 * e / nullif(abs(y) + abs(f), 0)) AS smape,
       avg(e) / nullif(any_value(earlier_mae), 0) AS mase
FROM paired
LEFT JOIN (SELECT parent, subba, avg(e) AS earlier_mae FROM paired WHERE NOT held_out GROUP BY ALL)
USING (parent, subba)
WHERE held_out GROUP BY parent, subba
"""
