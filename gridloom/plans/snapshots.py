"""SCD Type 2 snapshots of the daily full extracts, weather forecasts and predictions.

Each job is idempotent: it merges only the runs that are not yet in its stored snapshot. If rows arrive late
for an already merged run, that run and all later ones are reprocessed.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.columns import (
    BOUND_COLUMNS,
    DESCRIPTION_COLUMNS,
    GWH_COLUMN,
    WEATHER_MEASURES,
    PARENT_DAY_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
    VALIDITY_COLUMNS,
)
from gridloom.functions.calendar import NO_RUN, timestamp_ntz_literal, lead_days
from gridloom.functions.labels import origin_flag
from gridloom.functions.values import is_distinct_from, finite_columns, unique_id
from gridloom.operators import cleaning, marts
from gridloom.operators.days import Days
from gridloom.operators.joins import fan_out_join, join_skewed_lookup
from gridloom.operators.latest import get_earliest_by_key, get_latest_run_at
from gridloom.operators.versions import (
    VersionRule,
    as_of,
    classify_change,
    merge_versions,
    build_run_intervals,
)
from gridloom.sources.tables import read_table
from gridloom.storage.runs import (
    RowCountTracker,
    batch_runs,
    is_finished,
    filter_to_runs,
)
from gridloom.storage.scratch import run_concurrently, create_scratch_warehouse
from gridloom.storage.snapshots import Snapshot
from gridloom.storage.warehouse import Release, Warehouse, compact_partitions

# Within a parent, `unique_id` is equivalent to the day and sub-area, which are cheaper sort keys than the ID string.
VALUE_CHANGES = VersionRule(SERIES_DAY_KEY, compared=(GWH_COLUMN,))
DAY_CHANGES = VersionRule(SERIES_DAY_KEY, compared=("period",))

EXTRACT_HISTORY = Snapshot("extract_history_versions", VALUE_CHANGES)
EXTRACT_VALUES = Snapshot("extract_value_versions", VALUE_CHANGES)
SCAFFOLD = Snapshot("scaffold_versions", DAY_CHANGES)
SERVICE_MART = Snapshot("service_mart_versions", VALUE_CHANGES)
WEATHER_REVISIONS = Snapshot(
    "forecast_weather_versions",
    VersionRule(PARENT_DAY_KEY, WEATHER_MEASURES, close_vanished=False),
)

AS_OF_TIMESTAMPS = (
    datetime(2024, 12, 5, 12),
    datetime(2024, 12, 10, 20, 40),
    datetime(2024, 12, 31),
)

_RUN_KEY = (*SERIES_DAY_KEY, "run_at")
_PRECEDENCE_COLUMNS = ("ts", "series")


def snapshot_joined_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot the joined history from the daily extracts.

    A version is closed only when its load changes or is deleted. Names and weather keep the values they had
    when the version was opened.
    """
    extracts = read_table(spark, data_dir, "electricity_extracts")
    weather = read_table(spark, data_dir, "weather_daily").withColumns(
        finite_columns(WEATHER_MEASURES)
    )

    def build_intervals(runs: Sequence[datetime]) -> DataFrame:
        cleaned = cleaning.clean_extracts(
            filter_to_runs(extracts, runs), *DESCRIPTION_COLUMNS
        )
        loads = build_run_intervals(cleaned.distinct(), runs)
        if len(runs) > 1:
            # Most loads are unchanged from the previous run. Merge them first to shrink the weather join.
            loads = merge_versions(loads, VALUE_CHANGES)
        joined = marts.join_weather_as_of_runs(
            loads, Days.of(cleaned).keep(weather), runs
        )
        return joined.select(
            "parent",
            unique_id(),
            "period",
            "subba",
            *DESCRIPTION_COLUMNS,
            GWH_COLUMN,
            *WEATHER_MEASURES,
            *VALIDITY_COLUMNS,
        )

    quarantined = {"undated": cleaning.filter_invalid_dates(extracts)}
    return _merge_pending_runs(
        warehouse or create_scratch_warehouse(spark),
        EXTRACT_HISTORY,
        extracts,
        build_intervals,
        quarantined,
    )


def snapshot_forecast_scaffold(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot the forecast scaffold, tracking only inserted and deleted days. Each version keeps its initial weather."""
    forecasts = read_table(spark, data_dir, "weather_forecasts")
    records = read_table(spark, data_dir, "electricity_daily")
    sub_areas = records.groupBy(*SERIES_KEY).agg(F.min("fetched_at").alias("known_at"))

    def build_intervals(runs: Sequence[datetime]) -> DataFrame:
        forecast_intervals = _build_intervals_for_runs(
            cleaning.deduplicate_forecast_runs(forecasts), runs
        )
        joined = fan_out_join(
            sub_areas,
            forecast_intervals,
            where=F.col("known_at") <= F.col("valid_from"),
        )
        return joined.select(
            "parent",
            unique_id(),
            "period",
            "subba",
            *WEATHER_MEASURES,
            *VALIDITY_COLUMNS,
        )

    return _merge_pending_runs(
        warehouse or create_scratch_warehouse(spark),
        SCAFFOLD,
        forecasts,
        build_intervals,
    )


def snapshot_final_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot the mart's values, recording how predictions are revised and then replaced by actuals.

    If a run has several values for a series and day, the actual takes precedence, followed by the prediction
    that sorts first by timestamp and series string. Superseded predictions are quarantined.
    """
    extracts = read_table(spark, data_dir, "electricity_extracts")
    service_forecasts = read_table(spark, data_dir, "service_forecasts")
    predictions = cleaning.add_prediction_keys(service_forecasts).withColumnRenamed(
        "forecast", GWH_COLUMN
    )
    # Actuals have null `ts` and `series`, so they sort before every prediction.
    candidates = cleaning.clean_extracts(extracts).unionByName(
        predictions, allowMissingColumns=True
    )
    deduplicated = get_earliest_by_key(candidates, _RUN_KEY, _PRECEDENCE_COLUMNS)

    mart = deduplicated.select(
        "parent",
        unique_id(),
        "period",
        "subba",
        GWH_COLUMN,
        *BOUND_COLUMNS,
        origin_flag(),
        "run_at",
    )
    quarantined = {
        "undated": cleaning.filter_invalid_dates(extracts),
        "displaced": _find_superseded_predictions(predictions, deduplicated),
    }
    runs = extracts.select("run_at").union(service_forecasts.select("run_at"))
    return _merge_pending_runs(
        warehouse or create_scratch_warehouse(spark),
        SERVICE_MART,
        runs,
        partial(_build_intervals_for_runs, mart),
        quarantined,
    )


def snapshot_weather_revisions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot the weather forecasts, adding a version whenever any measure is revised."""
    forecasts = read_table(spark, data_dir, "weather_forecasts")
    build_intervals = partial(
        _build_intervals_for_runs, cleaning.deduplicate_forecast_runs(forecasts)
    )
    history = _merge_pending_runs(
        warehouse or create_scratch_warehouse(spark),
        WEATHER_REVISIONS,
        forecasts,
        build_intervals,
    )
    version = F.row_number().over(
        Window.partitionBy(*PARENT_DAY_KEY).orderBy("valid_from")
    )
    return history.select(
        *PARENT_DAY_KEY, version.alias("version"), *WEATHER_MEASURES, *VALIDITY_COLUMNS
    )


def snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    moments: Sequence[datetime] = AS_OF_TIMESTAMPS,
) -> DataFrame:
    """Update the snapshot of extract values and return the values as of each timestamp in `moments`."""
    extracts = read_table(spark, data_dir, "electricity_extracts")
    build_intervals = partial(
        _build_intervals_for_runs, cleaning.clean_extracts(extracts).distinct()
    )
    return as_of(
        _merge_pending_runs(
            warehouse or create_scratch_warehouse(spark),
            EXTRACT_VALUES,
            extracts,
            build_intervals,
        ),
        moments,
    )


def extract_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two latest extracts and classify each key as inserted, updated, deleted or unchanged."""
    extracts = read_table(spark, data_dir, "electricity_extracts")
    last_two_runs = (
        extracts.select("run_at").distinct().orderBy(F.desc("run_at")).limit(2)
    )
    cleaned = cleaning.clean_extracts(
        extracts.filter(
            F.col("run_at") >= last_two_runs.select(F.min("run_at")).scalar()
        )
    )
    is_new, gwh = F.col("is_new"), F.col(GWH_COLUMN)
    old_gwh = F.max(F.when(~is_new, gwh))
    new_gwh = F.max(F.when(is_new, gwh))
    change_type = classify_change(
        F.bool_or(~is_new), F.bool_or(is_new), old_gwh, new_gwh
    )
    return (
        cleaned.withColumn("is_new", F.col("run_at") == get_latest_run_at(extracts))
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            old_gwh.alias("old_gwh"),
            new_gwh.alias("new_gwh"),
            change_type.alias("change"),
        )
    )


def _build_intervals_for_runs(rows: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    return build_run_intervals(filter_to_runs(rows, runs), runs)


def _find_superseded_predictions(
    predictions: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Return the predictions superseded by a higher-precedence row for the same series, day and run."""
    candidates = deduplicated.filter(
        lead_days() >= predictions.select(F.min(lead_days())).scalar()
    )
    winners = candidates.select(
        *_RUN_KEY, F.struct(*_PRECEDENCE_COLUMNS).alias("winner")
    )
    return join_skewed_lookup(
        predictions.distinct(),
        winners,
        _RUN_KEY,
        "left_semi",
        is_distinct_from(F.struct(*_PRECEDENCE_COLUMNS), "winner"),
    )


def _merge_pending_runs(
    warehouse: Warehouse,
    snapshot: Snapshot,
    source: DataFrame,
    spans: Callable[[Sequence[datetime]], DataFrame],
    quarantined: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Merge the pending runs of `source` into the snapshot and return its full history.

    `spans` builds the rows and their validity intervals for a batch of runs. Each entry of `quarantined` is
    written to a table named `<snapshot name>_<key>`.
    """
    tracker = RowCountTracker(snapshot.name, source, F.col("run_at"))
    first_unprocessed_run = tracker.first_unseen(warehouse) or datetime.max
    pending_runs = [
        run
        for run in tracker.moments()
        if run >= first_unprocessed_run
        or not is_finished(warehouse, snapshot.name, run)
    ]
    for runs in batch_runs(
        pending_runs
        if snapshot.name in warehouse.tables()
        else pending_runs or [NO_RUN]
    ):
        is_rerun = is_finished(warehouse, snapshot.name, runs[0])
        with warehouse.release() as release:
            quarantine_tasks = [
                partial(
                    _quarantine_rows,
                    release,
                    f"{snapshot.name}_{reason}",
                    rows,
                    runs,
                    is_rerun,
                )
                for reason, rows in (quarantined or {}).items()
            ]
            merge = snapshot.redo if is_rerun else snapshot.merge
            run_concurrently(
                warehouse.spark,
                partial(merge, release, spans(runs), runs),
                *quarantine_tasks,
            )
            tracker.record(release)
    return warehouse.read(snapshot.name)


def _quarantine_rows(
    release: Release, table: str, rows: DataFrame, runs: Sequence[datetime], again: bool
) -> None:
    if again:
        release.replace(
            table,
            release.warehouse.read(table).filter(
                F.col("run_at") < timestamp_ntz_literal(runs[0])
            ),
        )
    release.append(table, compact_partitions(filter_to_runs(rows, runs)))
