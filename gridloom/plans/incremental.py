"""Incremental updates of stored tables, avoiding full reloads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.columns import (
    DESCRIPTION_COLUMNS,
    GWH_COLUMN,
    WEATHER_MEASURES,
    SERIES_DAY_KEY,
)
from gridloom.functions.calendar import day_of, timestamp_ntz_literal, midnight
from gridloom.functions.values import any_of, is_distinct_from, finite_or_null, to_gwh
from gridloom.operators import cleaning
from gridloom.operators.checks import extract_report
from gridloom.operators.days import Days
from gridloom.operators.joins import join_skewed_lookup
from gridloom.operators.latest import get_latest_by_key
from gridloom.operators.layout import MonthLayout, get_bucket_columns
from gridloom.operators.marts import join_weather
from gridloom.sources.tables import read_table
from gridloom.storage.dated import DatePartitionedTable
from gridloom.storage.runs import RowCountTracker
from gridloom.storage.scratch import create_scratch_warehouse
from gridloom.storage.warehouse import Release, Warehouse

DEFAULT_CUTOFF = datetime(2024, 12, 1)

READINGS = DatePartitionedTable("electricity_readings")
HISTORY = DatePartitionedTable("incremental_history")
HISTORY_CHANGES = "incremental_history_changes"
PUBLISHED_EXTRACTS = "published_extracts"
EXTRACT_CHECKS = "extract_checks"

_EXTRACT_KEY = ("parent", "run_at")
_READING_COLUMNS = (
    *SERIES_DAY_KEY,
    *DESCRIPTION_COLUMNS,
    "value",
    "value_units",
    "fetched_at",
)
_HISTORY_COLUMNS = (*SERIES_DAY_KEY, GWH_COLUMN, *WEATHER_MEASURES)


def upsert_electricity_readings(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    since: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert the readings ingested since the last call, keeping the latest record for each key.

    If the table does not exist, it is initialized from the records fetched before `since`. The `action` column shows
    how records fetched at or after `since` affected each key. `since` does not filter the input, so missed runs and
    late-arriving files are still processed.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    records = read_table(spark, data_dir, "electricity_daily")
    if READINGS.name not in warehouse.tables():
        _merge_readings(warehouse, _filter_fetched_before(records, since))
    _merge_readings(warehouse, records)
    action = (
        F.when(F.col("first_fetched_at") >= timestamp_ntz_literal(since), "inserted")
        .when(F.col("fetched_at") >= timestamp_ntz_literal(since), "updated")
        .otherwise("kept")
    )
    return warehouse.read(READINGS.name).select(
        *_READING_COLUMNS, action.alias("action")
    )


def refresh_history_incrementally(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    since: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Update the history with the load and weather data ingested since the last call, and return the changed rows.

    If the history table does not exist, it is initialized from the records fetched before `since`.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    records, weather = (
        read_table(spark, data_dir, table)
        for table in ("electricity_daily", "weather_daily")
    )
    if HISTORY.name not in warehouse.tables():
        _initialize_history(
            warehouse,
            _filter_fetched_before(records, since),
            _filter_fetched_before(weather, since),
        )

    with warehouse.release() as release:
        new_records, new_weather = _consume_new_history_inputs(
            release, records, weather
        )
        affected_days = Days.of(
            cleaning.filter_valid_periods(new_records)
            .select("period")
            .union(new_weather.select("period"))
        )
        latest_weather = cleaning.get_latest_weather(affected_days.keep(weather))
        changes = _find_changed_rows(
            HISTORY.stored_on(warehouse, affected_days),
            _get_readings_in_gwh(new_records),
            latest_weather,
        )
        logged_changes = release.append(HISTORY_CHANGES, changes).rows
        changed_days = Days.of(logged_changes)
        unchanged_rows = HISTORY.stored_on(warehouse, changed_days).join(
            logged_changes, list(SERIES_DAY_KEY), "left_anti"
        )
        HISTORY.rewrite(
            release,
            changed_days,
            unchanged_rows.unionByName(logged_changes.drop("change")),
        )
    return logged_changes


def publish_checked_extracts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage and validate new extracts, then publish the latest valid extract for each parent.

    If an extract has invalid dates or duplicate keys, its parent keeps the last valid extract and other parents are
    not blocked. A run is revalidated when more of its rows arrive. Returns all validation results to date, each with
    the run that was live after that check.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    extracts = read_table(spark, data_dir, "electricity_extracts")
    tracker = RowCountTracker(PUBLISHED_EXTRACTS, extracts, F.col("run_at"))
    previous_checks = warehouse.find(EXTRACT_CHECKS)
    if previous_checks is None or tracker.first_unseen(warehouse):
        with warehouse.release() as release:
            _validate_and_publish(
                release, extracts, tracker.from_first_unseen(warehouse), previous_checks
            )
            tracker.record(release)

    cumulative_window = Window.partitionBy("parent").orderBy("run_at")
    live_run_columns = {
        name: F.last(F.when(F.col("published"), F.col(column)), ignorenulls=True).over(
            cumulative_window
        )
        for name, column in {"live_run_at": "run_at", "live_rows": "row_count"}.items()
    }
    return warehouse.read(EXTRACT_CHECKS).withColumns(live_run_columns)


def _validate_and_publish(
    release: Release, extracts: DataFrame, is_pending: Column, earlier: DataFrame | None
) -> None:
    def get_live_runs(checks: DataFrame) -> DataFrame:
        return get_latest_by_key(
            checks.filter("published").select(*_EXTRACT_KEY, "row_count"),
            ["parent"],
            ["run_at"],
        )

    def get_rows_for_runs(runs: DataFrame, df: DataFrame) -> DataFrame:
        # Only invalid extracts have duplicates, but deduplicate first so they don't skew the join that filters them out.
        candidates = df.filter(
            F.col("run_at") >= runs.select(F.min("run_at")).scalar()
        ).distinct()
        return join_skewed_lookup(candidates, runs, _EXTRACT_KEY, "left_semi")

    staged = release.stage("staged_extracts", extracts.filter(is_pending)).rows
    if earlier is None:
        live_rows = get_rows_for_runs(
            get_live_runs(release.replace(EXTRACT_CHECKS, extract_report(staged)).rows),
            staged,
        )
    else:
        checks = get_latest_by_key(
            extract_report(staged).unionByName(earlier), _EXTRACT_KEY, ["row_count"]
        )
        old_runs = get_live_runs(earlier)
        new_runs = get_live_runs(release.replace(EXTRACT_CHECKS, checks).rows)
        retained_rows = join_skewed_lookup(
            release.warehouse.read(PUBLISHED_EXTRACTS),
            new_runs.intersect(old_runs),
            _EXTRACT_KEY,
            "left_semi",
        )
        # Late-arriving rows can invalidate a live extract. The previous valid extract is then not in the staged data.
        live_rows = retained_rows.unionByName(
            get_rows_for_runs(
                new_runs.subtract(old_runs),
                staged.unionByName(extracts.filter(~is_pending)),
            )
        )
    release.replace(PUBLISHED_EXTRACTS, live_rows)


def _merge_readings(warehouse: Warehouse, records: DataFrame) -> None:
    with warehouse.release() as release:
        readings = cleaning.filter_valid_periods(
            _consume_new_rows(release, READINGS.name, records)
        ).withColumn("value", finite_or_null("value"))
        incoming = readings.select(
            *_READING_COLUMNS, F.col("fetched_at").alias("first_fetched_at")
        )
        READINGS.upsert(
            release,
            Days.of(incoming),
            incoming,
            SERIES_DAY_KEY,
            first_fetched_at=F.min("first_fetched_at"),
        )


def _initialize_history(
    warehouse: Warehouse, records: DataFrame, weather: DataFrame
) -> None:
    with warehouse.release() as release:
        records, weather = _consume_new_history_inputs(release, records, weather)
        layout = MonthLayout.of(records, weather)
        history = join_weather(
            _get_readings_in_gwh(records, layout),
            cleaning.get_latest_weather(weather, layout),
        )
        HISTORY.rewrite(
            release,
            Days.of(cleaning.filter_valid_periods(records)),
            history,
            in_months=True,
        )


def _consume_new_rows(release: Release, name: str, source_df: DataFrame) -> DataFrame:
    """Return all rows from the earliest fetch date with new data onward, and mark them as processed in the release."""
    tracker = RowCountTracker(name, source_df, midnight(day_of("fetched_at")))
    tracker.record(release)
    return source_df.filter(tracker.from_first_unseen(release.warehouse))


def _consume_new_history_inputs(
    release: Release, records: DataFrame, weather: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return _consume_new_rows(
        release, f"{HISTORY.name}.loads", records
    ), _consume_new_rows(release, f"{HISTORY.name}.weather", weather)


def _filter_fetched_before(records: DataFrame, cutoff: datetime) -> DataFrame:
    return records.filter(F.col("fetched_at") < timestamp_ntz_literal(cutoff))


def _get_readings_in_gwh(
    records: DataFrame, layout: MonthLayout | None = None
) -> DataFrame:
    readings = cleaning.get_latest_readings(records, layout=layout)
    return readings.select(
        *SERIES_DAY_KEY,
        to_gwh("value").alias(GWH_COLUMN),
        *get_bucket_columns(readings),
    )


def _find_changed_rows(
    stored_history: DataFrame, new_loads: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the history rows inserted or updated by new loads or the latest weather, with the type in `change`."""
    old, new = F.col("old"), F.col("new")
    joined = stored_history.select(
        *SERIES_DAY_KEY, F.struct(GWH_COLUMN, *WEATHER_MEASURES).alias("old")
    ).join(
        new_loads.select(*SERIES_DAY_KEY, F.struct(GWH_COLUMN).alias("new")),
        list(SERIES_DAY_KEY),
        "full",
    )
    load_differs = is_distinct_from(old[GWH_COLUMN], GWH_COLUMN)
    weather_differs = any_of(
        is_distinct_from(old[measure], measure) for measure in WEATHER_MEASURES
    )
    change_type = (
        F.when(old.isNull(), "new")
        .when(load_differs & weather_differs, "both")
        .when(load_differs, "load")
        .when(weather_differs, "weather")
    )
    updated_history = join_weather(
        joined.withColumn(GWH_COLUMN, F.nvl2(new, new[GWH_COLUMN], old[GWH_COLUMN])),
        weather,
    )
    return updated_history.select(
        *_HISTORY_COLUMNS, change_type.alias("change")
    ).filter(F.col("change").isNotNull())
