"""Derived tables maintained incrementally from streams of typed records."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.columns import (
    GWH_COLUMN,
    WEATHER_MEASURES,
    PARENT_DAY_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
)
from gridloom.forecasting import baselines
from gridloom.functions.calendar import NO_RUN, timestamp_ntz_literal, local_day
from gridloom.functions.values import finite_or_null, finite_columns, to_gwh, unique_id
from gridloom.operators import cleaning
from gridloom.operators.days import Days
from gridloom.operators.hourly import find_daily_peaks
from gridloom.operators.joins import fan_out_join
from gridloom.operators.latest import get_latest_by_key
from gridloom.operators.layout import MonthLayout, get_day_grouping_key, apply_layout
from gridloom.operators.marts import join_weather
from gridloom.operators.versions import build_change_log, build_run_intervals
from gridloom.sources.current import read_loads_with_weather
from gridloom.sources.tables import stream_table
from gridloom.storage.dated import DatePartitionedTable
from gridloom.storage.runs import batch_runs
from gridloom.storage.scratch import create_scratch_warehouse
from gridloom.storage.warehouse import Release, Warehouse
from gridloom.streaming.runner import (
    process_exactly_once,
    multiplex_streams,
    demultiplex_batch,
)

HISTORY = DatePartitionedTable("live_history")
HISTORY_WEATHER = DatePartitionedTable("live_history_weather")
HOURLY_READINGS = DatePartitionedTable(
    "live_hourly_readings", day="local_day", part_per_day=True
)
DAILY_PEAKS = DatePartitionedTable("live_daily_peaks", part_per_day=True)
SCORED_FORECASTS = DatePartitionedTable("scored_weather_forecasts")
LINEAR_MODELS = "temperature_line_models"
LINEAR_PREDICTIONS = "temperature_line_predictions"
CHANGE_LOG = "extract_change_log"
RECEIVED_EXTRACTS = "received_extracts"

_FIRST_UNLOGGED_RUN_KEY = f"{CHANGE_LOG}.first_unlogged"


def stream_joined_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the joined history. A day's load and weather records may arrive in either order."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    records = cleaning.filter_valid_periods(
        stream_table(spark, data_dir, "electricity_daily", files_per_batch)
    )
    streams = multiplex_streams(
        loads=records.select(
            *SERIES_DAY_KEY,
            to_gwh(finite_or_null("value")).alias(GWH_COLUMN),
            "fetched_at",
        ),
        weather=stream_table(
            spark, data_dir, "weather_daily", files_per_batch
        ).withColumns(finite_columns(WEATHER_MEASURES)),
    )
    process_exactly_once(warehouse, "joined_history", streams, _update_history)
    return warehouse.read(HISTORY.name).select(
        *SERIES_DAY_KEY, GWH_COLUMN, *WEATHER_MEASURES, unique_id()
    )


def stream_parent_daily_peaks(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each parent's daily total and peak hour, handling late and restated hourly readings."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    hourly = stream_table(spark, data_dir, "electricity_hourly", files_per_batch)
    process_exactly_once(
        warehouse,
        "daily_peaks",
        hourly.withColumn("local_day", local_day("period")),
        _update_daily_peaks,
    )
    return warehouse.read(DAILY_PEAKS.name)


def stream_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Build a change log of inserts, updates and deletes by diffing full snapshots as they arrive.

    A run may span several micro-batches, so rows are partitioned by run and diffed after all available data is
    ingested. If late rows arrive for an already logged run, the log is rebuilt from that run onward.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    extracts = stream_table(spark, data_dir, "electricity_extracts", files_per_batch)
    process_exactly_once(
        warehouse,
        RECEIVED_EXTRACTS,
        extracts.select(*SERIES_DAY_KEY, "value", "run_at"),
        _ingest_extracts,
    )
    received_runs = list(
        map(datetime.fromisoformat, warehouse.parts(RECEIVED_EXTRACTS))
    )
    first_unlogged = warehouse.mark(_FIRST_UNLOGGED_RUN_KEY)
    pending_runs = [
        run
        for run in received_runs
        if first_unlogged and run >= datetime.fromisoformat(first_unlogged)
    ]
    for runs in batch_runs(
        pending_runs if CHANGE_LOG in warehouse.tables() else pending_runs or [NO_RUN]
    ):
        runs_to_diff = [run for run in received_runs if run < runs[0]][-1:] + runs
        snapshots = cleaning.clean_extracts(
            warehouse.read(RECEIVED_EXTRACTS, _format_run_partitions(runs_to_diff))
        ).distinct()
        changes = build_change_log(
            build_run_intervals(
                snapshots.withColumnRenamed(GWH_COLUMN, "gwh"), runs_to_diff
            ),
            SERIES_DAY_KEY,
            "gwh",
        )
        with warehouse.release() as release:
            batch_changes = changes.filter(
                F.col("run_at") >= timestamp_ntz_literal(runs[0])
            )
            release.replace_parts(
                CHANGE_LOG,
                batch_changes,
                _run_partition_column(),
                _format_run_partitions(runs),
            )
            release.mark(
                _FIRST_UNLOGGED_RUN_KEY,
                min(
                    _format_run_partitions(
                        run for run in pending_runs if run > runs[-1]
                    ),
                    default=None,
                ),
            )
    return warehouse.read(CHANGE_LOG)


def stream_score_weather_forecasts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Predict each sub-area's load as weather forecasts arrive, using pre-fitted linear regressions on temperature."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    if LINEAR_MODELS not in warehouse.tables():
        warehouse.replace(
            LINEAR_MODELS,
            baselines.fit_linear(read_loads_with_weather(spark, data_dir)),
        )
    forecasts = stream_table(spark, data_dir, "weather_forecasts", files_per_batch)
    valid_forecasts = forecasts.filter(
        finite_or_null("avg_temperature").isNotNull()
    ).select(*PARENT_DAY_KEY, "run_at", "avg_temperature")
    process_exactly_once(
        warehouse, "score_weather_forecasts", valid_forecasts, _score_forecasts
    )
    return warehouse.read(LINEAR_PREDICTIONS)


def _run_partition_column() -> Column:
    """Return a run's partition value: its timestamp in ISO 8601 basic format, which sorts lexicographically."""
    seconds = F.translate(
        F.substring(F.col("run_at").cast("string"), 1, 19), " -:", "T"
    )
    return F.concat(
        seconds,
        F.lit("."),
        F.rpad(F.substring(F.col("run_at").cast("string"), 21, 6), 6, "0"),
    )


def _format_run_partitions(runs: Iterable[datetime]) -> list[str]:
    return [f"{run:%Y%m%dT%H%M%S.%f}" for run in runs]


def _ingest_extracts(release: Release, batch: DataFrame) -> None:
    earliest_run = release.append(
        RECEIVED_EXTRACTS,
        batch,
        _run_partition_column(),
        first=F.min(_run_partition_column()),
    ).metrics["first"]
    release.mark(
        _FIRST_UNLOGGED_RUN_KEY,
        min(
            filter(
                None, [earliest_run, release.warehouse.mark(_FIRST_UNLOGGED_RUN_KEY)]
            ),
            default=None,
        ),
    )


def _update_history(release: Release, batch: DataFrame) -> None:
    affected_days = Days.of(batch, F.coalesce("loads.period", "weather.period"))
    weather = HISTORY_WEATHER.upsert(
        release, affected_days, demultiplex_batch(batch, "weather"), PARENT_DAY_KEY
    )
    candidate_loads = HISTORY.stored_with(
        release.warehouse, affected_days, demultiplex_batch(batch, "loads")
    )
    layout = MonthLayout.of(candidate_loads, weather)
    partitioned_loads = apply_layout(candidate_loads, layout)
    latest_loads = get_latest_by_key(
        partitioned_loads, get_day_grouping_key(partitioned_loads, SERIES_DAY_KEY)
    )
    HISTORY.rewrite(
        release,
        affected_days,
        join_weather(latest_loads, layout.deal(weather)),
        in_months=True,
    )


def _update_daily_peaks(release: Release, batch: DataFrame) -> None:
    affected_days = HOURLY_READINGS.days_of(batch)
    readings = HOURLY_READINGS.upsert(
        release, affected_days, batch, [*SERIES_DAY_KEY, "local_day"]
    )
    DAILY_PEAKS.rewrite(release, affected_days, find_daily_peaks(readings))


def _score_forecasts(release: Release, batch: DataFrame) -> None:
    new_forecasts = SCORED_FORECASTS.add_unseen(
        release, Days.of(batch), batch, [*PARENT_DAY_KEY, "run_at"]
    )
    joined = fan_out_join(release.warehouse.read(LINEAR_MODELS), new_forecasts)
    release.append(
        LINEAR_PREDICTIONS,
        joined.select(
            *SERIES_KEY,
            "run_at",
            "period",
            baselines.linear_prediction().alias("forecast"),
        ),
    )
