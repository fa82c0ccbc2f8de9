"""Backfill the daily job's snapshots, training log and feed failure outcomes for past days.

Consecutive daily runs see nearly the same rows. The replay therefore processes each row once, with a validity
interval covering the runs that saw it, and batches many days through the daily job's steps. Only the models are
refitted for every run, from a single shuffled copy of their series.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.columns import (
    BOUND_COLUMNS,
    GWH_COLUMN,
    WEATHER_MEASURES,
    PARENT_DAY_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
    VALIDITY_COLUMNS,
)
from gridloom.forecasting import demand_model
from gridloom.functions.calendar import NO_RUN, day_of
from gridloom.functions.values import all_not_null, unique_id
from gridloom.operators import marts
from gridloom.operators.days import Days
from gridloom.operators.joins import join_skewed_lookup, join_overlapping_intervals
from gridloom.operators.layout import MonthLayout, apply_layout
from gridloom.operators.unions import union_all
from gridloom.operators.versions import (
    in_force,
    build_landing_intervals,
    build_run_intervals,
)
from gridloom.plans.refresh import (
    HISTORY_SNAPSHOT,
    MART_SNAPSHOT,
    MODELS,
    SCAFFOLD_SNAPSHOT,
    SNAPSHOTS,
)
from gridloom.reports import feed_health
from gridloom.sources import weather_feed
from gridloom.sources.current import read_landing_times
from gridloom.sources.landing import (
    REJECTED_ELECTRICITY_RESPONSES,
    REJECTED_WEATHER_RESPONSES,
    LandingWriter,
)
from gridloom.sources.responses import ENTRY_ORDER, RESPONSE_ORDER
from gridloom.sources.tables import read_table
from gridloom.storage import names
from gridloom.storage.runs import mark_finished, iter_pending_run_batches
from gridloom.storage.scratch import run_concurrently, create_scratch_warehouse
from gridloom.storage.warehouse import Release, Warehouse

GATED_PREFIX = "gated_"

_REPORT_COLUMNS = (
    "parent",
    "unique_id",
    "period",
    "subba",
    GWH_COLUMN,
    *BOUND_COLUMNS,
    *WEATHER_MEASURES,
    "actual_predicted_flag",
    *VALIDITY_COLUMNS,
)


def replay_daily_refreshes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    runs_per_pass: int = 31,
) -> DataFrame:
    """Replay the daily job for each day on which responses landed, and return the versions of all three snapshots.

    Each day's run time is its latest landing time. The result matches running `daily_refresh` on each of those
    days. Days already in the snapshots are skipped, and progress is published every `runs_per_pass` days.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    records, weather = _parse_and_store_feeds(warehouse, data_dir)
    for runs in iter_pending_run_batches(
        warehouse, MART_SNAPSHOT.name, _read_daily_runs(spark, data_dir), runs_per_pass
    ):
        with warehouse.release() as release:
            _replay_runs(release, records, weather, runs)

    histories = (
        warehouse.read(snapshot.name).withColumn("snapshot", F.lit(snapshot.name))
        for snapshot in SNAPSHOTS
    )
    return union_all(histories).select("snapshot", *_REPORT_COLUMNS)


def log_training_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    runs_per_pass: int = 31,
) -> DataFrame:
    """Backfill the daily job's holdout accuracy log for every day on which responses landed, and return the log.

    Each run's models are evaluated on the last 28 training days of each series, as of that run.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    records, weather = _parse_and_store_feeds(warehouse, data_dir)
    for runs in iter_pending_run_batches(
        warehouse, MODELS.training_log, _read_daily_runs(spark, data_dir), runs_per_pass
    ):
        fits = demand_model.fit_per_run(
            _select_training_days(_history(records, weather, runs)), runs, tested=True
        )
        with warehouse.release() as release:
            MODELS.log(release, fits, runs)
            mark_finished(release, MODELS.training_log, runs[-1])
    return warehouse.read(MODELS.training_log)


def stop_on_failed_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish each parent's history and scaffold as of its last day without a failed feed, and return all daily outcomes.

    A feed fails on a day if it has responses but none is valid. A failure blocks only the affected parent, which
    catches up on its next successful day. Failures are published as `failed_feeds`. With `strict`, failures on the
    latest day also raise `CheckFailed`, after the other parents' tables have been published.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    runs = sorted(
        row.run_at for row in _read_daily_runs(spark, data_dir).collect()
    ) or [NO_RUN]
    records, weather = _parse_and_store_feeds(
        warehouse, data_dir, GATED_PREFIX, may_be_empty=True
    )
    call_log = feed_health.build_call_log(
        *(
            read_table(spark, data_dir, f"{feed}_responses")
            for feed in ("electricity", "weather")
        ),
        *(
            warehouse.read(GATED_PREFIX + table)
            for table in (REJECTED_ELECTRICITY_RESPONSES, REJECTED_WEATHER_RESPONSES)
        ),
    )
    with warehouse.release() as release:
        history, scaffold = _stage_inputs(release, records, weather, runs)
        outcomes = release.replace(
            "feed_outcomes",
            feed_health.summarize_run_outcomes(call_log, history, scaffold, runs),
        ).rows
        last_successful_runs = (
            outcomes.filter("published")
            .groupBy("parent")
            .agg(F.max("run_at").alias("live_at"))
        )

        def publish(table: str, intervals: DataFrame) -> None:
            rows = join_skewed_lookup(
                intervals,
                last_successful_runs,
                ["parent"],
                "left_semi",
                in_force(F.col("live_at")),
            ).drop("lead_days", *VALIDITY_COLUMNS)
            if (existing := warehouse.find(GATED_PREFIX + table)) is not None:
                rows = rows.unionByName(
                    join_skewed_lookup(
                        existing, last_successful_runs, ["parent"], "left_anti"
                    )
                )
            release.replace(GATED_PREFIX + table, rows)

        run_concurrently(
            spark,
            lambda: publish(names.JOINED_HISTORY, history),
            lambda: publish(names.SCAFFOLD, scaffold),
        )
        failures = release.replace("failed_feeds", feed_health.failures(outcomes)).rows
    if strict:
        feed_health.raise_on_failures(
            failures.filter(F.col("run_date") == runs[-1].date())
        )
    return outcomes.drop("run_at")


def _parse_and_store_feeds(
    warehouse: Warehouse, data_dir: str, prefix: str = "", may_be_empty: bool = False
) -> list[DataFrame]:
    """Store and return the valid electricity records and weather responses, and quarantine the rejected ones."""
    spark = warehouse.spark
    with warehouse.release() as release:
        writer = LandingWriter(release, prefix, may_be_empty=may_be_empty)
        return run_concurrently(
            spark,
            lambda: writer.electricity(
                read_table(spark, data_dir, "electricity_responses")
            ),
            lambda: writer.weather(read_table(spark, data_dir, "weather_responses")),
        )


def _read_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_landing_times(spark, data_dir)
        .groupBy(day_of("fetched_at"))
        .agg(F.max("fetched_at").alias("run_at"))
    )


def _stage_inputs(
    release: Release, records: DataFrame, weather: DataFrame, runs: Sequence[datetime]
) -> list:
    return run_concurrently(
        release.warehouse.spark,
        lambda: release.stage(
            "replayed_history", _history(records, weather, runs)
        ).rows,
        lambda: release.stage(
            "replayed_scaffold", _build_scaffold_intervals(records, weather, runs)
        ).rows,
    )


def _select_training_days(history: DataFrame) -> DataFrame:
    return marts.select_valid_loads(history).filter(all_not_null(WEATHER_MEASURES))


def _replay_runs(
    release: Release, records: DataFrame, weather: DataFrame, runs: Sequence[datetime]
) -> None:
    history, scaffold = _stage_inputs(release, records, weather, runs)
    layout = MonthLayout.of(history, scaffold)
    run_concurrently(
        release.warehouse.spark,
        lambda: MART_SNAPSHOT.merge(
            release, _build_mart_intervals(history, scaffold, runs), runs, layout
        ),
        lambda: HISTORY_SNAPSHOT.merge(release, history, runs, layout),
        lambda: SCAFFOLD_SNAPSHOT.merge(release, scaffold.drop("lead_days"), runs),
    )


def _history(
    records: DataFrame, weather: DataFrame, runs: Sequence[datetime]
) -> DataFrame:
    records = records.withColumn("period", day_of("period"))
    daily_weather = weather_feed.explode_daily_arrays(
        weather_feed.past_responses(weather)
    )
    layout = MonthLayout.of(records, daily_weather)
    partitioned_records = apply_layout(
        records, layout, [*SERIES_DAY_KEY, "fetched_at"], ENTRY_ORDER
    )
    readings = build_landing_intervals(
        partitioned_records, runs, SERIES_DAY_KEY, ENTRY_ORDER
    )
    joined = marts.join_weather_as_of_runs(
        marts.add_gwh_and_id(readings), daily_weather, runs, ENTRY_ORDER, layout
    )
    return joined.select(*marts.HISTORY_COLUMNS, *VALIDITY_COLUMNS)


def _build_scaffold_intervals(
    records: DataFrame, weather: DataFrame, runs: Sequence[datetime]
) -> DataFrame:
    sub_areas = build_landing_intervals(
        records.groupBy(*SERIES_KEY).agg(F.min("fetched_at").alias("fetched_at")),
        runs,
        SERIES_KEY,
    )
    forecasts = build_landing_intervals(
        weather_feed.forecast_responses(weather), runs, ["parent"], RESPONSE_ORDER
    )
    joined = join_overlapping_intervals(
        sub_areas,
        weather_feed.extract_forecast_days(forecasts, *VALIDITY_COLUMNS),
        ["parent"],
    )
    return joined.select(
        *PARENT_DAY_KEY,
        *WEATHER_MEASURES,
        "subba",
        unique_id(),
        "lead_days",
        *VALIDITY_COLUMNS,
    )


def _build_mart_intervals(
    history: DataFrame, scaffold: DataFrame, runs: Sequence[datetime]
) -> DataFrame:
    """Union the actuals with each run's predictions for days that had no actual yet, and add category labels."""
    models = build_run_intervals(
        demand_model.fitted(
            demand_model.fit_per_run(_select_training_days(history), runs)
        ),
        runs,
    )
    scoring_inputs = join_overlapping_intervals(scaffold, models, SERIES_KEY)
    predictions = demand_model.with_prediction(scoring_inputs).withColumnRenamed(
        "forecast", GWH_COLUMN
    )
    reported_days = (
        Days.of(scaffold)
        .keep(history)
        .select(*SERIES_DAY_KEY, F.col("valid_from").alias("reported_at"))
    )
    predictions_without_actuals = join_skewed_lookup(
        predictions,
        reported_days,
        SERIES_DAY_KEY,
        "left_anti",
        F.col("reported_at") <= F.col("valid_from"),
    )
    mart = marts.add_category_labels(
        marts.union_history_and_predictions(
            history, predictions_without_actuals, *VALIDITY_COLUMNS
        )
    )
    return mart.select(*mart.drop(*VALIDITY_COLUMNS).columns, *VALIDITY_COLUMNS)
