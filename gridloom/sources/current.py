"""Readers for the cleaned, deduplicated and commonly joined views of the landing tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.columns import (
    BOUND_COLUMNS,
    WEATHER_MEASURES,
    PREDICTION_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
)
from gridloom.functions.calendar import NO_RUN, day_of, lead_days
from gridloom.functions.values import all_not_null
from gridloom.operators import cleaning, marts
from gridloom.operators.days import ALL_DAYS, Days
from gridloom.operators.latest import get_latest_by_key, filter_latest_run
from gridloom.operators.layout import (
    SERIES_BUCKET_COLUMN,
    BUCKET_COLUMN,
    Layout,
    MonthLayout,
    SeriesLayout,
)
from gridloom.sources.tables import read_table


def read_layout(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> MonthLayout:
    """Return the partition layout for joining electricity and weather records on the given days."""
    daily_tables = (
        read_table(spark, data_dir, f"{feed}_daily")
        for feed in ("electricity", "weather")
    )
    return MonthLayout.of(*map(days.keep, daily_tables))


def read_readings(
    spark: SparkSession,
    data_dir: str,
    *details: str,
    days: Days = ALL_DAYS,
    layout: Layout | None = None,
) -> DataFrame:
    """Read the latest electricity record per series and day, with `value` and the extra columns in `details`."""
    records = days.keep(read_table(spark, data_dir, "electricity_daily"))
    return cleaning.get_latest_readings(records, *details, layout=layout)


def read_loads(
    spark: SparkSession,
    data_dir: str,
    days: Days = ALL_DAYS,
    layout: Layout | None = None,
) -> DataFrame:
    """Read `parent`, `subba`, `period` and `gwh` for each day whose latest record has a value."""
    return cleaning.loads(read_readings(spark, data_dir, days=days, layout=layout))


def read_weather(
    spark: SparkSession,
    data_dir: str,
    days: Days = ALL_DAYS,
    layout: Layout | None = None,
) -> DataFrame:
    """Read the latest historical weather record per parent and day."""
    return cleaning.get_latest_weather(
        days.keep(read_table(spark, data_dir, "weather_daily")), layout
    )


def read_loads_with_weather(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    layout = read_layout(spark, data_dir, days)
    return marts.join_weather(
        read_loads(spark, data_dir, days, layout),
        read_weather(spark, data_dir, days, layout),
    )


def read_training_days(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Read the days that have a load and all six weather measures."""
    return read_loads_with_weather(spark, data_dir, days).filter(
        all_not_null(WEATHER_MEASURES)
    )


def read_sub_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all distinct series keys in the electricity feed, including those without valid records."""
    return (
        read_table(spark, data_dir, "electricity_daily").select(*SERIES_KEY).distinct()
    )


def read_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest record per series and hour."""
    return get_latest_by_key(
        read_table(spark, data_dir, "electricity_hourly"), SERIES_DAY_KEY
    )


def read_forecast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily rows of each parent's latest weather forecast."""
    return cleaning.get_latest_forecast_days(
        read_table(spark, data_dir, "weather_forecasts")
    )


def read_service_forecasts(
    spark: SparkSession, data_dir: str, newest_only: bool = False
) -> DataFrame:
    """Read deduplicated predictions from the external forecast service, for all runs or only the latest."""
    return _read_raw_service_forecasts(spark, data_dir, newest_only).dropDuplicates(
        list(PREDICTION_KEY)
    )


def read_issued_predictions(
    spark: SparkSession, data_dir: str, newest_only: bool = False
) -> DataFrame:
    """Read the service's non-null predictions with their series, day and `lead_days`."""
    predictions = cleaning.add_prediction_keys(
        read_service_forecasts(spark, data_dir, newest_only)
    )
    return predictions.filter(F.col("forecast").isNotNull()).withColumn(
        "lead_days", lead_days()
    )


def read_predicted_days(
    spark: SparkSession, data_dir: str, newest_only: bool = False, earlier_by: int = 0
) -> Days:
    """Return the days covered by the service's predictions, shifted back by `earlier_by` days."""
    return Days.of(
        _read_raw_service_forecasts(spark, data_dir, newest_only),
        F.date_sub(day_of("ts"), earlier_by),
    )


def read_history(
    spark: SparkSession, data_dir: str, *details: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Read the latest electricity records in GWh, with the columns in `details`, joined to daily weather.

    The result is partitioned by month, so it can be written by date without repartitioning.
    """
    layout = read_layout(spark, data_dir, days)
    readings = read_readings(spark, data_dir, *details, days=days, layout=layout)
    return marts.build_joined_history(
        readings, read_weather(spark, data_dir, days, layout)
    )


def read_history_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of `read_history` partitioned by `series_slot`, so per-series fitting needs no extra shuffle."""
    layout = SeriesLayout.of(
        *(
            read_table(spark, data_dir, f"{feed}_daily")
            for feed in ("electricity", "weather")
        )
    )
    readings, weather = (
        reader(spark, data_dir, layout=layout)
        for reader in (read_readings, read_weather)
    )
    return marts.build_joined_history(
        readings, weather, keep_slot=True
    ).withColumnRenamed(BUCKET_COLUMN, SERIES_BUCKET_COLUMN)


def read_scaffold(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_scaffold(
        read_sub_areas(spark, data_dir), read_forecast_days(spark, data_dir)
    )


def read_matched_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the service's latest predictions joined to their scaffold rows."""
    latest_predictions = read_service_forecasts(spark, data_dir, newest_only=True)
    return marts.join_predictions_to_scaffold(
        latest_predictions, read_scaffold(spark, data_dir)
    )


def read_union(spark: SparkSession, data_dir: str, days: Days = ALL_DAYS) -> DataFrame:
    """Read the deduplicated union of the joined history for `days` and all of the service's latest predictions."""
    # Only predictions with null bounds can duplicate an actual. If there are none, no history is read for deduplication.
    predictions_without_bounds = cleaning.add_prediction_keys(
        _read_raw_service_forecasts(spark, data_dir, True)
    ).filter(F.coalesce(*BOUND_COLUMNS).isNull())
    candidate_days = Days.of(predictions_without_bounds) if days == ALL_DAYS else days
    candidate_actuals = read_history(spark, data_dir, days=candidate_days)
    predictions = marts.deduplicate_predictions(
        read_matched_predictions(spark, data_dir), candidate_actuals
    )
    return marts.union_history_and_predictions(
        read_history(spark, data_dir, days=days), predictions
    )


def read_landing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `fetched_at` timestamp of every electricity and weather response."""
    electricity, weather = (
        read_table(spark, data_dir, f"{feed}_responses")
        for feed in ("electricity", "weather")
    )
    return electricity.select("fetched_at").union(weather.select("fetched_at"))


def read_typed_landing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing time of every typed load, historical weather and weather forecast record as `fetched_at`."""
    loads, weather = (
        read_table(spark, data_dir, f"{feed}_daily")
        for feed in ("electricity", "weather")
    )
    forecasts = read_table(spark, data_dir, "weather_forecasts")
    return (
        loads.select("fetched_at")
        .union(weather.select("fetched_at"))
        .union(forecasts.select("run_at"))
    )


def read_latest_landing_time(spark: SparkSession, data_dir: str) -> datetime:
    return (
        read_landing_times(spark, data_dir).agg(F.max("fetched_at")).first()[0]
        or NO_RUN
    )


def _read_raw_service_forecasts(
    spark: SparkSession, data_dir: str, newest_only: bool
) -> DataFrame:
    forecasts = read_table(spark, data_dir, "service_forecasts")
    return filter_latest_run(forecasts) if newest_only else forecasts
