"""Data quality checks and reports on missing, duplicate, late-arriving or anomalous data in the feeds.

Pass any report with a `passed` column to `gridloom.operators.checks.require_passed` to raise on failed checks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.columns import PARENT_DAY_KEY, SERIES_DAY_KEY
from gridloom.functions.calendar import GRID_ZONE_NAME, local_day
from gridloom.operators.checks import not_null_report, valid_period_report
from gridloom.operators.days import Days
from gridloom.operators.hourly import aggregate_daily_totals
from gridloom.operators.unions import union_all
from gridloom.reports import faults, feeds
from gridloom.sources import current
from gridloom.sources.tables import read_table


def check_history_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per parent, that every history key has a valid date before snapshots and training run."""
    return valid_period_report(read_table(spark, data_dir, "electricity_daily"))


def check_union_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per parent, that the union has no null periods. Predictions without a weather forecast fail this check."""
    return not_null_report(current.read_union(spark, data_dir), "period")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the raw tables, which would cause join fan-out.

    For weather forecasts, only each parent's latest run is checked.
    """
    electricity, weather, forecasts = (
        read_table(spark, data_dir, table)
        for table in ("electricity_daily", "weather_daily", "weather_forecasts")
    )
    run_counts = feeds.count_rows_per_landing(forecasts, PARENT_DAY_KEY, "run_at")
    latest_run_counts = run_counts.withColumn(
        "newest", F.max("landed").over(Window.partitionBy("parent"))
    ).filter("landed = newest")
    reports = [
        feeds.find_duplicate_keys(
            "electricity_daily",
            feeds.count_rows_per_landing(electricity, SERIES_DAY_KEY, "fetched_at"),
        ),
        feeds.find_duplicate_keys(
            "weather_daily",
            feeds.count_rows_per_landing(weather, PARENT_DAY_KEY, "fetched_at"),
        ),
        feeds.find_duplicate_keys(
            "weather_forecasts", latest_run_counts.drop("newest")
        ),
    ]
    return union_all(reports).select(
        "table_name", *SERIES_DAY_KEY, "row_count", "landings"
    )


def actual_predicted_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the mart, typically days that have both an actual and a prediction.

    IDs are unique within the history, so it is only read for days that have predictions.
    """
    predicted_days = current.read_predicted_days(spark, data_dir, newest_only=True)
    return feeds.find_duplicate_ids(current.read_union(spark, data_dir, predicted_days))


def sub_area_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sub-area with its current name, number of distinct names and date range."""
    return feeds.build_series_directory(
        read_table(spark, data_dir, "electricity_daily")
    )


def restatement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per parent and month, the number of late or restated daily readings and the size of the revisions."""
    return feeds.summarize_restatements(
        read_table(spark, data_dir, "electricity_daily")
    )


def reconcile_hourly_with_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily readings reported in Pacific time against summed hourly readings, with a 2% tolerance."""
    days = Days.of(
        read_table(spark, data_dir, "electricity_hourly"), local_day("period")
    )
    readings = current.read_readings(spark, data_dir, "timezone", days=days).filter(
        F.col("timezone") == GRID_ZONE_NAME
    )
    return feeds.reconciled(
        aggregate_daily_totals(current.read_hourly_readings(spark, data_dir)), readings
    )


def load_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges with missing load values within each series, which a daily model must handle."""
    return faults.find_load_gaps(current.read_readings(spark, data_dir))


def fill_weather_gaps(
    spark: SparkSession, data_dir: str, *, longest_hole: int = 7
) -> DataFrame:
    """Interpolate short gaps in each historical weather measure so those days can still be used for training."""
    return faults.interpolate_weather_gaps(
        current.read_weather(spark, data_dir), longest_hole
    )


def load_outlier_days(
    spark: SparkSession, data_dir: str, *, reach_days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Flag load outliers against a centered rolling median, such as zeros, sign errors and spikes."""
    return faults.detect_outliers(
        current.read_loads(spark, data_dir), reach_days, factor
    )
