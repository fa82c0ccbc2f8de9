"""Aggregate hourly readings by local calendar day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.columns import SERIES_KEY
from gridloom.functions.calendar import GRID_ZONE, hours_in_local_day, local_day
from gridloom.functions.values import finite_or_null


def aggregate_daily_totals(readings: DataFrame, timezone: str = GRID_ZONE) -> DataFrame:
    """Sum MWh per series and local day, and flag whether every hour of the day has a reading."""
    return (
        _filter_finite_values(readings)
        .groupBy(*SERIES_KEY, local_day("period", timezone).alias("period"))
        .agg(F.sum("value").alias("value"), F.count("*").cast("int").alias("hours"))
        .withColumn("expected_hours", hours_in_local_day("period", timezone))
        .withColumn("complete", F.col("hours") == F.col("expected_hours"))
    )


def find_daily_peaks(readings: DataFrame, timezone: str = GRID_ZONE) -> DataFrame:
    """Return the total and peak hour per parent and local day. Ties at kWh precision go to the earliest hour."""
    hourly_totals = (
        _filter_finite_values(readings)
        .groupBy("parent", F.col("period").alias("peak_hour"))
        .agg(F.count("*").alias("readings"), F.sum("value").alias("peak_mwh"))
    )
    peak = F.min(F.struct(-F.round("peak_mwh", 3), "peak_hour", "peak_mwh"))
    return hourly_totals.groupBy(
        "parent", local_day("peak_hour", timezone).alias("period")
    ).agg(
        F.sum("readings").alias("readings"),
        F.sum("peak_mwh").alias("total_mwh"),
        peak.peak_hour.alias("peak_hour"),
        peak.peak_mwh.alias("peak_mwh"),
    )


def _filter_finite_values(readings: DataFrame) -> DataFrame:
    return readings.filter(finite_or_null("value").isNotNull())
