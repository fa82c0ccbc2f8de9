"""Clean and deduplicate raw records, which may be repeated, restated or invalid, to one row per key.

Codes are always compared exactly: `Z1`, `z1` and `Z1 ` are three different sub-areas.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.columns import (
    BOUND_COLUMNS,
    GWH_COLUMN,
    WEATHER_MEASURES,
    PARENT_DAY_KEY,
    SERIES_DAY_KEY,
)
from gridloom.functions.calendar import day_of, parse_iso_date, lead_days
from gridloom.functions.values import (
    finite_or_null,
    finite_columns,
    to_gwh,
    unquote_series_code,
)
from gridloom.operators.latest import get_latest_by_key
from gridloom.operators.layout import (
    Layout,
    get_day_grouping_key,
    apply_layout,
    get_bucket_columns,
)


def filter_valid_periods(records: DataFrame) -> DataFrame:
    """Keep records whose `period` string is a valid date and cast `period` to a date."""
    return records.filter(parse_iso_date("period").isNotNull()).withColumn(
        "period", F.col("period").try_cast("date")
    )


def filter_invalid_dates(records: DataFrame) -> DataFrame:
    """Return the records that `filter_valid_periods` rejects."""
    return records.filter(parse_iso_date("period").isNull())


def get_latest_readings(
    records: DataFrame, *extra_cols: str, layout: Layout | None = None
) -> DataFrame:
    """Return `value` and `extra_cols` from the most recently fetched electricity record per series and day.

    A newer null replaces an older value.
    """
    valid_df = filter_valid_periods(records).select(
        *SERIES_DAY_KEY,
        finite_or_null("value").alias("value"),
        *extra_cols,
        "fetched_at"
    )
    partitioned_df = apply_layout(valid_df, layout)
    return get_latest_by_key(
        partitioned_df, get_day_grouping_key(partitioned_df, SERIES_DAY_KEY)
    ).drop("fetched_at")


def loads(readings: DataFrame) -> DataFrame:
    """Drop readings with a null value and convert the rest to `gwh`."""
    non_null_df = readings.filter(F.col("value").isNotNull())
    return non_null_df.select(
        *SERIES_DAY_KEY, to_gwh("value").alias("gwh"), *get_bucket_columns(readings)
    )


def get_latest_weather(records: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return the most recently fetched weather per parent and day."""
    partitioned_df = apply_layout(
        records.select(*PARENT_DAY_KEY, *WEATHER_MEASURES, "fetched_at"), layout
    )
    return (
        get_latest_by_key(partitioned_df, get_day_grouping_key(partitioned_df))
        .withColumns(finite_columns(WEATHER_MEASURES))
        .drop("fetched_at")
    )


def deduplicate_forecast_runs(forecasts: DataFrame) -> DataFrame:
    """Deduplicate weather forecasts to one row per parent, day and run."""
    return forecasts.dropDuplicates([*PARENT_DAY_KEY, "run_at"]).withColumns(
        finite_columns(WEATHER_MEASURES)
    )


def get_latest_forecast_days(forecasts: DataFrame) -> DataFrame:
    """Return the days in each parent's latest weather forecast run, with `lead_days` counted from the run date."""
    is_latest_run = F.col("run_at") == F.max("run_at").over(
        Window.partitionBy("parent")
    )
    return (
        get_latest_by_key(forecasts, PARENT_DAY_KEY, ["run_at"])
        .withColumn("is_newest", is_latest_run)
        .filter("is_newest")
        .withColumns(finite_columns(WEATHER_MEASURES))
        .select(*PARENT_DAY_KEY, *WEATHER_MEASURES, lead_days().alias("lead_days"))
    )


def clean_extracts(extracts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return consumption in GWh and `extra_cols` for full-extract rows with a valid date. Duplicates are kept."""
    return filter_valid_periods(extracts).select(
        *SERIES_DAY_KEY,
        *extra_cols,
        to_gwh(finite_or_null("value")).alias(GWH_COLUMN),
        "run_at"
    )


def add_prediction_keys(predictions: DataFrame) -> DataFrame:
    """Add `subba` and `period` to a forecast table, derived from its quoted series code and timestamp."""
    key_cols = {"subba": unquote_series_code("series"), "period": day_of("ts")}
    return predictions.withColumns(
        key_cols | finite_columns(["forecast", *BOUND_COLUMNS])
    )
