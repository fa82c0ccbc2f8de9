"""Data marts for the dashboard: joined history, forecast scaffold, their union and its category labels."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.columns import (
    BOUND_COLUMNS,
    GWH_COLUMN,
    WEATHER_MEASURES,
    PARENT_DAY_KEY,
    SERIES_DAY_KEY,
    VALIDITY_COLUMNS,
)
from gridloom.functions.calendar import timestamp_ntz_literal
from gridloom.functions.labels import (
    DEFAULT_WEATHER_THRESHOLDS,
    WeatherThresholds,
    origin_flag,
)
from gridloom.functions.values import all_of, to_gwh, unique_id
from gridloom.operators.cleaning import add_prediction_keys
from gridloom.operators.days import Days
from gridloom.operators.joins import (
    join_skewed_lookup,
    join_overlapping_intervals,
    hint_shuffle_join,
)
from gridloom.operators.layout import (
    BUCKET_COLUMN,
    MonthLayout,
    get_day_grouping_key,
    apply_layout,
    get_bucket_columns,
)
from gridloom.operators.unions import union_all
from gridloom.operators.versions import build_landing_intervals

HISTORY_COLUMNS = (
    "period",
    "subba",
    "subba_name",
    "parent",
    "parent_name",
    "timezone",
    GWH_COLUMN,
    *WEATHER_MEASURES,
    "unique_id",
)
UNION_COLUMNS = (
    "parent",
    "period",
    GWH_COLUMN,
    "subba",
    *WEATHER_MEASURES,
    *BOUND_COLUMNS,
    "unique_id",
)


def join_weather(
    df: DataFrame, weather: DataFrame, keep_slot: bool = False
) -> DataFrame:
    """Left join weather on parent and day. Unmatched rows get null measures.

    Weather is not broadcast: it grows with the data and compresses so well that 10 MB holds millions of rows.
    Inputs bucketed by the same layout are joined within their buckets. Set `keep_slot` to retain the bucket column.
    """
    if BUCKET_COLUMN in df.columns and BUCKET_COLUMN in weather.columns:
        join_key = get_day_grouping_key(df)
        joined_df = df.join(
            hint_shuffle_join(weather.select(*join_key, *WEATHER_MEASURES)),
            join_key,
            "left",
        )
        return joined_df.select(
            *(df if keep_slot else df.drop(BUCKET_COLUMN)).columns, *WEATHER_MEASURES
        )
    return join_skewed_lookup(
        df,
        hint_shuffle_join(weather.select(*PARENT_DAY_KEY, *WEATHER_MEASURES)),
        PARENT_DAY_KEY,
        "left",
    )


def join_weather_as_of_runs(
    intervals: DataFrame,
    raw_weather: DataFrame,
    runs: Sequence[datetime],
    order_by: Sequence[str] = ("fetched_at",),
    layout: MonthLayout | None = None,
) -> DataFrame:
    """Join validity intervals to the weather available as of each run, splitting them when a newer record arrives.

    `layout` is the layout used to partition `intervals`, if any.
    """
    # A null placeholder dated before the real records covers runs that precede a day's first weather record.
    placeholders = raw_weather.filter(
        F.col("fetched_at") > timestamp_ntz_literal(runs[0])
    ).select(*PARENT_DAY_KEY)
    records = union_all(
        [
            raw_weather,
            placeholders.withColumn("fetched_at", timestamp_ntz_literal(datetime.min)),
        ]
    )
    weather = build_landing_intervals(
        apply_layout(records, layout, [*PARENT_DAY_KEY, "fetched_at"], order_by),
        runs,
        PARENT_DAY_KEY,
        order_by,
    )
    join_key = [*get_bucket_columns(weather), *PARENT_DAY_KEY]
    return join_overlapping_intervals(
        intervals,
        hint_shuffle_join(
            weather.select(*join_key, *WEATHER_MEASURES, *VALIDITY_COLUMNS)
        ),
        join_key,
        "left",
    ).drop(BUCKET_COLUMN)


def build_joined_history(
    readings: DataFrame, weather: DataFrame, keep_slot: bool = False
) -> DataFrame:
    """Convert each reading to GWh and add its unique ID and that day's weather."""
    return join_weather(add_gwh_and_id(readings), weather, keep_slot)


def add_gwh_and_id(readings: DataFrame) -> DataFrame:
    """Convert each reading to GWh and add its unique ID."""
    return readings.select("*", to_gwh("value").alias(GWH_COLUMN), unique_id()).drop(
        "value"
    )


def select_valid_loads(history: DataFrame) -> DataFrame:
    """Keep joined history rows with a non-null load, renamed to `gwh` as reports and models expect."""
    return history.filter(F.col(GWH_COLUMN).isNotNull()).withColumnRenamed(
        GWH_COLUMN, "gwh"
    )


def build_scaffold(sub_areas: DataFrame, forecast_days: DataFrame) -> DataFrame:
    """Build the rows to predict by joining each sub-area to its parent's few forecast days."""
    return join_skewed_lookup(sub_areas, forecast_days, ["parent"]).select(
        *PARENT_DAY_KEY, *WEATHER_MEASURES, "subba", unique_id()
    )


def join_predictions_to_scaffold(
    predictions: DataFrame, scaffold: DataFrame, own: bool = False
) -> DataFrame:
    """Left join predictions to the scaffold. Unmatched predictions get a null day, sub-area, weather and ID.

    Set `own` for series generated by this library. They have exactly one pair of enclosing quotes, so any other
    quotes are part of the code.
    """
    is_matched = F.col("unique_id").isNotNull()
    return (
        add_prediction_keys(predictions)
        .withColumn(
            "subba",
            F.substring("series", 2, F.length("series") - 2) if own else F.col("subba"),
        )
        .join(scaffold, list(SERIES_DAY_KEY), "left")
        .withColumns(
            {name: F.when(is_matched, F.col(name)) for name in ("period", "subba")}
        )
        .withColumnRenamed("forecast", GWH_COLUMN)
        .select(
            "parent",
            "series",
            "ts",
            GWH_COLUMN,
            *BOUND_COLUMNS,
            "period",
            *WEATHER_MEASURES,
            "subba",
            "unique_id",
        )
    )


def deduplicate_predictions(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct predictions that do not duplicate a history row, using null-safe equality on values.

    The history is unique by key, so this makes the union distinct without reshuffling the much larger history.
    Callers only need to pass the history for the predicted days.
    """
    actuals = history.select(
        *(
            F.col(name).alias(f"actual_{name}")
            for name in (*SERIES_DAY_KEY, GWH_COLUMN, *WEATHER_MEASURES)
        )
    )
    is_duplicate = all_of(
        [
            *(F.col(name) == F.col(f"actual_{name}") for name in SERIES_DAY_KEY),
            *(
                F.col(name).eqNullSafe(F.col(f"actual_{name}"))
                for name in (GWH_COLUMN, *WEATHER_MEASURES)
            ),
            *(F.col(bound).isNull() for bound in BOUND_COLUMNS),
        ]
    )
    return (
        predictions.select(*UNION_COLUMNS)
        .distinct()
        .join(actuals, is_duplicate, "left_anti")
    )


def union_history_and_predictions(
    history: DataFrame, predictions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union the history and predictions, keeping any `extra_cols`. History rows get null prediction bounds."""
    return union_all([history, predictions]).select(*UNION_COLUMNS, *extra_cols)


def add_category_labels(
    df: DataFrame, bands: WeatherThresholds = DEFAULT_WEATHER_THRESHOLDS
) -> DataFrame:
    """Add labels for temperature, wind, extreme weather and origin."""
    return df.select(
        "*",
        bands.temperature_category(),
        bands.wind_category(),
        bands.extreme_flag(),
        origin_flag(),
    )


def drop_superseded_predictions(mart: DataFrame) -> DataFrame:
    """Drop predictions for days that already have an actual."""
    is_actual = F.col("upper_bound").isNull()
    actuals = mart.filter(is_actual)
    predictions = mart.filter(~is_actual)
    unmatched_predictions = predictions.join(
        Days.of(predictions).keep(actuals), list(SERIES_DAY_KEY), "left_anti"
    )
    return actuals.unionByName(unmatched_predictions)
