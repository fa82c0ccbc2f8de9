"""Training set preparation and eligibility checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.columns import GWH_COLUMN, WEATHER_MEASURES, SERIES_KEY
from gridloom.forecasting.solvers import MIN_TRAINING_DAYS
from gridloom.functions.calendar import day_of, midnight
from gridloom.functions.values import all_not_null, has_multiple_values
from gridloom.operators.layout import SERIES_BUCKET_COLUMN, get_bucket_columns


def build_training_set(history: DataFrame) -> DataFrame:
    """Select the timestamp, target, series key and six regressors from joined history rows with a non-null load."""
    with_load = history.filter(F.col(GWH_COLUMN).isNotNull())
    return with_load.select(
        midnight("period").alias("date"),
        GWH_COLUMN,
        *SERIES_KEY,
        *WEATHER_MEASURES,
        *get_bucket_columns(history, SERIES_BUCKET_COLUMN)
    )


def training_days(training_set: DataFrame) -> DataFrame:
    """Return training rows that have all six weather measures, with the date as `period` and the load as `gwh`."""
    complete_rows = training_set.filter(all_not_null(WEATHER_MEASURES))
    bucket_columns = get_bucket_columns(training_set, SERIES_BUCKET_COLUMN)
    return complete_rows.select(
        *SERIES_KEY,
        day_of("date").alias("period"),
        F.col(GWH_COLUMN).alias("gwh"),
        *WEATHER_MEASURES,
        *bucket_columns
    )


def check_training_eligibility(
    sub_areas: DataFrame, training_set: DataFrame
) -> DataFrame:
    """Report how much training data each sub-area has and whether it is sufficient to fit a model."""
    has_weather = all_not_null(WEATHER_MEASURES)
    training_day = F.when(has_weather, day_of("date"))
    series_stats = training_set.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("load_days"),
        F.count(training_day).alias("training_days"),
        F.min(training_day).alias("first_day"),
        F.max(training_day).alias("last_day"),
        has_multiple_values(F.when(has_weather, F.col(GWH_COLUMN))).alias("varies"),
    )
    verdict = (
        F.when(F.col("load_days") == 0, "no_load")
        .when(F.col("training_days") == 0, "no_weather")
        .when(F.col("training_days") < MIN_TRAINING_DAYS, "too_short")
        .when(~F.col("varies"), "constant")
        .otherwise("ok")
    )
    all_series = sub_areas.join(series_stats, list(SERIES_KEY), "left").fillna(
        0, ["load_days", "training_days"]
    )
    return all_series.withColumn("verdict", verdict).drop("varies")
