"""Bottom-up aggregation of sub-area forecasts into parent totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.columns import BOUND_COLUMNS, PARENT_DAY_KEY, SERIES_DAY_KEY
from gridloom.functions.accuracy import prediction_interval_columns
from gridloom.operators.joins import join_skewed_lookup
from gridloom.operators.unions import union_all

_SUM_COLUMNS = ("actual_gwh", "baseline_gwh")

# Errors beyond this many prediction interval half-widths are treated as faulty readings and clipped.
_MAX_ERROR = 2.0


def with_parent_totals(
    predictions: DataFrame, past_predictions: DataFrame
) -> DataFrame:
    """Return the predictions at `level` 'series', plus their sums per parent and day at `level` 'parent'.

    Errors partly cancel, so a total's prediction interval is narrower than the sum of its sub-areas' intervals. Its
    width depends on their mean error correlation in `past_predictions`, which defaults to 1 (no cancellation) if unknown.
    """
    totals = predictions.groupBy(*PARENT_DAY_KEY).agg(
        F.count("*").alias("members"),
        *(F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "forecast")),
        F.sum(_half_width() ** 2).alias("apart"),
        (F.sum(_half_width()) ** 2).alias("together"),
    )
    correlation = F.greatest(F.least(F.col("correlation"), F.lit(1.0)), F.lit(0.0))
    half_width = F.sqrt(
        (1 - correlation) * F.col("apart") + correlation * F.col("together")
    )
    parent_rows = join_skewed_lookup(
        totals, _estimate_error_correlations(past_predictions), ["parent"], "left"
    ).select(
        F.lit("parent").alias("level"),
        *PARENT_DAY_KEY,
        "members",
        *_SUM_COLUMNS,
        *prediction_interval_columns(F.col("forecast"), half_width),
    )
    member_count = F.lit(1).cast("long").alias("members")
    series_rows = predictions.select(
        F.lit("series").alias("level"),
        *SERIES_DAY_KEY,
        member_count,
        *_SUM_COLUMNS,
        "forecast",
        *BOUND_COLUMNS,
    )
    return union_all([series_rows, parent_rows])


def _half_width() -> Column:
    return F.col("upper_bound") - F.col("forecast")


def _estimate_error_correlations(predictions: DataFrame) -> DataFrame:
    """Estimate the mean correlation between sub-area errors for each parent.

    This is the mean pairwise error product divided by the mean squared error. Using daily sums avoids a self-join.
    """
    scaled_error = F.coalesce(
        F.try_divide(F.col("actual_gwh") - F.col("forecast"), _half_width()), F.lit(0.0)
    )
    error = F.greatest(F.least(scaled_error, F.lit(_MAX_ERROR)), F.lit(-_MAX_ERROR))
    daily_sums = predictions.groupBy(*PARENT_DAY_KEY).agg(
        (F.sum(error) ** 2 - F.sum(error**2)).alias("products"),
        ((F.count("*") - 1) * F.sum(error**2)).alias("squares"),
    )
    return daily_sums.groupBy("parent").agg(
        F.try_divide(F.sum("products"), F.sum("squares")).alias("correlation")
    )
