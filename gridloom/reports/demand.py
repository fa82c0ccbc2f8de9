"""Totals, peaks and trends of demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.columns import GWH_COLUMN, PARENT_DAY_KEY, SERIES_KEY, SERIES_DAY_KEY
from gridloom.functions.accuracy import quantile_columns
from gridloom.functions.calendar import DAYS_PER_WEEK, month_start
from gridloom.functions.labels import ACTUAL, DEFAULT_WEATHER_THRESHOLDS
from gridloom.functions.values import to_gwh
from gridloom.operators.joins import join_skewed_lookup
from gridloom.operators.levels import rollup_by_level
from gridloom.operators.marts import join_weather
from gridloom.operators.series import calendar_day_window, lag_by_days
from gridloom.operators.unions import union_all
from gridloom.storage.scratch import checkpointed


def build_timeline(mart: DataFrame) -> DataFrame:
    """Aggregate the sub-area count, demand, prediction bounds and weather by parent, day and actual/predicted flag."""
    return (
        mart.filter(F.col("period").isNotNull())
        .groupBy(*PARENT_DAY_KEY, "actual_predicted_flag")
        .agg(
            F.count_distinct("subba").alias("sub_areas"),
            F.sum(GWH_COLUMN).alias("total_gwh"),
            F.sum("lower_bound").alias("lower_gwh"),
            F.sum("upper_bound").alias("upper_gwh"),
            F.avg("avg_temperature").alias("avg_temperature"),
            F.max("is_extreme_weather_day").alias("is_extreme_weather_day"),
        )
    )


def build_actuals_timeline(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the equivalent of `build_timeline` for days without predictions, omitting the prediction bounds.

    On these days the mart has one row per sub-area, all with the same weather, so readings can be aggregated
    before the weather join and no distinct count is needed.
    """
    totals = readings.groupBy(*PARENT_DAY_KEY).agg(
        F.count("*").alias("sub_areas"), F.sum(to_gwh("value")).alias("total_gwh")
    )
    labels = [
        F.lit(ACTUAL).alias("actual_predicted_flag"),
        DEFAULT_WEATHER_THRESHOLDS.extreme_flag(),
    ]
    return join_weather(totals, weather).select(
        *totals.columns, "avg_temperature", *labels
    )


def build_monthly_rollup(loads: DataFrame) -> DataFrame:
    """Return monthly totals at each `level`, with their `share` of the level above and the prior-year total."""
    # Checkpoint these totals so that each level and share does not recompute them from the daily rows.
    series_months = checkpointed(
        loads.groupBy(*SERIES_KEY, month_start("period")).agg(
            F.count("*").alias("load_days"), F.sum("gwh").alias("total_gwh")
        )
    )
    sums = [F.sum(name).alias(name) for name in ("load_days", "total_gwh")]
    parent_months = series_months.groupBy("parent", "month").agg(*sums)
    grid_months = parent_months.groupBy("month").agg(*sums)

    def add_share(
        level: str,
        totals: DataFrame,
        higher_level_totals: DataFrame,
        join_keys: list[str],
    ) -> DataFrame:
        joined = join_skewed_lookup(
            totals,
            higher_level_totals.select(
                *join_keys, F.col("total_gwh").alias("above_gwh")
            ),
            join_keys,
        )
        return joined.withColumns(
            {"level": F.lit(level), "share": F.try_divide("total_gwh", "above_gwh")}
        )

    levels = [
        add_share("series", series_months, parent_months, ["parent", "month"]),
        add_share("parent", parent_months, grid_months, ["month"]),
        grid_months.withColumn("level", F.lit("all")),
    ]
    month_window = Window.partitionBy(*SERIES_KEY).orderBy(
        F.year("month") * 12 + F.month("month")
    )
    prior_year_gwh = (
        F.max("total_gwh")
        .over(month_window.rangeBetween(-12, -12))
        .alias("prior_year_gwh")
    )
    return union_all(levels).select(
        "level", *SERIES_KEY, "month", "load_days", "total_gwh", "share", prior_year_gwh
    )


def find_peak_days(loads: DataFrame, weather: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` days by total demand per parent and year. Ties go to the earlier day and the lower sub-area code."""
    totals = loads.groupBy(*PARENT_DAY_KEY).agg(
        F.sum("gwh").alias("total_gwh"),
        F.count("*").alias("sub_areas"),
        F.min(F.struct(-F.col("gwh"), "subba")).subba.alias("top_subba"),
    )
    # Round totals to the nearest kWh so that floating-point summation order cannot break a tie.
    rank_window = Window.partitionBy("parent", "year").orderBy(
        F.round("total_gwh", 6).desc(), "period"
    )
    peaks = (
        totals.withColumn("year", F.year("period"))
        .withColumn("day_rank", F.row_number().over(rank_window))
        .filter(F.col("day_rank") <= top_n)
    )
    return join_weather(peaks, weather).select(
        "parent",
        "year",
        "day_rank",
        "period",
        "total_gwh",
        "sub_areas",
        "top_subba",
        "avg_temperature",
    )


def compare_week_over_week(predictions: DataFrame, loads: DataFrame) -> DataFrame:
    """Return each parent's daily forecast total and its ratio to the load a week earlier.

    The ratio covers only sub-areas that have both values.
    """
    prior_week_loads = loads.select(
        *SERIES_KEY, F.date_add("period", DAYS_PER_WEEK).alias("period"), "gwh"
    )
    matched_forecast_total = F.sum(F.when(F.col("gwh").isNotNull(), F.col("forecast")))
    return (
        join_skewed_lookup(predictions, prior_week_loads, SERIES_DAY_KEY, "left")
        .groupBy(*PARENT_DAY_KEY)
        .agg(
            F.count("*").alias("predictions"),
            F.sum("forecast").alias("forecast_gwh"),
            F.count("gwh").alias("compared"),
            F.sum("gwh").alias("week_before_gwh"),
            F.try_divide(matched_forecast_total, F.sum("gwh")).alias("week_ratio"),
        )
    )


def rolling_trends(loads: DataFrame) -> DataFrame:
    """Return each load with its 1- and 52-week lags and its trailing 7- and 28-day means, including the current day."""
    return loads.select(
        *SERIES_DAY_KEY,
        "gwh",
        lag_by_days("gwh", DAYS_PER_WEEK).alias("week_before_gwh"),
        lag_by_days("gwh", 52 * DAYS_PER_WEEK).alias("year_before_gwh"),
        F.avg("gwh").over(calendar_day_window(-6, 0)).alias("mean_7d"),
        F.avg("gwh").over(calendar_day_window(-27, 0)).alias("mean_28d"),
        F.count("*").over(calendar_day_window(-27, 0)).cast("int").alias("days_28d"),
    )


def estimate_yearly_quantiles(loads: DataFrame) -> DataFrame:
    """Return the count and approximate quantiles of each year's loads, per parent and for the whole grid."""
    aggregates = [F.count("*").alias("loads"), *quantile_columns("gwh", 5, 50, 95, 99)]
    return rollup_by_level(
        loads.withColumn("year", F.year("period")), "year", *aggregates, keys=["parent"]
    )
