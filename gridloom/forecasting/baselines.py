"""Simple, fully specified baseline models, used as fallbacks and benchmarks for the main model."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.columns import WEATHER_MEASURES, SERIES_KEY
from gridloom.forecasting import solvers
from gridloom.forecasting.features import (
    SUNDAY,
    TUESDAY,
    annual_fourier_terms,
    dot,
    weekday_indicator,
    years_elapsed,
)
from gridloom.forecasting.per_series import solve_each_series
from gridloom.functions.calendar import DAYS_PER_WEEK
from gridloom.functions.values import has_multiple_values


def fit_means(loads_df: DataFrame) -> DataFrame:
    """Compute the `mean` and sample standard deviation `sigma` of each series with at least two observations."""
    sigma = F.when(has_multiple_values("gwh"), F.stddev_samp("gwh")).otherwise(0.0)
    means_df = loads_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("days"), F.avg("gwh").alias("mean"), sigma.alias("sigma")
    )
    return means_df.filter(F.col("days") >= 2)


def fit_linear(training_df: DataFrame) -> DataFrame:
    """Fit an OLS regression of load on `avg_temperature` per series with 3+ days and non-constant temperature."""
    temperature_col = "avg_temperature"
    count = F.count("*")
    covariance = F.when(
        has_multiple_values("gwh"), F.covar_pop("gwh", temperature_col)
    ).otherwise(0.0)
    slope = F.when(
        has_multiple_values(temperature_col),
        F.try_divide(covariance, F.var_pop(temperature_col)),
    )
    residual_variance = F.greatest(
        F.when(has_multiple_values("gwh"), F.var_pop("gwh") - slope * covariance),
        F.lit(0.0),
    )
    models_df = (
        training_df.filter(F.col(temperature_col).isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            count.alias("days"),
            (F.avg("gwh") - slope * F.avg(temperature_col)).alias("intercept"),
            slope.alias("slope"),
            F.sqrt(F.try_divide(residual_variance * count, count - 2)).alias("sigma"),
        )
    )
    return models_df.filter((F.col("days") >= 3) & F.col("slope").isNotNull())


def linear_prediction() -> Column:
    return F.col("intercept") + F.col("slope") * F.col("avg_temperature")


def fit_ridge(training_df: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression per series on unscaled trend, weekday, seasonality and weather features."""
    result_ddl = "intercept double, coefficients array<double>, sigma double"
    return solve_each_series(
        training_df,
        _ridge_features(),
        partial(solvers.ridge, penalty=penalty),
        result_ddl,
    )


def ridge_prediction() -> Column:
    return F.col("intercept") + dot(F.array(*_ridge_features()), "coefficients")


def fit_smoothing(
    loads_df: DataFrame, level_smoothing: float, seasonal_smoothing: float
) -> DataFrame:
    """Fit exponential smoothing with weekday offsets and return the final state of each series with 14+ observations.

    The recurrence is a fold over the series' collected loads, which are bounded at one per calendar day.
    """

    def build_state(
        level: Column, offsets: Column, squared_error_sum: Column
    ) -> Column:
        return F.struct(
            level.alias("level"),
            offsets.alias("offsets"),
            squared_error_sum.alias("squares"),
        )

    def update_state(state: Column, day: Column) -> Column:
        error = day.gwh - state.level - state.offsets[day.weekday]
        offsets = [
            state.offsets[weekday]
            + F.when(day.weekday == weekday, seasonal_smoothing * error).otherwise(0.0)
            for weekday in range(DAYS_PER_WEEK)
        ]
        return build_state(
            state.level + level_smoothing * error,
            F.array(*offsets),
            state.squares + error**2,
        )

    first_week_mean = (
        F.aggregate(
            F.slice("days", 1, DAYS_PER_WEEK),
            F.lit(0.0),
            lambda acc, day: acc + day.gwh,
        )
        / DAYS_PER_WEEK
    )
    initial_state = build_state(
        first_week_mean, F.array_repeat(F.lit(0.0), DAYS_PER_WEEK), F.lit(0.0)
    )
    return (
        loads_df.repartition(*SERIES_KEY)
        .withColumn(
            "day", F.struct("period", F.weekday("period").alias("weekday"), "gwh")
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list("day")).alias("days"),
            F.max("period").alias("last_day"),
        )
        .filter(F.size("days") >= 2 * DAYS_PER_WEEK)
        .select(
            *SERIES_KEY,
            "last_day",
            F.size("days").alias("loads"),
            F.inline(F.array(F.aggregate("days", initial_state, update_state)))
        )
        .select(
            *SERIES_KEY,
            "last_day",
            "level",
            "offsets",
            F.sqrt(F.col("squares") / F.col("loads")).alias("sigma")
        )
    )


def smoothing_prediction() -> Column:
    return F.col("level") + F.col("offsets")[F.weekday("period")]


def _ridge_features() -> list[Column]:
    """Build the ridge features, excluding `avg_temperature` because it is collinear with the minimum and maximum."""
    return [
        years_elapsed(),
        *(weekday_indicator(day) for day in range(TUESDAY, SUNDAY + 1)),
        *annual_fourier_terms(1),
        *annual_fourier_terms(2),
        *(
            F.col(measure)
            for measure in WEATHER_MEASURES
            if measure != "avg_temperature"
        ),
    ]
