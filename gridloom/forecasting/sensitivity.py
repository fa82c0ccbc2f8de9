"""Temperature sensitivity analysis and weather normalisation of demand."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.columns import (
    WEATHER_MEASURES,
    PARENT_DAY_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
    TEMPERATURE_COLUMNS,
)
from gridloom.forecasting import demand_model, solvers
from gridloom.forecasting.features import (
    SATURDAY,
    SUNDAY,
    cooling_degrees,
    heating_degrees,
    weekday_indicator,
)
from gridloom.forecasting.per_series import solve_each_series
from gridloom.functions.calendar import month_start
from gridloom.functions.values import all_not_null
from gridloom.operators.joins import join_skewed_lookup
from gridloom.operators.marts import join_weather


def predict_scenarios(
    models_df: DataFrame,
    weather_forecast_df: DataFrame,
    temperature_shifts: Sequence[int],
) -> DataFrame:
    """Predict demand with each `shift` added to the temperatures, skipping days with missing weather measures."""
    return (
        join_skewed_lookup(
            models_df,
            weather_forecast_df.filter(all_not_null(WEATHER_MEASURES)),
            ["parent"],
        )
        .withColumn("shift", F.explode(F.lit(list(temperature_shifts))))
        .withColumns(
            {name: F.col(name) + F.col("shift") for name in TEMPERATURE_COLUMNS}
        )
        .select(
            *SERIES_DAY_KEY,
            "shift",
            "avg_temperature",
            demand_model.expected_load().alias("forecast"),
        )
    )


def with_normals(
    df: DataFrame, weather_df: DataFrame, date_col: str = "period"
) -> DataFrame:
    """Add a `normal` struct of climate normals for each row's parent and calendar month, over all available years.

    It holds the mean of each measure and of the heating and cooling `degrees`, and the standard deviation of the
    temperature as `temperature_spread`.
    """
    normal = F.struct(
        *(F.avg(name).alias(name) for name in WEATHER_MEASURES),
        F.stddev("avg_temperature").alias("temperature_spread"),
        F.array(*map(F.avg, demand_model.temperature_features().values())).alias(
            "degrees"
        ),
    )
    normals_df = weather_df.groupBy("parent", F.month("period").alias("season")).agg(
        normal.alias("normal")
    )
    return join_skewed_lookup(
        df.withColumn("season", F.month(date_col)),
        normals_df,
        ["parent", "season"],
        "left",
    ).drop("season")


def with_interpolated_temperatures(
    df: DataFrame, weather_df: DataFrame, interpolated_df: DataFrame
) -> DataFrame:
    """Replace the temperature in `normal` with the interpolated value where that has the lower standard deviation.

    Expects the output of `with_normals`. Interpolation error is modelled as a random walk over the length of the gap,
    with the step variance estimated from the parent's day-to-day temperature changes.
    """
    parent_window = Window.partitionBy("parent").orderBy("period")
    temperature_change = F.col("avg_temperature") - F.lag("avg_temperature").over(
        parent_window
    )
    changes_df = weather_df.withColumn(
        "step",
        F.when(
            F.datediff("period", F.lag("period").over(parent_window)) == 1,
            temperature_change,
        ),
    )
    variances_df = changes_df.groupBy("parent").agg(
        F.avg(F.col("step") ** 2).alias("variance")
    )
    estimate = F.struct(
        "value", F.sqrt(F.col("variance") * F.col("hole_days")).alias("spread")
    ).alias("bridge")
    estimates_df = interpolated_df.join(variances_df, "parent").select(
        *PARENT_DAY_KEY, estimate
    )

    normal = F.col("normal")
    interpolation_stddev = F.col("bridge.spread")
    interpolated_normal = normal.withField(
        "avg_temperature", F.col("bridge.value")
    ).withField("temperature_spread", interpolation_stddev)
    best_estimate = F.when(
        interpolation_stddev < normal.temperature_spread, interpolated_normal
    ).otherwise(normal)
    return (
        join_skewed_lookup(df, estimates_df, PARENT_DAY_KEY, "left")
        .withColumn("normal", best_estimate)
        .drop("bridge")
    )


def normalise_monthly_loads(
    loads_df: DataFrame, weather_df: DataFrame, models_df: DataFrame
) -> DataFrame:
    """Compute actual and weather-normalised monthly load for each fitted series.

    Totals include every load record. `weather_gwh` is the load that the model attributes to deviations from normal
    heating and cooling degrees, counting only days with an observed temperature.
    """
    degree_features = demand_model.temperature_features()
    monthly_df = (
        join_weather(loads_df, weather_df)
        .groupBy(*SERIES_KEY, month_start("period"))
        .agg(
            F.count("*").alias("days"),
            F.sum("gwh").alias("total_gwh"),
            F.count("avg_temperature").alias("measured_days"),
            F.array(*map(F.sum, degree_features.values())).alias("degrees"),
        )
    )
    weather_effect = sum(
        F.col("coefficients")[coefficient_index]
        * (F.col("degrees")[i] - F.col("measured_days") * F.col("normal.degrees")[i])
        for i, coefficient_index in enumerate(degree_features)
    )
    return (
        with_normals(
            monthly_df.join(
                models_df.select(*SERIES_KEY, "coefficients"), list(SERIES_KEY)
            ),
            weather_df,
            "month",
        )
        .select(
            *SERIES_KEY,
            "month",
            "days",
            "total_gwh",
            F.coalesce(weather_effect, F.lit(0.0)).alias("weather_gwh"),
        )
        .withColumn("normalised_gwh", F.col("total_gwh") - F.col("weather_gwh"))
    )


def fit_degree_days(
    training_df: DataFrame, base_temperature: float, knee_share: float
) -> DataFrame:
    """Fit a degree-day Huber regression per series.

    Returns the `base` load, GWh per `heating` and `cooling` degree, the `weekend` effect and the mean Huber `loss`.
    `knee_share` sets the Huber threshold, where the loss becomes linear, as a fraction of the series' median load.
    """
    features = {
        "base": F.lit(1.0),
        "heating": heating_degrees(base_temperature),
        "cooling": cooling_degrees(base_temperature),
        "weekend": weekday_indicator(SATURDAY, SUNDAY),
    }
    models_df = solve_each_series(
        training_df.filter(F.col("avg_temperature").isNotNull()),
        list(features.values()),
        partial(solvers.huber, knee_share=knee_share),
        "days bigint, coefficients array<double>, loss double",
    )
    coefficients = [
        F.col("coefficients")[index].alias(name) for index, name in enumerate(features)
    ]
    return models_df.select(*SERIES_KEY, "days", *coefficients, "loss")
