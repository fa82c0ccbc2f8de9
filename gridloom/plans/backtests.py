"""Out-of-sample backtests for the forecasting models."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.columns import BOUND_COLUMNS, WEATHER_MEASURES, SERIES_DAY_KEY
from gridloom.forecasting import demand_model, evaluation, pooled, totals
from gridloom.forecasting.demand_model import (
    HOLDOUT_DAYS,
    DEFAULT_TEMPERATURE_UNCERTAINTY,
    TemperatureUncertainty,
)
from gridloom.functions.calendar import DAYS_PER_WEEK
from gridloom.functions.values import all_not_null
from gridloom.operators import cleaning
from gridloom.operators.days import Days
from gridloom.operators.marts import join_weather
from gridloom.plans.accuracy import forecast_versus_actual
from gridloom.sources.current import read_layout, read_loads, read_training_days
from gridloom.sources.tables import read_table
from gridloom.storage.scratch import checkpointed, create_scratch_warehouse
from gridloom.storage.warehouse import Warehouse

SEASON_ORIGINS = (
    date(2024, 3, 1),
    date(2024, 6, 1),
    date(2024, 9, 1),
    date(2024, 12, 1),
)


def seasonal_naive_backtest(
    spark: SparkSession, data_dir: str, *, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Evaluate the seasonal naive baseline (same day last week) on each sub-area's holdout period."""
    return evaluation.seasonal_naive_metrics(read_loads(spark, data_dir), holdout_days)


def evaluate_models_holdout(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Publish the main model's accuracy metrics on a holdout set of each sub-area's most recent training days."""
    metrics = evaluation.holdout_metrics(
        read_training_days(spark, data_dir), holdout_days
    )
    return (warehouse or create_scratch_warehouse(spark)).replace(
        "holdout_metrics", metrics
    )


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    origins: Sequence[date] = SEASON_ORIGINS,
    horizon_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Backtest the main model across seasons by refitting at each origin and forecasting `horizon_days` days."""
    predictions = demand_model.backtest_rolling_origins(
        read_training_days(spark, data_dir), origins, horizon_days
    )
    return predictions.select(
        "origin",
        *SERIES_DAY_KEY,
        "actual_gwh",
        "baseline_gwh",
        "forecast",
        *BOUND_COLUMNS,
    )


def forecast_parent_totals(
    spark: SparkSession, data_dir: str, *, origin: date = date(2024, 11, 18)
) -> DataFrame:
    """Forecast each sub-area from `origin` onward and aggregate to parent totals with their own prediction intervals.

    The error correlation between a parent's sub-areas is estimated from the four weeks before the origin.
    """
    calibration_origin = origin - timedelta(HOLDOUT_DAYS)
    training_days = read_training_days(spark, data_dir)
    predictions = checkpointed(
        demand_model.backtest_rolling_origins(
            training_days,
            [calibration_origin, origin],
            (date.max - calibration_origin).days,
        )
    )
    return totals.with_parent_totals(
        predictions.filter(F.col("origin") == origin),
        predictions.filter(F.col("period") < origin),
    )


def model_versus_service(
    spark: SparkSession,
    data_dir: str,
    *,
    temperature_error: Sequence[float] = DEFAULT_TEMPERATURE_UNCERTAINTY,
) -> DataFrame:
    """Evaluate the main model and the external service on the same targets, by lead time, per parent and overall.

    To avoid data leakage, the model trains only on data fetched as of the service's first run and predicts from
    each run's weather forecast. See `predict_coming_days` for `temperature_error`.
    """
    first_run_at = (
        read_table(spark, data_dir, "service_forecasts")
        .select(F.min("run_at"))
        .scalar()
    )
    records, weather = (
        read_table(spark, data_dir, table).filter(F.col("fetched_at") <= first_run_at)
        for table in ("electricity_daily", "weather_daily")
    )
    layout = read_layout(spark, data_dir)
    loads = cleaning.loads(cleaning.get_latest_readings(records, layout=layout))
    loads_with_weather = join_weather(
        loads, cleaning.get_latest_weather(weather, layout)
    )
    models = demand_model.fitted(
        demand_model.fit(loads_with_weather.filter(all_not_null(WEATHER_MEASURES)))
    )
    forecast_runs = cleaning.deduplicate_forecast_runs(
        read_table(spark, data_dir, "weather_forecasts")
    )
    service_outcomes = forecast_versus_actual(spark, data_dir)
    return evaluation.compare_with_service(
        models,
        service_outcomes,
        forecast_runs,
        TemperatureUncertainty(*temperature_error),
    )


def pooled_model_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    name: str = "pooled",
    origin: date = date(2024, 12, 9),
    horizon_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Train and store a pooled model on all sub-areas' data before `origin`, then backtest it from that date."""
    training_days = read_training_days(spark, data_dir).filter(F.col("period") < origin)
    with (warehouse or create_scratch_warehouse(spark)).release() as release:
        summaries = release.replace(
            f"{name}_series", pooled.summarise(training_days)
        ).rows
        model = release.replace(f"{name}_model", pooled.fit(summaries)).rows
    predictions = pooled.predict(
        model,
        summaries,
        read_training_days(spark, data_dir, Days.starting(origin, horizon_days)),
    )
    return predictions.select(
        *SERIES_DAY_KEY,
        "history_days",
        F.col("gwh").alias("actual_gwh"),
        "baseline_gwh",
        "forecast",
    )
