"""Out-of-sample model evaluation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.columns import PARENT_DAY_KEY, SERIES_KEY
from gridloom.forecasting import demand_model
from gridloom.functions.accuracy import ErrorMetrics
from gridloom.functions.calendar import DAYS_PER_WEEK
from gridloom.operators.joins import join_skewed_lookup
from gridloom.operators.levels import rollup_by_level
from gridloom.operators.series import calendar_day_window, lag_by_days

_MODEL_METRICS = ErrorMetrics("forecast", "actual_gwh")


def seasonal_naive_metrics(loads_df: DataFrame, holdout_days: int) -> DataFrame:
    """Compute error metrics for a weekly seasonal naive forecast over each series' last `holdout_days` calendar days.

    `mase` is the holdout MAE divided by the same method's MAE on the earlier days (Hyndman and Koehler, 2006).
    """
    last_day = F.max("period").over(
        calendar_day_window(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    predictions_df = loads_df.withColumns(
        {
            "naive": lag_by_days("gwh", DAYS_PER_WEEK),
            "held_out": F.datediff(last_day, "period") < holdout_days,
        }
    )
    is_holdout = F.col("held_out")
    naive_forecast = F.col("naive")
    test_metrics = ErrorMetrics("tested", "gwh")
    train_metrics = ErrorMetrics("earlier", "gwh")
    metric_columns = [
        test_metrics.mae(),
        test_metrics.mse(),
        test_metrics.rmse(),
        test_metrics.mape(),
        test_metrics.smape(),
    ]
    return (
        predictions_df.withColumns(
            {
                "tested": F.when(is_holdout, naive_forecast),
                "earlier": F.when(~is_holdout, naive_forecast),
            }
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("tested").alias("pairs"),
            *metric_columns,
            F.try_divide(test_metrics.mae(), train_metrics.mae()).alias("mase")
        )
        .filter(F.col("pairs") > 0)
    )


def holdout_metrics(training_df: DataFrame, holdout_days: int) -> DataFrame:
    """Compute the main model's holdout metrics per series, plus the MAE of a baseline that predicts recent load."""
    return (
        demand_model.backtest_holdout(training_df, holdout_days)
        .groupBy(*SERIES_KEY, "fit_days")
        .agg(
            ErrorMetrics("baseline_gwh", "actual_gwh").mae().alias("baseline_mae"),
            _MODEL_METRICS.mae(),
            _MODEL_METRICS.rmse(),
            F.coalesce(_MODEL_METRICS.smape(), F.lit(0.0)).alias("smape"),
            _MODEL_METRICS.coverage(),
        )
    )


def compare_with_service(
    models_df: DataFrame,
    service_pairs_df: DataFrame,
    forecast_runs_df: DataFrame,
    uncertainty: demand_model.TemperatureUncertainty,
) -> DataFrame:
    """Compare model and service MAE and interval coverage by `lead_days`, on the rows that the service predicted.

    The models use the weather forecast from the same run as the service's prediction.
    """
    service_df = service_pairs_df.withColumnRenamed("forecast", "service_forecast")
    scoring_df = join_skewed_lookup(
        join_skewed_lookup(service_df, forecast_runs_df, [*PARENT_DAY_KEY, "run_at"]),
        models_df,
        SERIES_KEY,
    )
    return rollup_by_level(
        demand_model.with_prediction(scoring_df, error=uncertainty),
        "lead_days",
        F.count("*").alias("pairs"),
        _MODEL_METRICS.mae().alias("model_mae"),
        ErrorMetrics("service_forecast", "actual_gwh").mae().alias("service_mae"),
        _MODEL_METRICS.coverage().alias("model_coverage"),
        F.avg(F.col("in_band").cast("double")).alias("service_coverage"),
        keys=["parent"],
    )
