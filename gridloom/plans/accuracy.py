"""Evaluate issued predictions and weather forecasts against actuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators import cleaning
from gridloom.operators.days import Days
from gridloom.operators.latest import get_latest_run_at
from gridloom.plans.snapshots import snapshot_final_mart
from gridloom.reports import outcomes
from gridloom.sources import current
from gridloom.sources.tables import read_table
from gridloom.storage.scratch import checkpointed
from gridloom.storage.warehouse import Warehouse


def forecast_versus_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction issued by the external service to the corresponding actual."""
    loads = current.read_loads(
        spark, data_dir, current.read_predicted_days(spark, data_dir)
    )
    return outcomes.join_predictions_to_actuals(
        current.read_issued_predictions(spark, data_dir), loads
    )


def mart_prediction_outcomes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join each prediction ever published in the mart to the latest actual that superseded it.

    Predictions come from the mart's version history, so this evaluates what consumers saw rather than what was
    delivered. Actuals come from the extracts.
    """
    extracts = cleaning.clean_extracts(
        read_table(spark, data_dir, "electricity_extracts")
    )
    return outcomes.join_versions_to_actuals(
        snapshot_final_mart(spark, data_dir, warehouse), extracts
    )


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics for issued predictions by lead time: per sub-area, per parent and overall."""
    return outcomes.compute_accuracy_by_lead(forecast_versus_actual(spark, data_dir))


def approx_forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate relative error quantiles for issued predictions by lead time."""
    return outcomes.estimate_error_quantiles(forecast_versus_actual(spark, data_dir))


def calibrate_forecast_bands(
    spark: SparkSession, data_dir: str, *, percent: int = 95
) -> DataFrame:
    """Replace the latest run's nominal prediction intervals with conformal ones calibrated on prior runs' errors."""
    is_prior_run = F.col("run_at") < get_latest_run_at(
        read_table(spark, data_dir, "service_forecasts")
    )
    latest_predictions = current.read_issued_predictions(
        spark, data_dir, newest_only=True
    )
    prior_outcomes = forecast_versus_actual(spark, data_dir).filter(is_prior_run)
    errors = checkpointed(
        prior_outcomes.select("parent", "lead_days", "forecast", "error_gwh")
    )
    return outcomes.add_conformal_bands(latest_predictions, errors, percent)


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of weather forecasts (the model's input) against observed weather, by lead time."""
    forecasts = read_table(spark, data_dir, "weather_forecasts")
    observed = current.read_weather(spark, data_dir, Days.of(forecasts))
    return outcomes.compute_weather_errors(
        cleaning.deduplicate_forecast_runs(forecasts), observed
    )
