"""Train the demand models and generate forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.columns import BOUND_COLUMNS, SERIES_KEY, SERIES_DAY_KEY
from gridloom.forecasting import baselines, demand_model, sensitivity, training
from gridloom.forecasting.demand_model import (
    CONTRIBUTION_COLUMNS,
    DEFAULT_CONFIDENCE_LEVEL,
    DEFAULT_TEMPERATURE_UNCERTAINTY,
    TemperatureUncertainty,
)
from gridloom.forecasting.stored import DEFAULT_MODEL_NAME, ModelStore
from gridloom.functions.accuracy import Z_95, prediction_interval_columns
from gridloom.operators.joins import join_skewed_lookup
from gridloom.operators.layout import SERIES_BUCKET_COLUMN, KeyLayout
from gridloom.operators.marts import join_weather
from gridloom.reports import faults
from gridloom.sources import current
from gridloom.sources.tables import read_table
from gridloom.storage import names
from gridloom.storage.scratch import create_scratch_warehouse
from gridloom.storage.warehouse import Warehouse

PREDICTIONS = names.TYPED_PREFIX + names.PREDICTIONS


def training_view(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "training_view",
    by_series: bool = False,
) -> DataFrame:
    """Register a temporary view with the timestamp, target, series key and six weather regressors.

    With `by_series`, the rows are partitioned by series for training and returned with their `series_slot`.
    """
    reader = current.read_history_by_series if by_series else current.read_history
    training_set = training.build_training_set(reader(spark, data_dir))
    training_set.drop(SERIES_BUCKET_COLUMN).createOrReplaceTempView(name)
    return training_set


def screen_unfit_series(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check each sub-area's training eligibility and publish the ineligible ones with the reason."""
    training_set = training.build_training_set(current.read_history(spark, data_dir))
    eligibility = training.check_training_eligibility(
        current.read_sub_areas(spark, data_dir), training_set
    )
    target_table = F.when(F.col("verdict") == "ok", "fit_series").otherwise(
        "unfit_series"
    )
    with (warehouse or create_scratch_warehouse(spark)).release() as release:
        written_tables = release.split(
            eligibility,
            target_table,
            dict.fromkeys(["unfit_series", "fit_series"], eligibility.columns),
        )
    return written_tables["fit_series"].rows.union(written_tables["unfit_series"].rows)


def train_series_models(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Fit one weather-driven model per sub-area and store them under `name`, skipping series that cannot be fitted.

    The stored metrics also include each model's error and prediction interval coverage on a four-week holdout.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    model_store = ModelStore(name)
    fit_results = demand_model.fit(
        training.training_days(training_view(spark, data_dir, by_series=True)),
        tested=True,
    )
    with warehouse.release() as release:
        model_store.replace(
            release, fit_results, current.read_sub_areas(spark, data_dir)
        )
    fitted = warehouse.read(model_store.metrics).withColumn("status", F.lit("fitted"))
    skipped = warehouse.read(model_store.skipped).withColumn("status", F.lit("skipped"))
    training_summary = fitted.unionByName(skipped, allowMissingColumns=True)
    return training_summary.select(
        *SERIES_KEY, "status", "training_days", "baseline_mae", "fit_mae"
    )


def predict_coming_days(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    name: str = DEFAULT_MODEL_NAME,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
    temperature_error: Sequence[float] = DEFAULT_TEMPERATURE_UNCERTAINTY,
) -> DataFrame:
    """Publish each sub-area's predicted demand and prediction interval for its parent's forecast days.

    Uses the models stored under `name`, training them first if they do not exist. `temperature_error` is the
    temperature forecast error in degrees Celsius: (same-day error, increase per lead day, maximum).
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    models = _load_or_train_models(data_dir, warehouse, name)
    forecast_days = current.read_forecast_days(spark, data_dir)
    predictions = demand_model.predict(
        models, forecast_days, level, TemperatureUncertainty(*temperature_error)
    )
    return warehouse.replace(PREDICTIONS, predictions)


def explain_coming_days(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Decompose each prediction into base, weekday, heating, cooling and other weather contributions."""
    models = _load_or_train_models(
        data_dir, warehouse or create_scratch_warehouse(spark), name
    )
    contributions = demand_model.with_contributions(
        _join_forecast_days(spark, data_dir, models)
    )
    return contributions.select(
        *SERIES_DAY_KEY,
        sum(map(F.col, CONTRIBUTION_COLUMNS)).alias("forecast"),
        *CONTRIBUTION_COLUMNS,
    )


def weather_normalised_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Weather-normalise each sub-area's monthly demand to separate temperature effects from growth.

    All loads are included, but only those with a temperature are adjusted. Normals use the parent's full history.
    """
    models = _load_or_train_models(
        data_dir, warehouse or create_scratch_warehouse(spark), name
    )
    layout = current.read_layout(spark, data_dir)
    loads, weather = (
        reader(spark, data_dir, layout=layout)
        for reader in (current.read_loads, current.read_weather)
    )
    return sensitivity.normalise_monthly_loads(loads, weather, models)


def estimate_missing_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    name: str = DEFAULT_MODEL_NAME,
    longest_hole: int = 7,
) -> DataFrame:
    """Impute demand for each missing day within a fitted series, so that feed outages do not understate totals.

    If the temperature is also missing, uses the interpolated value or the monthly normal, whichever is more reliable.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    models = _load_or_train_models(data_dir, warehouse, name)
    series_layout = KeyLayout.of(
        read_table(spark, data_dir, "electricity_daily"), SERIES_KEY
    )
    parent_layout = KeyLayout.of(
        read_table(spark, data_dir, "weather_daily"), ["parent"]
    )
    missing_days = faults.find_missing_days(
        current.read_readings(spark, data_dir, layout=series_layout)
    )
    with warehouse.release() as release:
        weather = release.stage(
            "latest_weather",
            current.read_weather(spark, data_dir, layout=parent_layout),
        ).rows
    days_with_normals = sensitivity.with_normals(
        join_weather(missing_days, weather), weather
    )
    interpolated = faults.interpolate_weather_gaps(
        weather, longest_hole, ["avg_temperature"]
    )
    model_inputs = join_skewed_lookup(
        sensitivity.with_interpolated_temperatures(
            days_with_normals, weather, interpolated
        ),
        models,
        SERIES_KEY,
    )
    return demand_model.with_estimate(model_inputs).select(
        *SERIES_DAY_KEY, F.col("forecast").alias("estimate_gwh"), *BOUND_COLUMNS
    )


def load_level_shifts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    name: str = DEFAULT_MODEL_NAME,
    least_share: float = 0.05,
) -> DataFrame:
    """List persistent level shifts in sub-area demand that weather does not explain, e.g. after a boundary change."""
    shifts = demand_model.level_shifts(
        _load_or_train_models(
            data_dir, warehouse or create_scratch_warehouse(spark), name
        )
    )
    return shifts.filter(F.abs("share") >= least_share)


def weather_scenario_forecast(
    spark: SparkSession, data_dir: str, *, shifts: Sequence[int] = (-5, 0, 5)
) -> DataFrame:
    """Forecast demand under each temperature offset in `shifts` to show its sensitivity to temperature."""
    models = demand_model.fitted(
        demand_model.fit(current.read_training_days(spark, data_dir))
    )
    return sensitivity.predict_scenarios(
        models, current.read_forecast_days(spark, data_dir), shifts
    )


def forecast_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sub-area's mean demand with a 95% interval, as a fallback for series too short to model."""
    model_inputs = _join_forecast_days(
        spark, data_dir, baselines.fit_means(current.read_loads(spark, data_dir))
    )
    return model_inputs.select(
        *SERIES_DAY_KEY, "days", *_prediction_interval_95(F.col("mean"))
    )


def forecast_temperature_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sub-area's demand by linear regression on average temperature."""
    model_inputs = _join_forecast_days(
        spark,
        data_dir,
        baselines.fit_linear(current.read_loads_with_weather(spark, data_dir)),
    )
    return model_inputs.select(
        *SERIES_DAY_KEY, "days", *_prediction_interval_95(baselines.linear_prediction())
    )


def forecast_weather_ridge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Forecast demand by ridge regression on trend, weekday, season and weather, and store the coefficients."""
    fit_results = baselines.fit_ridge(current.read_training_days(spark, data_dir))
    models = (warehouse or create_scratch_warehouse(spark)).replace(
        "ridge_models", fit_results
    )
    return _join_forecast_days(spark, data_dir, models).select(
        *SERIES_DAY_KEY, *_prediction_interval_95(baselines.ridge_prediction())
    )


def forecast_smoothed_week(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon_days: int = 7,
    level_gain: float = 0.3,
    weekday_gain: float = 0.1,
) -> DataFrame:
    """Forecast from each sub-area's last load using exponential smoothing with weekly seasonality and no weather."""
    states = baselines.fit_smoothing(
        current.read_loads(spark, data_dir), level_gain, weekday_gain
    )
    horizon_steps = states.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    )
    forecast_days = horizon_steps.withColumn("period", F.date_add("last_day", "ahead"))
    return forecast_days.select(
        *SERIES_DAY_KEY, *_prediction_interval_95(baselines.smoothing_prediction())
    )


def _load_or_train_models(data_dir: str, warehouse: Warehouse, name: str) -> DataFrame:
    """Return the models stored under `name`, training them first if they do not exist."""
    table = ModelStore(name).models
    if table not in warehouse.tables():
        train_series_models(warehouse.spark, data_dir, warehouse, name=name)
    return warehouse.read(table)


def _join_forecast_days(
    spark: SparkSession, data_dir: str, models: DataFrame
) -> DataFrame:
    return join_skewed_lookup(
        models, current.read_forecast_days(spark, data_dir), ["parent"]
    )


def _prediction_interval_95(forecast: Column) -> list[Column]:
    return prediction_interval_columns(forecast, Z_95 * F.col("sigma"))
