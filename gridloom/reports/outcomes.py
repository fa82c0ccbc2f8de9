"""Accuracy reports that compare issued predictions and weather forecasts with actuals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.columns import (
    BOUND_COLUMNS,
    GWH_COLUMN,
    WEATHER_MEASURES,
    PARENT_DAY_KEY,
    PREDICTION_KEY,
    SERIES_DAY_KEY,
)
from gridloom.functions.accuracy import (
    ErrorMetrics,
    prediction_interval_columns,
    in_band,
    quantile_columns,
)
from gridloom.functions.calendar import lead_days
from gridloom.operators.joins import join_skewed_lookup
from gridloom.operators.latest import get_latest_by_key
from gridloom.operators.levels import rollup_by_level
from gridloom.operators.ranking import compute_order_statistic

_ERRORS = ErrorMetrics("forecast", "actual_gwh")


def join_predictions_to_actuals(predictions: DataFrame, loads: DataFrame) -> DataFrame:
    """Inner join predictions to actual loads, adding the error and whether the actual is in the prediction interval."""
    pairs = join_skewed_lookup(
        predictions,
        loads.select(*SERIES_DAY_KEY, F.col("gwh").alias("actual_gwh")),
        SERIES_DAY_KEY,
    )
    return pairs.select(
        *PREDICTION_KEY,
        "subba",
        "period",
        "lead_days",
        "forecast",
        "actual_gwh",
        *_build_outcome_columns()
    )


def join_versions_to_actuals(
    mart_versions: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Join each predicted version in the mart's history to the actual from the latest extract containing its day.

    A version is a prediction if the run that created it delivered no actual. The origin flag is unreliable here, as it
    is 'Actual' whenever the upper bound is null. A version is dropped unless the latest extract is newer and has a value.
    """
    extract_values = extracts.select(*SERIES_DAY_KEY, "run_at", GWH_COLUMN)
    actuals = (
        get_latest_by_key(extract_values, SERIES_DAY_KEY, ["run_at"])
        .toDF(*SERIES_DAY_KEY, "actual_at", "actual_gwh")
        .dropna()
    )
    versions = mart_versions.dropna(subset=GWH_COLUMN).withColumnsRenamed(
        {"valid_from": "run_at", GWH_COLUMN: "forecast"}
    )
    predictions = join_skewed_lookup(
        versions,
        extract_values.drop(GWH_COLUMN).distinct(),
        [*SERIES_DAY_KEY, "run_at"],
        "left_anti",
    )
    pairs = join_skewed_lookup(
        predictions, actuals, SERIES_DAY_KEY, where=F.col("run_at") < F.col("actual_at")
    )
    return pairs.select(
        *SERIES_DAY_KEY,
        "run_at",
        lead_days().alias("lead_days"),
        "forecast",
        *BOUND_COLUMNS,
        "actual_at",
        "actual_gwh"
    ).select("*", *_build_outcome_columns())


def compute_accuracy_by_lead(pairs: DataFrame) -> DataFrame:
    """Compute error metrics and prediction interval coverage by `lead_days` at each rollup `level`."""
    error_metrics = [_ERRORS.mae(), _ERRORS.rmse(), _ERRORS.mape(), _ERRORS.smape()]
    coverage = F.avg(F.col("in_band").cast("double")).alias("coverage")
    return rollup_by_level(
        pairs, "lead_days", F.count("*").alias("pairs"), *error_metrics, coverage
    )


def estimate_error_quantiles(pairs: DataFrame) -> DataFrame:
    """Estimate relative error quantiles by `lead_days`, excluding pairs whose actual is zero."""
    aggregations = [
        F.count("*").alias("pairs"),
        *quantile_columns(_ERRORS.relative, 50, 90, 99),
    ]
    return (
        pairs.filter(F.col("actual_gwh") != 0).groupBy("lead_days").agg(*aggregations)
    )


def add_conformal_bands(
    predictions: DataFrame, calibration_pairs: DataFrame, coverage_percent: int
) -> DataFrame:
    """Add conformal prediction intervals calibrated on past errors for the same parent and lead time.

    A nonconformity score is the absolute error relative to the forecast. Given n `scores`, the `margin` is the k-th
    smallest, where k = ceil(coverage_percent * (n + 1) / 100). The bounds are null if there are fewer than k scores.
    """

    def conformal_rank(score_count: Column) -> Column:
        return F.ceil(coverage_percent * (score_count + 1) / 100)

    group_columns = ("parent", "lead_days")
    score = F.abs(F.try_divide("error_gwh", "forecast")).alias("score")
    scores = calibration_pairs.filter(F.col("forecast") != 0).select(
        *group_columns, score
    )
    margins = compute_order_statistic(
        scores, group_columns, "score", coverage_percent / 100, conformal_rank
    ).toDF(*group_columns, "scores", "margin")
    forecast, *bounds = prediction_interval_columns(
        F.col("forecast"), F.col("margin") * F.abs("forecast")
    )
    calibrated = join_skewed_lookup(predictions, margins, group_columns, "left").fillna(
        0, ["scores"]
    )
    return calibrated.select(
        "parent", "series", "ts", "lead_days", forecast, "scores", "margin", *bounds
    )


def compute_weather_errors(forecasts: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE by weather measure and `lead_days` over days with a forecast and an observation."""
    observed = weather.select(
        *PARENT_DAY_KEY, F.struct(*WEATHER_MEASURES).alias("later")
    )
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(name).alias("expected"),
            F.col("later")[name].alias("observed"),
        )
        for name in WEATHER_MEASURES
    ]
    error = F.col("expected") - F.col("observed")
    metrics = ErrorMetrics("expected", "observed")
    return (
        forecasts.join(observed, list(PARENT_DAY_KEY))
        .select(lead_days().alias("lead_days"), F.inline(F.array(*measure_structs)))
        .filter(error.isNotNull())
        .groupBy("measure", "lead_days")
        .agg(
            F.count("*").alias("pairs"),
            F.round(F.avg(error), 9).alias("bias"),
            metrics.mae(),
            metrics.rmse(),
        )
    )


def _build_outcome_columns() -> list[Column]:
    return [
        (F.col("forecast") - F.col("actual_gwh")).alias("error_gwh"),
        in_band("actual_gwh").alias("in_band"),
    ]
