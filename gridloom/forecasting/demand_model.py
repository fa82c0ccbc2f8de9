"""The main model: one robust regression per series on trend, seasonality, weekday, degree days and other weather.

Outliers (zeros, spikes, sign errors) get near-zero weight, persistent level shifts are modelled, and a ridge
penalty prevents extreme extrapolation for series with only a few weeks of history.

A *scoring row* holds a fitted model, a date and the weather for that date. The `cases` parameters take such rows.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.columns import BOUND_COLUMNS, WEATHER_MEASURES, SERIES_KEY
from gridloom.forecasting import solvers
from gridloom.forecasting.features import (
    annual_fourier_terms,
    demand_feature_groups,
    dot,
    flatten_features,
    years_elapsed,
)
from gridloom.forecasting.per_series import solve_each_series
from gridloom.functions.accuracy import prediction_interval_columns, normal_quantile
from gridloom.functions.calendar import timestamp_ntz_array, midnight, run_number
from gridloom.functions.values import quote_series_code
from gridloom.operators.joins import join_skewed_lookup

DEFAULT_CONFIDENCE_LEVEL = 0.95
HOLDOUT_DAYS = 28
CONTRIBUTION_COLUMNS = (
    "base_gwh",
    "weekday_gwh",
    "heating_gwh",
    "cooling_gwh",
    "other_weather_gwh",
)

_MODEL_FIELDS = (
    "training_days bigint, reason string, baseline_mae double, fit_mae double, converged boolean,"
    " shifts array<struct<first_day date, shift_gwh double>>, coefficients array<double>,"
    " recent_features array<double>, mean_features array<double>, sigma double,"
    " holdout struct<fit_days bigint, holdout_from date, baseline_mae double, mae double, rmse double, coverage double>"
)
_TEST_FIELDS = "period date, fit_days bigint, actual_gwh double, baseline_gwh double, forecast double, sigma double"


class TemperatureUncertainty(NamedTuple):
    """Typical forecast error of `avg_temperature`, in degrees Celsius.

    The defaults are heuristic. Use `weather_forecast_error` to measure the values for a specific feed.
    """

    same_day: float = 1.0
    per_day_ahead: float = 0.25
    at_most: float = 5.0


DEFAULT_TEMPERATURE_UNCERTAINTY = TemperatureUncertainty()


def fit(days: DataFrame, tested: bool = False) -> DataFrame:
    """Return one row per series in the training data, with its fitted model or the `reason` it could not be fitted.

    If `tested` is true, `holdout` contains error metrics for the last four weeks, from a model fitted without them.
    """
    solver = partial(solvers.demand_model, holdout=HOLDOUT_DAYS if tested else 0)
    return solve_each_series(days, _features(), solver, _MODEL_FIELDS)


def fit_per_run(
    spans: DataFrame, run_times: Sequence[datetime], tested: bool = False
) -> DataFrame:
    """Like `fit`, but fit a model per series and `run_at`, using the training rows valid as of that run."""
    first_run = run_number("valid_from", run_times)
    end_run = F.coalesce(run_number("valid_to", run_times), F.lit(len(run_times) + 1))
    solver = partial(solvers.model_of_each_run, holdout=HOLDOUT_DAYS if tested else 0)
    models_df = solve_each_series(
        spans, [first_run, end_run, *_features()], solver, f"run int, {_MODEL_FIELDS}"
    )
    return models_df.withColumn(
        "run_at", F.element_at(timestamp_ntz_array(run_times), F.col("run"))
    ).drop("run")


def fitted(fit_results_df: DataFrame) -> DataFrame:
    return fit_results_df.filter(F.col("reason").isNull()).drop("reason")


def level_shifts(models_df: DataFrame) -> DataFrame:
    """Return the detected level shifts with their `first_day`, size and `share`.

    `share` is the size relative to recent load, with this shift and all later shifts removed.
    """
    pre_shift_load = dot("recent_features", "coefficients") - _sum_shifts_after(
        F.date_sub("first_day", 1)
    )
    share = F.try_divide("shift_gwh", F.abs(pre_shift_load)).alias("share")
    return models_df.select("*", F.inline("shifts")).select(
        *SERIES_KEY, "first_day", "shift_gwh", share
    )


def predict(
    models_df: DataFrame,
    weather_forecast_df: DataFrame,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
    error: TemperatureUncertainty = DEFAULT_TEMPERATURE_UNCERTAINTY,
) -> DataFrame:
    """Return each model's forecast and prediction interval for every day in its parent's weather forecast."""
    predictions_df = with_prediction(
        join_skewed_lookup(models_df, weather_forecast_df, ["parent"]), level, error
    )
    return predictions_df.select(
        "parent",
        quote_series_code("subba").alias("series"),
        midnight("period").alias("ts"),
        "forecast",
        *BOUND_COLUMNS,
    )


def expected_load() -> Column:
    """Return the point forecast for a scoring row."""
    return dot(_imputed_features(), "coefficients")


def with_prediction(
    cases: DataFrame,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
    error: TemperatureUncertainty = DEFAULT_TEMPERATURE_UNCERTAINTY,
) -> DataFrame:
    """Add `forecast` and its prediction interval to scoring rows whose weather was forecast `lead_days` ahead.

    The interval combines model error and temperature forecast error. If the temperature is missing, the series'
    overall variation (`baseline_mae`) replaces the latter.
    """
    temperature_error = F.least(
        error.same_day + error.per_day_ahead * F.greatest("lead_days", F.lit(0)),
        F.lit(error.at_most),
    )
    warmer_effect, colder_effect = (
        _temperature_effect(F.col("avg_temperature") + shift)
        for shift in (temperature_error, -temperature_error)
    )
    sigma = F.hypot(
        "sigma", F.coalesce((warmer_effect - colder_effect) / 2, "baseline_mae")
    )
    return _with_prediction_interval(
        cases.withColumns({"forecast": expected_load(), "sigma": sigma}), level
    )


def with_estimate(
    cases: DataFrame, level: float = DEFAULT_CONFIDENCE_LEVEL
) -> DataFrame:
    """Add `forecast` and its prediction interval to historical scoring rows, excluding later level shifts.

    Missing weather measures are imputed from the seasonal `normal`, and an imputed temperature widens the interval
    according to `temperature_spread`. If the normal is also missing, mean features are used and the interval is widest.
    """
    spread = F.nvl2("avg_temperature", F.lit(0.0), F.col("normal.temperature_spread"))
    cases = cases.withColumns(
        {"spread": spread}
        | {name: F.coalesce(name, f"normal.{name}") for name in WEATHER_MEASURES}
    )
    # Approximate a normal temperature distribution with three-point Gauss-Hermite quadrature (weights 1/6, 2/3, 1/6).
    colder_effect, central_effect, warmer_effect = (
        _temperature_effect(F.col("avg_temperature") + sign * 3**0.5 * F.col("spread"))
        for sign in (-1, 0, 1)
    )
    cases = cases.withColumns(
        {
            "colder": colder_effect - central_effect,
            "warmer": warmer_effect - central_effect,
        }
    )
    mean_adjustment = (F.col("colder") + F.col("warmer")) / 6
    effect_stddev = F.sqrt(
        (F.col("colder") ** 2 + F.col("warmer") ** 2) / 6 - mean_adjustment**2
    )
    load = dot(_imputed_features("mean_features"), "coefficients") + F.coalesce(
        mean_adjustment, F.lit(0.0)
    )
    sigma = F.hypot("sigma", F.coalesce(effect_stddev, "baseline_mae"))
    return _with_prediction_interval(
        cases.withColumns(
            {"forecast": load - _sum_shifts_after(F.col("period")), "sigma": sigma}
        ),
        level,
    )


def with_contributions(cases: DataFrame) -> DataFrame:
    """Add the `CONTRIBUTION_COLUMNS`, one per feature group, which sum to the row's prediction."""
    contributions, start = {}, 1
    for name, features in zip(
        CONTRIBUTION_COLUMNS, _feature_groups().values(), strict=True
    ):
        contributions[name] = dot(
            F.slice("features", start, len(features)),
            F.slice("coefficients", start, len(features)),
        )
        start += len(features)
    return (
        cases.withColumn("features", _imputed_features())
        .withColumns(contributions)
        .drop("features")
    )


def temperature_features(
    temperature: Column | str = "avg_temperature",
) -> dict[int, Column]:
    """Return the heating and cooling features, keyed by coefficient index."""
    named_features = [
        (name, feature)
        for name, features in _feature_groups(temperature).items()
        for feature in features
    ]
    return {
        index: feature
        for index, (name, feature) in enumerate(named_features)
        if name in ("heating", "cooling")
    }


def backtest_holdout(
    days: DataFrame, count: int, level: float = DEFAULT_CONFIDENCE_LEVEL
) -> DataFrame:
    """Return actuals and forecasts for each series' last `count` training days, from a model fitted on earlier days."""
    predictions_df = solve_each_series(
        days, _features(), partial(solvers.hold_out_last, count=count), _TEST_FIELDS
    )
    return _with_prediction_interval(predictions_df, level)


def backtest_rolling_origins(
    days: DataFrame,
    origins: Sequence[date],
    horizon_days: int,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Return actuals and forecasts within each origin's horizon, from a model fitted on earlier days."""
    solver = partial(solvers.roll_origins, origins=origins, horizon_days=horizon_days)
    return _with_prediction_interval(
        solve_each_series(days, _features(), solver, f"origin date, {_TEST_FIELDS}"),
        level,
    )


def _feature_groups(
    temperature: Column | str = "avg_temperature",
) -> dict[str, list[Column]]:
    """Return the intercept, trend and seasonality features, followed by `demand_feature_groups`.

    All features follow the same scaling convention. The intercept's large scale leaves it effectively unpenalised.
    """
    base_features = [
        F.lit(1000.0),
        0.03 * years_elapsed(),
        *(0.01 * term for term in annual_fourier_terms(1)),
    ]
    return {"base": base_features} | demand_feature_groups(temperature)


def _features() -> list[Column]:
    return flatten_features(_feature_groups())


def _imputed_features(fallback_col: str = "recent_features") -> Column:
    """Return the feature array with nulls imputed from `fallback_col`, by default the series' last four weeks."""
    return F.zip_with(
        F.array(*_features()),
        fallback_col,
        lambda value, fallback: F.coalesce(value, fallback),
    )


def _sum_shifts_after(day: Column) -> Column:
    later_shifts = F.filter("shifts", lambda shift: shift.first_day > day)
    return F.aggregate(
        later_shifts, F.lit(0.0), lambda acc, shift: acc + shift.shift_gwh
    )


def _temperature_effect(temperature: Column) -> Column:
    return sum(
        F.col("coefficients")[index] * feature
        for index, feature in temperature_features(temperature).items()
    )


def _with_prediction_interval(df: DataFrame, level: float) -> DataFrame:
    interval_columns = prediction_interval_columns(
        F.col("forecast"), normal_quantile(level) * F.col("sigma")
    )
    return df.select(*df.drop("forecast", "sigma").columns, *interval_columns)
