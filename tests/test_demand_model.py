"""Tests for the demand model: series eligibility and out-of-sample accuracy."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from gridloom.columns import BOUND_COLUMNS, WEATHER_MEASURES, SERIES_KEY, SERIES_DAY_KEY
from gridloom.forecasting.demand_model import CONTRIBUTION_COLUMNS
from gridloom.forecasting.stored import ModelStore
from gridloom.plans import (
    accuracy_sql,
    backtests,
    backtests_sql,
    dashboard,
    forecasts,
    forecasts_sql,
    quality_sql,
)
from gridloom.sources import current_sql
from tests.compare import assert_same_rows, spark_to_pandas, sql_to_pandas
from tests.landed import RUNS, write_landing_tables, make_reading, weather

KEY = list(SERIES_KEY)
SYNTHETIC_DAYS = [date(2022, 12, 16) + timedelta(days) for days in range(731)]
COLD_MONDAY = date(2024, 12, 16)
MILD_SATURDAY = date(2024, 12, 21)


def true_gwh(day, temperature):
    return (
        100
        + 2 * max(0, 18 - temperature)
        + 3 * max(0, temperature - 22)
        - 10 * (day.weekday() >= 5)
    )


def write_synthetic_demand(folder, missing_weather_days=(), **series):
    """Write two years of noisy `true_gwh` demand with a much colder second January. `series` maps each subba to a load transform."""
    rng = np.random.default_rng(0)
    temperatures = rng.uniform(0, 28, len(SYNTHETIC_DAYS)) - [
        9 * (f"{day:%Y%m}" == "202401") for day in SYNTHETIC_DAYS
    ]
    loads = np.array(list(map(true_gwh, SYNTHETIC_DAYS, temperatures))) + rng.normal(
        0, 0.5, len(SYNTHETIC_DAYS)
    )
    records = [
        make_reading(day, 1000 * gwh, subba=subba)
        for subba, transform in series.items()
        for day, gwh in zip(
            SYNTHETIC_DAYS, transform(loads, np.arange(len(loads))), strict=False
        )
    ]
    return write_landing_tables(
        folder,
        electricity_daily=records,
        weather_daily=[
            row
            for row in map(weather, SYNTHETIC_DAYS, temperatures)
            if row["period"] not in missing_weather_days
        ],
        weather_forecasts=[weather(COLD_MONDAY, 0.0), weather(MILD_SATURDAY, 20.0)],
    )


@pytest.fixture(scope="module")
def training_days(data_dir):
    return sql_to_pandas(data_dir, current_sql.TRAINING_DAYS).sort_values("period")


@pytest.fixture(scope="module")
def fitted_days(training_days):
    return filter_trainable_series(training_days)


@pytest.fixture(scope="module")
def coming_days(data_dir, fitted_days):
    return (
        fitted_days[KEY]
        .drop_duplicates()
        .merge(sql_to_pandas(data_dir, current_sql.FORECAST_DAYS))
    )


def filter_trainable_series(daily_loads):
    return daily_loads.groupby(KEY).filter(
        lambda series: len(series) >= 28 and series.gwh.nunique() > 1
    )


def summarize_recent_loads(daily_loads):
    return (
        daily_loads.groupby(KEY)
        .tail(28)
        .groupby(KEY, as_index=False)
        .gwh.agg(recent="mean", low="min", high="max")
    )


def merge_with_expected(result, expected, join_keys):
    """Join the frames one-to-one, asserting that they have the same non-empty set of keys."""
    merged = result.merge(
        expected, on=list(join_keys), suffixes=("", "_expected"), validate="1:1"
    )
    assert len(merged) == len(result) == len(expected) > 0
    return merged


def median_relative_error(predictions, column):
    return (
        ((predictions[column] - predictions.actual_gwh) / predictions.actual_gwh)[
            predictions.actual_gwh != 0
        ]
        .abs()
        .median()
    )


def test_every_series_is_fitted_or_skipped_with_a_reason(
    spark, data_dir, warehouse, fitted_days
):
    outcomes = spark_to_pandas(
        forecasts.train_series_models(spark, data_dir, warehouse)
    )
    merged = merge_with_expected(
        outcomes, sql_to_pandas(data_dir, forecasts_sql.SERIES_VERDICTS), KEY
    )
    assert merged.status.eq("fitted").equals(merged.verdict.eq("ok"))
    assert merged.training_days.equals(merged.training_days_expected)
    assert np.isfinite(merged.fit_mae).equals(merged.status.eq("fitted"))

    mean_abs_deviation = fitted_days.groupby(KEY, as_index=False).gwh.agg(
        lambda loads: (loads - loads.mean()).abs().mean()
    )
    fitted = merge_with_expected(outcomes.dropna(), mean_abs_deviation, KEY)
    np.testing.assert_allclose(fitted.baseline_mae, fitted.gwh)
    assert warehouse.read(ModelStore().skipped).dropna().count() == len(outcomes) - len(
        fitted
    )


def test_training_is_deterministic_regardless_of_partitioning(spark, odd_dir, settings):
    expected = forecasts.train_series_models(spark, odd_dir)
    settings({"spark.sql.shuffle.partitions": 7, "spark.sql.adaptive.enabled": False})
    assert_same_rows(
        forecasts.train_series_models(spark, odd_dir), expected, tolerance=0
    )


def test_fitted_series_have_finite_intervals_even_without_weather(
    spark, data_dir, coming_days
):
    predictions = spark_to_pandas(forecasts.predict_coming_days(spark, data_dir))
    expected = coming_days.assign(
        series='"' + coming_days.subba + '"', ts=pd.to_datetime(coming_days.period)
    )
    merged = merge_with_expected(predictions, expected, ["parent", "series", "ts"])
    assert np.isfinite(merged[["forecast", *BOUND_COLUMNS]]).all(axis=None)
    assert merged.forecast.between(merged.lower_bound, merged.upper_bound).all()


def test_holdout_uses_last_28_training_days_per_series(spark, data_dir, training_days):
    train = filter_trainable_series(training_days.groupby(KEY).head(-28))
    holdout = training_days.groupby(KEY).tail(28).merge(summarize_recent_loads(train))
    errors = (
        holdout.assign(error=(holdout.gwh - holdout.recent).abs())
        .groupby(KEY, as_index=False)
        .error.mean()
    )
    expected = errors.merge(train.groupby(KEY, as_index=False).size())
    merged = merge_with_expected(
        spark_to_pandas(backtests.evaluate_models_holdout(spark, data_dir)),
        expected,
        KEY,
    )
    assert merged.fit_days.equals(merged["size"])
    np.testing.assert_allclose(merged.baseline_mae, merged.error)
    assert (
        merged.mae.between(0, merged.rmse)
        & merged.smape.between(0, 2)
        & merged.coverage.between(0, 1)
    ).all()


def test_rolling_backtest_evaluates_one_week_from_each_origin(
    spark, data_dir, training_days
):
    weeks = [
        training_days[training_days.period.between(origin, origin + timedelta(6))]
        .merge(
            summarize_recent_loads(
                filter_trainable_series(training_days[training_days.period < origin])
            )
        )
        .assign(origin=origin)
        for origin in backtests.SEASON_ORIGINS
    ]
    merged = merge_with_expected(
        spark_to_pandas(backtests.rolling_origin_backtest(spark, data_dir)),
        pd.concat(weeks),
        ["origin", *SERIES_DAY_KEY],
    )
    np.testing.assert_allclose(
        merged[["actual_gwh", "baseline_gwh"]], merged[["gwh", "recent"]]
    )
    assert merged.forecast.between(merged.lower_bound, merged.upper_bound).all()


def test_pooled_model_includes_short_and_constant_series(
    spark, data_dir, training_days
):
    is_train = training_days.period < date(2024, 12, 9)
    train = training_days[is_train]
    series_stats = summarize_recent_loads(train).merge(
        train.groupby(KEY, as_index=False).size()
    )
    expected = training_days[~is_train].merge(series_stats)
    merged = merge_with_expected(
        spark_to_pandas(backtests.pooled_model_forecast(spark, data_dir)),
        expected,
        SERIES_DAY_KEY,
    )
    np.testing.assert_allclose(
        merged[["actual_gwh", "baseline_gwh", "history_days"]],
        merged[["gwh", "recent", "size"]],
    )
    assert np.isfinite(merged.forecast).all()


def test_scenarios_shift_temperature_on_days_with_complete_weather(
    spark, data_dir, coming_days
):
    complete_days = coming_days.dropna(subset=WEATHER_MEASURES)
    expected = pd.concat([complete_days.assign(shift=shift) for shift in (-5, 0, 5)])
    merged = merge_with_expected(
        spark_to_pandas(forecasts.weather_scenario_forecast(spark, data_dir)),
        expected,
        [*SERIES_DAY_KEY, "shift"],
    )
    np.testing.assert_allclose(
        merged.avg_temperature, merged.avg_temperature_expected + merged["shift"]
    )
    assert np.isfinite(merged.forecast).all()


def test_every_missing_day_of_a_fitted_series_gets_a_finite_estimate(
    spark, data_dir, fitted_days
):
    gaps = sql_to_pandas(data_dir, quality_sql.LOAD_GAPS).merge(
        fitted_days[KEY].drop_duplicates()
    )
    estimates = spark_to_pandas(forecasts.estimate_missing_loads(spark, data_dir))
    assert (
        estimates.groupby(KEY).period.nunique().to_dict()
        == gaps.groupby(KEY).days.sum().to_dict()
    )
    assert np.isfinite(estimates[["estimate_gwh", *BOUND_COLUMNS]]).all(axis=None)


def test_model_and_service_are_scored_on_the_same_predictions(spark, data_dir):
    fitted_keys = filter_trainable_series(
        sql_to_pandas(data_dir, backtests_sql.DAYS_KNOWN_AT_FIRST_RUN).dropna()
    )[KEY].drop_duplicates()
    service_predictions = sql_to_pandas(
        data_dir, accuracy_sql.PREDICTIONS_WITH_ACTUALS
    ).merge(fitted_keys)
    errors = (
        service_predictions.merge(sql_to_pandas(data_dir, current_sql.FORECAST_RUNS))
        .groupby("lead_days", as_index=False)
        .error_gwh
    )
    scores = spark_to_pandas(backtests.model_versus_service(spark, data_dir)).query(
        "level == 'all'"
    )
    merged = merge_with_expected(
        scores,
        errors.agg(cases="size", mae=lambda error: error.abs().mean()),
        ["lead_days"],
    )
    np.testing.assert_allclose(
        merged[["pairs", "service_mae"]], merged[["cases", "mae"]]
    )
    assert np.isfinite(merged.model_mae).all()


class TestAccuracyOnTheSample:
    def test_most_models_beat_baseline_in_sample(self, spark, sample_dir):
        fitted = spark_to_pandas(
            forecasts.train_series_models(spark, sample_dir)
        ).dropna()
        assert (fitted.fit_mae < 0.8 * fitted.baseline_mae).mean() >= 0.8

    def test_predictions_stay_near_recent_loads_with_reasonable_interval_widths(
        self, spark, sample_dir
    ):
        predictions = spark_to_pandas(forecasts.predict_coming_days(spark, sample_dir))
        recent_loads = summarize_recent_loads(
            sql_to_pandas(sample_dir, current_sql.TRAINING_DAYS).sort_values("period")
        )
        merged = predictions.assign(subba=predictions.series.str[1:-1]).merge(
            recent_loads
        )
        assert (
            merged.forecast.between(0.8 * merged.low, 1.2 * merged.high).mean() >= 0.85
        )
        assert (
            0.02
            <= ((merged.upper_bound - merged.lower_bound) / merged.forecast).median()
            <= 0.35
        )

    def test_model_beats_recent_mean_on_holdout(self, spark, sample_dir):
        metrics = spark_to_pandas(backtests.evaluate_models_holdout(spark, sample_dir))
        assert (metrics.mae / metrics.baseline_mae).median() <= 0.75
        assert metrics.coverage.mean() >= 0.85

    def test_model_beats_recent_mean_in_every_season(self, spark, sample_dir):
        for _, predictions in spark_to_pandas(
            backtests.rolling_origin_backtest(spark, sample_dir)
        ).groupby("origin"):
            assert median_relative_error(
                predictions, "forecast"
            ) <= 0.85 * median_relative_error(predictions, "baseline_gwh")
            assert (
                predictions.actual_gwh.between(
                    predictions.lower_bound, predictions.upper_bound
                ).mean()
                >= 0.85
            )
            assert (
                (predictions.upper_bound - predictions.lower_bound)
                / predictions.actual_gwh.abs()
            ).median() <= 0.35

    def test_parent_totals_match_series_sums_with_narrower_calibrated_intervals(
        self, spark, sample_dir
    ):
        result = spark_to_pandas(
            backtests.forecast_parent_totals(spark, sample_dir)
        ).eval("width = upper_bound - lower_bound")
        parents, series = (group for _, group in result.groupby("level"))
        additive_columns = ["members", "actual_gwh", "baseline_gwh", "forecast"]
        sums = series.groupby(["parent", "period"], as_index=False)[
            [*additive_columns, "width"]
        ].sum()
        merged = merge_with_expected(parents, sums, ["parent", "period"])
        np.testing.assert_allclose(
            merged[additive_columns],
            merged[[f"{name}_expected" for name in additive_columns]],
        )
        assert (
            merged.query("members >= 5").eval("width / width_expected").median() < 0.95
        )
        daily_loads = sql_to_pandas(sample_dir, current_sql.TRAINING_DAYS)
        is_train = daily_loads.period < date(2024, 11, 18)
        merge_with_expected(
            series,
            daily_loads[~is_train].merge(
                filter_trainable_series(daily_loads[is_train])[KEY].drop_duplicates()
            ),
            SERIES_DAY_KEY,
        )
        for predictions in (parents, series):
            assert (
                predictions.actual_gwh.between(
                    predictions.lower_bound, predictions.upper_bound
                ).mean()
                >= 0.85
            )
            assert median_relative_error(
                predictions, "forecast"
            ) <= 0.85 * median_relative_error(predictions, "baseline_gwh")

    def test_training_stores_holdout_metrics_and_every_fit_converges(
        self, spark, sample_dir, warehouse
    ):
        forecasts.train_series_models(spark, sample_dir, warehouse)
        backtests.evaluate_models_holdout(spark, sample_dir, warehouse)
        metrics = warehouse.read(ModelStore().metrics)
        holdout_metrics = (
            metrics.select(*SERIES_KEY, "holdout.*").dropna().drop("holdout_from")
        )
        assert_same_rows(
            holdout_metrics, warehouse.read("holdout_metrics").drop("smape")
        )
        assert metrics.where("NOT converged").isEmpty()

    def test_pooled_model_beats_recent_mean(self, spark, sample_dir):
        predictions = spark_to_pandas(
            backtests.pooled_model_forecast(spark, sample_dir)
        )
        assert median_relative_error(
            predictions, "forecast"
        ) <= 0.8 * median_relative_error(predictions, "baseline_gwh")

    def test_model_beats_external_service_with_calibrated_intervals_at_every_lead_time(
        self, spark, sample_dir
    ):
        overall = spark_to_pandas(
            backtests.model_versus_service(spark, sample_dir)
        ).query("level == 'all'")
        assert (overall.model_mae < overall.service_mae).all()
        assert overall.model_coverage.between(0.9, 0.99).all()

    def test_colder_weather_increases_demand_for_heating_series(
        self, spark, sample_dir
    ):
        heating_series = sql_to_pandas(sample_dir, forecasts_sql.HEATING_SERIES)
        scenarios = spark_to_pandas(
            forecasts.weather_scenario_forecast(spark, sample_dir)
        ).merge(heating_series)
        cold_days = scenarios[scenarios.avg_temperature - scenarios["shift"] < 5]
        by_shift = cold_days.pivot(
            index=list(SERIES_DAY_KEY), columns="shift", values="forecast"
        )
        assert (by_shift[-5] > by_shift[5]).mean() >= 0.8


class TestKnownDemand:
    def test_forecast_is_robust_to_outliers_level_shift_and_overflow(
        self, spark, tmp_path, warehouse
    ):
        data_dir = write_synthetic_demand(
            tmp_path,
            faulty=lambda loads, day: loads
            * np.select([day % 29 == 0, day % 31 == 0, day % 37 == 0], [0, 10, -1], 1),
            shifted=lambda loads, day: loads - 30 * (day < 600),
            overflowing=lambda loads, day: np.where(day == 5, 1e300, loads),
        )
        predictions = spark_to_pandas(
            forecasts.predict_coming_days(spark, data_dir, warehouse)
        ).sort_values(["series", "ts"])
        assert len(predictions) == 6
        expected = [true_gwh(COLD_MONDAY, 0), true_gwh(MILD_SATURDAY, 20)] * 3
        np.testing.assert_allclose(predictions.forecast, expected, rtol=0.01)

    def test_reports_level_shift_date_and_size_but_ignores_cold_month(
        self, spark, tmp_path
    ):
        series = {
            "steady": lambda loads, _: loads,
            "stepped": lambda loads, day: loads + 30 * (day >= 600),
        }
        (shift,) = forecasts.load_level_shifts(
            spark, write_synthetic_demand(tmp_path, **series)
        ).collect()
        assert (shift.subba, shift.first_day) == ("stepped", SYNTHETIC_DAYS[600])
        assert shift.shift_gwh == pytest.approx(30, rel=0.02)

    def test_detects_all_level_shifts_and_forecast_ignores_reverted_shift(
        self, spark, tmp_path, warehouse
    ):
        shifts = {
            "ended": [(300, 30), (480, -30)],
            "twice": [(240, 30), (490, 30)],
            "uneven": [(250, 40), (500, -20)],
        }

        def make_shift_transform(series_shifts):
            return lambda loads, day: loads + sum(
                size * (day >= start) for start, size in series_shifts
            )

        data_dir = write_synthetic_demand(
            tmp_path,
            **{
                subba: make_shift_transform(series_shifts)
                for subba, series_shifts in shifts.items()
            },
        )
        detected_shifts = forecasts.load_level_shifts(
            spark, data_dir, warehouse
        ).select("subba", "first_day", "shift_gwh")
        assert sorted(map(tuple, detected_shifts.collect())) == [
            (subba, SYNTHETIC_DAYS[start], pytest.approx(size, rel=0.02))
            for subba in shifts
            for start, size in shifts[subba]
        ]
        prediction = (
            forecasts.predict_coming_days(spark, data_dir, warehouse)
            .orderBy("series", "ts")
            .first()
        )
        assert prediction.forecast == pytest.approx(true_gwh(COLD_MONDAY, 0), rel=0.01)

    def test_summer_gap_without_weather_is_imputed_from_same_season(
        self, spark, tmp_path
    ):
        rng = np.random.default_rng(0)
        gap_day = date(2024, 7, 10)
        temperatures = {
            day: 10 - 11 * np.cos((day.month - 1) / 6 * np.pi) + rng.normal(0, 2)
            for day in SYNTHETIC_DAYS
        }
        observed_days = [day for day in SYNTHETIC_DAYS if day != gap_day]
        data_dir = write_landing_tables(
            tmp_path,
            electricity_daily=[
                make_reading(
                    day, rng.normal(1000 * true_gwh(day, temperatures[day]), 500)
                )
                for day in observed_days
            ],
            weather_daily=[weather(day, temperatures[day]) for day in observed_days],
        )
        (row,) = forecasts.estimate_missing_loads(spark, data_dir).collect()
        assert (
            92
            < row.lower_bound
            < true_gwh(gap_day, temperatures[gap_day])
            < row.upper_bound
            < 110
        )

    def test_cold_spell_gap_without_weather_is_imputed_from_adjacent_days(
        self, spark, tmp_path
    ):
        rng = np.random.default_rng(0)
        gap_day = date(2024, 1, 17)
        temperatures = {
            day: 14 + 12 * np.sin(index / 9) for index, day in enumerate(SYNTHETIC_DAYS)
        }
        temperatures = {
            day: min(baseline, -10 + 2 * max(abs((day - gap_day).days) - 2, 0))
            for day, baseline in temperatures.items()
        }
        observed_days = [day for day in SYNTHETIC_DAYS if day != gap_day]
        data_dir = write_landing_tables(
            tmp_path,
            electricity_daily=[
                make_reading(
                    day, rng.normal(1000 * true_gwh(day, temperatures[day]), 500)
                )
                for day in observed_days
            ],
            weather_daily=[weather(day, temperatures[day]) for day in observed_days],
        )
        (row,) = forecasts.estimate_missing_loads(spark, data_dir).collect()
        assert row.estimate_gwh == pytest.approx(156, rel=0.01)
        assert 150 < row.lower_bound < 156 < row.upper_bound < 162

    def test_normalisation_includes_all_loads_and_adjusts_single_winter(
        self, spark, tmp_path
    ):
        data_dir = write_synthetic_demand(
            tmp_path,
            SYNTHETIC_DAYS[420::11],
            Z1=lambda loads, day: np.where(day >= 370, loads, np.nan),
        )
        monthly_demand = forecasts.weather_normalised_demand(spark, data_dir)
        totals = dashboard.monthly_demand_rollup(spark, data_dir).where(
            "level = 'series'"
        )
        assert_same_rows(
            *(df.select("month", "total_gwh") for df in (monthly_demand, totals))
        )
        (cold_january,) = monthly_demand.where("month(month) = 1").collect()
        assert cold_january.normalised_gwh < 0.97 * cold_january.total_gwh

    def test_imputed_loads_account_for_level_shifts(self, spark, tmp_path):
        def add_level_shift(loads, day):
            return loads + 30 * (day >= 600)

        data_dir = write_synthetic_demand(
            tmp_path,
            whole=add_level_shift,
            holed=lambda loads, day: np.where(
                day % 9 == 4, np.nan, add_level_shift(loads, day)
            ),
        )
        actuals = sql_to_pandas(data_dir, current_sql.LOADS).query("subba == 'whole'")
        merged = spark_to_pandas(
            forecasts.estimate_missing_loads(spark, data_dir)
        ).merge(actuals, on="period")
        assert sorted(merged.period) == SYNTHETIC_DAYS[4::9]
        np.testing.assert_allclose(merged.estimate_gwh, merged.gwh, rtol=0.03)
        assert merged.gwh.between(merged.lower_bound, merged.upper_bound).mean() >= 0.85

    def test_predictions_use_stored_models_at_any_confidence_level(
        self, spark, tmp_path, warehouse
    ):
        forecasts.train_series_models(
            spark,
            write_synthetic_demand(tmp_path / "past", Z1=lambda loads, _: loads),
            warehouse,
        )
        same_day_forecast = weather(MILD_SATURDAY, 20.0, run_at=RUNS[-1] + timedelta(6))
        forecast_only_dir = write_landing_tables(
            tmp_path / "coming", weather_forecasts=[same_day_forecast]
        )
        for level, z_score in {0.5: 0.674, 0.95: 1.96}.items():
            (row,) = forecasts.predict_coming_days(
                spark, forecast_only_dir, warehouse, level=level
            ).collect()
            assert row.upper_bound - row.forecast == pytest.approx(
                0.5 * z_score, rel=0.15
            )

    def test_intervals_widen_with_lead_time_and_are_widest_without_temperature(
        self, spark, tmp_path
    ):
        forecast_rows = [
            weather(COLD_MONDAY + timedelta(lead), 0.0, run_at=RUNS[-1])
            for lead in range(4)
        ]
        forecast_rows[-1]["avg_temperature"] = None
        write_synthetic_demand(tmp_path, Z1=lambda loads, _: loads)
        intervals = spark_to_pandas(
            forecasts.predict_coming_days(
                spark, write_landing_tables(tmp_path, weather_forecasts=forecast_rows)
            )
        ).sort_values("ts")
        assert (
            list(np.diff(intervals.upper_bound - intervals.lower_bound) > 0)
            == [True] * 3
        )

    def test_contributions_match_true_effects_and_sum_to_prediction(
        self, spark, tmp_path, warehouse
    ):
        data_dir = write_synthetic_demand(tmp_path, Z1=lambda loads, _: loads)
        contributions = spark_to_pandas(
            forecasts.explain_coming_days(spark, data_dir, warehouse)
        ).sort_values("period")
        np.testing.assert_allclose(
            contributions[list(CONTRIBUTION_COLUMNS)],
            [[100, 0, 36, 0, 0], [100, -10, 0, 0, 0]],
            atol=0.6,
        )
        predictions = spark_to_pandas(
            forecasts.predict_coming_days(spark, data_dir, warehouse)
        ).sort_values("ts")
        np.testing.assert_allclose(contributions.forecast, predictions.forecast)

    def test_normalisation_removes_cold_winter_effect(self, spark, tmp_path):
        monthly_demand = forecasts.weather_normalised_demand(
            spark, write_synthetic_demand(tmp_path, Z1=lambda loads, _: loads)
        )
        mild_january, cold_january = (
            monthly_demand.where("month(month) = 1").orderBy("month").collect()
        )
        assert cold_january.total_gwh > 1.05 * mild_january.total_gwh
        assert cold_january.normalised_gwh == pytest.approx(
            mild_january.normalised_gwh, rel=0.01
        )
        assert cold_january.weather_gwh == pytest.approx(-mild_january.weather_gwh)

    @pytest.mark.parametrize(
        ("job", "origin"),
        [
            (backtests.rolling_origin_backtest, {"origins": [SYNTHETIC_DAYS[700]]}),
            (backtests.pooled_model_forecast, {"origin": SYNTHETIC_DAYS[700]}),
        ],
    )
    def test_loads_on_or_after_origin_do_not_leak_into_forecast(
        self, spark, tmp_path, job, origin
    ):
        baseline_dir = write_synthetic_demand(
            tmp_path / "plain", Z1=lambda loads, _: loads
        )
        shifted_dir = write_synthetic_demand(
            tmp_path / "raised", Z1=lambda loads, day: loads + 20 * (day >= 700)
        )
        assert_same_rows(
            *(
                job(spark, folder, **origin).drop("actual_gwh")
                for folder in (baseline_dir, shifted_dir)
            )
        )
