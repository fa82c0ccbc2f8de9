"""Tests that compare reports on small datasets with hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from gridloom.plans import (
    accuracy,
    backtests,
    dashboard,
    feeds,
    forecasts,
    quality,
    snapshots,
    weather_effects,
)
from gridloom.streaming import monitors, tables
from tests.compare import assert_same_rows
from tests.landed import (
    RUNS,
    write_landing_tables,
    make_prediction,
    make_reading,
    weather,
)


def december(day):
    return date(2024, 12, day)


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    """Write a small landing dataset for two sub-areas and return its directory.

    Z1 uses 1, 3 and 2 GWh on 1, 2 and 5 December. Z2 uses 6 GWh on the 2nd, an extreme weather day.
    Z1's first reading was restated from 4 GWh, its last arrived late, and it used 5 GWh a year earlier.
    """
    return write_landing_tables(
        tmp_path_factory.mktemp("small"),
        electricity_daily=[
            make_reading(december(1), 4000.0),
            make_reading(december(1), 1000.0, fetched_at=RUNS[2]),
            make_reading(december(2), 3000.0, fetched_at=RUNS[1]),
            make_reading(december(5), 2000.0, fetched_at=RUNS[8]),
            make_reading(december(2), 6000.0, fetched_at=RUNS[1], subba="Z2"),
            make_reading(date(2023, 12, 9), 5000.0),
        ],
        weather_daily=[
            weather(december(1), 0.0),
            weather(december(2), 10.0, windspeed_10m_max=30.0, precipitation_sum=7.0),
            weather(december(5), 16.0),
        ],
        weather_forecasts=[weather(december(5), 13.0)],
        service_forecasts=[
            make_prediction(december(5), 2.5, run_at=RUNS[1]),
            make_prediction(december(9), 4.5, run_at=RUNS[5]),
        ],
        electricity_extracts=[
            make_reading(subba="Z2"),
            make_reading(),
            make_reading(value=2000.0, run_at=RUNS[1]),
        ],
    )


# Each case is (job, row filter, columns to select, expected rows).
EXAMPLES = [
    (
        dashboard.monthly_demand_rollup,
        "level = 'series' AND year(month) = 2024",
        "subba load_days total_gwh share prior_year_gwh",
        [("Z1", 3, 6, 0.5, 5), ("Z2", 1, 6, 0.5, None)],
    ),
    (
        dashboard.peak_demand_days,
        "year = 2024",
        "day_rank period total_gwh top_subba",
        [
            (1, december(2), 9, "Z2"),
            (2, december(5), 2, "Z1"),
            (3, december(1), 1, "Z1"),
        ],
    ),
    (
        dashboard.week_ahead_outlook,
        "true",
        "period forecast_gwh week_ratio",
        [(december(9), 4.5, 1.5)],
    ),
    (
        dashboard.rolling_load_trends,
        "day(period) = 5",
        "gwh mean_7d days_28d",
        [(2, 2, 3)],
    ),
    (
        dashboard.mart_daily_timeline,
        "day(period) = 2",
        "sub_areas total_gwh is_extreme_weather_day",
        [(2, 9, 1)],
    ),
    (
        quality.restatement_summary,
        "year(month) = 2024",
        "keys late_keys restated_keys revision_gwh max_settle_days",
        [(4, 1, 1, 3, 5)],
    ),
    (
        quality.load_series_gaps,
        "days < 9",
        "first_day last_day null_days",
        [(december(3), december(4), 0)],
    ),
    (
        quality.fill_weather_gaps,
        "measure = 'avg_temperature'",
        "period value",
        [(december(3), 12), (december(4), 14)],
    ),
    (
        quality.sub_area_directory,
        "subba = 'Z1'",
        "first_day last_day",
        [(date(2023, 12, 9), december(5))],
    ),
    (quality.duplicate_key_report, "true", "subba row_count landings", [("Z1", 2, 2)]),
    (
        weather_effects.extreme_weather_impact,
        "true",
        "subba baseline_mean_gwh load_ratio",
        [("Z1", 1.5, 2)],
    ),
    (
        weather_effects.extreme_weather_spells,
        "true",
        "days max_wind total_precipitation total_gwh",
        [(1, 30, 7, 9)],
    ),
    (
        weather_effects.demand_by_weather_category,
        "temperature_category = 'Warm'",
        "days mean_gwh",
        [(1, 2)],
    ),
    (
        accuracy.forecast_versus_actual,
        "true",
        "lead_days error_gwh in_band",
        [(2, 0.5, False)],
    ),
    (
        accuracy.forecast_accuracy_by_lead,
        "level = 'all'",
        "pairs mae mape coverage",
        [(1, 0.5, 0.25, 0)],
    ),
    (
        accuracy.weather_forecast_error,
        "measure = 'avg_temperature'",
        "lead_days bias rmse",
        [(3, -3, 3)],
    ),
    (
        forecasts.forecast_mean_baseline,
        "true",
        "subba days forecast",
        [("Z1", 4, 2.75)],
    ),
    (
        snapshots.extract_change_set,
        "true",
        "subba new_gwh change",
        [("Z1", 2, "update"), ("Z2", None, "delete")],
    ),
    (
        snapshots.snapshot_as_of,
        "day(as_of) = 5",
        "subba electricity_value_gwh valid_from",
        [("Z1", 2, RUNS[1])],
    ),
    (
        monitors.stream_band_breaches,
        "true",
        "period actual_gwh direction",
        [(december(5), 2, "above")],
    ),
    (
        monitors.stream_feed_freshness,
        "day(landing_day) < 4",
        "landing_day records late_records newest_period",
        [(december(2), 2, 1, december(1)), (december(3), 2, 0, december(2))],
    ),
]


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example[0].__name__)
def test_report_matches_hand_calculated_values(spark, small_dir, example):
    job, row_filter, columns, expected = example
    assert (
        sorted(
            job(spark, small_dir).filter(row_filter).select(*columns.split()).collect()
        )
        == expected
    )


@pytest.fixture(scope="module")
def rising_dir(tmp_path_factory):
    """Write a landing dataset in which Z1's load rises linearly with temperature and return its directory.

    On December n, for n from 1 to 10, it is n degrees and Z1 uses 100 + 2n GWh. Z2 uses 1 GWh per day, except for
    3 GWh on the 5th. Z2's 24 hourly readings for the 1st are 40 MWh each, except for one of 80 MWh. The 10th also has
    a load prediction. The weather forecast for the 11th is repeated once and then revised from 12 to 13 degrees.
    """
    days = range(1, 11)
    hours = [datetime(2024, 12, 1, 8) + timedelta(hours=hour) for hour in range(24)]
    return write_landing_tables(
        tmp_path_factory.mktemp("rising"),
        electricity_daily=[
            *(make_reading(december(day), 1000.0 * (100 + 2 * day)) for day in days),
            *(
                make_reading(december(day), 3000.0 if day == 5 else 1000.0, subba="Z2")
                for day in days
            ),
        ],
        electricity_hourly=[
            make_reading(value=80.0 if hour == hours[18] else 40.0, subba="Z2")
            | {"period": hour}
            for hour in hours
        ],
        weather_daily=[weather(december(day), float(day)) for day in days],
        weather_forecasts=[
            *(
                weather(december(11), temperature, run_at=run)
                for temperature, run in zip((12.0, 12.0, 13.0), RUNS[6:])
            ),
            weather(december(10), run_at=RUNS[8]),
        ],
        service_forecasts=[make_prediction(december(10), 119.0, run_at=RUNS[8])],
    )


SERIES_EXAMPLES = [
    (
        weather_effects.weather_load_correlation,
        "subba = 'Z1' AND measure = 'avg_temperature'",
        "days round(correlation,9) round(slope,9)",
        [(10, 1, 2)],
    ),
    (
        forecasts.forecast_temperature_line,
        "subba = 'Z1'",
        "days round(forecast,9)",
        [(10, 120), (10, 126)],
    ),
    (
        tables.stream_score_weather_forecasts,
        "subba = 'Z1' AND day(period) = 11",
        "run_at round(forecast,9)",
        [(RUNS[6], 124), (RUNS[7], 124), (RUNS[8], 126)],
    ),
    (
        backtests.seasonal_naive_backtest,
        "subba = 'Z1'",
        "pairs mae mse mase",
        [(3, 14, 196, None)],
    ),
    (
        quality.load_outlier_days,
        "true",
        "period gwh median_gwh window_days kind",
        [(december(5), 3, 1, 10, "high")],
    ),
    (
        feeds.hourly_to_daily,
        "true",
        "period value hours complete",
        [(december(1), 1000, 24, True)],
    ),
    (
        quality.reconcile_hourly_with_daily,
        "true",
        "hourly_mwh daily_mwh verdict",
        [(1000, 1000, "ok")],
    ),
    (
        tables.stream_parent_daily_peaks,
        "true",
        "total_mwh peak_hour peak_mwh",
        [(1000, datetime(2024, 12, 2, 2), 80)],
    ),
    (
        quality.actual_predicted_id_conflicts,
        "true",
        "actual_rows actual_gwh predicted_gwh",
        [(1, 120, 119)],
    ),
    (
        snapshots.snapshot_weather_revisions,
        "day(period) = 11",
        "version avg_temperature valid_from valid_to",
        [(1, 12, RUNS[6], RUNS[8]), (2, 13, RUNS[8], None)],
    ),
]


@pytest.mark.parametrize(
    "example", SERIES_EXAMPLES, ids=lambda example: example[0].__name__
)
def test_time_series_job_matches_hand_calculated_values(spark, rising_dir, example):
    job, row_filter, select_exprs, expected = example
    assert (
        sorted(
            job(spark, rising_dir)
            .filter(row_filter)
            .selectExpr(*select_exprs.split())
            .collect()
        )
        == expected
    )


def test_calibrated_interval_scales_forecast_by_past_relative_error(spark, small_dir):
    (row,) = accuracy.calibrate_forecast_bands(spark, small_dir, percent=50).collect()
    assert (row.scores, row.margin, row.lower_bound, row.upper_bound) == pytest.approx(
        (1, 0.2, 3.6, 5.4)
    )


def test_prediction_outcomes_use_actuals_from_extracts(spark, tmp_path):
    unbounded_day, covered_day, withdrawn_day, no_actual_day = (
        december(3) + timedelta(offset) for offset in range(4)
    )
    data_dir = write_landing_tables(
        tmp_path,
        service_forecasts=[
            *(
                make_prediction(day, 1.0)
                for day in (covered_day, withdrawn_day, no_actual_day)
            ),
            make_prediction(unbounded_day, 5.0, upper_bound=None),
            make_prediction(no_actual_day, 7.0, upper_bound=None, run_at=RUNS[5]),
        ],
        electricity_extracts=[
            *(
                make_reading(
                    day, 1000.0 if day == covered_day else 2000.0, run_at=RUNS[5]
                )
                for day in (unbounded_day, covered_day, withdrawn_day)
            ),
            make_reading(withdrawn_day, None, run_at=RUNS[6]),
        ],
    )
    outcomes_df = accuracy.mart_prediction_outcomes(spark, data_dir).select(
        "period", "forecast", "actual_gwh", "in_band"
    )
    assert sorted(outcomes_df.collect()) == [
        (unbounded_day, 5, 2, None),
        (covered_day, 1, 1, True),
    ]


def test_model_job_outputs_can_be_read_back(spark, odd_dir, warehouse):
    training_df = forecasts.training_view(spark, odd_dir)
    assert_same_rows(spark.table("training_view"), training_df)
    screening_df = forecasts.screen_unfit_series(spark, odd_dir, warehouse)
    assert_same_rows(
        warehouse.read("unfit_series"), screening_df.filter("verdict != 'ok'")
    )
    forecasts.forecast_weather_ridge(spark, odd_dir, warehouse)
    eligible_series_df = screening_df.filter("verdict = 'ok'").select("parent", "subba")
    assert_same_rows(
        warehouse.read("ridge_models").dropna().select("parent", "subba"),
        eligible_series_df,
    )
    backtests.pooled_model_forecast(spark, odd_dir, warehouse)
    assert warehouse.read("pooled_model").dropna().count() == 1
