"""Edge case tests for column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gridloom.functions.accuracy import normal_quantile
from gridloom.functions.calendar import (
    first_run_since,
    hours_in_local_day,
    parse_iso_date,
    local_day,
    run_after,
)
from gridloom.functions.labels import DEFAULT_WEATHER_THRESHOLDS, WeatherThresholds
from gridloom.functions.values import finite_or_null, unique_id, unquote_series_code
from tests.landed import RUNS


@pytest.fixture
def assert_maps(spark):
    """Return a helper asserting that an expression maps each key of `cases` (a row of the given schema) to its value."""

    def check(schema, expression, cases):
        rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        results = [
            result
            for (result,) in spark.createDataFrame(rows, schema)
            .select(expression)
            .collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return check


def test_parses_only_valid_dates_in_strict_iso_format(assert_maps):
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "2023-7-4",
        "2023-07-4 ",
        "2023-07-04\n",
        "2023-07-04T00",
        "0000-01-01",
    ]
    invalid_dates += ["2023", "2023-07"]
    assert_maps(
        "text string",
        parse_iso_date("text"),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )


def test_non_finite_numbers_become_null(assert_maps):
    assert_maps(
        "x double",
        finite_or_null("x"),
        {-1.5: -1.5, 0.0: 0.0, math.nan: None, math.inf: None, -math.inf: None},
    )


def test_cool_temperature_bounds_are_inclusive(assert_maps):
    cases = {-0.1: "Cold", 0.0: "Cool", 15.0: "Cool", 15.1: "Warm", None: "Unknown"}
    assert_maps(
        "avg_temperature double",
        DEFAULT_WEATHER_THRESHOLDS.temperature_category(),
        cases,
    )


def test_missing_wind_counts_as_low(assert_maps):
    cases = {
        9.9: "Low Wind",
        10.0: "Moderate Wind",
        20.0: "Moderate Wind",
        20.1: "High Wind",
        None: "Low Wind",
    }
    assert_maps(
        "windspeed_10m_max double", DEFAULT_WEATHER_THRESHOLDS.wind_category(), cases
    )


def test_extreme_flag_ignores_null_measures(assert_maps):
    normal_rows = [(50.0, 10.0, 25.0), (None, None, None), (None, 1.0, 1.0)]
    extreme_rows = [
        (50.1, 0.0, 0.0),
        (0.0, 10.1, 0.0),
        (0.0, 0.0, 25.1),
        (None, 11.0, None),
    ]
    schema = "precipitation_sum double, snowfall_sum double, windspeed_10m_max double"
    assert_maps(
        schema,
        DEFAULT_WEATHER_THRESHOLDS.extreme_flag(),
        dict.fromkeys(normal_rows, 0) | dict.fromkeys(extreme_rows, 1),
    )


def test_temperature_thresholds_are_configurable(assert_maps):
    category = WeatherThresholds(cool_temperature=(5, 20)).temperature_category()
    assert_maps("avg_temperature double", category, {4.0: "Cold", 18.0: "Cool"})


def test_unique_id_concatenates_period_and_subba_and_propagates_null(assert_maps):
    day = date(2024, 1, 2)
    assert_maps(
        "period date, subba string",
        unique_id(),
        {(day, "Z1"): "2024-01-02Z1", (None, "Z1"): None},
    )


def test_removes_all_double_quotes_from_series_code(assert_maps):
    assert_maps(
        "series string",
        unquote_series_code("series"),
        {'"Z1"': "Z1", "Z1": "Z1", '"Z"1 "': "Z1 "},
    )
    assert_maps(
        "series string",
        unquote_series_code(F.parse_json("series")),
        {'"Z1"': "Z1", "101": "101"},
    )


def test_local_days_handle_dst_transitions(assert_maps):
    expected_hours = {
        date(2024, 3, 10): 23,
        date(2024, 11, 2): 24,
        date(2024, 11, 3): 25,
    }
    assert_maps("day date", hours_in_local_day("day"), expected_hours)
    expected_days = {
        datetime(2024, 11, 3, 7): date(2024, 11, 3),
        datetime(2024, 11, 4, 7): date(2024, 11, 3),
    }
    assert_maps("hour timestamp_ntz", local_day("hour"), expected_days)


def test_first_run_since_is_inclusive_of_run_time(assert_maps):
    cases = {
        datetime(2022, 1, 1): RUNS[0],
        RUNS[0]: RUNS[0],
        RUNS[0].replace(second=1): RUNS[1],
        RUNS[2]: None,
    }
    assert_maps("at timestamp_ntz", first_run_since("at", RUNS[:2]), cases)


def test_run_after_returns_null_for_last_run(assert_maps):
    assert_maps(
        "at timestamp_ntz",
        run_after(F.col("at"), RUNS[:2]),
        {RUNS[0]: RUNS[1], RUNS[1]: None},
    )


def test_confidence_level_must_be_between_zero_and_one():
    assert normal_quantile(0.95) == pytest.approx(1.96, abs=1e-4)
    with pytest.raises(ValueError, match="between 0 and 1"):
        normal_quantile(95)
