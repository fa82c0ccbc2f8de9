"""Tests for validating and loading JSON responses. The malformed bodies are synthetic."""

import json
import logging
from datetime import timedelta

import pytest

from gridloom.operators.checks import CheckFailed
from gridloom.plans import feeds
from gridloom.sources import landing
from gridloom.storage import names
from tests.landed import (
    DAY,
    RUNS,
    make_weather_body,
    write_landing_tables,
    make_reading,
    record,
    make_electricity_body,
    response,
    weather,
)

NEXT_DAY = DAY + timedelta(1)

# Suffixes that could let a body escape the JSON array it is wrapped in for parsing.
JSON_INJECTION_PAYLOADS = (
    '],"x":[1',
    '],"sealed":true} <html>',
    ',{}],"x":[1',
    ",{}]}",
)


def collect_sorted_by_response(df, *columns):
    return [tuple(row) for row in df.orderBy("response_id").select(*columns).collect()]


def test_audit_classifies_electricity_responses(spark, tmp_path, warehouse):
    valid_body = make_electricity_body(record(), record())
    cases = {
        valid_body: ("ok", 2),
        f"\n {valid_body}\n": ("ok", 2),
        make_electricity_body(): ("ok", 0),
        make_electricity_body(None, 7, "text", [], record()): ("ok", 5),
        make_electricity_body(7, record(), {"x": 1, "y": 2}).replace('"y"', '"x"'): (
            "ok",
            3,
        ),
        **{
            valid_body + suffix: ("malformed", None)
            for suffix in JSON_INJECTION_PAYLOADS
        },
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "null",
                "7",
                f"[{valid_body}]",
                "<html>",
                "{'response': 1}",
            ],
            ("malformed", None),
        ),
        **dict.fromkeys(
            [
                valid_body[:-1],
                valid_body[:-40],
                valid_body + "}",
                valid_body + valid_body,
                f"{valid_body},{valid_body}",
            ],
            ("malformed", None),
        ),
        **dict.fromkeys(
            ["{}", '{"response": 1}', '{"response": {"data": null}}'], ("no_data", None)
        ),
        **dict.fromkeys(
            ['{"response": {"data": {}}}', '{"response": {"data": "[]"}}'],
            ("no_data", None),
        ),
        '{"Response": {"data": []}}': ("no_data", None),
    }
    responses = [response(response_id, body) for response_id, body in enumerate(cases)]
    responses += [
        response(100, valid_body, status_code=503),
        response(101, valid_body, status_code=None),
    ]
    expected = [*cases.values(), ("http_error", None), ("http_error", None)]

    audit = feeds.audit_electricity_responses(
        spark,
        write_landing_tables(tmp_path, electricity_responses=responses),
        warehouse,
    )

    assert collect_sorted_by_response(audit, "verdict", "record_count") == expected
    rejected_bodies = [
        (row["body"],)
        for row, (verdict, _) in zip(responses, expected, strict=True)
        if verdict != "ok"
    ]
    assert (
        collect_sorted_by_response(
            warehouse.read(landing.REJECTED_ELECTRICITY_RESPONSES), "body"
        )
        == rejected_bodies
    )


def test_audit_classifies_weather_responses(spark, tmp_path):
    def make_body(**overrides):
        return make_weather_body(weather(DAY), weather(DAY), **overrides)

    cases = {
        **dict.fromkeys(
            [make_body(), make_body(snowfall_sum=[None, 2]), make_body(extra=[1])],
            ("ok", 2),
        ),
        make_weather_body(): ("ok", 0),
        **dict.fromkeys(
            [
                make_body()[:-1],
                f"[{make_body()}]",
                *(make_body() + suffix for suffix in JSON_INJECTION_PAYLOADS),
            ],
            ("malformed", None),
        ),
        **dict.fromkeys(
            ["{}", '{"daily": null}', '{"daily": []}', '{"daily": "{}"}'],
            ("no_daily", None),
        ),
        **dict.fromkeys(
            ['{"daily": {}}', make_body(time=None), make_body(snowfall_sum="[1, 2]")],
            ("missing_array", None),
        ),
        **dict.fromkeys(
            [make_body(snowfall_sum=[1]), make_body(time=["soon"])],
            ("uneven_arrays", None),
        ),
        **{
            make_body(time=[str(DAY), entry]): ("bad_entry", None)
            for entry in (None, "2023-02-30", "2024-1-2", 5)
        },
        **{
            make_body(snowfall_sum=[1, entry]): ("bad_entry", None)
            for entry in ("2", "NaN", "", True, [2], {})
        },
    }
    data_dir = write_landing_tables(
        tmp_path,
        weather_responses=[
            response(response_id, text) for response_id, text in enumerate(cases)
        ],
    )
    assert collect_sorted_by_response(
        feeds.audit_weather_responses(spark, data_dir), "verdict", "day_count"
    ) == [*cases.values()]


def test_each_record_is_either_loaded_or_quarantined(spark, tmp_path, warehouse):
    valid_cases = [
        (record(value="12.5"), 12.5),
        (record(value=-3, subba=101), -3.0),
        (record(value="NaN"), None),
    ]
    rejected_cases = [
        (None, "bad_period"),
        (json.dumps(record()), "bad_period"),
        (record("2023-02-30", subba=None), "bad_period"),
        (record(value="", subba=None), "no_subba"),
        *(
            (record(value=value, parent="Q"), "bad_value")
            for value in ("", "12,345", " 1", "1d", "Infinity", False)
        ),
        (record("2021-12-31", timezone="pacific"), "other_facet"),
        *(
            (record(period), "out_of_range")
            for period in ("2021-12-31", RUNS[1].date())
        ),
    ]
    body = make_electricity_body(
        *(element for element, _ in valid_cases + rejected_cases)
    )

    result = feeds.load_electricity_feed(
        spark,
        write_landing_tables(tmp_path, electricity_responses=[response(1, body)]),
        warehouse,
    )

    assert [(row.subba, row.value) for row in result.orderBy("position").collect()] == [
        (str(element["subba"]), value) for element, value in valid_cases
    ]
    quarantine = warehouse.read(landing.REJECTED_RECORDS).orderBy("position")
    assert [row.reason for row in quarantine.collect()] == [
        reason for _, reason in rejected_cases
    ]


def test_load_overwrites_table_and_logs_row_count(spark, tmp_path, warehouse, caplog):
    data_dir = write_landing_tables(
        tmp_path,
        electricity_responses=[response(1, make_electricity_body(record(), record()))],
    )
    feeds.load_electricity_feed(spark, data_dir, warehouse)
    with caplog.at_level(logging.INFO, "gridloom"):
        feeds.load_electricity_feed(spark, data_dir, warehouse)
    assert warehouse.read(landing.ELECTRICITY_RECORDS).count() == 2
    assert f"wrote 2 rows for {landing.ELECTRICITY_RECORDS}" in caplog.text


@pytest.mark.parametrize(
    ("body", "strict"),
    [
        (make_electricity_body(record(), record(), record(value="n/a")), True),
        ("<html>", False),
    ],
)
def test_failed_load_preserves_previous_table(spark, tmp_path, warehouse, body, strict):
    valid_dir = write_landing_tables(
        tmp_path / "good",
        electricity_responses=[response(1, make_electricity_body(record()))],
    )
    invalid_dir = write_landing_tables(
        tmp_path / "bad", electricity_responses=[response(2, body)]
    )
    feeds.load_electricity_feed(spark, valid_dir, warehouse)
    with pytest.raises(CheckFailed):
        feeds.load_electricity_feed(spark, invalid_dir, warehouse, strict=strict)
    warehouse.refresh()
    assert collect_sorted_by_response(
        warehouse.read(landing.ELECTRICITY_RECORDS), "response_id"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("job", "feed", "table", "expected"),
    [
        (
            feeds.load_past_weather_feed,
            "archive",
            names.RAW_PAST_WEATHER,
            [(1, NEXT_DAY, None), (2, DAY, 1.0)],
        ),
        (
            feeds.load_forecast_weather_feed,
            "forecast",
            names.RAW_FORECAST_WEATHER,
            [(1, NEXT_DAY, None)],
        ),
    ],
)
def test_past_weather_accumulates_but_latest_forecast_replaces_previous(
    spark, tmp_path, warehouse, job, feed, table, expected
):
    duplicate_day_body = make_weather_body(
        weather(NEXT_DAY, 3.0), weather(NEXT_DAY, max_temperature=None)
    )
    responses = [
        response(
            2, make_weather_body(weather(DAY, 1.0), weather(NEXT_DAY, 2.0)), feed=feed
        ),
        response(1, duplicate_day_body, feed=feed, fetched_at=RUNS[1]),
        response(
            3,
            make_weather_body(weather(DAY, 9.0), snowfall_sum=[]),
            feed=feed,
            fetched_at=RUNS[2],
        ),
    ]
    job(spark, write_landing_tables(tmp_path, weather_responses=responses), warehouse)
    assert (
        collect_sorted_by_response(
            warehouse.read(table), "response_id", "period", "avg_temperature"
        )
        == expected
    )


def test_start_date_and_horizon_are_configurable(spark, tmp_path):
    days = [RUNS[0].date() + timedelta(lead) for lead in (-1, 0, 1, 2)]
    data_dir = write_landing_tables(
        tmp_path,
        electricity_responses=[response(1, make_electricity_body(*map(record, days)))],
        weather_responses=[
            response(1, make_weather_body(*map(weather, days)), feed="forecast")
        ],
    )
    records = feeds.load_electricity_feed(spark, data_dir, start=days[1])
    forecast = feeds.load_forecast_weather_feed(spark, data_dir, horizon_days=2)
    assert [row.period for row in records.collect()] == [str(days[1])]
    assert sorted(row.period for row in forecast.collect()) == days[1:3]


def test_row_cap_truncates_within_a_day_and_counts_dropped_rows(spark, tmp_path):
    rows = [
        make_reading(DAY - timedelta(days_ago), subba=subba)
        for days_ago in range(4)
        for subba in "cab"
    ]
    rows += [make_reading(parent="small"), make_reading(NEXT_DAY, timezone="Eastern")]
    extract = feeds.newest_capped_extract(
        spark, write_landing_tables(tmp_path, electricity_daily=rows), cap=5
    )
    assert [
        (row.subba, row.row_rank, row.dropped_rows)
        for row in extract.orderBy("parent", "row_rank").collect()
    ] == [
        *((subba, rank, 7) for rank, subba in enumerate("abcab", 1)),
        ("Z1", 1, 0),
    ]
