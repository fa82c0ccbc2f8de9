"""Small tables, made up for the tests, in which odd rows are the rule and every kind of dirt is frequent.

They keep just what the feeds guarantee: keys and landing times are filled, and rows that share them are copies.
"""

import math
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from itertools import count, product
from random import Random

from gridloom.columns import WEATHER_MEASURES
from tests.landed import (
    RUNS,
    make_weather_body,
    make_prediction,
    make_reading,
    record,
    make_electricity_body,
    response,
    weather,
)

# The last two sub-area codes for parent "P" sort differently by code point than by UTF-16 code unit.
SERIES = [
    *product(["P"], ["Z1", "z1", "Z1 ", "", "101", 'Q"1', "～", "\U0001f50c"]),
    *product(["p", "P ", "PZ", "Ünï", "no weather"], ["Z1", "1"]),
]
WEATHER_PARENTS = ["P", "p", "P ", "PZ", "Ünï", "no sub-areas"]
BAD_PERIODS = [
    None,
    "",
    "None",
    "2023-7-4",
    "2023-02-30",
    "2024-12-01 ",
    "2024-12-01\n",
    "2024-12-01T00",
    "２０２４-12-01",
]
NULL_OR_NON_FINITE = [None, math.nan, math.inf, -math.inf]
BOUNDARY_VALUES = [0.0, -0.1, 10.0, 15.0, 15.1, 20.0, 25.0, 25.1, 50.0, 50.1]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        "electricity_daily": _generate_electricity_daily(rng),
        "electricity_extracts": _generate_electricity_extracts(rng),
        "electricity_hourly": _generate_electricity_hourly(rng),
        "weather_daily": _generate_weather_daily(rng),
        "weather_forecasts": _generate_weather_forecasts(rng),
        "service_forecasts": _generate_service_forecasts(rng),
    }
    tables = {name: _add_duplicates(rng, list(rows)) for name, rows in tables.items()}
    return tables | {
        "electricity_responses": _add_retries_and_failures(
            rng, _generate_electricity_responses(rng)
        ),
        "weather_responses": _add_retries_and_failures(
            rng, _generate_weather_responses(rng)
        ),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows += rng.choices(rows, k=len(rows) // 20)
    return rng.sample(rows, len(rows))


def _sample_fraction(rng: Random, items: list, fraction: float) -> list:
    return [item for item in items if rng.random() < fraction]


def _date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(offset) for offset in range(num_days)]


def _generate_arrival_times(rng: Random, scheduled_at: datetime) -> list[datetime]:
    """Return one on-time or late arrival time, occasionally with one or two redeliveries."""
    delays = {rng.choice([0, 0, 0, 1, 2, 9])} | set(_sample_fraction(rng, [3, 30], 0.1))
    return [scheduled_at + timedelta(delay) for delay in sorted(delays)]


def _generate_value(rng: Random, base_value: float) -> float | None:
    return (
        rng.choice([*NULL_OR_NON_FINITE, 0.0, -base_value, 9 * base_value])
        if rng.random() < 0.15
        else base_value
    )


def _generate_weather_row(
    rng: Random, day: date, edge_values: list, **overrides
) -> dict:
    row = weather(
        day,
        round(rng.uniform(-8, 28), 1),
        windspeed_10m_max=round(rng.uniform(0, 32), 1),
        **overrides,
    )
    return row | {
        measure: rng.choice(edge_values)
        for measure in _sample_fraction(rng, WEATHER_MEASURES, 0.06)
    }


def _generate_electricity_daily(rng: Random) -> Iterator[dict]:
    sparse_days = [date(2021, 12, 31), *_date_range(date(2023, 10, 3), 360)[::7]]
    for parent, subba in SERIES:
        key = {"parent": parent, "subba": subba}
        for day in _sample_fraction(
            rng, sparse_days + _date_range(date(2024, 9, 27), 80), 0.92
        ):
            for fetched_at in _generate_arrival_times(
                rng, datetime.combine(day + timedelta(1), time(20, 40))
            ):
                attributes = {
                    "subba_name": rng.choice([None, "Zone", "zone", "Zône"]),
                    "timezone": rng.choice(
                        ["Pacific", "Pacific", "Pacific", "pacific", None]
                    ),
                }
                yield make_reading(
                    day,
                    _generate_value(rng, rng.randint(900, 1100)),
                    fetched_at=fetched_at,
                    **key,
                    **attributes,
                )
        if parent != "p":
            yield from (
                make_reading(period, **key)
                for period in _sample_fraction(rng, BAD_PERIODS, 0.5)
            )
    for day in _date_range(date(2024, 10, 7), 70):
        yield make_reading(day, 700.1, subba="constant")
        yield make_reading(day, 0.0, subba="zero")
        yield make_reading(day, None, subba="always null")
    yield make_reading(subba="one day")
    yield make_reading("None", subba="never dated")


def _generate_electricity_extracts(rng: Random) -> Iterator[dict]:
    for (parent, subba), run_at in _sample_fraction(
        rng, list(product(SERIES, RUNS[:4] + RUNS[5:])), 0.9
    ):
        periods = _sample_fraction(
            rng, _date_range(run_at.date() - timedelta(3), 4), 0.9
        ) + _sample_fraction(rng, BAD_PERIODS, 0.02)
        for period in periods:
            value = _generate_value(rng, 1000.0)
            name = rng.choice([None, "Zone", "Renamed"])
            yield make_reading(
                period,
                value,
                parent=parent,
                subba=subba,
                subba_name=name,
                run_at=run_at,
            )
    yield make_reading("None", run_at=RUNS[4])


def _generate_electricity_hourly(rng: Random) -> Iterator[dict]:
    dst_window_starts = (datetime(2024, 3, 9), datetime(2024, 10, 31))
    hours = [
        start + timedelta(hours=hour)
        for start in dst_window_starts
        for hour in range(120)
    ]
    for parent, subba in SERIES[:2] + SERIES[-2:]:
        for hour in _sample_fraction(rng, hours, 0.9):
            for fetched_at in _generate_arrival_times(rng, hour):
                value = _generate_value(rng, rng.randint(40, 42))
                yield {
                    "parent": parent,
                    "subba": subba,
                    "period": hour,
                    "value": value,
                    "fetched_at": fetched_at,
                }
    for (parent, subba), hour in product(SERIES[2:8], hours):
        yield {
            "parent": parent,
            "subba": subba,
            "period": hour,
            "value": 41.5,
            "fetched_at": hour,
        }


def _generate_weather_daily(rng: Random) -> Iterator[dict]:
    for parent in WEATHER_PARENTS:
        days = (
            _date_range(date(2024, 9, 1), 10)
            + _date_range(date(2024, 9, 18), 2)
            + _date_range(date(2024, 9, 28), 79)
        )
        for day in _sample_fraction(rng, days, 0.95):
            for fetched_at in _generate_arrival_times(
                rng, datetime.combine(day, time(20, 40))
            ):
                yield _generate_weather_row(
                    rng,
                    day,
                    NULL_OR_NON_FINITE + BOUNDARY_VALUES,
                    parent=parent,
                    fetched_at=fetched_at,
                )


def _generate_weather_forecasts(rng: Random) -> Iterator[dict]:
    for parent, run_at in _sample_fraction(
        rng, list(product(WEATHER_PARENTS, RUNS)), 0.8
    ):
        for day in _sample_fraction(rng, _date_range(run_at.date(), 5), 0.9):
            unrevised_row = weather(day, parent=parent, run_at=run_at)
            yield rng.choice(
                [
                    unrevised_row,
                    _generate_weather_row(
                        rng, day, NULL_OR_NON_FINITE, parent=parent, run_at=run_at
                    ),
                ]
            )


def _generate_service_forecasts(rng: Random) -> Iterator[dict]:
    runs = [*RUNS[1:], RUNS[2] + timedelta(hours=1)]
    for (parent, subba), run_at in _sample_fraction(
        rng, list(product([*SERIES, ("P", "unknown")], runs)), 0.8
    ):
        for day in _date_range(run_at.date() - timedelta(1), 7):
            for series, hour in [
                (f'"{subba}"', 0),
                *_sample_fraction(rng, [(subba, 0), (f'"{subba}"', 13)], 0.1),
            ]:
                row = make_prediction(
                    day,
                    rng.choice([1.0, 1.05]),
                    hour,
                    parent=parent,
                    series=series,
                    run_at=run_at,
                )
                columns_to_corrupt = _sample_fraction(
                    rng, ["forecast", "lower_bound", "upper_bound"], 0.1
                )
                yield row | {
                    name: rng.choice([*NULL_OR_NON_FINITE, 0.0, 2.0])
                    for name in columns_to_corrupt
                }


def _generate_electricity_responses(rng: Random) -> Iterator[dict]:
    edge_case_fields = [
        *(
            {"value": value}
            for value in (
                None,
                "NaN",
                "",
                "12,345",
                "n/a",
                "Infinity",
                True,
                [1],
                -3.5,
                "0.25",
            )
        ),
        *(
            {"period": period}
            for period in (*BAD_PERIODS, "2021-12-31", "2025-01-01", 20241201)
        ),
        *({"subba": subba} for subba in (None, 101, "Ünï")),
        *({name: text} for name in ("parent", "timezone") for text in (None, "p")),
        {"subba-name": None, "unknown": {"nested": [1]}},
    ]
    for parent, fetched_at in product(["P", "Ünï", "no weather"], RUNS[:4]):
        days = _date_range(fetched_at.date() - timedelta(59), 60)[
            0 if fetched_at == RUNS[0] else -4 :
        ]
        for subba in ["Z1", "101"] if fetched_at == RUNS[0] else ["Z1", "101", "new"]:
            records = [
                record(day, str(rng.randint(999, 1002)), parent=parent, subba=subba)
                for day in days
            ]
            records += [
                rng.choice(records) | fields
                for fields in _sample_fraction(rng, edge_case_fields, 0.3)
            ]
            records += _sample_fraction(rng, [None, 7, "text", [], {}], 0.2)
            body = make_electricity_body(*rng.sample(records, len(records)))
            yield {"parent": parent, "fetched_at": fetched_at, "body": body}


def _generate_weather_responses(rng: Random) -> Iterator[dict]:
    malformed_fields = [
        {"time": None},
        {"snowfall_sum": []},
        {"snowfall_sum": 3},
        {"time": ["2024-02-30"] * 5},
    ]
    for parent, fetched_at, feed in product(
        ["P", "Ünï", "no sub-areas"], RUNS[:4], ["archive", "forecast", "Archive"]
    ):
        past_days = _date_range(fetched_at.date() - timedelta(60), 60)[
            0 if fetched_at == RUNS[0] else -4 :
        ]
        days = _date_range(fetched_at.date(), 4) if feed == "forecast" else past_days
        rows = [
            _generate_weather_row(rng, day, [None, 3, *BOUNDARY_VALUES])
            for day in [*days, days[-1]]
        ]
        request = {"parent": parent, "feed": feed, "fetched_at": fetched_at}
        yield from (
            request | {"body": make_weather_body(*rows, **fields)}
            for fields in [{}, *_sample_fraction(rng, malformed_fields, 0.2)]
        )


def _add_retries_and_failures(rng: Random, calls: Iterator[dict]) -> list[dict]:
    """Return a response for each API call plus occasional retries and failures, in random order."""
    ids, responses = count(1), []
    for call in calls:
        invalid_bodies = (
            None,
            "",
            "<html></html>",
            "[]",
            "{}",
            '{"response": {"data": {}}, "daily": []}',
            call["body"][:-9],
        )
        retry_overrides = [
            {},
            {"status_code": 503},
            {"status_code": None},
            *({"body": body} for body in invalid_bodies),
        ]
        responses += [
            response(next(ids), **call | overrides)
            for overrides in [{}, *_sample_fraction(rng, retry_overrides, 0.1)]
        ]
    return rng.sample(responses, len(responses))
