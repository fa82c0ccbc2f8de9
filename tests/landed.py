"""Building small landed tables. All rows and response bodies are made up for the tests."""

import json
import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridloom.sources.tables import SCHEMAS

DAY = date(2024, 12, 1)
RUNS = [datetime(2024, 12, 2, 20, 40) + timedelta(days) for days in range(14)]

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_landing_tables(folder: Path, **tables: list[dict]) -> str:
    """Create all table directories and append one Parquet file to each given table, with an increasing mtime."""
    for name in SCHEMAS:
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        fields = (field.split() for field in SCHEMAS[name].split(","))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in fields
        )
        table_dir = folder / f"{name}.parquet"
        file_number = len(list(table_dir.iterdir())) + 1
        file_path = table_dir / f"part-{file_number:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), file_path)
        os.utime(file_path, (file_number, file_number))
    return str(folder)


def make_reading(
    period: date | str | None = DAY, value: float | None = 1000.0, **changes
) -> dict:
    """Build a row for `electricity_daily` or `electricity_extracts`."""
    metadata = {
        "subba_name": "Zone one",
        "parent_name": "Grid",
        "timezone": "Pacific",
        "value_units": "megawatthours",
    }
    period_str = period if period is None else str(period)
    row = {
        "parent": "P",
        "subba": "Z1",
        "period": period_str,
        "value": value,
        "fetched_at": RUNS[0],
        "run_at": RUNS[0],
    }
    return row | metadata | changes


def weather(period: date = DAY, temperature: float = 10.0, **changes) -> dict:
    """Build a row for `weather_daily` or `weather_forecasts`."""
    measures = {
        "min_temperature": temperature - 4,
        "max_temperature": temperature + 4,
        "avg_temperature": temperature,
        "precipitation_sum": 0.0,
        "snowfall_sum": 0.0,
        "windspeed_10m_max": 5.0,
    }
    return (
        {"parent": "P", "period": period, "fetched_at": RUNS[0], "run_at": RUNS[0]}
        | measures
        | changes
    )


def make_prediction(
    period: date = DAY, forecast: float | None = 1.0, hour: int = 0, **changes
) -> dict:
    """Build a row for `service_forecasts`."""
    ts = datetime(period.year, period.month, period.day, hour)
    row = {
        "parent": "P",
        "series": '"Z1"',
        "ts": ts,
        "forecast": forecast,
        "lower_bound": 0.9,
        "upper_bound": 1.1,
    }
    return row | {"run_at": RUNS[0]} | changes


def record(period: date | str | None = DAY, value: object = "1000", **changes) -> dict:
    """Build one record of an electricity API response."""
    row = make_reading(period, value, **changes)
    return {
        name.replace("_", "-"): field_value
        for name, field_value in row.items()
        if name not in ("fetched_at", "run_at")
    }


def make_electricity_body(*records: object) -> str:
    return json.dumps({"response": {"total": len(records), "data": records}})


def make_weather_body(*days: dict, **changes: object) -> str:
    """Build the JSON body of a weather API response from rows created by `weather`."""
    daily_arrays = {
        "time": [str(day["period"]) for day in days],
        "temperature_2m_min": [day["min_temperature"] for day in days],
        "temperature_2m_max": [day["max_temperature"] for day in days],
    }
    for name in ("precipitation_sum", "snowfall_sum", "windspeed_10m_max"):
        daily_arrays[name] = [day[name] for day in days]
    return json.dumps({"elevation": 12, "daily": daily_arrays | changes})


def response(response_id: int, body: str | None, **changes) -> dict:
    """Build a row for `electricity_responses` or `weather_responses`."""
    request_params = {
        "parent": "P",
        "timezone": "Pacific",
        "feed": "archive",
        "latitude": 40.0,
        "longitude": -120.0,
    }
    return (
        {
            "response_id": response_id,
            "fetched_at": RUNS[0],
            "status_code": 200,
            "body": body,
        }
        | request_params
        | changes
    )
