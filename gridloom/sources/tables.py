"""Schemas and readers for the landing tables. Each is a Parquet file or directory at `<data_dir>/<table_name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.columns import WEATHER_MEASURES
from gridloom.storage.files import Folder

_RECORD_SCHEMA = (
    "period string, subba string, subba_name string, parent string, parent_name string, timezone string,"
    " value double, value_units string"
)
_WEATHER_SCHEMA = "parent string, period date, " + ", ".join(
    f"{measure} double" for measure in WEATHER_MEASURES
)

SCHEMAS = {
    "electricity_daily": f"{_RECORD_SCHEMA}, fetched_at timestamp_ntz",
    "electricity_extracts": f"{_RECORD_SCHEMA}, run_at timestamp_ntz",
    "electricity_hourly": "period timestamp_ntz, subba string, parent string, value double, fetched_at timestamp_ntz",
    "weather_daily": f"{_WEATHER_SCHEMA}, fetched_at timestamp_ntz",
    "weather_forecasts": f"{_WEATHER_SCHEMA}, run_at timestamp_ntz",
    "service_forecasts": (
        "parent string, series string, ts timestamp_ntz, forecast double, lower_bound double, upper_bound double,"
        " run_at timestamp_ntz"
    ),
    "electricity_responses": (
        "response_id bigint, fetched_at timestamp_ntz, parent string, timezone string, status_code int, body string"
    ),
    "weather_responses": (
        "response_id bigint, fetched_at timestamp_ntz, feed string, parent string, latitude double, longitude double,"
        " status_code int, body string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the table as a file stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landing_dir = Folder(spark, data_dir)
    table_path = f"{table_name}.parquet"
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(
        landing_dir.path(
            "{" + table_path + "}" if landing_dir.is_file(table_path) else table_path
        )
    )
