"""Load and audit the landed JSON responses from the electricity and weather feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.columns import HISTORY_START, SERIES_DAY_KEY
from gridloom.functions.calendar import GRID_ZONE, GRID_ZONE_NAME
from gridloom.operators.cleaning import get_latest_readings
from gridloom.operators.hourly import aggregate_daily_totals
from gridloom.operators.layout import BUCKET_COLUMN, MonthLayout
from gridloom.operators.ranking import get_latest_n_per_parent
from gridloom.sources import electricity_feed, landing, weather_feed
from gridloom.sources.current import read_hourly_readings
from gridloom.sources.landing import LandingWriter
from gridloom.sources.responses import is_ok
from gridloom.sources.tables import read_table
from gridloom.storage import names
from gridloom.storage.scratch import checkpointed, create_scratch_warehouse
from gridloom.storage.warehouse import Warehouse, compact_partitions


def load_electricity_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    start: date = HISTORY_START,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the raw electricity table with the records from all valid responses, including duplicates.

    A record's date must be between `start` and its fetch date, inclusive. Invalid responses and records are written
    to quarantine tables; with `strict`, any of them fails the load instead.
    """
    with (warehouse or create_scratch_warehouse(spark)).release() as release:
        return LandingWriter(release, strict=strict).electricity(
            read_table(spark, data_dir, "electricity_responses"), start
        )


def load_past_weather_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the raw historical weather table, taking each day from the latest valid response that contains it."""
    with (warehouse or create_scratch_warehouse(spark)).release() as release:
        responses = weather_feed.past_responses(
            read_table(spark, data_dir, "weather_responses")
        )
        valid_responses = LandingWriter(release, "past_", strict=strict).weather(
            responses
        )
        return release.replace(
            names.RAW_PAST_WEATHER, weather_feed.extract_past_days(valid_responses)
        ).rows


def load_forecast_weather_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    horizon_days: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the raw weather forecast table with each parent's latest valid forecast.

    All forecast days are loaded unless `horizon_days` is given.
    """
    with (warehouse or create_scratch_warehouse(spark)).release() as release:
        responses = weather_feed.forecast_responses(
            read_table(spark, data_dir, "weather_responses")
        )
        valid_responses = LandingWriter(release, "forecast_", strict=strict).weather(
            responses
        )
        written_table = release.replace(
            names.RAW_FORECAST_WEATHER,
            weather_feed.extract_latest_forecast_days(valid_responses, horizon_days),
        )
    return written_table.rows.select(*weather_feed.DAY_COLUMNS)


def audit_electricity_responses(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate each electricity response, distinguishing failed requests from empty results."""
    validated_responses = electricity_feed.validate_responses(
        read_table(spark, data_dir, "electricity_responses")
    )
    audit = validated_responses.withColumn(
        "record_count", F.array_size("records")
    ).drop("records")
    staged_audit = _quarantine_rejected_responses(
        warehouse or create_scratch_warehouse(spark),
        landing.REJECTED_ELECTRICITY_RESPONSES,
        audit,
    )
    return staged_audit.select("response_id", "parent", "verdict", "record_count")


def audit_weather_responses(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate each weather response, checking for missing fields, mismatched array lengths and invalid entries."""
    validated_responses = weather_feed.judge_responses(
        read_table(spark, data_dir, "weather_responses")
    )
    audit = validated_responses.withColumn(
        "day_count", F.array_size("daily.time")
    ).drop("daily")
    staged_audit = _quarantine_rejected_responses(
        warehouse or create_scratch_warehouse(spark),
        landing.REJECTED_WEATHER_RESPONSES,
        audit,
    )
    return staged_audit.select("response_id", "parent", "feed", "verdict", "day_count")


def quarantine_electricity_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine the invalid records in valid electricity responses, with the rejection reason."""
    validated_responses = electricity_feed.validate_responses(
        read_table(spark, data_dir, "electricity_responses")
    )
    rejected_records = electricity_feed.validate_records(validated_responses).filter(
        F.col("reason").isNotNull()
    )
    warehouse = warehouse or create_scratch_warehouse(spark)
    return warehouse.replace(
        landing.REJECTED_RECORDS,
        compact_partitions(rejected_records.select(*landing.REJECTED_RECORD_COLUMNS)),
    )


def newest_capped_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    timezone: str = GRID_ZONE_NAME,
    start: date = HISTORY_START,
    end: date = date(2024, 12, 15),
    cap: int = 10_000,
) -> DataFrame:
    """Reproduce one feed request from the raw table: filter by time zone and date range, and keep the latest rows.

    The feed silently truncates results at its row limit; `dropped_rows` counts the truncated rows for each parent.
    """
    records = read_table(spark, data_dir, "electricity_daily")
    # Filter on the latest record's time zone. Using a numeric flag keeps deduplication on its fast path.
    flagged_records = records.withColumn(
        "in_zone", (F.col("timezone") == timezone).cast("int")
    )
    matches_request = (F.col("in_zone") == 1) & F.col("period").between(start, end)
    latest_readings = get_latest_readings(
        flagged_records, "in_zone", layout=MonthLayout.of(records)
    )
    readings = checkpointed(
        latest_readings.filter(matches_request).drop("in_zone", BUCKET_COLUMN)
    )
    return get_latest_n_per_parent(readings, cap).select(
        *SERIES_DAY_KEY, "value", "row_rank", "dropped_rows"
    )


def hourly_to_daily(
    spark: SparkSession, data_dir: str, *, zone: str = GRID_ZONE
) -> DataFrame:
    """Sum the hourly feed by local calendar day and flag whether each day has all its hours."""
    return aggregate_daily_totals(read_hourly_readings(spark, data_dir), zone)


def _quarantine_rejected_responses(
    warehouse: Warehouse, quarantine_table: str, audit: DataFrame
) -> DataFrame:
    """Stage the audit so that response bodies are parsed only once, then quarantine the rejected responses."""
    with warehouse.release() as release:
        staged_audit = release.stage("response_audit", audit).rows
        release.replace(
            quarantine_table,
            compact_partitions(
                staged_audit.filter(~is_ok()).select(*landing.REJECTED_RESPONSE_COLUMNS)
            ),
        )
    return staged_audit
