"""Incremental ingestion of the feeds' JSON responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.columns import PARENT_DAY_KEY, SERIES_DAY_KEY
from gridloom.functions.calendar import day_of
from gridloom.sources import weather_feed
from gridloom.sources.landing import LandingWriter
from gridloom.sources.responses import ENTRY_ORDER
from gridloom.sources.tables import stream_table
from gridloom.storage.dated import Backlog, DatePartitionedTable
from gridloom.storage.scratch import run_concurrently, create_scratch_warehouse
from gridloom.storage.warehouse import Release, Warehouse
from gridloom.streaming.runner import process_exactly_once

PREFIX = "live_"
ELECTRICITY = DatePartitionedTable("live_electricity")
PAST_WEATHER = DatePartitionedTable("live_past_weather")
FORECAST_WEATHER = "live_forecast_weather"
FORECAST_RESPONSES = "live_forecast_responses"
LOADS_JOIN_BACKLOG = Backlog(f"{ELECTRICITY.name}.unjoined")
WEATHER_JOIN_BACKLOG = Backlog(f"{PAST_WEATHER.name}.unjoined")


def stream_electricity_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert newly landed electricity responses into the raw table, keeping the latest record per key."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    responses = stream_table(spark, data_dir, "electricity_responses", files_per_batch)
    process_exactly_once(
        warehouse, "electricity_feed", responses, _process_electricity_batch
    )
    return warehouse.read(ELECTRICITY.name).select(
        *SERIES_DAY_KEY, "subba_name", "value", "response_id"
    )


def stream_weather_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest both weather feeds, upserting past weather and keeping the latest forecast for each parent."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    responses = stream_table(spark, data_dir, "weather_responses", files_per_batch)
    process_exactly_once(warehouse, "weather_feed", responses, _process_weather_batch)
    past_df, forecast_df = (
        warehouse.read(table).select(
            F.lit(feed).alias("feed"), *weather_feed.DAY_COLUMNS
        )
        for feed, table in (
            (weather_feed.PAST_FEED, PAST_WEATHER.name),
            (weather_feed.FORECAST_FEED, FORECAST_WEATHER),
        )
    )
    return past_df.union(forecast_df)


def _process_electricity_batch(release: Release, responses: DataFrame) -> None:
    records_df = (
        LandingWriter(release, PREFIX, append=True)
        .electricity(responses)
        .withColumn("period", day_of("period"))
    )
    days = ELECTRICITY.days_of(records_df)
    ELECTRICITY.upsert(release, days, records_df, SERIES_DAY_KEY, ENTRY_ORDER)
    LOADS_JOIN_BACKLOG.add(release, days)


def _process_weather_batch(release: Release, responses: DataFrame) -> None:
    warehouse = release.warehouse
    valid_df = LandingWriter(release, PREFIX, append=True).weather(responses)

    def upsert_past_weather() -> None:
        records_df = weather_feed.explode_daily_arrays(
            weather_feed.past_responses(valid_df)
        )
        days = PAST_WEATHER.days_of(records_df)
        PAST_WEATHER.upsert(release, days, records_df, PARENT_DAY_KEY, ENTRY_ORDER)
        WEATHER_JOIN_BACKLOG.add(release, days)

    def replace_forecasts() -> None:
        # Store the latest responses as well as their daily rows: an empty forecast must still supersede older ones.
        existing_df = warehouse.find(FORECAST_RESPONSES)
        candidates_df = (
            valid_df if existing_df is None else valid_df.unionByName(existing_df)
        )
        latest_df = release.replace(
            FORECAST_RESPONSES,
            weather_feed.get_latest_forecast_responses(candidates_df),
        ).rows
        release.replace(
            FORECAST_WEATHER, weather_feed.extract_latest_forecast_days(latest_df)
        )

    run_concurrently(warehouse.spark, upsert_past_weather, replace_forecasts)
