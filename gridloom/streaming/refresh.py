"""Incremental daily refresh built on the feed streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators import marts
from gridloom.operators.checks import CheckFailed
from gridloom.operators.days import Days
from gridloom.plans.refresh import DailyRun, RawTables
from gridloom.sources.current import read_latest_landing_time
from gridloom.storage import names
from gridloom.storage.dated import Backlog, DatePartitionedTable
from gridloom.storage.scratch import create_scratch_warehouse
from gridloom.storage.warehouse import Release, Warehouse
from gridloom.streaming import feeds

HISTORY = DatePartitionedTable(names.JOINED_HISTORY)
MART = DatePartitionedTable(names.FINAL_MART)

_LIVE_TABLES = RawTables(
    feeds.ELECTRICITY.name, feeds.PAST_WEATHER.name, feeds.FORECAST_WEATHER
)
_STALE_MART_DAYS = Backlog(f"{MART.name}.stale")


def stream_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the daily job on the responses landed since the last call, producing the same mart as a full reload.

    The history and mart are rewritten only for the days covered by those responses and the predicted days. Training
    still reads the full history. The run fails if a feed contains only failed responses.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    run = IncrementalRun(
        warehouse, data_dir, read_latest_landing_time(spark, data_dir), raw=_LIVE_TABLES
    )
    for ingest_feed in (feeds.stream_electricity_feed, feeds.stream_weather_feed):
        ingest_feed(spark, data_dir, warehouse, files_per_batch=files_per_batch)
    for table in _LIVE_TABLES:
        if not warehouse.has_rows(table):
            run.refuse_failed_feed(table)
    run.execute(first_step="build_inputs")
    return warehouse.read(MART.name)


class IncrementalRun(DailyRun):
    """A daily run that reprocesses the days changed by the streams.

    Each step commits the downstream backlog in the same release as its output, so an interruption between steps loses
    no pending days. A table left unpartitioned by a full reload is fully rebuilt once.
    """

    def _store_history(self, release: Release) -> None:
        warehouse = self.warehouse
        if HISTORY.is_filed(warehouse):
            days = feeds.LOADS_JOIN_BACKLOG.days(
                warehouse
            ) | feeds.WEATHER_JOIN_BACKLOG.days(warehouse)
            loads_df, weather_df = (
                table.stored_on(warehouse, days)
                for table in (feeds.ELECTRICITY, feeds.PAST_WEATHER)
            )
            HISTORY.rewrite(
                release,
                days,
                marts.build_joined_history(loads_df, weather_df).select(
                    *marts.HISTORY_COLUMNS
                ),
            )
        else:
            days = Days.of(warehouse.read(feeds.ELECTRICITY.name))
            HISTORY.replace(
                release,
                days,
                self._history().select(*marts.HISTORY_COLUMNS),
                in_months=True,
            )
        feeds.LOADS_JOIN_BACKLOG.reset(release)
        feeds.WEATHER_JOIN_BACKLOG.reset(release)
        _STALE_MART_DAYS.add(release, days)

    def _store_mart(self, release: Release, predictions_df: DataFrame) -> None:
        warehouse = self.warehouse
        null_period_df = predictions_df.filter(F.isnull("period"))
        if count := null_period_df.count():
            raise CheckFailed(
                f"{count} rows of {MART.name} have no period", null_period_df
            )
        forecast_days = Days.of(warehouse.read(names.SCAFFOLD))
        if HISTORY.is_filed(warehouse) and MART.is_filed(warehouse):
            days = _STALE_MART_DAYS.days(warehouse) | forecast_days
            MART.rewrite(
                release,
                days,
                marts.add_category_labels(
                    marts.union_history_and_predictions(
                        HISTORY.stored_on(warehouse, days), predictions_df
                    )
                ),
            )
        else:
            history_df = warehouse.read(HISTORY.name)
            mart_df = marts.add_category_labels(
                marts.union_history_and_predictions(history_df, predictions_df)
            )
            MART.replace(
                release, Days.of(history_df) | forecast_days, mart_df, in_months=True
            )
        # The next run must retract these predictions even if it has no new data for their days.
        _STALE_MART_DAYS.reset(release, forecast_days)
