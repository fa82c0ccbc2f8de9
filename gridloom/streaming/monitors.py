"""Monitor the electricity stream for freshness and for actuals outside their prediction band."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.columns import BOUND_COLUMNS, SERIES_DAY_KEY
from gridloom.functions.calendar import day_of, is_late, parse_iso_date
from gridloom.functions.values import all_not_null, finite_or_null, to_gwh
from gridloom.operators import cleaning
from gridloom.operators.days import Days
from gridloom.operators.joins import join_as_of
from gridloom.operators.latest import get_earliest_by_key
from gridloom.sources.tables import stream_table
from gridloom.storage.dated import DatePartitionedTable, month_partition
from gridloom.storage.scratch import run_concurrently, create_scratch_warehouse
from gridloom.storage.warehouse import Release, Warehouse
from gridloom.streaming.runner import (
    process_exactly_once,
    multiplex_streams,
    demultiplex_batch,
)

SEEN_RECORDS = DatePartitionedTable("freshness_records", day="landing_day")
FRESHNESS = DatePartitionedTable("feed_freshness", day="landing_day")
MONITORED_READINGS = DatePartitionedTable("breach_readings")
MONITORED_BANDS = DatePartitionedTable("breach_bands")
BREACHES = DatePartitionedTable("band_breaches")

_RECORD_KEY = (*SERIES_DAY_KEY, "fetched_at")
_BAND_KEY_COLUMNS = (*SERIES_DAY_KEY, "run_at")
_BAND_ORDER_COLUMNS = ("ts", "series")


def stream_feed_freshness(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int | None = None
) -> DataFrame:
    """Compute total, late and invalid record counts and the latest period for each parent and landing day."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    records_df = stream_table(
        spark, data_dir, "electricity_daily", files_per_batch
    ).select(
        *_RECORD_KEY,
        day_of("fetched_at").alias("landing_day"),
        finite_or_null("value").isNull().alias("lacks_value"),
    )
    process_exactly_once(
        warehouse, "feed_freshness", records_df, _update_feed_freshness
    )
    return warehouse.read(FRESHNESS.name)


def stream_band_breaches(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int | None = None
) -> DataFrame:
    """Maintain an alert for each actual outside the band of the latest prediction issued before it was fetched.

    A late-arriving prediction may create, update or retract alerts for earlier batches.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    records_df = cleaning.filter_valid_periods(
        stream_table(spark, data_dir, "electricity_daily", files_per_batch)
    )
    predictions_df = cleaning.add_prediction_keys(
        stream_table(spark, data_dir, "service_forecasts", files_per_batch)
    )
    multiplexed_df = multiplex_streams(
        readings=records_df.filter(finite_or_null("value").isNotNull()).select(
            *_RECORD_KEY, to_gwh("value").alias("actual_gwh")
        ),
        bands=predictions_df.filter(all_not_null(BOUND_COLUMNS)).select(
            *_BAND_KEY_COLUMNS, *_BAND_ORDER_COLUMNS, *BOUND_COLUMNS
        ),
    )
    process_exactly_once(
        warehouse, "band_breaches", multiplexed_df, _update_band_breaches
    )
    return warehouse.read(BREACHES.name)


def _update_feed_freshness(release: Release, batch: DataFrame) -> None:
    days = SEEN_RECORDS.days_of(batch)
    new_df = SEEN_RECORDS.add_unseen(release, days, batch, _RECORD_KEY).withColumn(
        "day", parse_iso_date("period")
    )
    count_conditions = {
        "records": F.lit(True),
        "bad_periods": F.isnull("day"),
        "null_values": F.col("lacks_value"),
        "late_records": is_late("day", "fetched_at"),
    }
    group_cols = ("parent", "landing_day")
    increments_df = new_df.select(
        *group_cols,
        *(
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.col("day").alias("newest_period"),
    )
    totals_df = (
        FRESHNESS.stored_with(release.warehouse, days, increments_df)
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.max("newest_period").alias("newest_period"),
        )
    )
    FRESHNESS.rewrite(release, days, totals_df)


def _update_band_breaches(release: Release, batch: DataFrame) -> None:
    warehouse = release.warehouse
    days = Days.of(batch, F.coalesce("readings.period", "bands.period"))
    deduplicated_bands_df = get_earliest_by_key(
        MONITORED_BANDS.stored_with(warehouse, days, demultiplex_batch(batch, "bands")),
        _BAND_KEY_COLUMNS,
        _BAND_ORDER_COLUMNS,
    )
    new_readings_df, bands_df = run_concurrently(
        warehouse.spark,
        # Each input file covers only a few months, so append the readings without a shuffle.
        lambda: release.append(
            MONITORED_READINGS.name,
            demultiplex_batch(batch, "readings"),
            month_partition(),
        ).rows,
        lambda: MONITORED_BANDS.rewrite(release, days, deduplicated_bands_df),
    )
    readings_df = (
        Days.of(bands_df)
        .keep(MONITORED_READINGS.stored_with(warehouse, days, new_readings_df))
        .distinct()
    )
    actual = F.col("actual_gwh")
    direction = F.when(actual < F.col("lower_bound"), "below").when(
        actual > F.col("upper_bound"), "above"
    )
    alerts_df = (
        join_as_of(
            readings_df, bands_df, SERIES_DAY_KEY, at="fetched_at", issued="run_at"
        )
        .select(
            *_RECORD_KEY,
            "actual_gwh",
            "run_at",
            *BOUND_COLUMNS,
            direction.alias("direction"),
        )
        .filter(F.col("direction").isNotNull())
    )
    BREACHES.rewrite(release, days, alerts_df)
