"""Build the joined history, the forecast scaffold and the dashboard mart from the landing tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.columns import BOUND_COLUMNS, DESCRIPTION_COLUMNS, GWH_COLUMN, SERIES_KEY
from gridloom.functions.labels import DEFAULT_WEATHER_THRESHOLDS, WeatherThresholds
from gridloom.operators import cleaning, marts
from gridloom.operators.checks import not_null_report
from gridloom.operators.ranking import add_row_numbers
from gridloom.sources import current
from gridloom.sources.tables import read_table
from gridloom.storage import names
from gridloom.storage.dated import DatePartitionedTable, month_partition
from gridloom.storage.scratch import (
    checkpointed,
    run_concurrently,
    create_scratch_warehouse,
)
from gridloom.storage.warehouse import Warehouse, compact_partitions

log = logging.getLogger(__name__)

HISTORY = names.TYPED_PREFIX + names.JOINED_HISTORY
SCAFFOLD = names.TYPED_PREFIX + names.SCAFFOLD
UNION = names.TYPED_PREFIX + names.UNION
MART = DatePartitionedTable(names.TYPED_PREFIX + names.FINAL_MART)


def build_joined_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each sub-area's daily load in GWh, joined with that day's weather.

    Records without a valid date are written to a quarantine table.
    """
    history = current.read_history(spark, data_dir, *DESCRIPTION_COLUMNS).select(
        *marts.HISTORY_COLUMNS
    )
    invalid_records = cleaning.filter_invalid_dates(
        read_table(spark, data_dir, "electricity_daily")
    )
    with (warehouse or create_scratch_warehouse(spark)).release() as release:
        write_result, _ = run_concurrently(
            spark,
            lambda: release.replace(HISTORY, history),
            lambda: release.replace(
                "undated_electricity_records", compact_partitions(invalid_records)
            ),
        )
    return write_result.rows


def build_forecast_scaffold(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one row per sub-area and forecast day as the input for prediction. Each file is sorted by date."""
    scaffold = current.read_scaffold(spark, data_dir).sortWithinPartitions("period")
    return (warehouse or create_scratch_warehouse(spark)).replace(SCAFFOLD, scaffold)


def join_forecasts_to_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the external service's latest predictions to the weather forecast, keeping unmatched predictions."""
    return current.read_matched_predictions(spark, data_dir)


def build_actual_forecast_union(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the union of actual and predicted daily load, including the corresponding weather."""
    return (warehouse or create_scratch_warehouse(spark)).replace(
        UNION, current.read_union(spark, data_dir)
    )


def build_final_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    bands: WeatherThresholds = DEFAULT_WEATHER_THRESHOLDS
) -> DataFrame:
    """Publish the dashboard mart: actuals and predictions labelled by temperature, wind, extreme weather and origin.

    The union table, which shares the mart's files, and its not-null test results are published in the same release.
    Predictions with no matching forecast day are reported by that test and remain in the mart with a null period.
    The mart is partitioned by month, so `MART.stored_on` can prune files when reading a few days.
    """
    month = F.coalesce(month_partition(), F.lit(0))
    labelled_df = marts.add_category_labels(current.read_union(spark, data_dir), bands)
    with (warehouse or create_scratch_warehouse(spark)).release() as release:
        mart = release.replace(
            MART.name, labelled_df, month, undated=F.count_if(F.isnull("period"))
        )
        release.share(UNION, MART.name, marts.UNION_COLUMNS)
        release.replace("union_period_test", not_null_report(mart.rows, "period"))
    null_count = mart.metrics["undated"]
    log.log(
        logging.WARNING if null_count else logging.INFO,
        "%d of %d union rows have no period",
        null_count,
        mart.count,
    )
    return mart.rows


def export_union_newest_first(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export actuals and predictions globally sorted by date, descending. File name order matches the sort order."""
    tie_breakers = (*SERIES_KEY, GWH_COLUMN, *BOUND_COLUMNS)
    union_df = current.read_union(spark, data_dir).select("period", *tie_breakers)
    sorted_df = checkpointed(
        union_df.orderBy(F.desc_nulls_first("period"), *tie_breakers)
    )
    return (warehouse or create_scratch_warehouse(spark)).replace(
        "union_export", add_row_numbers(sorted_df, "row_rank")
    )
