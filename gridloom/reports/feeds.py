"""Feed quality reports: coverage, duplicates, late arrivals, restatements and reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.columns import GWH_COLUMN, SERIES_KEY, SERIES_DAY_KEY
from gridloom.functions.calendar import day_of, is_late, parse_iso_date, month_start
from gridloom.functions.labels import ACTUAL, PREDICTED, origin_flag
from gridloom.functions.values import finite_or_null, to_gwh, has_multiple_values
from gridloom.operators.cleaning import filter_valid_periods
from gridloom.operators.layout import BUCKET_COLUMN, MonthLayout, apply_layout

# The sum of hourly values may differ from the daily value by up to the daily value divided by this number.
_MISMATCH_TOLERANCE_DIVISOR = 50

# Theta sketches with 2^14 entries are exact up to that many distinct values, with a standard error of 0.8% above it.
_SKETCH_LOG_SIZE = 14


def build_series_directory(records: DataFrame) -> DataFrame:
    """Return the latest name, distinct name count and date range of each series.

    If one fetch contains several names, the greatest name breaks the tie.
    """
    name_stats = (
        records.withColumn("day", parse_iso_date("period"))
        .groupBy(*SERIES_KEY, "subba_name")
        .agg(
            F.max("fetched_at").alias("last_seen"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    timestamped_name = F.when(
        F.col("subba_name").isNotNull(), F.struct("last_seen", "subba_name")
    )
    return name_stats.groupBy(*SERIES_KEY).agg(
        F.max(timestamped_name).subba_name.alias("subba_name"),
        F.count("subba_name").alias("name_count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def coverage(records: DataFrame) -> DataFrame:
    """Count records with a finite value and estimate their distinct series and daily keys by month, year and overall.

    Only sketches are shuffled: one pair per task and month, which are then merged into the yearly and overall totals.
    """
    sketch_keys = {"series": SERIES_KEY, "day_keys": SERIES_DAY_KEY}
    monthly_sketches = (
        filter_valid_periods(records)
        .filter(finite_or_null("value").isNotNull())
        .groupBy(month_start("period"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.theta_sketch_agg(F.xxhash64(*key), _SKETCH_LOG_SIZE).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    month = F.col("month").cast("string")
    span_sketches = monthly_sketches.withColumn(
        "span", F.explode(F.array(month.substr(1, 7), month.substr(1, 4), F.lit("all")))
    )
    return span_sketches.groupBy("span").agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_LOG_SIZE)).alias(
                name
            )
            for name in sketch_keys
        ),
    )


def count_rows_per_landing(
    df: DataFrame, key_columns: Sequence[str], landed_at_column: str
) -> DataFrame:
    """Count rows (`copies`) per key and landing time (`landed`)."""
    return df.groupBy(*key_columns, F.col(landed_at_column).alias("landed")).agg(
        F.count("*").alias("copies")
    )


def find_duplicate_keys(table_name: str, landing_counts: DataFrame) -> DataFrame:
    """Return the keys that occur more than once in a table.

    A `landings` value of 1 indicates plain duplicates; a higher value indicates restatements.
    """
    return (
        landing_counts.groupBy(*landing_counts.drop("landed", "copies").columns)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("landings"))
        .filter(F.col("row_count") > 1)
        .withColumns(
            {"table_name": F.lit(table_name), "period": F.col("period").cast("string")}
        )
    )


def find_duplicate_ids(union_df: DataFrame) -> DataFrame:
    """Return the duplicate IDs in the union, with the count and maximum GWh of their actual and predicted rows."""
    is_actual = origin_flag() == ACTUAL
    is_predicted = origin_flag() == PREDICTED
    return (
        union_df.filter(F.col("unique_id").isNotNull())
        .groupBy("parent", "unique_id")
        .agg(
            F.count_if(is_actual).alias("actual_rows"),
            F.count_if(is_predicted).alias("predicted_rows"),
            F.max(F.when(is_actual, F.col(GWH_COLUMN))).alias("actual_gwh"),
            F.max(F.when(is_predicted, F.col(GWH_COLUMN))).alias("predicted_gwh"),
        )
        .filter(F.col("actual_rows") + F.col("predicted_rows") > 1)
    )


def summarize_restatements(records: DataFrame) -> DataFrame:
    """Count total, late and restated daily keys per parent and month, with net revision and maximum days to settle."""
    value = finite_or_null("value")
    key_stats = (
        apply_layout(
            filter_valid_periods(records).select(
                *SERIES_DAY_KEY, "value", "fetched_at"
            ),
            MonthLayout.of(records),
        )
        .groupBy(BUCKET_COLUMN, *SERIES_DAY_KEY)
        .agg(
            is_late("period", F.min("fetched_at")).alias("late"),
            # A key was restated exactly when its values are not all equal, so no ordered comparison is needed.
            (has_multiple_values(value) | has_multiple_values(value.isNull())).alias(
                "restated"
            ),
            F.abs(F.max_by(value, "fetched_at") - F.min_by(value, "fetched_at")).alias(
                "revision"
            ),
            F.datediff(day_of(F.max("fetched_at")), "period").alias("settle_days"),
        )
    )
    return key_stats.groupBy("parent", month_start("period")).agg(
        F.count("*").alias("keys"),
        F.count_if("late").alias("late_keys"),
        F.count_if("restated").alias("restated_keys"),
        F.coalesce(F.sum(to_gwh("revision")), F.lit(0.0)).alias("revision_gwh"),
        F.max("settle_days").alias("max_settle_days"),
    )


def reconciled(hourly_sums: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconcile hourly sums with daily readings, labeling each day 'no_daily', 'incomplete', 'mismatch' or 'ok'."""
    hourly = hourly_sums.withColumnRenamed("value", "hourly_mwh")
    daily = readings.select(*SERIES_DAY_KEY, F.col("value").alias("daily_mwh"))
    verdict = (
        F.when(F.isnull("daily_mwh"), "no_daily")
        .when(~F.col("complete"), "incomplete")
        .when(
            _MISMATCH_TOLERANCE_DIVISOR
            * F.abs(F.col("hourly_mwh") - F.col("daily_mwh"))
            > F.abs("daily_mwh"),
            "mismatch",
        )
        .otherwise("ok")
    )
    joined = hourly.join(daily, list(SERIES_DAY_KEY), "left")
    return joined.select(
        *SERIES_DAY_KEY, "hourly_mwh", "daily_mwh", verdict.alias("verdict")
    )
