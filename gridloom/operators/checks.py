"""Data quality checks and the exception they raise to fail a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from gridloom.columns import SERIES_KEY, SERIES_DAY_KEY
from gridloom.functions.calendar import parse_iso_date

_MAX_PARENTS_IN_MESSAGE = 10


class CheckFailed(Exception):
    """Raised when a data quality check fails. `failures`, if provided, holds all the failing rows."""

    def __init__(self, message: str, failures: DataFrame | None = None):
        super().__init__(message)
        self.failures = failures


def not_null_report(df: DataFrame, column: str) -> DataFrame:
    """Count total rows and nulls in `column` per parent. A parent passes if it has no nulls."""
    counts = df.groupBy("parent").agg(
        F.count("*").alias("tested_rows"),
        F.count_if(F.col(column).isNull()).alias("failing_rows"),
    )
    return counts.withColumn("passed", F.col("failing_rows") == 0)


def valid_period_report(records: DataFrame) -> DataFrame:
    """Count distinct keys per parent and those with a null or unparseable period, either of which fails the check.

    Each series' valid dates are deduplicated in 64-day bitmaps, so far fewer rows are shuffled.
    """
    day_bitmap = F.bit_or(F.expr("shiftleft(1L, day & 63)"))
    blocks = (
        records.withColumn("day", F.unix_date(parse_iso_date("period")))
        .withColumns(
            {
                "block": F.shiftright("day", 6),
                "text": F.when(F.isnull("day"), F.col("period")),
            }
        )
        .groupBy(*SERIES_KEY, "block", "text")
        .agg(F.coalesce(F.bit_count(day_bitmap), F.lit(1)).alias("keys"))
    )
    counts = blocks.groupBy("parent").agg(
        F.sum("keys").alias("tested_rows"),
        F.count_if(F.isnull("block") & F.isnull("text")).alias("null_periods"),
        F.count("text").alias("unreadable_periods"),
    )
    return counts.withColumn(
        "passed", F.col("null_periods") + F.col("unreadable_periods") == 0
    )


def extract_report(extracts: DataFrame) -> DataFrame:
    """Count rows, invalid periods and duplicate keys per parent and run, and flag whether each can be published."""
    key_counts = (
        extracts.groupBy(*SERIES_DAY_KEY, "run_at")
        .count()
        .withColumn("dated", parse_iso_date("period").isNotNull())
    )
    has_valid_date = F.col("dated")
    count = F.col("count")
    report = key_counts.groupBy("parent", "run_at").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(has_valid_date, 0).otherwise(count)).alias("bad_periods"),
        F.count_if(has_valid_date & (count > 1)).alias("duplicate_keys"),
    )
    return report.withColumn(
        "published", F.col("bad_periods") + F.col("duplicate_keys") == 0
    )


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return `df` if it is unique on `key_cols`; otherwise raise `CheckFailed` with all duplicate keys."""
    duplicates = df.groupBy(*key_cols).count().filter("count > 1")
    if not _is_unique_daily_key(df, key_cols) and (
        example := duplicates.select(*key_cols).first()
    ):
        raise CheckFailed(
            f"there are several rows for the key {tuple(example)}", duplicates
        )
    return df


def require_passed(report: DataFrame, check_name: str) -> None:
    """Raise `CheckFailed` with all failing report rows if any parent did not pass."""
    failures = report.filter(~F.col("passed"))
    failed_parents = [
        row.parent
        for row in failures.select("parent")
        .orderBy("parent")
        .take(_MAX_PARENTS_IN_MESSAGE)
    ]
    if failed_parents:
        raise CheckFailed(
            f"{check_name} failed; the first failing parents are {', '.join(failed_parents)}",
            failures,
        )


def _is_unique_daily_key(df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Return whether the key includes a date-typed `period` and is unique. Uses 64-day bitmaps to reduce shuffling."""
    if "period" not in key_cols or df.schema["period"].dataType != DateType():
        return False
    distinct_days = F.coalesce(
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, unix_date(period) & 63)"))), F.lit(1)
    )
    blocks = df.groupBy(
        *(name for name in key_cols if name != "period"),
        F.shiftright(F.unix_date("period"), 6),
    )
    return (
        blocks.agg((F.count("*") - distinct_days).alias("surplus"))
        .filter("surplus > 0")
        .isEmpty()
    )
