"""Select the latest row per key or the latest run of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gridloom.operators.layout import BUCKET_COLUMN, get_bucket_columns


def get_latest_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = ("fetched_at",),
    **agg_overrides: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` per key, preserving its nulls. Tied rows must be exact duplicates.

    Uses an aggregate instead of a window, so partial aggregation reduces a heavily duplicated key to one row per task
    before the shuffle. `agg_overrides` maps columns to aggregates that replace the latest row's value.
    Rows bucketed by a layout stay in their buckets. If the key includes the bucket column, as one from
    `get_day_grouping_key` does, sort aggregation is used instead of hash aggregation: duplicates are rare, so both
    the partial and final hash aggregates would hold nearly the whole bucket.
    """
    use_sort_agg = BUCKET_COLUMN in key
    key = key if use_sort_agg else [*get_bucket_columns(df), *key]
    value_cols = [
        name for name in df.columns if name not in (*key, *order_by, *agg_overrides)
    ]
    override_exprs = [
        aggregate.alias(name) for name, aggregate in agg_overrides.items()
    ]
    numeric_only = len(order_by) == 1 and all(
        isinstance(df.schema[name].dataType, NumericType) for name in value_cols
    )
    if numeric_only and not use_sort_agg:
        # For numeric values, one aggregate per column lets Spark use hash aggregation and prune unused columns.
        (order_col,) = order_by
        latest_exprs = [
            F.max(order_col).alias(order_col),
            *(F.max_by(name, order_col).alias(name) for name in value_cols),
        ]
        return df.groupBy(*key).agg(*latest_exprs, *override_exprs).select(*df.columns)
    record = F.struct(*order_by, *value_cols)
    latest_record = (
        F.max_by(record, *order_by) if numeric_only else F.max(record)
    ).alias("winner")
    return (
        df.groupBy(*key)
        .agg(latest_record, *override_exprs)
        .select(*key, "winner.*", *agg_overrides)
        .select(*df.columns)
    )


def get_earliest_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order_by` per key. Nulls sort first."""
    value_cols = [name for name in df.columns if name not in (*key, *order_by)]
    earliest_record = F.min(F.struct(*order_by, *value_cols)).alias("winner")
    return (
        df.groupBy(*key)
        .agg(earliest_record)
        .select(*key, "winner.*")
        .select(*df.columns)
    )


def get_latest_run_at(df: DataFrame) -> Column:
    """Return the table's maximum `run_at` as a scalar subquery."""
    return df.select(F.max("run_at")).scalar()


def filter_latest_run(df: DataFrame) -> DataFrame:
    return df.filter(F.col("run_at") == get_latest_run_at(df))
