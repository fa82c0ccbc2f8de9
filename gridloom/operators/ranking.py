"""Exact ranking without sorting an entire table or parent in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.columns import PARENT_DAY_KEY
from gridloom.operators.joins import join_skewed_lookup, hint_shuffle_join

_NUM_SALTS = 256
_SKETCH_ACCURACY = 10_000
_IDS_PER_PARTITION = 2**33


def get_latest_n_per_parent(df: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` rows per parent by day descending, then sub-area, with `row_rank` and `dropped_rows`.

    Daily row counts determine which days fall within the limit and how many rows precede each. Only those days are
    sorted, each separately and in salted groups first, since a single day of a skewed parent can be huge.
    `df` is read twice.
    """
    newest_first = Window.partitionBy("parent").orderBy(F.desc("period"))
    day_offsets = (
        df.groupBy(*PARENT_DAY_KEY)
        .agg(F.count("*").alias("day_rows"))
        .select(
            *PARENT_DAY_KEY,
            (F.sum("day_rows").over(newest_first) - F.col("day_rows")).alias(
                "rows_before"
            ),
            F.greatest(
                F.sum("day_rows").over(Window.partitionBy("parent")) - limit, F.lit(0)
            ).alias("dropped_rows"),
        )
        .filter(F.col("rows_before") < limit)
    )

    def rank_and_limit(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*PARENT_DAY_KEY, *salt_cols).orderBy("subba")
        )
        return candidates.withColumn(
            "row_rank", F.col("rows_before") + row_number
        ).filter(F.col("row_rank") <= limit)

    salt = F.pmod(F.xxhash64("subba"), F.lit(_NUM_SALTS))
    top_per_salt = rank_and_limit(
        join_skewed_lookup(df, hint_shuffle_join(day_offsets), PARENT_DAY_KEY), salt
    )
    return (
        rank_and_limit(top_per_salt)
        .withColumn("row_rank", F.col("row_rank").cast("int"))
        .drop("rows_before")
    )


def add_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add a global 1-based row number to sorted rows, preserving their partitioning and order.

    `sorted_df` must be checkpointed so that a retried task sees the same rows that were counted. Only one count per
    partition is collected.
    """
    counts = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    partition_sizes = (
        counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))
    )
    partition_offsets = F.lit(
        np.fromiter(accumulate(partition_sizes, initial=1), dtype=np.int64)
    )
    row_number = (
        partition_offsets[F.spark_partition_id()]
        + F.monotonically_increasing_id() % _IDS_PER_PARTITION
    )
    return sorted_df.select(row_number.alias(output_col), "*")


def compute_order_statistic(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantile: float,
    rank_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return each group's count n as `values` and its `rank_fn(n)`-th smallest value as `statistic`.

    `rank_fn(n)` must be between `quantile * n` and `quantile * n + 2` inclusive; `statistic` is null if it exceeds n.
    A quantile sketch gives bounds around that rank, with a margin for the sketch's rank error. Values outside the
    bounds are only counted. Only the distinct values inside, under 0.1% of a large group, are sorted.
    The result is exact.
    """
    margin = 3 / _SKETCH_ACCURACY
    bounds = F.percentile_approx(
        value_col,
        [max(quantile - margin, 0.0), min(quantile + margin, 1.0)],
        _SKETCH_ACCURACY,
    )
    group_bounds = df.groupBy(*group_cols).agg(
        F.when(F.count(value_col) > 2 * _SKETCH_ACCURACY, bounds).alias("bracket")
    )
    clamped = F.least(F.greatest(value_col, F.col("bracket")[0]), F.col("bracket")[1])
    value_counts = (
        join_skewed_lookup(df, group_bounds, group_cols)
        .groupBy(*group_cols, clamped.alias("candidate"))
        .agg(F.count("*").alias("times"))
        .withColumns(
            {
                "values": F.sum("times").over(Window.partitionBy(*group_cols)),
                "reached": F.sum("times").over(
                    Window.partitionBy(*group_cols).orderBy("candidate")
                ),
            }
        )
    )
    eligible_value = F.when(
        F.col("reached") >= rank_fn(F.col("values")), F.col("candidate")
    )
    return value_counts.groupBy(*group_cols).agg(
        F.max("values").alias("values"), F.min(eligible_value).alias("statistic")
    )
