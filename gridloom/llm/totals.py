"""Distributed prefix sums that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.storage.scratch import checkpointed


def with_exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **values: Column
) -> DataFrame:
    """Add a column for each entry in `values`, holding its sum over the preceding rows of the same group.

    Rows are range-partitioned into roughly equal partitions. Each partition is summed independently, then offset by
    the totals of the preceding ones. `order_by` must have no ties. `df` is read twice, once to sample range boundaries.
    """
    group_key = F.struct(*group_by) if group_by else F.lit(0)
    partition_key = F.struct(
        group_key.alias("group"), F.spark_partition_id().alias("range")
    )
    partitioned = checkpointed(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"part": partition_key, **values}
        )
    )

    def sum_preceding(name: str, window: Window) -> Column:
        return F.coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(name)

    offset_window = Window.partitionBy("part.group").orderBy("part.range")
    offsets = (
        partitioned.groupBy("part")
        .agg(*(F.sum(name).alias(name) for name in values))
        .select(
            "part",
            F.struct(*(sum_preceding(name, offset_window) for name in values)).alias(
                "offsets"
            ),
        )
    )
    return (
        partitioned.withColumns(
            {
                name: sum_preceding(name, Window.partitionBy("part").orderBy(*order_by))
                for name in values
            }
        )
        .join(offsets, "part")
        .withColumns({name: F.col(name) + F.col("offsets")[name] for name in values})
        .drop("part", "offsets")
    )
