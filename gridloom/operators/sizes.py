"""Estimate table sizes and size partitions so small tables use all cores and splits of large ones fit in memory."""

import math
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Minimum Parquet bytes that justify a task, and the bytes per core above which file splits give enough parallelism.
_MIN_BYTES_PER_TASK = 2**17
_MOST_BYTES_TO_SPREAD = 2**25

# Maximum Parquet bytes that one task sorts in memory, and Spark's estimate for a table of unknown size.
_MOST_BYTES_TO_SORT = 2**22
_UNKNOWN_BYTES = 2**63 - 1

_SPLIT_SIZE_CONFIG_KEY = "spark.sql.files.maxPartitionBytes"
_SPLIT_BYTES = 2**24
_split_lock = threading.Lock()
_split_ref_counts: Counter[SparkSession] = Counter()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is very large if the size is unknown."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small, expensive-to-process table by `key` across the available cores. Large tables are unchanged.

    A row group is read by one task regardless of the split size and can hold 100 MB of text, so nearly all the work
    on a small table could otherwise run in a single task.
    """
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not _MIN_BYTES_PER_TASK < size_bytes <= num_cores * _MOST_BYTES_TO_SPREAD:
        return df
    return df.repartition(
        min(math.ceil(size_bytes / _MIN_BYTES_PER_TASK), num_cores), key
    )


def repartition_and_sort(df: DataFrame, *key: str) -> DataFrame:
    """Repartition and sort within partitions by `key`, using enough partitions to sort each in memory.

    Falls back to the session's shuffle partition count if the input size is unknown.
    """
    num_partitions = estimate_sort_partitions(df)
    return (
        df.repartition(num_partitions, *key) if num_partitions else df.repartition(*key)
    ).sortWithinPartitions(*key)


def estimate_sort_partitions(df: DataFrame) -> int | None:
    """Estimate the partitions needed to sort `df` in memory, or return None if a source table's size is unknown.

    Uses the sizes of the plan's source tables, because Spark estimates a join's size as the product of its
    input sizes.
    """
    spark = df.sparkSession
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    if size_bytes >= _UNKNOWN_BYTES:
        return None
    parallelism = min(
        math.ceil(size_bytes / _MIN_BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return max(math.ceil(size_bytes / _MOST_BYTES_TO_SORT), parallelism, 1)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily read files in small splits, unless the session already configures a split size.

    Daily rows are 20-40x larger in memory than in Parquet, so sorting or grouping a default-sized split spills to
    disk. Contexts may overlap; the last one to exit unsets the config.
    """
    with _split_lock:
        if (
            should_override := spark in _split_ref_counts
            or spark.conf.get(_SPLIT_SIZE_CONFIG_KEY, None) is None
        ):
            spark.conf.set(_SPLIT_SIZE_CONFIG_KEY, _SPLIT_BYTES)
            _split_ref_counts[spark] += 1
    try:
        yield
    finally:
        if should_override:
            with _split_lock:
                _split_ref_counts[spark] -= 1
                if not _split_ref_counts[spark]:
                    del _split_ref_counts[spark]
                    spark.conf.unset(_SPLIT_SIZE_CONFIG_KEY)
