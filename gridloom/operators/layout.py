"""Partition daily rows once so deduplication, weather joins, writes and model fitting can share one shuffle."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.columns import DESCRIPTION_COLUMNS, PARENT_DAY_KEY, SERIES_KEY
from gridloom.operators.bundles import bundle_schema, make_bundler, explode_bundles
from gridloom.operators.sizes import estimate_sort_partitions
from gridloom.operators.unions import union_all

BUCKET_COLUMN = "slot"

# Column that passes the bucket ID downstream when each bucket contains complete series.
SERIES_BUCKET_COLUMN = "series_slot"

# The minimum row count that justifies a task, and the maximum that a task can sort in about 100 MB. This leaves
# headroom for buckets that are oversized because of a skewed parent or long names.
_LEAST_ROWS_PER_SLOT = 50_000
_MOST_ROWS_PER_SLOT = 600_000

# A parent's rows for a month are co-located, so compression does not depend on the bucket count. A parent that
# exceeds this fraction of a bucket in one month is treated as skewed and split into ranges of days.
_LARGE_SHARE = 0.05
_STRETCH_DAYS = 8
_SHARES = 2**30

# Bytes of Arrow data that a task buffers and processes together before a shuffle.
_CHUNK_BYTES = 2**26


@dataclass(frozen=True)
class MonthLayout:
    """Buckets of roughly equal row count, ordered by month. All rows for a parent and day share a bucket.

    `edges` holds each month's start position in the bucket range from `first_month` on, then the last month's end.
    `large` holds the hashes of the skewed parents whose months are split across several buckets.
    """

    slots: int
    first_month: int
    edges: tuple[float, ...]
    large: tuple[int, ...]

    @classmethod
    def of(cls, *dfs: DataFrame) -> "MonthLayout":
        """Compute the layout for tables whose `period` is a date or date string.

        Collects only the monthly row counts and the skewed parents, of which there can be few per bucket.
        """
        month = _month_index(F.col("period").try_cast("date"))
        parent_counts = union_all(
            df.groupBy("parent", month).count() for df in dfs
        ).dropna(subset="month")
        hash_if_skewed = F.when(
            F.col("count") > _LARGE_SHARE * _MOST_ROWS_PER_SLOT, F.xxhash64("parent")
        )
        month_stats = (
            parent_counts.groupBy("month")
            .agg(F.sum("count"), F.collect_set(hash_if_skewed))
            .collect()
        )
        counts = {month_index: count for month_index, count, _ in month_stats} or {0: 1}
        skewed_hashes = {
            parent_hash for _, _, hashes in month_stats for parent_hash in hashes
        }
        cumulative_counts = np.cumsum(
            [
                0,
                *(
                    counts.get(month, 0)
                    for month in range(min(counts), max(counts) + 1)
                ),
            ]
        )
        num_buckets = _compute_bucket_count(dfs[0].sparkSession, cumulative_counts[-1])
        return cls(
            num_buckets,
            min(counts),
            tuple(cumulative_counts * num_buckets / cumulative_counts[-1]),
            tuple(sorted(skewed_hashes)),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add `slot` and give each bucket its own partition. Aggregations and joins keyed on it need no further shuffle."""
        return self.with_slot(df).repartitionById(self.slots, BUCKET_COLUMN)

    def with_slot(self, df: DataFrame) -> DataFrame:
        edges = F.lit(np.array(self.edges))
        month = F.least(
            F.greatest(_month_index(F.col("period")) - self.first_month, F.lit(0)),
            F.lit(len(self.edges) - 2),
        )
        day_range = F.when(
            F.xxhash64("parent").isin(*self.large),
            F.ceil(F.day("period") / _STRETCH_DAYS),
        )
        hash_fraction = (
            F.pmod(F.xxhash64("parent", day_range), F.lit(_SHARES)) / _SHARES
        )
        position = edges[month] + hash_fraction * (edges[month + 1] - edges[month])
        return df.withColumn(BUCKET_COLUMN, position.cast("int"))


@dataclass(frozen=True)
class SeriesLayout:
    """Buckets of roughly equal row count that co-locate each complete series with all of its parent's weather.

    A skewed parent's sub-areas are split across several buckets, and its weather is replicated to each. `spreads`
    maps a bucket count to the hashes of the parents split across that many buckets.
    """

    slots: int
    spreads: Mapping[int, Sequence[int]]

    @classmethod
    def of(cls, records: DataFrame, weather: DataFrame) -> "SeriesLayout":
        """Compute the layout. Collects only row counts and the skewed parents, of which there can be few per bucket."""
        skew_factor = F.greatest(
            F.col("count") / (_LARGE_SHARE * _MOST_ROWS_PER_SLOT), F.lit(1.0)
        )
        # Round up to a power of two to limit the distinct bucket counts, and therefore the lookups per row.
        parent_counts = (
            records.groupBy("parent")
            .count()
            .withColumn("spread", (2 ** F.ceil(F.log2(skew_factor))).cast("long"))
        )
        hash_if_skewed = F.when(F.col("spread") > 1, F.xxhash64("parent"))
        split_stats = (
            parent_counts.groupBy("spread")
            .agg(F.sum("count"), F.collect_set(hash_if_skewed))
            .collect()
        )
        row_count = sum(count for _, count, _ in split_stats) + weather.count()
        num_buckets = max(
            _compute_bucket_count(records.sparkSession, row_count),
            estimate_sort_partitions(records) or 1,
        )
        return cls(
            num_buckets,
            {
                num_splits: sorted(hashes)
                for num_splits, _, hashes in split_stats
                if hashes
            },
        )

    def with_slot(self, df: DataFrame) -> DataFrame:
        """Add the bucket ID as `slot`. Parent-level rows (no `subba`) are replicated to each of the parent's buckets."""
        parent_hash = F.xxhash64("parent")
        split_cases = (
            F.when(parent_hash.isin(*hashes), min(num_splits, self.slots))
            for num_splits, hashes in self.spreads.items()
        )
        num_splits = F.coalesce(*split_cases, F.lit(1))
        if "subba" in df.columns:
            offset = F.pmod(F.xxhash64("subba"), num_splits)
        else:
            offset = F.explode(F.sequence(F.lit(0), num_splits - 1))
        bucket_id = (
            F.pmod(parent_hash, F.lit(self.slots)) + F.col(BUCKET_COLUMN)
        ) % self.slots
        return df.withColumn(BUCKET_COLUMN, offset).withColumn(
            BUCKET_COLUMN, bucket_id.cast("int")
        )


@dataclass(frozen=True)
class KeyLayout:
    """Hash partitions sized by row count, for windows over days. Rows per `key` must be bounded by the date range."""

    slots: int
    key: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "KeyLayout":
        return cls(_compute_bucket_count(df.sparkSession, df.count()), key)

    def deal(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.slots, *self.key)


Layout = MonthLayout | SeriesLayout | KeyLayout


def apply_layout(
    records: DataFrame,
    layout: Layout | None,
    key: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition raw records, which may be heavily duplicated, according to `layout` if one is given.

    Rows are shuffled to their buckets in bundles, so a series' codes and names are not repeated for every day.
    """
    if layout is None:
        return records
    if isinstance(layout, KeyLayout):
        return layout.deal(deduplicate_within_batches(records, key, order_by))
    shared_cols = [
        BUCKET_COLUMN,
        *(
            name
            for name in (*SERIES_KEY, *DESCRIPTION_COLUMNS)
            if name in records.columns
        ),
    ]
    bundles = deduplicate_within_batches(
        layout.with_slot(records), key, order_by, bundled_by=shared_cols
    )
    return explode_bundles(
        bundles.repartitionById(layout.slots, BUCKET_COLUMN), shared_cols
    )


def get_bucket_columns(df: DataFrame, bucket_col: str = BUCKET_COLUMN) -> list[str]:
    """Return `[bucket_col]` if `df` has that column, otherwise an empty list."""
    return [bucket_col] if bucket_col in df.columns else []


def get_day_grouping_key(
    df: DataFrame, key: Sequence[str] = PARENT_DAY_KEY
) -> list[str]:
    """Return a grouping key that includes parent and day. For bucketed rows, it starts with the weather join key.

    The aggregation and the join can then share one sort. The bucket column is not first as it is constant per task.
    """
    return list(
        dict.fromkeys(
            [*PARENT_DAY_KEY, BUCKET_COLUMN, *key] if get_bucket_columns(df) else key
        )
    )


def deduplicate_within_batches(
    df: DataFrame,
    key: Sequence[str] = (),
    order_by: Sequence[str] = (),
    bundled_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate within each Arrow batch, then cluster each chunk by series so its strings compress well.

    This keeps duplicates from accumulating in shuffle partitions. An aggregate would too, but it buffers all of a
    task's rows and spills them when most are distinct. If `key` is given, each batch keeps the row with the greatest
    `order_by` per key. If `bundled_by` is given, rows are packed into bundles that share those columns.
    """
    cluster_cols = [
        name for name in reversed((BUCKET_COLUMN, *SERIES_KEY)) if name in df.columns
    ]
    bundle_batch = make_bundler(bundled_by)

    def deduplicate(table: pa.Table) -> pa.Table:
        if not key:
            return table.group_by(table.column_names, use_threads=False).aggregate([])
        table = table.sort_by([(name, "descending") for name in order_by])
        grouped = table.append_column("_place", [np.arange(len(table))]).group_by(
            list(key), use_threads=False
        )
        return table.take(np.sort(grouped.aggregate([("_place", "min")])["_place_min"]))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                buffer.append(deduplicate(pa.table(batch)))
                buffer_bytes += buffer[-1].nbytes
            if buffer and (batch is None or buffer_bytes >= _CHUNK_BYTES):
                chunk, buffer, buffer_bytes = (
                    pa.concat_tables(buffer).combine_chunks(),
                    [],
                    0,
                )
                sort_keys = [
                    chunk[name].combine_chunks().dictionary_encode("encode").indices
                    for name in cluster_cols
                ]
                sorted_batches = chunk.take(np.lexsort(sort_keys)).to_batches(
                    _LEAST_ROWS_PER_SLOT
                )
                yield from (
                    map(bundle_batch, sorted_batches) if bundled_by else sorted_batches
                )

    return df.mapInArrow(
        process_batches,
        bundle_schema(df.schema, bundled_by) if bundled_by else df.schema,
    )


def _compute_bucket_count(spark: SparkSession, row_count: int) -> int:
    parallelism = min(
        math.ceil(row_count / _LEAST_ROWS_PER_SLOT),
        spark.sparkContext.defaultParallelism,
    )
    return max(math.ceil(row_count / _MOST_ROWS_PER_SLOT), parallelism, 1)


def _month_index(date_col: Column) -> Column:
    """Return a sequential month index. Years wrap modulo 10,000 to keep its range bounded."""
    return (F.pmod(F.year(date_col), F.lit(10_000)) * 12 + F.month(date_col)).alias(
        "month"
    )
