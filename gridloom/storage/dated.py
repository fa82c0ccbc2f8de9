"""Date-partitioned tables, where new and restated rows rewrite only the affected days.

A partition is a month or a day, labelled yyyyMM or yyyyMMdd. Older months written in bulk (by an initial load or a
write covering most of their days) get monthly partitions, which keeps a long history in few files. Everything else
is partitioned by day, so the first late row splits its month once, and later ones rewrite only their own day.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.columns import PARENT_DAY_KEY
from gridloom.operators.days import NO_DAYS, Days
from gridloom.operators.latest import get_latest_by_key
from gridloom.operators.layout import BUCKET_COLUMN, MonthLayout, apply_layout
from gridloom.storage.warehouse import Release, Warehouse

# Approximate restatement window of the feeds. Months that overlap it are always partitioned by day.
UNSETTLED_DAYS = 14

_HALF_MONTH_DAYS = 15


def month_partition(date_col: str = "period") -> Column:
    return F.year(date_col) * 100 + F.month(date_col)


def date_partition(date_col: str = "period", cutoff_date: str | None = None) -> Column:
    """Return each row's partition value: its day, or its month if the month ends before `cutoff_date`."""
    day_partition = month_partition(date_col) * 100 + F.day(date_col)
    if cutoff_date is None:
        return day_partition
    return F.when(
        month_partition(date_col) < _date_to_int(cutoff_date) // 100,
        month_partition(date_col),
    ).otherwise(day_partition)


def get_partitions_for_days(days: Days) -> list[str]:
    return sorted(
        {
            str(partition)
            for day in days.listed
            for partition in (_date_to_int(day), _date_to_int(day) // 100)
        }
    )


def rebalance_partitions(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Rebalance so that a small partition is written as one file and a large one is split across tasks."""
    return (
        df.withColumn("label", partition_expr).hint("rebalance", "label").drop("label")
    )


@dataclass(frozen=True)
class Backlog:
    """Days that a derived table has yet to process, stored in the mark `name`. Bounded at one entry per date."""

    name: str

    def days(self, warehouse: Warehouse) -> Days:
        return Days(tuple(warehouse.mark(self.name) or ()))

    def add(self, release: Release, days: Days) -> None:
        self.reset(release, self.days(release.warehouse) | days)

    def reset(self, release: Release, days: Days = NO_DAYS) -> None:
        release.mark(self.name, list(days.listed))


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by its `day` column. `part_per_day` disables monthly partitions, for sub-daily data."""

    name: str
    day: str = "period"
    part_per_day: bool = False

    def days_of(self, df: DataFrame) -> Days:
        return Days.of(df, self.day)

    def is_filed(self, warehouse: Warehouse) -> bool:
        """Return whether the table is non-empty and fully date-partitioned. An overwrite may leave it unpartitioned."""
        return warehouse.has_rows(self.name) and all(
            partition.isdigit() for partition in warehouse.parts(self.name)
        )

    def stored_on(self, warehouse: Warehouse, days: Days) -> DataFrame | None:
        """Read the rows for `days` with partition pruning. Return None before the initial load."""
        existing_df = warehouse.find(self.name, get_partitions_for_days(days))
        return None if existing_df is None else days.keep(existing_df, self.day)

    def stored_with(
        self, warehouse: Warehouse, days: Days, incoming_df: DataFrame
    ) -> DataFrame:
        """Union `incoming_df` with the matching columns of the existing rows for `days`."""
        existing_df = self.stored_on(warehouse, days)
        return (
            incoming_df
            if existing_df is None
            else incoming_df.unionByName(existing_df.select(*incoming_df.columns))
        )

    def replace(
        self, release: Release, days: Days, df: DataFrame, in_months: bool = False
    ) -> DataFrame:
        """Overwrite the whole table with `df`, whose rows must fall on `days`, and return the written rows."""
        partition_expr = self._bulk_part(days)
        return release.replace(
            self.name,
            df if in_months else rebalance_partitions(df, partition_expr),
            partition_expr,
        ).rows

    def rewrite(
        self, release: Release, days: Days, df: DataFrame, in_months: bool = False
    ) -> DataFrame:
        """Overwrite the rows for `days` with `df` and return the written rows for those days.

        Set `in_months` to skip shuffling `df` when it is already clustered by month, e.g. by a `MonthLayout`.
        """
        partitions = get_partitions_for_days(days)
        partition_expr = self._part(release, days)
        if (existing_df := release.warehouse.find(self.name, partitions)) is None:
            return release.replace_parts(
                self.name,
                df if in_months else rebalance_partitions(df, partition_expr),
                partition_expr,
                [],
            ).rows
        unchanged_df = days.drop(existing_df, self.day)
        output_df = (
            df.unionByName(rebalance_partitions(unchanged_df, partition_expr))
            if in_months
            else rebalance_partitions(df.unionByName(unchanged_df), partition_expr)
        )
        return days.keep(
            release.replace_parts(
                self.name, output_df, partition_expr, partitions
            ).rows,
            self.day,
        )

    def upsert(
        self,
        release: Release,
        days: Days,
        incoming_df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str] = ("fetched_at",),
        **merge_exprs: Column,
    ) -> DataFrame:
        """Upsert rows, keeping the latest per key by `order_cols`, regardless of arrival order or duplicates."""
        candidates_df = self.stored_with(release.warehouse, days, incoming_df)
        in_months = self.day == "period" and set(PARENT_DAY_KEY) <= set(key_cols)
        layout = MonthLayout.of(candidates_df) if in_months else None
        candidates_df = (
            apply_layout(candidates_df, layout)
            if merge_exprs
            else apply_layout(candidates_df, layout, key_cols, order_cols)
        )
        return self.rewrite(
            release,
            days,
            get_latest_by_key(candidates_df, key_cols, order_cols, **merge_exprs).drop(
                BUCKET_COLUMN
            ),
            in_months,
        )

    def add_unseen(
        self,
        release: Release,
        days: Days,
        incoming_df: DataFrame,
        key_cols: Sequence[str],
    ) -> DataFrame:
        """Append one row per new key and return the appended rows. Key comparison is null-safe."""
        new_df = incoming_df.dropDuplicates(list(key_cols))
        if (existing_df := self.stored_on(release.warehouse, days)) is not None:
            new_df = new_df.join(
                existing_df,
                [new_df[name].eqNullSafe(existing_df[name]) for name in key_cols],
                "left_anti",
            )
        partition_expr = self._part(release, days)
        return release.append(
            self.name, rebalance_partitions(new_df, partition_expr), partition_expr
        ).rows

    def _bulk_part(self, days: Days) -> Column:
        return date_partition(
            self.day,
            (
                None
                if self.part_per_day
                else min(days.listed[-UNSETTLED_DAYS:], default=None)
            ),
        )

    def _part(self, release: Release, days: Days) -> Column:
        partition_expr = self._bulk_part(days)
        if self.name in release.warehouse.tables():
            days_per_month = Counter(_date_to_int(day) // 100 for day in days.listed)
            is_bulk_month = month_partition(self.day).isin(
                [
                    month
                    for month, count in days_per_month.items()
                    if count > _HALF_MONTH_DAYS
                ]
            )
            partition_expr = F.when(is_bulk_month, partition_expr).otherwise(
                date_partition(self.day)
            )
        return partition_expr


def _date_to_int(iso_date: str) -> int:
    return int(iso_date.replace("-", ""))
