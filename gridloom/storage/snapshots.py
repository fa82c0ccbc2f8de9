"""Snapshot tables that store version history (SCD Type 2)."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.calendar import timestamp_ntz_literal
from gridloom.operators.checks import require_unique
from gridloom.operators.layout import BUCKET_COLUMN, MonthLayout
from gridloom.operators.unions import union_all
from gridloom.operators.versions import VersionRule, find_changed_days, merge_versions
from gridloom.storage.dated import (
    UNSETTLED_DAYS,
    rebalance_partitions,
    date_partition,
    get_partitions_for_days,
)
from gridloom.storage.runs import mark_finished, is_finished, get_last_finished_run
from gridloom.storage.warehouse import Release

CLOSED_PARTITION = "closed"


@dataclass(frozen=True)
class Snapshot:
    """An SCD Type 2 table: open versions partitioned by the key column `period`, closed versions in one partition.

    A merge rewrites the open versions for changed days and appends newly closed versions. The mark named after the
    table holds the last merged run. A run with duplicate keys is rejected.
    Set `in_months` if each source file covers only a few months, so that the first run is written without a shuffle.
    """

    name: str
    rule: VersionRule
    in_months: bool = False

    def merge(
        self,
        release: Release,
        spans_df: DataFrame,
        runs: Sequence[datetime],
        layout: MonthLayout | None = None,
    ) -> None:
        """Merge the validity spans from `runs` (sorted ascending), skipping runs that are already merged.

        With a `layout` that matches the spans, an initial load of multiple runs is merged and written in one shuffle.
        """
        warehouse = release.warehouse
        pending_runs = [
            run for run in runs if not is_finished(warehouse, self.name, run)
        ]
        if not pending_runs:
            return
        if len(pending_runs) < len(runs):
            first_run_ts = timestamp_ntz_literal(pending_runs[0])
            active_df = spans_df.filter(
                F.isnull("valid_to") | (F.col("valid_to") > first_run_ts)
            )
            spans_df = active_df.withColumn(
                "valid_from", F.greatest("valid_from", first_run_ts)
            )

        open_partitions = [
            partition
            for partition in warehouse.parts(self.name)
            if partition != CLOSED_PARTITION
        ]
        if not warehouse.has_rows(self.name) or is_finished(
            warehouse, self._partly_merged, pending_runs[0]
        ):
            self.redo(release, spans_df, pending_runs, layout=layout)
        elif len(pending_runs) > 1:
            versions_df = self._continued(
                warehouse.read(self.name, open_partitions), spans_df, pending_runs
            )
            self._store(release, versions_df, open_partitions, pending_runs[-1])
        else:
            # A daily run delivers years of history but changes only a few weeks, so rewrite only those partitions.
            changed_days = find_changed_days(
                warehouse.read(self.name, open_partitions), spans_df, self.rule
            )
            affected_df = warehouse.read(
                self.name, get_partitions_for_days(changed_days)
            )
            versions_df = self._continued(
                changed_days.keep(affected_df),
                changed_days.keep(spans_df),
                pending_runs,
            )
            self._store(
                release,
                versions_df.unionByName(changed_days.drop(affected_df)),
                get_partitions_for_days(changed_days),
            )
        mark_finished(release, self.name, pending_runs[-1])

    def redo(
        self,
        release: Release,
        spans_df: DataFrame,
        runs: Sequence[datetime],
        key_filter: Column | None = None,
        layout: MonthLayout | None = None,
    ) -> None:
        """Roll the history back to before the first of `runs`, then merge those runs.

        If `key_filter` is given, keys that do not match it are left unchanged. This rewrites the whole table and is
        intended for late-arriving rows.
        """
        warehouse = release.warehouse
        first_run_ts = timestamp_ntz_literal(runs[0])
        partition_expr = _part(runs[-1])
        if warehouse.has_rows(self.name):
            existing_df = warehouse.read(self.name)
            in_scope = F.lit(True) if key_filter is None else key_filter
            prior_df = existing_df.filter(
                in_scope & (F.col("valid_from") < first_run_ts)
            )
            is_already_closed = F.col("valid_to") < first_run_ts
            merged_df = self._continued(
                prior_df.filter(F.isnull("valid_to") | ~is_already_closed),
                spans_df,
                runs,
            )
            out_of_scope_df = existing_df.filter(~in_scope)
            is_open = F.isnull("valid_to")
            rebalanced_df = rebalance_partitions(
                union_all(
                    [
                        merged_df,
                        prior_df.filter(is_already_closed),
                        out_of_scope_df.filter(~is_open),
                    ]
                ),
                partition_expr,
            )
            versions_df = union_all([rebalanced_df, out_of_scope_df.filter(is_open)])
        elif len(runs) > 1 and layout is not None:
            versions_df = merge_versions(layout.deal(spans_df), self.rule).drop(
                BUCKET_COLUMN
            )
        elif len(runs) > 1:
            versions_df = rebalance_partitions(
                merge_versions(spans_df, self.rule), partition_expr
            )
        else:
            unique_df = require_unique(spans_df, self.rule.key)
            versions_df = (
                unique_df
                if self.in_months
                else rebalance_partitions(unique_df, partition_expr)
            )
        release.replace_parts(
            self.name, versions_df, partition_expr, warehouse.parts(self.name)
        )
        if key_filter is None:
            mark_finished(release, self.name, runs[-1])
            release.mark(self._partly_merged, None)
        else:
            last_partial_run = (
                get_last_finished_run(warehouse, self._partly_merged) or runs[-1]
            )
            mark_finished(release, self._partly_merged, max(last_partial_run, runs[-1]))

    @property
    def _partly_merged(self) -> str:
        """Name of the mark that holds the last run merged for only a subset of keys."""
        return f"{self.name}.partly"

    def _continued(
        self, open_versions_df: DataFrame, spans_df: DataFrame, runs: Sequence[datetime]
    ) -> DataFrame:
        return merge_versions(
            spans_df.unionByName(
                open_versions_df.withColumn("valid_to", timestamp_ntz_literal(runs[0]))
            ),
            self.rule,
        )

    def _store(
        self,
        release: Release,
        versions_df: DataFrame,
        replaced_partitions: Sequence[str],
        full_rewrite_at: datetime | None = None,
    ) -> None:
        partition_expr = _part(full_rewrite_at)
        release.replace_parts(
            self.name,
            rebalance_partitions(versions_df, partition_expr),
            partition_expr,
            replaced_partitions,
        )


def _part(full_rewrite_at: datetime | None) -> Column:
    """Return the partition expression for versions.

    `full_rewrite_at` is the run at which all open versions are rewritten, so older ones can be partitioned by month.
    """
    cutoff_date = (
        None
        if full_rewrite_at is None
        else str(full_rewrite_at.date() - timedelta(UNSETTLED_DAYS))
    )
    return F.nvl2(
        "valid_to",
        F.lit(CLOSED_PARTITION),
        date_partition("period", cutoff_date).cast("string"),
    )
