"""Track the runs that a job has finished and detect late-arriving rows."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.calendar import NO_RUN, timestamp_ntz_literal
from gridloom.storage.warehouse import Release, Warehouse

# Each run in a batch becomes a literal in the query plan. Runs beyond this limit are deferred to the next batch.
RUNS_PER_BATCH = 500


def mark_finished(release: Release, mark_name: str, run_at: datetime) -> None:
    """Record under `mark_name` that all runs up to and including `run_at` are finished."""
    release.mark(mark_name, run_at.isoformat())


def get_last_finished_run(warehouse: Warehouse, mark_name: str) -> datetime | None:
    iso_timestamp = warehouse.mark(mark_name)
    return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None


def is_finished(warehouse: Warehouse, mark_name: str, run_at: datetime) -> bool:
    last_run = get_last_finished_run(warehouse, mark_name)
    return last_run is not None and run_at <= last_run


def filter_after_run(df: DataFrame, run_at: datetime | None) -> DataFrame:
    """Return the rows from runs after `run_at`, or all rows if it is None."""
    return (
        df
        if run_at is None
        else df.filter(F.col("run_at") > timestamp_ntz_literal(run_at))
    )


def filter_to_runs(df: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    return df.filter(
        F.col("run_at").between(
            timestamp_ntz_literal(runs[0]), timestamp_ntz_literal(runs[-1])
        )
    )


def batch_runs(runs: Sequence[datetime]) -> list[Sequence[datetime]]:
    return [
        runs[start : start + RUNS_PER_BATCH]
        for start in range(0, len(runs), RUNS_PER_BATCH)
    ]


def iter_pending_run_batches(
    warehouse: Warehouse,
    mark_name: str,
    df: DataFrame,
    batch_size: int = RUNS_PER_BATCH,
) -> Iterator[list[datetime]]:
    """Yield distinct `run_at` values after the last finished run, in ascending batches of at most `batch_size`.

    A job that has never run and has no input gets a single `[NO_RUN]` batch, so that it still publishes its tables.
    """
    last_run = get_last_finished_run(warehouse, mark_name)
    while True:
        batch = [
            row.run_at
            for row in filter_after_run(df, last_run)
            .select("run_at")
            .distinct()
            .orderBy("run_at")
            .take(batch_size)
        ]
        if batch or last_run is None:
            yield batch or [NO_RUN]
        if len(batch) < batch_size:
            return
        last_run = batch[-1]


class RowCountTracker:
    """Track a landing table's row counts per run or landing day to detect late-arriving rows.

    The last finished run does not show whether more rows have since arrived for that run or an earlier one. Landing
    tables are append-only, so a changed count reveals them. State is bounded at one count per run or day.
    """

    def __init__(self, name: str, landed_df: DataFrame, timestamp_col: Column):
        self._mark = f"{name}.tally"
        self._moment = timestamp_col
        self._counts = {
            ts.isoformat(): count
            for ts, count in landed_df.groupBy(timestamp_col).count().collect()
        }

    def moments(self) -> list[datetime]:
        return sorted(map(datetime.fromisoformat, self._counts))

    def first_unseen(self, warehouse: Warehouse) -> datetime | None:
        """Return the earliest timestamp with new rows since the counts were last recorded, or None."""
        previous_counts = warehouse.mark(self._mark) or {}
        changed_timestamps = (
            ts for ts, count in self._counts.items() if previous_counts.get(ts) != count
        )
        return min(map(datetime.fromisoformat, changed_timestamps), default=None)

    def from_first_unseen(self, warehouse: Warehouse) -> Column:
        """Return a predicate matching rows at or after the earliest timestamp with new rows."""
        first_changed_ts = self.first_unseen(warehouse)
        return (
            F.lit(False)
            if first_changed_ts is None
            else self._moment >= timestamp_ntz_literal(first_changed_ts)
        )

    def record(self, release: Release) -> None:
        release.mark(self._mark, self._counts)
