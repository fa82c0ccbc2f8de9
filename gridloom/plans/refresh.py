"""The end-to-end daily job: ingest JSON responses, validate, snapshot, train models and build the labelled mart.

Each step reads published tables, then publishes its output and a completion marker in a single release. A restarted
run therefore resumes from its first incomplete step, and repeating a completed run is a no-op unless more of its
responses have arrived.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.columns import DESCRIPTION_COLUMNS, SERIES_KEY, SERIES_DAY_KEY
from gridloom.forecasting import demand_model, training
from gridloom.forecasting.stored import ModelStore
from gridloom.functions.calendar import NO_RUN, day_of, timestamp_ntz_literal
from gridloom.operators import marts
from gridloom.operators.checks import CheckFailed
from gridloom.operators.latest import get_latest_by_key
from gridloom.operators.layout import MonthLayout
from gridloom.operators.unions import replace_where, union_all
from gridloom.operators.versions import build_run_intervals
from gridloom.plans.snapshots import DAY_CHANGES, VALUE_CHANGES
from gridloom.sources import current, weather_feed
from gridloom.sources.current import read_landing_times, read_latest_landing_time
from gridloom.sources.landing import LandingWriter
from gridloom.sources.responses import ENTRY_ORDER
from gridloom.sources.tables import read_table
from gridloom.storage import names
from gridloom.storage.runs import mark_finished, get_last_finished_run
from gridloom.storage.scratch import run_concurrently, create_scratch_warehouse
from gridloom.storage.snapshots import Snapshot
from gridloom.storage.warehouse import Release, Warehouse

log = logging.getLogger(__name__)

HISTORY_SNAPSHOT = Snapshot("history_snapshot", VALUE_CHANGES)
SCAFFOLD_SNAPSHOT = Snapshot("scaffold_snapshot", DAY_CHANGES)
MART_SNAPSHOT = Snapshot("mart_snapshot", VALUE_CHANGES)
SNAPSHOTS = (HISTORY_SNAPSHOT, SCAFFOLD_SNAPSHOT, MART_SNAPSHOT)
MODELS = ModelStore(prefix="")

_LATEST_RUN = "newest_run"

MAIN_TABLES = (
    names.RAW_ELECTRICITY,
    names.RAW_PAST_WEATHER,
    names.RAW_FORECAST_WEATHER,
    names.JOINED_HISTORY,
    names.SCAFFOLD,
    HISTORY_SNAPSHOT.name,
    SCAFFOLD_SNAPSHOT.name,
    names.PREDICTIONS,
    names.FINAL_MART,
    MART_SNAPSHOT.name,
)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    run_at: datetime | None = None,
    parent: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run or resume the daily job on the responses fetched at or before `run_at`, and return the labelled mart.

    `run_at` defaults to the latest response's fetch time. If `parent` is set, other parents' rows are left unchanged.
    The run fails if a feed has no valid responses. With `strict`, it fails on any invalid response or record.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    DailyRun(
        warehouse,
        data_dir,
        run_at or read_latest_landing_time(spark, data_dir),
        parent,
        strict,
    ).execute()
    return warehouse.read(names.FINAL_MART)


def daily_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    stop_after: str = "snapshot_inputs",
) -> DataFrame:
    """Simulate failure recovery: stop the daily job after a step, resume it, rerun it, and return stored row counts.

    Each attempt reopens the warehouse, so it only sees the state that previous attempts published.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    run_at = read_latest_landing_time(spark, data_dir)

    def create_run() -> DailyRun:
        return DailyRun(Warehouse(spark, warehouse.folder.root), data_dir, run_at)

    create_run().execute(last_step=stop_after)
    create_run().execute()
    create_run().execute()
    warehouse.refresh()
    tables = (
        warehouse.read(table).select(F.lit(table).alias("table_name"), "parent")
        for table in MAIN_TABLES
    )
    return (
        union_all(tables)
        .groupBy("table_name", "parent")
        .agg(F.count("*").alias("row_count"))
    )


def rerun_one_parent(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    parent: str | None = None,
    since: datetime = datetime(2024, 12, 9),
) -> DataFrame:
    """Rerun the daily job for one parent, and return the full mart with that parent's rows flagged as `rerun`.

    `parent` defaults to the one with the most electricity responses. If the mart does not exist, it is initialized
    from the responses fetched before `since`.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    if MART_SNAPSHOT.name not in warehouse.tables():
        initial_fetch_times = read_landing_times(spark, data_dir).filter(
            F.col("fetched_at") < timestamp_ntz_literal(since)
        )
        daily_refresh(
            spark,
            data_dir,
            warehouse,
            run_at=_get_latest_fetch_time(initial_fetch_times),
        )
    if parent is None:
        response_counts = (
            read_table(spark, data_dir, "electricity_responses")
            .groupBy("parent")
            .count()
        )
        parent = next(
            (
                row.parent
                for row in response_counts.orderBy(F.desc("count"), "parent").take(1)
            ),
            None,
        )
    mart = daily_refresh(spark, data_dir, warehouse, parent=parent)
    return mart.withColumn("rerun", F.col("parent").eqNullSafe(parent))


def publish_model_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the daily job's steps on the typed tables to build a mart with the trained models' predictions."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    TypedRun(
        warehouse,
        data_dir,
        _get_latest_fetch_time(TypedRun.landing_times(spark, data_dir)),
    ).execute(first_step="build_inputs")
    return warehouse.read(TypedRun.prefix + names.FINAL_MART)


class RawTables(NamedTuple):
    """Names of the raw tables that hold each feed's latest row per key."""

    electricity: str = names.RAW_ELECTRICITY
    past_weather: str = names.RAW_PAST_WEATHER
    forecast_weather: str = names.RAW_FORECAST_WEATHER


class DailyRun:
    """A single run of the daily job, for one or all parents, over the responses fetched at or before `run_at`."""

    prefix = ""
    landing_times = staticmethod(read_landing_times)

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        run_at: datetime,
        parent: str | None = None,
        strict: bool = False,
        raw: RawTables = RawTables(),
    ):
        self.warehouse = warehouse
        self.data_dir = data_dir
        self.run_at = run_at
        self.parent = parent
        self.strict = strict
        self.raw = raw
        self.models = ModelStore(prefix=self.prefix)
        self.scope = None if parent is None else F.col("parent") == parent
        fetch_times = self.landing_times(warehouse.spark, data_dir).filter(
            F.col("fetched_at") <= timestamp_ntz_literal(run_at)
        )
        # A late-arriving response changes the count, which invalidates the completion markers of a finished run.
        self._identity = [run_at.isoformat(), parent, fetch_times.count()]

    def steps(self) -> dict[str, Callable[[Release], None]]:
        return {
            "load_feeds": self._load_feeds,
            "build_inputs": self._build_inputs,
            "snapshot_inputs": self._snapshot_inputs,
            "train": self._train,
            "predict": self._predict,
            "build_mart": self._build_mart,
            "snapshot_mart": self._snapshot_mart,
        }

    def execute(
        self, first_step: str = "load_feeds", last_step: str = "snapshot_mart"
    ) -> list[str]:
        """Run the pending steps from `first_step` to `last_step`, inclusive, and return their names.

        Does nothing if this run has been superseded by a later one.
        """
        steps = self.steps()
        step_names = list(steps)
        for name in (first_step, last_step):
            if name not in steps:
                raise ValueError(
                    f"the steps are {', '.join(step_names)}; there is no {name!r}"
                )
        selected_steps = step_names[
            step_names.index(first_step) : step_names.index(last_step) + 1
        ]
        if self._is_behind(self._mark(_LATEST_RUN)):
            return []
        pending_steps = [
            name
            for name in selected_steps
            if self.warehouse.mark(self._mark(name)) != self._identity
        ]
        for name in pending_steps:
            log.info("run of %s: %s", self.run_at, name)
            with self.warehouse.release() as release:
                steps[name](release)
                release.mark(self._mark(name), self._identity)
                if self.scope is None:
                    mark_finished(release, self._mark(_LATEST_RUN), self.run_at)
        return pending_steps

    def refuse_failed_feed(self, table: str) -> None:
        """Validate an empty load: raise `CheckFailed` if the feed has responses or the raw table previously had rows."""
        had_rows = self.warehouse.has_rows(table) and not self._read(table).isEmpty()
        if had_rows or not self._feed(table).isEmpty():
            raise CheckFailed(
                f"nothing usable has landed for {table}", self._feed(table)
            )

    def _load_feeds(self, release: Release) -> None:
        # Single-parent runs append their parsed and quarantined records to separate tables.
        is_partial_run = self.scope is not None
        landing_writer = LandingWriter(
            release,
            "rerun_" if is_partial_run else "",
            append=is_partial_run,
            strict=self.strict,
        )

        def load_table(table: str, df: DataFrame) -> None:
            in_scope_count = F.count_if(self.scope) if is_partial_run else F.count("*")
            if not release.replace(
                table, self._with_others(table, df), own=in_scope_count
            ).metrics["own"]:
                self.refuse_failed_feed(table)

        def load_electricity() -> None:
            records = landing_writer.electricity(
                self._responses("electricity_responses")
            )
            load_table(
                self.raw.electricity,
                get_latest_by_key(
                    records.withColumn("period", day_of("period")),
                    SERIES_DAY_KEY,
                    ENTRY_ORDER,
                ),
            )

        def load_weather() -> None:
            valid_responses = landing_writer.weather(
                self._responses("weather_responses")
            )
            self._together(
                lambda: load_table(
                    self.raw.past_weather,
                    weather_feed.extract_past_days(valid_responses),
                ),
                lambda: load_table(
                    self.raw.forecast_weather,
                    weather_feed.extract_latest_forecast_days(valid_responses),
                ),
            )

        self._together(load_electricity, load_weather)

    def _build_inputs(self, release: Release) -> None:
        scaffold = marts.build_scaffold(self._sub_areas(), self._forecast_days())
        self._together(
            lambda: self._store_history(release),
            lambda: self._replace_tested(release, names.SCAFFOLD, scaffold),
        )

    def _snapshot_inputs(self, release: Release) -> None:
        self._together(
            lambda: self._snapshot(
                release, HISTORY_SNAPSHOT, self._read(names.JOINED_HISTORY)
            ),
            lambda: self._snapshot(
                release, SCAFFOLD_SNAPSHOT, self._read(names.SCAFFOLD)
            ),
        )

    def _train(self, release: Release) -> None:
        training_df = training.training_days(
            training.build_training_set(self._read(names.JOINED_HISTORY))
        )
        models = self.models.replace(
            release,
            demand_model.fit(training_df, tested=True),
            self._sub_areas(),
            self.scope,
        )
        self.models.log(
            release,
            models.withColumn("run_at", timestamp_ntz_literal(self.run_at)),
            [self.run_at],
            self.scope,
        )

    def _predict(self, release: Release) -> None:
        predictions = demand_model.predict(
            self._own(self.warehouse.read(self.models.models)), self._forecast_days()
        )
        release.replace(
            self.prefix + names.PREDICTIONS,
            self._with_others(names.PREDICTIONS, predictions),
        )

    def _build_mart(self, release: Release) -> None:
        predictions = marts.join_predictions_to_scaffold(
            self._read(names.PREDICTIONS), self._read(names.SCAFFOLD), own=True
        )
        self._store_mart(release, predictions)
        release.share(
            self.prefix + names.UNION,
            self.prefix + names.FINAL_MART,
            marts.UNION_COLUMNS,
        )

    def _snapshot_mart(self, release: Release) -> None:
        self._snapshot(
            release,
            MART_SNAPSHOT,
            marts.drop_superseded_predictions(self._read(names.FINAL_MART)),
        )

    def _store_history(self, release: Release) -> None:
        self._replace_tested(
            release,
            names.JOINED_HISTORY,
            self._history().select(*marts.HISTORY_COLUMNS),
        )

    def _store_mart(self, release: Release, predictions: DataFrame) -> None:
        mart = marts.add_category_labels(
            marts.union_history_and_predictions(
                self._read(names.JOINED_HISTORY), predictions
            )
        )
        self._replace_tested(release, names.FINAL_MART, mart)

    def _responses(self, table: str) -> DataFrame:
        responses = read_table(self.warehouse.spark, self.data_dir, table)
        return self._own(responses).filter(
            F.col("fetched_at") <= timestamp_ntz_literal(self.run_at)
        )

    def _feed(self, raw_table: str) -> DataFrame:
        if raw_table == self.raw.electricity:
            return self._responses("electricity_responses")
        filter_responses = (
            weather_feed.past_responses
            if raw_table == self.raw.past_weather
            else weather_feed.forecast_responses
        )
        return filter_responses(self._responses("weather_responses"))

    def _history(self) -> DataFrame:
        readings = self._read(self.raw.electricity)
        weather = self._read(self.raw.past_weather)
        layout = MonthLayout.of(readings, weather)
        return marts.build_joined_history(layout.deal(readings), layout.deal(weather))

    def _sub_areas(self) -> DataFrame:
        return self._read(self.raw.electricity).select(*SERIES_KEY).distinct()

    def _forecast_days(self) -> DataFrame:
        return self._read(self.raw.forecast_weather)

    def _own(self, df: DataFrame) -> DataFrame:
        return df if self.scope is None else df.filter(self.scope)

    def _read(self, table: str) -> DataFrame:
        return self._own(self.warehouse.read(self.prefix + table))

    def _with_others(self, table: str, df: DataFrame) -> DataFrame:
        return (
            df
            if self.scope is None
            else replace_where(self.scope, self.warehouse.find(self.prefix + table), df)
        )

    def _replace_tested(self, release: Release, table: str, df: DataFrame) -> None:
        """Overwrite a table and check for null periods in the same pass. A failure aborts the run before publishing."""
        is_null_period = F.isnull("period")
        write_result = release.replace(
            self.prefix + table,
            self._with_others(table, df),
            undated=F.count_if(is_null_period),
        )
        if null_count := write_result.metrics["undated"]:
            raise CheckFailed(
                f"{null_count} rows of {table} have no period",
                write_result.rows.filter(is_null_period),
            )

    def _snapshot(self, release: Release, snapshot: Snapshot, df: DataFrame) -> None:
        snapshot = replace(snapshot, name=self.prefix + snapshot.name, in_months=True)
        runs = [self.run_at]
        intervals = build_run_intervals(
            df.withColumn("run_at", timestamp_ntz_literal(self.run_at)), runs
        )
        if (
            self.scope is None
            and get_last_finished_run(self.warehouse, snapshot.name) != self.run_at
        ):
            snapshot.merge(release, intervals, runs)
        elif not self._is_behind(snapshot.name):
            snapshot.redo(release, intervals, runs, self.scope)

    def _is_behind(self, marker: str) -> bool:
        return self.run_at < (
            get_last_finished_run(self.warehouse, marker) or self.run_at
        )

    def _mark(self, name: str) -> str:
        return f"{self.prefix}daily_refresh.{name}"

    def _together(self, *actions: Callable) -> None:
        run_concurrently(self.warehouse.spark, *actions)


class TypedRun(DailyRun):
    """A run that reads all load and weather records from the typed tables, so it needs no feed ingestion."""

    prefix = names.MODEL_MART_PREFIX
    landing_times = staticmethod(current.read_typed_landing_times)

    def _history(self) -> DataFrame:
        return self._own(
            current.read_history(
                self.warehouse.spark, self.data_dir, *DESCRIPTION_COLUMNS
            )
        )

    def _sub_areas(self) -> DataFrame:
        return self._own(current.read_sub_areas(self.warehouse.spark, self.data_dir))

    def _forecast_days(self) -> DataFrame:
        return self._own(
            current.read_forecast_days(self.warehouse.spark, self.data_dir)
        )


def _get_latest_fetch_time(fetch_times: DataFrame) -> datetime:
    return fetch_times.agg(F.max("fetched_at")).first()[0] or NO_RUN
