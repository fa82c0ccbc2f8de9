"""Tests for stored SCD Type 2 histories, compared with a plain Python merge that processes one run at a time."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import PySparkException

from gridloom.operators.checks import CheckFailed
from gridloom.operators.versions import (
    VersionRule,
    as_of,
    find_changed_days,
    build_run_intervals,
)
from gridloom.plans import snapshots, snapshots_sql
from gridloom.storage.runs import filter_to_runs, iter_pending_run_batches
from gridloom.storage.snapshots import CLOSED_PARTITION, Snapshot
from tests.compare import assert_same_rows, run_sql
from tests.landed import DAY, RUNS, write_landing_tables, make_prediction, make_reading
from tests.odd_tables import make_edge_case_tables

SOURCE_SCHEMA = "period date, value double, note int, run_at timestamp_ntz"
HISTORY = Snapshot("history", VersionRule(("period",), ("value",)))


@pytest.fixture(scope="module")
def delivered():
    rng = Random(1)
    days = [DAY - timedelta(days_ago) for days_ago in range(30)]
    rows = [
        (day, rng.choice([None, 1.0, 1.0, 2.0]), rng.randrange(99), run)
        for run in RUNS
        for day in days
    ]
    return [row for row in rows if rng.random() < 0.8]


def reference_scd2_merge(source_rows, close_vanished):
    open_versions, closed_versions = {}, []
    for run in RUNS:
        rows_by_key = {row[0]: row for row in source_rows if row[-1] == run}
        for key, version in list(open_versions.items()):
            if (
                rows_by_key[key][1] != version[1]
                if key in rows_by_key
                else close_vanished
            ):
                closed_versions.append((*open_versions.pop(key), run))
        open_versions = rows_by_key | open_versions
    return {*closed_versions, *((*version, None) for version in open_versions.values())}


def merge(warehouse, snapshot, source_df, runs):
    with warehouse.release() as release:
        snapshot.merge(
            release, build_run_intervals(filter_to_runs(source_df, runs), runs), runs
        )
    return warehouse.read(snapshot.name)


@pytest.mark.parametrize("close_vanished", [True, False])
@pytest.mark.parametrize("per_pass", [1, 5, 14])
def test_history_is_independent_of_batch_size(
    spark, warehouse, delivered, per_pass, close_vanished
):
    snapshot = Snapshot("history", VersionRule(("period",), ("value",), close_vanished))
    source_df = spark.createDataFrame(delivered, SOURCE_SCHEMA)
    for runs in iter_pending_run_batches(warehouse, snapshot.name, source_df, per_pass):
        merge(warehouse, snapshot, source_df, runs)
    versions = warehouse.read(snapshot.name).collect()
    expected = reference_scd2_merge(delivered, close_vanished)
    assert (set(map(tuple, versions)), len(versions)) == (expected, len(expected))


def test_merge_skips_processed_runs_and_does_not_rewrite_closed_versions(
    spark, warehouse, delivered
):
    source_df = spark.createDataFrame(delivered, SOURCE_SCHEMA)
    initial_files = merge(warehouse, HISTORY, source_df, RUNS[:6]).inputFiles()
    closed_files = warehouse.read(HISTORY.name, [CLOSED_PARTITION]).inputFiles()
    assert set(merge(warehouse, HISTORY, source_df, RUNS[2:4]).inputFiles()) == set(
        initial_files
    )
    history_df = merge(warehouse, HISTORY, source_df, RUNS[3:])
    assert set(map(tuple, history_df.collect())) == reference_scd2_merge(
        delivered, close_vanished=True
    )
    assert set(closed_files) < set(history_df.inputFiles())


def test_find_changed_days_returns_only_days_with_tracked_changes(spark):
    baseline_rows = [("a", 1.0, None, 0), ("b", 2.0, None, 0)]
    cases = {
        "2024-01-01": [("b", 2.0, None, 0), ("a", 1.0, None, 9)],
        "2024-01-02": [("a", 2.0, None, 0), ("b", 1.0, None, 0)],
        "2024-01-03": [("a", None, 1.0, 0), baseline_rows[1]],
        "2024-01-04": [("c", 1.0, None, 0), baseline_rows[1]],
        "2024-01-05": baseline_rows * 3,
        "2024-01-06": [],
    }
    schema = "period string, subba string, x double, y double, note int"
    old_df = spark.createDataFrame(
        [(day, *row) for day in cases for row in baseline_rows], schema
    )
    new_df = spark.createDataFrame(
        [(day, *row) for day, rows in cases.items() for row in rows], schema
    )
    assert (
        find_changed_days(
            old_df, new_df, VersionRule(("period", "subba"), ("x", "y"))
        ).listed
        == tuple(cases)[1:]
    )


def test_merge_rejects_duplicate_keys_within_run(spark, warehouse, delivered):
    source_df = spark.createDataFrame([*delivered, delivered[-1]], SOURCE_SCHEMA)
    with pytest.raises(PySparkException, match="several rows for the key"):
        merge(warehouse, HISTORY, source_df, RUNS)
    assert warehouse.tables() == []


def test_initial_single_run_merge_rejects_duplicate_keys(spark, warehouse):
    source_df = spark.createDataFrame(
        [(DAY, value, 0, RUNS[0]) for value in (1.0, 2.0)], SOURCE_SCHEMA
    )
    with pytest.raises(CheckFailed, match="several rows for the key"):
        merge(warehouse, HISTORY, source_df, RUNS[:1])
    assert warehouse.tables() == []


def test_merge_rewrites_only_files_for_changed_day(spark, warehouse):
    days = [DAY - timedelta(days_ago) for days_ago in (0, 1, 2, 100, 101)]
    rows = [
        (day, 2.0 if (day, run) == (days[1], RUNS[1]) else 1.0, 0, run)
        for run in RUNS[:2]
        for day in days
    ]
    source_df = spark.createDataFrame(rows, SOURCE_SCHEMA)
    files_before, files_after = (
        set(merge(warehouse, HISTORY, source_df, [run]).inputFiles())
        for run in RUNS[:2]
    )
    assert [
        row.period for row in spark.read.parquet(*files_before - files_after).collect()
    ] == [days[1]]


def test_as_of_reconstructs_source_rows_for_each_run(spark, warehouse, delivered):
    source_df = spark.createDataFrame(delivered, SOURCE_SCHEMA)
    as_of_df = as_of(
        merge(warehouse, HISTORY, source_df, RUNS), RUNS
    ).withColumnRenamed("as_of", "run_at")
    assert_same_rows(
        as_of_df.select("period", "value", "run_at"), source_df.drop("note")
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            snapshots.snapshot_joined_history,
            snapshots_sql.HISTORY_VERSIONS,
            id="history",
        ),
        pytest.param(
            snapshots.snapshot_forecast_scaffold,
            snapshots_sql.SCAFFOLD_VERSIONS,
            id="scaffold",
        ),
        pytest.param(
            snapshots.snapshot_final_mart, snapshots_sql.MART_VERSIONS, id="mart"
        ),
        pytest.param(
            snapshots.snapshot_weather_revisions,
            snapshots_sql.WEATHER_REVISIONS,
            id="weather",
        ),
    ],
)
def test_snapshot_job_is_incremental_and_idempotent(
    spark, tmp_path, warehouse, job, sql
):
    tables = make_edge_case_tables()
    run_tables = {
        name: tables.pop(name)
        for name in ("electricity_extracts", "weather_forecasts", "service_forecasts")
    }
    data_dir = write_landing_tables(tmp_path, **tables)
    for runs in (RUNS[:6], RUNS[6:7], RUNS[7:]):
        batch = {
            name: [row for row in rows if runs[0] <= row["run_at"] <= runs[-1]]
            for name, rows in run_tables.items()
        }
        history_df = job(spark, write_landing_tables(tmp_path, **batch), warehouse)
    assert_same_rows(history_df, run_sql(data_dir, sql))
    assert set(job(spark, data_dir, warehouse).inputFiles()) == set(
        history_df.inputFiles()
    )


def test_displaced_predictions_and_undated_rows_are_quarantined(
    spark, tmp_path, warehouse
):
    future_day = RUNS[3].date()
    data_dir = write_landing_tables(
        tmp_path,
        electricity_extracts=[make_reading(DAY, 5000.0), make_reading("None")],
        service_forecasts=[
            make_prediction(DAY, 1.0),
            make_prediction(future_day, 2.0),
            *[make_prediction(future_day, 3.0, hour=9)] * 2,
        ],
    )
    history_df = snapshots.snapshot_final_mart(spark, data_dir, warehouse)
    displaced_df, undated_df = (
        warehouse.read(f"{snapshots.SERVICE_MART.name}_{suffix}")
        for suffix in ("displaced", "undated")
    )
    assert sorted(row.electricity_value_gwh for row in history_df.collect()) == [
        2.0,
        5.0,
    ]
    assert sorted(row.electricity_value_gwh for row in displaced_df.collect()) == [
        1.0,
        3.0,
    ]
    assert [row.period for row in undated_df.collect()] == ["None"]
