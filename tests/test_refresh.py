"""Tests for the daily refresh job: output, restarts and replay."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gridloom.columns import (
    BOUND_COLUMNS,
    GWH_COLUMN,
    WEATHER_MEASURES,
    SERIES_KEY,
    SERIES_DAY_KEY,
)
from gridloom.operators.checks import CheckFailed
from gridloom.plans import feeds_sql, refresh_sql
from gridloom.plans.refresh import (
    MAIN_TABLES,
    MART_SNAPSHOT,
    MODELS,
    SNAPSHOTS,
    DailyRun,
    daily_refresh,
)
from gridloom.plans.replay import replay_daily_refreshes
from gridloom.storage import names
from gridloom.storage.scratch import create_scratch_warehouse
from gridloom.storage.warehouse import Warehouse
from gridloom.streaming.refresh import IncrementalRun, stream_daily_refresh
from tests.compare import assert_same_rows, spark_to_pandas, run_sql, sql_to_pandas
from tests.landed import (
    DAY,
    RUNS,
    make_weather_body,
    write_landing_tables,
    record,
    make_electricity_body,
    response,
    weather,
)
from tests.odd_tables import make_edge_case_tables

EDGE_CASE_RUNS = RUNS[:4]


@pytest.fixture(scope="module")
def day_by_day(spark, odd_dir):
    """Return a warehouse populated by running the daily refresh for each of `EDGE_CASE_RUNS` in order."""
    warehouse = create_scratch_warehouse(spark)
    for run_at in EDGE_CASE_RUNS:
        daily_refresh(spark, odd_dir, warehouse, run_at=run_at)
    return warehouse


def test_mart_contains_all_actuals_and_predictions_for_fitted_series(
    spark, data_dir, warehouse
):
    mart_df = daily_refresh(spark, data_dir, warehouse)
    actuals = run_sql(data_dir, refresh_sql.ACTUALS)
    assert_same_rows(
        mart_df.where("actual_predicted_flag = 'Actual'").select(*actuals.column_names),
        actuals,
    )

    loads_by_series = (
        actuals.to_pandas()
        .dropna()
        .sort_values("period")
        .groupby(list(SERIES_KEY))[GWH_COLUMN]
    )
    series_stats = loads_by_series.agg(
        days="size",
        values="nunique",
        low=lambda y: y.tail(28).min(),
        high=lambda y: y.tail(28).max(),
    )
    fitted_series = series_stats.query("days >= 28 and values > 1").reset_index()
    expected = fitted_series.merge(sql_to_pandas(data_dir, feeds_sql.FORECAST_WEATHER))
    predicted = spark_to_pandas(mart_df.where("actual_predicted_flag = 'Predicted'"))
    matched = predicted.merge(expected, on=[*SERIES_DAY_KEY, *WEATHER_MEASURES])
    assert len(matched) == len(predicted) == len(expected) > 0
    assert (
        matched[GWH_COLUMN].between(*(matched[bound] for bound in BOUND_COLUMNS)).all()
    )
    assert (
        matched[GWH_COLUMN].between(0.8 * matched.low, 1.2 * matched.high).mean()
        >= 0.85
    )
    assert warehouse.read(MODELS.metrics).count() == len(fitted_series)
    assert_same_rows(
        warehouse.read(names.UNION),
        mart_df.select(*warehouse.read(names.UNION).columns),
    )


def test_run_restarted_after_every_step_matches_uninterrupted_run(
    spark, odd_dir, warehouse
):
    baseline_warehouse = create_scratch_warehouse(spark)
    steps = DailyRun(baseline_warehouse, odd_dir, RUNS[1]).execute()
    for step in steps:
        restarted_run = DailyRun(
            Warehouse(spark, warehouse.folder.root), odd_dir, RUNS[1]
        )
        assert restarted_run.execute(last_step=step) == [step]
    warehouse.refresh()
    assert DailyRun(warehouse, odd_dir, RUNS[1]).execute() == []
    for table in MAIN_TABLES:
        assert_same_rows(warehouse.read(table), baseline_warehouse.read(table))


def test_failed_period_check_aborts_run_before_publishing_mart(
    spark, odd_dir, warehouse
):
    run = DailyRun(warehouse, odd_dir, RUNS[0])
    run.execute(last_step="predict")
    unmatched_df = warehouse.read(names.PREDICTIONS).withColumn(
        "series", F.lit("unknown")
    )
    warehouse.replace(names.PREDICTIONS, unmatched_df)
    with pytest.raises(CheckFailed, match="have no period"):
        run.execute()
    warehouse.refresh()
    assert {names.UNION, names.FINAL_MART, MART_SNAPSHOT.name}.isdisjoint(
        warehouse.tables()
    )


def test_unknown_step_raises_value_error(odd_dir, warehouse):
    with pytest.raises(ValueError, match="there is no 'bake'"):
        DailyRun(warehouse, odd_dir, RUNS[0]).execute(last_step="bake")


@pytest.mark.parametrize("runs_per_pass", [3, 31])
def test_replay_snapshots_match_sequential_daily_runs(
    spark, odd_dir, warehouse, day_by_day, runs_per_pass
):
    versions_df = replay_daily_refreshes(
        spark, odd_dir, warehouse, runs_per_pass=runs_per_pass
    )
    for snapshot in SNAPSHOTS:
        assert_same_rows(warehouse.read(snapshot.name), day_by_day.read(snapshot.name))
    changed_snapshots_df = (
        versions_df.where("valid_to IS NOT NULL").select("snapshot").distinct()
    )
    assert changed_snapshots_df.count() == len(SNAPSHOTS)


def test_replay_resumes_from_interrupted_daily_run(
    spark, odd_dir, warehouse, day_by_day
):
    daily_refresh(spark, odd_dir, warehouse, run_at=EDGE_CASE_RUNS[0])
    DailyRun(warehouse, odd_dir, EDGE_CASE_RUNS[1]).execute(last_step="snapshot_inputs")
    replay_daily_refreshes(spark, odd_dir, warehouse)
    for snapshot in SNAPSHOTS:
        assert_same_rows(warehouse.read(snapshot.name), day_by_day.read(snapshot.name))


def test_incremental_refresh_matches_full_refresh(
    spark, tmp_path, warehouse, day_by_day
):
    responses = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name.endswith("_responses")
    }
    for run_at in EDGE_CASE_RUNS:
        new_responses = {
            name: [row for row in rows if row["fetched_at"] == run_at]
            for name, rows in responses.items()
        }
        stream_daily_refresh(
            spark, write_landing_tables(tmp_path, **new_responses), warehouse
        )
    for table in (
        names.JOINED_HISTORY,
        names.UNION,
        names.FINAL_MART,
        *(snapshot.name for snapshot in SNAPSHOTS),
    ):
        assert_same_rows(warehouse.read(table), day_by_day.read(table))


def test_streaming_refresh_rewrites_only_changed_partitions_even_after_crash(
    spark, tmp_path, warehouse, monkeypatch
):
    unchanged_day, restated_day, late_weather_day = (
        DAY - timedelta(days_ago) for days_ago in (2, 1, 0)
    )

    def write_loads(run_index, *records):
        return write_landing_tables(
            tmp_path,
            electricity_responses=[
                response(
                    run_index,
                    make_electricity_body(*records),
                    fetched_at=RUNS[run_index],
                )
            ],
        )

    def list_table_files():
        return [
            set(warehouse.read(name).inputFiles())
            for name in (names.JOINED_HISTORY, names.FINAL_MART)
        ]

    def crash(*_):
        raise RuntimeError("a crash made up for the test")

    # Start from an interrupted full refresh, which leaves the history unpartitioned.
    DailyRun(
        warehouse, write_loads(0, record(unchanged_day), record(restated_day)), RUNS[0]
    ).execute(last_step="build_inputs")
    stream_daily_refresh(spark, write_loads(1, record(late_weather_day)), warehouse)
    files_before = list_table_files()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made up"):
        patch.setattr(IncrementalRun, "_snapshot_inputs", crash)
        stream_daily_refresh(
            spark, write_loads(2, record(restated_day, "2000")), warehouse
        )
    late_weather = response(
        1, make_weather_body(weather(late_weather_day)), fetched_at=RUNS[3]
    )
    mart_df = stream_daily_refresh(
        spark,
        write_landing_tables(tmp_path, weather_responses=[late_weather]),
        warehouse,
    )

    for df in (mart_df, warehouse.read(names.UNION)):
        actual = sorted(df.select("period", GWH_COLUMN, "avg_temperature").collect())
        assert actual == [
            (unchanged_day, 1, None),
            (restated_day, 2, None),
            (late_weather_day, 1, 10),
        ]
    for old_files, new_files in zip(files_before, list_table_files(), strict=True):
        (unchanged_file,) = old_files & new_files
        assert f"={unchanged_day:%Y%m%d}/" in unchanged_file
