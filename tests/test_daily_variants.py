"""The daily job for one parent, on the typed tables and with failing feeds. Failed calls are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from gridloom.columns import BOUND_COLUMNS, GWH_COLUMN
from gridloom.operators.checks import CheckFailed
from gridloom.plans import forecasts, marts, marts_sql, refresh, replay
from gridloom.plans.refresh import MAIN_TABLES, MODELS, daily_refresh
from gridloom.storage import names
from gridloom.storage.scratch import create_scratch_warehouse
from gridloom.streaming.refresh import stream_daily_refresh
from tests.compare import assert_same_rows, run_sql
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

TABLES = (*MAIN_TABLES, MODELS.skipped, MODELS.training_log)


@pytest.fixture(scope="module")
def two_runs(spark, odd_dir):
    """Run the daily job twice for all parents and return the warehouse and the tables after each run."""
    warehouse = create_scratch_warehouse(spark)
    snapshots = []
    for run_at in (RUNS[1], None):
        daily_refresh(spark, odd_dir, warehouse, run_at=run_at)
        snapshots.append({table: warehouse.read(table) for table in TABLES})
    return warehouse, *snapshots


def test_rerunning_one_parent_changes_only_its_rows(
    spark, odd_dir, warehouse, two_runs
):
    _, first_run, second_run = two_runs
    mart = refresh.rerun_one_parent(spark, odd_dir, warehouse, since=RUNS[2])
    ((parent,),) = mart.filter("rerun").select("parent").distinct().collect()
    is_rerun_parent = F.col("parent") == parent
    assert not mart.filter(~is_rerun_parent).isEmpty()
    for table in TABLES:
        assert_same_rows(
            warehouse.read(table),
            first_run[table]
            .filter(~is_rerun_parent)
            .union(second_run[table].filter(is_rerun_parent)),
        )
    assert (
        refresh.rerun_one_parent(spark, odd_dir, warehouse).inputFiles()
        == mart.inputFiles()
    )

    daily_refresh(spark, odd_dir, warehouse)
    for table in TABLES:
        assert_same_rows(warehouse.read(table), second_run[table])


def test_backfilled_training_log_matches_daily_job_log(
    spark, odd_dir, warehouse, two_runs
):
    daily_log = two_runs[-1][MODELS.training_log]
    backfilled_log = replay.log_training_metrics(spark, odd_dir, warehouse)
    assert daily_log.select("run_date").distinct().count() == 2
    assert_same_rows(backfilled_log.join(daily_log, "run_date", "semi"), daily_log)
    assert_same_rows(
        replay.log_training_metrics(spark, odd_dir, warehouse), backfilled_log
    )


def test_typed_table_jobs_share_warehouse_with_daily_job(spark, odd_dir, two_runs):
    warehouse, _, daily_tables = two_runs
    predictions = forecasts.predict_coming_days(spark, odd_dir, warehouse)
    model_mart = refresh.publish_model_mart(spark, odd_dir, warehouse)
    assert_same_rows(
        marts.build_final_mart(spark, odd_dir, warehouse),
        run_sql(odd_dir, marts_sql.FINAL_MART),
    )
    assert all(
        warehouse.read(table).inputFiles() == df.inputFiles()
        for table, df in daily_tables.items()
    )

    is_predicted = F.col("actual_predicted_flag") == "Predicted"
    mart_predictions = model_mart.filter(is_predicted).select(
        "parent", F.col(GWH_COLUMN).alias("forecast"), *BOUND_COLUMNS
    )
    assert not predictions.isEmpty()
    assert_same_rows(mart_predictions, predictions.drop("series", "ts"))
    history = run_sql(odd_dir, marts_sql.JOINED_HISTORY).drop(
        ["subba_name", "parent_name", "timezone"]
    )
    assert_same_rows(
        model_mart.filter(~is_predicted).select(*history.column_names), history
    )
    versions = warehouse.read(names.MODEL_MART_PREFIX + refresh.MART_SNAPSHOT.name)
    assert (
        versions.count() == model_mart.select("parent", "unique_id").distinct().count()
    )


def make_daily_responses(run_index, failing_feeds=(), parent="P"):
    """Build one day's electricity, past weather and forecast responses for a parent."""

    def make_feed_response(feed_index, feed, body):
        request_fields = {"parent": parent, "feed": feed, "fetched_at": RUNS[run_index]}
        status = 503 if feed in failing_feeds else 200
        return response(
            100 * ord(parent) + 10 * run_index + feed_index,
            body,
            status_code=status,
            **request_fields,
        )

    return {
        "electricity_responses": [
            make_feed_response(
                0,
                "electricity",
                make_electricity_body(record(RUNS[run_index].date(), parent=parent)),
            )
        ],
        "weather_responses": [
            make_feed_response(1, "archive", make_weather_body(weather(DAY))),
            make_feed_response(2, "forecast", make_weather_body(weather())),
        ],
    }


@pytest.mark.parametrize("feed", ["electricity", "archive", "forecast"])
def test_total_feed_failure_aborts_first_run(spark, tmp_path, warehouse, feed):
    with pytest.raises(CheckFailed, match="nothing usable"):
        daily_refresh(
            spark,
            write_landing_tables(tmp_path, **make_daily_responses(0, [feed])),
            warehouse,
        )
    warehouse.refresh()
    assert warehouse.tables() == []


def test_total_feed_failure_aborts_streaming_run(spark, tmp_path, warehouse):
    with pytest.raises(CheckFailed, match="past_weather"):
        stream_daily_refresh(
            spark,
            write_landing_tables(tmp_path, **make_daily_responses(0, ["archive"])),
            warehouse,
        )
    assert names.FINAL_MART not in warehouse.tables()


def test_single_failed_call_aborts_only_strict_run_and_abort_preserves_tables(
    spark, tmp_path, warehouse
):
    write_landing_tables(tmp_path, **make_daily_responses(0))
    data_dir = write_landing_tables(tmp_path, **make_daily_responses(1, ["archive"]))
    refresh.DailyRun(warehouse, data_dir, RUNS[1]).execute(last_step="load_feeds")
    for input_dir, strict in (
        (data_dir, True),
        (
            write_landing_tables(
                tmp_path / "other", **make_daily_responses(2, ["archive"])
            ),
            False,
        ),
    ):
        with pytest.raises(CheckFailed):
            daily_refresh(spark, input_dir, warehouse, run_at=RUNS[2], strict=strict)
    warehouse.refresh()
    assert warehouse.read(names.RAW_PAST_WEATHER).count() == 1


def test_parent_with_failed_feed_keeps_tables_and_catches_up(
    spark, tmp_path, warehouse
):
    for responses in (
        make_daily_responses(0),
        make_daily_responses(1, ["archive"]),
        make_daily_responses(2),
        make_daily_responses(1, ["electricity"], "Q"),
        make_daily_responses(2, ["forecast"], "R"),
    ):
        data_dir = write_landing_tables(tmp_path, **responses)
    first_day, second_day, third_day = (run.date() for run in RUNS[:3])
    assert sorted(replay.stop_on_failed_feed(spark, data_dir, warehouse).collect()) == [
        ("P", first_day, False, False, False, True, first_day, 1, 1, 1.0),
        ("P", second_day, False, True, False, False, first_day, 1, 1, 1.0),
        ("P", third_day, False, False, False, True, third_day, 3, 1, 3.0),
        ("Q", second_day, True, False, False, False, None, 0, 0, None),
        ("Q", third_day, False, False, False, True, third_day, 0, 0, None),
        ("R", third_day, False, False, True, False, None, 0, 0, None),
    ]
    with pytest.raises(CheckFailed, match="are forecast of P$"):
        replay.stop_on_failed_feed(
            spark,
            write_landing_tables(tmp_path, **make_daily_responses(3, ["forecast"])),
            warehouse,
            strict=True,
        )
    history = warehouse.read(replay.GATED_PREFIX + names.JOINED_HISTORY).select(
        "parent", "period"
    )
    assert sorted(history.collect()) == [
        ("P", first_day),
        ("P", second_day),
        ("P", third_day),
        ("R", third_day),
    ]
