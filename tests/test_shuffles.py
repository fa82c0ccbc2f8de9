"""Tests for each job's shuffle volume and the number of rows per task."""

from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.columns import SERIES_DAY_KEY
from gridloom.forecasting import solvers
from gridloom.operators.checks import CheckFailed, require_unique
from gridloom.operators.layout import (
    BUCKET_COLUMN,
    MonthLayout,
    apply_layout,
    deduplicate_within_batches,
)
from gridloom.operators.sizes import small_splits
from gridloom.plans import (
    backtests,
    feeds,
    forecasts,
    incremental,
    marts,
    quality,
    refresh,
    replay,
)
from gridloom.sources import current
from gridloom.streaming import tables
from gridloom.streaming.refresh import stream_daily_refresh
from tests.landed import (
    DAY,
    RUNS,
    make_weather_body,
    write_landing_tables,
    make_prediction,
    make_reading,
    record,
    make_electricity_body,
    response,
    weather,
)

SUB_AREAS, DAYS = 40, 400
ROW_COUNT = SUB_AREAS * DAYS


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    days = [DAY - timedelta(days_ago) for days_ago in range(DAYS)]
    metadata_by_day = {
        day: {"fetched_at": datetime(day.year, day.month, day.day, 20)} for day in days
    }
    return write_landing_tables(
        tmp_path_factory.mktemp("long"),
        electricity_daily=[
            make_reading(
                day, 1000.0 + day.day, subba=f"Z{zone}", **metadata_by_day[day]
            )
            for day in days
            for zone in range(SUB_AREAS)
        ],
        weather_daily=[
            weather(day, float(day.day), **metadata_by_day[day]) for day in days
        ],
        weather_forecasts=[weather()],
        service_forecasts=[make_prediction()],
    )


@pytest.fixture(scope="module")
def responses_dir(tmp_path_factory):
    days = [DAY - timedelta(days_ago) for days_ago in range(DAYS)]
    records = [
        record(day, str(1000 + day.day), subba=f"Z{zone}")
        for day in days
        for zone in range(SUB_AREAS)
    ]
    return write_landing_tables(
        tmp_path_factory.mktemp("responses"),
        electricity_responses=[
            response(1, make_electricity_body(*records)),
            response(
                2,
                make_electricity_body(record(parent="small")),
                parent="small",
                fetched_at=RUNS[-1],
            ),
        ],
        weather_responses=[
            response(
                3, make_weather_body(*(weather(day, float(day.day)) for day in days))
            ),
            response(
                4, make_weather_body(weather(DAY + timedelta(2))), feed="forecast"
            ),
        ],
    )


@pytest.fixture
def rows_shuffled(spark):
    """Return a function that runs a job and sums the shuffle write records of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first():
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iterator = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    def count_shuffled_rows(job, data_dir):
        previous_stage_id = next(
            (stage.stageId() for stage in iter_stages_newest_first()), -1
        )
        total = 0
        job(spark, data_dir).toArrow()
        for stage in iter_stages_newest_first():
            if stage.stageId() <= previous_stage_id:
                break
            total += stage.shuffleWriteRecords()
        return total

    return count_shuffled_rows


def test_month_layout_limits_rows_and_months_per_partition(
    spark, long_dir, monkeypatch
):
    monkeypatch.setattr("gridloom.operators.layout._MOST_ROWS_PER_SLOT", 2000)
    readings_df = current.read_readings(spark, long_dir)
    by_partition = (
        MonthLayout.of(readings_df).deal(readings_df).groupBy(F.spark_partition_id())
    )
    month_count = F.count_distinct(F.trunc("period", "month"))
    partition_stats = by_partition.agg(
        F.count("*").alias("rows"), month_count.alias("months")
    ).collect()
    assert (len(partition_stats), sum(stats.rows for stats in partition_stats)) == (
        8,
        ROW_COUNT,
    )
    assert max(stats.rows for stats in partition_stats) < 4000
    assert max(stats.months for stats in partition_stats) <= 3


def test_batch_deduplication_removes_only_exact_duplicates(spark):
    distinct_rows = [
        ("P", "Z1", 1.0),
        ("P", "Z1", None),
        ("P", "z1", 1.0),
        ("P", None, 1.0),
        (None, "Z1", 1.0),
    ]
    df = spark.createDataFrame(
        distinct_rows * 3, "parent string, subba string, value double"
    ).coalesce(1)
    assert sorted(
        map(tuple, deduplicate_within_batches(df).collect()), key=str
    ) == sorted(distinct_rows, key=str)


@pytest.mark.parametrize("day", [DAY, None])
def test_single_duplicate_key_fails_uniqueness_check(spark, day):
    keys = [
        ("P", "Z1", None),
        *(("P", "Z1", DAY - timedelta(days_ago)) for days_ago in range(200)),
    ]
    schema = "parent string, subba string, period date"
    require_unique(spark.createDataFrame(keys, schema), SERIES_DAY_KEY)
    with pytest.raises(CheckFailed) as exc_info:
        require_unique(
            spark.createDataFrame([*keys, ("P", "Z1", day)], schema), SERIES_DAY_KEY
        )
    assert exc_info.value.failures.collect() == [("P", "Z1", day, 2)]


def test_small_splits_restores_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    with small_splits(session):
        with small_splits(session):
            pass
        assert session.conf.get(config_key) == str(2**24)
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, "1g")
    with small_splits(session):
        assert session.conf.get(config_key) == "1g"
    assert session.conf.get(config_key) == "1g"


def test_model_mart_shuffles_once_each_for_history_and_models(long_dir, rows_shuffled):
    assert rows_shuffled(refresh.publish_model_mart, long_dir) < 2.5 * ROW_COUNT


def test_joined_history_uses_one_shuffle(long_dir, rows_shuffled):
    assert rows_shuffled(marts.build_joined_history, long_dir) < 1.5 * ROW_COUNT


def test_weather_normalisation_adds_one_shuffle_to_training(long_dir, rows_shuffled):
    assert (
        rows_shuffled(forecasts.weather_normalised_demand, long_dir) < 3.5 * ROW_COUNT
    )


def test_missing_load_imputation_adds_one_shuffle_to_training(long_dir, rows_shuffled):
    assert rows_shuffled(forecasts.estimate_missing_loads, long_dir) < 3.5 * ROW_COUNT


def test_readings_are_upserted_and_partitioned_with_one_shuffle(
    long_dir, rows_shuffled
):
    assert (
        rows_shuffled(incremental.upsert_electricity_readings, long_dir)
        < 1.5 * ROW_COUNT
    )


def test_mart_is_partitioned_by_month_without_extra_shuffle(long_dir, rows_shuffled):
    assert rows_shuffled(marts.build_final_mart, long_dir) < 1.5 * ROW_COUNT


def test_micro_batch_is_joined_and_written_with_one_shuffle(long_dir, rows_shuffled):
    assert rows_shuffled(tables.stream_joined_history, long_dir) < 1.5 * ROW_COUNT


def test_single_parent_rerun_does_not_shuffle_other_parents(
    spark, responses_dir, warehouse, rows_shuffled
):
    refresh.daily_refresh(spark, responses_dir, warehouse, run_at=RUNS[0])
    rerun = partial(refresh.rerun_one_parent, warehouse=warehouse, parent="small")
    assert rows_shuffled(rerun, responses_dir) < 0.5 * ROW_COUNT


def test_initial_incremental_history_load_uses_one_shuffle(long_dir, rows_shuffled):
    assert (
        rows_shuffled(incremental.refresh_history_incrementally, long_dir)
        < 1.5 * ROW_COUNT
    )


def test_streaming_refresh_writes_tables_without_extra_shuffles(
    responses_dir, rows_shuffled
):
    assert rows_shuffled(stream_daily_refresh, responses_dir) < 3.8 * ROW_COUNT


def test_replay_shuffles_once_each_for_history_models_and_snapshots(
    responses_dir, rows_shuffled
):
    assert rows_shuffled(replay.replay_daily_refreshes, responses_dir) < 4.5 * ROW_COUNT


def test_daily_refresh_does_not_shuffle_for_initial_snapshots(
    responses_dir, rows_shuffled
):
    assert rows_shuffled(refresh.daily_refresh, responses_dir) < 3.8 * ROW_COUNT


def test_series_is_refitted_only_when_training_data_changes(monkeypatch):
    training_sizes = []

    def fake_demand_model(days, features, loads, holdout):
        training_sizes.append(len(days))
        yield {"training_days": len(days)}

    monkeypatch.setattr(solvers, "demand_model", fake_demand_model)
    validity_ranges = np.array([[1.0, 7.0], [1.0, 5.0], [3.0, 7.0]])
    rows = solvers.model_of_each_run(np.arange(3), validity_ranges, np.ones(3))
    assert {row["run"]: row["training_days"] for row in rows} == {
        1: 2,
        2: 2,
        3: 3,
        4: 3,
        5: 2,
        6: 2,
    }
    assert training_sizes == [2, 3, 2]


def test_union_uses_one_shuffle(long_dir, rows_shuffled):
    assert rows_shuffled(marts.build_actual_forecast_union, long_dir) < 1.5 * ROW_COUNT


def test_union_packs_rows_by_series_before_shuffle(long_dir, rows_shuffled):
    assert rows_shuffled(marts.build_actual_forecast_union, long_dir) < 0.1 * ROW_COUNT


@pytest.mark.parametrize("rows_per_bundle", [1, 3, 1000])
def test_row_packing_preserves_schema_and_values(spark, monkeypatch, rows_per_bundle):
    monkeypatch.setattr(
        "gridloom.operators.bundles._MOST_ROWS_PER_BUNDLE", rows_per_bundle
    )
    monkeypatch.setattr("gridloom.operators.layout._LEAST_ROWS_PER_SLOT", 25)
    series = [
        ("P", "Z1", "old"),
        ("P", "Z1", "new"),
        ("P", "Z1", None),
        ("P", None, "old"),
        (None, "z1", ""),
    ]
    days = [None, DAY, DAY + timedelta(1), DAY - timedelta(400)]
    rows = [
        (*key, day, value)
        for day in days
        for key in series
        for value in (1.5, None, float("nan"))
    ]
    schema = "parent string, subba string, subba_name string, period date, value double"
    records_df = spark.createDataFrame(rows, schema).coalesce(1)
    result_df = apply_layout(records_df, MonthLayout.of(records_df)).drop(BUCKET_COLUMN)
    assert result_df.schema == records_df.schema
    assert sorted(str(tuple(row)) for row in result_df.collect()) == sorted(
        map(str, rows)
    )


def test_service_comparison_trains_after_two_shuffles(long_dir, rows_shuffled):
    assert rows_shuffled(backtests.model_versus_service, long_dir) < 2.5 * ROW_COUNT


def test_capped_extract_partition_count_scales_with_row_count(
    spark, long_dir, monkeypatch
):
    partition_counts = []

    def record_partition_count(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return df

    monkeypatch.setattr("gridloom.operators.layout._MOST_ROWS_PER_SLOT", 1000)
    monkeypatch.setattr(feeds, "checkpointed", record_partition_count)
    assert feeds.newest_capped_extract(spark, long_dir).count() == 10_000
    assert partition_counts == [ROW_COUNT // 1000]


def test_restatement_summary_skips_map_side_aggregation(spark, long_dir, capsys):
    quality.restatement_summary(spark, long_dir).explain()
    assert "Aggregate" not in capsys.readouterr().out.rpartition("Exchange")[2]


def test_parent_totals_train_after_two_shuffles(long_dir, rows_shuffled):
    assert rows_shuffled(backtests.forecast_parent_totals, long_dir) < 2.5 * ROW_COUNT


def test_prediction_job_trains_after_two_shuffles(long_dir, rows_shuffled):
    assert rows_shuffled(forecasts.predict_coming_days, long_dir) < 2.5 * ROW_COUNT


def test_explanation_job_trains_after_two_shuffles(long_dir, rows_shuffled):
    assert rows_shuffled(forecasts.explain_coming_days, long_dir) < 2.5 * ROW_COUNT


@pytest.mark.parametrize("bytes_to_hash", [0, 2**30])
def test_explanation_job_reuses_weather_join_partitioning_for_training(
    long_dir, rows_shuffled, monkeypatch, bytes_to_hash
):
    monkeypatch.setattr("gridloom.operators.joins._MOST_BYTES_TO_HASH", bytes_to_hash)
    monkeypatch.setattr("gridloom.operators.layout._MOST_ROWS_PER_SLOT", 4000)
    assert rows_shuffled(forecasts.explain_coming_days, long_dir) < 0.1 * ROW_COUNT
