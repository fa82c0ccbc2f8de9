"""Tests for spill prevention as tables grow: each row is buffered once, and task count scales instead of task size."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gridloom.columns import DESCRIPTION_COLUMNS
from gridloom.forecasting import demand_model
from gridloom.forecasting.per_series import solve_each_series
from gridloom.operators.layout import BUCKET_COLUMN, MonthLayout
from gridloom.plans import forecasts
from gridloom.sources import current
from tests.compare import assert_same_rows
from tests.landed import (
    DAY,
    write_landing_tables,
    make_prediction,
    make_reading,
    weather,
)


@pytest.fixture(scope="module")
def grid_dir(tmp_path_factory):
    """Write October and November data for one parent with 40 sub-areas and 20 parents with one sub-area each."""
    days = [DAY - timedelta(days_ago) for days_ago in range(1, 62)]
    zone_counts = {"P": 40} | {f"small{index}": 1 for index in range(20)}
    return write_landing_tables(
        tmp_path_factory.mktemp("grid"),
        electricity_daily=[
            make_reading(day, 1000.0 + zone + day.day, parent=parent, subba=f"Z{zone}")
            for day in days
            for parent, count in zone_counts.items()
            for zone in range(count)
        ],
        weather_daily=[
            weather(day, float(day.day), parent=parent)
            for day in days
            for parent in zone_counts
        ],
        weather_forecasts=[weather(parent=parent) for parent in zone_counts],
        service_forecasts=[make_prediction()],
    )


@pytest.fixture
def steps_of(capsys, monkeypatch):
    """Return a function that gets a DataFrame's executed plan when the weather table is too large for a hash join."""
    monkeypatch.setattr("gridloom.operators.joins._MOST_BYTES_TO_HASH", 0)

    def get_executed_plan(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return get_executed_plan


def test_deduplication_and_join_share_one_sort_per_side(spark, grid_dir, steps_of):
    plan = steps_of(current.read_history(spark, grid_dir, *DESCRIPTION_COLUMNS))
    assert (
        plan.count("SortMergeJoin"),
        plan.count(" Sort "),
        plan.count("HashAggregate"),
    ) == (1, 2, 0)


def test_months_are_split_across_buckets_only_for_large_parents(
    spark, grid_dir, monkeypatch
):
    monkeypatch.setattr("gridloom.operators.layout._MOST_ROWS_PER_SLOT", 700)
    readings_df = current.read_readings(spark, grid_dir)
    by_parent_month = (
        MonthLayout.of(readings_df)
        .deal(readings_df)
        .groupBy("parent", F.month("period"))
    )
    split_months_df = by_parent_month.agg(
        F.count_distinct(BUCKET_COLUMN).alias("slots")
    ).filter("slots > 1")
    assert {row.parent for row in split_months_df.collect()} == {"P"}


def test_union_buffers_loads_and_weather_once_per_bucket(spark, grid_dir, steps_of):
    plan = steps_of(current.read_union(spark, grid_dir))
    assert re.findall(rf"(HashAggregate|Sort) ?[(\[].*\b{BUCKET_COLUMN}#", plan) == [
        "Sort",
        "Sort",
    ]


def test_training_rows_are_sorted_once_before_computing_features(
    spark, grid_dir, steps_of
):
    fit_stage_plan = steps_of(
        demand_model.fit(current.read_training_days(spark, grid_dir))
    ).partition("Exchange")[0]
    assert re.findall(r"Aggregate|AS example#| Sort ", fit_stage_plan) == [
        "AS example#",
        " Sort ",
    ]


@pytest.mark.parametrize("rows_per_batch", [1, 4, 1000])
def test_solver_receives_each_complete_series_in_date_order(
    spark, settings, rows_per_batch
):
    def echo_solver(days, features, loads):
        yield {"loads": loads.tolist(), "doubled": features[:, 0].tolist()}

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
    series_keys = [
        ("P", "Z1"),
        ("P", "z1"),
        ("Q", "z1"),
        ("P", None),
        (None, "Z1"),
        (None, None),
    ]
    loads_by_series = {
        key: [10.0 * index + day for day in range(index + 1)]
        for index, key in enumerate(series_keys)
    }
    rows = [
        (*key, DAY + timedelta(day), load)
        for key in series_keys
        for day, load in enumerate(loads_by_series[key])
    ]
    loads_df = spark.createDataFrame(
        rows[::-1], "parent string, subba string, period date, gwh double"
    )
    result_df = solve_each_series(
        loads_df,
        [2 * F.col("gwh")],
        echo_solver,
        "loads array<double>, doubled array<double>",
    )
    expected = [
        (*key, series_loads, [2 * load for load in series_loads])
        for key, series_loads in loads_by_series.items()
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("rows_per_slot", [700, 10_000])
def test_large_parent_is_partitioned_by_series_with_colocated_weather(
    spark, grid_dir, monkeypatch, rows_per_slot
):
    monkeypatch.setattr("gridloom.operators.layout._MOST_ROWS_PER_SLOT", rows_per_slot)
    history_df = current.read_history_by_series(spark, grid_dir)
    assert_same_rows(
        history_df.drop("series_slot"), current.read_history(spark, grid_dir)
    )
    series_partitions = (
        history_df.select("parent", "subba", F.spark_partition_id().alias("task"))
        .distinct()
        .collect()
    )
    assert len(series_partitions) == 60
    assert (
        len({row.task for row in series_partitions if row.parent == "P"})
        == history_df.rdd.getNumPartitions()
    )


def test_explanations_are_unchanged_when_training_uses_more_partitions(
    spark, grid_dir, monkeypatch
):
    partition_counts = []

    def solve_and_record_partition_count(*args):
        models_df = solve_each_series(*args)
        partition_counts.append(models_df.rdd.getNumPartitions())
        return models_df

    monkeypatch.setattr(
        demand_model, "solve_each_series", solve_and_record_partition_count
    )
    expected_df = forecasts.explain_coming_days(spark, grid_dir)
    monkeypatch.setattr(
        "gridloom.operators.sizes._MOST_BYTES_TO_SORT", 2**9, raising=False
    )
    assert_same_rows(forecasts.explain_coming_days(spark, grid_dir), expected_df)
    assert expected_df.count() == 60
    assert (
        partition_counts[0]
        <= int(spark.conf.get("spark.sql.shuffle.partitions"))
        < partition_counts[1]
    )
