"""Tests for the query plan properties needed to handle large and skewed tables."""

import random
import re

import pytest
from pyspark.sql import functions as F

from gridloom.columns import SERIES_KEY
from gridloom.operators.joins import fan_out_join, join_skewed_lookup
from gridloom.operators.marts import select_valid_loads
from gridloom.operators.sizes import repartition_if_small
from gridloom.plans import accuracy, dashboard, quality, weather_effects
from gridloom.reports import demand, weather
from gridloom.sources import current
from gridloom.sources.electricity_feed import validate_responses
from gridloom.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.landed import write_landing_tables, response


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that executes a DataFrame and returns its executed plan as text."""
    settings({"spark.sql.maxMetadataStringLength": 1000})

    def get_executed_plan(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out

    return get_executed_plan


def extract_final_plan(plan):
    return plan.partition("== Initial Plan ==")[0]


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, sample_dir, plan_of
):
    for extra_columns in ([], ["subba_name"]):
        plan = extract_final_plan(
            plan_of(current.read_readings(spark, sample_dir, *extra_columns))
        )
        assert plan.count("Exchange") == 1
        assert "partial_max" in plan.partition("Exchange")[2]


def test_read_loads_prunes_description_columns(spark, sample_dir, plan_of):
    schemas = set(
        re.findall(
            r"ReadSchema: struct<(.*?)>", plan_of(current.read_loads(spark, sample_dir))
        )
    )
    assert schemas == {
        "period:string,subba:string,parent:string,value:double,fetched_at:timestamp_ntz"
    }


@pytest.mark.parametrize(
    ("room", "join"), [(2**20, "ShuffledHashJoin"), (2**10, "SortMergeJoin")]
)
def test_weather_is_never_broadcast_and_hash_joined_only_within_size_limit(
    spark, sample_dir, plan_of, monkeypatch, room, join
):
    monkeypatch.setattr("gridloom.operators.joins._MOST_BYTES_TO_HASH", room)
    assert set(
        re.findall(r"\w+Join", plan_of(current.read_history(spark, sample_dir)))
    ) == {join}


def test_forecast_scoring_pushes_down_period_filter(spark, sample_dir, plan_of):
    plan = plan_of(accuracy.forecast_versus_actual(spark, sample_dir))
    assert re.search(r"PushedFilters: \[[^]]*In\(period, \[2024-12-", plan)


@pytest.mark.parametrize(
    "job",
    [
        dashboard.rolling_load_trends,
        quality.load_series_gaps,
        quality.load_outlier_days,
    ],
)
def test_series_windows_share_one_shuffle_and_one_sort(spark, sample_dir, plan_of, job):
    plan = extract_final_plan(plan_of(job(spark, sample_dir)))
    assert (plan.count("Exchange"), plan.count(" Sort ")) == (2, 1)


@pytest.mark.parametrize(
    ("report", "job"),
    [
        (demand.rolling_trends, dashboard.rolling_load_trends),
        (weather.use_by_category, weather_effects.demand_by_weather_category),
        (weather.correlations, weather_effects.weather_load_correlation),
    ],
)
def test_reports_avoid_shuffle_when_history_is_bucketed_by_series(
    spark, sample_dir, tmp_path, plan_of, report, job
):
    table = f"history_for_{report.__name__}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    current.read_history(spark, sample_dir).write.bucketBy(
        num_buckets, *SERIES_KEY
    ).saveAsTable(table, path=str(tmp_path))
    result_df = report(select_valid_loads(spark.table(table)))
    assert "Exchange" not in plan_of(result_df)
    assert_same_rows(result_df, job(spark, sample_dir))


def test_skewed_parent_triggers_adaptive_skew_join(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    row_id = F.col("id")
    skewed_df = spark.range(0, 300_000, 1, 8).withColumn(
        "parent", F.when(row_id % 3 == 0, 0).otherwise(row_id % 1000)
    )
    lookup_df = spark.range(5000).groupBy((row_id % 1000).alias("parent")).count()
    assert "skew=true" in plan_of(join_skewed_lookup(skewed_df, lookup_df, ["parent"]))


def test_fan_out_join_balances_skewed_parent_across_partitions(spark, settings):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 16}
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    series_df = spark.range(9000).selectExpr(
        "greatest(id - 8000, 0) AS parent", "id AS subba"
    )
    days_df = spark.range(30).select((F.col("id") % 3).alias("parent"), "id")
    partition_sizes = [
        size
        for _, size in fan_out_join(series_df, days_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 8003 * 10
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_responses_in_one_row_group_are_parsed_by_all_cores(spark, tmp_path):
    responses = [
        response(response_id, random.Random(response_id).randbytes(2000).hex())
        for response_id in range(400)
    ]
    responses_df = read_table(
        spark,
        write_landing_tables(tmp_path, electricity_responses=responses),
        "electricity_responses",
    )
    partition_sizes = [
        size
        for _, size in validate_responses(responses_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (
        spark.sparkContext.defaultParallelism,
        400,
    )
    assert max(partition_sizes) < 150


def test_large_tables_are_not_repartitioned(spark, sample_dir, monkeypatch):
    records_df = read_table(spark, sample_dir, "electricity_daily")
    assert repartition_if_small(records_df, "subba") is not records_df
    monkeypatch.setattr("gridloom.operators.sizes._MOST_BYTES_TO_SPREAD", 2**10)
    assert repartition_if_small(records_df, "subba") is records_df
