"""Tests for the side outputs of the mart jobs and the semantics of the actuals/predictions union."""

from datetime import timedelta
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from gridloom.operators.checks import CheckFailed, require_passed
from gridloom.operators.days import Days
from gridloom.plans import marts, marts_sql, quality, quality_sql
from tests.compare import assert_same_rows, run_sql
from tests.landed import (
    DAY,
    write_landing_tables,
    make_prediction,
    make_reading,
    weather,
)


def test_records_with_invalid_period_are_quarantined_in_one_file(
    spark, tmp_path, warehouse
):
    for period in (DAY, None, "2023-7-4"):
        data_dir = write_landing_tables(
            tmp_path, electricity_daily=[make_reading(period)]
        )
    assert [
        row.period
        for row in marts.build_joined_history(spark, data_dir, warehouse).collect()
    ] == [DAY]
    quarantine_df = warehouse.read("undated_electricity_records")
    assert {row.period for row in quarantine_df.collect()} == {None, "2023-7-4"}
    assert len(quarantine_df.inputFiles()) == 1


def test_union_and_period_check_are_published_with_mart(spark, odd_dir, warehouse):
    marts.build_final_mart(spark, odd_dir, warehouse)
    assert_same_rows(
        warehouse.read(marts.UNION), run_sql(odd_dir, marts_sql.ACTUALS_AND_PREDICTIONS)
    )
    assert_same_rows(
        warehouse.read("union_period_test"),
        run_sql(odd_dir, quality_sql.UNION_PERIOD_REPORT),
    )


def test_union_deduplicates_within_and_across_inputs(spark, tmp_path):
    day_without_weather = DAY + timedelta(9)
    data_dir = write_landing_tables(
        tmp_path,
        electricity_daily=[make_reading(DAY, 1000.0)],
        weather_daily=[weather(snowfall_sum=None)],
        weather_forecasts=[weather(snowfall_sum=None)],
        service_forecasts=[
            make_prediction(DAY, 1.0, lower_bound=None, upper_bound=None),
            *(
                make_prediction(day, 2.0, hour)
                for day in (DAY, day_without_weather)
                for hour in (6, 12)
            ),
        ],
    )
    mart_df = marts.build_final_mart(spark, data_dir).select(
        "electricity_value_gwh", "period", "actual_predicted_flag"
    )
    assert mart_df.orderBy(*mart_df.columns).collect() == [
        (1.0, DAY, "Actual"),
        (2.0, None, "Predicted"),
        (2.0, DAY, "Predicted"),
    ]


def test_mart_date_range_read_prunes_other_months(spark, tmp_path, warehouse):
    data_dir = write_landing_tables(
        tmp_path,
        electricity_daily=[
            make_reading(DAY - timedelta(days_ago)) for days_ago in (0, 1, 40)
        ],
    )
    assert len(marts.build_final_mart(spark, data_dir, warehouse).inputFiles()) == 3
    week_df = marts.MART.stored_on(warehouse, Days.starting(DAY, 7))
    assert (len(week_df.inputFiles()), week_df.count()) == (1, 1)


def test_failed_check_reports_every_failing_parent(spark, tmp_path):
    rows = [
        make_reading(parent="good"),
        make_reading(None, parent="null"),
        make_reading("", parent="blank"),
    ]
    report_df = quality.check_history_periods(
        spark, write_landing_tables(tmp_path, electricity_daily=rows)
    )
    with pytest.raises(CheckFailed, match="blank, null") as exc_info:
        require_passed(report_df, "the period test")
    assert exc_info.value.failures.count() == 2
    require_passed(report_df.filter("parent = 'good'"), "the period test")


def test_export_files_sorted_by_name_are_in_rank_order(spark, sample_dir, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 12,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    files = sorted(marts.export_union_newest_first(spark, sample_dir).inputFiles())
    ranks = [
        rank
        for file in files
        for rank in pq.read_table(urlparse(file).path)["row_rank"].to_pylist()
    ]
    assert len(files) > 10
    assert ranks == list(range(1, len(ranks) + 1))
