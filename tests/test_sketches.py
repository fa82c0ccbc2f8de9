"""Tests for the accuracy of approximate aggregates, and for the exact order statistic seeded by an approximation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridloom.operators.ranking import compute_order_statistic
from gridloom.plans import accuracy, accuracy_sql, dashboard, dashboard_sql
from gridloom.reports.feeds import coverage
from gridloom.sources import current_sql
from gridloom.sources.tables import read_table
from tests.compare import assert_same_rows, spark_to_pandas, sql_to_pandas


def assert_within_rank_error(row, values, percentiles, relative_error):
    """Assert that each percentile estimate occurs in `values` and is within `relative_error` of its target rank."""
    sorted_values = np.sort(values)
    estimates = [row[f"p{percentile:02d}"] for percentile in percentiles]
    assert estimates == sorted(estimates)
    for percentile, estimate in zip(percentiles, estimates, strict=True):
        ranks = np.flatnonzero(sorted_values == estimate) + 1
        assert (
            np.abs(ranks - percentile / 100 * len(sorted_values)).min()
            <= relative_error * len(sorted_values) + 1
        )


def test_load_quantiles(spark, data_dir):
    loads = sql_to_pandas(data_dir, current_sql.LOADS)
    loads["year"] = [day.year for day in loads.period]
    groups = {
        ("parent", *key): rows.gwh for key, rows in loads.groupby(["parent", "year"])
    }
    groups |= {("all", None, year): rows.gwh for year, rows in loads.groupby("year")}
    result = {
        row[:3]: row
        for row in dashboard.approx_load_quantiles(spark, data_dir).collect()
    }
    assert {key: row.loads for key, row in result.items()} == {
        key: len(values) for key, values in groups.items()
    }
    for key, values in groups.items():
        assert_within_rank_error(result[key], values, (5, 50, 95, 99), 0.01)


def test_error_quantiles(spark, data_dir):
    pairs = sql_to_pandas(data_dir, accuracy_sql.PREDICTIONS_WITH_ACTUALS).query(
        "actual_gwh != 0"
    )
    errors = (pairs.error_gwh / pairs.actual_gwh).abs().groupby(pairs.lead_days)
    result = {
        row.lead_days: row
        for row in accuracy.approx_forecast_error_quantiles(spark, data_dir).collect()
    }
    assert {
        lead_days: row.pairs for lead_days, row in result.items()
    } == errors.size().to_dict()
    for lead_days, values in errors:
        assert_within_rank_error(result[lead_days], values, (50, 90, 99), 0.005)


def test_distinct_counts(spark, data_dir):
    expected = (
        sql_to_pandas(data_dir, dashboard_sql.EXACT_COVERAGE)
        .set_index("span")
        .sort_index()
    )
    result = (
        spark_to_pandas(dashboard.approx_reporting_series(spark, data_dir))
        .set_index("span")
        .sort_index()
    )
    pd.testing.assert_series_equal(result.row_count, expected.row_count)
    assert ((result - expected).abs() <= np.maximum(0.05 * expected, 2)).all(axis=None)


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark, sample_dir):
    records_df = read_table(spark, sample_dir, "electricity_daily")
    expected_df, result_df = (
        coverage(df).drop("row_count")
        for df in (records_df, records_df.union(records_df).repartition(5))
    )
    assert_same_rows(result_df, expected_df)


@pytest.mark.parametrize("percent", [5, 50, 95])
def test_order_statistic_is_exact_for_large_and_small_groups(spark, percent):
    rng = np.random.default_rng(percent)
    groups = {
        "spread": rng.exponential(size=150_001),
        "tied": rng.integers(0, 40, 60_000).astype(float),
        "nineteen": rng.random(19),
        "eighteen": rng.random(18),
    }
    samples = pd.concat(
        pd.DataFrame({"name": name, "value": values}) for name, values in groups.items()
    )
    result_df = compute_order_statistic(
        spark.createDataFrame(samples),
        ["name"],
        "value",
        percent / 100,
        lambda count: F.ceil(percent * (count + 1) / 100),
    )
    expected = [
        (
            name,
            len(values),
            [*np.sort(values), None][-(-percent * (len(values) + 1) // 100) - 1],
        )
        for name, values in groups.items()
    ]
    assert sorted(result_df.collect()) == sorted(expected)
