"""Tests for landing tables partitioned by ingestion time, the recommended layout for large tables."""

import re

import pytest

from gridloom.plans import snapshots
from gridloom.sources.tables import read_table
from gridloom.storage.runs import filter_to_runs
from gridloom.streaming import tables
from tests.compare import assert_same_rows, run_sql
from tests.landed import RUNS
from tests.test_against_sql import SQL_BY_JOB


@pytest.fixture(scope="module")
def partitioned_dir(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("partitioned")
    extracts_df = read_table(spark, odd_dir, "electricity_extracts")
    extracts_df.write.partitionBy("run_at").parquet(
        str(output_dir / "electricity_extracts.parquet")
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "job",
    [
        snapshots.snapshot_as_of,
        snapshots.extract_change_set,
        tables.stream_snapshot_changes,
    ],
)
def test_partitioning_does_not_change_results(spark, odd_dir, partitioned_dir, job):
    assert_same_rows(job(spark, partitioned_dir), run_sql(odd_dir, SQL_BY_JOB[job]))


def test_completed_run_partitions_are_pruned(spark, partitioned_dir, capsys):
    filter_to_runs(
        read_table(spark, partitioned_dir, "electricity_extracts"), RUNS[-1:]
    ).explain()
    assert re.search(
        r"PartitionFilters: \[[^]]*run_at#\d+ >= 2024-12-15", capsys.readouterr().out
    )
