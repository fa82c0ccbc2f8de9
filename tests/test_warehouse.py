"""Tests for atomic publishing to the warehouse."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridloom.storage.dated import DatePartitionedTable
from gridloom.storage.scratch import create_scratch_warehouse, get_checkpoint_dir
from gridloom.storage.warehouse import PublishConflict, Warehouse


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.folder.root)


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_release_publishes_tables_and_marks_atomically(spark, warehouse):
    with warehouse.release() as release:
        write_result = release.replace("a", spark.range(3), greatest=F.max("id"))
        release.replace("b", spark.range(1))
        release.mark("step", 7)
        assert reopen_warehouse(warehouse).tables() == []
    assert (write_result.count, write_result.metrics["greatest"]) == (3, 2)
    assert (
        reopen_warehouse(warehouse).tables(),
        reopen_warehouse(warehouse).mark("step"),
    ) == (["a", "b"], 7)


def test_partial_write_failure_publishes_nothing(spark, warehouse):
    warehouse.replace("a", spark.range(2))
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException), warehouse.release() as release:
        release.replace("a", spark.range(5))
        release.replace("b", failing_df)
    assert reopen_warehouse(warehouse).tables() == ["a"]
    assert collect_sorted_ids(reopen_warehouse(warehouse).read("a")) == [0, 1]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    original_df = warehouse.replace("a", spark.range(2))
    warehouse.replace("a", original_df.select((F.col("id") + 5).alias("id")))
    assert (
        collect_sorted_ids(original_df),
        collect_sorted_ids(warehouse.read("a")),
    ) == ([0, 1], [5, 6])


def test_concurrent_releases_conflict_only_on_same_table(spark, warehouse):
    with warehouse.release() as release:
        release.replace("a", spark.range(1))
        reopen_warehouse(warehouse).replace("b", spark.range(1))
    assert warehouse.tables() == ["a", "b"]
    with pytest.raises(PublishConflict), warehouse.release() as release:
        release.replace("a", spark.range(2))
        reopen_warehouse(warehouse).replace("a", spark.range(3))
    assert collect_sorted_ids(warehouse.read("a")) == [0, 1, 2]


def test_publish_retries_with_next_manifest_after_concurrent_commit(
    spark, warehouse, monkeypatch
):
    original_create_text = warehouse.folder.create_text

    def create_text_after_concurrent_commit(name, text):
        monkeypatch.undo()
        reopen_warehouse(warehouse).replace("quicker", spark.range(1))
        return original_create_text(name, text)

    monkeypatch.setattr(
        warehouse.folder, "create_text", create_text_after_concurrent_commit
    )
    warehouse.replace("slower", spark.range(1))
    assert reopen_warehouse(warehouse).tables() == ["quicker", "slower"]


def test_empty_table_keeps_schema_and_missing_table_raises(spark, warehouse):
    warehouse.replace("a", spark.range(0))
    assert (
        warehouse.read("a").columns,
        warehouse.read("a").count(),
        warehouse.has_rows("a"),
    ) == (["id"], 0, False)
    with pytest.raises(LookupError, match="'b'"):
        warehouse.read("b")


def test_published_tables_can_be_queried_in_sql(spark, warehouse):
    with warehouse.release() as release:
        release.replace("wide", spark.range(3).withColumn("twice", 2 * F.col("id")))
        release.share("narrow", "wide", ["twice"])
    warehouse.create_views()
    assert spark.sql("SELECT * FROM narrow WHERE twice > 2").collect() == [(4,)]


def test_split_routes_rows_and_allows_special_characters_in_table_names(
    spark, warehouse
):
    columns_by_table = dict.fromkeys(["even", "odd=50%", "none"], ["id"])
    with warehouse.release() as release:
        release.split(
            spark.range(4),
            F.when(F.col("id") % 2 == 0, "even").otherwise("odd=50%"),
            columns_by_table,
        )
    assert [
        collect_sorted_ids(warehouse.read(table)) for table in columns_by_table
    ] == [[0, 2], [1, 3], []]


def test_replaced_and_staged_folders_are_listed_as_unused(spark, warehouse):
    replaced_df = warehouse.replace("a", spark.range(1))
    with warehouse.release() as release:
        staged_df = release.stage("draft", spark.range(1)).rows
        release.replace("a", staged_df)
        release.append("b", spark.range(2), F.col("id"))
    expected_folders = {
        str(Path(urlparse(df.inputFiles()[0]).path).parent)
        for df in (replaced_df, staged_df)
    }
    assert set(warehouse.unused_folders()) == expected_folders


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = DatePartitionedTable("readings")
    january = date(2024, 1, 31)
    february = date(2024, 2, 1)

    def upsert(*rows):
        incoming_df = spark.createDataFrame(
            rows, "period date, value double, fetched_at int"
        )
        with warehouse.release() as release:
            table.upsert(release, table.days_of(incoming_df), incoming_df, ["period"])
        return set(warehouse.read(table.name).inputFiles())

    files_before = upsert((january, 1.0, 1), (february, 2.0, 2))
    files_after = upsert((february, None, 3), (february, 9.0, 1))
    assert sorted(warehouse.read(table.name).collect()) == [
        (january, 1.0, 1),
        (february, None, 3),
    ]
    assert files_before & files_after == set(
        warehouse.read(table.name, ["20240131"]).inputFiles()
    )


def test_scratch_warehouses_use_unique_paths_under_checkpoint_dir(spark):
    first_root = create_scratch_warehouse(spark).folder.root
    second_root = create_scratch_warehouse(spark).folder.root
    assert first_root != second_root
    assert first_root.startswith(get_checkpoint_dir(spark))
