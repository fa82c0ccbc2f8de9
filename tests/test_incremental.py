"""Tests for the tables written by the incremental jobs."""

from gridloom.plans import incremental, incremental_sql, marts_sql
from tests.compare import assert_same_rows, run_sql
from tests.landed import RUNS, write_landing_tables, make_reading
from tests.odd_tables import make_edge_case_tables


def test_readings_upsert_is_idempotent(spark, odd_dir, warehouse):
    first_result = incremental.upsert_electricity_readings(spark, odd_dir, warehouse)
    assert_same_rows(
        incremental.upsert_electricity_readings(spark, odd_dir, warehouse), first_result
    )


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path, warehouse):
    tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name.endswith("_daily")
    }
    for since, is_second_batch in ((RUNS[0], False), (RUNS[7], True)):
        batch = {
            name: [
                row for row in rows if (row["fetched_at"] >= RUNS[7]) == is_second_batch
            ]
            for name, rows in tables.items()
        }
        data_dir = write_landing_tables(tmp_path, **batch)
        assert (
            incremental.refresh_history_incrementally(
                spark, data_dir, warehouse, since=since
            ).count()
            > 0
        )

    assert (
        incremental.refresh_history_incrementally(
            spark, data_dir, warehouse, since=RUNS[0]
        ).count()
        == 0
    )
    history = warehouse.read(incremental.HISTORY.name)
    assert_same_rows(
        history, run_sql(data_dir, marts_sql.JOINED_HISTORY).select(history.columns)
    )


def test_invalid_extract_leaves_parent_unchanged_without_blocking_others(
    spark, tmp_path, warehouse
):
    def publish_and_collect(*rows):
        checks = incremental.publish_checked_extracts(
            spark, write_landing_tables(tmp_path, electricity_extracts=rows), warehouse
        )
        assert_same_rows(checks, run_sql(str(tmp_path), incremental_sql.EXTRACT_CHECKS))
        return sorted(
            warehouse.read(incremental.PUBLISHED_EXTRACTS)
            .select("parent", "subba", "run_at")
            .collect()
        )

    first_batch = [
        make_reading(parent=parent, subba=subba) for parent in "AB" for subba in "12"
    ]
    assert publish_and_collect(*first_batch, make_reading("None", parent="C")) == [
        (row["parent"], row["subba"], RUNS[0]) for row in first_batch
    ]

    second_batch = [
        make_reading(parent=parent, subba="3", run_at=RUNS[1]) for parent in "AAB"
    ]
    expected = [("A", "1", RUNS[0]), ("A", "2", RUNS[0]), ("B", "3", RUNS[1])]
    assert publish_and_collect(*second_batch) == expected
    assert publish_and_collect() == expected
