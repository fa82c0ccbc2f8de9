"""Late-arriving data, partial loads and skipped runs produce the same tables as a single complete run."""

import re
from datetime import timedelta

from gridloom.columns import GWH_COLUMN
from gridloom.plans import incremental, incremental_sql, snapshots, snapshots_sql
from gridloom.plans.refresh import MART_SNAPSHOT
from gridloom.sources.tables import read_table
from gridloom.storage import names
from gridloom.storage.runs import RowCountTracker
from gridloom.streaming.refresh import stream_daily_refresh
from gridloom.streaming.tables import stream_snapshot_changes
from tests.compare import assert_same_rows, run_sql
from tests.landed import (
    DAY,
    RUNS,
    write_landing_tables,
    make_reading,
    record,
    make_electricity_body,
    response,
)


def test_change_log_is_complete_when_run_spans_batches_or_calls(
    spark, tmp_path, warehouse
):
    def ingest_and_get_changes(*rows):
        data_dir = write_landing_tables(tmp_path, electricity_extracts=rows)
        changes_df = stream_snapshot_changes(
            spark, data_dir, warehouse, files_per_batch=1
        )
        return sorted(changes_df.select("run_at", "subba", "change").collect())[3:]

    write_landing_tables(
        tmp_path, electricity_extracts=[make_reading(subba=subba) for subba in "ABC"]
    )
    write_landing_tables(
        tmp_path, electricity_extracts=[make_reading(subba="A", run_at=RUNS[1])]
    )
    assert ingest_and_get_changes(
        make_reading(DAY, 2.0, subba="B", run_at=RUNS[1])
    ) == [(RUNS[1], "B", "update"), (RUNS[1], "C", "delete")]
    assert ingest_and_get_changes(make_reading(subba="C", run_at=RUNS[1])) == [
        (RUNS[1], "B", "update")
    ]


def test_incremental_load_catches_up_on_skipped_run_and_late_file(
    spark, tmp_path, warehouse
):
    def run_incremental_load(since, *rows):
        data_dir = write_landing_tables(tmp_path, electricity_daily=rows)
        readings_df = incremental.upsert_electricity_readings(
            spark, data_dir, warehouse, since=since
        )
        incremental.refresh_history_incrementally(
            spark, data_dir, warehouse, since=since
        )
        history_df = warehouse.read(incremental.HISTORY.name)
        loads = sorted(history_df.select("period", GWH_COLUMN).collect())
        assert loads == sorted(
            readings_df.selectExpr("period", "value / 1000").collect()
        )
        return [gwh for _, gwh in loads], {
            *readings_df.inputFiles(),
            *history_df.inputFiles(),
        }

    def make_daily_reading(day_offset, gwh, run_index):
        return make_reading(
            DAY + timedelta(day_offset), 1000.0 * gwh, fetched_at=RUNS[run_index]
        )

    assert run_incremental_load(RUNS[0], make_daily_reading(0, 1, 0))[0] == [1]
    loads, files_before = run_incremental_load(
        RUNS[2], make_daily_reading(1, 2, 1), make_daily_reading(2, 3, 2)
    )
    assert loads == [1, 2, 3]
    loads, files_after = run_incremental_load(RUNS[0], make_daily_reading(3, 4, 3))
    assert loads == [1, 2, 3, 4] and files_before < files_after
    assert run_incremental_load(
        RUNS[4], make_daily_reading(-1, 9, 1), make_daily_reading(2, 7, 1)
    )[0] == [9, 1, 2, 3, 4]


def test_late_arriving_parent_is_validated_published_and_versioned(
    spark, tmp_path, warehouse
):
    def ingest_and_get_published(*rows):
        data_dir = write_landing_tables(
            tmp_path, electricity_extracts=rows, weather_daily=[]
        )
        checks_df = incremental.publish_checked_extracts(spark, data_dir, warehouse)
        assert_same_rows(checks_df, run_sql(data_dir, incremental_sql.EXTRACT_CHECKS))
        versions_df = snapshots.snapshot_joined_history(spark, data_dir, warehouse)
        assert_same_rows(versions_df, run_sql(data_dir, snapshots_sql.HISTORY_VERSIONS))
        return sorted(
            warehouse.read(incremental.PUBLISHED_EXTRACTS)
            .select("parent", "run_at")
            .collect()
        )

    assert ingest_and_get_published(
        make_reading(parent="A"), make_reading(DAY, 2.0, parent="A", run_at=RUNS[1])
    ) == [("A", RUNS[1])]
    assert ingest_and_get_published(make_reading(parent="B", run_at=RUNS[1])) == [
        ("A", RUNS[1]),
        ("B", RUNS[1]),
    ]
    assert ingest_and_get_published(
        make_reading("None", parent="A", run_at=RUNS[1])
    ) == [("A", RUNS[0]), ("B", RUNS[1])]
    assert warehouse.read(f"{snapshots.EXTRACT_HISTORY.name}_undated").count() == 1


def test_late_arriving_response_updates_mart_and_snapshot(spark, tmp_path, warehouse):
    for response_id, subba in enumerate("AB"):
        api_response = response(response_id, make_electricity_body(record(subba=subba)))
        stream_daily_refresh(
            spark,
            write_landing_tables(tmp_path, electricity_responses=[api_response]),
            warehouse,
        )
    assert sorted(row.subba for row in warehouse.read(names.FINAL_MART).collect()) == [
        "A",
        "B",
    ]
    versions_df = warehouse.read(MART_SNAPSHOT.name).select(
        "subba", "valid_from", "valid_to"
    )
    assert sorted(versions_df.collect()) == [("A", RUNS[0], None), ("B", RUNS[0], None)]


def test_processed_landing_partitions_are_pruned(spark, tmp_path, warehouse, capsys):
    data_dir = write_landing_tables(
        tmp_path / "flat",
        electricity_daily=[make_reading(fetched_at=run_at) for run_at in RUNS[:2]],
    )
    read_table(spark, data_dir, "electricity_daily").write.parquet(
        str(tmp_path / "electricity_daily.parquet"), partitionBy="fetched_at"
    )
    landing_df = read_table(spark, str(tmp_path), "electricity_daily")
    fetch_day = landing_df.fetched_at.cast("date").cast("timestamp_ntz")
    with warehouse.release() as release:
        RowCountTracker(
            "job", landing_df.filter(fetch_day < str(RUNS[1].date())), fetch_day
        ).record(release)
    landing_df.filter(
        RowCountTracker("job", landing_df, fetch_day).from_first_unseen(warehouse)
    ).explain("formatted")
    assert re.search(r"PartitionFilters: .*>= 2024-12-03", capsys.readouterr().out)
