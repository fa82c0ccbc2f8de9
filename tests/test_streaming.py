"""Streams end with the same tables whatever the order of arrival, the batches and the stops on the way."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from gridloom.sources import landing
from gridloom.storage.files import Folder
from gridloom.storage.warehouse import Warehouse
from gridloom.streaming import feeds, monitors, tables
from tests.compare import assert_same_rows, run_sql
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
from tests.odd_tables import make_edge_case_tables
from tests.test_against_sql import SQL_BY_JOB

SOURCE_TABLES_BY_JOB = {
    feeds.stream_electricity_feed: ["electricity_responses"],
    feeds.stream_weather_feed: ["weather_responses"],
    tables.stream_joined_history: ["electricity_daily", "weather_daily"],
    tables.stream_parent_daily_peaks: ["electricity_hourly"],
    tables.stream_snapshot_changes: ["electricity_extracts"],
    tables.stream_score_weather_forecasts: ["weather_forecasts"],
    monitors.stream_band_breaches: ["electricity_daily", "service_forecasts"],
    monitors.stream_feed_freshness: ["electricity_daily"],
}


def split_into_three_batches(name, rows):
    """Extracts land as whole runs in order. All other rows are in random order, and so are dealt out at random."""
    if name == "electricity_extracts":
        return [
            [row for row in rows if row["run_at"] in runs]
            for runs in (RUNS[:4], RUNS[4:5], RUNS[5:])
        ]
    return [rows[start::3] for start in range(3)]


def inject_crash_on_publish(patch, after):
    """Make the job die just before, or just after, its next release becomes visible."""
    publish = Folder.create_text

    def crash(*arguments):
        if after:
            publish(*arguments)
        raise RuntimeError("a crash made up for the test")

    patch.setattr(Folder, "create_text", crash)


@pytest.mark.parametrize("job", SOURCE_TABLES_BY_JOB, ids=lambda job: job.__name__)
def test_batches_and_crashes_neither_lose_nor_double_rows(
    spark, tmp_path, monkeypatch, job
):
    def restart():
        return job(
            spark,
            str(tmp_path),
            Warehouse(spark, str(tmp_path / "warehouse")),
            files_per_batch=1,
        )

    static = make_edge_case_tables()
    files = {
        name: split_into_three_batches(name, static.pop(name))
        for name in SOURCE_TABLES_BY_JOB[job]
    }
    write_landing_tables(
        tmp_path, **static, **{name: parts[0] for name, parts in files.items()}
    )
    restart()
    for part in (1, 2):
        write_landing_tables(
            tmp_path, **{name: parts[part] for name, parts in files.items()}
        )
    for after in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up for the test"
        ):
            inject_crash_on_publish(patch, after)
            restart()
    assert_same_rows(restart(), run_sql(str(tmp_path), SQL_BY_JOB[job]))


def test_a_stream_can_start_before_anything_has_landed_and_keeps_its_quarantines(
    spark, tmp_path, warehouse
):
    assert (
        feeds.stream_electricity_feed(
            spark, write_landing_tables(tmp_path), warehouse
        ).count()
        == 0
    )
    for first_id in (1, 3):
        responses = [
            response(first_id, make_electricity_body(record(), record(value="n/a"))),
            response(first_id + 1, ""),
        ]
        rows = feeds.stream_electricity_feed(
            spark,
            write_landing_tables(tmp_path, electricity_responses=responses),
            warehouse,
        )
    assert [row.response_id for row in rows.collect()] == [3]
    for table, expected in {
        landing.REJECTED_RECORDS: [1, 3],
        landing.REJECTED_ELECTRICITY_RESPONSES: [2, 4],
    }.items():
        assert (
            sorted(
                row.response_id
                for row in warehouse.read(feeds.PREFIX + table).collect()
            )
            == expected
        )


def test_a_stream_that_lost_its_checkpoint_skips_nothing(spark, tmp_path, warehouse):
    monitors.stream_feed_freshness(
        spark,
        write_landing_tables(tmp_path, electricity_daily=[make_reading()]),
        warehouse,
    )
    restored = shutil.copytree(
        warehouse.folder.root,
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("streams"),
    )
    data_dir = write_landing_tables(
        tmp_path, electricity_daily=[make_reading(subba="Z2")]
    )
    assert (
        monitors.stream_feed_freshness(spark, data_dir, Warehouse(spark, str(restored)))
        .first()
        .records
        == 2
    )


def test_a_forecast_without_days_still_beats_an_older_one_that_lands_later(
    spark, tmp_path, warehouse
):
    newer = response(1, make_weather_body(), feed="forecast", fetched_at=RUNS[1])
    older = response(2, make_weather_body(weather()), feed="forecast")
    for landed in (newer, older):
        assert (
            feeds.stream_weather_feed(
                spark,
                write_landing_tables(tmp_path, weather_responses=[landed]),
                warehouse,
            ).count()
            == 0
        )


def test_predictions_that_land_late_raise_and_withdraw_alerts(
    spark, tmp_path, warehouse
):
    def alerts(**landed):
        rows = monitors.stream_band_breaches(
            spark, write_landing_tables(tmp_path, **landed), warehouse
        )
        return rows.select("run_at", "direction").collect()

    assert (
        alerts(electricity_daily=[make_reading(DAY, 2000.0, fetched_at=RUNS[2])]) == []
    )
    assert alerts(
        service_forecasts=[make_prediction(DAY), make_prediction(DAY, run_at=RUNS[2])]
    ) == [(RUNS[0], "above")]
    assert (
        alerts(
            service_forecasts=[make_prediction(DAY, upper_bound=2.0, run_at=RUNS[1])]
        )
        == []
    )
