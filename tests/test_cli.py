"""Tests for the CLI and for running every job on empty landing tables."""

from pathlib import Path

import pytest

from gridloom.cli import discover_jobs, main
from gridloom.columns import WEATHER_MEASURES
from gridloom.plans import marts
from tests.landed import DAY, RUNS, write_landing_tables, make_reading

RESULTS = Path(__file__).parents[1] / "docs" / "results.md"


@pytest.mark.parametrize("name", discover_jobs())
def test_empty_input_returns_documented_columns_and_no_rows(spark, empty_dir, name):
    result = discover_jobs()[name](spark, empty_dir)
    (doc_entry,) = (
        line
        for line in RESULTS.read_text().splitlines()
        if line.startswith(f"| `{name}` ")
    )
    assert doc_entry.replace("*measures*", ", ".join(WEATHER_MEASURES)).endswith(
        f"| {', '.join(result.columns)} |"
    )
    assert result.collect() == []


def test_help_describes_each_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert all(
        f"{name} {job.__doc__.split()[0]}" in help_text
        for name, job in discover_jobs().items()
    )


def test_job_publishes_to_specified_warehouse(tmp_path, warehouse):
    data_dir = write_landing_tables(tmp_path, electricity_daily=[make_reading()])
    assert (
        main(
            [
                "build_joined_history",
                "--data",
                data_dir,
                "--warehouse",
                warehouse.folder.root,
            ]
        )
        == 0
    )
    warehouse.refresh()
    assert warehouse.read(marts.HISTORY).count() == 1


def test_options_are_passed_to_job_as_typed_values(spark, tmp_path):
    data_dir = write_landing_tables(tmp_path, electricity_extracts=[make_reading()])
    output = str(tmp_path / "result")
    timestamps = [str(DAY), RUNS[0].isoformat(), RUNS[5].isoformat()]
    assert (
        main(
            [
                "snapshot_as_of",
                "--data",
                data_dir,
                "--output",
                output,
                "--moments",
                *timestamps,
            ]
        )
        == 0
    )
    assert sorted(row.as_of for row in spark.read.parquet(output).collect()) == [
        RUNS[0],
        RUNS[5],
    ]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(("period", "status"), [(DAY, 0), (None, 1)])
def test_exit_status_reflects_data_check_result(tmp_path, period, status):
    assert (
        main(
            [
                "check_history_periods",
                "--data",
                write_landing_tables(
                    tmp_path, electricity_daily=[make_reading(period)]
                ),
            ]
        )
        == status
    )
