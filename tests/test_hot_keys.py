"""Data skew tests: no job may shuffle many duplicates of a row to one task. Per-task row counts come from Spark's event log."""

import json
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest

from gridloom.cli import discover_jobs
from gridloom.session import create_local_session
from tests.landed import (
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

# Far more rows than any job generates from the edge case data alone, whose gaps span about 15,000 days.
HOT_KEY_ROW_COUNT = 100_000


def make_skewed_tables():
    """Return the edge case tables, each with a hot-key row duplicated until it outnumbers all other rows."""
    day = RUNS[-1].date()
    hot_key = {"parent": "hot", "fetched_at": RUNS[-1], "run_at": RUNS[-1]}
    hot_rows = {
        "electricity_daily": make_reading(day, **hot_key),
        "electricity_extracts": make_reading(day, **hot_key),
        "electricity_hourly": make_reading(**hot_key)
        | {"period": RUNS[-1].replace(minute=0)},
        "weather_daily": weather(day, **hot_key),
        "weather_forecasts": weather(day, **hot_key),
        "service_forecasts": make_prediction(day, **hot_key),
    }
    hot_bodies = {
        "electricity_responses": make_electricity_body(*[record(day, **hot_key)] * 200),
        "weather_responses": make_weather_body(*[weather(day)] * 200),
    }
    tables = make_edge_case_tables()
    for name, row in hot_rows.items():
        tables[name] += [row] * HOT_KEY_ROW_COUNT
    for name, body in hot_bodies.items():
        tables[name] += [
            response(-index, body, **hot_key)
            for index in range(HOT_KEY_ROW_COUNT // 200)
        ]
    return tables


def run_all_jobs(data_dir: str, log_dir: str, shared_dir: str) -> None:
    """Run all jobs with event logging, several at a time because planning takes longer than execution on tables this small."""
    spark_conf = {
        "spark.checkpoint.dir": shared_dir,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.eventLog.enabled": True,
        "spark.eventLog.dir": log_dir,
        "spark.eventLog.compress": False,
        "spark.eventLog.rolling.enabled": False,
        "spark.eventLog.excludedPatterns": "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    }

    def run_job(name, job):
        spark.sparkContext.setLocalProperty("job", name)
        job(spark, data_dir).toArrow()

    with create_local_session(4, "4g", **spark_conf) as spark, ThreadPoolExecutor(
        4
    ) as pool:
        list(pool.map(run_job, discover_jobs(), discover_jobs().values()))


@pytest.fixture(scope="module")
def rows_per_task(tmp_path_factory):
    """Return the shuffle records read per task for each job. Event logging requires a separate Spark session."""
    data_dir = write_landing_tables(
        tmp_path_factory.mktemp("hot"), **make_skewed_tables()
    )
    log_dir = str(tmp_path_factory.mktemp("events"))
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(
            run_all_jobs, data_dir, log_dir, str(tmp_path_factory.mktemp("shared"))
        ).result()

    job_by_stage = {}
    counts_by_job = defaultdict(list)
    with next(Path(log_dir).glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                    "job"
                ]
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                counts_by_job[job_by_stage[event["Stage ID"]]].append(records_read)
    return counts_by_job


@pytest.mark.parametrize("name", discover_jobs())
def test_duplicates_are_combined_before_shuffle(rows_per_task, name):
    assert max(rows_per_task[name]) < HOT_KEY_ROW_COUNT / 5
