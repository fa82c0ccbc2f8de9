"""Command-line interface: `python -m gridloom <job> --data <folder> [--warehouse <folder>] [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators.checks import CheckFailed, require_passed
from gridloom.plans import (
    accuracy,
    backtests,
    dashboard,
    feeds,
    forecasts,
    incremental,
    marts,
    quality,
    refresh,
    replay,
    snapshots,
    weather_effects,
)
from gridloom.session import create_local_session
from gridloom.storage.warehouse import Warehouse
from gridloom.streaming import feeds as live_feeds
from gridloom.streaming import monitors
from gridloom.streaming import refresh as live_refresh
from gridloom.streaming import tables as live_tables

log = logging.getLogger(__name__)

_JOB_MODULES = (
    *(refresh, replay, feeds, marts, incremental, snapshots, quality),
    *(forecasts, backtests, accuracy, dashboard, weather_effects),
    *(live_refresh, live_feeds, live_tables, monitors),
)
_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if a data quality check fails, so a scheduler can block downstream jobs."""
    options = vars(_build_parser().parse_args(argv))
    job_name, data_dir, output_dir, cores = (
        options.pop(name) for name in ("job", "data", "output", "cores")
    )
    spark = (
        create_local_session(cores)
        if cores
        else SparkSession.builder.appName(f"gridloom {job_name}").getOrCreate()
    )
    if options.get("warehouse"):
        options["warehouse"] = Warehouse(spark, options["warehouse"])
    try:
        result_df = discover_jobs()[job_name](spark, data_dir, **options)
        if output_dir:
            result_df.write.parquet(output_dir)
        else:
            result_df.show()
        if "passed" in result_df.columns:
            require_passed(result_df, job_name)
    except CheckFailed as exc:
        log.error("%s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gridloom",
        description="Electricity use, weather and demand forecasts on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="the folder of the landed tables"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it, the first rows are shown",
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this many threads of this machine"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "warehouse":
                subparser.add_argument(
                    "--warehouse",
                    help="the folder of the published tables; by default a new one",
                )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter if its type can be parsed from a string."""
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    value_type = (get_args(annotation) or [annotation])[0]
    if value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif value_type in _ARGUMENT_PARSERS:
        nargs = "+" if get_origin(annotation) is Sequence else None
        help_text = f"default: {' '.join(map(str, parameter.default)) if nargs else parameter.default}"
        parser.add_argument(
            flag,
            type=_ARGUMENT_PARSERS[value_type],
            nargs=nargs,
            default=parameter.default,
            help=help_text,
        )
