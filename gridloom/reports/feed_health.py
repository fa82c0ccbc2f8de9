"""Feed failures per parent and day, and the published data that remained available to consumers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.columns import GWH_COLUMN, VALIDITY_COLUMNS
from gridloom.functions.calendar import day_of, first_run_since, timestamp_ntz_array
from gridloom.functions.values import any_of
from gridloom.operators.checks import CheckFailed
from gridloom.operators.unions import union_all
from gridloom.operators.versions import as_of

FEEDS = ("electricity", "archive", "forecast")

_MAX_FAILURES_IN_MESSAGE = 10


def build_call_log(
    electricity: DataFrame,
    weather: DataFrame,
    rejected_electricity: DataFrame,
    rejected_weather: DataFrame,
) -> DataFrame:
    """Return the `parent`, `fetched_at` and `feed` of every response, with a `failed` flag for rejected responses."""

    def flag_failures(responses: DataFrame, rejected: DataFrame) -> DataFrame:
        joined = responses.join(
            rejected.select("response_id", "verdict"), "response_id", "left"
        )
        return joined.select(
            "parent", "fetched_at", "feed", F.isnotnull("verdict").alias("failed")
        )

    electricity_with_feed = electricity.withColumn("feed", F.lit("electricity"))
    return flag_failures(electricity_with_feed, rejected_electricity).union(
        flag_failures(weather, rejected_weather)
    )


def summarize_run_outcomes(
    call_log: DataFrame,
    history: DataFrame,
    scaffold: DataFrame,
    runs: Sequence[datetime],
) -> DataFrame:
    """Return the feed failure flags and last published table sizes per parent and run, from the parent's first call on.

    `history` and `scaffold` hold the rows each run would publish, with their validity intervals.
    """
    runs_since_first_call = F.filter(
        timestamp_ntz_array(runs), lambda run: run >= F.col("first_call")
    )
    first_calls = call_log.groupBy("parent").agg(
        F.min("fetched_at").alias("first_call")
    )
    table_stats = union_all(
        [
            history.groupBy("parent", *VALIDITY_COLUMNS).agg(
                F.count("*").alias("history_rows"), F.sum(GWH_COLUMN).alias("total_gwh")
            ),
            scaffold.groupBy("parent", *VALIDITY_COLUMNS).agg(
                F.count("*").alias("scaffold_rows")
            ),
        ]
    )
    run_facts = [
        first_calls.select("parent", F.explode(runs_since_first_call).alias("run_at")),
        call_log.withColumn("run_at", first_run_since("fetched_at", runs)),
        as_of(table_stats, runs).withColumnRenamed("as_of", "run_at"),
    ]

    def build_failure_flag(feed: str) -> Column:
        return (
            F.bool_and(F.when(F.col("feed") == feed, F.col("failed")))
            .eqNullSafe(True)
            .alias(f"{feed}_failed")
        )

    run_stats = F.struct(
        day_of("run_at").alias("live_run_date"),
        *(
            F.sum(name).alias(name)
            for name in ("history_rows", "scaffold_rows", "total_gwh")
        ),
    )
    flag_columns = [f"{feed}_failed" for feed in FEEDS]
    cumulative_window = Window.partitionBy("parent").orderBy("run_at")
    return (
        union_all(run_facts)
        .groupBy("parent", "run_at")
        .agg(*map(build_failure_flag, FEEDS), run_stats.alias("offered"))
        .withColumn("published", ~any_of(map(F.col, flag_columns)))
        .withColumn(
            "live",
            F.last(F.when(F.col("published"), F.col("offered")), ignorenulls=True).over(
                cumulative_window
            ),
        )
        .select(
            "run_at",
            "parent",
            day_of("run_at").alias("run_date"),
            *flag_columns,
            "published",
            "live.*",
        )
        .fillna(0, ["history_rows", "scaffold_rows"])
    )


def failures(outcomes: DataFrame) -> DataFrame:
    """Return one row per `run_date`, `parent` and failed `feed`."""
    failed_feeds = F.array_compact(
        F.array(*(F.when(F.col(f"{feed}_failed"), feed) for feed in FEEDS))
    )
    return outcomes.select("run_date", "parent", F.explode(failed_feeds).alias("feed"))


def raise_on_failures(failures: DataFrame) -> None:
    """Raise `CheckFailed` with all failures attached if `failures` is not empty."""
    if first_failures := failures.orderBy("parent", "feed").take(
        _MAX_FAILURES_IN_MESSAGE
    ):
        summary = ", ".join(f"{row.feed} of {row.parent}" for row in first_failures)
        raise CheckFailed(f"feeds have failed; the first are {summary}", failures)
