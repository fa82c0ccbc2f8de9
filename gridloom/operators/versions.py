"""Version histories (slowly changing dimensions, SCD Type 2) and change logs.

A *run* delivers a full snapshot of a table's source. An *interval* is a row present in every run from `valid_from`
(inclusive) to `valid_to` (exclusive, or null if still present in the last run). A version combines a key's consecutive
unchanged intervals, so any number of runs are merged in one pass: a two-week backfill costs one shuffle instead of
fourteen joins. A key's intervals never overlap, so every window is bounded by the number of runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridloom.functions.calendar import first_run_since, timestamp_ntz_array, run_after
from gridloom.functions.values import any_of, is_distinct_from
from gridloom.operators.days import Days
from gridloom.operators.latest import get_latest_by_key
from gridloom.operators.layout import get_bucket_columns


@dataclass(frozen=True)
class VersionRule:
    """Change detection settings that determine when a key gets a new version.

    A change in a `compared` column closes the current version and opens a new one. All other columns keep their values
    from when the version opened. With `close_vanished`, a version is also closed when its key is missing from a run.
    """

    key: tuple[str, ...]
    compared: tuple[str, ...]
    close_vanished: bool = True


def build_run_intervals(df: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Convert one row per key and `run_at` into intervals that end at the next run. `runs` must be ascending."""
    return df.withColumns(
        {"valid_from": F.col("run_at"), "valid_to": run_after("run_at", runs)}
    ).drop("run_at")


def build_landing_intervals(
    records: DataFrame,
    runs: Sequence[datetime],
    key: Sequence[str],
    order_by: Sequence[str] = ("fetched_at",),
) -> DataFrame:
    """Build the interval of runs in which each raw record was its key's latest. Records visible to no run are dropped."""
    visible_df = records.withColumn(
        "valid_from", first_run_since("fetched_at", runs)
    ).filter(F.isnotnull("valid_from"))
    valid_to = F.lead("valid_from").over(
        _version_window([*get_bucket_columns(records), *key])
    )
    return get_latest_by_key(visible_df, [*key, "valid_from"], order_by).withColumn(
        "valid_to", valid_to
    )


def merge_versions(intervals: DataFrame, rule: VersionRule) -> DataFrame:
    """Merge consecutive unchanged intervals into versions by keeping the first and extending its `valid_to`.

    The query fails if a run contains a duplicate key, because that key's history would be ambiguous.
    """
    window = _version_window([*get_bucket_columns(intervals), *rule.key])
    prev_valid_to = F.lag("valid_to").over(window)
    is_duplicate = F.lag("valid_from").over(window) == F.col("valid_from")
    duplicate_key_error = F.raise_error(
        F.concat(
            F.lit("a run has several rows for the key "),
            F.struct(*rule.key).cast("string"),
        )
    )
    is_insert = (
        is_distinct_from(prev_valid_to, "valid_from")
        if rule.close_vanished
        else prev_valid_to.isNull()
    )
    has_changed = any_of(
        is_distinct_from(name, F.lag(name).over(window)) for name in rule.compared
    )
    last_valid_to = F.last("valid_to").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_new_version = F.when(is_duplicate, duplicate_key_error).otherwise(
        is_insert | has_changed
    )
    flagged_df = intervals.withColumns(
        {
            "opens": is_new_version,
            "end_before": prev_valid_to,
            "last_end": last_valid_to,
        }
    )

    if rule.close_vanished:
        valid_to = F.coalesce(F.lead("end_before").over(window), "last_end")
    else:
        valid_to = F.lead("valid_from").over(window)
    return (
        flagged_df.filter("opens")
        .withColumn("valid_to", valid_to)
        .select(*intervals.columns)
    )


def find_changed_days(before: DataFrame, after: DataFrame, rule: VersionRule) -> Days:
    """Find the days on which two snapshots differ in their keys or compared columns, without shuffling the rows.

    The 64-bit hashes of rows present in both snapshots cancel under XOR, so only changed days have a nonzero digest.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each compared column.
    digest = F.xxhash64(*rule.key, *rule.compared, *map(F.isnull, rule.compared)).alias(
        "digest"
    )
    old_hashes, new_hashes = (
        df.select("period", digest, F.lit(sign).alias("growth"))
        for df, sign in ((before, -1), (after, 1))
    )
    daily_diffs = (
        old_hashes.union(new_hashes)
        .groupBy("period")
        .agg(F.bit_xor("digest").alias("digest"), F.sum("growth").alias("growth"))
    )
    return Days.of(daily_diffs.filter("digest != 0 OR growth != 0"))


def in_force(moment: Column) -> Column:
    """Return whether the row's validity interval contains `moment`."""
    return (F.col("valid_from") <= moment) & (
        F.isnull("valid_to") | (moment < F.col("valid_to"))
    )


def as_of(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the versions valid at each timestamp, with that timestamp in the `as_of` column."""
    return history.select(
        F.explode(F.filter(timestamp_ntz_array(timestamps), in_force)).alias("as_of"),
        "*",
    )


def classify_change(
    was_present: Column, is_present: Column, old_value: Column, new_value: Column
) -> Column:
    """Classify a change as 'insert', 'delete', 'update' or 'same'."""
    insert_or_delete = F.when(~was_present, "insert").when(~is_present, "delete")
    return insert_or_delete.when(
        is_distinct_from(old_value, new_value), "update"
    ).otherwise("same")


def build_change_log(
    intervals: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per run and inserted, updated or deleted key, with the old and new values of `value_col`."""
    window = _version_window(key)
    was_present = F.lag("valid_to").over(window).eqNullSafe(F.col("valid_from"))
    transitions = intervals.withColumns(
        {
            "was_present": was_present,
            "previous": F.when(was_present, F.lag(value_col).over(window)),
            "gone_at": F.nullif(F.col("valid_to"), F.lead("valid_from").over(window)),
        }
    )
    fields = ("run_at", "change", f"old_{value_col}", f"new_{value_col}")

    def build_event(*values: Column) -> Column:
        return F.struct(
            *(column.alias(name) for name, column in zip(fields, values, strict=True))
        )

    old_value = F.col("previous")
    new_value = F.col(value_col)
    change_type = classify_change(
        F.col("was_present"), F.lit(True), old_value, new_value
    )
    upsert_event = build_event(F.col("valid_from"), change_type, old_value, new_value)
    delete_event = build_event(
        F.col("gone_at"), F.lit("delete"), new_value, F.lit(None)
    )
    events = transitions.select(*key, F.inline(F.array(upsert_event, delete_event)))
    return events.filter(F.isnotnull("run_at") & (F.col("change") != "same")).select(
        "run_at", *key, *fields[1:]
    )


def _version_window(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key).orderBy("valid_from")
