"""Skew-resistant joins for data where one parent accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.values import all_of
from gridloom.operators.sizes import estimate_size_bytes

# Maximum Parquet bytes per shuffle partition for a hash-joined lookup. The data can be up to 40x larger in memory.
_MOST_BYTES_TO_HASH = 4 * 2**20
_NUM_SALTS = 256


def join_skewed_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join `df`, which may have skewed keys, to `lookup`, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. If one
    side was just grouped by the join key, Spark reuses its partitioning and the hot key stays in one task.
    Adding the key's hash to the join condition forces a shuffle on both sides and gives a cheap leading sort column.
    There is no broadcast hint: lookups grow with the data, so Spark's size threshold decides whether to broadcast.
    """
    key_aliases = {name: f"lookup_{name}" for name in on}
    conditions = [F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())]
    conditions += [
        F.col(left_col) == F.col(right_col)
        for left_col, right_col in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return df.join(
        lookup.withColumnsRenamed(key_aliases), all_of(conditions), how
    ).drop(*key_aliases.values())


def fan_out_join(
    series_df: DataFrame, parent_df: DataFrame, where: Column | None = None
) -> DataFrame:
    """Join each series to the many rows of its parent using a salted key.

    AQE detects skew from a join's input, which is small here even though the output is large. The series are
    therefore salted, and each parent's rows are replicated to the salts its series use.
    """
    salted_df = series_df.withColumn(
        "salt", F.pmod(F.xxhash64("subba"), F.lit(_NUM_SALTS))
    )
    replicated_df = join_skewed_lookup(
        parent_df, salted_df.select("parent", "salt").distinct(), ["parent"]
    )
    return join_skewed_lookup(
        salted_df, replicated_df, ["parent", "salt"], where=where
    ).drop("salt")


def hint_shuffle_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle join for a lookup with few rows per key, even if its files look small enough to broadcast.

    Its partitions are evenly sized. Small partitions use a shuffle hash join, which avoids sorting the other side.
    Larger ones use a sort-merge join, which can spill to disk.
    """
    num_partitions = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lookup.hint(
        "shuffle_hash"
        if estimate_size_bytes(lookup) <= num_partitions * _MOST_BYTES_TO_HASH
        else "merge"
    )


def join_as_of(
    df: DataFrame, revisions: DataFrame, on: Sequence[str], *, at: str, issued: str
) -> DataFrame:
    """Join each row to the latest revision of its key that was `issued` strictly before the row's `at`.

    `revisions` has one row per key and run. Each is valid until the next, so a row matches at most one.
    """
    intervals = revisions.withColumn(
        "revised", F.lead(issued).over(Window.partitionBy(*on).orderBy(issued))
    )
    is_latest = (F.col(issued) < F.col(at)) & (
        F.isnull("revised") | (F.col(at) <= F.col("revised"))
    )
    return join_skewed_lookup(df, intervals, on, where=is_latest).drop("revised")


def join_overlapping_intervals(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two tables on overlapping validity intervals. Each output row is valid for their intersection."""

    def precedes(start_col: str, end_col: str) -> Column:
        return F.isnull(end_col) | (F.col(start_col) < F.col(end_col))

    renamed_lookup = lookup.withColumnsRenamed(
        {"valid_from": "lookup_from", "valid_to": "lookup_to"}
    )
    overlaps = precedes("valid_from", "lookup_to") & precedes("lookup_from", "valid_to")
    intersection = {
        "valid_from": F.greatest("valid_from", "lookup_from"),
        "valid_to": F.least("valid_to", "lookup_to"),
    }
    return (
        join_skewed_lookup(df, renamed_lookup, on, how, overlaps)
        .withColumns(intersection)
        .drop("lookup_from", "lookup_to")
    )
