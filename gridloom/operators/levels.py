"""Rollups that report the same metrics per series, per parent and for the whole grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.columns import SERIES_KEY

_LEVELS = ("all", "parent", "series")


def rollup_by_level(
    df: DataFrame, group_col: str, *aggregates: Column, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Aggregate by `group_col` and each prefix of `keys`. The `level` column names the rollup level."""
    grouping_sets = [[*keys[:depth], group_col] for depth in range(len(keys) + 1)]
    level = F.lit(list(_LEVELS))[len(keys) - F.bit_count(F.grouping_id())]
    totals = df.groupingSets(grouping_sets, *keys, group_col).agg(
        *aggregates, level.alias("level")
    )
    return totals.select("level", *totals.columns[:-1])
