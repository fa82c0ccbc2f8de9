"""Union any number of DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def replace_where(
    condition: Column, existing_df: DataFrame | None, new_df: DataFrame
) -> DataFrame:
    """Replace the rows of `existing_df` that match `condition` with `new_df`. Return `new_df` if no table exists."""
    return (
        new_df
        if existing_df is None
        else union_all([new_df, existing_df.filter(~condition)])
    )
