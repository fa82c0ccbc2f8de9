"""Document keys and helpers for joining per-document results back to the input rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.operators.joins import hint_shuffle_join

DOCUMENT_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key_columns() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns. The hash distinguishes different texts that share an id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    *extra_keys: str
) -> DataFrame:
    """Left join `results` to `docs` and add the columns returned by `build_columns(result)`.

    `results` must have at most one row per `DOCUMENT_KEY` and `extra_keys`; the join is null-safe. `result` is the
    matching row as a struct, or null if there is no match. Results grow with the corpus, so they are never broadcast.
    """
    key_col = unused_column_name(docs, "key")
    result_col = unused_column_name(docs, "found")
    keyed = results.select(
        F.struct(*DOCUMENT_KEY, *extra_keys).alias(key_col),
        F.struct("*").alias(result_col),
    )
    joined = docs.withColumn(
        key_col, F.struct(*document_key_columns(), *extra_keys)
    ).join(hint_shuffle_join(keyed), key_col, "left")
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        key_col, result_col
    )
