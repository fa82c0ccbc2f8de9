"""HTTP response validation helpers shared by the electricity and weather feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"
RESPONSE_ORDER = ("fetched_at", "response_id")
ENTRY_ORDER = (*RESPONSE_ORDER, "position")


def call_succeeded() -> Column:
    return F.col("status_code").eqNullSafe(200)


def is_ok() -> Column:
    return F.col("verdict") == OK


def add_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Predicate pushdown inlines a projected expression into each downstream filter on it, which would parse a body
    repeatedly. Wrapping the columns in a single-row generator prevents this.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def add_verdict(responses: DataFrame, body_verdict: Column) -> DataFrame:
    """Add the `verdict` column. Only invalid responses retain their `body`, for the quarantine table."""
    validated = add_columns_evaluated_once(
        responses,
        verdict=F.when(call_succeeded(), body_verdict).otherwise("http_error"),
    )
    return validated.withColumn("body", F.when(~is_ok(), F.col("body")))
