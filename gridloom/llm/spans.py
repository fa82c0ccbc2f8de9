"""Utilities for half-open [`start`, `end`) spans within a document."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.values import bind_once
from gridloom.llm.documents import DOCUMENT_KEY

SPANS_TYPE = "array<struct<start:int,end:int>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted `spans` array per document."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.select(
            *DOCUMENT_KEY,
            "start",
            "end",
            (F.col("start") > prev_max_end).alias("after_gap")
        )
        .withColumn("stretch", F.count_if("after_gap").over(window))
        .groupBy(*DOCUMENT_KEY, "stretch")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("span")).cast(SPANS_TYPE).alias("spans"))
    )


def replace_spans(
    text: Column,
    spans: Column,
    replacement: Callable[[Column], Column] = lambda _: F.lit(""),
) -> Column:
    """Replace each span with `replacement(span)`. Offsets are in bytes; both starts and ends must be ascending."""

    def splice(data: Column, span_array: Column) -> Column:
        def previous_end(index: Column) -> Column:
            return F.coalesce(F.get(span_array, index - 1)["end"], F.lit(0))

        def build_segment(span: Column, index: Column) -> Column:
            prefix = F.substring(
                data, previous_end(index) + 1, span["start"] - previous_end(index)
            )
            return F.concat(prefix.cast("string"), replacement(span))

        suffix = F.substr(data, previous_end(F.size(span_array)) + 1)
        return F.concat(
            F.array_join(F.transform(span_array, build_segment), ""),
            suffix.cast("string"),
        )

    return bind_once(
        text.cast("binary"),
        lambda data: bind_once(spans, lambda span_array: splice(data, span_array)),
    )
