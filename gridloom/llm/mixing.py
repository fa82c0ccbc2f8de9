"""Mixing sources to target weights, by weighted sampling without replacement (Efraimidis and Spirakis, 2006)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    text_or_empty,
    join_document_results,
)
from gridloom.llm.staging import stored, working_tables
from gridloom.llm.totals import with_exclusive_prefix_sums

Weights = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIN_QUALITY = 1e-6


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Return a function that assigns weights by source name. Unlisted sources get a weight of 0."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return assign_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Return a function that assigns weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed_sources = with_exclusive_prefix_sums(
            sources, [F.asc_nulls_last("source")], place=F.lit(1)
        )
        weight = F.get(
            F.lit([float(value) for value in cycle]),
            (F.col("place") % len(cycle)).cast("int"),
        )
        return indexed_sources.withColumn("weight", weight).drop("place")

    return assign_weights


def plain_text_ratio() -> Column:
    """Return a heuristic quality weight: the fraction of letter and whitespace characters, to the fourth power."""
    return F.pow(
        1
        - F.try_divide(
            F.regexp_count(text_or_empty(), F.lit(r"[^\p{L}\s]")),
            F.length(text_or_empty()),
        ),
        4,
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    quality: Column | None = None,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `size`, `source_size`, the source's `target` and the number of `copies` per document and `source`.

    The budget, `share` of the total size, is allocated to sources by weight. Each target is capped at `max_epochs`
    times the source size, and the excess is redistributed by weight. Every document is included once per full epoch in
    its source's target. To fill the remainder, each document gets an exponential sampling key divided by its `quality`,
    and whole documents are selected in key order while that brings the total closer to the target. Keys are derived
    from hashes, so reruns and retries are deterministic.

    `size` defaults to the word count and `quality` to `plain_text_ratio`. A null, NaN or non-positive quality is
    clamped to `_MIN_QUALITY`. Documents of size 0 are never selected. Null sources and ids are treated as ordinary
    values. Duplicate rows all count towards the size and are sampled together.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)) if size is None else size
    )
    quality = F.nanvl(
        (plain_text_ratio() if quality is None else quality).cast("double"), F.lit(0.0)
    )
    doc_metrics = docs.select(
        *document_key_columns(),
        "source",
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.greatest(quality, F.lit(_MIN_QUALITY)).alias("quality"),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOCUMENT_KEY), 12) + 0.5
    ) / 2**52
    keyed_docs = doc_metrics.groupBy(*DOCUMENT_KEY, "source").agg(
        F.max("size").alias("size"),
        F.sum("size").alias("drawn"),
        (-F.log(uniform) / F.max("quality")).alias("key"),
    )
    full_epochs = F.floor(F.col("target") / F.col("source_size"))
    in_partial_epoch = F.col("before") + F.col("drawn") / 2 < F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    copies = (
        F.when(F.col("size") > 0, full_epochs + in_partial_epoch.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    with working_tables(docs.sparkSession) as store:
        keyed_docs = store(keyed_docs)
        sources = store(
            weights(
                keyed_docs.groupBy("source").agg(F.sum("drawn").alias("source_size"))
            )
        )
        targets = _allocate_targets(sources, share, max_epochs).withColumnRenamed(
            "source", "of_source"
        )
        with_prefix_sums = with_exclusive_prefix_sums(
            keyed_docs, ["key", *DOCUMENT_KEY], ["source"], before=F.col("drawn")
        )
        plan = with_prefix_sums.join(
            targets, F.col("source").eqNullSafe(F.col("of_source"))
        )
        return stored(
            plan.select(
                *DOCUMENT_KEY,
                "source",
                "size",
                "source_size",
                "target",
                copies.alias("copies"),
            )
        )


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the `size`, `source_size`, `target` and `copies` columns from `plan_mix` onto every row."""
    plan_columns = ("size", "source_size", "target", "copies")
    return join_document_results(
        docs,
        plan,
        lambda result: {name: result[name] for name in plan_columns},
        "source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed dataset, with each row repeated `copies` times according to the plan."""
    planned_docs = with_plan(
        docs.select("doc_id", "text", "source", F.struct("*").alias("row")), plan
    )
    return planned_docs.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` size, allocated by water-filling.

    Sources reach their cap in order of size-to-weight ratio. Capping the first k and allocating the remaining budget
    gives a fill level per unit of weight. Capping too few or too many both lower it, so the maximum level is correct.
    """
    size = F.col("source_size")
    weight = F.greatest("weight", F.lit(0.0))
    total_size, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()
    fill_level = 0.0
    if total_weight:
        with_prefix_sums = with_exclusive_prefix_sums(
            sources.filter(weight > 0),
            [size / weight, "source"],
            capped=size,
            spent=weight,
        )
        candidate_levels = F.try_divide(
            share * total_size - max_epochs * F.col("capped"),
            total_weight - F.col("spent"),
        )
        fill_level = with_prefix_sums.agg(F.max(candidate_levels)).first()[0]
    return sources.withColumn(
        "target", F.least(fill_level * weight, (max_epochs * size).cast("double"))
    )
