"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Regex generators produce candidate spans. Those in a standard format that pass validation, the *base* spans, are always
treated as PII. Boosted trees classify the rest by format and context. The trees are trained on a bounded sample and
compiled to a SQL expression, so detection, scoring and redaction run entirely in Spark SQL.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm import boosting
from gridloom.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    text_or_empty,
    join_document_results,
)
from gridloom.llm.pii_candidates import KINDS, generate_candidates, features
from gridloom.llm.spans import replace_spans
from gridloom.llm.staging import working_tables


@dataclass(frozen=True)
class SpanModel:
    """A SQL expression for a candidate's calibrated log-odds, and the probability threshold for each PII kind."""

    log_odds: str
    thresholds: dict[str, float]


def fit(
    labelled_docs: DataFrame,
    *,
    max_candidates: int = 50_000,
    trees: int = 40,
    depth: int = 4,
    rate: float = 0.4,
    miss_cost: float = 2.0,
) -> SpanModel:
    """Train a model on documents whose `spans` list the `kind`, `start` and `end` of their PII (null means no PII).

    At most `max_candidates` candidates are sampled by hash and collected to the driver. Three quarters of the documents
    train the trees. The rest are held out for calibration and threshold selection, where a false negative costs
    `miss_cost` times as much as a false positive. For a kind with no held-out candidates, only base spans are selected.
    """
    span_keys = [*DOCUMENT_KEY, "kind", "start", "end"]
    feature_names = list(features())
    with working_tables(labelled_docs.sparkSession) as store:
        labelled_docs = store(labelled_docs.select("doc_id", "text", "spans"))
        ground_truth = (
            labelled_docs.select(*document_key_columns(), F.inline("spans"))
            .select(*span_keys, F.lit(True).alias("real"))
            .distinct()
        )
        sample = (
            generate_candidates(labelled_docs)
            .filter(~F.col("base"))
            .join(ground_truth, span_keys, "left")
            .withColumns(
                {
                    "real": F.col("real").isNotNull(),
                    "held_out": F.pmod("text_hash", F.lit(4)) == 0,
                }
            )
            .orderBy(F.xxhash64(*span_keys, "proposer"))
            .limit(max_candidates)
            .select(_kind_order(), "real", "held_out", *feature_names)
            .collect()
        )
    rows, counts = np.unique(
        np.array(sample, np.int64).reshape(-1, 3 + len(feature_names)),
        axis=0,
        return_counts=True,
    )
    kind_ids = rows[:, 0]
    labels = rows[:, 1] == 1
    is_held_out = rows[:, 2] == 1
    feature_columns = dict(zip(feature_names, rows[:, 3:].T, strict=True))
    margin_sql, margins = boosting.fit_trees(
        feature_columns,
        labels,
        counts * ~is_held_out,
        trees=trees,
        depth=depth,
        rate=rate,
    )
    slope, intercept = boosting.platt_scale(margins, labels, counts * is_held_out)
    probabilities = boosting.sigmoid(slope * margins + intercept)
    thresholds = {
        kind: boosting.find_min_cost_threshold(
            probabilities[mask], labels[mask], counts[mask], miss_cost
        )
        for kind_id, kind in enumerate(KINDS, 1)
        if (mask := is_held_out & (kind_ids == kind_id)).any()
    }
    return SpanModel(f"{slope}D * ({margin_sql}) + {intercept}D", thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return the documents with `spans` and `redacted`, the text with each span replaced by a tag such as `<EMAIL>`.

    A span has `kind`, `start` and `end` in code points, `base`, and a `probability`, which is 1 for base spans.
    Spans are sorted by start, then in `KINDS` order. All base spans are kept, even if they overlap. Any other span is
    dropped if it is contained in another. A null text has no spans and stays null. Null ids are treated as ordinary ids.
    """
    probability = F.when(F.col("base"), 1.0).otherwise(
        1 / (1 + F.exp(-F.expr(model.log_odds)))
    )
    threshold_cases = (
        F.when(F.col("kind") == kind, threshold)
        for kind, threshold in model.thresholds.items()
    )
    span_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        "start", F.desc("end"), F.desc("base"), F.desc("probability"), "proposer"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("start", _kind_order(), "end", "kind", "base", "probability")
    byte_span = F.struct(
        F.col("byte_start").alias("start"), F.col("byte_end").alias("end"), "kind"
    )
    detections = (
        generate_candidates(docs)
        .withColumn("probability", probability)
        .filter(
            F.col("base")
            | (F.col("probability") >= F.coalesce(*threshold_cases, F.lit(None)))
        )
        .withColumn(
            "outermost", F.coalesce(F.col("end") > max_previous_end, F.lit(True))
        )
        .filter(F.col("base") | F.col("outermost"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(span)).alias("spans"),
            F.sort_array(F.collect_list(F.when(F.col("outermost"), byte_span))).alias(
                "cuts"
            ),
        )
    )

    def select_span_fields(span: Column) -> Column:
        return F.struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "base", "probability")
            )
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        redacted = replace_spans(
            text_or_empty(),
            result.cuts,
            lambda byte_span: F.format_string("<%s>", F.upper(byte_span.kind)),
        )
        return {
            "spans": F.coalesce(
                F.transform(result.spans, select_span_fields), F.array()
            ),
            "redacted": F.when(result.isNull(), F.col("text")).otherwise(redacted),
        }

    return join_document_results(docs, detections, build_output_columns)


def _kind_order() -> Column:
    return F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("kind_order")
