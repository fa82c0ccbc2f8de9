"""Jobs that apply each operator to a full table, `<data_dir>/<name>.parquet`, and return a compact result per row.

Texts, spans and token ids are reported as counts and SHA-256 digests, so that two runs are cheap to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import (
    bpe,
    language,
    line_dedup,
    minhash,
    mixing,
    neighbours,
    pii,
    suffix_dedup,
)
from gridloom.llm.documents import text_or_empty
from gridloom.llm.pii_candidates import KINDS
from gridloom.llm.pii_examples import generate_synthetic_examples
from gridloom.llm.vocabulary import Vocabulary

SOURCE_WEIGHTS = mixing.cyclic_weights((5, 2, 1))
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether deduplication keeps the document."""
    return minhash.find_near_duplicates(read_table(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more seen in an earlier document; return counts and a digest of the remainder."""
    return suffix_dedup.remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines with at least three words; return the cleaned text and removal counts."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_runs"),
        "text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with source weights cycling over 5, 2, 1."""
    docs = read_table(spark, data_dir)
    return mixing.with_plan(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    vocabulary = read_vocabulary(tokenizer_dir)
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, across the full table, of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents, flagged `held_out`, are excluded from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = language.fit(docs.filter(~F.col("held_out")))
    return language.identify(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of its base spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span.base)
    return pii.find_personal_data(
        docs, pii.fit(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *map(count_spans, KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
