from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridloom.llm import mixing
from gridloom.llm.totals import with_exclusive_prefix_sums
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    collect_validated_rows,
    table,
)

# Sorted by code point with nulls last, the sources have weights 5, 2, 1, 5 and word counts 100, 1500, 1200, 200.
SOURCE_SIZES = {"B": 10, "a": 150, "é": 120, None: 20}
DOCS = [
    (1000 * source_index + i, generate_text(i, 10), source)
    for source_index, (source, count) in enumerate(SOURCE_SIZES.items())
    for i in range(count)
]


def collect_mix_plan_rows(spark, docs, weights, **options) -> list[dict]:
    input_df = table(spark, docs, source=pa.string())
    return collect_validated_rows(
        mixing.with_plan(input_df, mixing.plan_mix(input_df, weights, **options)), docs
    )


def test_redistributes_capped_source_excess_and_allocates_full_epochs_first(
    spark, settings
):
    rows = collect_mix_plan_rows(spark, DOCS, mixing.cyclic_weights((5, 2, 1)))
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(
        {"B": 300, "a": 1400, "é": 700, None: 600}
    )
    assert Counter((row["source"], row["copies"]) for row in rows) == {
        ("B", 3): 10,
        ("a", 1): 140,
        ("a", 0): 10,
        ("é", 1): 70,
        ("é", 0): 50,
        (None, 3): 20,
    }
    settings(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rerun_rows = collect_mix_plan_rows(
        spark, DOCS[::-1], mixing.cyclic_weights((5, 2, 1))
    )
    assert {row["doc_id"]: row["copies"] for row in rerun_rows} == {
        row["doc_id"]: row["copies"] for row in rows
    }


def test_sampling_favours_high_quality_documents_after_full_epoch(spark):
    docs_df = table(
        spark, [(doc_id, "one two", "s") for doc_id in range(1000)], source=pa.string()
    )
    quality = F.when(F.col("doc_id") < 400, 9.0).when(F.col("doc_id") < 800, 1.0)
    mixed_df = mixing.apply_mix(
        docs_df,
        mixing.plan_mix(
            docs_df, mixing.named_weights({"s": 1}), quality=quality, share=1.1
        ),
    )
    assert mixed_df.columns == docs_df.columns
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert Counter(copies.values()) == {1: 900, 2: 100}
    sampled_by_tier = Counter(
        doc_id // 400 for doc_id, count in copies.items() if count == 2
    )
    assert 80 <= sampled_by_tier[0] <= 97 and sampled_by_tier[2] == 0


def test_edge_case_documents_are_sized_by_word_count(spark):
    docs = [
        *((*doc, "odd") for doc in make_edge_case_documents()),
        (1, None, "wordless"),
        (2, "not wanted", "unnamed"),
    ]
    word_count = sum(
        len((text or "").encode().split()) for _, text in make_edge_case_documents()
    )
    for row in collect_mix_plan_rows(
        spark, docs, mixing.named_weights({"odd": 1, "wordless": 1}), share=9
    ):
        assert row["size"] == len((row["text"] or "").encode().split())
        assert row["target"] == (3 * word_count if row["source"] == "odd" else 0)
        assert row["copies"] == (3 if row["source"] == "odd" and row["size"] else 0)


def test_grouped_prefix_sums_accumulate_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    input_df = spark.range(300).withColumn(
        "kind", F.when(F.col("id") % 10 == 0, "rare")
    )
    result_df = with_exclusive_prefix_sums(
        input_df, ["id"], ["kind"], before=F.col("id")
    )
    assert {row.id: row.before for row in result_df.collect()} == {
        i: sum(j for j in range(i) if (j % 10 == 0) == (i % 10 == 0))
        for i in range(300)
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_mix_plan_rows(spark, [], mixing.cyclic_weights((5, 2, 1))) == []
