import random
import re
from collections import Counter

import pytest
import xxhash

from gridloom.llm import simhash
from tests.llm.corpus import (
    mutate_text,
    make_edge_case_documents,
    generate_text,
    uses_python_udf,
    table,
)

ALL_BITS = 2**64 - 1
SPARK_SEED = 42


def reference_fingerprint(text: str | None) -> int:
    votes = [0] * 64
    for word, count in Counter(re.findall(r"[^\W_]+", (text or "").lower())).items():
        weight = min(len(word), 15)
        packed_term = (
            xxhash.xxh64_intdigest(word, SPARK_SEED) << 4 | weight
        ) & ALL_BITS
        term_hash = xxhash.xxh64_intdigest(
            packed_term.to_bytes(8, "little"), SPARK_SEED
        )
        for bit in range(64):
            votes[bit] += weight * min(count, 3) * (1 if term_hash >> bit & 1 else -1)
    return sum(1 << bit for bit in range(64) if votes[bit] > 0)


def signed(bits: int) -> int:
    return bits - 2**64 if bits >> 63 else bits


def test_fingerprints_match_reference_implementation(spark):
    docs = [
        *make_edge_case_documents(),
        (1, "The cat, the CAT; the cat. The cat sat."),
        (2, generate_text(1, 200)),
    ]
    fingerprints_df = simhash.compute_fingerprints(table(spark, docs))
    expected = [
        (doc_id, signed(reference_fingerprint(text))) for doc_id, text in set(docs)
    ]
    assert Counter(map(tuple, fingerprints_df.collect())) == Counter(expected)
    assert not uses_python_udf(fingerprints_df)


def test_edited_text_has_smaller_hamming_distance_than_unrelated_text(spark):
    docs = [
        (0, generate_text(1, 300)),
        (1, mutate_text(generate_text(1, 300), 0, 6)),
        (2, generate_text(2, 300)),
    ]
    fingerprints = dict(simhash.compute_fingerprints(table(spark, docs)).collect())
    edited_distance, unrelated_distance = (
        ((fingerprints[0] ^ fingerprints[doc_id]) & ALL_BITS).bit_count()
        for doc_id in (1, 2)
    )
    assert edited_distance <= 8 and unrelated_distance >= 20


@pytest.mark.parametrize(
    "radius, bucket_size", [(3, 1024), (2, 24)], ids=["whole buckets", "split buckets"]
)
def test_block_tables_match_brute_force_within_hamming_radius(
    spark, radius, bucket_size
):
    rng = random.Random(0)
    centres = [0, ALL_BITS, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(450)
    )
    fingerprints = [rng.choice(centres) ^ mask for mask in flip_masks]
    rows = [*enumerate(map(signed, fingerprints)), (None, 5), (999, None)]
    result_df = simhash.find_near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, fingerprint long"),
        radius=radius,
        bucket_size=bucket_size,
    )
    class_ids = {
        fingerprint: fingerprints.index(fingerprint) for fingerprint in fingerprints
    }
    assert {row.class_id: row.near for row in result_df.collect()} == {
        class_id: sorted(
            class_ids[other]
            for other in class_ids
            if 0 < (fingerprint ^ other).bit_count() <= radius
        )
        for fingerprint, class_id in class_ids.items()
    }


def test_empty_input_returns_no_classes(spark):
    assert (
        simhash.find_near_duplicate_classes(
            simhash.compute_fingerprints(table(spark, []))
        ).collect()
        == []
    )
