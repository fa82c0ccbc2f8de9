import random
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm import suffix_dedup
from tests.llm.corpus import (
    Document,
    make_edge_case_documents,
    generate_text,
    collect_validated_rows,
    table,
)

ASCII_TEXT = generate_text(3, 40, "abcdefgh")
DOCS = [
    *make_edge_case_documents(),
    *(
        (
            doc_id,
            f"{generate_text(doc_id, 5)} {generate_text(99, 25)} {generate_text(doc_id % 7, 12)}",
        )
        for doc_id in range(10, 90)
    ),
    *(
        (doc_id, "".join(random.Random(doc_id).choices("ab", [30, 1], k=200)))
        for doc_id in range(100, 120)
    ),
    (1, ASCII_TEXT[:50]),
    (2, f"<{ASCII_TEXT[:50]}>"),
    (3, f"<{ASCII_TEXT[1:50]}|"),
    (4, ASCII_TEXT[100:130]),
    (5, ASCII_TEXT[130:160]),
    (6, ASCII_TEXT[100:160]),
    (7, generate_text(77, 20) * 3),
    (9999, "new start " + make_edge_case_documents()[-1][1][1000:90000]),
]


def reference_suffix_dedup(
    length: int, docs: list[Document] = DOCS
) -> dict[tuple, tuple[list[dict], bytes]]:
    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (doc_id, (text or "").encode()) for doc_id, text in docs if doc_id is not None
    ):
        for start in range(len(text) - length + 1):
            min_doc_id_by_window.setdefault(text[start : start + length], doc_id)
    results = {}
    for doc_id, text in docs:
        text_bytes = (text or "").encode()
        duplicate_mask = bytearray(len(text_bytes))
        for start in range(len(text_bytes) - length + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[text_bytes[start : start + length]] < doc_id
            ):
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        results[doc_id, text] = spans, bytes(
            byte
            for byte, is_duplicate in zip(text_bytes, duplicate_mask)
            if not is_duplicate
        )
    return results


@pytest.mark.parametrize("length, shard_bytes", [(50, 1 << 19), (50, 3000), (7, 20000)])
def test_deduplication_matches_sliding_window_reference(spark, length, shard_bytes):
    expected = reference_suffix_dedup(length)
    result_df = suffix_dedup.remove_repeated_passages(
        table(spark, DOCS), length=length, shard_bytes=shard_bytes
    )
    for row in collect_validated_rows(result_df, DOCS):
        assert (row["removed"], row["kept"]) == expected[
            row["doc_id"], row["text"]
        ], row["doc_id"]


def test_reference_removes_only_full_windows_duplicated_across_documents():
    spans = {
        doc_id: spans for (doc_id, _), (spans, _) in reference_suffix_dedup(50).items()
    }
    assert [spans[doc_id] for doc_id in (2, 3, 6, 7)] == [
        [{"start": 1, "end": 51}],
        [],
        [],
        [],
    ]


@settings(database=None, deadline=None)
@given(st.text("ab", max_size=150), st.integers(1, 23))
def test_groups_suffixes_by_shared_prefix_in_sorted_order(text, depth):
    starts_by_prefix = defaultdict(list)
    for start in range(len(text)):
        starts_by_prefix[text[start : start + depth]].append(start)
    suffixes, offsets = suffix_dedup.group_suffixes_by_prefix(
        np.frombuffer(text.encode(), np.uint8), depth
    )
    buckets = [
        sorted(suffixes[bucket_start:bucket_end])
        for bucket_start, bucket_end in pairwise(offsets)
    ]
    assert buckets == [
        starts for _, starts in sorted(starts_by_prefix.items()) if len(starts) > 1
    ]


@pytest.mark.parametrize(
    "docs",
    [[], [(1, generate_text(1, 30)), (2, generate_text(2, 30))]],
    ids=["empty", "no repeats"],
)
def test_input_without_duplicates_is_unchanged(spark, docs):
    rows = collect_validated_rows(
        suffix_dedup.remove_repeated_passages(table(spark, docs)), docs
    )
    assert all(row["kept"] == row["text"].encode() for row in rows)
