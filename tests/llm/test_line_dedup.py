import random

import pytest

from gridloom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    Document,
    make_edge_case_documents,
    generate_text,
    collect_validated_rows,
    uses_python_udf,
    table,
)

LINES = ["a", " a\r", "b", "c", "d", "e", "", "é"]
DOCS = [
    *make_edge_case_documents(),
    *(
        (seed, "\n".join(random.Random(seed).choices(LINES, k=seed)))
        for seed in range(40)
    ),
]
PASSAGES = [
    "a",
    "b",
    "",
    "",
    "two words",
    "now\tthree  words",
    generate_text(1, 5),
    generate_text(2, 60),
    "漢字" * 4,
    "漢字" * 30,
]
MIXED_DOCS = [
    *DOCS,
    *(
        (100 + seed, "\n".join(random.Random(seed).choices(PASSAGES, k=seed % 9)))
        for seed in range(90)
    ),
]


def reference_line_dedup(
    min_lines: int, docs: list[Document] = DOCS, min_words: int = 3
) -> dict[tuple, str | None]:
    seen, results = set(), {}
    for doc_id, text in sorted({doc for doc in docs if None not in doc}):
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for length in range(1, min_lines + 1):
            for start in range(len(non_blank_lines) - length + 1):
                indices, span = zip(*non_blank_lines[start : start + length])
                word_count = sum(
                    max(len(line.split()), len(line) // 16)
                    for line in map(str.encode, span)
                )
                if span in seen and (length == min_lines or word_count >= min_words):
                    removed_indices.update(range(indices[0], indices[-1] + 1))
                seen.add(span)
        results[doc_id, text] = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
    return results


@pytest.mark.parametrize("gram, window", [(2, 2), (1, 1), (2, 4)])
def test_winnowing_matches_brute_force_reference(spark, gram, window):
    expected = reference_line_dedup(gram + window - 1)
    for row in collect_validated_rows(
        remove_repeated_lines(table(spark, DOCS), gram=gram, window=window), DOCS
    ):
        assert row["text"] == expected.get((row["doc_id"], row["text"]), row["text"])


@pytest.mark.parametrize(
    "gram, window, min_words",
    [(2, 2, 3), (2, 2, 1), (2, 4, 7), (2, 2, 1000), (2, 4, 1000)],
)
def test_removes_duplicate_spans_meeting_line_or_word_threshold(
    spark, gram, window, min_words
):
    expected = reference_line_dedup(gram + window - 1, MIXED_DOCS, min_words)
    result = remove_repeated_lines(
        table(spark, MIXED_DOCS), gram=gram, window=window, min_words=min_words
    )
    for row in collect_validated_rows(
        result.filter("doc_id BETWEEN 0 AND 999"),
        MIXED_DOCS[len(make_edge_case_documents()) :],
    ):
        assert row["text"] == expected[row["doc_id"], dict(MIXED_DOCS)[row["doc_id"]]]


def test_removes_duplicate_one_and_two_line_passages(spark):
    passage = generate_text(1, 55)
    full_text = generate_text(2, 432)
    cjk_text = "漢字" * 30
    cases = {
        1: (f"first\n{passage}\nlast", f"first\n{passage}\nlast"),
        2: (f"before\n{passage}\nafter", "before\nafter"),
        3: (full_text, full_text),
        4: (full_text, ""),
        5: ("one two\nthree four", "one two\nthree four"),
        6: ("new\none two\n\nthree four", "new"),
        7: (f"{cjk_text}\nmiddle\n{cjk_text}", f"{cjk_text}\nmiddle"),
        8: (f"first\n{passage}\nown", "own"),
    }
    docs = [(doc_id, text) for doc_id, (text, _) in cases.items()]
    rows = collect_validated_rows(remove_repeated_lines(table(spark, docs)), docs)
    assert {row["doc_id"]: row["text"] for row in rows} == {
        doc_id: expected for doc_id, (_, expected) in cases.items()
    }


def test_removes_entire_duplicate_span_and_keeps_span_below_threshold(spark):
    docs = [
        (2, "new\na\nb\n\nc\nd\nend"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nother"),
        (4, None),
    ]
    result = remove_repeated_lines(table(spark, docs))
    assert {
        row["doc_id"]: (row["text"], row["n_lines"], row["removed"])
        for row in collect_validated_rows(result, docs)
    } == {
        1: ("a\nb\nc\nd", 4, []),
        2: ("new\nend", 7, [{"start": 1, "end": 6}]),
        3: ("a\nb\nother", 3, []),
        4: (None, 0, []),
    }
    assert not uses_python_udf(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []
