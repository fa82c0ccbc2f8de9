import random
import re

import pytest

from gridloom.llm import pii
from gridloom.llm.pii_candidates import KINDS
from gridloom.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    collect_validated_rows,
    uses_python_udf,
    table,
)

# All addresses and numbers in this file are synthetic test data.
REDACTIONS = {
    "😀 ann@example.com, 192.0.2.7 or +1 (202) 555-0143 é": "😀 <EMAIL>, <IP> or <PHONE> é",
    "pay with 4111 1111 1111 1111.": "pay with <CARD>.",
    "+1 (202) 555-0143 4111111111111111": "<PHONE> <CARD>",
    "ring (202) 555-0143 today": "ring <PHONE> today",
    "phone: 2025550143": "phone: <PHONE>",
    "write to ann [at] example [dot] com soon": "write to <EMAIL> soon",
    "host 2001:db8::7 and 192[.]0[.]2[.]7": "host <IP> and <IP>",
}
NON_PII_TEXTS = [
    "order 2025550143",
    "invoice no. 202-555-0143",
    "on 2024-03-15 at 12:30:45 the total was 1 234 567 890 units",
    "look at example.com for version 3.10.2",
    "serial 4111111111111112",
    "a" * 200_000 + ".b " + "7" * 200_000 + " x@" + "y." * 50_000,
]
FRAGMENTS = [
    *"@.+-( é",
    "ab",
    "a@b.c",
    "1.2.3.4",
    "256",
    "0007",
    "+12",
    "345 678",
    "4111111111111111",
    "555-0143",
]
DOCS = [
    *make_edge_case_documents(),
    *enumerate([*REDACTIONS, *NON_PII_TEXTS]),
    *(
        (seed, "".join(random.Random(seed).choices(FRAGMENTS, k=40)))
        for seed in range(100, 250)
    ),
    *[(None, "ann@example.com")] * 2,
]


def extract_digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit(
        generate_synthetic_examples(
            table(spark, [(seed, generate_text(seed, 9)) for seed in range(500)])
        )
    )


@pytest.fixture(scope="module")
def rows(spark, model):
    result_df = pii.find_personal_data(table(spark, DOCS), model)
    assert not uses_python_udf(result_df)
    return collect_validated_rows(result_df, DOCS)


def test_base_spans_match_reference_regexes(rows):
    for row in (row for row in rows if row["text"] != NON_PII_TEXTS[-1]):
        expected = sorted(
            (match.start(), KINDS.index(kind), match.end())
            for kind, (pattern, is_valid) in BASE_PII_RULES.items()
            for match in re.finditer(pattern, row["text"] or "")
            if is_valid(match[0])
        )
        base_spans = [span for span in row["spans"] if span["base"]]
        assert [
            (span["start"], KINDS.index(span["kind"]), span["end"])
            for span in base_spans
        ] == expected


def test_tree_model_detects_additional_spans_by_format_and_context(rows):
    assert {
        row["text"]: row["redacted"] for row in rows if row["text"] in REDACTIONS
    } == REDACTIONS


def test_non_pii_and_edge_case_texts_are_not_redacted(rows):
    non_pii_texts = {
        *NON_PII_TEXTS[:-1],
        *(text for _, text in make_edge_case_documents()),
    }
    assert [
        row["redacted"]
        for row in rows
        if row["text"] in non_pii_texts and row["redacted"] != row["text"]
    ] == []


def test_detects_pii_after_very_long_character_runs(rows):
    (row,) = (row for row in rows if row["text"] == NON_PII_TEXTS[-1])
    assert row["redacted"].endswith("777 <EMAIL>.")


def test_accuracy_on_holdout_examples(spark, model):
    holdout_df = (
        generate_synthetic_examples(table(spark, []), 9500)
        .filter("doc_id >= 8000")
        .withColumnRenamed("spans", "truth")
    )
    predictions = pii.find_personal_data(
        spark.createDataFrame(holdout_df.toArrow()), model
    ).collect()
    true_positive_flags = [bool(row.spans) for row in predictions if row.truth]
    false_positive_flags = [
        any(not span.base for span in row.spans) for row in predictions if not row.truth
    ]
    assert (
        sum(true_positive_flags) / len(true_positive_flags) > 0.97
        and sum(false_positive_flags) / len(false_positive_flags) < 0.03
    )


def test_empty_input_fits_no_thresholds_and_returns_no_rows(spark):
    model = pii.fit(generate_synthetic_examples(table(spark, []), 1).limit(0))
    assert model.thresholds == {}
    assert pii.find_personal_data(table(spark, []), model).collect() == []
