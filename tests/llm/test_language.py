import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gridloom.llm import language
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    collect_validated_rows,
    table,
)

# Three synthetic languages with mostly overlapping alphabets.
LETTERS = {"aa": "aaaeiklmnst", "bb": "aeeeiklmnnnt", "cc": "aéikkklmnst"}
TRAINING_DOCS = [
    (seed, generate_text(seed, 80, LETTERS[lang]), lang)
    for seed, lang in enumerate(list(LETTERS) * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_docs = [
        (90, None, "dd"),
        (91, "", "dd"),
        (92, "unlabelled", None),
        *TRAINING_DOCS[:3],
    ]
    return language.fit(table(spark, TRAINING_DOCS + ignored_docs, lang=pa.string()))


def reference_code_length(text: str, lang: str, order: int = 3) -> float:
    def get_context_byte_pairs(text: str) -> list[tuple[bytes, int]]:
        data = b"\xff" * order + text.lower().encode()
        return [
            (data[index - order : index], data[index])
            for index in range(order, len(data))
        ]

    context_counts = defaultdict(Counter)
    for context, byte in (
        pair
        for _, train_text, label in TRAINING_DOCS
        if label == lang
        for pair in get_context_byte_pairs(train_text)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            excluded |= set(counts)
            if byte in counts:
                break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_bytewise_reference(model):
    texts = [
        "",
        "A",
        generate_text(70, 30, LETTERS["cc"]),
        "Zebra 漢 salt",
        TRAINING_DOCS[0][1],
    ]
    expected = [
        [reference_code_length(text, lang) for lang in LETTERS] for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected, rtol=1e-6)


@pytest.mark.parametrize("context", [b"aaa", b"zza", b"zzz", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256, dtype=np.uint64)
    assert np.exp2(-model.trees["aa"].bits(ngrams)).sum() == pytest.approx(1)


def test_text_longer_than_one_chunk_is_fully_scored(model):
    bits_once, bits_twice, bits_many = model.code_lengths(
        pa.array(["mantle " * repeats for repeats in (1, 2, 700_000)])
    )
    np.testing.assert_allclose(
        bits_many, bits_once + (bits_twice - bits_once) * 699_999
    )


def test_identifies_unseen_texts_and_handles_edge_cases(spark, model):
    expected_langs = {seed: lang for seed, lang in enumerate(list(LETTERS) * 20, 100)}
    docs = [*make_edge_case_documents(), (1, "12 + 34")]
    docs += [
        (seed, generate_text(seed, 60, LETTERS[lang]))
        for seed, lang in expected_langs.items()
    ]
    rows = collect_validated_rows(language.identify(table(spark, docs), model), docs)
    predictions = {row["doc_id"]: (row["lang_pred"], row["score"]) for row in rows}
    assert all(
        predictions[seed][0] == lang and 0.5 < predictions[seed][1] <= 1
        for seed, lang in expected_langs.items()
    )
    assert {predictions[doc_id] for doc_id in (1, 9000, 9001, 9002)} == {("und", 0)}
    assert predictions[-3][0] in LETTERS and predictions[-3][1] < 0.01


def test_training_sample_respects_byte_budget(spark):
    model = language.fit(
        table(spark, TRAINING_DOCS, lang=pa.string()), sample_bytes=3000
    )
    max_doc_bytes = max(len(text.encode()) for _, text, _ in TRAINING_DOCS)
    assert all(
        1000 <= tree.levels[0].totals[0] < 1000 + max_doc_bytes
        for tree in model.trees.values()
    )


def test_untrained_model_predicts_undetermined(spark, model):
    untrained = language.fit(table(spark, [], lang=pa.string()))
    assert (
        language.identify(table(spark, [(1, "text")]), untrained).first().lang_pred
        == "und"
    )
    assert language.identify(table(spark, []), model).collect() == []
