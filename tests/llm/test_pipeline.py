import hashlib
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from gridloom.llm.staging import stored
from tests.llm.corpus import mutate_text, make_edge_case_documents, generate_text, table

COLUMNS = {
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
    "score": pa.string(),
}
FOOTER = "\n".join(generate_text(seed, 8) for seed in (51, 52, 53))
TEXTS = [
    *((doc_id, generate_text(doc_id, 120)) for doc_id in range(20)),
    (20, "1234 5678"),
    (21, f"{generate_text(21, 120)}\n{FOOTER}"),
    (22, f"{generate_text(22, 120)}\n{FOOTER}"),
    (23, FOOTER),
    (24, mutate_text(generate_text(3, 120), 0, 1)),
]
DOCS = [
    *(
        (doc_id, text, "xx", "ab"[doc_id % 2], len(text), "mine")
        for doc_id, text in TEXTS
    ),
    *(
        (doc_id, text, None, None, None, "mine")
        for doc_id, text in make_edge_case_documents()
    ),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    docs_df = table(spark, DOCS, **COLUMNS)
    rows_by_stage = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, str(tmp_path_factory.getbasetemp())))
        rows_by_stage[name] = docs_df.toArrow().to_pylist()
    return rows_by_stage


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_language_id_drops_documents_with_unknown_language(stages):
    dropped_counts = Counter(doc[0] for doc in DOCS) - count_doc_ids(
        stages["language_id"]
    )
    assert dropped_counts.keys() - {9003} == {20, 9000, 9001, 9002, -3, 2**62, None}
    assert {(row["lang"], row["score"]) for row in stages["language_id"]} == {
        ("xx", "mine")
    }


def test_line_dedup_removes_repeated_footer_and_drops_emptied_document(stages):
    texts = {row["doc_id"]: row["text"] for row in stages["line_dedup"]}
    assert count_doc_ids(stages["language_id"]) - count_doc_ids(
        stages["line_dedup"]
    ) == {23: 1}
    assert (texts[21], texts[22]) == (TEXTS[21][1], generate_text(22, 120))
    assert all(row["n_chars"] == len(row["text"]) for row in stages["line_dedup"])


def test_line_dedup_removes_single_shared_line_from_later_document(spark, tmp_path):
    texts = [
        f"{generate_text(seed, 120)}\n{generate_text(60, 55)}\n{generate_text(seed + 10, 120)}"
        for seed in (61, 62)
    ]
    docs = [
        (doc_id, text, "xx", "a", len(text), "mine")
        for doc_id, text in enumerate(texts)
    ]
    result_df = corpus_pipeline.drop_repeated_lines(
        spark, table(spark, docs, **COLUMNS), str(tmp_path)
    )
    expected_text = f"{generate_text(62, 120)}\n{generate_text(72, 120)}"
    rows = sorted(result_df.select("doc_id", "text", "n_chars").collect())
    assert rows == [
        (0, texts[0], len(texts[0])),
        (1, expected_text, len(expected_text)),
    ]


def test_near_dedup_drops_near_duplicates_and_duplicate_ids(stages):
    assert count_doc_ids(stages["line_dedup"]) - count_doc_ids(
        stages["near_dedup"]
    ) == {24: 1, 9004: 1, 9005: 1}


def test_small_sources_are_upsampled_and_every_row_is_encoded(stages):
    assert {count_doc_ids(stages["mix_sources"])[doc_id] for doc_id in range(20)} == {3}
    expected_hashes = [
        (row["doc_id"], hashlib.sha256(row["text"].encode()).hexdigest())
        for row in stages["mix_sources"]
    ]
    assert Counter(
        (row["doc_id"], row["decoded_sha256"]) for row in stages["bpe_encode"]
    ) == Counter(expected_hashes)


def test_empty_input_returns_no_tokens(spark, tmp_path):
    table(spark, [], **COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
