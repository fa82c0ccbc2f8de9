"""Compare jobs that produce exact results with brute-force references on all sample documents."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import chain

import pyarrow.parquet as pq
import pytest
import tiktoken

from gridloom.llm import jobs
from gridloom.llm.vocabulary import SPLIT_PATTERN
from tests.llm import test_line_dedup, test_minhash, test_pii, test_suffix_dedup


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


def collect_by_doc_id(result, *columns: str) -> dict[int, tuple]:
    return {
        doc_id: tuple(values)
        for doc_id, *values in result.select("doc_id", *columns).collect()
    }


def sha256_hex(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_near_duplicates_match_exact_jaccard_reference(spark, sample_dir, texts):
    inverted_index = defaultdict(list)
    shingle_counts = {}
    edges = []
    for doc_id, text in texts.items():
        posting_lists = [
            inverted_index[b" ".join(shingle)]
            for shingle in test_minhash.get_shingles(text)
        ]
        shingle_counts[doc_id] = len(posting_lists)
        for other_id, overlap in Counter(chain.from_iterable(posting_lists)).items():
            if 4 * overlap >= 3 * (
                shingle_counts[doc_id] + shingle_counts[other_id] - overlap
            ):
                edges.append((doc_id, other_id))
        for postings in posting_lists:
            postings.append(doc_id)
    component_ids = test_minhash.reference_connected_components(
        set(chain.from_iterable(edges)), edges
    )
    actual = collect_by_doc_id(
        jobs.near_duplicate_components(spark, sample_dir), "n_shingles", "component_id"
    )
    assert edges and actual == {
        doc_id: (shingle_counts[doc_id], component_ids.get(doc_id, doc_id))
        for doc_id in texts
    }


def test_repeated_passages_match_brute_force_reference(spark, sample_dir, texts):
    expected = {
        doc_id: (
            len(text.encode()) - len(deduplicated),
            len(spans),
            sha256_hex(deduplicated),
        )
        for (doc_id, text), (
            spans,
            deduplicated,
        ) in test_suffix_dedup.reference_suffix_dedup(50, list(texts.items())).items()
    }
    assert any(num_removed for num_removed, _, _ in expected.values())
    assert (
        collect_by_doc_id(
            jobs.repeated_passages(spark, sample_dir),
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_repeated_lines_match_brute_force_reference(spark, sample_dir, texts):
    expected = {
        doc_id: text
        for (doc_id, _), text in test_line_dedup.reference_line_dedup(
            3, list(texts.items())
        ).items()
    }
    assert expected != texts
    assert (
        dict(jobs.repeated_lines(spark, sample_dir).select("doc_id", "text").collect())
        == expected
    )


def test_tokens_match_tiktoken(spark, sample_dir, texts):
    ranks = {
        token: rank
        for rank, token in enumerate(jobs.read_vocabulary().tokens.to_pylist())
    }
    encode = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    expected = {
        doc_id: (sha256_hex(",".join(map(str, encode(text)))), sha256_hex(text))
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_doc_id(
            jobs.token_round_trip(spark, sample_dir), "ids_sha256", "decoded_sha256"
        )
        == expected
    )


def test_pii_spans_include_base_regex_matches_and_skip_plain_prose(
    spark, sample_dir, texts
):
    actual = collect_by_doc_id(
        jobs.personal_data(spark, sample_dir), "base_sha256", "spans"
    )
    for doc_id, text in texts.items():
        matches = sorted(
            (match.start(), rule_index, f"{pii_type}:{match.start()}:{match.end()}")
            for rule_index, (pii_type, (pattern, is_valid)) in enumerate(
                test_pii.BASE_PII_RULES.items()
            )
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        )
        base_spans, (base_digest, spans) = [span for _, _, span in matches], actual[
            doc_id
        ]
        assert base_digest == sha256_hex(",".join(base_spans)) and set(
            base_spans
        ) <= set(spans.split(","))
        assert re.search("[0-9@]", text) or not spans
