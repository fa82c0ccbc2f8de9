import random
from collections import Counter

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm import bpe
from gridloom.llm.arrays import unflatten_bytes, flatten_bytes
from gridloom.llm.jobs import read_vocabulary
from gridloom.llm.vocabulary import SPLIT_PATTERN, character_classes, pretoken_offsets
from tests.llm.corpus import make_edge_case_documents, table

FRAGMENTS = [*"''  \n\tstrevmld1!é漢😀²  \x1c\x85́", "'re", "'ll", "the", "   ", "ing"]
DOCS = [
    *make_edge_case_documents(),
    *(
        (seed, "".join(random.Random(seed).choices(FRAGMENTS, k=10 * seed)))
        for seed in range(60)
    ),
    (100, "a" * 3000 + " " * 500 + "'s" * 200 + "=" * 999 + "漢字" * 300),
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.mark.parametrize("chunk_chars, overlap", [(1 << 15, 256), (61, 23), (17, 0)])
def test_encoding_matches_tiktoken_and_round_trips_for_any_chunk_size(
    spark, vocabulary, chunk_chars, overlap
):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    reference = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = bpe.encode(
        table(spark, DOCS), vocabulary, chunk_chars=chunk_chars, overlap=overlap
    )
    rows = bpe.decode(encoded, vocabulary).toArrow().to_pylist()
    assert Counter(
        (row["doc_id"], tuple(row["token_ids"]), row["decoded"]) for row in rows
    ) == Counter(
        (doc_id, tuple(reference.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in DOCS
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_pretokenization_matches_split_pattern(texts):
    data, offsets = flatten_bytes(pa.array(texts))
    pretokens = unflatten_bytes(
        data, pretoken_offsets(data, offsets, character_classes())
    ).cast(pa.string())
    assert pretokens.to_pylist() == [
        pretoken for text in texts for pretoken in regex.findall(SPLIT_PATTERN, text)
    ]


def test_unknown_ids_decode_to_the_replacement_character(spark, vocabulary):
    valid_id = int(vocabulary.byte_ids[ord("a")])
    encoded = spark.createDataFrame(
        [([valid_id, None, -1, 10**6],), (None,), ([],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(encoded, vocabulary).collect()] == [
        "a���".encode(),
        b"",
        b"",
    ]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_empty_input_produces_no_tokens(spark, vocabulary, docs):
    assert [
        row.token_ids for row in bpe.encode(table(spark, docs), vocabulary).collect()
    ] == [[]] * len(docs)
