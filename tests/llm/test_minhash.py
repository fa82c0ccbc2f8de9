import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridloom.llm import minhash
from gridloom.llm.components import find_connected_components
from gridloom.llm.staging import stored
from tests.llm.corpus import (
    mutate_text,
    make_edge_case_documents,
    generate_text,
    collect_validated_rows,
    table,
)

WORDS = generate_text(7, 40).split()
DOCS = [
    *make_edge_case_documents(),
    *((i, mutate_text(generate_text(1, 70), i, i % 4)) for i in range(1, 120)),
    *((200 + i, f"{generate_text(2, 60)} {generate_text(i, i)}") for i in range(8, 40)),
    (300, " ".join(WORDS[:34])),
    (301, " ".join([*WORDS, "a", "b", "c", "d"])),
    (
        302,
        " ".join(["e", "f", "g", "h", "i", "j", "k", "l", "m", "n", "o", *WORDS[:34]]),
    ),
    (310, "Two  WORDS\n"),
    (311, "\vtwo\fwords"),
    (312, "Étwo words"),
    (313, "étwo words"),
    (314, "two\x1cwords"),
]


def get_shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_components(docs: list[tuple]) -> dict[int, int]:
    shingle_sets = [
        (doc_id, get_shingles(text)) for doc_id, text in docs if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and 4 * len(x & y) >= 3 * len(x | y)
    ]
    return reference_connected_components({doc_id for doc_id, _ in shingle_sets}, edges)


@pytest.fixture(scope="module")
def components() -> dict[int, int]:
    return brute_force_components(DOCS)


@pytest.mark.parametrize("slice_size", [1024, 12], ids=["whole stars", "split stars"])
def test_components_match_brute_force(spark, components, slice_size):
    for row in collect_validated_rows(
        minhash.find_near_duplicates(table(spark, DOCS), slice_size=slice_size), DOCS
    ):
        assert row["n_shingles"] == len(get_shingles(row["text"]))
        assert row["component_id"] == components.get(row["doc_id"])
        assert row["kept"] == (row["component_id"] == row["doc_id"])


def test_corpus_has_pairs_at_and_just_below_similarity_threshold(components):
    assert [components[doc_id] for doc_id in (301, 302, 311, 313, 314)] == [
        300,
        302,
        310,
        313,
        314,
    ]


def test_prunes_candidates_for_templated_documents(spark, monkeypatch):
    def tiles_spy(members, slice_size):
        tile_row_counts.append(original_tiles(members, slice_size).count())
        return original_tiles(members, slice_size)

    original_tiles = minhash._tiles
    tile_row_counts = []
    monkeypatch.setattr(minhash, "_tiles", tiles_spy)
    # No two pages are near-duplicates, but some match the bare template. Single-hash bands limit the star count.
    docs = [
        (i, f"{generate_text(3, 104)} {generate_text(i + 10, 18 + i % 20)}")
        for i in range(600)
    ]
    docs.append((600, generate_text(3, 104)))
    result_df = minhash.find_near_duplicates(
        table(spark, docs), bands=12, band_size=1, slice_size=10
    )
    expected = brute_force_components(docs)
    assert {
        row["doc_id"]: row["component_id"]
        for row in collect_validated_rows(result_df, docs)
    } == expected
    assert len(set(expected.values())) == 121
    assert 0 < sum(tile_row_counts) < 12 * len(docs)


def test_deduplication_keeps_one_row_per_component(spark):
    docs = [
        (5, generate_text(1, 99)),
        (5, generate_text(1, 99)),
        (6, mutate_text(generate_text(1, 99), 0, 1)),
        (7, None),
        (8, None),
        (None, "a"),
    ]
    input_df = table(spark, docs)
    deduplicated_df = minhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    collect_validated_rows(deduplicated_df, [docs[0], *docs[3:]])


def test_densified_signatures_estimate_jaccard_similarity():
    probe_ranks = minhash.build_probe_ranks(240)
    match_rates = []
    for seed in range(200):
        words = generate_text(seed, 16).split()
        pair = minhash.shingle_sets(
            pa.array([" ".join(words), " ".join(words[:13])]), 5
        )
        match_rates.append(
            np.mean(
                minhash.compute_signature(pair[0], probe_ranks)
                == minhash.compute_signature(pair[1], probe_ranks)
            )
        )
    assert np.mean(match_rates) == pytest.approx(0.75, abs=0.01)
    assert np.std(match_rates) < 0.05


def test_shuffled_chain_and_star_graph_resolve_to_min_node_id(spark):
    chain = random.Random(0).sample(range(24), 24)
    edges = [*zip(chain, chain[1:]), *((500, node) for node in range(100, 140)), (7, 7)]
    edges_df = spark.createDataFrame(
        [sorted(edge, reverse=True) for edge in edges], "node long, root long"
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(find_connected_components(edges_df, stored).collect()) == {
        n: root for n, root in roots.items() if n != root
    }


def test_empty_input_returns_no_rows(spark):
    assert minhash.find_near_duplicates(table(spark, [])).collect() == []
