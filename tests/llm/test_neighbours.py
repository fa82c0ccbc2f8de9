import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridloom.llm import neighbours


def make_embeddings_df(spark, rows):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array([vector for _, vector in rows], pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns)).withColumns(
        {name: F.lit(0) for name in ("shard", "vector")}
    )


def collect_neighbours(
    embeddings_df, queries_df, count=20, **options
) -> dict[int, list[tuple[int, float]]]:
    result_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings_df, **options),
        queries_df,
        count=count,
        block_size=64,
    )
    neighbours_by_query = {}
    for row in sorted(result_df.collect()):
        neighbours_by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


@pytest.mark.parametrize("spread", [0, 0.7], ids=["equal lengths", "unequal lengths"])
def test_recall_against_brute_force_with_one_third_duplicate_vectors(spark, spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4500, 32))
    vectors *= rng.lognormal(0, spread, (4500, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(
        spark, list(enumerate(vectors.astype(np.float32)))
    )
    neighbours_by_query = collect_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), shard_size=1600
    )
    vectors = vectors.astype(np.float32).astype(np.float64)
    hits = 0
    for query_id in range(0, 4500, 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:21]
            if vec_id != query_id
        ][:20]
        actual_ids, actual_scores = zip(*neighbours_by_query[query_id])
        assert len(actual_ids) == 20 and actual_scores == pytest.approx(
            scores[list(actual_ids)], rel=1e-12
        )
        hits += len(set(actual_ids) & set(expected_ids))
    assert hits / (20 * len(neighbours_by_query)) >= 0.95


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, 1]),
        (3, [2, 1]),
        (4, [-1, 0]),
        (6, [1, 0]),
        (6, [0.5, 0]),
    ]
    invalid_rows = [
        (7, None),
        (8, []),
        (9, [0, 0]),
        (10, [1, None]),
        (11, [math.nan, 1]),
        (12, [math.inf, 1]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *invalid_rows, (None, [9, 9]), (13, [9, 9, 9])]
    )
    assert collect_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id > 6")
    ) == {0: [(3, 2), (5, 2), (6, 1), (4, -1)]}


def test_empty_index_returns_no_neighbours(spark):
    assert (
        collect_neighbours(
            make_embeddings_df(spark, []), make_embeddings_df(spark, [(0, [1, 0])])
        )
        == {}
    )
