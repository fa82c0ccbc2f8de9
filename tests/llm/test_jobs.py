"""Check the accuracy of jobs that produce approximate results on the sample tables."""

import zlib

import numpy as np
import pandas as pd

from gridloom.llm import jobs
from tests.compare import spark_to_pandas


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    merged = spark_to_pandas(jobs.predicted_languages(spark, sample_dir)).merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet")
    )
    assert list(merged.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in merged.doc_id
    ]
    assert (
        merged.query("held_out").eval("lang == lang_pred and score >= 0.5").mean()
        >= 0.97
    )
    assert merged.score.between(0, 1).all()


def test_nearest_neighbours_meet_recall_threshold(spark, sample_dir):
    embeddings = pd.read_parquet(f"{sample_dir}/embeddings.parquet")
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(np.float64)
    expected = {
        (query_id, neighbour_id)
        for query_id, vector in zip(ids, vectors)
        if query_id % 20 == 0
        for neighbour_id in [
            vec_id
            for vec_id in ids[np.argsort(-vectors @ vector)]
            if vec_id != query_id
        ][:20]
    }
    actual = set(
        map(
            tuple,
            jobs.nearest_embeddings(spark, sample_dir)
            .select("query_id", "vec_id")
            .collect(),
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_each_source_is_within_half_a_document_of_target_size(spark, sample_dir):
    by_source = spark_to_pandas(jobs.source_mix(spark, sample_dir)).groupby("source")
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    np.testing.assert_allclose(
        by_source.target.first().sum(), by_source["size"].sum().sum()
    )
