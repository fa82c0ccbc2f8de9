"""Approximate nearest neighbours by inner product: one small-world graph per shard, with the results merged.

Input rows have `vec_id` and `embedding`. A row is excluded, both as a query and as a candidate, if its id is null or
its vector is null, empty, all zeros or contains a null or non-finite value. Only vectors of the same dimension are
compared. Duplicate rows count once, and an id with several vectors is ranked by its best score. Other columns are
ignored.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gridloom.llm import small_world
from gridloom.llm.arrays import (
    unflatten_lists,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from gridloom.llm.staging import stored

_GRAPH_SCHEMA = "dimension int, shard int, vectors array<double>, links array<int>, ids array<long>, id_counts array<long>"
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class Index:
    """A sharded ANN index. `graphs` has one row of flat arrays per shard, and can be saved as Parquet and reloaded."""

    graphs: DataFrame
    shards: int
    degree: int


def build_index(
    embeddings: DataFrame, *, shard_size: int = 8192, degree: int = 16, width: int = 64
) -> Index:
    """Build an index in which each new node links to `degree` of the `width` nearest candidates found.

    Rows are hash-partitioned by id into shards of about `shard_size`, so duplicate vectors do not cause skew.
    Within a shard, duplicate vectors share one node.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors, first_indices, nodes = np.unique(
            _to_matrix(shard), axis=0, return_index=True, return_inverse=True
        )
        permutation = np.argsort(
            splitmix64(ids[first_indices].view(np.uint64) + np.uint64(1)), kind="stable"
        )
        vectors, node_id_pairs = vectors[permutation], np.unique(
            np.c_[permutation.argsort()[nodes], ids], axis=0
        )
        arrays = {
            "vectors": vectors.ravel(),
            "links": np.concatenate(
                [layer.ravel() for layer in small_world.build(vectors, degree, width)]
            ),
            "ids": node_id_pairs[:, 1],
            "id_counts": np.bincount(node_id_pairs[:, 0]),
        }
        list_columns = {
            name: unflatten_lists(values, sizes_to_offsets([len(values)]))
            for name, values in arrays.items()
        }
        return pa.table(
            {
                "dimension": shard["dimension"][:1],
                "shard": shard["shard"][:1],
                **list_columns,
            }
        )

    valid_df = _filter_valid_embeddings(embeddings)
    num_shards = max(math.ceil(valid_df.count() / shard_size), 1)
    graphs = _repartition_and_group(
        valid_df.withColumn("shard", _hash_partition_id(num_shards)),
        "dimension",
        "shard",
    ).applyInArrow(build_shard_graph, _GRAPH_SCHEMA)
    return Index(stored(graphs), num_shards, degree)


def find_nearest_neighbours(
    index: Index,
    queries: DataFrame,
    *,
    count: int = 20,
    width: int = 96,
    block_size: int = 8192
) -> DataFrame:
    """Return each query's top `count` approximate neighbours as `query_id`, `rank`, `vec_id` and `score`.

    A query's own id is excluded. Scores are exact, in double precision, and ties go to the smaller id. A larger beam
    `width` improves recall. Queries are replicated to every shard in blocks of about `block_size`, so each task holds
    one block and one graph.
    """
    degree, width = index.degree, max(width, count + 1)

    def search_block(graphs: pa.Table, block: pa.Table) -> pa.Table:
        if not graphs.num_rows or not block.num_rows:
            return _RESULT_SCHEMA.empty_table()
        graph = {
            name: graphs[name][0].values.to_numpy()
            for name in ("vectors", "links", "ids", "id_counts")
        }
        batches = (
            block.slice(start, small_world.BATCH_SIZE)
            for start in range(0, block.num_rows, small_world.BATCH_SIZE)
        )
        return pa.concat_tables(
            _search_shard(graph, batch, degree, count, width) for batch in batches
        )

    queries = _filter_valid_embeddings(queries)
    num_blocks = max(math.ceil(queries.count() / block_size), 1)
    group_keys = ("dimension", "shard", "block")
    grouped_queries = _repartition_and_group(
        queries.withColumn("block", _hash_partition_id(num_blocks)).withColumn(
            "shard", _explode_partition_ids(index.shards)
        ),
        *group_keys
    )
    grouped_graphs = _repartition_and_group(
        index.graphs.withColumn("block", _explode_partition_ids(num_blocks)),
        *group_keys
    )
    shard_results = grouped_graphs.cogroup(grouped_queries).applyInArrow(
        search_block, "query_id long, vec_id array<long>, score array<double>"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        shard_results.repartition("query_id")
        .select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= count)
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("dimension"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` with a fixed partition count, so Spark does not coalesce small but compute-heavy partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(table.num_rows, -1)


def _search_shard(
    graph: dict[str, np.ndarray], batch: pa.Table, degree: int, count: int, width: int
) -> pa.Table:
    queries = _to_matrix(batch)
    query_ids = batch["vec_id"].to_numpy()
    vectors = graph["vectors"].reshape(-1, queries.shape[1])
    shapes = small_world.layer_shapes(len(vectors), degree)
    flat_layers = np.split(
        graph["links"],
        np.cumsum([num_nodes * max_links for num_nodes, max_links in shapes])[:-1],
    )
    beams = small_world.search(
        vectors, list(map(np.reshape, flat_layers, shapes)), queries, width
    )

    query_indices = np.nonzero(beams >= 0)[0]
    nodes = beams[beams >= 0]
    scores = (vectors[nodes] * queries[query_indices]).sum(axis=1)
    # A node's ids are sorted ascending, so only the first `count` can win a tie. Take one extra for the query's own id.
    ids_per_node = np.minimum(graph["id_counts"][nodes], count + 1)
    ids = graph["ids"][
        concat_ranges(sizes_to_offsets(graph["id_counts"])[nodes], ids_per_node)
    ]
    query_indices = query_indices.repeat(ids_per_node)
    scores = scores.repeat(ids_per_node)
    order = np.lexsort((ids, -scores, query_indices))
    order = order[ids[order] != query_ids[query_indices[order]]]
    offsets = run_offsets(query_indices[order])
    result_sizes = np.minimum(np.diff(offsets), count)
    top_k = order[concat_ranges(offsets[:-1], result_sizes)]
    result_offsets = sizes_to_offsets(result_sizes)
    columns = [
        query_ids[query_indices[order[offsets[:-1]]]],
        unflatten_lists(ids[top_k], result_offsets),
        unflatten_lists(scores[top_k], result_offsets),
    ]
    return pa.table(columns, schema=_RESULT_SCHEMA)
