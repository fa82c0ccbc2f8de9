"""Near-duplicate detection by one-permutation MinHash with optimal densification (Shrivastava, 2017).

1. Compute one MinHash sketch per document. Documents with identical shingle sets share one representative.
2. Hash the signature bands into LSH buckets. Each bucket member gets one candidate edge, to the bucket's smallest id.
   That document is the *centre* of a *star* graph, so the edge count is linear rather than quadratic in documents.
3. Verify edges by Jaccard similarity on the full shingle sets. A member that does not match the centre is compared
   with the rest of the star, so two members that are similar to each other but not to the centre are still linked.
4. Compute the connected components of the verified edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.arrays import (
    unflatten_lists,
    flatten_bytes,
    sizes_to_offsets,
    iter_chunk_slices,
    run_offsets,
    splitmix64,
)
from gridloom.llm.components import find_connected_components
from gridloom.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    unused_column_name,
    text_or_empty,
    join_document_results,
)
from gridloom.llm.staging import Store, stored, working_tables
from gridloom.operators.joins import join_skewed_lookup, hint_shuffle_join

_CHUNK_BYTES = 1 << 21
_SLICE_SHINGLES = 1 << 20
_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_hash binary, buckets array<long>"
)
_VERIFIED_SCHEMA = "centre long, node long, root long, shingles array<long>"


def find_near_duplicates(
    docs: DataFrame,
    *,
    words: int = 5,
    percent: int = 75,
    bands: int = 48,
    band_size: int = 5,
    slice_size: int = 1024
) -> DataFrame:
    """Return the documents with `n_shingles`, `component_id` (the smallest id in the connected component) and `kept`.

    Shingles are n-grams of `words` words, after lower-casing A to Z and splitting on ASCII whitespace; a shorter text
    is one shingle. Two documents are linked if their Jaccard similarity is at least `percent` percent. With the
    defaults, LSH misses about two in a million pairs at exactly the threshold, and far fewer above it. Each task
    verifies about `slice_size` members of a star at a time.

    A text without words is never linked. Rows with the same `doc_id` belong to the same component. A row with a null
    id is never linked, has a null component and is kept.
    """
    compute_sketches = partial(
        _compute_sketches, words=words, bands=bands, band_size=band_size
    )
    texts = docs.select(*document_key_columns(), text_or_empty().alias("text"))
    with working_tables(docs.sparkSession) as store:
        sketches = store(texts.mapInArrow(compute_sketches, _SKETCH_SCHEMA))
        linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        exact_matches = join_skewed_lookup(
            linkable,
            linkable.groupBy("set_hash").agg(F.min("doc_id").alias("root")),
            ["set_hash"],
        )
        candidate_edges = store(
            _build_candidate_edges(exact_matches.filter("doc_id = root"))
        )
        verified_edges = _verify_candidate_edges(
            candidate_edges, texts, store, words, percent, slice_size
        )
        components = find_connected_components(
            verified_edges.union(exact_matches.select("doc_id", "root")), store
        )
        shingle_counts = sketches.select(*DOCUMENT_KEY, "n_shingles").distinct()
        results = stored(
            shingle_counts.join(
                components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            )
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        component_id = F.coalesce(result.root, result.doc_id)
        return {
            "n_shingles": result.n_shingles,
            "component_id": component_id,
            "kept": result.root.isNull(),
        }

    return join_document_results(docs, results, build_output_columns)


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the first row by id and text in each `find_near_duplicates` component, and all rows with a null id."""
    flagged_docs = find_near_duplicates(docs.select("doc_id", "text"), **options)
    row_number_col = unused_column_name(docs, "place")
    deduplicated = (
        docs.join(
            hint_shuffle_join(flagged_docs.filter("kept").select("doc_id")),
            "doc_id",
            "semi",
        )
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy("doc_id").orderBy("text")),
        )
        .filter(F.col(row_number_col) == 1)
    )
    return docs.filter("doc_id IS NULL").unionByName(deduplicated.drop(row_number_col))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_nonempty = pc.not_equal(tokens.flatten(), "")
    encoded_tokens = (
        tokens.flatten().filter(is_nonempty).cast(pa.binary()).dictionary_encode()
    )
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded_tokens.dictionary.to_numpy(False)),
        np.uint64,
    )
    token_hashes = vocab_hashes[encoded_tokens.indices.to_numpy()]
    ngram_hashes = [token_hashes]
    for shift in range(1, words):
        ngram_hashes.append(
            splitmix64(ngram_hashes[-1][:-1] * np.uint64(3) + token_hashes[shift:])
        )

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        size = min(max(end - start, 1), words)
        sorted_hashes = np.sort(ngram_hashes[size - 1][start : end - size + 1])
        return sorted_hashes[run_offsets(sorted_hashes)[:-1]]

    offsets = sizes_to_offsets(is_nonempty.to_numpy(False))[tokens.offsets.to_numpy()]
    return [
        get_distinct_shingles(start, end) for start, end in pairwise(offsets.tolist())
    ]


def compute_signature(shingles: np.ndarray, probe_ranks: np.ndarray) -> np.ndarray:
    """Return the minimum hash in each equal-width bin of the hash range. `probe_ranks` is from `build_probe_ranks`.

    An empty bin copies the first non-empty bin in its own random probe sequence, which is the same for all texts.
    """
    if not len(shingles):
        return np.zeros(len(probe_ranks), np.uint64)
    bin_ids = (shingles >> 32) * np.uint64(len(probe_ranks)) >> 32
    bin_starts = run_offsets(bin_ids)[:-1]
    return shingles[bin_starts[probe_ranks[:, bin_ids[bin_starts]].argmin(axis=1)]]


def build_probe_ranks(num_bins: int) -> np.ndarray:
    """Return a matrix where [i, j] is the rank of bin j in bin i's probe sequence. Each bin probes itself first."""
    sort_keys = splitmix64(
        np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)
    ).reshape(num_bins, num_bins)
    np.fill_diagonal(sort_keys, 0)
    return sort_keys.argsort(axis=1).argsort(axis=1).astype(np.uint16)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], words: int, bands: int, band_size: int
) -> Iterator[pa.RecordBatch]:
    bin_ids = np.arange(bands * band_size, dtype=np.uint64)
    probe_ranks = build_probe_ranks(bands * band_size)
    for batch in batches:
        for chunk_slice in iter_chunk_slices(
            flatten_bytes(batch["text"])[1], _CHUNK_BYTES
        ):
            chunk = batch[chunk_slice]
            sets = shingle_sets(chunk["text"], words)
            signatures = np.stack(
                [compute_signature(shingles, probe_ranks) for shingles in sets]
            )
            buckets = (
                splitmix64(signatures + bin_ids)
                .reshape(-1, band_size)
                .sum(axis=1)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in DOCUMENT_KEY},
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "buckets": unflatten_lists(
                        buckets, np.arange(len(sets) + 1) * bands
                    ),
                }
            )


def _build_candidate_edges(sketches: DataFrame) -> DataFrame:
    """Return candidate edges from each `centre` to the members of its buckets, including itself."""
    bucket_entries = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    centres = bucket_entries.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.count("*").alias("members")
    )
    edges = join_skewed_lookup(
        bucket_entries, centres.filter("members > 1"), ["bucket"]
    )
    return edges.groupBy("centre", "doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )


def _slice_counts(
    members: DataFrame, slice_size: int, name: str, *extra_keys: str
) -> DataFrame:
    required_slices = F.greatest(
        F.count("*") / slice_size, F.sum("n_shingles") / _SLICE_SHINGLES
    )
    return members.groupBy("centre", *extra_keys).agg(
        F.ceil(required_slices).alias(name)
    )


def _assign_slice(id_col: str, count: str) -> Column:
    return F.pmod(F.xxhash64(id_col), count)


def _all_slice_ids(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _verify_candidate_edges(
    candidate_edges: DataFrame,
    texts: DataFrame,
    store: Store,
    words: int,
    percent: int,
    slice_size: int,
) -> DataFrame:
    """Return (`node`, `root`) edges that connect two members of a star if and only if a path of similar pairs does."""

    def verify_slice(members: pa.Table) -> pa.Table:
        members = members.sort_by("doc_id")
        ids, sets = members["doc_id"].to_numpy(), shingle_sets(
            members["text"].combine_chunks(), words
        )
        roots = _union_similar_sets(sets, ids, np.arange(len(ids)), ids[0], percent)
        if members["slices"][0].as_py() == 1:
            sets = [hashes[:0] for hashes in sets]
        shingles = unflatten_lists(
            np.concatenate(sets).view(np.int64),
            sizes_to_offsets([len(hashes) for hashes in sets]),
        )
        return pa.table(
            {
                "centre": members["centre"],
                "node": ids,
                "root": roots,
                "shingles": shingles,
            }
        )

    is_centre = F.col("doc_id") == F.col("centre")
    slice_ids = F.when(is_centre, _all_slice_ids("slices")).otherwise(
        F.array(_assign_slice("doc_id", "slices"))
    )
    with_slice_counts = join_skewed_lookup(
        candidate_edges,
        _slice_counts(candidate_edges, slice_size, "slices"),
        ["centre"],
    )
    sliced = with_slice_counts.select(
        "centre", "slices", "doc_id", F.explode(slice_ids).alias("slice")
    )
    with_texts = texts.select("doc_id", "text").join(
        hint_shuffle_join(sliced), "doc_id"
    )
    verified = store(
        with_texts.groupBy("centre", "slice").applyInArrow(
            verify_slice, _VERIFIED_SCHEMA
        )
    )
    edges = verified.select("node", "root")
    multi_slice_members = verified.filter(F.size("shingles") > 0)
    if multi_slice_members.filter("root != centre").isEmpty():
        return edges
    return edges.union(
        _find_cross_slice_edges(
            store(_filter_linkable_members(multi_slice_members, percent)),
            percent,
            slice_size,
        )
    )


def _filter_linkable_members(members: DataFrame, percent: int) -> DataFrame:
    """Keep members of multi-slice stars that share at least `percent` percent of their shingles with other roots.

    Only these can gain an edge. Counting shared shingles needs no pairwise comparison and prunes the many documents
    that merely quote one passage. The same count sets the `typical` flag (see `_meets_similarity_bound`).
    """
    unresolved_centres = members.filter("root != centre").select("centre").distinct()
    candidates = join_skewed_lookup(
        members.filter("node != centre"), unresolved_centres, ["centre"]
    )
    shingles = candidates.select(
        "centre", "node", "root", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("centre", "shingle").agg(
        (F.min("root") != F.max("root")).alias("shared")
    )
    shared_counts = (
        join_skewed_lookup(
            shingles, shingle_flags.filter("shared"), ["centre", "shingle"]
        )
        .groupBy("centre", "node")
        .count()
    )
    with_counts = candidates.withColumn(
        "n_shingles", F.size("shingles").cast("long")
    ).join(shared_counts, ["centre", "node"])
    shared_count = F.col("count")
    size = F.col("n_shingles")
    linkable = with_counts.filter(100 * shared_count >= percent * size)
    return linkable.withColumn(
        "typical", _meets_similarity_bound(shared_count, size, percent)
    ).drop("count")


def _meets_similarity_bound(
    shared_count: Column | np.ndarray, size: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    """Check whether two sets of `size` shingles with `shared_count` in common would meet the Jaccard threshold.

    In any similar pair, the set with fewer unshared shingles meets this bound. Sets that fail it, such as pages that
    each add a paragraph to one template, therefore never need to be compared with each other.
    """
    return 100 * shared_count >= percent * (2 * size - shared_count)


def _find_cross_slice_edges(
    members: DataFrame, percent: int, slice_size: int
) -> DataFrame:
    """Compare members not linked to the centre within their own slice against the other slices, in batches."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        sets = list(tile["shingles"].to_numpy())
        old_roots = tile["root"].to_numpy()
        probes = np.flatnonzero(tile["probe"].to_numpy())
        new_roots = _union_similar_sets(
            sets, old_roots, probes, tile["centre"][0].as_py(), percent
        )
        return pa.table({"node": old_roots, "root": new_roots}).filter(
            old_roots != new_roots
        )

    tiles = _tiles(members, slice_size).groupBy(
        "centre", "against_all", "batch", "slice"
    )
    return tiles.applyInArrow(verify_tile, "node long, root long")


def _tiles(members: DataFrame, slice_size: int) -> DataFrame:
    """Pair each `batch` of probes with each `slice` of members. Probes that aren't `typical` only get those that are."""
    join_keys = ["centre", "against_all"]
    probes = members.filter("root != centre").withColumn(
        "against_all", F.col("typical")
    )
    candidates = members.withColumn(
        "against_all",
        F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("typical")))),
    )
    batch_counts = _slice_counts(probes, slice_size, "batches", "against_all")
    tile_counts = batch_counts.join(
        _slice_counts(candidates, slice_size, "slices", "against_all"), join_keys
    )
    probes = join_skewed_lookup(probes, tile_counts, join_keys).select(
        "*",
        _assign_slice("node", "batches").alias("batch"),
        F.explode(_all_slice_ids("slices")).alias("slice"),
    )
    candidates = join_skewed_lookup(candidates, tile_counts, join_keys).select(
        "*",
        F.explode(_all_slice_ids("batches")).alias("batch"),
        _assign_slice("node", "slices").alias("slice"),
    )
    return probes.withColumn("probe", F.lit(True)).unionByName(
        candidates.withColumn("probe", F.lit(False))
    )


def _union_similar_sets(
    sets: list[np.ndarray],
    roots: np.ndarray,
    probes: np.ndarray,
    centre: int,
    percent: int,
) -> np.ndarray:
    """Merge each probe's component with those of all similar sets, and return the updated roots.

    Except for the first, probes already connected to `centre` are skipped: any similar set that is not yet connected
    to the centre is itself a probe.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingle_ids = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    frequencies = np.bincount(shingle_ids)
    is_shared = frequencies[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    offsets = np.searchsorted(set_indices, np.arange(len(sets) + 1))
    overlapping = np.flatnonzero(np.diff(offsets))
    is_linkable = (100 * np.diff(offsets) >= percent * sizes) & (sizes > 0)
    if not _meets_similarity_bound(np.diff(offsets), sizes, percent)[is_linkable].any():
        return roots
    roots = roots.copy()
    for probe in probes[is_linkable[probes]]:
        if probe != probes[0] and roots[probe] == centre:
            continue
        probe_mask = np.zeros(len(frequencies), np.int32)
        probe_mask[shingle_ids[offsets[probe] : offsets[probe + 1]]] = 1
        intersection_sizes = np.add.reduceat(
            probe_mask[shingle_ids], offsets[overlapping], dtype=np.int64
        )
        similar = overlapping[
            100 * intersection_sizes
            >= percent * (sizes[overlapping] + sizes[probe] - intersection_sizes)
        ]
        roots_to_merge = roots[np.append(similar, probe)]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots
