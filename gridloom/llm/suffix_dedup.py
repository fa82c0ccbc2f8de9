"""Exact substring deduplication using suffix arrays built by bucket-pointer refinement.

A single corpus-wide suffix array would shuffle many times the size of the corpus. A *window* (the `length` bytes at a
given position) only needs to be co-located with identical windows, so the array is built in shards:

1. A window's *anchor* is its minimizer, the q-gram with the smallest hash. Identical windows have the same anchor, and
   about ten neighbouring windows share one. Windows are bucketed by anchor across the whole corpus.
2. Buckets confined to one document are skipped. Every other bucket gets a partition key, `home`, derived from one of
   its documents, so that the windows of a repeated passage are shuffled together as one contiguous *piece* of text.
3. Each shard sorts the suffixes of its pieces to depth `length` (Schürmann and Stoye, 2007). In every final bucket,
   the windows outside the document with the smallest id are duplicates.

Hashes are only used for partitioning and matches are made on the bytes themselves, so the result is exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gridloom.llm import spans
from gridloom.llm.arrays import (
    byte_ngrams,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from gridloom.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    text_or_empty,
    join_document_results,
)
from gridloom.llm.staging import stored, working_tables
from gridloom.operators.joins import join_skewed_lookup

_CHUNK_BYTES = 1 << 15
_INITIAL_DEPTH = 5
_SHARDS_PER_BLOCK = 8
_ANCHOR_SCHEMA = "receiver int, sender int, anchors array<int>, homes array<int>"
_PIECE_SCHEMA = "doc_id long, text_hash long, start int, piece binary, home int"
_CLASSIFIED_SPAN_SCHEMA = (
    "doc_id long, text_hash long, start int, end int, piece binary"
)


def remove_repeated_passages(
    docs: DataFrame, *, length: int = 50, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Return the documents with `removed` (merged duplicate spans in UTF-8 bytes) and `kept` (the remaining bytes).

    A byte is removed if it lies in a substring of `length` bytes that also occurs in a document with a smaller id.
    Substrings are matched against the original input and never cross document boundaries. A removal can split a
    multi-byte character, so `kept` is binary. Each task sorts about `shard_bytes` of text at a time.

    Rows with the same id are not deduplicated against each other. Rows with a null id are excluded from matching.
    """
    if not 1 <= length <= _CHUNK_BYTES:
        raise ValueError(f"length must be from 1 to {_CHUNK_BYTES}")
    texts = docs.select(*document_key_columns(), text_or_empty().alias("text"))
    texts = texts.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= length)
    )
    with working_tables(docs.sparkSession) as store:
        pieces = store(
            _find_shared_pieces(
                texts,
                length,
                _partition_count(texts, "text", shard_bytes * _SHARDS_PER_BLOCK),
            )
        )
        classified_spans = store(
            _group_into_shards(pieces, shard_bytes).applyInArrow(
                lambda shard: _classify_spans(shard, length), _CLASSIFIED_SPAN_SCHEMA
            )
        )
        duplicate_spans = classified_spans.filter("piece IS NULL").drop("piece")
        merged_spans = stored(
            spans.merge_spans(
                duplicate_spans.unionByName(
                    _find_cross_slice_repeats(classified_spans, length)
                )
            )
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed = F.coalesce(result.spans, F.array())
        return {
            "removed": removed,
            "kept": spans.replace_spans(text_or_empty(), removed).cast("binary"),
        }

    return join_document_results(docs, merged_spans, build_output_columns)


def group_suffixes_by_prefix(
    data: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes that share their first `depth` bytes with another suffix, and their bucket offsets.

    Suffixes are first bucketed by their leading bytes, and each points to its bucket's position in the suffix array.
    Each iteration sorts the unresolved buckets by the pointers of the suffixes `step` bytes ahead, splits them and
    updates the pointers, which doubles the sorted depth. Singleton buckets are final and are dropped.
    """
    position_bits = len(data).bit_length()
    sorted_depth = min(_INITIAL_DEPTH, depth)
    keys, suffixes = _sort_by_key(
        byte_ngrams(data, sorted_depth).view(np.int64),
        np.arange(len(data)),
        8 * sorted_depth,
        position_bits,
    )
    pointers = np.zeros(len(data) + depth, np.int64)
    positions = np.arange(1, len(data) + 1)
    while True:
        bucket_offsets = run_offsets(keys)
        sizes = np.diff(bucket_offsets)
        ranks = np.repeat(positions[bucket_offsets[:-1]], sizes)
        unresolved = np.repeat(sizes > 1, sizes)
        pointers[suffixes] = ranks
        suffixes = suffixes[unresolved]
        positions = positions[unresolved]
        if sorted_depth == depth:
            return suffixes, sizes_to_offsets(sizes[sizes > 1])
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks[unresolved] << position_bits | pointers[step:][suffixes]
        keys, suffixes = _sort_by_key(keys, suffixes, 2 * position_bits, position_bits)
        sorted_depth += step


def _sort_by_key(
    keys: np.ndarray, suffixes: np.ndarray, key_bits: int, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs are packed into one int64 when they fit, which sorts several times faster."""
    if key_bits + position_bits > 63:
        order = np.argsort(keys)
        return keys[order], suffixes[order]
    packed = np.sort(keys << position_bits | suffixes)
    return packed >> position_bits, packed & (1 << position_bits) - 1


def _partition_count(df: DataFrame, column: str, partition_bytes: int) -> int:
    total_bytes = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(
        math.ceil(total_bytes / partition_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _find_shared_pieces(texts: DataFrame, length: int, num_blocks: int) -> DataFrame:
    """Return the pieces of text whose anchors occur in more than one row, each with its `home` partition key.

    Documents are hash-partitioned into blocks. A block emits each anchor at most twice, however many of its documents
    contain it. This limits skew: even for a passage found in every document, task load is bounded by the block count.
    """

    def group_by_block() -> GroupedData:
        block_id = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(num_blocks)).cast("int")
        return (
            texts.select(block_id, "*").toDF("block", *texts.columns).groupBy("block")
        )

    def emit_anchors(block: pa.Table) -> pa.Table:
        runs = _find_anchor_runs(block, length, num_blocks)
        order = np.argsort(runs["anchor"])
        anchors = runs["anchor"][order]
        rows = runs["row"][order]
        group_starts = run_offsets(anchors)[:-1]
        emit_counts = 1 + (
            np.minimum.reduceat(rows, group_starts)
            != np.maximum.reduceat(rows, group_starts)
        )
        anchors = anchors[group_starts].repeat(emit_counts)
        home_keys = np.minimum.reduceat(runs["home"][order], group_starts).repeat(
            emit_counts
        )
        return _pack_anchors(
            anchors >> 32, block["block"][0], anchors.astype(np.int32), home_keys
        )

    def assign_home_keys(packed_anchors: pa.Table) -> pa.Table:
        senders, anchors, home_keys = _unpack_anchors(packed_anchors)
        bucket_ids = pa.array(anchors).dictionary_encode().indices.to_numpy()
        min_home_keys = np.full(len(home_keys), np.iinfo(np.int32).max, np.int32)
        np.minimum.at(min_home_keys, bucket_ids, home_keys)
        is_shared = np.bincount(bucket_ids)[bucket_ids] > 1
        return _pack_anchors(
            senders[is_shared],
            packed_anchors["receiver"][0],
            anchors[is_shared],
            min_home_keys[bucket_ids[is_shared]],
        )

    def extract_shared_pieces(block: pa.Table, packed_anchors: pa.Table) -> pa.Table:
        senders, anchors, home_keys = _unpack_anchors(packed_anchors)
        runs = _find_anchor_runs(block, length, num_blocks)
        match_idx = pc.index_in(
            runs["anchor"],
            pa.array(senders.astype(np.int64) << 32 | anchors.view(np.uint32)),
        )
        is_shared = match_idx.is_valid().to_numpy(False)
        return _extract_pieces(
            block,
            runs["start"][is_shared],
            runs["end"][is_shared],
            home_keys[match_idx.drop_null().to_numpy()],
            length,
        )

    block_anchors = group_by_block().applyInArrow(emit_anchors, _ANCHOR_SCHEMA)
    shared_anchors = block_anchors.groupBy("receiver").applyInArrow(
        assign_home_keys, _ANCHOR_SCHEMA
    )
    return (
        group_by_block()
        .cogroup(shared_anchors.groupBy("receiver"))
        .applyInArrow(extract_shared_pieces, _PIECE_SCHEMA)
    )


def _find_anchor_runs(
    block: pa.Table, length: int, num_receivers: int
) -> dict[str, np.ndarray]:
    """Return `row`, `start`, `end`, `anchor` and a candidate `home` key for each run of windows sharing an anchor.

    Positions are relative to the start of the block. An anchor packs its receiver id above 32 bits of its hash.
    """
    data, offsets = flatten_bytes(block["text"])
    change_points, hashes = map(
        np.concatenate, zip(*_iter_anchor_changes(data, length), strict=True)
    )
    window_ends = offsets[1:] - length + 1
    boundaries = np.sort(np.concatenate([change_points, offsets, window_ends]))
    starts, ends = boundaries[:-1], boundaries[1:]
    rows = np.searchsorted(offsets[1:-1], starts, "right")
    is_valid = (starts < ends) & (starts < window_ends[rows])
    starts = starts[is_valid]
    ends = ends[is_valid]
    rows = rows[is_valid]
    hashes = hashes[np.searchsorted(change_points, starts, "right") - 1]
    anchors = (hashes >> 32) % np.uint64(num_receivers) << 32 | hashes & 0xFFFFFFFF
    home_keys = (
        block["text_hash"].to_numpy()[rows] + (starts - offsets[rows]) // _CHUNK_BYTES
    )
    return {
        "row": rows,
        "start": starts,
        "end": ends,
        "anchor": anchors.view(np.int64),
        "home": home_keys.astype(np.int32),
    }


def _iter_anchor_changes(
    data: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, the window positions where the anchor changes and the hashes of the new anchors."""
    word_size = min(length, 8)
    num_words = max(2 * length // 3 // word_size, 1)
    qgrams_per_window = length - word_size * num_words + 1
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_BYTES):
        ngrams = byte_ngrams(
            data[chunk_start : chunk_start + _CHUNK_BYTES + length - 1], word_size
        )
        num_qgrams = len(ngrams) - word_size * num_words + 1
        hashes = np.zeros(num_qgrams, np.uint64)
        for offset in range(0, word_size * num_words, word_size):
            hashes ^= hashes >> 32
            hashes += ngrams[offset : offset + num_qgrams]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        # Pack the q-gram's rank into the high 16 bits and its position into the low 16, so ties go to the leftmost.
        minimizers = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
            num_qgrams, dtype=np.uint32
        )
        num_covered = 1
        while num_covered < qgrams_per_window:
            step = min(num_covered, qgrams_per_window - num_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            num_covered = num_covered + step
        change_points = run_offsets(minimizers)[:-1]
        yield chunk_start + change_points, splitmix64(
            hashes[minimizers[change_points] & 0xFFFF]
        )


def _pack_anchors(
    receivers: np.ndarray, sender: pa.Scalar, anchors: np.ndarray, home_keys: np.ndarray
) -> pa.Table:
    """Pack consecutive anchors with the same receiver into one row. A row per anchor would double the shuffle size."""
    offsets = run_offsets(receivers)
    return pa.table(
        {
            "receiver": receivers[offsets[:-1]].astype(np.int32),
            "sender": pa.repeat(sender, len(offsets) - 1),
            "anchors": unflatten_lists(anchors, offsets),
            "homes": unflatten_lists(home_keys, offsets),
        }
    )


def _unpack_anchors(
    packed_anchors: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    senders = (
        packed_anchors["sender"]
        .to_numpy()
        .repeat(pc.list_value_length(packed_anchors["anchors"]).to_numpy())
    )
    return (
        senders,
        pc.list_flatten(packed_anchors["anchors"]).to_numpy(),
        pc.list_flatten(packed_anchors["homes"]).to_numpy(),
    )


def _extract_pieces(
    block: pa.Table,
    starts: np.ndarray,
    ends: np.ndarray,
    home_keys: np.ndarray,
    length: int,
) -> pa.Table:
    """Merge adjacent runs of windows with the same `home` key and extract their bytes from the block."""
    data, offsets = flatten_bytes(block["text"])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] != ends[:-1]) | (home_keys[1:] != home_keys[:-1])
    is_boundary[:-1] |= (starts % _CHUNK_BYTES == 0) | np.isin(starts, offsets)
    starts, home_keys, sizes = (
        starts[is_boundary[:-1]],
        home_keys[is_boundary[:-1]],
        ends[is_boundary[1:]] - starts[is_boundary[:-1]] + length - 1,
    )
    rows = np.searchsorted(offsets[1:], starts, "right")
    return pa.table(
        {
            **{name: block[name].take(rows) for name in DOCUMENT_KEY},
            "start": (starts - offsets[rows]).astype(np.int32),
            "piece": unflatten_bytes(
                data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
            ),
            "home": home_keys,
        }
    )


def _group_into_shards(pieces: DataFrame, shard_bytes: int) -> GroupedData:
    """Group pieces into shards by `home`. Keys too large for one shard are salted into slices and flagged `split`."""
    slice_counts = pieces.groupBy("home").agg(
        F.ceil(F.sum(F.octet_length("piece")) / shard_bytes).alias("slices")
    )
    salted_hash = F.xxhash64("home", F.pmod(F.xxhash64("doc_id", "start"), "slices"))
    shard_id = F.pmod(
        salted_hash, F.lit(_partition_count(pieces, "piece", shard_bytes))
    )
    return (
        join_skewed_lookup(pieces, slice_counts.filter("slices > 1"), ["home"], "left")
        .select(
            shard_id.alias("shard"),
            *DOCUMENT_KEY,
            "start",
            "piece",
            F.col("slices").isNotNull().alias("split"),
        )
        .groupBy("shard")
    )


def _classify_spans(shard: pa.Table, length: int) -> pa.Table:
    """Return a shard's duplicate spans (null `piece`) and the unresolved spans of salted keys (bytes in `piece`)."""
    data, offsets = flatten_bytes(shard["piece"])
    rows = np.repeat(np.arange(shard.num_rows), np.diff(offsets))
    is_window = np.arange(len(data)) + length <= offsets[1:][rows]
    suffixes, bucket_offsets = group_suffixes_by_prefix(data, length)
    doc_ids = np.where(
        is_window, shard["doc_id"].to_numpy()[rows], np.iinfo(np.int64).max
    )[suffixes]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = doc_ids > np.minimum.reduceat(
        doc_ids, bucket_offsets[:-1]
    ).repeat(np.diff(bucket_offsets))
    should_emit = is_window & (is_duplicate | shard["split"].to_numpy()[rows])

    runs = run_offsets(np.where(should_emit, 2 * rows + is_duplicate, -1))
    starts = runs[:-1][should_emit[runs[:-1]]]
    sizes = np.diff(runs)[should_emit[runs[:-1]]] + length - 1
    rows, unresolved = rows[starts], ~is_duplicate[starts]
    doc_offsets = starts - offsets[rows] + shard["start"].to_numpy()[rows]
    pieces = unflatten_bytes(
        data[concat_ranges(starts, sizes * unresolved)],
        sizes_to_offsets(sizes * unresolved),
    )
    return pa.table(
        {
            **{name: shard[name].take(rows) for name in DOCUMENT_KEY},
            "start": doc_offsets.astype(np.int32),
            "end": (doc_offsets + sizes).astype(np.int32),
            "piece": pc.if_else(unresolved, pieces, None),
        }
    )


def _find_cross_slice_repeats(classified_spans: DataFrame, length: int) -> DataFrame:
    """Find duplicates across the slices of salted keys. Each slice emits a window only for its smallest `doc_id`."""
    shifts = F.explode(F.sequence(F.lit(0), F.octet_length("piece") - length)).alias(
        "shift"
    )
    start = F.col("start") + F.col("shift")
    return (
        classified_spans.filter("piece IS NOT NULL")
        .select("*", shifts)
        .select(
            *DOCUMENT_KEY,
            start.alias("start"),
            F.substring("piece", F.col("shift") + 1, length).alias("bytes"),
        )
        .withColumn("first", F.min("doc_id").over(Window.partitionBy("bytes")))
        .filter("doc_id > first")
        .select(*DOCUMENT_KEY, "start", (F.col("start") + length).alias("end"))
    )
