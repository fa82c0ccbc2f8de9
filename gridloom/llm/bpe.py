"""Byte-level BPE encoding and decoding.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk starts at an arbitrary offset,
so its first boundaries may be wrong. The split pattern has no lookbehind, however, so a chunk matches a full-text scan
from the first boundary it shares with the previous chunk. Chunks are merged at that boundary, and the pre-tokens are
then encoded. Texts that fit in one chunk are encoded without a shuffle.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.values import bind_once
from gridloom.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    sizes_to_offsets,
    iter_chunk_slices,
)
from gridloom.llm.documents import DOCUMENT_KEY, document_key_columns, text_or_empty
from gridloom.llm.vocabulary import Vocabulary, character_classes, pretoken_offsets

_BATCH_BYTES = 1 << 21
_LOOKAHEAD_BYTES = 8


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    chunk_chars: int = 1 << 15,
    overlap: int = 256,
) -> DataFrame:
    """Return `doc_id` and `token_ids` for every row, without special tokens. Chunking does not affect the ids.

    Null or empty text produces no tokens. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows and rows with null ids
    are encoded normally; other columns are dropped. The fixed-size vocabulary is shipped to every task.
    """
    if not 0 <= overlap <= chunk_chars or chunk_chars < 1:
        raise ValueError(
            "chunk_chars must be positive, and overlap from 0 to chunk_chars"
        )
    char_classes = character_classes()

    def encode_pretokens(
        data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
    ) -> pa.Array:
        ids, id_offsets = vocabulary.encode(data, boundaries)
        return unflatten_lists(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    @F.arrow_udf("array<int>")
    def encode_unchunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, data, offsets in _iter_text_batches(texts):
                yield encode_pretokens(
                    data, offsets, pretoken_offsets(data, offsets, char_classes)
                )

    @F.arrow_udf("array<int>")
    def compute_pretoken_sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in batches:
            for _, data, offsets in _iter_text_batches(chunks):
                boundaries = pretoken_offsets(data, offsets, char_classes)
                yield unflatten_lists(
                    np.diff(boundaries).astype(np.int32),
                    np.searchsorted(boundaries, offsets),
                )

    @F.arrow_udf("array<int>")
    def encode_chunked(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, strides, pretoken_sizes in batches:
            for rows, data, offsets in _iter_text_batches(texts):
                pretoken_starts = [
                    start
                    + _merge_chunk_offsets(
                        data[start:end], doc_strides, sizes, char_classes
                    )
                    for (start, end), doc_strides, sizes in zip(
                        pairwise(offsets),
                        strides[rows],
                        pretoken_sizes[rows],
                        strict=True,
                    )
                ]
                yield encode_pretokens(
                    data, offsets, np.concatenate([*pretoken_starts, [len(data)]])
                )

    def build_chunks(bodies: Column) -> Column:
        def build_chunk(body: Column, index: Column) -> Column:
            lookahead = F.coalesce(
                F.substring(F.get(bodies, index + 1), 1, overlap), F.lit("")
            )
            return F.struct(
                index.alias("place"), body.alias("body"), lookahead.alias("ahead")
            )

        return F.transform(bodies, build_chunk)

    is_long = (F.octet_length(text_or_empty()) > chunk_chars) & (
        F.length(text_or_empty()) > chunk_chars
    )
    text = F.make_valid_utf8(text_or_empty())
    bodies = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_chars}}}"), 0)
    chunk_struct = F.struct(
        "place", "body", F.octet_length("body").alias("stride"), "sizes"
    )
    token_ids = encode_chunked(
        F.array_join("chunks.body", ""), "chunks.stride", "chunks.sizes"
    )
    long_docs = (
        docs.filter(is_long)
        .select(*document_key_columns(), F.inline(bind_once(bodies, build_chunks)))
        .groupBy(*DOCUMENT_KEY, "place", "body", "ahead")
        .agg(F.count("*").cast("int").alias("repeats"))
        .withColumn("sizes", compute_pretoken_sizes(F.concat("body", "ahead")))
        .groupBy(*DOCUMENT_KEY, "repeats")
        .agg(F.sort_array(F.collect_list(chunk_struct)).alias("chunks"))
        .select("doc_id", "repeats", token_ids.alias("token_ids"))
        .withColumn("repeats", F.explode(F.array_repeat(F.lit(0), "repeats")))
    )
    short_docs = docs.filter(~is_long).select(
        F.col("doc_id").cast("long"), encode_unchunked(text).alias("token_ids")
    )
    return short_docs.unionByName(long_docs.drop("repeats"))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the concatenated raw bytes of each row's `token_ids`.

    A null list decodes to empty bytes. Null and out-of-vocabulary ids decode to U+FFFD.
    """
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    id_to_bytes = pa.concat_arrays(
        [vocabulary.tokens.fill_null(replacement), pa.array([replacement])]
    )
    unknown_id = len(id_to_bytes) - 1

    @F.arrow_udf("binary")
    def decode_token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            counts = id_lists.value_lengths().fill_null(0).to_numpy()
            for rows in iter_chunk_slices(sizes_to_offsets(counts), _BATCH_BYTES // 4):
                ids = id_lists[rows].flatten().fill_null(unknown_id).to_numpy()
                data, offsets = flatten_bytes(
                    id_to_bytes.take(np.minimum(ids.view(np.uint32), unknown_id))
                )
                yield unflatten_bytes(data, offsets[sizes_to_offsets(counts[rows])])

    return encoded.withColumn(
        "decoded", decode_token_ids(F.col("token_ids").cast("array<int>"))
    )


def _iter_text_batches(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    return (
        (rows, *flatten_bytes(texts[rows]))
        for rows in iter_chunk_slices(flatten_bytes(texts)[1], _BATCH_BYTES)
    )


def _merge_chunk_offsets(
    data: np.ndarray,
    strides: pa.ListScalar,
    pretoken_sizes: pa.ListScalar,
    char_classes: np.ndarray,
) -> np.ndarray:
    """Return the pre-token start offsets of one text, given the stride and pre-token sizes of each chunk."""

    def get_stable_offsets(offsets: np.ndarray) -> np.ndarray:
        """Drop trailing boundaries that could change depending on the text after the chunk."""
        end = offsets[-1]
        return offsets[
            : (
                -1
                if end == len(data)
                else max(np.searchsorted(offsets, end - _LOOKAHEAD_BYTES), 1)
            )
        ]

    chunk_starts = sizes_to_offsets(strides.values.to_numpy())[:-1]
    merged = []
    current_offsets = np.zeros(1, np.int64)
    for chunk_start, sizes in zip(chunk_starts, pretoken_sizes, strict=True):
        chunk_offsets = chunk_start + sizes_to_offsets(sizes.values.to_numpy())
        next_offsets = get_stable_offsets(chunk_offsets)
        shared_offsets = np.intersect1d(
            current_offsets[current_offsets >= chunk_start],
            next_offsets,
            assume_unique=True,
        )
        merge_at = shared_offsets[0] if len(shared_offsets) else current_offsets[-1]
        if not len(shared_offsets):
            # A pre-token extends past the overlap, so rescan the chunk from the start of that pre-token.
            next_offsets = get_stable_offsets(
                merge_at
                + pretoken_offsets(
                    data[merge_at : chunk_offsets[-1]],
                    np.array([0, chunk_offsets[-1] - merge_at]),
                    char_classes,
                )
            )
        merged.append(current_offsets[current_offsets < merge_at])
        current_offsets = next_offsets[next_offsets >= merge_at]
    return np.concatenate([*merged, current_offsets])
