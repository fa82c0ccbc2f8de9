"""Byte-level BPE vocabulary with batched pre-tokenization and encoding."""

import base64
import heapq
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from gridloom.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)

# Each match of this pattern is one pre-token. `pretoken_offsets` is the vectorized equivalent.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _SPACE = 1, 2, 3
_NO_TOKEN = np.iinfo(np.int32).max
_LONG_PIECE_THRESHOLD = 64


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table that classifies each code point as letter, number, whitespace or other."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    class_table = np.zeros(len(all_chars), np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    return class_table


def pretoken_offsets(
    data: np.ndarray, offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the starting byte offset of each pre-token in the UTF-8 texts, followed by the total length."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    char_classes = class_table[code_points]
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True

    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    before_word = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_boundary[:-2] |= before_word
    is_boundary[1:-1] &= ~(before_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for lookahead, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + lookahead]]
            matches = matches[code_points[matches + lookahead] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return char_offsets[is_boundary]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    `tokens` is indexed by token id, which is also the merge rank. `pairs` holds the sorted, packed id pairs, and
    `merges` holds the id that each pair merges into.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merges: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pairs, merges = np.array(
            [*sorted(pair_ranks.items()), (np.iinfo(np.int64).max, _NO_TOKEN)]
        ).T.copy()
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        return cls(
            tokens,
            np.array([ranks[bytes([byte])] for byte in range(256)]),
            pairs,
            merges,
        )

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Load a vocabulary from a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pre-tokens delimited by `offsets`, returning the token ids and each pre-token's offset into them.

        Each distinct pre-token is encoded once. Pre-tokens already in the vocabulary skip merging.
        """
        dict_encoded = unflatten_bytes(data, offsets).dictionary_encode()
        exact_ids = (
            pc.index_in(dict_encoded.dictionary, self.tokens).fill_null(-1).to_numpy()
        )
        data, offsets = flatten_bytes(dict_encoded.dictionary)
        sizes = np.diff(offsets)
        short_idx = np.flatnonzero((exact_ids < 0) & (sizes <= _LONG_PIECE_THRESHOLD))
        results = [(np.flatnonzero(exact_ids >= 0), exact_ids[exact_ids >= 0])]
        results += self._merge_many(
            short_idx.repeat(sizes[short_idx]),
            data[concat_ranges(offsets[short_idx], sizes[short_idx])],
        )
        if len(
            long_idx := np.flatnonzero(
                (exact_ids < 0) & (sizes > _LONG_PIECE_THRESHOLD)
            )
        ):
            merges = dict(zip(self.pairs.tolist(), self.merges.tolist(), strict=True))
            for i in long_idx:
                ids = _merge_with_heap(
                    self.byte_ids[data[offsets[i] : offsets[i + 1]]].tolist(), merges
                )
                results.append((np.full(len(ids), i), ids))
        pretoken_idx, ids = map(np.concatenate, zip(*results, strict=True))
        ids = ids[np.argsort(pretoken_idx, kind="stable")].astype(np.int32)
        counts = np.bincount(pretoken_idx)
        dict_idx = dict_encoded.indices.to_numpy()
        return ids[
            concat_ranges(sizes_to_offsets(counts)[dict_idx], counts[dict_idx])
        ], sizes_to_offsets(counts[dict_idx])

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dict_encoded = pa.array(left << 32 | right).dictionary_encode()
        unique_pairs = dict_encoded.dictionary.to_numpy()
        positions = np.searchsorted(self.pairs, unique_pairs)
        return np.where(
            self.pairs[positions] == unique_pairs, self.merges[positions], _NO_TOKEN
        )[dict_encoded.indices.to_numpy()]

    def _merge_many(
        self, pretoken_idx: np.ndarray, data: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges to many pre-tokens at once, returning batches of (pre-token indices, token ids).

        Each iteration merges the leftmost lowest-ranked pair of every pre-token, until no mergeable pair remains.
        """
        ids, results = self.byte_ids[data], []
        ranks = np.full(len(ids), _NO_TOKEN)
        stale = np.ones(len(ids), bool)
        while len(ids):
            ranks[stale] = _NO_TOKEN
            left_idx = np.flatnonzero(
                stale[:-1] & (pretoken_idx[:-1] == pretoken_idx[1:])
            )
            ranks[left_idx] = self._merged(ids[left_idx], ids[left_idx + 1])
            offsets = run_offsets(pretoken_idx)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_TOKEN
            active = can_merge.repeat(np.diff(offsets))
            left_idx = best_pairs[can_merge] & 0xFFFFFFFF
            results.append((pretoken_idx[~active], ids[~active]))
            ids[left_idx], active[left_idx + 1] = ranks[left_idx], False
            stale = np.zeros(len(ids), bool)
            stale[left_idx] = stale[left_idx - 1] = True
            active = np.flatnonzero(active)
            pretoken_idx = pretoken_idx[active]
            ids = ids[active]
            ranks = ranks[active]
            stale = stale[active]
        return results


def _merge_with_heap(ids: list[int], merges: dict[int, int]) -> list[int]:
    """Apply BPE merges to one long pre-token using a heap, since a full pass per merge would take quadratic time."""
    ids = [*ids, -1]
    prev_idx = list(range(-1, len(ids)))
    next_idx = list(range(1, len(ids) + 1))

    def rank_at(left: int) -> int | None:
        return (
            merges.get(ids[left] << 32 | ids[next_idx[left]])
            if ids[left] >= 0
            else None
        )

    heap = sorted(
        (rank, left) for left in range(len(ids)) if (rank := rank_at(left)) is not None
    )
    while heap:
        rank, left = heapq.heappop(heap)
        if rank_at(left) == rank:
            right = next_idx[left]
            ids[left], ids[right], next_idx[left], prev_idx[next_idx[right]] = (
                rank,
                -1,
                next_idx[right],
                left,
            )
            for changed in (prev_idx[left], left):
                if (rank := rank_at(changed)) is not None:
                    heapq.heappush(heap, (rank, changed))
    return [token_id for token_id in ids if token_id >= 0]
