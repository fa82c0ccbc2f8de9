"""Language identification by prediction by partial matching (Cleary and Witten, 1984; escapes after Moffat, 1990).

Each language has a tree of byte contexts. A byte is coded in the longest context that has seen it, after an escape
from each longer one; bytes that a longer context would have coded are excluded from the shorter. The statistics are
frozen, so a text's code length is a sum over its bytes. The language that needs the fewest bits wins.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.arrays import (
    byte_ngrams,
    flatten_bytes,
    iter_chunk_slices,
    run_offsets,
)
from gridloom.llm.documents import unused_column_name, text_or_empty
from gridloom.llm.staging import working_tables
from gridloom.llm.totals import with_exclusive_prefix_sums

UNDETERMINED = "und"

_CHUNK_BYTES = 1 << 21
# The context of a text's first bytes. UTF-8 never uses this value.
_PAD_BYTE = 0xFF
# Code lengths are summed as whole numbers of this unit, so they do not depend on how texts are batched.
_UNITS_PER_BIT = 1 << 24


@dataclass(frozen=True)
class _ContextLevel:
    """The contexts of one length. A gram is a context followed by a byte."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded_below: np.ndarray


class ContextTree:
    """One language's statistics for the contexts of 0 to `order` bytes, from the counts of its longest grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            own, inverse = np.unique(
                _last_bytes(grams, length + 1), return_inverse=True
            )
            own_counts = np.bincount(inverse, counts)
            offsets = run_offsets(own >> 8)
            below = np.zeros(len(own))
            if length:
                below = self.levels[-1].counts[
                    np.searchsorted(self.levels[-1].grams, _last_bytes(own, length))
                ]
            totals, excluded = np.add.reduceat(
                [own_counts, below], offsets[:-1], axis=1
            )
            self.levels.append(
                _ContextLevel(
                    own,
                    own_counts,
                    own[offsets[:-1]] >> 8,
                    totals,
                    np.diff(offsets),
                    excluded,
                )
            )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """The code length of the last byte of each gram, given those before it."""
        bits = np.zeros(len(grams))
        excluded = np.zeros(len(grams))
        uncoded = np.ones(len(grams), bool)
        for length, level in reversed(list(enumerate(self.levels))):
            asking = np.flatnonzero(uncoded)
            context, known = _look_up(
                level.contexts, _last_bytes(grams[asking], length + 1) >> 8
            )
            asking, context = asking[known], context[known]
            gram, seen = _look_up(level.grams, _last_bytes(grams[asking], length + 1))
            mass = level.totals[context] + level.escapes[context] - excluded[asking]
            bits[asking] += np.log2(
                mass / np.where(seen, level.counts[gram], level.escapes[context])
            )
            excluded[asking], uncoded[asking] = level.excluded_below[context], ~seen
        bits[uncoded] += np.log2(256 - len(self.levels[0].grams))
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits for each lower-cased text, a row per text and a column per language."""
        data, offsets = _pad_texts(texts, self.order)
        units = np.zeros((len(texts), len(self.trees)), np.int64)
        for first, grams in _iter_ngrams(data, self.order):
            coded = pa.array(grams).dictionary_encode()
            distinct = coded.dictionary.to_numpy()
            places = coded.indices.to_numpy().astype(np.intp)
            bounds = np.clip(offsets - first, 0, len(grams))
            present = np.flatnonzero(np.diff(bounds))
            for column, tree in enumerate(self.trees.values()):
                costs = np.rint(tree.bits(distinct) * _UNITS_PER_BIT).astype(
                    np.int64
                ) * (distinct & 0xFF != _PAD_BYTE)
                units[present, column] += np.add.reduceat(
                    costs[places], bounds[present]
                )
        return units / _UNITS_PER_BIT


def fit(
    labelled: DataFrame, *, order: int = 3, sample_bytes: int = 1 << 24
) -> LanguageModel:
    """Learns from `text` and `lang`. Rows that lack either are ignored, and copies of a text count once.

    The languages share `sample_bytes` equally. Each takes whole texts in the order of their hashes until its share is
    reached. That bounds the model, which is collected and sent to every task, whatever the size of the corpus.
    """
    if not 0 <= order <= 7:
        raise ValueError("order must be from 0 to 7")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                data, _ = _pad_texts(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                for _, grams in _iter_ngrams(data, order):
                    grams, counts = np.unique(
                        grams[grams & 0xFF != _PAD_BYTE].view(np.int64),
                        return_counts=True,
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(grams)),
                            "gram": grams,
                            "count": counts,
                        }
                    )

    sample = _sample_training_texts(labelled, sample_bytes).mapInArrow(
        count, "lang string, gram long, count long"
    )
    counted = (
        sample.groupBy("lang", "gram").agg(F.sum("count").alias("count")).toArrow()
    )
    trees = {}
    for lang in sorted(counted["lang"].unique().to_pylist()):
        own = counted.filter(pc.equal(counted["lang"], lang))
        trees[lang] = ContextTree(
            own["gram"].to_numpy().view(np.uint64), own["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with `lang_pred` and its `score`, from the text alone. A tie goes to the first language by name.

    The score is the language's probability against the other languages and against random bytes, at 8 bits each. So
    it is low for a text that several languages could have, and for one that none of them compresses. A text without
    a letter, and any text if the model knows no language, is `und` with score 0.
    """
    names = pa.array([*model.trees, UNDETERMINED])

    def verdicts(texts: pa.Array) -> pa.Array:
        best = np.full(len(texts), len(names) - 1)
        scores = np.zeros(len(texts))
        if model.trees:
            lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(False)
            bits = model.code_lengths(texts)
            evidence = np.logaddexp2.reduce(
                -np.c_[bits, 8.0 * pc.binary_length(texts).to_numpy()], axis=1
            )
            best[lettered] = bits.argmin(axis=1)[lettered]
            scores[lettered] = np.exp2(-bits.min(axis=1) - evidence)[lettered]
        return pa.StructArray.from_arrays(
            [names.take(best), pa.array(scores)], ["lang_pred", "score"]
        )

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                verdicts(texts[rows])
                for rows in iter_chunk_slices(
                    flatten_bytes(texts)[1], _CHUNK_BYTES * 7 // 8
                )
            )

    verdict = unused_column_name(docs, "verdict")
    # Left unmarked, the function would run once more for a filter on its result.
    judged = docs.withColumn(
        verdict, predict.asNondeterministic()(F.make_valid_utf8(text_or_empty()))
    )
    return judged.withColumns(
        {name: F.col(verdict)[name] for name in ("lang_pred", "score")}
    ).drop(verdict)


def _sample_training_texts(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    texts = labelled.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    texts = texts.filter("lang IS NOT NULL AND text != ''").withColumn(
        "draw", F.xxhash64("text")
    )
    with working_tables(labelled.sparkSession) as store:
        sizes = store(
            texts.groupBy("lang", "draw").agg(
                F.max(F.octet_length("text")).alias("size")
            )
        )
        share = sample_bytes / max(sizes.select("lang").distinct().count(), 1)
        chosen = with_exclusive_prefix_sums(
            sizes, ["draw"], ["lang"], before=F.col("size")
        ).filter(F.col("before") < share)
        last_draws = chosen.groupBy("lang").agg(F.max("draw")).collect()
    limits = F.create_map(*(F.lit(value) for row in last_draws for value in row)).cast(
        "map<string,long>"
    )
    drawn = texts.filter(F.col("draw") <= limits[F.col("lang")])
    return drawn.select("lang", F.make_valid_utf8("text").alias("text")).distinct()


def _pad_texts(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(
        pc.binary_join_element_wise(
            bytes([_PAD_BYTE] * order), pc.utf8_lower(texts).cast(pa.binary()), b""
        )
    )


def _iter_ngrams(data: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """A portion at a time: the position of a byte, and the grams that end at it and at the following bytes."""
    for first in range(order, len(data), _CHUNK_BYTES):
        stretch = data[first - order : first + _CHUNK_BYTES]
        yield first, byte_ngrams(stretch, order + 1)[: len(stretch) - order]


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & np.uint64(256**count - 1)


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return places, table[places] == keys
