"""SimHash fingerprinting (Charikar, 2002) and near-duplicate search (Manku et al., 2007) in pure Spark SQL."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.values import bind_once
from gridloom.llm.documents import text_or_empty
from gridloom.llm.staging import stored
from gridloom.operators.joins import join_skewed_lookup

FINGERPRINT_BITS = 64

_WEIGHT_BITS = 4
_MAX_WEIGHT = 2**_WEIGHT_BITS - 1
_KEY_BLOCKS = 3


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), *, max_repeats: int = 3
) -> DataFrame:
    """Return `keys` and a 64-bit SimHash `fingerprint` for each distinct combination of keys and text.

    Terms are lower-cased runs of letters and digits. Each fingerprint bit is the weighted majority of that bit across
    the term hashes. A term's weight is its length (capped at 15) times its frequency (capped at `max_repeats`). Common
    words are short, so this down-weights them without making the fingerprint depend on corpus statistics. Ties resolve
    to 0, so null or empty text has fingerprint 0. Null keys are grouped like any other key; other columns are dropped.
    """

    def encode_term(word: Column) -> Column:
        """Pack a word's hash and weight (low bits) into one long, so terms can be sorted and counted as integers."""
        return F.shiftleft(F.xxhash64(word), _WEIGHT_BITS).bitwiseOR(
            F.least(F.length(word), F.lit(_MAX_WEIGHT))
        )

    def cap_term_frequency(terms: Column) -> Column:
        return F.filter(
            terms, lambda term, i: ~term.eqNullSafe(F.get(terms, i - max_repeats))
        )

    words = F.split(F.lower(text_or_empty()), r"[^\p{L}\p{N}]+")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    weighted_terms = (
        docs.select(
            *keys,
            F.xxhash64(text_or_empty()),
            bind_once(
                F.sort_array(F.transform(words, encode_term)), cap_term_frequency
            ),
        )
        .toDF(*key_aliases, "text_hash", "terms")
        .select(*key_aliases, "text_hash", F.explode_outer("terms").alias("term"))
        .withColumns(
            {
                "bits": F.xxhash64("term"),
                "weight": F.col("term").bitwiseAND(_MAX_WEIGHT),
            }
        )
    )
    bit_exprs = (
        f"if(2 * sum(weight * getbit(bits, {bit})) > sum(weight), shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    fingerprints = weighted_terms.groupBy(*key_aliases, "text_hash").agg(
        F.expr(" | ".join(bit_exprs))
    )
    return fingerprints.drop("text_hash").toDF(*keys, "fingerprint")


def distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of bits on which two fingerprints agree. Unrelated texts score about 0.5."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def find_near_duplicate_classes(
    fingerprints: DataFrame, *, radius: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Return one row per distinct `fingerprint`, with `class_id` (its smallest `doc_id`) and `near`.

    `near` is the sorted list of class ids of all other fingerprints within Hamming distance `radius`. Rows with a
    null id or fingerprint are ignored.

    The bits are split into `radius + 3` blocks, so near duplicates match on at least three. Each combination of three
    blocks is the key of one hash table, equivalent to the prefix of a permuted fingerprint. Buckets with more than
    `bucket_size` fingerprints are recursively split on their remaining bits until all fit. This bounds the
    comparisons per bucket without missing any near-duplicate pair.
    """
    if radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "radius must not be negative, and bucket_size must be at least 2 ** radius"
        )
    valid_fingerprints = fingerprints.select("doc_id", "fingerprint").dropna()
    classes = stored(
        valid_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
    )
    levels = [
        _drop_singleton_buckets(
            classes.withColumn("mask", F.explode(_table_masks(radius)))
        )
    ]
    while not (oversized := levels[-1].filter(F.col("count") > bucket_size)).isEmpty():
        refined_mask = F.explode(_refine_masks(F.col("mask"), radius)).alias("mask")
        levels.append(
            _drop_singleton_buckets(
                oversized.select("fingerprint", "class_id", refined_mask).distinct()
            )
        )

    def with_neighbours(member: Column) -> Column:
        matches = F.filter(
            "members",
            lambda other: distance(member.fingerprint, other.fingerprint).between(
                1, radius
            ),
        )
        return F.struct(
            member.fingerprint.alias("fingerprint"), matches["class_id"].alias("near")
        )

    neighbours = (
        reduce(DataFrame.unionByName, levels)
        .filter(F.col("count") <= bucket_size)
        .groupBy("mask", "key")
        .agg(F.collect_set(F.struct("fingerprint", "class_id")).alias("members"))
        .select(F.inline(F.transform("members", with_neighbours)))
        .filter(F.size("near") > 0)
        .groupBy("fingerprint")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("near")))).alias(
                "near"
            )
        )
    )
    return classes.join(neighbours, "fingerprint", "left").withColumn(
        "near", F.coalesce("near", F.array())
    )


def _table_masks(radius: int) -> Column:
    num_blocks = radius + _KEY_BLOCKS
    block_masks = [
        sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * num_blocks // FINGERPRINT_BITS == block
        )
        for block in range(num_blocks)
    ]
    masks = (sum(key_blocks) for key_blocks in combinations(block_masks, _KEY_BLOCKS))
    return F.lit(
        [
            mask - 2**FINGERPRINT_BITS if mask >> FINGERPRINT_BITS - 1 else mask
            for mask in masks
        ]
    ).cast("array<long>")


def _refine_masks(mask: Column, radius: int) -> Column:
    """Extend `mask` with each of `radius + 1` blocks of its unset bits. Near duplicates match on at least one."""

    def extend_mask(free_bits: Column, block: Column) -> Column:
        return F.aggregate(
            F.filter(free_bits, lambda _, i: i % (radius + 1) == block),
            mask,
            Column.bitwiseOR,
        )

    bits = F.expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    blocks = F.sequence(F.lit(0), F.lit(radius))
    unset_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)
    return bind_once(
        unset_bits,
        lambda free_bits: F.transform(
            blocks, lambda block: extend_mask(free_bits, block)
        ),
    )


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop single-entry buckets and add the bucket `key` and `count` to the remaining entries."""
    keyed = entries.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return stored(
        join_skewed_lookup(
            keyed,
            keyed.groupBy("mask", "key").count().filter("count > 1"),
            ["mask", "key"],
        )
    )
