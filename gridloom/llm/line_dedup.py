"""Deduplicate runs of lines in Spark SQL using winnowing (Schleimer et al., 2003)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.values import bind_once
from gridloom.llm import spans
from gridloom.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    text_or_empty,
    join_document_results,
)
from gridloom.llm.staging import stored, working_tables
from gridloom.operators.joins import join_skewed_lookup

_WHITESPACE = " \t\r\v\f"
_MAX_WORD_BYTES = 16


def remove_repeated_lines(
    docs: DataFrame, *, gram: int = 2, window: int = 2, min_words: int = 3
) -> DataFrame:
    """Remove duplicate lines from `text`, adding `n_lines` (the original line count) and `removed` (line spans).

    A line is removed if it belongs to a run of at least `gram + window - 1` lines, or at least `min_words` words,
    that also starts earlier, either in a document with a smaller id or in the same document. A run may be one line.
    The first occurrence of every line is therefore kept, as is an isolated heading or bracket unless `min_words` is 1.
    Lines are trimmed before comparison. Blank lines are ignored, and are removed only from inside a duplicate run.
    Not every writing system uses spaces, so a line counts as at least one word per 16 bytes.

    Every n-gram of `gram` lines is hashed, and the minimum of each `window` consecutive hashes is a fingerprint, so
    two copies of a run with enough lines are guaranteed to share one. A shorter run with enough words gets its own
    fingerprint. Matching fingerprints are extended in both directions and compared with the first occurrence of the
    same extended run. Later occurrences are never compared with each other.

    Null text stays null. Different texts that share an id are ordered by hash. Rows with a null id are excluded from
    matching and keep their text.
    """
    if min(gram, window, min_words) < 1:
        raise ValueError("gram, window and min_words must be at least 1")
    min_lines = gram + window - 1

    def compute_fingerprints(lines: Column) -> Column:
        passages = (
            _fingerprint_passages(lines, size, min_words)
            for size in range(1, min_lines)
        )
        return F.concat(_winnow(lines, gram, window), *passages)

    fingerprints = bind_once(_hash_lines(min_words), compute_fingerprints)
    with working_tables(docs.sparkSession) as materialize:
        occurrences = materialize(
            docs.filter("doc_id IS NOT NULL").select(
                *document_key_columns(), F.inline(fingerprints)
            )
        )
        matched = join_skewed_lookup(
            occurrences,
            occurrences.groupBy("fingerprint").count().filter("count > 1"),
            ["fingerprint"],
        )
        runs = materialize(
            matched.select(
                *DOCUMENT_KEY, F.inline(_extend_fingerprint(F.col("around"), min_lines))
            )
        )
        position = F.struct(*DOCUMENT_KEY, "start")
        first_positions = runs.groupBy("run").agg(F.min(position).alias("first"))
        duplicate_spans = stored(
            spans.merge_spans(
                join_skewed_lookup(runs, first_positions, ["run"]).filter(
                    position > F.col("first")
                )
            )
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        def drop_duplicate_lines(lines: Column) -> Column:
            removed_indices = F.flatten(
                F.transform(
                    result.spans, lambda span: F.sequence(span.start, span.end - 1)
                )
            )
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
            )
            return F.array_join(
                F.transform(retained_indices, lambda index: lines[index]), "\n"
            )

        return {
            "text": F.when(result.isNull(), F.col("text")).otherwise(
                bind_once(_split_lines(), drop_duplicate_lines)
            ),
            "n_lines": F.when(text_or_empty() == "", 0)
            .otherwise(F.size(_split_lines()))
            .cast("long"),
            "removed": F.coalesce(result.spans, F.array()),
        }

    return join_document_results(docs, duplicate_spans, build_output_columns)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(min_words: int) -> Column:
    """Return `number`, `hash` and `words` for each non-blank line. Splitting and counting stop at `min_words`."""

    def hash_line(line: Column, index: Column) -> Column:
        split_count = F.size(F.split(line, r"\s+", min_words))
        estimated_count = F.octet_length(line) / _MAX_WORD_BYTES
        word_count = F.least(
            F.greatest(split_count, estimated_count.cast("int")), F.lit(min_words)
        ).alias("words")
        return F.when(
            line != "",
            F.struct(index.alias("number"), F.xxhash64(line).alias("hash"), word_count),
        )

    return F.array_compact(
        F.transform(
            F.transform(_split_lines(), lambda line: F.btrim(line, F.lit(_WHITESPACE))),
            hash_line,
        )
    )


def _map_sliding_windows(
    values: Column, size: Column | int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(slice, index)` to each sliding window of `size` values."""
    window_starts = F.slice(values, 1, F.greatest(F.size(values) - size + 1, F.lit(0)))
    return F.transform(
        window_starts, lambda _, index: func(F.slice(values, index + 1, size), index)
    )


def _winnow(lines: Column, gram: int, window: int) -> Column:
    """Return each selected `fingerprint`, with `around` holding the lines covered by any window that contains it."""

    def build_fingerprint(hashes: Column, index: Column) -> Column:
        start = F.greatest(index - window + 1, F.lit(0))
        context_lines = F.slice(lines, start + 1, index + gram + window - 1 - start)
        return F.struct(
            hashes[index].alias("fingerprint"), context_lines.alias("around")
        )

    def find_min_index(values: Column, index: Column) -> Column:
        return index + F.array_position(values, F.array_min(values)).cast("int") - 1

    def select_fingerprints(hashes: Column) -> Column:
        return F.transform(
            F.array_distinct(_map_sliding_windows(hashes, window, find_min_index)),
            lambda index: build_fingerprint(hashes, index),
        )

    return bind_once(
        _map_sliding_windows(lines, gram, lambda ngram, _: F.xxhash64(ngram["hash"])),
        select_fingerprints,
    )


def _fingerprint_passages(lines: Column, size: int, min_words: int) -> Column:
    """Return a `fingerprint` for each run of `size` lines with at least `min_words` words; `around` holds the run."""

    def build_fingerprint(run: Column, _: Column) -> Column:
        has_min_words = sum(run[index].words for index in range(size)) >= min_words
        return F.when(
            has_min_words,
            F.struct(
                F.xxhash64(run["hash"], F.lit(size)).alias("fingerprint"),
                run.alias("around"),
            ),
        )

    return F.array_compact(_map_sliding_windows(lines, size, build_fingerprint))


def _extend_fingerprint(context_lines: Column, min_lines: int) -> Column:
    """Return every `run` of `min_lines` line hashes that contains a fingerprint. A shorter passage is a single run."""
    size = F.least(F.size(context_lines), F.lit(min_lines))

    def build_run(lines: Column, _: Column) -> Column:
        start = lines[0].number
        end = lines[size - 1].number + 1
        return F.struct(
            lines["hash"].alias("run"), start.alias("start"), end.alias("end")
        )

    return _map_sliding_windows(context_lines, size, build_run)
