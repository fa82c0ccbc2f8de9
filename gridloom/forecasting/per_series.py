"""Apply a solver to each series in parallel."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.columns import SERIES_KEY
from gridloom.forecasting import solvers
from gridloom.operators.layout import SERIES_BUCKET_COLUMN
from gridloom.operators.sizes import repartition_and_sort

_RESULTS_PER_BATCH = 2000

# Pickle the solvers by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(solvers)


def solve_each_series(
    training_df: DataFrame,
    features: Sequence[Column],
    solver: Callable[..., Iterable[dict]],
    result_ddl: str,
) -> DataFrame:
    """Apply `solver` to each series and return its rows, with the series key and the fields in `result_ddl`.

    A series has one row per `period`, or at most one per run, so the date range bounds its size regardless of parent
    skew. Features are computed after the shuffle and sort, which therefore carry only the date, load and weather.
    Sorted rows are streamed to Python; collecting them with an aggregation would sort them twice, features included.
    Input bucketed by `series_slot` needs no shuffle. Each bucket is bounded in size and grouped by series in Python.
    """
    schema = StructType(
        [
            *(training_df.schema[name] for name in SERIES_KEY),
            *StructType.fromDDL(result_ddl),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def split_by_series(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[dict, np.ndarray]]:
        for batch in filter(len, batches):
            key_codes = [
                batch[name].dictionary_encode("encode").indices.to_numpy()
                for name in SERIES_KEY
            ]
            offsets = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
            matrix = batch["example"].flatten().to_numpy().reshape(len(batch), -1)
            yield from zip(
                batch.select(SERIES_KEY).take(offsets).to_pylist(),
                np.split(matrix, offsets[1:]),
                strict=True,
            )

    def apply_solver(keyed_chunks: Iterable[tuple[dict, np.ndarray]]) -> Iterator[dict]:
        for series_key, group in groupby(keyed_chunks, itemgetter(0)):
            matrix = np.concatenate([chunk for _, chunk in group])
            matrix = matrix[np.argsort(matrix[:, 0])]
            dates = matrix[:, 0].astype(np.int64).astype("datetime64[D]")
            yield from (
                series_key | row for row in solver(dates, matrix[:, 2:], matrix[:, 1])
            )

    def to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        while results := list(islice(rows, _RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    def solve_sorted_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from to_record_batches(apply_solver(split_by_series(batches)))

    def solve_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks_by_series = defaultdict(list)
        sort_keys = [(name, "ascending") for name in SERIES_KEY]
        for series_key, chunk in split_by_series(
            batch.sort_by(sort_keys) for batch in batches
        ):
            chunks_by_series[tuple(series_key.values())].append((series_key, chunk))
        yield from to_record_batches(
            apply_solver(chain.from_iterable(chunks_by_series.values()))
        )

    example = F.array(F.unix_date("period"), "gwh", *features).alias("example")
    if SERIES_BUCKET_COLUMN in training_df.columns:
        examples_df = training_df.sortWithinPartitions(SERIES_BUCKET_COLUMN).select(
            SERIES_BUCKET_COLUMN, *SERIES_KEY, example
        )
        return examples_df.groupBy(SERIES_BUCKET_COLUMN).applyInArrow(
            solve_bucket, schema
        )
    return (
        repartition_and_sort(training_df, *SERIES_KEY)
        .select(*SERIES_KEY, example)
        .mapInArrow(solve_sorted_partition, schema)
    )
