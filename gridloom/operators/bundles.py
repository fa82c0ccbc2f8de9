"""Pack consecutive rows of a series into a single row of arrays (a bundle) to reduce shuffle size."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

# Longer runs of rows are split across multiple bundles.
_MOST_ROWS_PER_BUNDLE = 1024


def bundle_schema(schema: StructType, key_cols: Sequence[str]) -> StructType:
    """Return the bundled schema, in which `key_cols` are unchanged and every other column becomes an array."""
    return StructType(
        [
            (
                field
                if field.name in key_cols
                else StructField(field.name, ArrayType(field.dataType))
            )
            for field in schema
        ]
    )


def make_bundler(key_cols: Sequence[str]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Return a function that bundles consecutive rows with the same key. Executors can run it without this package."""

    def bundle(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = [
            batch[name].dictionary_encode("encode").indices.to_numpy()
            for name in key_cols
        ]
        codes.append(np.arange(len(batch)) // _MOST_ROWS_PER_BUNDLE)
        starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        offsets = pa.array(np.append(starts, len(batch)), pa.int32())
        columns = [
            (
                batch[name].take(starts)
                if name in key_cols
                else pa.ListArray.from_arrays(offsets, batch[name])
            )
            for name in batch.column_names
        ]
        return pa.record_batch(columns, batch.column_names)

    return bundle


def explode_bundles(bundles: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Explode bundles back into their original rows, preserving the current partitioning."""
    array_cols = [name for name in bundles.columns if name not in key_cols]
    return bundles.select(*key_cols, F.inline(F.arrays_zip(*array_cols))).select(
        *bundles.columns
    )
