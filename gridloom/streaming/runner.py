"""Exactly-once processing of streaming micro-batches into a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.unions import union_all
from gridloom.storage.warehouse import Release, Warehouse

_NO_BATCH_ID = -1


def _process_available_batches(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass all unprocessed data of the stream `name` to `on_batch` in micro-batches, then stop.

    `on_batch` must record its progress under the warehouse mark `name`. If the stream has never received data,
    `on_batch` is called once with an empty batch so that its output tables are created.
    """
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", warehouse.folder.path(f"streams/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if warehouse.mark(name) is None:
        on_batch(warehouse.spark.createDataFrame([], stream.schema), _NO_BATCH_ID)


def process_exactly_once(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Release, DataFrame], None],
) -> None:
    """Process all available data, committing each batch's table updates together with its batch ID.

    If the query stops between the commit and Spark's checkpoint, Spark replays the batch and it is skipped.
    Batch IDs restart when a checkpoint is lost, so the query ID is stored too, to tell new batches from replays.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch_key = [
            warehouse.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        if warehouse.mark(name) != batch_key:
            with warehouse.release() as release:
                process_batch(release, batch)
                release.mark(name, batch_key)

    _process_available_batches(warehouse, name, stream, on_batch)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so they share micro-batches and a checkpoint. Use `demultiplex_batch` to split them again."""
    return union_all(
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )


def demultiplex_batch(batch: DataFrame, name: str) -> DataFrame:
    return batch.filter(F.col(name).isNotNull()).select(f"{name}.*")
