"""Stage intermediate tables on shared storage, so losing an executor only requires rerunning its own tasks."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridloom.storage.scratch import get_checkpoint_dir

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` as a new Parquet table and read it back. Upstream shuffle files are cleaned up immediately."""
    spark = rows.sparkSession
    path = _new_path(folder or get_checkpoint_dir(spark))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a `stored` function bound to a new temporary directory that is deleted on exit."""
    folder = _new_path(get_checkpoint_dir(spark))
    try:
        yield partial(stored, folder=folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _new_path(folder: str) -> str:
    return f"{folder}/gridloom-{uuid.uuid4().hex}"
