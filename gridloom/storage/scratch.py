"""Working space that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridloom.storage.warehouse import Warehouse

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be set, except in local mode, which defaults to a temp dir."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridloom-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse for a job that was called without one."""
    return Warehouse(spark, f"{get_checkpoint_dir(spark)}/gridloom-{uuid.uuid4().hex}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, preserving its partitioning and ordering."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently, so that a small write does not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
