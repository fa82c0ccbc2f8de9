"""Spark session setup for running jobs locally. On a cluster, `spark-submit` supplies the configuration."""

from pyspark.sql import SparkSession


def create_local_session(
    cores: int, driver_memory: str = "8g", **overrides: str
) -> SparkSession:
    """Create a local session with `cores` threads. The default settings affect performance only, not correctness."""
    defaults = {
        "spark.driver.memory": driver_memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 4096,
        "spark.sql.maxConcurrentOutputFileWriters": 16,
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
    }
    builder = SparkSession.builder.appName("gridloom").master(f"local[{cores}]")
    return builder.config(map=defaults | overrides).getOrCreate()
