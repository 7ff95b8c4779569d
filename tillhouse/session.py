"""Builds a Spark session configured for the library's jobs."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect results. The first group cannot be changed after Spark starts.
_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A workflow generates several hundred classes, which each stream would otherwise recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets a task write accepted and quarantined rows concurrently instead of sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Keeps streaming state on the executors' disks instead of in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_LOCAL_SETTINGS = {
    "spark.driver.host": "127.0.0.1",
    "spark.driver.bindAddress": "127.0.0.1",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Small row groups and input splits let all cores scan a table of a few megabytes in parallel.
    "spark.hadoop.parquet.block.row.count.limit": "25000",
    "spark.sql.files.openCostInBytes": "256k",
}


def get_job_session(app_name: str) -> SparkSession:
    """Return the session configured by ``spark-submit``, or a local one when run directly."""
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return get_local_session()
    return _start_session(SparkSession.builder.appName(app_name))


def get_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session for small datasets, development and tests."""
    config = {
        **_LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": cores,
        **(settings or {}),
    }
    return _start_session(
        SparkSession.builder.master(f"local[{cores}]").config(map=config)
    )


def _start_session(builder: SparkSession.Builder) -> SparkSession:
    """Start the session and apply defaults for any settings the user has not configured."""
    spark = builder.config(map=_STARTUP_SETTINGS).getOrCreate()
    for key in _DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, _DEFAULTS[key])
    return spark
