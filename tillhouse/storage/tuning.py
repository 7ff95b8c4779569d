"""Spark settings that the lake's stages need to scale, applicable to any session."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings affect performance only, never results.
_SETTINGS = {
    # Lets a task write accepted and quarantined rows concurrently instead of sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Spark sizes partitions by compressed bytes, and order rows are many times larger in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Lets data partitioned by order be joined on order and line without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_applied_settings: dict[SparkSession, set[str]] = {}


@contextmanager
def stage_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the tuning settings that the user has not set explicitly.

    Contexts may be nested or overlap across threads; the last to exit restores the session config.
    """
    with _lock:
        if not _active_context_counts[spark]:
            _applied_settings[spark] = {
                name for name in _SETTINGS if spark.conf.get(name, None) is None
            }
            for name in _applied_settings[spark]:
                spark.conf.set(name, _SETTINGS[name])
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                for name in _applied_settings.pop(spark):
                    spark.conf.unset(name)
