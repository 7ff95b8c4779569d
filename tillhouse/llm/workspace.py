"""Temporary storage in the shared folder for an operator's intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage import files
from tillhouse.storage.scratch import get_shared_folder, materialize_parquet

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame as a temporary table and reads it back.

    The tables survive executor loss, so Spark can clean up their shuffle files immediately.
    They are deleted when the context exits; checkpoint anything needed afterwards.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
            table_ids = count()
            yield lambda df: materialize_parquet(
                df, files.join(folder, str(next(table_ids)))
            )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
