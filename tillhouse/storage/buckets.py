"""Bucketed Parquet output, read back with its bucketing metadata to avoid shuffles when grouping."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.storage import files


@dataclass(frozen=True)
class BucketSpec:
    """The key columns and number of buckets used to hash-partition rows."""

    key: tuple[str, ...]
    count: int


def write_bucketed(
    df: DataFrame,
    path: str,
    buckets: BucketSpec,
    codec: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write a DataFrame that is already partitioned to match ``buckets``, and read it back.

    Spark only supports bucketing for tables, so the folder is temporarily registered as an
    external table.
    """
    spark = df.sparkSession
    table = f"tillhouse_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(buckets.count, *buckets.key).option("compression", codec)
    try:
        writer.saveAsTable(table, "parquet", mode, path=files.qualify_path(spark, path))
        bucketed_df = spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    if not files.has_data(spark, path):
        # Empty buckets produce no files, so write an empty file to preserve the schema for readers.
        df.limit(0).write.parquet(path, "append", compression=codec)
    return bucketed_df
