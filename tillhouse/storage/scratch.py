"""Stores intermediate results in the cluster's shared folder so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.storage import files
from tillhouse.storage.buckets import BucketSpec, write_bucketed


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may do without one. It gets a new folder that ends with the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return output_dir or files.join(
        get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it in a plan that reads it several times."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return checkpoint(observed_df), observation.get


def materialize_parquet(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    codec: str = "snappy",
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back.

    The output is either partitioned by ``partition_by`` or preserves the input's ``buckets``.
    """
    if buckets and not partition_by:
        return write_bucketed(rows, path, buckets, codec)
    rows.write.partitionBy(*partition_by).parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to a DataFrame.

    Write or checkpoint the result without another shuffle: in the last stage of an action Spark
    counts each partition once, even when tasks are retried.
    """
    observation = Observation()
    return rows.observe(observation, *aliased_columns(**metrics)), observation
