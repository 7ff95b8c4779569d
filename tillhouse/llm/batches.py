"""Runs NumPy code on Arrow batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.storage import files
from tillhouse.storage.scratch import get_shared_folder

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

# The working arrays for a batch of text take some twenty times its size.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def map_partitions(
    rows: DataFrame,
    compute: Callable[..., Iterable[Columns]],
    schema: str,
    *arguments: Any,
) -> DataFrame:
    """Replace each partition by the sets of columns that ``compute`` makes of its batches."""
    layout = _prepare_python_workers(rows.sparkSession, schema)

    def run(batches: Batches) -> Batches:
        for columns in compute(filter(len, batches), *arguments):
            yield _to_record_batch(columns, layout)

    run.__name__ = compute.__name__
    return rows.mapInArrow(run, schema)


def map_batches(
    rows: DataFrame, compute: Callable[..., Columns], schema: str, *arguments: Any
) -> DataFrame:
    """Replace each batch by the columns, of any length, that ``compute`` makes of it."""

    def each(batches: Batches) -> Iterator[Columns]:
        return (compute(batch, *arguments) for batch in batches)

    each.__name__ = compute.__name__
    return map_partitions(rows, each, schema)


def batch_function(
    spark: SparkSession, compute: Callable[..., Columns], schema: str, *arguments: Any
) -> Callable[..., Column]:
    """A column function that returns a struct; the other columns of a row stay in the JVM."""
    layout = _prepare_python_workers(spark, schema)

    def run(*columns: pa.Array) -> pa.Array:
        return _to_record_batch(compute(*columns, *arguments), layout).to_struct_array()

    run.__name__ = compute.__name__
    return arrow_udf(run, schema)


def rebatch_by_group(batches: Batches, key: str) -> Batches:
    """Recut batches that are sorted by a number, so that no group of bounded size is split."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = int(keys.searchsorted(keys[-1]))
        if last_group or pending and pending[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_batches([*pending, batch[:last_group]])
            pending = []
        pending.append(batch[last_group:])
    if pending:
        yield pa.concat_batches(pending)


def taken(batch: pa.RecordBatch, positions: Any, *names: str) -> dict[str, pa.Array]:
    """Some columns of a batch at the given row positions."""
    return {name: batch[name].take(positions) for name in names}


def _to_record_batch(columns: Columns, layout: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in layout], layout
    )


def _prepare_python_workers(spark: SparkSession, schema: str) -> pa.Schema:
    """Ready the session for Python workers, and translate a schema for them."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _distribute_library(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


@cache
def _distribute_library(context: SparkContext) -> None:
    """Let executors import the library. If it runs from an archive, they have that already."""
    package = Path(tillhouse.__file__).parent
    if not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = files.join(get_shared_folder(spark), f"tillhouse-{uuid.uuid4().hex}.zip")
    files.write_bytes(spark, path, content.getvalue())
    context.addPyFile(files.qualify_path(spark, path))
