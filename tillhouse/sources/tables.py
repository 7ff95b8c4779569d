"""Readers for a source folder, which stores each table as a ``<table>.parquet`` file or folder.

A lake root can be passed instead of a source folder, or ``<root>@<load date>`` to read the lake as
of that date. Source tables are then read from Bronze, and reports are built from Gold.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.guards import require, require_columns
from tillhouse.sources.control import (
    list_completed_dates,
    get_latest_completed_date,
    read_completed_snapshot,
)
from tillhouse.sources.lake import BRONZE, GOLD, Lake
from tillhouse.sources.schemas import SOURCE_TABLES, TABLES, to_ddl
from tillhouse.storage import files

FILES_PER_BATCH = 1000

_SPLIT_BYTES = 128 * 2**20
_LAKE_PATH_PATTERN = re.compile(r"(.*?)(?:@(\d{4}-\d\d-\d\d))?", re.DOTALL)


def resolve_lake(
    spark: SparkSession, source_dir: str
) -> tuple[Lake | None, str | None]:
    """Resolve ``source_dir`` to a lake and optional load date, or ``(None, None)`` if not a lake."""
    root, load_date = _LAKE_PATH_PATTERN.fullmatch(str(source_dir)).groups()
    marker_paths = (
        files.join(root, BRONZE, "order_items"),
        files.join(root, GOLD, "fact_order"),
    )
    is_lake = any(files.exists(spark, path) for path in marker_paths)
    return (Lake(spark, root), load_date) if is_lake else (None, None)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Missing columns raise instead of being read as null."""
    lake, load_date = resolve_lake(spark, source_dir)
    if lake:
        return require_columns(_read_bronze(lake, name, load_date), TABLES[name], name)
    require_columns(spark.read.parquet(_path(source_dir, name)), TABLES[name], name)
    return spark.read.schema(to_ddl(TABLES[name])).parquet(_path(source_dir, name))


def read_gold(spark: SparkSession, source_dir: str, table: str) -> DataFrame | None:
    """Read one snapshot of a Gold table, or return ``None`` if ``source_dir`` is not a lake."""
    lake, load_date = resolve_lake(spark, source_dir)
    return lake and read_completed_snapshot(
        lake, GOLD, table, load_date or get_latest_completed_date(lake, GOLD, [table])
    )


def read_sources(
    spark: SparkSession, source_dir: str, names: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Read the named tables concurrently, defaulting to the three source tables."""
    return map_concurrently(
        spark, names, lambda name: read_table(spark, source_dir, name)
    )


def get_table_size_bytes(spark: SparkSession, source_dir: str, name: str) -> int:
    """Return the total size of a table's files in bytes."""
    return files.get_size_bytes(spark, _path(source_dir, name))


def read_documents(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table of raw, unparsed documents.

    Documents compress so well that even a single input split is expensive to process, so small
    tables are repartitioned across all cores.
    """
    df = read_table(spark, source_dir, name)
    is_small = get_table_size_bytes(spark, source_dir, name) < _SPLIT_BYTES
    return df.repartition(spark.sparkContext.defaultParallelism) if is_small else df


def stream_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream that picks up new files added to its folder."""
    path = _path(source_dir, name)
    if files.has_data(spark, path):
        require_columns(spark.read.parquet(path), TABLES[name], name)
    if not files.is_folder(spark, path):
        # The file source requires a folder or a glob, so match a single file with a glob.
        path = files.join(source_dir, f"{{{name}}}.parquet")
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _path(source_dir: str, name: str) -> str:
    return files.join(source_dir, f"{name}.parquet")


def _read_bronze(lake: Lake, name: str, load_date: str | None) -> DataFrame:
    """Read a source table's snapshot for a date, or the order lines of all snapshots up to it."""
    if name in SOURCE_TABLES:
        df = read_completed_snapshot(
            lake,
            BRONZE,
            name,
            load_date or get_latest_completed_date(lake, BRONZE, [name]),
        )
        return df.select([column for column in df.columns if column in TABLES[name]])
    require(name == "bronze_order_items", f"a lake holds no table {name}")
    dates = list_completed_dates(lake, BRONZE, ["order_items"])
    dates = [day for day in dates if day <= (load_date or day)]
    require(bool(dates), f"{lake.root} holds no such Bronze snapshot")
    return lake.read_dates(BRONZE, "order_items", dates)
