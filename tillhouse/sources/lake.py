"""Data lake of full table snapshots, stored at ``<root>/<layer>/<table>/load_date=<date>``.

Stages follow the write-audit-publish pattern: output is written to a staging folder and validated
there before it replaces the snapshot for the load date.
"""

import datetime
import re
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import total
from tillhouse.operators.frames import (
    with_expressions,
    create_literal_df,
    create_empty_df,
    union_by_name,
)
from tillhouse.operators.guards import require
from tillhouse.sources.schemas import to_ddl
from tillhouse.storage import files
from tillhouse.storage.buckets import BucketSpec, write_bucketed
from tillhouse.storage.scratch import resolve_output_folder

BRONZE = "bronze"
SILVER = "silver"
QUARANTINE = "quarantine"
GOLD = "gold"

# Bronze favors write speed. The other layers are mostly IDs, which are a third smaller with zstd.
CODECS = {BRONZE: "snappy", SILVER: "zstd", QUARANTINE: "zstd", GOLD: "zstd"}

# Trial runs use an isolated lake with a fixed load date and run ID, so results are reproducible.
TRIAL_LOAD_DATE = "2025-02-19"
TRIAL_RUN_ID = "run-1"

# Lineage columns identifying the runs that processed a row, latest stage first.
_RUN_ID_COLUMNS = ("_gold_run_id", "_silver_run_id", "_run_id")

# Keep the small-file size well below a full task's output, or compaction rewrites whole tables.
_FILE_COUNT_THRESHOLD = 100
_SMALL_FILE_BYTES = 2**18


def utc_now() -> str:
    """Return the current UTC time as an ISO 8601 string, which sorts chronologically."""
    return datetime.datetime.now(datetime.UTC).isoformat(timespec="microseconds")


@dataclass(frozen=True)
class RunContext:
    """The load date a run processes, and the run ID and start time recorded in its output."""

    load_date: str = field(default_factory=lambda: utc_now()[:10])
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: str = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if datetime.date.fromisoformat(self.load_date).isoformat() != self.load_date:
            raise ValueError(
                f"load date must be written YYYY-MM-DD, not {self.load_date!r}"
            )
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.run_id):
            raise ValueError(
                f"run id must be usable as a folder name, not {self.run_id!r}"
            )


class Lake:
    """Reads and overwrites date-partitioned snapshots under a root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the lake at ``root``, or start an empty one in the cluster's shared folder."""
        self.spark = spark
        self.root = files.qualify_path(
            spark, resolve_output_folder(spark, root, "lake")
        )

    def table_path(self, layer: str, table: str) -> str:
        """Return the folder containing all snapshots of a table."""
        return files.join(self.root, layer, table)

    def snapshot_path(self, layer: str, table: str, load_date: str) -> str:
        """Return the partition folder of a snapshot."""
        return files.join(self.table_path(layer, table), f"load_date={load_date}")

    def load_dates(self, layer: str, table: str) -> list[str]:
        """List the dates for which the table has a snapshot, oldest first."""
        names = files.list_children(self.spark, self.table_path(layer, table))
        dates = (
            name.removeprefix("load_date=")
            for name in names
            if name.startswith("load_date=")
        )
        return [day for day in dates if self.has(layer, table, day)]

    def has(self, layer: str, table: str, load_date: str) -> bool:
        """Return whether the snapshot exists.

        An empty folder does not count, because even a zero-row snapshot contains a file.
        """
        return files.has_data(self.spark, self.snapshot_path(layer, table, load_date))

    def read(
        self,
        layer: str,
        table: str,
        load_date: str,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read a snapshot, inferring the schema from its files unless one is given."""
        require(
            self.has(layer, table, load_date),
            f"no {layer} {table} snapshot for {load_date}",
        )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.snapshot_path(layer, table, load_date))

    def read_dates(
        self,
        layer: str,
        table: str,
        load_dates: Sequence[str],
        schema: str | None = None,
    ) -> DataFrame:
        """Read snapshots with their ``load_date``. ``schema`` is required if no dates are given."""
        full_schema = f"{schema}, load_date date"
        if not load_dates:
            return create_empty_df(self.spark, full_schema)
        reader = self.spark.read.schema(full_schema) if schema else self.spark.read
        paths = [self.snapshot_path(layer, table, day) for day in load_dates]
        return reader.option("basePath", self.table_path(layer, table)).parquet(*paths)

    def replace(
        self,
        layer: str,
        table: str,
        load_date: str,
        df: DataFrame,
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Overwrite a snapshot and read it back. Empty input clears it but preserves the schema."""
        path = self.snapshot_path(layer, table, load_date)
        if buckets:
            return write_bucketed(df, path, buckets, CODECS[layer], "overwrite")
        df.write.mode("overwrite").parquet(path, compression=CODECS[layer])
        return self.read(layer, table, load_date, df.schema)

    def describe(self, datasets: Sequence[tuple[str, str, str]]) -> DataFrame:
        """Return the row count and the writer's run ID for each (layer, table, load date)."""
        paths = [
            self.snapshot_path(*dataset) for dataset in datasets if self.has(*dataset)
        ]
        run_ids_df = self.spark.read.schema(
            to_ddl(dict.fromkeys(_RUN_ID_COLUMNS, "string"))
        ).parquet(*paths)
        # Group by run ID, since max() on a string column would make Spark sort all rows.
        run_id_expr = f"coalesce({', '.join(_RUN_ID_COLUMNS)})"
        per_file_df = run_ids_df.groupBy(
            *aliased_columns(path="_metadata.file_path", run_id=run_id_expr)
        ).agg(*aliased_columns(row_count="count(*)"))
        stored_df = with_expressions(
            per_file_df,
            layer="split_part(path, '/', -4)",
            table_name="split_part(path, '/', -3)",
            load_date="date(right(split_part(path, '/', -2), 10))",
        )
        key_columns = {"layer": "string", "table_name": "string", "load_date": "date"}
        expected_df = create_literal_df(
            self.spark,
            [dict(zip(key_columns, dataset)) for dataset in datasets],
            to_ddl(key_columns),
        )
        aggregates = aliased_columns(row_count=total("row_count"), run_id="max(run_id)")
        return (
            union_by_name([expected_df, stored_df])
            .groupBy(*key_columns)
            .agg(*aggregates)
        )

    def staging(self) -> AbstractContextManager[str]:
        """Return a context manager for a temporary staging folder on the lake's file system."""
        return files.temporary_folder(self.spark, files.join(self.root, "staging"))

    def publish(
        self,
        layer: str,
        table: str,
        load_date: str,
        staging_path: str,
        schema: StructType,
    ) -> int:
        """Publish a staging folder as the snapshot and return the number of files replaced.

        A date's first snapshot is renamed into place, so a normal run writes its data once.
        Reloads are copied by the executors, as is all output on object stores, where a rename
        would be a single-node copy. Staged output with many small files, such as the quarantine
        after a large run, is compacted. A missing staging folder publishes an empty snapshot.
        """
        spark = self.spark
        target = self.snapshot_path(layer, table, load_date)
        replaced_file_count = files.count_files(spark, target)
        if not files.exists(spark, staging_path):
            df = create_empty_df(spark, schema)
        elif _is_fragmented(spark, staging_path):
            df = spark.read.schema(schema).parquet(staging_path).hint("rebalance")
        elif files.exists(spark, target) or not files.can_rename_folders(target):
            df = spark.read.schema(schema).parquet(staging_path)
        else:
            files.move(spark, staging_path, target)
            return replaced_file_count
        self.replace(layer, table, load_date, df)
        return replaced_file_count


def start_run(
    spark: SparkSession,
    lake_root: str | None = None,
    load_date: str | None = None,
    run_id: str | None = None,
) -> tuple[Lake, RunContext]:
    """Start a run in the lake at ``lake_root``, defaulting to today (UTC) and a new run ID.

    If ``lake_root`` is omitted, start a trial run in a new, empty lake.
    """
    defaults = RunContext() if lake_root else RunContext(TRIAL_LOAD_DATE, TRIAL_RUN_ID)
    return Lake(spark, lake_root), RunContext(
        load_date or defaults.load_date, run_id or defaults.run_id
    )


def _is_fragmented(spark: SparkSession, folder: str) -> bool:
    file_count = files.count_files(spark, folder)
    return (
        file_count > _FILE_COUNT_THRESHOLD
        and files.get_size_bytes(spark, folder) < file_count * _SMALL_FILE_BYTES
    )
