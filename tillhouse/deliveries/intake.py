"""Ingests CSV files from storage into a source folder for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import first_matching_label, aliased_columns
from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.frames import (
    with_expressions,
    with_labels,
    create_empty_df,
    union_by_name,
)
from tillhouse.operators.guards import require_columns
from tillhouse.registry import job
from tillhouse.sources.csv_files import read_extract
from tillhouse.sources.schemas import SOURCE_TABLES, TABLES
from tillhouse.storage import files
from tillhouse.storage.scratch import materialize_parquet


@job
def take_in_extracts(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Ingest each source table's ``<table>.csv``, of any size, into an all-string extract table."""

    def ingest_table(table: str) -> DataFrame:
        name = f"extract_{table}"
        columns = SOURCE_TABLES[table]
        extract_df = read_extract(spark, files.join(csv_dir, f"{table}.csv"))
        extract_df = require_columns(extract_df, columns, f"{table}.csv").select(
            *columns
        )
        stored_df = materialize_parquet(
            extract_df, files.join(output_dir, f"{name}.parquet")
        )
        return with_labels(
            stored_df.agg(*aliased_columns(row_count="count(*)")), table_name=name
        )

    return union_by_name(map_concurrently(spark, SOURCE_TABLES, ingest_table).values())


@job
def take_in_files(
    spark: SparkSession, csv_dir: str, output_dir: str, manifest: str | None = None
) -> DataFrame:
    """Ingest a folder's CSV files into the delivered files table, one row per file.

    The file name prefix identifies the source table. ``manifest`` is a CSV file from the sender,
    stored outside the folder, that lists ``expected_rows`` for each ``file_name``. A file that is
    listed but not delivered is ingested as empty.
    """
    if manifest:
        manifest_by_file = read_extract(spark, manifest).groupBy("file_name")
        expected_counts_df = manifest_by_file.agg(
            *aliased_columns(expected_rows="max(bigint(expected_rows))")
        )
    else:
        expected_counts_df = create_empty_df(
            spark, "file_name string, expected_rows bigint"
        )
    raw_df = spark.read.text(csv_dir, wholetext=True, pathGlobFilter="*.csv")
    prefix_conditions = {
        table: f"startswith(file_name, '{table}')" for table in SOURCE_TABLES
    }
    files_df = with_expressions(
        raw_df.select("_metadata.file_name", "value").join(
            expected_counts_df, "file_name", "full"
        ),
        source_table=first_matching_label(prefix_conditions, "unknown"),
        content="coalesce(value, '')",
    ).select(*TABLES["extract_files"])
    return materialize_parquet(
        files_df, files.join(output_dir, "extract_files.parquet")
    ).drop("content")
