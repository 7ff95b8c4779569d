"""CSV I/O for exporting reports and ingesting large extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, monotonically_increasing_id, to_json
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillhouse.functions.text import WHITE_SPACE
from tillhouse.operators.frames import with_expressions, create_empty_df
from tillhouse.operators.guards import require
from tillhouse.storage import files
from tillhouse.storage.scratch import checkpoint, resolve_output_folder

# RFC 4180 quoting, with every value preserved exactly.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV dataset, serializing array columns as JSON."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    serialized = df.withColumns({name: to_json(name) for name in array_columns})
    serialized.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, columns: list[str] | None = None
) -> DataFrame:
    """Read the output of :func:`write_csv` as strings. Pass ``columns`` if they are known."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true", lineSep="\n")
    return reader.csv(path, schema=_build_string_schema(columns) if columns else None)


def write_bundles(
    spark: SparkSession, batches: Sequence[DataFrame], path: str
) -> DataFrame:
    """Overwrite a dataset with one CSV file per ``bundle`` and return each ``stored_records`` count.

    Each batch has the columns ``bundle`` and ``line_no``, followed by its data columns. Line 0 is a
    bundle's header, so bundles with different headers but the same column count can share a write.
    """
    empty_df = create_empty_df(spark, "bundle string, line_no bigint, cell string")
    for index, batch in enumerate(batches or [empty_df]):
        data_columns = batch.columns[2:]
        # In single-column output, empty strings stay quoted so the record is not a blank line.
        column_exprs = (
            data_columns
            if len(data_columns) == 1
            else [f"nullif({name}, '') AS {name}" for name in data_columns]
        )
        sorted_df = batch.repartition("bundle").sortWithinPartitions(
            "bundle", "line_no"
        )
        writer = sorted_df.selectExpr("bundle", *column_exprs).write.options(
            **_CSV_OPTIONS | {"header": "false"}
        )
        writer.partitionBy("bundle").csv(path, "append" if index else "overwrite")
    written_lines = spark.read.schema("value string, bundle string").text(
        path, lineSep="\n"
    )
    return written_lines.groupBy("bundle").agg((count("*") - 1).alias("stored_records"))


def read_bundles(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read the leading columns of :func:`write_bundles` output, plus ``bundle`` and ``line_no``."""
    # Files are not split across partitions, so the generated ids follow each file's line order.
    records = read_csv(spark, path, [*columns, "bundle"])
    numbered = records.withColumn("line_no", monotonically_increasing_id())
    return with_expressions(
        numbered, line_no="row_number() OVER (PARTITION BY bundle ORDER BY line_no)"
    )


def save_report(
    report: DataFrame, output_dir: str | None, name: str, order: Sequence[str] = ()
) -> DataFrame:
    """Write a report to ``<output_dir>/<name>`` as CSV and return it, checkpointed to avoid recomputation."""
    df = checkpoint(report.orderBy(*order) if order else report)
    write_csv(
        df,
        files.join(resolve_output_folder(df.sparkSession, output_dir, "reports"), name),
    )
    return df


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV extract of any size as strings, preserving leading zeros in ids.

    Header names are stripped and lowercased, and must be unique. Spark splits the files across
    tasks, so multiline records are not supported. A record that does not match the header fails the job.
    """
    reader = spark.read.options(**{**_CSV_OPTIONS, "header": "false"})
    header = reader.csv(path).first()
    require(header is not None, f"{path} has no header")
    columns = [(name or "").strip(WHITE_SPACE).lower() for name in header]
    duplicates = sorted({name for name in columns if columns.count(name) > 1})
    require(
        not duplicates, f"{path} names these columns twice: {', '.join(duplicates)}"
    )
    return spark.read.options(**_CSV_OPTIONS, mode="FAILFAST").csv(
        path, schema=_build_string_schema(columns)
    )


def _build_string_schema(columns: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])
