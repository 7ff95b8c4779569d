"""Strictly parses delivered CSV files into string fields and reports unreadable files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.deliveries.pieces import (
    IS_FIRST_CHUNK,
    split_into_chunks,
    with_file_status,
)
from tillhouse.functions import aliased_columns
from tillhouse.functions.csv_text import line_fields
from tillhouse.functions.text import strip_white_space
from tillhouse.operators.frames import with_expressions
from tillhouse.registry import job
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.schemas import ORDER_ITEMS
from tillhouse.sources.tables import read_documents
from tillhouse.storage import files
from tillhouse.storage.scratch import resolve_output_folder

IS_READABLE = "problem IS NULL"

_PARSE_ERROR_CONDITIONS = {
    "NO_HEADER": "size(lines) = 0",
    "BROKEN_QUOTING": "exists(lines, fields -> fields IS NULL)",
    "COLUMN_NAMED_TWICE": "size(array_distinct(header)) < size(header)",
    "TOO_MANY_FIELDS": "exists(lines, fields -> size(fields) > size(header))",
}


def parse_files(delivered_df: DataFrame) -> DataFrame:
    """Parse files into chunks with ``header``, ``records`` and any parse error in ``problem``."""
    fields = f"transform(lines, line -> {line_fields('line')})"
    parsed_df = with_expressions(
        with_expressions(split_into_chunks(delivered_df), lines=fields),
        header=f"transform(get(lines, 0), name -> lower({strip_white_space('name')}))",
        records="slice(lines, 2, size(lines))",
    )
    return with_file_status(parsed_df, "problem", _PARSE_ERROR_CONDITIONS).drop("lines")


def header_index(column: str) -> str:
    """Return the column's zero-based index in the file header, or -1 if it is missing."""
    return f"int(array_position(header, '{column}')) - 1"


def explode_records(
    parsed_df: DataFrame, columns: Iterable[str], condition: str
) -> DataFrame:
    """Explode files that meet the condition into one row per record, matching columns by name.

    Empty fields, missing fields and absent columns become null. The condition goes inside the
    generator because predicate pushdown would move a filter below the parsing and repeat it.
    """
    index_exprs = {f"_at_{name}": header_index(name) for name in columns}
    records_df = with_expressions(parsed_df, **index_exprs).selectExpr(
        "*", f"posexplode(if({condition}, records, NULL)) AS (_index, fields)"
    )
    field_exprs = {name: f"nullif(get(fields, _at_{name}), '')" for name in columns}
    output_columns = aliased_columns(
        record_no="records_before + _index + 1L", **field_exprs
    )
    return records_df.select("file_name", *output_columns)


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with the reason."""
    reason = "explode(array_compact(array(problem))) AS reason"
    return parsed_df.filter(IS_FIRST_CHUNK).selectExpr("file_name", reason)


def read_delivered_files(
    spark: SparkSession, source_dir: str, table: str | None = None
) -> DataFrame:
    """Read and parse a source folder's delivered files, optionally filtered to one table."""
    delivered_df = read_documents(spark, source_dir, "extract_files")
    return parse_files(
        delivered_df.filter(delivered_df.source_table == table)
        if table
        else delivered_df
    )


@job
def csv_extract_read(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the delivered order files as strings, and list the unreadable ones in a report."""
    parsed_df = read_delivered_files(spark, source_dir, "order_items")
    report_path = files.join(
        resolve_output_folder(spark, output_dir, "reports"), "unreadable_files"
    )
    write_csv(unreadable_files(parsed_df), report_path)
    return explode_records(parsed_df, ORDER_ITEMS, IS_READABLE)
