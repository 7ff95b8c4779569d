"""Converts delivered CSV files to the load formats of the ordering database.

Validation is all-or-nothing: one invalid timestamp, date or flag rejects the file and is reported.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.deliveries.pieces import IS_FIRST_CHUNK, with_file_status
from tillhouse.deliveries.reading import (
    IS_READABLE,
    header_index,
    read_delivered_files,
    explode_records,
)
from tillhouse.functions import first_matching_label, aliased_columns, sql_literals
from tillhouse.functions.dates import format_timestamp_millis
from tillhouse.functions.parsing import flag_as_bit, parse_date, parse_time
from tillhouse.functions.text import strip_white_space
from tillhouse.operators.concurrency import map_concurrently, run_concurrently
from tillhouse.operators.frames import with_expressions, union_by_name
from tillhouse.registry import job
from tillhouse.sources.csv_files import read_bundles, read_csv, write_bundles, write_csv
from tillhouse.sources.schemas import SOURCE_TABLES
from tillhouse.storage import files
from tillhouse.storage.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    resolve_output_folder,
)

OTHER_TABLES = "other_tables"

_MANIFEST_COLUMNS = (
    "file_name",
    "source_table",
    "records_before",
    "bundle",
    "lines_before",
    "line_count",
)


@dataclass(frozen=True)
class Conversion:
    """A column conversion and the rejection status a file gets if it returns null."""

    convert: Callable[[str], str]
    refusal: str


_TIME_CONVERSION = Conversion(
    lambda text: format_timestamp_millis(parse_time(text)), "BAD_TIME"
)
_DATE_CONVERSION = Conversion(lambda text: f"string({parse_date(text)})", "BAD_TIME")
_FLAG_CONVERSION = Conversion(flag_as_bit, "BAD_FLAG")

CONVERSIONS = {
    "order_items": {
        "creation_time_utc": _TIME_CONVERSION,
        "is_loyalty": _FLAG_CONVERSION,
    },
    "date_dim": {
        "date_key": _DATE_CONVERSION,
        "is_weekend": _FLAG_CONVERSION,
        "is_holiday": _FLAG_CONVERSION,
    },
}


def validate_files(parsed_df: DataFrame) -> DataFrame:
    """Add the file-level ``status`` and chunk-level ``offences`` (values that fail conversion)."""
    invalid_value_exprs = [
        _invalid_values(table, column, conversion)
        for table, conversions in CONVERSIONS.items()
        for column, conversion in conversions.items()
    ]
    rejection_conditions = {
        "UNREADABLE": f"NOT {IS_READABLE}",
        "WRONG_ROW_COUNT": "expected_rows <> record_count",
        "BAD_TIME": "array_contains(offences.refusal, 'BAD_TIME')",
        "BAD_FLAG": "array_contains(offences.refusal, 'BAD_FLAG')",
    }
    checked_df = with_expressions(
        parsed_df, offences=f"concat({', '.join(invalid_value_exprs)})"
    )
    return with_file_status(checked_df, "status", rejection_conditions, "READY")


def convert_ready_records(validated_df: DataFrame, table: str) -> DataFrame:
    """Given one table's files, return the READY records with times, dates and flags converted."""
    return _apply_conversions(
        explode_records(validated_df, SOURCE_TABLES[table], "status = 'READY'"), table
    )


def prepare_load_files(parsed_df: DataFrame, folder: str) -> DataFrame:
    """Write the records of READY files under ``<folder>/<table>`` and report rejected files.

    Files with the same columns are compacted into bundles. Each bundle has a lowercase header: the
    table's columns in schema order, followed by any extra columns. ``manifest`` maps bundle lines
    to their source files. Returns each file's status and the number of its records read back
    after the write.
    """
    spark = parsed_df.sparkSession
    validated_df = checkpoint(_with_bundle(validate_files(parsed_df)))
    preceding_window = "ORDER BY file_name, records_before ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    ready_df, metrics = checkpoint_with_metrics(
        with_expressions(
            validated_df.filter("status = 'READY' AND size(records) > 0"),
            lines_before=f"coalesce(sum(size(records)) OVER (PARTITION BY bundle {preceding_window}), 0)",
            line_count="size(records)",
        ),
        shapes="collect_set(struct(area, size(columns) AS width))",
    )

    def write_area_bundles(area: str) -> DataFrame:
        column_counts = sorted(
            shape.width for shape in metrics["shapes"] if shape.area == area
        )
        line_dfs = [
            _lines(ready_df.filter(f"area = '{area}'"), area, column_count)
            for column_count in column_counts
        ]
        return write_bundles(spark, line_dfs, files.join(folder, area))

    def write_rejects_and_manifest() -> None:
        report_columns = (
            "file_name",
            "source_table",
            "status",
            "problem",
            "expected_rows",
            "record_count",
        )
        rejected_df = validated_df.filter(
            f"status <> 'READY' AND ({IS_FIRST_CHUNK} OR size(offences) > 0)"
        )
        report_df = rejected_df.selectExpr(
            *report_columns, "inline_outer(offences)"
        ).drop("refusal")
        write_csv(report_df, files.join(folder, "refused_files"))
        write_csv(ready_df.select(*_MANIFEST_COLUMNS), files.join(folder, "manifest"))

    areas = [*SOURCE_TABLES, OTHER_TABLES]
    _, bundle_sizes = run_concurrently(
        spark,
        write_rejects_and_manifest,
        lambda: map_concurrently(spark, areas, write_area_bundles),
    )
    chunk_rows_written = "greatest(least(stored_records - lines_before, line_count), 0)"
    chunks_by_file = ready_df.join(
        union_by_name(bundle_sizes.values()), "bundle"
    ).groupBy("file_name")
    file_status_df = validated_df.filter(IS_FIRST_CHUNK).select(
        "file_name", "source_table", "status"
    )
    counts_df = chunks_by_file.agg(
        *aliased_columns(rows_written=f"sum({chunk_rows_written})")
    )
    return file_status_df.join(counts_df, "file_name", "left").fillna(0)


def read_load_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table's prepared records as strings, with original ``file_name`` and ``record_no``."""
    records_df = read_bundles(
        spark, files.join(folder, table), list(SOURCE_TABLES[table])
    )
    manifest_df = read_csv(
        spark, files.join(folder, "manifest"), list(_MANIFEST_COLUMNS)
    )
    lineage_df = with_expressions(
        manifest_df.filter(f"source_table = '{table}'"),
        place="explode(sequence(1L, int(line_count)))",
    ).select(
        "bundle",
        *aliased_columns(
            file_name="coalesce(file_name, '')",
            record_no="bigint(records_before) + place",
            line_no="bigint(lines_before) + place",
        ),
    )
    return records_df.join(lineage_df, ["bundle", "line_no"]).drop("bundle", "line_no")


@job
def load_file_preparation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every delivered CSV file and write a database-ready copy of those that pass."""
    folder = resolve_output_folder(spark, output_dir, "load-files")
    return prepare_load_files(read_delivered_files(spark, source_dir), folder)


@job
def load_ready_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the records of valid order files, with UTC millisecond timestamps and 1/0 flags."""
    validated_df = validate_files(
        read_delivered_files(spark, source_dir, "order_items")
    )
    return convert_ready_records(validated_df, "order_items")


@job
def load_ready_date_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the records of valid date dimension files, with ISO dates and 1/0 flags."""
    validated_df = validate_files(read_delivered_files(spark, source_dir, "date_dim"))
    return convert_ready_records(validated_df, "date_dim")


def _apply_conversions(records_df: DataFrame, table: str) -> DataFrame:
    conversions = CONVERSIONS.get(table, {})
    trimmed_df = with_expressions(
        records_df, **{name: strip_white_space(name) for name in conversions}
    )
    return with_expressions(
        trimmed_df, **{name: rule.convert(name) for name, rule in conversions.items()}
    )


def _with_bundle(validated_df: DataFrame) -> DataFrame:
    """Add ``area``, ``columns`` and ``bundle`` to each chunk. A bundle never spans partitions."""
    table_conditions = {table: f"source_table = '{table}'" for table in SOURCE_TABLES}
    cases = (
        f"WHEN {table_conditions[table]} THEN array({sql_literals(SOURCE_TABLES[table])})"
        for table in table_conditions
    )
    chunks_df = with_expressions(
        validated_df,
        area=first_matching_label(table_conditions, OTHER_TABLES),
        columns=f"array_union(CASE {' '.join(cases)} ELSE array() END, header)",
    )
    schema_hash = "hex(xxhash64(source_table, columns))"
    return with_expressions(
        chunks_df, bundle=f"concat({schema_hash}, '_', spark_partition_id())"
    )


def _lines(chunks_df: DataFrame, table: str, column_count: int) -> DataFrame:
    """Return ``bundle``, ``line_no`` and field values for bundles with ``column_count`` columns."""
    schema_columns = list(SOURCE_TABLES.get(table, ()))
    column_names = schema_columns + [
        f"further_{index}" for index in range(len(schema_columns), column_count)
    ]
    matching_df = with_expressions(
        chunks_df.filter(f"size(columns) = {column_count}"),
        places="transform(columns, name -> int(array_position(header, name)) - 1)",
    )
    field_exprs = {
        name: f"get(fields, places[{index}])" for index, name in enumerate(column_names)
    }
    records_df = matching_df.selectExpr(
        "*", "posexplode(records) AS (number, fields)"
    ).select(
        "bundle", *aliased_columns(line_no="lines_before + number + 1", **field_exprs)
    )
    header_exprs = (f"columns[{index}]" for index in range(column_count))
    headers_df = matching_df.filter("lines_before = 0").selectExpr(
        "bundle", "0L", *header_exprs
    )
    return _apply_conversions(records_df, table).union(headers_df)


def _invalid_values(table: str, column: str, conversion: Conversion) -> str:
    """Return a column's distinct values that fail conversion, for readable files of ``table``."""
    field = strip_white_space(f"get(fields, {header_index(column)})")
    distinct_values = f"array_distinct(transform(records, fields -> {field}))"
    invalid_values = (
        f"filter({distinct_values}, value -> {conversion.convert('value')} IS NULL)"
    )
    error_struct = f"struct('{conversion.refusal}' AS refusal, '{column}' AS column_name, bad AS value)"
    is_applicable = f"source_table = '{table}' AND {IS_READABLE}"
    return f"if({is_applicable}, transform({invalid_values}, bad -> {error_struct}), array())"
