"""Inventory of delivered files: size, checksum, row counts, header mismatches and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.deliveries.pieces import IS_FIRST_CHUNK, get_large_file_chunks
from tillhouse.deliveries.reading import IS_READABLE, parse_files
from tillhouse.functions import first_matching_label, aliased_columns, sql_literals
from tillhouse.functions.numbers import total
from tillhouse.functions.text import strip_white_space
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.repeats import collapse_duplicates
from tillhouse.registry import job
from tillhouse.sources.csv_files import save_report
from tillhouse.sources.schemas import SOURCE_TABLES
from tillhouse.sources.tables import read_documents


def build_inventory(delivered_df: DataFrame) -> DataFrame:
    """Return one row of metrics per file. Unreadable files get only a size and checksum."""
    file_metadata = {
        "size_bytes": "bigint(octet_length(content))",
        "sha256": "sha2(content, 256)",
    }
    files_df = _with_duplicate_counts(
        parse_files(with_expressions(delivered_df, **file_metadata))
    )

    cases = (
        f"WHEN '{name}' THEN array({sql_literals(SOURCE_TABLES[name])})"
        for name in SOURCE_TABLES
    )
    expected_columns = f"CASE source_table {' '.join(cases)} ELSE array() END"
    metrics = {
        "actual_row_count": "bigint(record_count)",
        "row_count_matches": first_matching_label(
            {
                "not provided": "expected_rows IS NULL",
                "yes": "expected_rows = record_count",
            },
            "no",
        ),
        "column_count": "size(header)",
        "missing_columns": f"array_except({expected_columns}, header)",
        "unexpected_columns": f"array_except(header, {expected_columns})",
        "duplicate_rows_after_first": "bigint(record_count - distinct_records)",
        "rows_in_duplicate_groups": "bigint(records_with_twin)",
        "normalized_duplicate_rows_after_first": "bigint(record_count - distinct_when_stripped)",
    }
    return files_df.select(
        "file_name",
        *file_metadata,
        "expected_rows",
        *aliased_columns(readable=IS_READABLE),
        *aliased_columns(
            **{
                name: f"if({IS_READABLE}, {expr}, NULL)"
                for name, expr in metrics.items()
            }
        ),
    )


@job
def source_file_inventory(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inventory every delivered CSV file."""
    inventory_df = build_inventory(read_documents(spark, source_dir, "extract_files"))
    return save_report(inventory_df, output_dir, "source_inventory")


def _with_duplicate_counts(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file with duplicate counts. Only large, chunked files need a shuffle."""
    stripped_fields = f"transform(fields, field -> {strip_white_space('field')})"
    chunks_df = with_expressions(
        parsed_df,
        texts=f"transform(records, fields -> {_serialize_record('fields')})",
        stripped=f"transform(records, fields -> {_serialize_record(stripped_fields)})",
    )
    is_duplicate = "(text, i) -> text = get(texts, i - 1) OR text = get(texts, i + 1)"
    chunk_metrics = {
        "distinct_records": "size(array_distinct(texts))",
        "records_with_twin": f"size(filter(texts, {is_duplicate}))",
        "distinct_when_stripped": "size(array_distinct(stripped))",
    }
    files_df = with_expressions(
        chunks_df.filter(IS_FIRST_CHUNK), texts="sort_array(texts)"
    )
    large_file_chunks_df = get_large_file_chunks(chunks_df)
    if large_file_chunks_df is None:
        return with_expressions(files_df, **chunk_metrics)

    records_df = large_file_chunks_df.selectExpr(
        "file_name", "inline(arrays_zip(texts, stripped))"
    )
    cross_chunk_metrics = aliased_columns(
        distinct_records="count(*)",
        records_with_twin=total("copies", "copies > 1"),
        distinct_when_stripped="count(DISTINCT stripped)",
    )
    counts_df = broadcast_if_small(
        collapse_duplicates(records_df, "copies")
        .groupBy("file_name")
        .agg(*cross_chunk_metrics)
    )
    file_metrics = {
        name: f"coalesce({name}, {chunk_expr})"
        for name, chunk_expr in chunk_metrics.items()
    }
    return with_expressions(
        files_df.join(counts_df, "file_name", "left"), **file_metrics
    )


def _serialize_record(fields: str) -> str:
    """Serialize a record for comparison. Fields contain no newlines; missing ones equal empty."""
    return rf"trim(TRAILING '\n' FROM array_join({fields}, '\n'))"
