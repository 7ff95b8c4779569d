"""Chunking for delivered files, which are validated as a whole but are heavily skewed in size.

A small file is a single chunk and is parsed within its partition, avoiding a shuffle. A large file
is split into chunks that each repeat its header and are distributed across the cluster.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.functions import first_matching_label, aliased_columns
from tillhouse.functions.csv_text import text_lines
from tillhouse.operators.frames import with_expressions, distribute_rows, union_by_name
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.storage.scratch import checkpoint

LARGE_FILE_BYTES = 2**18
RECORDS_PER_PIECE = 1000

IS_FIRST_CHUNK = "records_before = 0"


def split_into_chunks(delivered_df: DataFrame) -> DataFrame:
    """Return one row per chunk: ``lines``, ``records_before`` and the file's ``record_count``."""
    is_large = f"octet_length(content) > {LARGE_FILE_BYTES}"
    small_files_df = with_expressions(
        _split_lines(delivered_df.filter(f"NOT {is_large}")), records_before="0"
    )
    if delivered_df.filter(is_large).isEmpty():
        return small_files_df

    offsets = f"sequence(0, greatest(record_count - 1, 0), {RECORDS_PER_PIECE})"
    chunk_lines = (
        f"concat(slice(lines, 1, 1), slice(lines, start + 2, {RECORDS_PER_PIECE}))"
    )
    large_file_chunks_df = _split_lines(delivered_df.filter(is_large)).selectExpr(
        "* EXCEPT (lines)",
        f"inline(transform({offsets}, start -> struct(start, {chunk_lines}))) AS (records_before, lines)",
    )
    return union_by_name(
        [
            with_expressions(small_files_df, is_cut="false"),
            with_expressions(
                checkpoint(distribute_rows(large_file_chunks_df)), is_cut="true"
            ),
        ]
    )


def get_large_file_chunks(pieces: DataFrame) -> DataFrame | None:
    """Return the chunks of large files, or ``None`` if there are no large files."""
    return pieces.filter("is_cut") if "is_cut" in pieces.columns else None


def with_file_status(
    pieces: DataFrame,
    name: str,
    error_conditions: Mapping[str, str],
    default: str | None = None,
) -> DataFrame:
    """Label every chunk with the first error condition that matches any chunk of its file."""
    chunk_status = first_matching_label(error_conditions, default)
    large_file_chunks_df = get_large_file_chunks(pieces)
    if large_file_chunks_df is None:
        return with_expressions(pieces, **{name: chunk_status})
    file_status = first_matching_label(
        {
            label: f"bool_or({condition})"
            for label, condition in error_conditions.items()
        }
    )
    file_status_df = broadcast_if_small(
        large_file_chunks_df.groupBy("file_name").agg(
            *aliased_columns(_verdict=file_status)
        )
    )
    joined_df = pieces.join(file_status_df, "file_name", "left")
    return with_expressions(
        joined_df, **{name: f"coalesce(_verdict, {chunk_status})"}
    ).drop("_verdict")


def _split_lines(delivered_df: DataFrame) -> DataFrame:
    lines_df = with_expressions(delivered_df, lines=text_lines("content")).drop(
        "content"
    )
    return with_expressions(lines_df, record_count="greatest(size(lines) - 1, 0)")
