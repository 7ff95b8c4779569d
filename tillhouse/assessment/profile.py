"""Column-level completeness and uniqueness profiling, and table fingerprints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import precise_percent, total
from tillhouse.functions.text import strip_white_space
from tillhouse.operators.frames import (
    with_expressions,
    with_labels,
    create_literal_df,
    union_by_name,
)
from tillhouse.registry import job
from tillhouse.sources.csv_files import save_report
from tillhouse.sources.schemas import EXTRACT_TABLES
from tillhouse.sources.tables import read_table

SAMPLE_COUNT = 3
SAMPLE_LENGTH = 80

_COLUMN_KEY = ["table_name", "column_name"]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of exact metrics per column of the given all-string tables.

    Columns are unpivoted and counted by value, so they all share one shuffle, and partial
    aggregation reduces a skewed value to one row per task.
    """
    spark = next(iter(tables.values())).sparkSession
    unpivoted_df = union_by_name(
        with_labels(df.unpivot([], df.columns, "column_name", "cell"), table_name=table)
        for table, df in tables.items()
    )
    value_counts_df = unpivoted_df.groupBy(
        *_COLUMN_KEY, *aliased_columns(value=strip_white_space("cell"))
    ).agg(*aliased_columns(copies="count(*)"))

    column_keys = [
        {"table_name": table, "column_name": name}
        for table in tables
        for name in tables[table].columns
    ]
    all_columns_df = create_literal_df(
        spark, column_keys, "table_name string, column_name string"
    )
    row_count = total("copies")
    non_null_count = total("copies", "value <> ''")
    distinct_count = "count_if(value <> '')"
    metrics = aliased_columns(
        row_count=row_count,
        raw_null_count=total("copies", "value IS NULL"),
        whitespace_only_count=total("copies", "value = ''"),
        normalized_null_count=f"{row_count} - {non_null_count}",
        non_null_count=non_null_count,
        distinct_non_null=distinct_count,
        null_percent=precise_percent(f"{row_count} - {non_null_count}", row_count),
        uniqueness_percent=precise_percent(distinct_count, non_null_count),
        complete_and_unique=f"{row_count} > 0 AND {row_count} = {distinct_count}",
        sample_values="sort_array(collect_list(sample))",
    )
    return (
        union_by_name(
            [value_counts_df, _most_frequent_values(value_counts_df), all_columns_df]
        )
        .groupBy(*_COLUMN_KEY)
        .agg(*metrics)
    )


def compute_fingerprint(df: DataFrame) -> DataFrame:
    """Return the row count and the sum of row hashes, independent of row order and file layout.

    Each value is length-prefixed, so shifting text between adjacent columns changes the hash.
    Fingerprints are additive: those of a table's partitions sum to that of the whole table.
    """
    encoded_values = (
        f"coalesce(concat(octet_length({c}), ':', {c}), '-')" for c in df.columns
    )
    row_hash = f"bigint(conv(left(sha2(concat({', '.join(encoded_values)}), 256), 15), 16, 10))"
    hash_sum = total(f"CAST({row_hash} AS decimal(38,0))")
    return df.agg(*aliased_columns(row_count="count(*)", fingerprint=hash_sum))


@job
def source_column_profile(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of the text extracts for completeness and uniqueness."""
    tables = {name: read_table(spark, source_dir, name) for name in EXTRACT_TABLES}
    return save_report(
        profile_columns(tables), output_dir, "column_profile", order=_COLUMN_KEY
    )


@job
def table_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint each text extract, so that two deliveries can be compared."""
    return union_by_name(
        with_labels(
            compute_fingerprint(read_table(spark, source_dir, name)), table_name=name
        )
        for name in EXTRACT_TABLES
    )


def _most_frequent_values(value_counts_df: DataFrame) -> DataFrame:
    """Return each column's most frequent values. Each task keeps its top N before the shuffle."""
    order_by = "(value <> '') DESC NULLS LAST, copies DESC, value"
    rank = (
        f"row_number() OVER (PARTITION BY {', '.join(_COLUMN_KEY)} ORDER BY {order_by})"
    )
    top_values_df = with_expressions(value_counts_df, place=rank).filter(
        f"place <= {SAMPLE_COUNT}"
    )
    return top_values_df.select(
        *_COLUMN_KEY,
        *aliased_columns(sample=f"left(nullif(value, ''), {SAMPLE_LENGTH})"),
    )
