"""Candidate key checks, foreign key checks and violation counts for the text extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.assessment.dates import calendar_days, parse_order_dates
from tillhouse.assessment.extracts import DATES, LINES, OPTIONS, read_stripped
from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import precise_percent, total
from tillhouse.operators.frames import with_labels, union_by_name
from tillhouse.operators.keys import key_not_null_expr, compute_foreign_key_stats
from tillhouse.operators.repeats import collapse_duplicates
from tillhouse.registry import job
from tillhouse.silver.options import LINE_KEY
from tillhouse.sources.csv_files import save_report
from tillhouse.sources.schemas import ORDER_ITEM_OPTIONS

CANDIDATE_KEYS = {
    LINES: {"lineitem_id": ["lineitem_id"], "order_id_and_lineitem_id": LINE_KEY},
    OPTIONS: {
        "order_id_and_lineitem_id": LINE_KEY,
        "order_lineitem_group_and_option": [
            *LINE_KEY,
            "option_group_name",
            "option_name",
        ],
        "all_source_columns": list(ORDER_ITEM_OPTIONS),
    },
    DATES: {"date_key": ["date_key"]},
}


def check_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row of completeness and uniqueness metrics for a candidate key."""
    is_complete = key_not_null_expr(key_cols)
    return collapse_duplicates(df.selectExpr(*key_cols), "copies").agg(
        *aliased_columns(
            row_count=total("copies"),
            rows_with_missing_key=total("copies", f"NOT {is_complete}"),
            complete_key_rows=total("copies", is_complete),
            distinct_key_combinations=f"count_if({is_complete})",
            duplicate_rows_after_first=total("copies - 1", is_complete),
            rows_in_duplicate_groups=total("copies", f"{is_complete} AND copies > 1"),
            complete_and_unique=f"bool_and({is_complete} AND copies = 1) IS TRUE",
        )
    )


def check_relationship(
    child_df: DataFrame, parent_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row of referential integrity metrics, unaffected by duplicate parent keys."""
    complete_count = total("child_rows", key_not_null_expr(key_cols))
    matched_count = total("child_rows", "has_parent")
    return compute_foreign_key_stats(child_df, parent_df, key_cols).agg(
        *aliased_columns(
            child_row_count=total("child_rows"),
            child_rows_with_missing_key=f"{total('child_rows')} - {complete_count}",
            complete_child_rows=complete_count,
            parent_distinct_keys="count_if(has_parent)",
            matched_child_rows=matched_count,
            unmatched_child_rows=f"{complete_count} - {matched_count}",
            match_rate_percent=precise_percent(matched_count, complete_count),
        )
    )


def count_key_exceptions(lines_df: DataFrame, options_df: DataFrame) -> DataFrame:
    """Return one row counting lines with a missing ID and options with no parent line.

    The tables are unioned and aggregated by line and then by order, which avoids a join.
    """
    combined_df = union_by_name(
        [
            collapse_duplicates(options_df, "copies").selectExpr(*LINE_KEY, "copies"),
            lines_df.selectExpr(*LINE_KEY, "true AS is_line"),
        ]
    )
    line_stats_df = combined_df.groupBy(*LINE_KEY).agg(
        *aliased_columns(
            lines="count(is_line)", options=total("copies"), kinds="count(copies)"
        )
    )
    is_orphan = f"options > 0 AND NOT (lines > 0 AND {key_not_null_expr(LINE_KEY)})"
    order_stats_df = line_stats_df.groupBy("order_id").agg(
        *aliased_columns(
            is_known="order_id IS NOT NULL AND sum(lines) > 0",
            without_id=total("lines", "lineitem_id IS NULL"),
            orphans=total("options", is_orphan),
            orphan_pairs=f"count_if({is_orphan})",
            orphan_repeats=total("options - kinds", is_orphan),
        )
    )
    return order_stats_df.agg(
        *aliased_columns(
            rows_missing_lineitem_id=total("without_id"),
            orphan_option_rows=total("orphans"),
            distinct_missing_order_ids="count_if(orphans > 0 AND order_id IS NOT NULL)",
            distinct_orphan_pairs=total("orphan_pairs"),
            duplicate_orphan_rows_after_first=total("orphan_repeats"),
            same_rows_fail_both_checks="count_if(orphans > 0 AND is_known) = 0",
        )
    )


@job
def source_key_checks(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the candidate keys of the text extracts for completeness and uniqueness."""
    tables = {
        table: read_stripped(spark, source_dir, table) for table in CANDIDATE_KEYS
    }
    checks_df = union_by_name(
        with_labels(
            check_key(tables[table], key_cols), table_name=table, candidate_name=name
        )
        for table, candidates in CANDIDATE_KEYS.items()
        for name, key_cols in candidates.items()
    )
    return save_report(
        checks_df, output_dir, "key_checks", order=["table_name", "candidate_name"]
    )


@job
def source_relationship_checks(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check referential integrity from options to orders and lines, and from lines to dates."""
    lines_df, options_df, date_dim_df = (
        read_stripped(spark, source_dir, t) for t in (LINES, OPTIONS, DATES)
    )
    relationships = {
        "option_order_to_order": (options_df, lines_df, ["order_id"]),
        "option_lineitem_to_order_lineitem": (options_df, lines_df, LINE_KEY),
        "order_date_to_date_dimension": (
            parse_order_dates(lines_df),
            calendar_days(date_dim_df),
            ["day"],
        ),
    }
    checks_df = union_by_name(
        with_labels(check_relationship(*args), relationship_name=name)
        for name, args in relationships.items()
    )
    return save_report(
        checks_df, output_dir, "relationship_checks", order=["relationship_name"]
    )


@job
def source_exception_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize missing line IDs and orphaned options in the text extracts."""
    lines_df, options_df = (
        read_stripped(spark, source_dir, table) for table in (LINES, OPTIONS)
    )
    return save_report(
        count_key_exceptions(lines_df, options_df), output_dir, "exception_summary"
    )
