"""Cleaning and data quality rules for order line options.

Options have no primary key, and a duplicate row may be a legitimate extra portion. Duplicates are
therefore kept, numbered and flagged. Identical rows are validated once, as a group.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.bronze.ingest import LINEAGE
from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import PRICE_TYPE, total
from tillhouse.functions.text import cleaned
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.joins import broadcast_if_small, with_membership
from tillhouse.operators.keys import compute_foreign_key_stats
from tillhouse.operators.repeats import collapse_duplicates, expand_duplicates
from tillhouse.operators.rules import (
    REASON_CODES,
    STATUS,
    passes_rules_expr,
    flag,
    validate,
    exclude_rules,
)
from tillhouse.sources.schemas import ORDER_ITEM_OPTIONS, get_string_columns
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import observe

LINE_KEY = ["lineitem_id", "order_id"]
GROUP_SIZE = "_source_repeat_group_size"
OCCURRENCE = "_source_repeat_occurrence_number"

OPTION_REASONS = {
    "MISSING_ORDER_ID": "order_id IS NULL",
    "MISSING_LINEITEM_ID": "lineitem_id IS NULL",
    "MISSING_OPTION_GROUP_NAME": "option_group_name IS NULL",
    "MISSING_OPTION_NAME": "option_name IS NULL",
    "MISSING_OR_INVALID_OPTION_PRICE": "option_price IS NULL",
    "NEGATIVE_OPTION_PRICE": "option_price < 0",
    "MISSING_OR_INVALID_OPTION_QUANTITY": "option_quantity IS NULL",
    "NON_POSITIVE_OPTION_QUANTITY": "option_quantity <= 0",
    "ORPHAN_ORDER_ID": "_order_is_unknown",
    "ORPHAN_ORDER_LINEITEM": "_line_is_unknown",
}

# Rules that can be evaluated on a single row.
ROW_LEVEL_OPTION_REASONS = exclude_rules(
    OPTION_REASONS, "ORPHAN_ORDER_ID", "ORPHAN_ORDER_LINEITEM"
)

OPTION_FLAGS = {"REPEATED_SOURCE_OCCURRENCE": f"{OCCURRENCE} > 1"}


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Unmatched order and line keys referenced by options, and metrics collected during the check."""

    unknown_orders: DataFrame
    unknown_lines: DataFrame
    order_count: int
    line_count: int
    most_options_per_line: int


def clean_options(df: DataFrame) -> DataFrame:
    """Trim strings, convert empty strings to null and widen the price type."""
    column_exprs = {
        name: cleaned(name) for name in get_string_columns(ORDER_ITEM_OPTIONS)
    }
    return with_expressions(
        df, **column_exprs, option_price=f"CAST(option_price AS {PRICE_TYPE})"
    )


def check_foreign_keys(
    options: DataFrame, accepted_lines: DataFrame
) -> ForeignKeyCheck:
    """Check both foreign keys of the cleaned options, scanning each DataFrame once.

    Only unmatched keys are kept, as there are far fewer of them than parent keys. A row with a null
    line id represents the order-level key.
    """
    key_stats = compute_foreign_key_stats(options, accepted_lines, LINE_KEY).filter(
        "order_id IS NOT NULL"
    )
    line_ids_expr = "array_distinct(array(NULL, if(has_parent, NULL, lineitem_id)))"
    grouped = with_expressions(
        key_stats, lineitem_id=f"explode({line_ids_expr})"
    ).groupBy(*LINE_KEY)
    key_counts, observation = observe(
        grouped.agg(
            *aliased_columns(lines="count_if(has_parent)", options="max(child_rows)")
        ),
        order_count="count_if(lines > 0)",
        line_count=total("lines"),
        most_options_per_line="coalesce(max(options), 0)",
    )
    unmatched_keys = broadcast_if_small(
        key_counts.filter("lines = 0").select(*LINE_KEY)
    )
    unmatched_orders = unmatched_keys.filter("lineitem_id IS NULL").select("order_id")
    return ForeignKeyCheck(
        unmatched_orders,
        unmatched_keys.filter("lineitem_id IS NOT NULL"),
        **observation.get,
    )


def validate_option_groups(options: DataFrame, fk_check: ForeignKeyCheck) -> DataFrame:
    """Return one row per group of identical options, with its size, reason codes and status.

    Columns other than the six source columns must be constant, as lineage is within a snapshot. The
    lineage columns are wider than the option data, so they are dropped for grouping and then restored.
    """
    lineage = options.select([name for name in options.columns if name in LINEAGE])
    groups = collapse_duplicates(options.drop(*LINEAGE), GROUP_SIZE)
    groups = with_membership(groups, fk_check.unknown_orders, "_order_is_unknown")
    groups = with_membership(groups, fk_check.unknown_lines, "_line_is_unknown")
    validated = validate(groups, OPTION_REASONS).withColumns(
        _first_row_as_literals(lineage)
    )
    return validated.select(*options.columns, GROUP_SIZE, REASON_CODES, STATUS)


def validate_options(options: DataFrame, fk_check: ForeignKeyCheck) -> DataFrame:
    """Return every cleaned option with its duplicate occurrence number, quality codes and status."""
    groups = validate_option_groups(options, fk_check)
    expanded = expand_duplicates(
        groups, GROUP_SIZE, OCCURRENCE, fk_check.most_options_per_line
    )
    return flag(
        with_expressions(expanded, **{OCCURRENCE: f"int({OCCURRENCE})"}), OPTION_FLAGS
    )


def filter_valid_options(options: DataFrame) -> DataFrame:
    """Return cleaned options that pass the row-level rules. Join to lines to exclude orphans."""
    return options.filter(passes_rules_expr(ROW_LEVEL_OPTION_REASONS))


def filter_accepted_options(options: DataFrame, fk_check: ForeignKeyCheck) -> DataFrame:
    """Return cleaned options that :func:`validate_options` accepts, without codes or occurrence numbers."""
    return filter_valid_options(options).join(
        fk_check.unknown_lines, LINE_KEY, "left_anti"
    )


def count_duplicates_and_orphans(
    groups: DataFrame, fk_check: ForeignKeyCheck
) -> DataFrame:
    """Return a single row of duplicate and orphan metrics, given one validated row per option group."""
    is_duplicate = f"{GROUP_SIZE} > 1"
    is_orphan = f"array_contains({REASON_CODES}, 'ORPHAN_ORDER_LINEITEM')"
    return groups.filter(f"{is_duplicate} OR {is_orphan}").agg(
        *aliased_columns(
            repeated_groups=f"count_if({is_duplicate})",
            rows_in_repeated_groups=total(GROUP_SIZE, is_duplicate),
            repeated_rows_after_first=total(f"{GROUP_SIZE} - 1"),
            maximum_repeat_group_size=f"coalesce(max({GROUP_SIZE}), 1)",
            orphan_rows=total(GROUP_SIZE, is_orphan),
            distinct_orphan_order_ids=f"count(DISTINCT if({is_orphan}, order_id, NULL))",
            distinct_orphan_pairs=f"count(DISTINCT if({is_orphan}, order_id, NULL), lineitem_id)",
            parent_order_count=f"{fk_check.order_count}L",
            parent_pair_count=f"{fk_check.line_count}L",
        )
    )


def read_clean_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and clean all options in a source directory."""
    return clean_options(read_table(spark, source_dir, "order_item_options"))


def _first_row_as_literals(df: DataFrame) -> dict[str, Column]:
    first_row = df.first() if df.columns else None
    return {
        name: lit(first_row and first_row[name]).cast(dtype)
        for name, dtype in df.dtypes
    }
