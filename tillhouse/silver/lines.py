"""Cleaning and data quality rules for order lines.

For DataFrames with multiple snapshots, pass the columns that identify a snapshot as
``snapshot_columns``. A line id only has to be unique within its snapshot.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.numbers import PRICE_TYPE
from tillhouse.functions.text import cleaned
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.joins import broadcast_stored_if_small, with_membership
from tillhouse.operators.keys import filter_unique_valid_rows, with_duplicate_flag
from tillhouse.operators.rules import passes_rules_expr, flag, validate, exclude_rules
from tillhouse.sources.schemas import ORDER_ITEMS, get_string_columns
from tillhouse.sources.tables import read_table

ORDER_DATE = "date(creation_time_utc)"

LINE_REASONS = {
    "MISSING_APP_NAME": "app_name IS NULL",
    "MISSING_RESTAURANT_ID": "restaurant_id IS NULL",
    "MISSING_OR_INVALID_CREATION_TIME_UTC": "creation_time_utc IS NULL",
    "MISSING_ORDER_ID": "order_id IS NULL",
    "MISSING_OR_INVALID_IS_LOYALTY": "is_loyalty IS NULL",
    "MISSING_CURRENCY": "currency IS NULL",
    "MISSING_LINEITEM_ID": "lineitem_id IS NULL",
    "DUPLICATE_LINEITEM_ID": "_is_repeated",
    "MISSING_ITEM_CATEGORY": "item_category IS NULL",
    "MISSING_ITEM_NAME": "item_name IS NULL",
    "MISSING_OR_INVALID_ITEM_PRICE": "item_price IS NULL",
    "NEGATIVE_ITEM_PRICE": "item_price < 0",
    "MISSING_OR_INVALID_ITEM_QUANTITY": "item_quantity IS NULL",
    "NON_POSITIVE_ITEM_QUANTITY": "item_quantity <= 0",
}

# Rules that can be evaluated on a single row.
ROW_LEVEL_LINE_REASONS = exclude_rules(LINE_REASONS, "DUPLICATE_LINEITEM_ID")

LINE_FLAGS = {
    "MISSING_USER_ID": "user_id IS NULL",
    "MISSING_PRINTED_CARD_NUMBER": "printed_card_number IS NULL",
    "DATE_OUTSIDE_SUPPLIED_DIMENSION": "_order_date IS NOT NULL AND NOT _date_dimension_match",
    "DEVELOPMENT_APP": "contains(lower(app_name), 'development')",
}


def clean_lines(df: DataFrame) -> DataFrame:
    """Trim strings, convert empty strings to null, uppercase the currency and widen the price type."""
    column_exprs = {name: cleaned(name) for name in get_string_columns(ORDER_ITEMS)}
    column_exprs["currency"] = f"upper({column_exprs['currency']})"
    return with_expressions(
        df, **column_exprs, item_price=f"CAST(item_price AS {PRICE_TYPE})"
    )


def validate_lines(lines: DataFrame, *snapshot_columns: str) -> DataFrame:
    """Add reason codes and a status to cleaned lines. All rows that share a line id are quarantined."""
    flagged = with_duplicate_flag(
        lines, [*snapshot_columns, "lineitem_id"], "_is_repeated"
    )
    return validate(flagged, LINE_REASONS).drop("_is_repeated")


def flag_lines(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the order date, whether it exists in the accepted ``dates``, and the warning flags."""
    date_keys = broadcast_stored_if_small(dates.selectExpr("date_key AS _order_date"))
    enriched = with_membership(
        with_expressions(lines, _order_date=ORDER_DATE),
        date_keys,
        "_date_dimension_match",
    )
    return flag(enriched, LINE_FLAGS)


def filter_accepted_lines(
    lines: DataFrame, *snapshot_columns: str, in_place: bool = False
) -> DataFrame:
    """Return the cleaned lines that :func:`validate_lines` accepts, more cheaply and without codes."""
    return filter_unique_valid_rows(
        lines,
        ["lineitem_id", *snapshot_columns],
        passes_rules_expr(ROW_LEVEL_LINE_REASONS),
        in_place,
    )


def read_clean_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and clean all order lines in a source directory."""
    return clean_lines(read_table(spark, source_dir, "order_items"))


def read_accepted_lines(
    spark: SparkSession, source_dir: str, in_place: bool = False
) -> DataFrame:
    """Read a source directory's accepted order lines. Set ``in_place`` if the job stores them in full."""
    return filter_accepted_lines(read_clean_lines(spark, source_dir), in_place=in_place)
