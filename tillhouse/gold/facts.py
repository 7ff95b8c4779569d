"""Order line and order fact tables. Calendar columns are added last, after the shuffles."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import all_matching_labels, aliased_columns
from tillhouse.functions.dates import calendar_fields
from tillhouse.functions.numbers import cast_money, subtotal
from tillhouse.gold.pricing import option_totals, read_priced_lines
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.joins import broadcast_stored_if_small
from tillhouse.operators.rules import FLAG_CODES, flag
from tillhouse.registry import job
from tillhouse.silver.dates import read_accepted_dates
from tillhouse.silver.lines import LINE_FLAGS, ORDER_DATE, read_accepted_lines
from tillhouse.silver.options import LINE_KEY
from tillhouse.sources.tables import read_gold

# Columns that should be consistent across all lines of an order.
ORDER_HEADER_COLUMNS = (
    "app_name",
    "restaurant_id",
    "creation_time_utc",
    "user_id",
    "is_loyalty",
    "currency",
)

# Aggregates over an order's lines. Comparing min with max avoids distinct counts.
HEADER_CONFLICTS = {
    "conflicting_columns": all_matching_labels(
        {name: f"min({name}) <> max({name})" for name in ORDER_HEADER_COLUMNS}
    ),
    "mixed_missing_user": "count(user_id) NOT IN (0, count(*))",
}
HAS_HEADER_CONFLICT = "size(conflicting_columns) > 0 OR mixed_missing_user"

_HEADER_COLUMNS_WITH_DATE = (
    *ORDER_HEADER_COLUMNS[:3],
    "order_date",
    *ORDER_HEADER_COLUMNS[3:],
)
_DATE_PARTS = {
    f"order_{name}": value for name, value in calendar_fields("order_date").items()
}
_OPTION_COUNTS = (
    "option_quantity",
    "option_row_count",
    "repeated_option_occurrence_count",
)
_HAS_REPEATED_OPTIONS = "repeated_option_occurrence_count > 0 AS has_repeated_options"

CALENDAR_COLUMNS = (*_DATE_PARTS, "date_dimension_match", "is_holiday", "holiday_name")


def aggregate_orders(lines: DataFrame, /, **measures: str) -> DataFrame:
    """Aggregate lines to one row per order with its header, date and the given measures.

    If lines conflict, a header column takes its minimum non-null value, so that the result
    never depends on row order.
    """
    header_aggs = {name: f"min({name})" for name in ORDER_HEADER_COLUMNS}
    orders = lines.groupBy("order_id").agg(*aliased_columns(**header_aggs, **measures))
    return with_expressions(orders, order_date=ORDER_DATE)


def compute_order_totals(
    priced_lines: DataFrame, /, **extra_measures: str
) -> DataFrame:
    """Sum revenue and any available quantity and count columns per order."""
    count_columns = (
        name
        for name in ("item_quantity", *_OPTION_COUNTS)
        if name in priced_lines.columns
    )
    return aggregate_orders(
        priced_lines,
        item_revenue=subtotal("item_revenue"),
        option_revenue=subtotal("option_revenue"),
        order_revenue=subtotal("line_revenue"),
        line_count="count(*)",
        **{name: f"sum({name})" for name in count_columns},
        **extra_measures,
    )


def with_calendar(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Add calendar columns for ``order_date``. Dates missing from ``dates`` are non-holidays."""
    holidays = dates.selectExpr("date_key AS order_date", "is_holiday", "holiday_name")
    return with_expressions(
        df.join(broadcast_stored_if_small(holidays), "order_date", "left"),
        **_DATE_PARTS,
        date_dimension_match="is_holiday IS NOT NULL",
        is_holiday="is_holiday IS TRUE",
    )


def build_line_fact(priced_lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Build ``fact_order_line``, adding the Silver quality flags if the input lacks them."""
    lines = with_calendar(priced_lines, dates)
    if FLAG_CODES not in lines.columns:
        silver_aliases = {
            f"_{name}": name for name in ("order_date", "date_dimension_match")
        }
        lines = flag(with_expressions(lines, **silver_aliases), LINE_FLAGS)
    return lines.selectExpr(
        *LINE_KEY,
        "app_name",
        "restaurant_id",
        "creation_time_utc",
        "order_date",
        "user_id",
        "printed_card_number",
        "is_loyalty",
        "currency",
        "item_category",
        "item_name",
        _as_money("item_revenue"),
        "bigint(item_quantity) AS item_quantity",
        _as_money("option_revenue"),
        *_OPTION_COUNTS,
        _HAS_REPEATED_OPTIONS,
        _as_money("line_revenue"),
        "date_dimension_match",
        f"{FLAG_CODES} AS silver_quality_flag_codes",
        *_DATE_PARTS,
        "is_holiday",
        "holiday_name",
    )


def build_order_fact(
    orders: DataFrame, dates: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build ``fact_order`` from :func:`compute_order_totals`, appending any ``extra_columns``."""
    return with_calendar(orders, dates).selectExpr(
        "order_id",
        *_HEADER_COLUMNS_WITH_DATE,
        *CALENDAR_COLUMNS,
        *map(_as_money, ("item_revenue", "option_revenue", "order_revenue")),
        "line_count",
        "item_quantity",
        *_OPTION_COUNTS,
        _HAS_REPEATED_OPTIONS,
        "user_id IS NOT NULL AS has_identified_customer",
        *extra_columns,
    )


def read_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read a lake's ``fact_order``, or derive it without calendar columns and option counts."""
    stored_df = read_gold(spark, source_dir, "fact_order")
    return stored_df or compute_order_totals(read_priced_lines(spark, source_dir))


def read_unpriced_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read like :func:`read_line_fact`, skipping the options join for reports without amounts."""
    return read_gold(spark, source_dir, "fact_order_line") or read_accepted_lines(
        spark, source_dir
    )


def read_line_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read a lake's ``fact_order_line``, or derive priced lines from a source directory."""
    return read_gold(spark, source_dir, "fact_order_line") or read_priced_lines(
        spark, source_dir
    )


@job
def gold_fact_order_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every accepted line with its option totals, revenue, calendar fields and holiday."""
    lines = read_priced_lines(spark, source_dir, option_totals)
    return build_line_fact(lines, read_accepted_dates(spark, source_dir))


@job
def gold_fact_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every order with its header, calendar fields, revenue and counts."""
    orders = compute_order_totals(read_priced_lines(spark, source_dir, option_totals))
    return build_order_fact(orders, read_accepted_dates(spark, source_dir))


def _as_money(column: str) -> str:
    return f"{cast_money(column)} AS {column}"
