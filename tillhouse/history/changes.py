"""Detect line-level changes and monthly revenue restatements between consecutive snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    all_matching_labels,
    first_matching_label,
    aliased_columns,
)
from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.numbers import cast_money, money_total
from tillhouse.history.snapshots import History
from tillhouse.operators.frames import with_expressions
from tillhouse.registry import job
from tillhouse.silver.lines import ORDER_DATE
from tillhouse.sources.schemas import ORDER_ITEMS

LINE_VALUE_COLUMNS = tuple(name for name in ORDER_ITEMS if name != "lineitem_id")


def detect_line_changes(history: History) -> DataFrame:
    """Return the inserted, updated and deleted lines for every snapshot after the first.

    Each accepted line is compared with the same id in the previous and next snapshots. An id is
    accepted at most once per snapshot, so a window partition has at most one row per load date.
    """
    window = "OVER (PARTITION BY lineitem_id ORDER BY load_date)"
    lines = with_expressions(
        history.accepted(), earlier=history.neighbour(-1), later=history.neighbour(1)
    )
    compared = with_expressions(
        lines,
        is_new=f"NOT (lag(load_date) {window} <=> earlier)",
        vanishes=f"NOT (lead(load_date) {window} <=> later)",
        old_price=f"lag(item_price) {window}",
        changed=all_matching_labels(
            {c: f"NOT ({c} <=> lag({c}) {window})" for c in LINE_VALUE_COLUMNS}
        ),
    )
    upsert_type = first_matching_label(
        {"INSERTED": "is_new", "UPDATED": "earlier IS NOT NULL AND size(changed) > 0"}
    )
    events = compared.selectExpr(
        "lineitem_id",
        f"""stack(
            2,
            load_date, earlier, {upsert_type}, {cast_money("item_price - if(is_new, 0, old_price)")},
            later, load_date, if(vanishes, 'DELETED', NULL), {cast_money("-item_price")}
        ) AS (changed_on, previous_load_date, change_type, item_price_change)""",
        "changed",
    )
    return events.filter("change_type IS NOT NULL").selectExpr(
        "changed_on AS load_date",
        "lineitem_id",
        "previous_load_date",
        "change_type",
        "if(change_type = 'UPDATED', changed, array()) AS changed_columns",
        "item_price_change",
    )


def compute_monthly_restatements(history: History) -> DataFrame:
    """Compare monthly item revenue in each snapshot with the previous snapshot.

    Orders dated on or after the previous load date are new business and are excluded.
    """
    stacked_prices = history.accepted().selectExpr(
        f"{ORDER_DATE} AS order_date",
        f"""stack(
            2,
            load_date, {history.neighbour(-1)}, NULL, item_price,
            {history.neighbour(1)}, load_date, item_price, NULL
        ) AS (later, earlier, old_price, new_price)""",
    )
    month = truncate_to_month("order_date")
    group_keys = aliased_columns(
        load_date="later", order_month=month, previous_load_date="earlier"
    )
    old_revenue = money_total("old_price")
    new_revenue = money_total("new_price")
    aggregations = aliased_columns(
        previous_line_count="count(old_price)",
        line_count="count(new_price)",
        previous_item_revenue=old_revenue,
        item_revenue=new_revenue,
        revenue_change=cast_money(f"{new_revenue} - {old_revenue}"),
    )
    return (
        stacked_prices.filter("later IS NOT NULL AND order_date < earlier")
        .groupBy(*group_keys)
        .agg(*aggregations)
    )


@job
def snapshot_line_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive inserted, updated and deleted order lines from consecutive full snapshots."""
    return detect_line_changes(History.read(spark, source_dir))


@job
def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show how late, corrected and removed lines changed the revenue of past months."""
    return compute_monthly_restatements(History.read(spark, source_dir))
