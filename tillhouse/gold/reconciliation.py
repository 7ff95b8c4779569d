"""Computes row count and revenue control totals independently from each stored Gold table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import money_total
from tillhouse.gold.customers import IS_CUSTOMER
from tillhouse.gold.tables import (
    GOLD_TABLES,
    Snapshot,
    read_snapshot,
    create_scratch_gold_lake,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.registry import job
from tillhouse.sources.lake import TRIAL_LOAD_DATE

_EXTRA_COLUMNS = {
    "fact_order_line": ("item_revenue", "option_revenue", "option_row_count"),
    "fact_order": (f"{IS_CUSTOMER} AS is_identified_order",),
}


def union_revenue_rows(snapshot: Snapshot) -> DataFrame:
    """Union all Gold tables, projecting each row's ``table_name`` and ``revenue``."""
    return union_by_name(
        snapshot[table].selectExpr(
            f"'{table}' AS table_name",
            f"{revenue} AS revenue",
            *_EXTRA_COLUMNS.get(table, ()),
        )
        for table, revenue in GOLD_TABLES.items()
    )


def compute_control_totals(snapshot: Snapshot, /, **extra_measures: str) -> DataFrame:
    """Return one row of the counts and revenue totals used to reconcile the tables."""
    is_line, is_order, is_daily_clv, is_profile, is_daily_sales = (
        f"table_name = '{table}'" for table in GOLD_TABLES
    )
    return union_revenue_rows(snapshot).agg(
        *aliased_columns(
            fact_order_line_rows=f"count_if({is_line})",
            fact_order_rows=f"count_if({is_order})",
            identified_order_rows="count_if(is_identified_order)",
            customer_daily_clv_rows=f"count_if({is_daily_clv})",
            customer_profile_rows=f"count_if({is_profile})",
            daily_sales_rows=f"count_if({is_daily_sales})",
            item_revenue=money_total("item_revenue"),
            option_revenue=money_total("option_revenue"),
            line_revenue=money_total("revenue", is_line),
            order_revenue=money_total("revenue", is_order),
            identified_order_revenue=money_total("revenue", "is_identified_order"),
            customer_lifetime_revenue=money_total("revenue", is_profile),
            daily_sales_revenue=money_total("revenue", is_daily_sales),
            **extra_measures,
        )
    )


@job
def gold_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a Gold snapshot, then compute row counts and revenue totals from the stored tables."""
    return compute_control_totals(
        read_snapshot(create_scratch_gold_lake(spark, source_dir), TRIAL_LOAD_DATE)
    )
