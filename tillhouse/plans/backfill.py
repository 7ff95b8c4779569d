"""Backfill Silver and Gold for every load date, for example after a rule change."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import MONEY_TYPE, money_total
from tillhouse.gold.customers import ProfileSettings
from tillhouse.gold.publish import publish_gold
from tillhouse.gold.tables import GOLD_TABLES
from tillhouse.history.snapshots import History, find_header_conflicts
from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.frames import (
    with_labels,
    create_literal_df,
    create_empty_df,
    union_by_name,
)
from tillhouse.operators.guards import run_checks
from tillhouse.registry import job
from tillhouse.silver.stages import (
    publish_date_dim,
    publish_order_items,
    publish_order_item_options,
)
from tillhouse.sources.control import FAILED, SUCCEEDED
from tillhouse.sources.lake import BRONZE, GOLD, Lake, RunContext, start_run

_GOLD_SUMMARY_INPUT_SCHEMA = (
    f"order_date date, order_revenue {MONEY_TYPE}, lifetime_revenue {MONEY_TYPE}, "
    "clv_tier string, churn_status string, customer_segment string"
)

_GOLD_METRICS = {
    **{f"{table}_rows": f"count_if(table_name = '{table}')" for table in GOLD_TABLES},
    "order_revenue": money_total("order_revenue"),
    "analysis_date": "max(order_date)",
    "vip_customers": "count_if(customer_segment = 'VIP')",
    "at_risk_customers": "count_if(churn_status = 'AT_RISK')",
    "high_tier_revenue": money_total("lifetime_revenue", "clv_tier = 'HIGH'"),
}


def rebuild(lake: Lake, run: RunContext, settings: ProfileSettings) -> None:
    """Rebuild Silver and Gold for one load date, omitting item options if Bronze has none."""
    has_options = lake.has(BRONZE, "order_item_options", run.load_date)
    publish_date_dim(lake, run)
    publish_order_items(lake, run)
    if has_options:
        publish_order_item_options(lake, run)
    publish_gold(lake, run, settings, has_options)


@job
def backfill_lake(
    spark: SparkSession,
    lake_root: str,
    run_id: str | None = None,
    rfm_lookback_days: int = ProfileSettings.rfm_lookback_days,
    spend_period_days: int = ProfileSettings.spend_period_days,
    churn_threshold_days: int = ProfileSettings.churn_threshold_days,
) -> DataFrame:
    """Rebuild Silver and Gold from every Bronze snapshot; failed dates keep their existing Gold."""
    lake, run = start_run(spark, lake_root, run_id=run_id)
    settings = ProfileSettings(
        rfm_lookback_days, spend_period_days, churn_threshold_days
    )

    def backfill_date(load_date: str) -> str:
        succeeded = run_checks(
            lambda: rebuild(lake, replace(run, load_date=load_date), settings)
        )
        return SUCCEEDED if succeeded else FAILED

    statuses = map_concurrently(
        spark, lake.load_dates(BRONZE, "order_items"), backfill_date
    )
    succeeded_dates = [
        load_date for load_date in statuses if statuses[load_date] == SUCCEEDED
    ]
    failed_dates = [
        load_date for load_date in statuses if statuses[load_date] == FAILED
    ]
    status_rows = [
        {"load_date": load_date, "status": status}
        for load_date, status in statuses.items()
    ]
    return (
        create_literal_df(spark, status_rows, "load_date date, status string")
        .join(_count_inconsistent_orders(lake, failed_dates), "load_date", "left")
        .fillna(0)
        .join(_describe_gold(lake, succeeded_dates), "load_date", "left")
    )


def _count_inconsistent_orders(lake: Lake, load_dates: list[str]) -> DataFrame:
    if not load_dates:
        return create_empty_df(lake.spark, "load_date date, inconsistent_orders bigint")
    history = History(lake.read_dates(BRONZE, "order_items", load_dates))
    conflicts_df = find_header_conflicts(history.accepted(), "load_date")
    return conflicts_df.groupBy("load_date").agg(
        *aliased_columns(inconsistent_orders="count(*)")
    )


def _describe_gold(lake: Lake, load_dates: list[str]) -> DataFrame:
    """Compute metrics per load date from the five Gold tables, reading missing columns as null."""
    gold_df = union_by_name(
        with_labels(
            lake.read_dates(GOLD, table, load_dates, _GOLD_SUMMARY_INPUT_SCHEMA),
            table_name=table,
        )
        for table in GOLD_TABLES
    )
    return gold_df.groupBy("load_date").agg(*aliased_columns(**_GOLD_METRICS))
