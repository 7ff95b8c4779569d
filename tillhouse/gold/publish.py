"""The Gold stage: builds the five tables in staging, reconciles them, and publishes all or none."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import MONEY_TYPE, money_total
from tillhouse.gold.customers import ProfileSettings
from tillhouse.gold.facts import HAS_HEADER_CONFLICT, HEADER_CONFLICTS, aggregate_orders
from tillhouse.gold.pricing import option_totals, price_by_order
from tillhouse.gold.reconciliation import compute_control_totals, union_revenue_rows
from tillhouse.gold.tables import GOLD_TABLES, build_gold, read_snapshot
from tillhouse.operators.concurrency import map_concurrently, run_concurrently
from tillhouse.operators.frames import (
    with_labels,
    create_literal_df,
    create_empty_df,
    union_by_name,
)
from tillhouse.operators.guards import run_checks, require, require_all, require_columns
from tillhouse.operators.rules import FLAG_CODES
from tillhouse.registry import job
from tillhouse.silver.dates import read_accepted_dates
from tillhouse.silver.lines import flag_lines, read_accepted_lines
from tillhouse.silver.options import (
    filter_accepted_options,
    check_foreign_keys,
    read_clean_options,
)
from tillhouse.sources.control import (
    FAILED,
    SUCCEEDED,
    ControlDocument,
    StageTracker,
    read_completed_snapshot,
)
from tillhouse.sources.lake import CODECS, GOLD, SILVER, Lake, RunContext, start_run
from tillhouse.sources.schemas import ORDER_ITEM_OPTIONS, ORDER_ITEMS, to_ddl
from tillhouse.storage import files
from tillhouse.storage.buckets import BucketSpec
from tillhouse.storage.scratch import materialize_parquet
from tillhouse.storage.tuning import stage_settings

_REQUIRED_COLUMNS = {
    "date_dim": ("date_key", "is_holiday", "holiday_name"),
    "order_items": (*ORDER_ITEMS, FLAG_CODES),
    "order_item_options": tuple(ORDER_ITEM_OPTIONS),
}


def publish_gold(
    lake: Lake,
    run: RunContext,
    settings: ProfileSettings = ProfileSettings(),
    has_options: bool = True,
) -> ControlDocument:
    """Build the run's Gold snapshot from Silver and publish it only if all checks pass.

    If the source has no options table, all option measures are 0.
    """
    spark = lake.spark
    audit_columns = {
        "_gold_run_id": lit(run.run_id),
        "_gold_processed_at_utc": lit(run.started_at),
    }
    required_tables = [
        table
        for table in _REQUIRED_COLUMNS
        if has_options or table != "order_item_options"
    ]

    def read_silver(table: str) -> DataFrame:
        if table not in required_tables:
            return create_empty_df(spark, to_ddl(ORDER_ITEM_OPTIONS))
        df = read_completed_snapshot(lake, SILVER, table, run.load_date)
        return require_columns(df, _REQUIRED_COLUMNS[table], f"Silver {table}")

    with StageTracker(lake, GOLD, run) as tracker, lake.staging() as staging_dir:
        silver = map_concurrently(spark, _REQUIRED_COLUMNS, read_silver)
        input_counts = map_concurrently(
            spark, silver, lambda table: silver[table].count()
        )
        require(
            all(map(input_counts.get, required_tables)),
            f"a Silver input has no rows: {input_counts}",
        )

        def stage_table(
            name: str, df: DataFrame, bucket_spec: BucketSpec | None
        ) -> DataFrame:
            output_df = df.withColumns(audit_columns)
            path = files.join(staging_dir, name)
            return materialize_parquet(
                output_df, path, codec=CODECS[GOLD], buckets=bucket_spec
            )

        lines, buckets = price_by_order(
            silver["order_items"], silver["order_item_options"], option_totals
        )
        build = build_gold(
            lines, silver["date_dim"], settings, stage_table, buckets=buckets
        )
        totals = compute_control_totals(
            build.tables, option_rows="sum(option_row_count)"
        ).first()
        checks = _reconcile(input_counts, totals)
        require_all(checks, "Gold reconciliation")

        def publish_table(table: str) -> int:
            staged_path = files.join(staging_dir, table)
            schema = build.tables[table].schema
            return lake.publish(GOLD, table, run.load_date, staged_path, schema)

        tracker.begin_replacing()
        deleted_counts = map_concurrently(spark, GOLD_TABLES, publish_table)
        return tracker.succeed(
            analysis_date=build.analysis_date,
            parameters=asdict(settings),
            silver_input_counts=input_counts,
            order_header_inconsistency_count=0,
            identified_order_count=totals.identified_order_rows,
            output_counts={table: totals[f"{table}_rows"] for table in GOLD_TABLES},
            revenue_totals={
                k: v for k, v in totals.asDict().items() if k.endswith("_revenue")
            },
            reconciliation=checks,
            output_paths={
                name: lake.snapshot_path(GOLD, name, run.load_date)
                for name in deleted_counts
            },
            objects_deleted_before_write=deleted_counts,
        )


@job
def gold_business_metrics(
    spark: SparkSession,
    source_dir: str,
    rfm_lookback_days: int = ProfileSettings.rfm_lookback_days,
    spend_period_days: int = ProfileSettings.spend_period_days,
    churn_threshold_days: int = ProfileSettings.churn_threshold_days,
) -> DataFrame:
    """Trial-run the Gold stage on a source directory's accepted rows and summarize each table."""
    settings = ProfileSettings(
        rfm_lookback_days, spend_period_days, churn_threshold_days
    )
    lake, run = start_run(spark)
    with stage_settings(spark):
        lines = _write_accepted_rows(lake, run.load_date, source_dir)
    table_names_df = create_literal_df(
        spark, [{"table_name": name} for name in GOLD_TABLES], "table_name string"
    )

    if run_checks(lambda: publish_gold(lake, run, settings)):
        status, conflict_count = SUCCEEDED, 0
        published_df = with_labels(
            union_revenue_rows(read_snapshot(lake, run.load_date)), is_row=True
        )
        metrics = aliased_columns(
            row_count="count(is_row)", revenue=money_total("revenue")
        )
        report = (
            union_by_name([published_df, table_names_df])
            .groupBy("table_name")
            .agg(*metrics)
        )
    else:
        status = FAILED
        conflict_count = (
            aggregate_orders(lines, **HEADER_CONFLICTS)
            .filter(HAS_HEADER_CONFLICT)
            .count()
        )
        metrics = aliased_columns(
            row_count="bigint(NULL)", revenue=f"CAST(NULL AS {MONEY_TYPE})"
        )
        report = table_names_df.select("table_name", *metrics)
    status_columns = aliased_columns(
        status=f"'{status}'", inconsistent_orders=f"{conflict_count}L"
    )
    return report.select("table_name", *status_columns, "row_count", "revenue")


def _reconcile(input_counts: Mapping[str, int], gold: Row) -> dict[str, bool]:
    """Check that no rows or revenue were lost or duplicated; return results by check name."""
    line_count = input_counts["order_items"]
    option_count = input_counts["order_item_options"]
    comparisons = {
        "silver_items_equal_gold_lines": (line_count, gold.fact_order_line_rows),
        "silver_options_equal_joined_options": (option_count, gold.option_rows),
        "line_revenue_equals_item_plus_option": (
            gold.line_revenue,
            gold.item_revenue + gold.option_revenue,
        ),
        "order_revenue_equals_line_revenue": (gold.order_revenue, gold.line_revenue),
        "customer_revenue_equals_identified_order_revenue": (
            gold.customer_lifetime_revenue,
            gold.identified_order_revenue,
        ),
        "daily_sales_revenue_equals_line_revenue": (
            gold.daily_sales_revenue,
            gold.line_revenue,
        ),
    }
    return {name: left == right for name, (left, right) in comparisons.items()}


def _write_accepted_rows(lake: Lake, load_date: str, source_dir: str) -> DataFrame:
    """Write only the Silver data that Gold reads, and return the order lines."""
    spark = lake.spark
    dates = read_accepted_dates(spark, source_dir)
    flagged_lines = flag_lines(
        read_accepted_lines(spark, source_dir, in_place=True), dates
    )
    lines, _ = run_concurrently(
        spark,
        lambda: lake.replace(SILVER, "order_items", load_date, flagged_lines),
        lambda: lake.replace(SILVER, "date_dim", load_date, dates),
    )
    options = read_clean_options(spark, source_dir)
    accepted_options = filter_accepted_options(
        options, check_foreign_keys(options, lines)
    )
    lake.replace(SILVER, "order_item_options", load_date, accepted_options)
    return lines
