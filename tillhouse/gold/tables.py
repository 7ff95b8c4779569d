"""Build the five Gold tables and read their snapshots from the lake."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.gold.customers import (
    IS_CUSTOMER,
    ProfileSettings,
    aggregate_customer_days,
    customer_profile,
    build_daily_clv,
)
from tillhouse.gold.daily_sales import daily_sales
from tillhouse.gold.facts import (
    HAS_HEADER_CONFLICT,
    HEADER_CONFLICTS,
    build_line_fact,
    build_order_fact,
    compute_order_totals,
)
from tillhouse.gold.pricing import read_priced_by_order
from tillhouse.operators.concurrency import map_concurrently, run_concurrently
from tillhouse.operators.gathering import plan_balanced_buckets, repartition_by_bucket
from tillhouse.operators.guards import require
from tillhouse.silver.dates import read_accepted_dates
from tillhouse.sources.control import get_latest_completed_date, read_completed_snapshot
from tillhouse.sources.lake import GOLD, TRIAL_LOAD_DATE, Lake
from tillhouse.storage.buckets import BucketSpec
from tillhouse.storage.scratch import observe
from tillhouse.storage.tuning import stage_settings

# Maps each Gold table to its revenue column.
GOLD_TABLES = {
    "fact_order_line": "line_revenue",
    "fact_order": "order_revenue",
    "customer_daily_clv": "daily_revenue",
    "customer_profile": "lifetime_revenue",
    "daily_sales": "total_revenue",
}

Snapshot = Mapping[str, DataFrame]


@dataclass(frozen=True)
class GoldBuild:
    """The five stored Gold tables and the as-of date of their metrics."""

    tables: Snapshot
    analysis_date: date | None


def build_gold(
    priced_lines: DataFrame,
    dates: DataFrame,
    settings: ProfileSettings,
    store: Callable[[str, DataFrame, BucketSpec | None], DataFrame],
    strict: bool = True,
    buckets: BucketSpec | None = None,
) -> GoldBuild:
    """Build each Gold table from its stored upstream table to avoid caching or recomputation.

    ``store`` writes a table and returns the written rows. A ``strict`` build fails after writing
    ``fact_order`` if any order's lines have conflicting header values. If ``buckets`` is given,
    the lines must already be bucketed by order; they are stored with that bucketing and
    aggregated without a shuffle.
    """
    spark = priced_lines.sparkSession
    tables = {}

    def store_table(
        name: str, df: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> DataFrame:
        tables[name] = store(name, df, bucket_spec)
        return tables[name]

    def build_customer_days(orders: DataFrame) -> DataFrame:
        purchases = orders.filter(IS_CUSTOMER)
        return aggregate_customer_days(
            repartition_by_bucket(
                purchases, plan_balanced_buckets(["user_id"], purchases)
            )
        )

    def build_order_and_customer_tables() -> date | None:
        order_facts, observation = observe(
            build_order_fact(
                compute_order_totals(lines, **HEADER_CONFLICTS),
                dates,
                *HEADER_CONFLICTS,
            ),
            latest="max(order_date)",
            conflicts=f"count_if({HAS_HEADER_CONFLICT})",
        )
        orders = store_table("fact_order", order_facts.drop(*HEADER_CONFLICTS))
        latest_date = observation.get["latest"]
        conflict_count = observation.get["conflicts"]
        if strict:
            require(
                not conflict_count,
                f"the lines of {conflict_count} orders disagree on their header",
            )
        run_concurrently(
            spark,
            lambda: store_table(
                "customer_daily_clv",
                build_daily_clv(build_customer_days(orders), latest_date),
            ),
            lambda: store_table(
                "customer_profile", customer_profile(orders, latest_date, settings)
            ),
        )
        return latest_date

    lines = store_table(
        "fact_order_line", build_line_fact(priced_lines, dates), buckets
    )
    analysis_date, _ = run_concurrently(
        spark,
        build_order_and_customer_tables,
        lambda: store_table(
            "daily_sales", daily_sales(lines, dates, by_order=bool(buckets))
        ),
    )
    return GoldBuild({name: tables[name] for name in GOLD_TABLES}, analysis_date)


def write_unvalidated_snapshot(
    lake: Lake,
    load_date: str,
    priced_lines: DataFrame,
    dates: DataFrame,
    buckets: BucketSpec | None = None,
) -> None:
    """Write a Gold snapshot without the publishing checks, to analyse data that may fail them."""
    with stage_settings(lake.spark):
        build_gold(
            priced_lines,
            dates,
            ProfileSettings(),
            lambda name, df, bucket_spec: lake.replace(
                GOLD, name, load_date, df, bucket_spec
            ),
            strict=False,
            buckets=buckets,
        )


def create_scratch_gold_lake(spark: SparkSession, source_dir: str) -> Lake:
    """Create a lake with one unvalidated Gold snapshot built directly from ``source_dir``."""
    lake = Lake(spark)
    dates = read_accepted_dates(spark, source_dir)
    with stage_settings(spark):
        lines, buckets = read_priced_by_order(spark, source_dir)
        write_unvalidated_snapshot(lake, TRIAL_LOAD_DATE, lines, dates, buckets)
    return lake


def read_snapshot(
    lake: Lake, load_date: str | None = None, tables: Iterable[str] = GOLD_TABLES
) -> Snapshot:
    """Read the Gold tables for one load date, defaulting to the latest completed one.

    Every snapshot contains the full history, so reading two together would double-count metrics.
    """
    load_date = load_date or get_latest_completed_date(lake, GOLD, tables)
    return map_concurrently(
        lake.spark,
        tables,
        lambda table: read_completed_snapshot(lake, GOLD, table, load_date),
    )
