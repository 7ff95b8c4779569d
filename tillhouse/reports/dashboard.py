"""Materialize the ten small dashboard datasets so that dashboard queries never scan Gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillhouse.functions import aliased_columns
from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.numbers import MONEY_TYPE, cast_money
from tillhouse.gold.customers import ProfileSettings, customer_profile
from tillhouse.gold.facts import read_orders
from tillhouse.gold.tables import Snapshot, read_snapshot
from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.frames import with_labels, create_literal_df, union_by_name
from tillhouse.registry import job
from tillhouse.reports import customer_value, locations, sales
from tillhouse.sources.lake import GOLD, TRIAL_LOAD_DATE, Lake
from tillhouse.storage import files
from tillhouse.storage.scratch import checkpoint, observe, resolve_output_folder

DASHBOARD_TABLES = ("fact_order", "customer_profile")

_LOCATION_KPIS = ("total_locations", "average_revenue_per_location")
_REVENUE_COLUMNS = ("total_revenue", "total_lifetime_revenue", "lifetime_revenue")


def build_monthly_panel(orders_df: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by month, keyed by the first day of the month."""
    group_cols = aliased_columns(order_month=truncate_to_month("order_date"))
    orders_by_month = (
        sales.with_order_count(orders_df).filter("orders > 0").groupBy(*group_cols)
    )
    return (
        orders_by_month.agg(*aliased_columns(**sales.ORDER_METRICS))
        .drop("average_order_value")
        .sort("order_month")
    )


def build_tier_panel(tiers_df: DataFrame) -> DataFrame:
    """Select the tier summary columns used by the chart."""
    return tiers_df.drop("average_orders", "identified_revenue_percent")


def build_segment_panel(segments_df: DataFrame) -> DataFrame:
    """Select the segment summary columns used by the chart, largest segment first."""
    panel_df = segments_df.select(
        "customer_segment",
        "customer_count",
        "average_days_since_last_order",
        "total_lifetime_revenue",
    )
    return panel_df.orderBy(desc("customer_count"), "customer_segment")


def build_dashboard_panels(gold: Snapshot) -> dict[str, DataFrame]:
    """Build each panel's DataFrame. The six order panels share two column-pruned order scans."""
    orders_df = checkpoint(sales.preaggregate_orders(gold["fact_order"]))
    profile_df = gold["customer_profile"]
    kpis_df = checkpoint(sales.overview(orders_df))
    return {
        "overview": kpis_df.drop(*_LOCATION_KPIS),
        "customer_summary": customer_value.compute_customer_kpis(profile_df),
        "monthly": build_monthly_panel(orders_df),
        "clv_tiers": build_tier_panel(customer_value.summarize_tiers(profile_df)),
        "customer_segments": build_segment_panel(
            customer_value.summarize_segments(profile_df)
        ),
        "top_customers": customer_value.top_customers(profile_df, 10),
        "loyalty": sales.compute_loyalty_shares(orders_df),
        "sales_channels": sales.sales_by_channel(orders_df),
        "location_summary": kpis_df.selectExpr(*_LOCATION_KPIS),
        "locations": locations.get_top_locations(orders_df),
    }


def refresh_panels(lake: Lake, output_dir: str) -> DataFrame:
    """Overwrite each ``<output_dir>/<panel>`` from the latest Gold; return the written totals."""
    panels = build_dashboard_panels(read_snapshot(lake, tables=DASHBOARD_TABLES))

    def write_panel(name: str) -> DataFrame:
        path = files.join(output_dir, name)
        panels[name].write.mode("overwrite").parquet(path)
        written_df = lake.spark.read.schema(panels[name].schema).parquet(path)
        revenue_cols = aliased_columns(
            revenue=cast_money(_find_revenue_column(written_df) or "NULL")
        )
        return with_labels(written_df.select(*revenue_cols), panel=name, is_stored=True)

    # Placeholders keep empty panels in the summary, with revenue 0 if they have a revenue column.
    placeholders = [
        {"panel": name, "revenue": _find_revenue_column(panels[name]) and 0}
        for name in panels
    ]
    placeholders_df = create_literal_df(
        lake.spark, placeholders, f"panel string, revenue {MONEY_TYPE}"
    )
    metric_cols = aliased_columns(
        row_count="count(is_stored)", revenue=cast_money("sum(revenue)")
    )
    written_dfs = map_concurrently(lake.spark, panels, write_panel).values()
    return (
        union_by_name([placeholders_df, *written_dfs])
        .groupBy("panel")
        .agg(*metric_cols)
    )


@job
def dashboard_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all dashboard panels from one Gold snapshot and report their row counts and revenue."""
    lake = Lake(spark)
    orders_df, observation = observe(
        read_orders(spark, source_dir), latest="max(order_date)"
    )
    orders_df = lake.replace(GOLD, "fact_order", TRIAL_LOAD_DATE, orders_df)
    profile_df = customer_profile(
        orders_df, observation.get["latest"], ProfileSettings()
    )
    lake.replace(GOLD, "customer_profile", TRIAL_LOAD_DATE, profile_df)
    return refresh_panels(lake, resolve_output_folder(spark, output_dir, "dashboard"))


@job
def dashboard_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the dashboard's monthly order and revenue time series, keyed by month start date."""
    return build_monthly_panel(read_orders(spark, source_dir))


@job
def dashboard_value_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the tier chart data: customer count and mean and total revenue per CLV tier."""
    return build_tier_panel(customer_value.clv_tier_summary(spark, source_dir))


@job
def dashboard_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the segment chart data: size, mean recency and revenue, largest segment first."""
    return build_segment_panel(customer_value.rfm_segment_summary(spark, source_dir))


def _find_revenue_column(panel_df: DataFrame) -> str | None:
    return next(
        (column for column in _REVENUE_COLUMNS if column in panel_df.columns), None
    )
