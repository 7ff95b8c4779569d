"""Streaming aggregations of order lines into daily sales and customer lifetime value."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.registry import job
from tillhouse.silver.options import read_clean_options
from tillhouse.sources.tables import FILES_PER_BATCH, stream_table
from tillhouse.storage.scratch import resolve_output_folder
from tillhouse.streaming.live_summary import IncrementalSummary


@job
def daily_sales_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update daily item sales per location, handling late and duplicate lines."""
    sales_summary = IncrementalSummary(
        spark,
        resolve_output_folder(spark, output_dir, "live-sales"),
        key={"order_date": "date", "restaurant_id": "string"},
    )
    lines_df = stream_table(spark, source_dir, "order_items", files_per_batch)
    return sales_summary.follow(lines_df, interval).selectExpr(
        "order_date",
        "restaurant_id",
        "line_count",
        "order_count",
        "units_sold",
        "revenue AS item_revenue",
    )


@job
def customer_value_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each customer's lifetime value and last order time as lines arrive."""
    customer_summary = IncrementalSummary(
        spark,
        resolve_output_folder(spark, output_dir, "live-customers"),
        key={"user_id": "string"},
        options=read_clean_options(spark, source_dir),
    )
    lines_df = stream_table(spark, source_dir, "order_items", files_per_batch)
    return customer_summary.follow(lines_df, interval).selectExpr(
        "user_id",
        "order_count AS lifetime_order_count",
        "revenue AS lifetime_revenue",
        "first_time AS first_order_timestamp",
        "last_time AS last_order_timestamp",
    )
