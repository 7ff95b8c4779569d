"""Export the eight business reports from a Gold snapshot as CSV, along with a run summary."""

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.gold.tables import Snapshot, read_snapshot, create_scratch_gold_lake
from tillhouse.operators.concurrency import try_each_concurrently, map_concurrently
from tillhouse.operators.frames import with_labels, create_literal_df, union_by_name
from tillhouse.registry import job
from tillhouse.reports import customer_value, locations, sales
from tillhouse.sources.control import FAILED, SUCCEEDED, ControlDocument
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.storage import files
from tillhouse.storage.scratch import checkpoint, resolve_output_folder

Reports = Mapping[str, Callable[[Snapshot], DataFrame]]

BUSINESS_REPORTS: Reports = {
    "clv_tier_summary": lambda gold: customer_value.summarize_tiers(
        gold["customer_profile"]
    ),
    "top_customers_by_clv": lambda gold: customer_value.top_customers(
        gold["customer_profile"]
    ),
    "top_customer_clv_evolution": lambda gold: customer_value.get_top_customer_history(
        gold["customer_profile"], gold["customer_daily_clv"]
    ),
    "rfm_segment_summary": lambda gold: customer_value.summarize_segments(
        gold["customer_profile"]
    ),
    "monthly_sales_trends": lambda gold: sales.sales_by_month(gold["fact_order"]),
    "loyalty_performance": lambda gold: sales.compare_loyalty_orders(
        gold["fact_order"]
    ),
    "location_performance": lambda gold: locations.rank_locations(gold["fact_order"]),
    "discount_data_availability": lambda gold: sales.check_discount_data_availability(
        gold["fact_order"]
    ),
}

_SUMMARY_SCHEMA = "query_name string, status string, seconds double, result_path string"


def export_reports(
    spark: SparkSession,
    gold: Snapshot,
    output_dir: str,
    reports: Reports = BUSINESS_REPORTS,
) -> list[ControlDocument]:
    """Overwrite ``<output_dir>/<report>`` for each report and return the run summary.

    Reports are computed concurrently but written in order, stopping at the first failure. The
    summary is written to ``<output_dir>/run_summary`` even if a report fails.
    """

    def compute_report(name: str) -> tuple[DataFrame, float]:
        start_time = time.monotonic()
        return checkpoint(reports[name](gold)), round(time.monotonic() - start_time, 3)

    summary = []
    try:
        for name, future in try_each_concurrently(
            spark, reports, compute_report
        ).items():
            summary.append({"query_name": name, "status": FAILED})
            report_df, elapsed_seconds = future.result()
            path = files.join(output_dir, name)
            write_csv(report_df, path)
            summary[-1].update(
                status=SUCCEEDED, seconds=elapsed_seconds, result_path=path
            )
    finally:
        write_csv(
            create_literal_df(spark, summary, _SUMMARY_SCHEMA),
            files.join(output_dir, "run_summary"),
        )
    return summary


def describe_export(spark: SparkSession, summary: list[ControlDocument]) -> DataFrame:
    """Read back each exported report and return its row and column counts."""

    def describe_report(index: int) -> DataFrame:
        entry = summary[index]
        report_df = read_csv(spark, entry["result_path"])
        counts_df = report_df.agg(
            *aliased_columns(
                row_count="count(*)", column_count=str(len(report_df.columns))
            )
        )
        return with_labels(
            counts_df, query_name=entry["query_name"], status=entry["status"]
        )

    return union_by_name(
        map_concurrently(spark, range(len(summary)), describe_report).values()
    )


@job
def business_report_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize Gold, export the business reports, and return their row and column counts."""
    gold = read_snapshot(create_scratch_gold_lake(spark, source_dir))
    export_dir = resolve_output_folder(spark, output_dir, "reports")
    return describe_export(spark, export_reports(spark, gold, export_dir))
