"""Scheduled and ad hoc jobs for a persistent data lake. Failed checks raise errors."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.ingest import Origin
from tillhouse.gold.catalog import register_gold, list_registered_snapshots
from tillhouse.gold.customers import ProfileSettings
from tillhouse.gold.reconciliation import compute_control_totals
from tillhouse.gold.tables import read_snapshot
from tillhouse.monitoring.control_checks import audit_run, reconcile_layer_counts
from tillhouse.operators.guards import require
from tillhouse.plans.daily import DailyWorkflow, describe_lake
from tillhouse.registry import job
from tillhouse.reports.dashboard import refresh_panels
from tillhouse.reports.export import describe_export, export_reports
from tillhouse.reports.review import summarize_recent_months
from tillhouse.sources.control import read_control_documents
from tillhouse.sources.database import Database
from tillhouse.sources.lake import Lake, start_run
from tillhouse.sources.stored_table import read_versioned_table
from tillhouse.sources.tables import read_sources


@job
def load_lake(
    spark: SparkSession,
    lake_root: str,
    source: str,
    load_date: str | None = None,
    run_id: str | None = None,
    resume: bool = False,
    only_stage: str | None = None,
    database: str | None = None,
    rfm_lookback_days: int = ProfileSettings.rfm_lookback_days,
    spend_period_days: int = ProfileSettings.spend_period_days,
    churn_threshold_days: int = ProfileSettings.churn_threshold_days,
) -> DataFrame:
    """Run, resume or rerun the daily workflow, or a single stage, from a directory or JDBC URL."""
    lake, run = start_run(spark, lake_root, load_date, run_id)
    settings = ProfileSettings(
        rfm_lookback_days, spend_period_days, churn_threshold_days
    )
    read_source_files = partial(read_sources, spark, source)
    workflow = DailyWorkflow(lake, read_source_files, settings, database=database)
    if source.startswith("jdbc:"):
        source_db = Database.configured(spark, source)
        workflow = replace(
            workflow,
            read_sources=partial(source_db.read_sources, spark),
            count_source=partial(source_db.count_rows, spark),
            origin=Origin(schema=source_db.schema),
        )
    if only_stage:
        workflow.run_stage(only_stage, run)
    elif resume:
        workflow.resume(run)
    else:
        workflow.run(run)
    return describe_lake(lake, run.load_date)


@job
def audit_lake(spark: SparkSession, lake_root: str, load_date: str) -> DataFrame:
    """Verify from control documents that a load succeeded and counts reconcile across layers."""
    lake = Lake(spark, lake_root)
    audit_run(lake, load_date)
    reconciliation_df = reconcile_layer_counts(read_control_documents(lake, load_date))
    result = reconciliation_df.first()
    require(result.passed, f"the layers disagree: {result.asDict()}")
    return reconciliation_df


@job
def recount_lake(
    spark: SparkSession, lake_root: str, load_date: str | None = None
) -> DataFrame:
    """Recompute row count and revenue control totals for a Gold snapshot (latest by default)."""
    return compute_control_totals(read_snapshot(Lake(spark, lake_root), load_date))


@job
def register_lake(
    spark: SparkSession, lake_root: str, database: str | None = None
) -> DataFrame:
    """Register Gold tables or their new snapshots in the catalog, and list registered snapshots."""
    return list_registered_snapshots(
        spark, register_gold(Lake(spark, lake_root), database)
    )


@job
def export_lake_reports(
    spark: SparkSession, lake_root: str, output_dir: str, load_date: str | None = None
) -> DataFrame:
    """Export the business reports as CSV from a Gold snapshot (latest by default)."""
    gold = read_snapshot(Lake(spark, lake_root), load_date)
    return describe_export(spark, export_reports(spark, gold, output_dir))


@job
def refresh_lake_dashboard(
    spark: SparkSession, lake_root: str, output_dir: str
) -> DataFrame:
    """Overwrite the dashboard datasets using the latest Gold snapshot."""
    return refresh_panels(Lake(spark, lake_root), output_dir)


@job
def recent_lake_months(
    spark: SparkSession, lake_root: str, load_date: str | None = None, months: int = 12
) -> DataFrame:
    """Summarize sales for the most recent months in a Gold snapshot (latest by default)."""
    gold = read_snapshot(Lake(spark, lake_root), load_date, ["fact_order"])
    return summarize_recent_months(gold["fact_order"], months)


@job
def read_stored_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current version of a table maintained by a merge or streaming job."""
    return read_versioned_table(spark, table_dir)
