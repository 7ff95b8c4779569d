"""Detects volume drift: loads that reconcile but look anomalous compared with the previous load."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.numbers import rounded_percent
from tillhouse.monitoring.control_checks import get_latest_documents
from tillhouse.operators.frames import with_expressions
from tillhouse.registry import job
from tillhouse.sources.control import SILVER_STAGES, SUCCEEDED
from tillhouse.sources.tables import read_documents


def compute_volume_changes(documents: DataFrame) -> DataFrame:
    """Compare each successful Silver load with the previous one for the same deployment and stage.

    Each snapshot holds the full history, so a drop in row count means that the source lost rows,
    and a spike in the quarantine rate means that a source format changed.
    """
    runs = get_latest_documents(
        documents,
        status="content.status",
        input_count="content.input_count",
        quarantine_percent=rounded_percent(
            "content.quarantined_count", "content.input_count"
        ),
    )
    stages = runs.unpivot(
        ["deployment", "load_date"], [*SILVER_STAGES.values()], "stage", "run"
    )
    loads = stages.filter(
        f"run.status = '{SUCCEEDED}' AND run.input_count IS NOT NULL"
    ).select(
        "deployment", "stage", "load_date", "run.input_count", "run.quarantine_percent"
    )
    window = "OVER (PARTITION BY deployment, stage ORDER BY load_date)"
    previous_count = f"lag(input_count) {window}"
    return with_expressions(
        loads,
        previous_load_date=f"lag(load_date) {window}",
        input_change_percent=rounded_percent(
            f"input_count - {previous_count}", previous_count
        ),
        quarantine_change_points=f"quarantine_percent - lag(quarantine_percent) {window}",
    )


@job
def load_volume_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report changes in input count and quarantine rate between loads, using control documents."""
    return compute_volume_changes(
        read_documents(spark, source_dir, "control_documents")
    )
