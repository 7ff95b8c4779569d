"""Streams scheduler events to produce failure alerts and daily outcome counts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.monitoring.events import (
    summarize_daily_outcomes,
    failure_alerts,
    job_outcomes,
)
from tillhouse.registry import job
from tillhouse.sources.schemas import to_ddl
from tillhouse.sources.stored_table import VersionedTable
from tillhouse.sources.tables import FILES_PER_BATCH, stream_table
from tillhouse.storage import files
from tillhouse.storage.scratch import checkpoint, resolve_output_folder
from tillhouse.streaming.running import start, start_foreach_batch

JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_COUNT_KEY = ["event_date", "account", "job_name"]


def write_alerts(
    events: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Append one JSON alert per failure to ``<folder>/alerts`` and return all alerts."""
    alerts = failure_alerts(events)
    path = files.join(folder, "alerts")
    writer = alerts.writeStream.format("json").options(
        **JSON_TIMESTAMP_OPTIONS, path=path
    )
    start(writer, folder, interval).awaitTermination()
    return events.sparkSession.read.options(**JSON_TIMESTAMP_OPTIONS).json(
        path, schema=alerts.schema
    )


def maintain_outcome_counts(
    events: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Upsert daily outcome counts into ``<folder>/table``; return the table when the stream ends.

    Spark's state store tracks the events and counts, so each batch contains only changed counts.
    A batch is materialized even if already committed, because evaluating it persists the state.
    """
    counts = summarize_daily_outcomes(job_outcomes(events))
    path = files.join(folder, "table")
    table = VersionedTable(
        events.sparkSession, path, to_ddl(dict(counts.dtypes)), _COUNT_KEY
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_counts = checkpoint(batch_df)
        if batch_id > table.version:
            table.upsert(changed_counts, changed_counts.select(_COUNT_KEY), batch_id)

    start_foreach_batch(counts, folder, interval, upsert_batch).awaitTermination()
    return table.read()


@job
def failure_alert_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Write an alert for every new failure of a workflow job or the crawler; return all alerts."""
    events = stream_table(spark, source_dir, "job_events", files_per_batch)
    return write_alerts(
        events, resolve_output_folder(spark, output_dir, "failure-alerts"), interval
    )


@job
def job_failure_counts_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily counts of job outcomes, deduplicating redelivered events."""
    events = stream_table(spark, source_dir, "job_events", files_per_batch)
    return maintain_outcome_counts(
        events, resolve_output_folder(spark, output_dir, "job-outcomes"), interval
    )
