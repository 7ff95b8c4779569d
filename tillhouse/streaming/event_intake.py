"""Ingests the scheduler's JSON event files without dropping any documents."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.monitoring.events import alert_kind, failure_alerts
from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.frames import with_labels, create_empty_df, union_by_name
from tillhouse.registry import job
from tillhouse.sources.event_files import DOCUMENT_SCHEMA, read_event_documents
from tillhouse.storage import files
from tillhouse.storage.scratch import checkpoint
from tillhouse.streaming.running import start_foreach_batch
from tillhouse.streaming.scheduler_events import JSON_TIMESTAMP_OPTIONS

_FORMATS = {"events": "parquet", "alerts": "json", "rejects": "json"}


@job
def take_in_events(
    spark: SparkSession, events_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Append incoming documents to events, alerts and rejects, and return all ingested records."""
    outputs = _run_stream(spark, events_dir, output_dir, interval)
    events_df = outputs["events"].select(
        "*", "detail.*", alert_kind().alias("alert_kind")
    )
    unreadable_df = outputs["rejects"].selectExpr("'UNREADABLE' AS status")
    return union_by_name(
        [with_labels(events_df.drop("detail"), status="READ"), unreadable_df]
    )


@job
def watch_event_files(
    spark: SparkSession, events_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Like take_in_events, but return the failure alerts."""
    return _run_stream(spark, events_dir, output_dir, interval)["alerts"]


def _build_outputs(documents_df: DataFrame) -> dict[str, DataFrame]:
    events_df = documents_df.filter("event IS NOT NULL").select("event.*")
    rejects_df = documents_df.filter("event IS NULL").select("file_name", "text")
    return {
        "events": events_df,
        "alerts": failure_alerts(events_df),
        "rejects": rejects_df,
    }


def _run_stream(
    spark: SparkSession, events_dir: str, output_dir: str, interval: str | None
) -> dict[str, DataFrame]:
    """Run the stream and read its outputs back. A replayed batch overwrites its own partitions."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = _build_outputs(checkpoint(batch_df))

        def write_output(name: str) -> None:
            path = files.join(output_dir, name, f"batch={batch_id}")
            outputs[name].write.save(
                path, _FORMATS[name], "overwrite", **JSON_TIMESTAMP_OPTIONS
            )

        map_concurrently(batch_df.sparkSession, outputs, write_output)

    def read_output(name: str, empty_df: DataFrame) -> DataFrame:
        path = files.join(output_dir, name)
        if not files.exists(spark, path):
            return empty_df
        return spark.read.load(
            path, _FORMATS[name], empty_df.schema, **JSON_TIMESTAMP_OPTIONS
        ).drop("batch")

    documents_df = read_event_documents(spark.readStream, events_dir)
    start_foreach_batch(
        documents_df, output_dir, interval, process_batch
    ).awaitTermination()
    empty_outputs = _build_outputs(create_empty_df(spark, DOCUMENT_SCHEMA))
    return {
        name: read_output(name, empty_df) for name, empty_df in empty_outputs.items()
    }
