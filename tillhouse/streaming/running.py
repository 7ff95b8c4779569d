"""Starts streaming queries that store their checkpoints under their output folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.storage import files


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval``; if unset, process available files and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = files.join(folder, "progress")
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    interval: str | None,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its ID to ``process_batch``."""
    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        interval,
    )
