"""Validates order lines as they arrive and routes each to an accepted or a quarantine folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import money_total
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.rules import ACCEPTED, REASON_CODES, STATUS, validate
from tillhouse.registry import job
from tillhouse.silver.lines import ORDER_DATE, ROW_LEVEL_LINE_REASONS, clean_lines
from tillhouse.sources.tables import FILES_PER_BATCH, stream_table
from tillhouse.storage import files
from tillhouse.storage.scratch import resolve_output_folder
from tillhouse.streaming.running import start


def route_lines(lines: DataFrame) -> DataFrame:
    """Clean raw lines, apply row-level validation, and add the ``area`` partition column.

    Duplicate IDs are not rejected, since detecting them requires the whole table.
    """
    validated_lines = validate(clean_lines(lines), ROW_LEVEL_LINE_REASONS)
    return with_expressions(
        validated_lines, area=f"if({STATUS} = '{ACCEPTED}', 'accepted', 'quarantine')"
    )


def start_routing(
    routed_lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends to ``<folder>/lines/area=accepted`` and ``area=quarantine``.

    A single file sink commits both partitions of a batch atomically, exactly once. Read them
    through ``<folder>/lines`` so that Spark uses the sink's metadata log.
    """
    writer = routed_lines.writeStream.format("parquet").partitionBy("area")
    return start(writer.option("path", files.join(folder, "lines")), folder, interval)


@job
def order_quality_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Route incoming lines, then summarize both outputs by order date and quality status."""
    folder = resolve_output_folder(spark, output_dir, "line-quality")
    routed_lines = route_lines(
        stream_table(spark, source_dir, "order_items", files_per_batch)
    )
    start_routing(routed_lines, folder, interval).awaitTermination()
    stored_lines = spark.read.schema(routed_lines.schema).parquet(
        files.join(folder, "lines")
    )
    return stored_lines.groupBy(
        *aliased_columns(order_date=ORDER_DATE, quality_status=STATUS)
    ).agg(
        *aliased_columns(
            line_count="count(*)",
            item_amount=money_total("item_price"),
            reason_count=f"sum(size({REASON_CODES}))",
        )
    )
