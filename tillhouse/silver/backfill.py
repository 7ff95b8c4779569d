"""Backfills Silver order lines across multiple load dates, for example after a rule change."""

from collections import defaultdict
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import PRICE_TYPE, money_total
from tillhouse.operators.concurrency import map_concurrently, run_concurrently
from tillhouse.operators.frames import create_literal_df, union_by_name
from tillhouse.operators.guards import run_checks, require
from tillhouse.operators.rules import ACCEPTED, QUARANTINED, STATUS, count_codes
from tillhouse.registry import job
from tillhouse.silver.dates import read_accepted_dates
from tillhouse.silver.lines import clean_lines, flag_lines, validate_lines
from tillhouse.silver.publish import (
    OUTPUT_LAYERS,
    StagedOutput,
    publish_staged_output,
    write_staged_output,
)
from tillhouse.sources.control import (
    FAILED,
    SILVER_STAGES,
    SUCCEEDED,
    StageTracker,
    read_stage_history,
)
from tillhouse.sources.lake import Lake, RunContext, start_run
from tillhouse.sources.tables import resolve_lake, read_table
from tillhouse.storage import files

_TABLE = "order_items"
_STAGE = SILVER_STAGES[_TABLE]


def backfill_lines(
    lake: Lake, run: RunContext, snapshots: DataFrame, dates: DataFrame
) -> DataFrame:
    """Validate all ``snapshots`` in one pass and publish each load date partition independently.

    A date that fails its checks does not block the others. Dates already completed under this run
    id are skipped, so an interrupted backfill can be resumed by rerunning it with the same id.
    Returns the status of every date, with metrics read back from the lake.
    """
    partition_counts, is_calendar_empty = run_concurrently(
        lake.spark, snapshots.groupBy("load_date").count().collect, dates.isEmpty
    )
    input_counts = {day.isoformat(): count for day, count in partition_counts}
    pending_dates = [day for day in input_counts if not _is_finished(lake, run, day)]
    lines = clean_lines(snapshots.filter(col("load_date").isin(pending_dates)))

    with lake.staging() as staging_dir:
        validated = flag_lines(validate_lines(lines, "load_date"), dates)
        staged_output = write_staged_output(validated, run, staging_dir, "load_date")
        code_counts = defaultdict(list)
        for row in count_codes(staged_output.rows, "load_date").collect():
            code_counts[row.load_date.isoformat()].append(row)

        def publish_partition(day: str) -> None:
            partition_df = staged_output.rows.filter(col("load_date") == day).drop(
                "load_date"
            )
            staged_partition = StagedOutput(
                files.join(staged_output.folder, f"load_date={day}"), partition_df
            )
            with StageTracker(lake, _STAGE, replace(run, load_date=day)) as tracker:
                require(not is_calendar_empty, "Silver holds no accepted date")
                publish_staged_output(
                    tracker,
                    _TABLE,
                    staged_partition,
                    input_counts[day],
                    code_counts[day],
                )

        published = map_concurrently(
            lake.spark,
            pending_dates,
            lambda day: run_checks(partial(publish_partition, day)),
        )

    statuses = {
        day: SUCCEEDED if published.get(day, True) else FAILED for day in input_counts
    }
    status_df = create_literal_df(
        lake.spark,
        [
            {"load_date": day, "status": statuses[day], "input_count": count}
            for day, count in input_counts.items()
        ],
        "load_date date, status string, input_count bigint",
    )
    succeeded_dates = [day for day, status in statuses.items() if status == SUCCEEDED]
    return status_df.join(
        _describe_published(lake, succeeded_dates), "load_date", "left"
    )


@job
def silver_backfill(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild Silver order lines for all Bronze load dates, by default in the source lake, if any."""
    source_lake, _ = resolve_lake(spark, source_dir)
    lake, run = start_run(
        spark, lake_root or (source_lake and source_lake.root), run_id=run_id
    )
    snapshots = read_table(spark, source_dir, "bronze_order_items")
    return backfill_lines(lake, run, snapshots, read_accepted_dates(spark, source_dir))


def _is_finished(lake: Lake, run: RunContext, load_date: str) -> bool:
    latest = read_stage_history(lake, _STAGE, load_date)[-1:]
    return any(
        (entry["status"], entry["run_id"]) == (SUCCEEDED, run.run_id)
        for entry in latest
    )


def _describe_published(lake: Lake, load_dates: list[str]) -> DataFrame:
    schema = f"item_price {PRICE_TYPE}, {STATUS} string, _date_dimension_match boolean"
    lines = union_by_name(
        lake.read_dates(layer, _TABLE, load_dates, schema)
        for layer in OUTPUT_LAYERS.values()
    )
    return lines.groupBy("load_date").agg(
        *aliased_columns(
            accepted_count=f"count_if({STATUS} = '{ACCEPTED}')",
            quarantined_count=f"count_if({STATUS} = '{QUARANTINED}')",
            accepted_item_revenue=money_total("item_price", f"{STATUS} = '{ACCEPTED}'"),
            outside_dimension_count="count_if(NOT _date_dimension_match)",
        )
    )
