"""The three Silver stages. Each splits a load date's Bronze snapshot into Silver and quarantine."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.guards import require, require_columns
from tillhouse.operators.rules import count_codes
from tillhouse.silver.dates import clean_dates, validate_dates
from tillhouse.silver.lines import clean_lines, flag_lines, validate_lines
from tillhouse.silver.options import (
    OCCURRENCE,
    check_foreign_keys,
    clean_options,
    validate_options,
    count_duplicates_and_orphans,
)
from tillhouse.silver.publish import publish_staged_output, write_staged_output
from tillhouse.sources.control import (
    SILVER_STAGES,
    ControlDocument,
    StageTracker,
    read_completed_snapshot,
)
from tillhouse.sources.lake import BRONZE, SILVER, Lake, RunContext
from tillhouse.sources.schemas import SOURCE_TABLES


def publish_date_dim(lake: Lake, run: RunContext) -> ControlDocument:
    """Validate and publish the date dimension."""
    with StageTracker(lake, SILVER_STAGES["date_dim"], run) as tracker:
        source = _read_bronze(lake, run, "date_dim")
        return publish_validated(
            tracker, "date_dim", source, validate_dates(clean_dates(source))
        )


def publish_order_items(
    lake: Lake,
    run: RunContext,
    source: DataFrame | None = None,
    dates: DataFrame | None = None,
) -> ControlDocument:
    """Validate and publish the order lines.

    The raw ``source`` lines default to the run's Bronze snapshot, and the accepted ``dates``
    default to its Silver date dimension.
    """
    with StageTracker(lake, SILVER_STAGES["order_items"], run) as tracker:
        if source is None:
            source = _read_bronze(lake, run, "order_items")
        if dates is None:
            dates = read_completed_snapshot(lake, SILVER, "date_dim", run.load_date)
        dates_empty, validated = run_concurrently(
            lake.spark, dates.isEmpty, lambda: validate_lines(clean_lines(source))
        )
        require(not dates_empty, "Silver holds no accepted date")
        return publish_validated(
            tracker, "order_items", source, flag_lines(validated, dates)
        )


def publish_order_item_options(
    lake: Lake, run: RunContext, lines: DataFrame | None = None
) -> ControlDocument:
    """Validate and publish the options. ``lines`` defaults to the run's accepted order lines."""
    with StageTracker(lake, SILVER_STAGES["order_item_options"], run) as tracker:
        source = _read_bronze(lake, run, "order_item_options")
        if lines is None:
            lines = read_completed_snapshot(lake, SILVER, "order_items", run.load_date)
        options = clean_options(source)
        fk_check = check_foreign_keys(options, lines)
        require(fk_check.line_count > 0, "Silver holds no accepted order line")

        def compute_metrics(staged_df: DataFrame) -> ControlDocument:
            groups = staged_df.filter(f"{OCCURRENCE} = 1")
            return count_duplicates_and_orphans(groups, fk_check).first().asDict()

        validated = validate_options(options, fk_check)
        return publish_validated(
            tracker, "order_item_options", source, validated, compute_metrics
        )


def publish_validated(
    tracker: StageTracker,
    table: str,
    source: DataFrame,
    validated: DataFrame,
    compute_metrics: Callable[[DataFrame], ControlDocument] = lambda staged_df: {},
) -> ControlDocument:
    """Publish the validated rows of one snapshot, provided their count reconciles with ``source``.

    ``compute_metrics`` derives additional control document metrics from the staged rows.
    """
    with tracker.lake.staging() as staging_dir:
        staged = write_staged_output(validated, tracker.run, staging_dir)
        input_count, code_counts, metrics = run_concurrently(
            tracker.lake.spark,
            source.count,
            lambda: count_codes(staged.rows).collect(),
            lambda: compute_metrics(staged.rows),
        )
        return publish_staged_output(
            tracker, table, staged, input_count, code_counts, **metrics
        )


def _read_bronze(lake: Lake, run: RunContext, table: str) -> DataFrame:
    df = read_completed_snapshot(lake, BRONZE, table, run.load_date)
    return require_columns(df, SOURCE_TABLES[table], f"Bronze {table}")
