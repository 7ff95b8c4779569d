"""Trial runs of the Silver stages on a source directory, and their data quality statistics.

A trial run returns every validated row even when a failed check blocks publishing, so the rows
can be used to diagnose the failure.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.ingest import publish_bronze
from tillhouse.operators.frames import with_labels, union_by_name
from tillhouse.operators.guards import run_checks
from tillhouse.operators.rules import (
    FLAG_CODES,
    REASON_CODES,
    STATUS,
    accepted,
    count_codes,
)
from tillhouse.registry import job
from tillhouse.silver.dates import clean_dates, validate_dates, read_accepted_dates
from tillhouse.silver.lines import (
    flag_lines,
    validate_lines,
    read_accepted_lines,
    read_clean_lines,
)
from tillhouse.silver.options import (
    GROUP_SIZE,
    OCCURRENCE,
    check_foreign_keys,
    validate_option_groups,
    validate_options,
    read_clean_options,
    count_duplicates_and_orphans,
)
from tillhouse.silver.publish import read_validated
from tillhouse.silver.stages import (
    publish_date_dim,
    publish_order_items,
    publish_order_item_options,
)
from tillhouse.sources.lake import start_run
from tillhouse.sources.schemas import DATE_DIM, ORDER_ITEM_OPTIONS, ORDER_ITEMS
from tillhouse.sources.tables import read_sources, read_table
from tillhouse.storage.tuning import stage_settings


@job
def silver_date_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run Bronze and Silver for the date dimension and return each row with its reason codes."""
    lake, run = start_run(spark)
    sources = read_sources(spark, source_dir, ["date_dim"])
    if run_checks(
        lambda: publish_bronze(lake, run, sources), lambda: publish_date_dim(lake, run)
    ):
        validated = read_validated(lake, "date_dim", run.load_date)
    else:
        validated = _read_validated_dates(spark, source_dir)
    return validated.selectExpr(*DATE_DIM, REASON_CODES, STATUS)


@job
def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run Bronze and Silver for order lines and return each row with its reason and flag codes."""
    lake, run = start_run(spark)
    sources = read_sources(spark, source_dir, ["date_dim", "order_items"])
    if run_checks(
        lambda: publish_bronze(lake, run, sources),
        lambda: publish_date_dim(lake, run),
        lambda: publish_order_items(lake, run),
    ):
        validated = read_validated(lake, "order_items", run.load_date)
    else:
        validated = _read_validated_lines(spark, source_dir)
    return validated.selectExpr(
        *ORDER_ITEMS,
        "_order_date",
        REASON_CODES,
        FLAG_CODES,
        STATUS,
        "_date_dimension_match"
    )


@job
def silver_order_item_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run Bronze and Silver for options and return each row, numbered within its duplicate group."""
    lake, run = start_run(spark)
    sources = read_sources(spark, source_dir, ["order_item_options"])
    with stage_settings(spark):
        lines = read_accepted_lines(spark, source_dir)
    if run_checks(
        lambda: publish_bronze(lake, run, sources),
        lambda: publish_order_item_options(lake, run, lines),
    ):
        validated = read_validated(lake, "order_item_options", run.load_date)
    else:
        validated = _read_validated_options(spark, source_dir)
    return validated.selectExpr(
        *ORDER_ITEM_OPTIONS, GROUP_SIZE, OCCURRENCE, REASON_CODES, FLAG_CODES, STATUS
    )


@job
def quality_code_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows of the three source tables by status, quarantine reason and warning flag."""
    lines = _read_validated_lines(spark, source_dir)
    options = read_clean_options(spark, source_dir)
    tables = {
        "date_dim": _read_validated_dates(spark, source_dir),
        "order_items": lines,
        "order_item_options": validate_options(
            options, check_foreign_keys(options, accepted(lines))
        ),
    }
    return union_by_name(
        with_labels(count_codes(df), table_name=name) for name, df in tables.items()
    )


@job
def option_repeat_orphan_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count exact duplicate options and orphan options that reference no accepted line."""
    options = read_clean_options(spark, source_dir)
    fk_check = check_foreign_keys(options, read_accepted_lines(spark, source_dir))
    return count_duplicates_and_orphans(
        validate_option_groups(options, fk_check), fk_check
    )


def _read_validated_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_dates(clean_dates(read_table(spark, source_dir, "date_dim")))


def _read_validated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    validated = validate_lines(read_clean_lines(spark, source_dir))
    return flag_lines(validated, read_accepted_dates(spark, source_dir))


def _read_validated_options(spark: SparkSession, source_dir: str) -> DataFrame:
    options = read_clean_options(spark, source_dir)
    return validate_options(
        options, check_foreign_keys(options, read_accepted_lines(spark, source_dir))
    )
