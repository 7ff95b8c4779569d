"""Silver validation for extracts in which every column is a string.

Values are parsed strictly. An unparsable value becomes null, so its row is quarantined with
a reason code instead of failing the job.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import parsing
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.guards import run_checks
from tillhouse.operators.rules import REASON_CODES, STATUS
from tillhouse.registry import job
from tillhouse.silver.dates import clean_dates, validate_dates
from tillhouse.silver.lines import filter_accepted_lines, clean_lines, validate_lines
from tillhouse.silver.options import check_foreign_keys, clean_options, validate_options
from tillhouse.silver.publish import read_validated
from tillhouse.silver.stages import publish_validated
from tillhouse.sources.control import StageTracker
from tillhouse.sources.lake import start_run
from tillhouse.sources.schemas import SOURCE_TABLES
from tillhouse.sources.tables import read_table

_PARSERS = {
    "timestamp_ntz": parsing.parse_time,
    "date": parsing.parse_date,
    "decimal(12,2)": parsing.parse_amount,
    "int": parsing.parse_integer,
    "boolean": parsing.parse_flag,
}


def cast_to_source_schema(raw_df: DataFrame, table: str) -> DataFrame:
    """Cast string columns to the source table's types, trimming spaces before parsing."""
    target_types = {
        name: dtype for name, dtype in SOURCE_TABLES[table].items() if dtype != "string"
    }
    trimmed = with_expressions(
        raw_df, **{name: f"trim({name})" for name in target_types}
    )
    return with_expressions(
        trimmed, **{name: _PARSERS[dtype](name) for name, dtype in target_types.items()}
    )


@job
def extract_date_dim_quality(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Cast and validate a string-typed extract of the date dimension."""
    dates = clean_dates(_read_typed(spark, source_dir, "date_dim"))
    return _publish("date_dim", dates, validate_dates(dates), lake_root)


@job
def extract_order_items_quality(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Cast and validate a string-typed extract of order lines."""
    lines = clean_lines(_read_typed(spark, source_dir, "order_items"))
    return _publish("order_items", lines, validate_lines(lines), lake_root)


@job
def extract_options_quality(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Cast a string-typed options extract and validate it against the accompanying order lines."""
    lines = filter_accepted_lines(
        clean_lines(_read_typed(spark, source_dir, "order_items"))
    )
    options = clean_options(_read_typed(spark, source_dir, "order_item_options"))
    fk_check = check_foreign_keys(options, lines)
    return _publish(
        "order_item_options", options, validate_options(options, fk_check), lake_root
    )


def _read_typed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return cast_to_source_schema(
        read_table(spark, source_dir, f"extract_{table}"), table
    )


def _publish(
    table: str, source: DataFrame, validated: DataFrame, lake_root: str | None
) -> DataFrame:
    """Publish as ``extract_<table>``, separate from the daily workflow's tables."""
    lake, run = start_run(validated.sparkSession, lake_root)
    output_table = f"extract_{table}"

    def publish() -> None:
        with StageTracker(lake, output_table, run) as tracker:
            publish_validated(tracker, output_table, source, validated)

    df = (
        read_validated(lake, output_table, run.load_date)
        if run_checks(publish)
        else validated
    )
    return df.selectExpr(*SOURCE_TABLES[table], REASON_CODES, STATUS)
