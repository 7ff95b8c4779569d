"""Date ranges of the extracts and calendar coverage of the order history."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.assessment.extracts import DATES, LINES, read_stripped
from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import precise_percent, total
from tillhouse.functions.parsing import parse_date, parse_time
from tillhouse.operators.frames import with_labels, union_by_name
from tillhouse.operators.keys import compute_foreign_key_stats
from tillhouse.registry import job
from tillhouse.sources.csv_files import save_report


def parse_order_dates(lines_df: DataFrame) -> DataFrame:
    """Parse the UTC ``day`` of each trimmed order line; missing or invalid timestamps become null."""
    return lines_df.select(
        *aliased_columns(day=f"date({parse_time('creation_time_utc')})")
    )


def calendar_days(date_dim_df: DataFrame) -> DataFrame:
    """Parse the ``day`` of each trimmed calendar row; missing or invalid dates become null."""
    return date_dim_df.select(*aliased_columns(day=parse_date("date_key")))


def summarize_date_range(days_df: DataFrame) -> DataFrame:
    """Return one row with the min and max date, distinct date count and null date count."""
    return (
        days_df.groupBy("day")
        .count()
        .agg(
            *aliased_columns(
                minimum_date="min(day)",
                maximum_date="max(day)",
                distinct_dates="count(day)",
                invalid_or_missing_dates=total("count", "day IS NULL"),
            )
        )
    )


def coverage_by_year(order_dates_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Count order lines with and without a matching calendar date, per order year.

    Lines with a missing or invalid timestamp are grouped under a null year.
    """
    day_stats_df = compute_foreign_key_stats(
        order_dates_df, calendar_df, ["day"]
    ).filter("child_rows > 0")
    row_count = total("child_rows")
    matched_count = total("child_rows", "has_parent")
    return day_stats_df.groupBy(*aliased_columns(order_year="year(day)")).agg(
        *aliased_columns(
            order_item_rows=row_count,
            matched_date_rows=matched_count,
            unmatched_date_rows=f"{row_count} - {matched_count}",
            match_rate_percent=precise_percent(matched_count, row_count),
        )
    )


@job
def source_date_ranges(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the date range and invalid or missing date count of the order and calendar extracts."""
    days_by_table = _read_days(spark, source_dir)
    ranges_df = union_by_name(
        with_labels(summarize_date_range(df), table_name=name)
        for name, df in days_by_table.items()
    )
    return save_report(
        ranges_df, output_dir, "date_range_summary", order=["table_name"]
    )


@job
def source_date_coverage(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how many extracted order lines the supplied calendar covers, per order year."""
    days_by_table = _read_days(spark, source_dir)
    coverage_df = coverage_by_year(days_by_table[LINES], days_by_table[DATES])
    return save_report(
        coverage_df, output_dir, "date_coverage_by_year", order=["order_year"]
    )


def _read_days(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        LINES: parse_order_dates(read_stripped(spark, source_dir, LINES)),
        DATES: calendar_days(read_stripped(spark, source_dir, DATES)),
    }
