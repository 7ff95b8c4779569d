"""Extends the supplied one-year date dimension to cover the full order history."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.functions.dates import calendar_fields, date_literal
from tillhouse.functions.numbers import total
from tillhouse.operators.frames import union_by_name
from tillhouse.registry import job
from tillhouse.silver.dates import read_accepted_dates
from tillhouse.silver.lines import ORDER_DATE, read_accepted_lines
from tillhouse.storage.scratch import checkpoint_with_metrics


def extend_calendar(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Return one row per day across the combined date range of the accepted lines and dates.

    Holidays cannot be derived from a date, so holiday columns are null for days not in ``dates``.
    """
    daily_counts = lines.groupBy(*aliased_columns(date_key=ORDER_DATE)).agg(
        *aliased_columns(lines="count(*)")
    )
    known_dates, date_range = checkpoint_with_metrics(
        union_by_name(
            [daily_counts, dates.select("date_key", "is_holiday", "holiday_name")]
        ),
        first="min(date_key)",
        days="coalesce(datediff(max(date_key), min(date_key)) + 1, 0)",
    )
    date_spine = lines.sparkSession.range(date_range["days"], numPartitions=1).select(
        *aliased_columns(
            date_key=f"date_add({date_literal(date_range['first'])}, int(id))"
        )
    )
    columns = aliased_columns(
        **calendar_fields("date_key"),
        is_supplied="count(is_holiday) > 0",
        is_holiday="max(is_holiday)",
        holiday_name="max(holiday_name)",
        line_count=total("lines"),
    )
    return union_by_name([known_dates, date_spine]).groupBy("date_key").agg(*columns)


@job
def date_dim_extension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extend the date dimension over the full order history, leaving unknown holidays null."""
    lines = read_accepted_lines(spark, source_dir)
    dates = read_accepted_dates(spark, source_dir)
    return extend_calendar(lines, dates)
