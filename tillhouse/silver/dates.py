"""Cleaning and data quality rules for the date dimension."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import calendar_fields
from tillhouse.functions.text import cleaned
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.joins import broadcast_stored_if_small, with_membership
from tillhouse.operators.keys import filter_unique_valid_rows
from tillhouse.operators.rules import passes_rules_expr, validate, exclude_rules
from tillhouse.sources.tables import read_table

_EXPECTED_FIELDS = calendar_fields("date_key")

DATE_REASONS = {
    "MISSING_OR_INVALID_DATE_KEY": "date_key IS NULL",
    "DUPLICATE_DATE_KEY": "_is_repeated",
    "MISSING_OR_INVALID_YEAR": "year IS NULL",
    "YEAR_MISMATCH": f"year <> {_EXPECTED_FIELDS['year']}",
    "MISSING_OR_INVALID_MONTH": "month IS NULL",
    "MONTH_MISMATCH": f"month <> {_EXPECTED_FIELDS['month']}",
    "MISSING_OR_INVALID_WEEK": "week IS NULL",
    "WEEK_MISMATCH": f"week <> {_EXPECTED_FIELDS['week']}",
    "MISSING_DAY_OF_WEEK": "coalesce(day_of_week, '') = ''",
    "DAY_OF_WEEK_MISMATCH": f"lower(day_of_week) <> lower({_EXPECTED_FIELDS['day_of_week']})",
    "MISSING_OR_INVALID_IS_WEEKEND": "is_weekend IS NULL",
    "WEEKEND_FLAG_MISMATCH": f"is_weekend <> {_EXPECTED_FIELDS['is_weekend']}",
    "MISSING_OR_INVALID_IS_HOLIDAY": "is_holiday IS NULL",
    "HOLIDAY_NAME_MISSING": "is_holiday AND holiday_name IS NULL",
    "HOLIDAY_NAME_WITH_FALSE_FLAG": "NOT is_holiday AND holiday_name IS NOT NULL",
}


def clean_dates(raw_dates: DataFrame) -> DataFrame:
    """Trim ``day_of_week`` and ``holiday_name``; only an empty holiday name becomes null."""
    return with_expressions(
        raw_dates, day_of_week="trim(day_of_week)", holiday_name=cleaned("holiday_name")
    )


def validate_dates(dates: DataFrame) -> DataFrame:
    """Add reason codes and a validation status to every cleaned date dimension row."""
    duplicate_keys = dates.groupBy("date_key").count().filter("count > 1").drop("count")
    flagged_dates = with_membership(
        dates, broadcast_stored_if_small(duplicate_keys), "_is_repeated"
    )
    return validate(flagged_dates, DATE_REASONS).drop("_is_repeated")


def filter_accepted_dates(dates: DataFrame) -> DataFrame:
    """Return the cleaned rows that :func:`validate_dates` accepts, without reason codes."""
    return filter_unique_valid_rows(
        dates,
        ["date_key"],
        passes_rules_expr(exclude_rules(DATE_REASONS, "DUPLICATE_DATE_KEY")),
    )


def read_accepted_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and clean the date dimension in ``source_dir`` and return its accepted rows."""
    return filter_accepted_dates(clean_dates(read_table(spark, source_dir, "date_dim")))
