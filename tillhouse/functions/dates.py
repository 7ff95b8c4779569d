"""Date arithmetic. Timestamps are UTC ``timestamp_ntz``, independent of the session time zone."""

import datetime

from tillhouse.functions import sql_literals

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_literal(day: datetime.date | None) -> str:
    """Return a SQL date literal, or a date-typed null for ``None``."""
    return f"DATE'{day.isoformat()}'" if day else "CAST(NULL AS date)"


def truncate_to_month(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def calendar_month_diff(end_date: str, start_date: str) -> str:
    """Return the difference in calendar months, ignoring the day of the month."""
    return f"(12 * (year({end_date}) - year({start_date})) + month({end_date}) - month({start_date}))"


def calendar_fields(day: str) -> dict[str, str]:
    """Derive the year, month, ISO week, English day name and weekend flag from a date."""
    return {
        "year": f"year({day})",
        "month": f"month({day})",
        "week": f"weekofyear({day})",
        "day_of_week": f"elt(weekday({day}) + 1, {sql_literals(DAY_NAMES)})",
        "is_weekend": f"(weekday({day}) >= {DAY_NAMES.index('Saturday')})",
    }


def format_timestamp_millis(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating to milliseconds.

    ``date_format`` would convert through the session time zone and shift times in a DST gap.
    """
    with_decimal_point = f"overlay(CAST({timestamp} AS string) PLACING '.' FROM 20)"
    return f"rpad({with_decimal_point}, 23, '0')"
