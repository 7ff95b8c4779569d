"""Strict parsers for values in text source files.

Spark's casts accept far more than the source format allows (exponents, partial dates, time zone
names), so each parser validates the expected format first. Invalid input becomes null and
never raises, whether or not ANSI mode is enabled.
"""

from tillhouse.functions.numbers import PRICE_TYPE

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?"

TIME_PATTERN = (
    rf"{_YEAR_PATTERN}-\d\d-\d\d[T ]{_TIME_OF_DAY_PATTERN}{_UTC_OFFSET_PATTERN}"
)
DATE_PATTERN = rf"\d\d-\d\d-{_YEAR_PATTERN}"
AMOUNT_PATTERN = r"-?\d{1,10}(?:\.\d{1,2})?"
INTEGER_PATTERN = r"-?\d{1,9}"


def parse_time(text: str) -> str:
    """Parse an ISO 8601 timestamp to a UTC ``timestamp_ntz``, assuming UTC if it has no offset."""
    offset = f"(try_cast(substr({text}, -5, 2) AS int) * 60 + try_cast(substr({text}, -2) AS int))"
    signed_offset = f"CASE substr({text}, -6, 1) WHEN '+' THEN {offset} WHEN '-' THEN -{offset} ELSE 0 END"
    utc_timestamp = (
        f"try_cast({text} AS timestamp_ntz) - INTERVAL '1' MINUTE * {signed_offset}"
    )
    return _if_matches(text, TIME_PATTERN, utc_timestamp)


def parse_date(text: str) -> str:
    """Parse a date in ``dd-MM-yyyy`` format."""
    iso_date = (
        f"concat(substr({text}, 7, 4), substr({text}, 3, 4), substr({text}, 1, 2))"
    )
    return _if_matches(text, DATE_PATTERN, f"try_cast({iso_date} AS date)")


def parse_amount(text: str) -> str:
    """Parse a monetary amount with at most two decimal places."""
    return _if_matches(text, AMOUNT_PATTERN, f"try_cast({text} AS {PRICE_TYPE})")


def parse_integer(text: str) -> str:
    """Parse an integer of at most nine digits."""
    return _if_matches(text, INTEGER_PATTERN, f"try_cast({text} AS int)")


def parse_flag(text: str) -> str:
    """Parse a boolean from true/false (case-insensitive) or 1/0."""
    return f"""CASE
        WHEN lower({text}) IN ('true', '1') THEN true
        WHEN lower({text}) IN ('false', '0') THEN false
    END"""


def flag_as_bit(text: str) -> str:
    """Map true/false (case-insensitive) to '1'/'0', the only values a database load accepts."""
    return f"CASE lower({text}) WHEN 'true' THEN '1' WHEN 'false' THEN '0' END"


def _if_matches(text: str, pattern: str, value: str) -> str:
    return rf"if({text} RLIKE r'\A{pattern}\z', {value}, NULL)"
