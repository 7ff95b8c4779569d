"""Validation checks that fail a job before it overwrites any output."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillhouse.errors import ValidationError

_log = logging.getLogger(__name__)
_listeners: list[Callable[[ValidationError], None]] = []


def require(condition: bool, message: str) -> None:
    """Raise ``ValidationError`` if the condition is false."""
    if not condition:
        raise ValidationError(message)


def require_all(checks: Mapping[str, bool], subject: str) -> None:
    """Raise a ``ValidationError`` listing the failed checks, if there are any."""
    failed = [name for name, passed in checks.items() if not passed]
    require(not failed, f"{subject} failed: {', '.join(failed)}")


def require_columns(df: DataFrame, columns: Iterable[str], subject: str) -> DataFrame:
    """Return the DataFrame, or raise ``ValidationError`` if a required column is missing."""
    missing = [name for name in columns if name not in df.columns]
    require(not missing, f"{subject} lacks the columns {', '.join(missing)}")
    return df


def require_positive(**arguments: int) -> None:
    """Refuse an argument that is not a positive whole number."""
    for name, value in arguments.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise ValueError(f"{name} must be a positive whole number, not {value!r}")


def run_checks(*steps: Callable[[], object]) -> bool:
    """Run the steps in order; on ``ValidationError``, log it, notify listeners and return False."""
    try:
        for step in steps:
            step()
    except ValidationError as error:
        _log.warning("not published: %s", error)
        for listener in _listeners:
            listener(error)
        return False
    return True


@contextmanager
def noting_refusals() -> Iterator[list[ValidationError]]:
    """Collect validation errors that jobs in any thread report in their result without raising."""
    errors: list[ValidationError] = []
    _listeners.append(errors.append)
    try:
        yield errors
    finally:
        _listeners.remove(errors.append)
