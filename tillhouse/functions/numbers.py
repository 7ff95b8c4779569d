"""SQL expression builders for exact monetary arithmetic."""

from decimal import Decimal

MONEY_TYPE = "decimal(20,2)"
PRICE_TYPE = "decimal(18,2)"


def cast_money(amount: str) -> str:
    """Cast the amount to the money type used by the Gold tables."""
    return f"CAST({amount} AS {MONEY_TYPE})"


def total(value: str, where: str | None = None) -> str:
    """Sum the value over rows matching ``where``, defaulting to 0 if there are no values."""
    term = f"if({where}, {value}, NULL)" if where else value
    return f"coalesce(sum({term}), 0)"


def money_total(amount: str, where: str | None = None) -> str:
    """Return :func:`total` cast to ``MONEY_TYPE``."""
    return cast_money(total(amount, where))


def subtotal(amount: str, where: str | None = None) -> str:
    """Sum like :func:`money_total`, but as ``PRICE_TYPE``, for many small groups such as orders.

    Spark sums decimals at a precision above 18 digits, which it stores as byte arrays. Integer
    cents and the 18-digit result are plain 64-bit values in memory and in the shuffle.
    """
    cents = total(f"bigint(({amount}) * 100)", where)
    return f"CAST({cents} * 0.01 AS {PRICE_TYPE})"


def deterministic_sum(value: str) -> str:
    """Sum doubles as decimals so that the result does not depend on row order."""
    return f"double(sum(CAST(bigint(rint(({value}) * 1e9)) AS decimal(19,0)))) / 1e9"


def deterministic_mean(value: str) -> str:
    """Compute the mean using :func:`deterministic_sum`; null if there are no rows."""
    return f"try_divide({deterministic_sum(value)}, count(*))"


def ratio(numerator: str, denominator: str) -> str:
    """Return the quotient as a double, or null if the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def percent(numerator: str, denominator: str) -> str:
    """Return the percentage as a double, or null if the denominator is 0."""
    return ratio(f"100 * ({numerator})", denominator)


def rounded_ratio(numerator: str, denominator: str, places: int = 2) -> str:
    """Round the exact quotient half away from zero; null unless the denominator is positive.

    Spark rounds a decimal quotient to a fixed scale, so rounding it again can give the wrong
    result for a value just below a midpoint. Integer division avoids this double rounding.
    """
    dividend, divisor = (
        f"CAST({operand} AS decimal(26,2))" for operand in (numerator, denominator)
    )
    scaled = f"{dividend} * {2 * 10**places} + if({dividend} < 0, -1, 1) * {divisor}"
    quotient = f"({scaled}) div if({divisor} > 0, {divisor} * 2, NULL)"
    return f"CAST(({quotient}) * {Decimal(1).scaleb(-places)} AS decimal(20,{places}))"


def rounded_mean(value: str) -> str:
    """Compute the exact mean of the non-null values, rounded to 2 decimal places."""
    return rounded_ratio(f"sum({value})", f"count({value})")


def rounded_percent(numerator: str, denominator: str) -> str:
    """Round the exact percentage to 2 decimal places; null if the denominator is 0."""
    return rounded_ratio(f"100 * ({numerator})", denominator)


def precise_percent(numerator: str, denominator: str) -> str:
    """Round the exact percentage to 4 decimal places; 0 if the denominator is 0."""
    percentage = rounded_ratio(f"100 * ({numerator})", denominator, places=4)
    return f"CAST(coalesce({percentage}, 0) AS decimal(7,4))"
