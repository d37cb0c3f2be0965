"""Zero-safe division and overflow-safe integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def to_wide_decimal(count: Column | str) -> Column:
    """Cast to ``decimal(38,0)``, since the product of two row counts can overflow 64 bits."""
    return _to_column(count).cast("decimal(38,0)")


def integer_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the exact integer quotient, or null if the denominator is zero."""
    return F.call_function(
        "div", _to_column(numerator), F.nullifzero(_to_column(denominator))
    )


def ratio_exceeds(left: tuple[str, str], right: tuple[str, str]) -> Column:
    """Return whether the left ``(total, count)`` ratio exceeds the right, in exact arithmetic."""
    (left_total, left_count), (right_total, right_count) = left, right
    return to_wide_decimal(left_total) * F.col(right_count) > to_wide_decimal(
        right_total
    ) * F.col(left_count)
