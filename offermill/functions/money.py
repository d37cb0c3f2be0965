"""Monetary expressions. Amounts are stored in whole units, rounded half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offermill.schemas import AVERAGE_MONEY_TYPE, MONEY_TYPE

_OVERFLOW_THRESHOLD = 10**MONEY_TYPE.precision - 0.5


def to_money(amount: Column) -> Column:
    """Round a floating-point amount to ``MONEY_TYPE``; NaN, infinity and overflow become null.

    ``trunc(2x) - trunc(x)`` rounds half away from zero exactly. It is equivalent to a decimal
    cast, which converts via a string and is several times slower.
    """
    rounded = (amount * 2).cast("long") - amount.cast("long")
    return F.when(F.abs(amount) < _OVERFLOW_THRESHOLD, rounded.cast(MONEY_TYPE))


def average_money(amount: Column) -> Column:
    """Average the non-null amounts to four decimal places; return null if there are none.

    Spark's ``avg`` sums low-precision decimals as doubles, which loses precision on large tables.
    """
    return F.try_divide(F.sum(amount), F.count(amount)).cast(AVERAGE_MONEY_TYPE)
