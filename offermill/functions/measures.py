"""Shared report measures, defined once for consistency.

An *offer* is a row. A *response* is an offer with a non-null outcome. A *conversion* is an offer
whose outcome is exactly 1.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_conversion() -> Column:
    """Return whether the offer led to a purchase."""
    return F.col("conversion") == 1


def is_labelled() -> Column:
    """Return whether the outcome is a valid binary label (0 or 1)."""
    return F.col("conversion").isin(0, 1)


def offer_count() -> Column:
    """Count all rows as ``offers``."""
    return F.count("*").alias("offers")


def response_count() -> Column:
    """Count non-null outcomes as ``responses``."""
    return F.count("conversion").alias("responses")


def conversion_count() -> Column:
    """Count converted offers as ``conversions``."""
    return F.count_if(is_conversion()).alias("conversions")


def total_spend() -> Column:
    """Sum ``spend``; the result is null if there are no non-null amounts."""
    return F.sum("spend").alias("spend")


def outcome_totals() -> list[Column]:
    """Return the ``offers``, ``responses``, ``conversions`` and ``spend`` aggregates."""
    return [offer_count(), response_count(), conversion_count(), total_spend()]
