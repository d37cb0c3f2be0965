"""Upsert incoming rows into existing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.operators.feeds import cast_money
from offermill.operators.joins import lookup_join
from offermill.operators.latest import latest_per_key

WAVE_KEY = ("customer", "campaign")
CORRECTION_KEY = ("customer_id",)
CORRECTION_ORDER = ("reported_at", "correction_id")


def upsert_by_key(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all incoming rows plus existing rows with no matching key, compared null-safely.

    The upsert is idempotent, and duplicate keys on either side do not cause fan-out.
    Existing rows are not shuffled if the incoming keys' measured size allows a broadcast.
    """
    unmatched = lookup_join(
        existing, incoming.select(*keys).distinct(), keys, how="left_anti"
    )
    return unmatched.unionByName(incoming)


def clean_corrections(corrections: DataFrame) -> DataFrame:
    """Drop corrections with a null customer ID and round money columns. Supports streaming."""
    valid = corrections.filter(F.col("customer_id").isNotNull())
    return cast_money(
        valid.select(*CORRECTION_KEY, *CORRECTION_ORDER, "conversion", "spend")
    )


def apply_corrections(results: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace all of a customer's results with their latest correction.

    Corrected rows carry ``reported_at`` and ``correction_id``, so that an older correction in a
    later batch cannot overwrite them. Both are null on rows that were never corrected.
    """
    incoming = clean_corrections(corrections)
    existing = cast_money(results).unionByName(
        incoming.limit(0), allowMissingColumns=True
    )
    is_corrected = F.col("correction_id").isNotNull()
    all_corrections = existing.filter(is_corrected).unionByName(incoming)
    latest_corrections = latest_per_key(
        all_corrections, CORRECTION_KEY, CORRECTION_ORDER
    )
    return upsert_by_key(
        existing.filter(~is_corrected), latest_corrections, CORRECTION_KEY
    )
