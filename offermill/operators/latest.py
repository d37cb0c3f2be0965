"""Deduplicate rows by keeping the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by ``order_by``, with partial aggregation before the shuffle."""
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(df.columns)
