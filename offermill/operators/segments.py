"""Aggregate totals by segment across several dimensions in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.operators.feeds import merge_tagged_feeds


def sum_aggregates(partial_totals: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Build a sum expression for each non-key column, preserving its name and type."""
    return [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in partial_totals.schema
        if field.name not in keys
    ]


def totals_by_segment(
    df: DataFrame, dimensions: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate additive measures by ``dimension`` and ``segment`` (its value as a string).

    Rows are pre-aggregated by all dimensions before the unpivot, so each input row is hashed only
    once and only the aggregated rows are cast to string.
    """
    partial_totals = df.groupBy(*dimensions).agg(*measures)
    measure_columns = [
        column for column in partial_totals.columns if column not in dimensions
    ]
    return (
        partial_totals.withColumns(
            {name: F.col(name).cast("string") for name in dimensions}
        )
        .unpivot(measure_columns, list(dimensions), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(*sum_aggregates(partial_totals, dimensions))
    )


def counts_by_segment(
    sources: Mapping[str, DataFrame], dimensions: Sequence[str]
) -> DataFrame:
    """Count rows per segment, with one ``<source>_rows`` column for each source table."""
    merged_df = merge_tagged_feeds(
        {name: df.select(*dimensions) for name, df in sources.items()}
    )
    counts = [
        F.count_if(F.col("feed") == name).alias(f"{name}_rows") for name in sources
    ]
    return totals_by_segment(merged_df, dimensions, counts)
