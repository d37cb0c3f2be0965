"""Running totals and exact quantiles that avoid sorting a whole group in one task.

A window over a group runs in a single task, so the sort range is split into *blocks* of similar
size. Running totals are computed per block, then offset by the totals of the preceding blocks.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.functions.ratios import integer_divide
from offermill.operators.joins import equi_join
from offermill.session import get_shuffle_partitions
from offermill.sources.workspace import checkpoint_to_parquet

_BLOCK = "_block"
# Blocks are hash-partitioned, so the load is balanced only when each task gets many of them.
_BLOCKS_PER_TASK = 16
_MAX_BLOCKS = 20_000


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``<count>_through`` (inclusive running total) and ``<count>_total`` per group.

    ``order_cols`` may be any sort keys that are unique within a group. Blocks are Spark range
    partitions, whose boundaries are sampled, so they must be checkpointed before being read twice.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        _BLOCK, F.spark_partition_id()
    )
    return _accumulate(
        checkpoint_to_parquet(partitioned), group_cols, order_cols, count_cols
    )


def cumulative_histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Sum ``count_cols`` per group and distinct value, and add the ``running_totals`` columns.

    Values must be finite and not null. Blocks come from a quantile sketch of the distinct values,
    which avoids the range shuffle. The sketch only balances the load; the result is exact.
    """
    histogram = checkpoint_to_parquet(
        df.groupBy(*group_cols, value_col).agg(*_sums(count_cols))
    )
    num_blocks = min(
        _BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_BLOCKS
    )
    edges = histogram.approxQuantile(
        value_col, [k / num_blocks for k in range(1, num_blocks)], 0.5 / num_blocks
    )
    splits = [-math.inf, *sorted({0.0, *edges}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=value_col, outputCol=_BLOCK
    ).transform(histogram)
    block_id = F.col(_BLOCK).cast("int")
    if descending:
        return _accumulate(
            bucketed.withColumn(_BLOCK, -block_id),
            group_cols,
            [F.desc(value_col)],
            count_cols,
        )
    return _accumulate(
        bucketed.withColumn(_BLOCK, block_id), group_cols, [value_col], count_cols
    )


def _sums(count_cols: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in count_cols]


def _accumulate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    # This window processes one row per block, regardless of group size.
    offset_window = Window.partitionBy(*group_cols).orderBy(_BLOCK)
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy(*group_cols, _BLOCK)
        .agg(*_sums(count_cols))
        .select(
            *group_cols,
            _BLOCK,
            *[
                (F.sum(name).over(offset_window) - F.col(name)).alias(f"{name}_through")
                for name in count_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ],
        )
    )
    block_window = (
        Window.partitionBy(*group_cols, _BLOCK)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_sums = {
        f"{name}_through": F.col(f"{name}_through") + F.sum(name).over(block_window)
        for name in count_cols
    }
    with_offsets = equi_join(df, offsets, [*group_cols, _BLOCK], nulls_match=True)
    return with_offsets.withColumns(cumulative_sums).drop(_BLOCK)


def exact_quantiles(
    df: DataFrame, value_col: str, num_buckets: int, weight_col: str | None = None
) -> list[Decimal]:
    """Return cut points, where cut ``k`` has rank ``ceil(k * n / num_buckets)`` of ``n`` non-null values."""
    weighted = df.filter(F.col(value_col).isNotNull()).select(
        value_col, (F.col(weight_col) if weight_col else F.lit(1)).alias("rows")
    )
    cumulative_count = F.col("rows_through")
    preceding_count = cumulative_count - F.col("rows")
    # At most ``num_buckets`` values fall on a bucket boundary, which bounds the size of the collect.
    boundaries = (
        cumulative_histogram(weighted, [], value_col, ["rows"])
        .select(
            F.col(value_col).alias("cut"),
            integer_divide(preceding_count * num_buckets, "rows_total").alias(
                "parts_before"
            ),
            integer_divide(cumulative_count * num_buckets, "rows_total").alias(
                "parts_after"
            ),
        )
        .filter(F.col("parts_after") > F.col("parts_before"))
        .collect()
    )
    cut_points = sorted(
        row.cut for row in boundaries for _ in range(row.parts_before, row.parts_after)
    )
    return cut_points[: num_buckets - 1]
