"""Joins for skewed data, where one key (such as the guest account) has a large share of rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from offermill.session import get_shuffle_partitions
from offermill.sources.workspace import checkpoint_to_parquet

BROADCAST_BYTES = 64 * 2**20
SALT = "_salt"
_SPLIT_ID = "_piece"

# Use enough hash buckets that uniformly distributed keys fill each to 1/16 of the hot threshold.
_BUCKETS_PER_HOT_SHARE = 16
_MAX_SPLITS = 200_000


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table with ``rows`` rows, identified by their hash buckets.

    ``slots`` is the number of buckets, and ``pieces`` maps each hot bucket to its number of splits.
    The few non-skewed keys that share a bucket with a hot key are also treated as hot.
    """

    keys: Sequence[str]
    slots: int
    pieces: Mapping[int, int]
    rows: int

    def matches(self) -> Column:
        """Return whether a row's key is hot."""
        return _slot(self.keys, self.slots).isin(*self.pieces)

    def piece_count(self) -> Column:
        """Return the number of splits for a row's key, or 1 if it is not hot."""
        splits_by_bucket = F.create_map(
            *map(F.lit, chain.from_iterable(self.pieces.items()))
        )
        num_splits = splits_by_bucket.cast("map<long, long>")[
            _slot(self.keys, self.slots)
        ]
        return F.when(self.matches(), num_splits).otherwise(1)

    def salted(self, left: DataFrame) -> DataFrame:
        """Add a ``SALT`` column that distributes each hot key's rows across its splits."""
        return left.withColumn(SALT, F.pmod(row_salt(left), self.piece_count()))

    def repeated(self, right: DataFrame) -> DataFrame:
        """Replicate each row once per ``SALT`` value of its key."""
        return right.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self.piece_count() - 1))
        )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_splits: int | None = None
) -> HotKeys:
    """Find the keys that account for at least ``1 / max_splits`` of the rows.

    The default threshold is a quarter of an average shuffle partition. The key columns are scanned
    once into a count-min sketch of depth 1. At most ``max_splits`` buckets can be hot, which bounds
    the data collected to the driver regardless of key cardinality.
    """
    max_splits = max_splits or min(
        4 * get_shuffle_partitions(rows.sparkSession), _MAX_SPLITS
    )
    num_buckets = _BUCKETS_PER_HOT_SHARE * max_splits
    counts_df = (
        rows.select(_slot(keys, num_buckets).alias("slot")).rollup("slot").count()
    )
    bucket_counts = dict(
        counts_df.orderBy(F.desc("count"), "slot").take(max_splits + 1)
    )
    total_rows = bucket_counts.pop(None, 0)
    splits_by_bucket = {
        bucket: math.ceil(count * max_splits / total_rows)
        for bucket, count in bucket_counts.items()
        if count * max_splits >= total_rows
    }
    return HotKeys(tuple(keys), num_buckets, splits_by_bucket, total_rows)


def row_salt(rows: DataFrame) -> Column:
    """Hash the partition ID and row values into a salt that is stable across retries.

    This spreads out rows that share a key, including exact duplicates in different partitions.
    """
    return F.xxhash64(F.spark_partition_id(), *rows.columns)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join on same-named keys, salting the left side's hot keys to spread them across tasks.

    Each left row of a hot key is assigned one salt, and the matching right rows are replicated for
    every salt, so the result equals an unsalted join. ``hot`` is computed from ``left`` by default;
    pass it explicitly when ``left`` is a streaming DataFrame or is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted {how} join would repeat unmatched right rows")
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"key {key} must have the same type on both sides")
    hot = hot or find_hot_keys(left, keys)
    if not set(hot.keys) <= set(keys):
        raise ValueError(f"hot keys {hot.keys} must be among the join keys")
    if not hot.pieces:
        return equi_join(left, right, keys, how, nulls_match)
    joined_df = equi_join(
        hot.salted(left), hot.repeated(right), [*keys, SALT], how, nulls_match
    )
    return joined_df.drop(SALT)


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, right_hot: HotKeys, hot: HotKeys | None = None
) -> DataFrame:
    """Run a left ``salted_join`` that also splits the right side's hot keys, ``right_hot``.

    Right rows are assigned to splits by a hash of their values, so aggregate duplicates into counts
    first. Left rows are replicated only for non-empty splits, so the fan-out never exceeds the
    output size.
    """
    keys = right_hot.keys
    hot = hot or find_hot_keys(left, keys)
    if not right_hot.pieces:
        return salted_join(left, right, keys, hot=hot)
    split_right = right.withColumn(
        _SPLIT_ID, F.pmod(F.xxhash64(*right.columns), right_hot.piece_count())
    )
    replicated_left = salted_join(
        left, split_right.select(*keys, _SPLIT_ID).distinct(), keys, hot=hot
    )
    return salted_join(replicated_left, split_right, [*keys, _SPLIT_ID], hot=hot).drop(
        _SPLIT_ID
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on same-named keys, returning the left columns in order, then non-key right columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table and return whether its estimated size is within the broadcast threshold."""
    row_bytes = _estimate_size_bytes(F.struct(*table.columns), table.schema)
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    use_broadcast: bool | None = None,
    how: str = "left",
) -> DataFrame:
    """Run a null-safe join against a lookup table that is usually small but has no size limit.

    Uses a broadcast join if the table fits and a salted join otherwise. The table is checkpointed
    and measured unless the caller passes the result of ``fits_broadcast`` as ``use_broadcast``.
    """
    if use_broadcast is None:
        table = checkpoint_to_parquet(table)
        use_broadcast = fits_broadcast(table)
    if use_broadcast:
        return equi_join(rows, F.broadcast(table), keys, how, nulls_match=True)
    return salted_join(rows, table, keys, how, nulls_match=True)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Return an upper bound on a value's bytes in a row, including its field slot and padding."""
    data_bytes = F.lit(0)
    if isinstance(kind, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        data_bytes = sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            data_bytes,
        )
    elif isinstance(kind, MapType):
        data_bytes = _estimate_size_bytes(F.map_keys(value), ArrayType(kind.keyType))
        data_bytes += _estimate_size_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    elif isinstance(kind, ArrayType):
        zero = F.lit(0).cast("long")
        data_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType)
        )
    return 16 + F.coalesce(data_bytes, F.lit(0)).cast("long")


def _slot(keys: Sequence[str], slots: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots))
