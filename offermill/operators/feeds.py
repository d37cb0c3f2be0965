"""Validate, align and union feeds."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, StringType, StructType

from offermill.functions.money import to_money
from offermill.functions.parsing import parse_field
from offermill.schemas import MONEY_TYPE, MONEY_COLUMNS


class FeedError(ValueError):
    """Raised when feeds fail validation and cannot be loaded."""


def require_columns(
    feed: DataFrame, required_columns: Sequence[str], feed_name: str
) -> None:
    """Raise ``FeedError`` if the feed is missing any required column."""
    missing = [column for column in required_columns if column not in feed.columns]
    if missing:
        raise FeedError(f"the {feed_name} feed lacks {', '.join(missing)}")


def align_types(*feeds: DataFrame, by_name: bool = False) -> list[DataFrame]:
    """Apply the first feed's column names to all feeds and cast mismatched types to string.

    Columns match by position unless ``by_name`` is set. Without the cast, a union of numeric and
    string columns coerces the strings to numbers, failing on ``A`` and treating ``01`` as ``1``.
    """
    column_counts = [len(feed.columns) for feed in feeds]
    if len(set(column_counts)) > 1:
        raise FeedError(f"feeds must have equal column counts, not {column_counts}")
    names = feeds[0].columns
    if by_name:
        feeds = [feed.select(names) for feed in feeds]
    string_casts = {
        name: F.col(name).cast("string")
        for position, name in enumerate(names)
        if len({feed.schema[position].dataType for feed in feeds}) > 1
    }
    return [feed.toDF(*names).withColumns(string_casts) for feed in feeds]


def merge_feeds(*feeds: DataFrame, by_name: bool = False) -> DataFrame:
    """Align column types and union the feeds, keeping duplicates. Supports streaming DataFrames."""
    return reduce(DataFrame.union, align_types(*feeds, by_name=by_name))


def merge_tagged_feeds(
    feeds: Mapping[str, DataFrame], tag_col: str = "feed"
) -> DataFrame:
    """Union the feeds, adding a leading column with the name of each row's source feed."""
    return merge_feeds(
        *[df.select(F.lit(name).alias(tag_col), "*") for name, df in feeds.items()]
    )


def row_counts(
    dfs: Mapping[str, DataFrame], times: str | None = None
) -> dict[str, int]:
    """Count the rows of several DataFrames in one job, reading only the ``times`` column.

    If a DataFrame has that column, it is used as the row weight.
    """

    def select_weights(df: DataFrame) -> DataFrame:
        weight = F.col(times) if times in df.columns else F.lit(1)
        return df.select(weight.cast("long").alias("rows"))

    weights_df = merge_tagged_feeds(
        {name: select_weights(df) for name, df in dfs.items()}
    )
    return dict.fromkeys(dfs, 0) | dict(
        weights_df.groupBy("feed").sum("rows").collect()
    )


def check_merge(web: DataFrame, app: DataFrame, merged: DataFrame) -> int:
    """Return the merged row count, raising ``FeedError`` if it is not the sum of the inputs."""
    counts = row_counts({"web": web, "app": app, "merged": merged})
    if counts["merged"] != counts["web"] + counts["app"]:
        raise FeedError(f"the merge lost or gained rows: {counts}")
    return counts["merged"]


def cast_money(
    df: DataFrame, columns: Sequence[str] | None = None, money: DecimalType = MONEY_TYPE
) -> DataFrame:
    """Cast amounts to ``money``, rounding half away from zero. Values that do not fit become null.

    ``columns`` defaults to whichever of ``previous_spend`` and ``spend`` are present.
    """
    if columns is None:
        columns = [name for name in MONEY_COLUMNS if name in df.columns]
    return df.withColumns({name: _cast_column(df, name, money) for name in columns})


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns and cast them to its types, regardless of their source types."""
    return df.select(
        [_cast_column(df, f.name, f.dataType).alias(f.name) for f in schema]
    )


def _cast_column(df: DataFrame, name: str, target: DataType) -> Column:
    source = df.schema[name].dataType
    if source == target:
        return F.col(name)
    if source == DoubleType() and target == MONEY_TYPE:
        return to_money(F.col(name))
    if source == StringType():
        return parse_field(F.col(name), target)
    return F.col(name).try_cast(target)
