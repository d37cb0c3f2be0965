"""Line-level layout validation, type inference and strict parsing for landed CSV files.

The checks operate on the line archive (``feed, file_name, line_no, line_text``). Lines are
validated within their partitions and only aggregates are shuffled, so one large file costs no more
than many small ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from offermill.functions.parsing import is_blank, parse_field, split_fields
from offermill.schemas import BATCH_FEEDS, FEEDS, OFFER_FEEDS, FeedLayout
from offermill.sources.workspace import checkpoint_to_parquet

# Reason codes for rejected lines.
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"

# Type widening order: each type accepts all values of the preceding types.
_TYPES = ("int", "bigint", "double", "string")
_FILE_KEY = ["feed", "file_name"]


def check_layout(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Validate each file's header and count its data, blank, short and long lines."""
    header = F.replace(_per_feed(lambda layout: layout.header), F.lit(","), F.lit(sep))
    text = F.col("line_text")
    is_header = header.isNotNull() & (F.col("line_no") == 1)
    extra_fields = F.size(split_fields(text, sep)) - _per_feed(
        lambda layout: len(layout.schema)
    )
    checked = lines.filter(F.col("feed").isin(*FEEDS)).select(
        *_FILE_KEY,
        F.when(header.isNotNull(), is_header & (text == header)).alias("good_header"),
        (~is_header & is_blank(text)).alias("blank"),
        F.when(~is_header & ~is_blank(text), extra_fields).alias("extra_fields"),
    )
    return checked.groupBy(_FILE_KEY).agg(
        F.bool_or("good_header").alias("header_ok"),
        F.count("extra_fields").alias("data_lines"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if(F.col("extra_fields") < 0).alias("short_lines"),
        F.count_if(F.col("extra_fields") > 0).alias("long_lines"),
    )


def infer_column_types(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Infer the narrowest type that fits all values of each header field in each file.

    ``merged_type`` is inferred across all files that are merged: both offer feeds, or all results.
    Spark's built-in inference gives only one schema per folder and would read dates as timestamps.
    """
    lines = lines.filter(F.col("feed").isin(*BATCH_FEEDS))
    is_offer_feed = F.col("feed").isin(*OFFER_FEEDS).alias("is_offer_feed")
    file_ranks = checkpoint_to_parquet(
        _max_type_ranks(_split_data_lines(lines, sep), _FILE_KEY)
    )
    merged_ranks = file_ranks.groupBy(is_offer_feed, "position").agg(
        F.max("widest").alias("merged")
    )
    # Deduplicate headers, since every part of a restored file repeats its header.
    headers = lines.filter(
        (F.col("line_no") == 1) & ~is_blank(F.col("line_text"))
    ).distinct()
    header_fields = headers.select(
        *_FILE_KEY,
        is_offer_feed,
        F.posexplode(split_fields(F.col("line_text"), sep)).alias("position", "name"),
    )
    return (
        header_fields.join(file_ranks, [*_FILE_KEY, "position"], "left")
        .join(merged_ranks, ["is_offer_feed", "position"], "left")
        .select(
            *_FILE_KEY,
            (F.col("position") + 1).alias("field_no"),
            F.nullif("name", F.lit("")).alias("column_name"),
            _type_name("widest").alias("inferred_type"),
            _type_name("merged").alias("merged_type"),
        )
    )


def infer_schema(lines: DataFrame, names: Sequence[str], sep: str = ",") -> StructType:
    """Infer one schema for files with headers, using the given names and the narrowest types."""
    return StructType(
        [
            *map(
                StructField,
                names,
                infer_narrowest_types(_split_data_lines(lines, sep), len(names)),
            )
        ]
    )


def infer_narrowest_types(fields_df: DataFrame, num_columns: int) -> list[DataType]:
    """Infer the narrowest type for the first ``num_columns`` positions of the ``fields`` array."""
    type_ranks = _max_type_ranks(fields_df, []).filter(F.col("position") < num_columns)
    types = dict(type_ranks.select("position", _type_name("widest")).collect())
    return [
        DataType.fromDDL(types.get(position, "string"))
        for position in range(num_columns)
    ]


def check_lines(lines: DataFrame, feed: str, sep: str = ",") -> DataFrame:
    """Validate one feed's data lines against its schema using ``check_fields``."""
    return check_fields(
        data_lines(lines.filter(F.col("feed") == feed)), FEEDS[feed].schema, sep
    )


def check_fields(lines: DataFrame, schema: StructType, sep: str = ",") -> DataFrame:
    """Strictly parse each ``line_text`` against the schema. Supports streaming DataFrames.

    Adds ``record``, a struct of typed fields, and ``reason``, which is null for valid lines and
    otherwise 'field_count' or 'bad_number'. For 'bad_number', ``bad_column`` names the first
    column that failed to parse.
    """
    raw = {
        name: F.nullif(F.get("fields", i), F.lit(""))
        for i, name in enumerate(schema.names)
    }
    record = F.struct(
        *[parse_field(raw[f.name], f.dataType).alias(f.name) for f in schema]
    )
    bad_column = F.coalesce(
        *[
            F.when(raw[f.name].isNotNull() & F.col("record")[f.name].isNull(), f.name)
            for f in schema
            if f.dataType != StringType()
        ]
    )
    count_mismatch = F.size("fields") != len(schema)
    reason = F.when(count_mismatch, FIELD_COUNT).when(
        bad_column.isNotNull(), BAD_NUMBER
    )
    return (
        lines.withColumn(
            "fields", _optimizer_barrier(split_fields(F.col("line_text"), sep))
        )
        .withColumn("record", _optimizer_barrier(record))
        .withColumns(
            {"reason": reason, "bad_column": F.when(~count_mismatch, bad_column)}
        )
        .drop("fields")
    )


def accepted_rows(checked: DataFrame) -> DataFrame:
    """Return the parsed records of the lines that passed ``check_lines``."""
    return checked.filter(F.col("reason").isNull()).select("record.*")


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their source and rejection reason."""
    rejected = checked.filter(F.col("reason").isNotNull())
    return rejected.select(*_FILE_KEY, "line_no", "reason", "bad_column", "line_text")


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header and blank lines. Assumes every file has a header."""
    return lines.filter((F.col("line_no") != 1) & ~is_blank(F.col("line_text")))


def _split_data_lines(lines: DataFrame, sep: str) -> DataFrame:
    return data_lines(lines).withColumn("fields", split_fields(F.col("line_text"), sep))


def _max_type_ranks(fields_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the ``_TYPES`` index of the widest type required per group and field position."""
    value, long_value = F.col("value"), F.col("whole")
    type_rank = (
        F.when(long_value.between(-(2**31), 2**31 - 1), _TYPES.index("int"))
        .when(long_value.isNotNull(), _TYPES.index("bigint"))
        .when(parse_field(value, DoubleType()).isNotNull(), _TYPES.index("double"))
        .otherwise(_TYPES.index("string"))
    )
    return (
        fields_df.select(*group_keys, F.posexplode("fields").alias("position", "value"))
        .filter(value != "")
        .withColumn("whole", parse_field(value, LongType()))
        .groupBy(*group_keys, "position")
        .agg(F.max(type_rank).alias("widest"))
    )


def _type_name(rank_col: str) -> Column:
    return F.coalesce(F.get(F.lit(list(_TYPES)), F.col(rank_col)), F.lit("string"))


def _per_feed(get_value: Callable[[FeedLayout], object]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("feed") == feed, get_value(layout))
            for feed, layout in FEEDS.items()
        ]
    )


def _optimizer_barrier(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into each filter that uses it."""
    return F.explode(F.array(expr))
