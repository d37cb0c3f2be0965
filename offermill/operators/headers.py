"""Read CSV files of unknown schema, using each file's header and inferring types from all data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from offermill.functions.parsing import is_blank, lower_ascii, parse_field, split_fields
from offermill.operators.joins import lookup_join
from offermill.operators.layout import data_lines, infer_narrowest_types
from offermill.session import column_named, create_small_dataframe
from offermill.sources.archive import read_numbered_lines
from offermill.sources.workspace import checkpoint_to_parquet


def read_by_header(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Read one row per data line, with the union of all header columns sorted by name.

    Column names are ASCII-lowercased but not trimmed. An empty name becomes ``_c<position>``, and
    the first occurrence is used if a header repeats a name. Fields are mapped by their own file's
    header: extra fields are dropped, and empty or missing fields are null. Files with a blank first
    line are skipped. Each column gets the narrowest of int, bigint, double and string that fits.
    """
    lines = read_numbered_lines(spark, {"": folder}).select(
        "path", "line_no", "line_text"
    )
    fields = split_fields(F.col("line_text"), sep)
    header_lines = lines.filter((F.col("line_no") == 1) & ~is_blank(F.col("line_text")))
    headers = checkpoint_to_parquet(
        header_lines.select(
            "path", F.transform(fields, _normalize_column_name).alias("names")
        )
    )
    # Safe to collect: the driver needs these column names for the output schema anyway.
    names = sorted(
        name for (name,) in headers.select(F.explode("names")).distinct().collect()
    )
    all_names = F.lit(names).cast("array<string>")
    indices = F.transform(
        all_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    values = F.transform(
        "places", lambda index: F.nullif(F.get("fields", index), F.lit(""))
    )
    aligned_df = (
        lookup_join(
            data_lines(lines), headers.select("path", indices.alias("places")), ["path"]
        )
        .filter(F.col("places").isNotNull())
        .withColumn("fields", F.explode(F.array(fields)))
        .select(values.alias("fields"))
    )
    types = enumerate(infer_narrowest_types(aligned_df, len(names)))
    columns = [parse_field(F.col("fields")[i], data_type) for i, data_type in types]
    return aligned_df.select(columns).toDF(*names)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, type, row count, non-null count and distinct count."""
    row_count = df.count()
    columns_df = create_small_dataframe(
        df.sparkSession,
        [
            (i, name, data_type, row_count)
            for i, (name, data_type) in enumerate(df.dtypes)
        ],
        "position int, column_name string, column_type string, row_count long",
    )
    string_values = F.array(*map(_cast_to_string, df.schema)).cast("array<string>")
    grouped = df.select(F.posexplode(string_values).alias("position", "value")).groupBy(
        "position"
    )
    counts_df = grouped.agg(
        F.count("value").alias("filled_values"),
        F.count_distinct("value").alias("distinct_values"),
    )
    return columns_df.join(counts_df, "position", "left").drop("position").fillna(0)


def _normalize_column_name(field: Column, position: Column) -> Column:
    default_name = F.concat(F.lit("_c"), position.cast("string"))
    return F.when(field == "", default_name).otherwise(lower_ascii(field))


def _cast_to_string(field: StructField) -> Column:
    value = column_named(field.name)
    # Adding zero normalizes -0.0 to 0.0 so that both count as the same value.
    return (value + 0.0 if field.dataType == DoubleType() else value).cast("string")
