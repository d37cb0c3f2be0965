"""CSV readers and writers for landed feeds, reports and lossless exports."""

import posixpath
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from offermill.functions.parsing import is_blank, parse_field, split_fields
from offermill.sources import folders

# Only the CSV source can skip headers. Unicode noncharacters as sep and quote keep lines unsplit.
_LINE_READ_OPTIONS = {"sep": "\uffff\ufffe", "quote": "\ufdd0", "header": True}

# Escape quotes by doubling (RFC 4180) and keep surrounding whitespace, so any text round-trips.
_CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit file size: records may span lines, so the output files are not splittable on read.
_MAX_RECORDS_PER_FILE = 2_000_000


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, header: bool
) -> DataFrame:
    """Read every line under a path into a ``line_text`` column, as a batch or a stream.

    Lines end with LF or CRLF; any other carriage return is preserved. With ``header``, all lines
    without a visible character are skipped, as is the first remaining line of each file.
    """
    reader = reader.options(lineSep="\n", recursiveFileLookup=True)
    lines_df = (
        reader.csv(path, "value string", **_LINE_READ_OPTIONS)
        if header
        else reader.text(path)
    )
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return lines_df.select(line_without_cr.alias("line_text"))


def parse_lines(lines_df: DataFrame, schema: StructType, sep: str = ",") -> DataFrame:
    """Replace each non-blank ``line_text`` with typed columns, using the ``read_feed`` rules."""
    non_blank_df = lines_df.filter(~is_blank(F.col("line_text")))
    # The explode keeps the optimizer from splitting a line again for every field.
    split_df = non_blank_df.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("line_text"), sep)))
    )
    raw_cols = [F.nullif(F.get("fields", i), F.lit("")) for i in range(len(schema))]
    typed_cols = [
        parse_field(col, f.dataType).alias(f.name) for col, f in zip(raw_cols, schema)
    ]
    return split_df.select(*lines_df.drop("line_text").columns, *typed_cols)


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    header: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Read a folder of landed CSV files with an explicit schema and no schema inference.

    Fields are mapped by position, so header names are ignored. Blank lines are skipped and extra
    fields dropped. An empty, missing or unparsable field becomes null without affecting the rest
    of the row. Strings are not trimmed. Pass ``to_string_schema(schema)`` to get the raw values.
    """
    return parse_lines(read_lines(spark.read, folder, header), schema, sep)


def write_csv(
    rows: DataFrame,
    folder: str,
    header: bool = False,
    sep: str = ",",
    replace: bool = False,
) -> None:
    """Write a folder of delimited files. Raise if the folder exists, unless ``replace`` is set.

    Users read these files from a fixed path, so a replacement is staged next to it and then
    swapped in: a failed run leaves the previous files in place. Replaced files are archived in
    the sibling folder ``_<name>.editions`` rather than deleted.
    """
    spark = rows.sparkSession
    writer = rows.write.options(
        **_CSV_WRITE_OPTIONS,
        header=header,
        sep=sep,
        maxRecordsPerFile=_MAX_RECORDS_PER_FILE,
    )
    folder_exists = folders.exists(spark, folder)
    if folder_exists and not replace:
        raise FileExistsError(f"{folder} already exists; ask to replace it")
    if not folder_exists:
        writer.csv(folder)
        return
    parent, name = posixpath.split(folders.qualify_path(spark, folder))
    version_prefix = f"{parent}/_{name}.editions/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    writer.csv(f"{version_prefix}-incoming")
    folders.move(spark, folder, f"{version_prefix}-replaced")
    folders.move(spark, f"{version_prefix}-incoming", folder)


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    header: bool = False,
    sep: str = ",",
) -> DataFrame:
    """Read files written by ``write_csv``. Values round-trip, except empty strings become null.

    Without a schema, all columns are strings, named from the header or as ``_c0``, ``_c1``, etc.
    """
    reader = spark.read.options(**_CSV_WRITE_OPTIONS, multiLine=True)
    return reader.csv(folder, schema, sep=sep, header=header)
