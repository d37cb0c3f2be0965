"""Streaming sources for watched folders and live tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from offermill.schemas import CURATED_SCHEMA
from offermill.sources.archive import landed_file_name
from offermill.sources.csv_files import parse_lines, read_lines

# Matches completed files only; in-progress uploads use a different prefix.
LIVE_FILE_GLOB = "part*"

_BYTES_PER_CORE = 256 * 2**20
# By default, Spark silently skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def csv_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType = CURATED_SCHEMA,
    pattern: str | None = LIVE_FILE_GLOB,
    max_files: int | None = 1,
    header: bool = False,
    with_file_name: bool = False,
    sep: str = ",",
) -> DataFrame:
    """Stream a folder's CSV files, optionally filtered by glob, and parse them like ``read_feed``.

    Each trigger reads up to ``max_files`` files or, if None, enough data to keep all cores busy.
    """
    parsed_df = parse_lines(
        line_stream(spark, folder, pattern, max_files, header), schema, sep
    )
    return parsed_df if with_file_name else parsed_df.drop("file_name")


def line_stream(
    spark: SparkSession,
    folder: str,
    pattern: str | None = LIVE_FILE_GLOB,
    max_files: int | None = None,
    header: bool = False,
) -> DataFrame:
    """Stream the raw lines that ``csv_stream`` parses, as ``file_name`` and ``line_text``."""
    path = f"{folder}/{pattern}" if pattern else folder
    file_name = landed_file_name(F.col("_metadata.file_path")).alias("file_name")
    return read_lines(_file_reader(spark, max_files), path, header).select(
        file_name, "line_text"
    )


def parquet_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders with an explicit schema."""
    return _file_reader(spark).schema(schema).parquet(folder, recursiveFileLookup=True)


def table_stream(spark: SparkSession, name: str) -> DataFrame:
    """Stream a table written by another query, reading each existing or new committed row once."""
    return _file_reader(spark).table(name)


def _file_reader(spark: SparkSession, max_files: int | None = None) -> DataStreamReader:
    """Return a rate-limited reader, bounding micro-batch size and hot key cost during a backlog."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_files is not None:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option(
        "maxBytesPerTrigger", _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
