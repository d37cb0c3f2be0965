"""The line archive: landed CSV files stored as rows of ``feed, file_name, line_no, line_text``.

``archive_feeds`` reads landing directories into these rows, which are the input to layout checks.
``restore_feeds`` writes them back to directories so that a past wave can be reprocessed.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermill.functions.parsing import is_blank
from offermill.operators.joins import lookup_join
from offermill.schemas import FEEDS
from offermill.session import get_shuffle_partitions
from offermill.sources import folders
from offermill.sources.csv_files import read_lines
from offermill.sources.workspace import checkpoint_to_parquet

# Each file is restored as a partition directory, ``file_name=<name>.parts``. Without the suffix,
# Spark would write an empty name to the default partition and skip names like ``a._COPYING_``.
RESTORED_FILE_PREFIX = "file_name="
_RESTORED_FILE_SUFFIX = ".parts"

_PART_KEY = ("feed", "file_name", "part")
_MIN_PART_LINES = 20_000
_MAX_PART_LINES = 2_000_000


def restore_feeds(
    lines: DataFrame,
    output_dir: str,
    feeds: Sequence[str],
    fill_headers: bool = True,
    lines_per_part: int | None = None,
) -> dict[str, str]:
    """Restore archived lines as CSV files under ``output_dir`` and return each feed's directory.

    File sizes can be skewed, so files are split into parts that are written in parallel, each
    starting with its file's header. Spark treats the first *non-blank* line as the header;
    ``fill_headers`` adds the feed's standard header to files whose line 1 is blank or missing, so
    that their first data line is not lost. Lines end in CRLF to preserve any trailing carriage
    return in the line text itself.
    """
    lines_per_part = lines_per_part or _choose_lines_per_part(lines)
    standard_header = F.coalesce(
        *[
            F.when(F.col("feed") == feed, FEEDS[feed].header).cast("string")
            for feed in feeds
        ]
    )
    lines_with_part = lines.filter(F.col("feed").isin(*feeds)).select(
        "feed",
        "file_name",
        F.floor(F.col("line_no") / lines_per_part).alias("part"),
        (standard_header.isNull() | (F.col("line_no") != 1)).alias("is_data"),
        "line_no",
        "line_text",
    )
    headers = _part_headers(
        lines_with_part.filter(standard_header.isNotNull()),
        standard_header if fill_headers else F.lit(""),
    )
    text = F.col("line_text")
    (
        lines_with_part.filter("is_data")
        .unionByName(headers)
        .repartition(*_PART_KEY)
        .withColumn("file_name", _encode_name(F.col("file_name")))
        .sortWithinPartitions(*_PART_KEY, "is_data", "line_no")
        .select(
            *_PART_KEY,
            F.when(standard_header.isNull(), text).otherwise(
                _quote_control_char_line(text)
            ),
        )
        .write.partitionBy(*_PART_KEY)
        .text(output_dir, lineSep="\r\n")
    )
    return {
        feed: folders.create(lines.sparkSession, f"{output_dir}/feed={feed}")
        for feed in feeds
    }


def archive_feeds(spark: SparkSession, feed_dirs: Mapping[str, str]) -> DataFrame:
    """Read all lines from the feed directories, numbered from 1 within each file."""
    return read_numbered_lines(spark, feed_dirs).drop("path")


def read_numbered_lines(spark: SparkSession, feed_dirs: Mapping[str, str]) -> DataFrame:
    """Return the same rows as ``archive_feeds``, plus the source file ``path``.

    Large files are read in parallel as input splits. Each task numbers its own lines, and only
    per-split line counts are shuffled to compute the offsets that give file-level line numbers.
    The parts of a restored file are each numbered from 1.
    """
    scans = [
        read_lines(spark.read, feed_dir, header=False).select(
            F.lit(feed).alias("feed"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            "line_text",
        )
        for feed, feed_dir in feed_dirs.items()
    ]
    # Input splits depend on the number of active executors, so both join sides must share one scan.
    lines = checkpoint_to_parquet(reduce(DataFrame.union, scans))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("feed", "path").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("feed", "path", "split")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .withColumn("shift", cumulative_lines - F.col("last_position"))
        .withColumn("file_name", landed_file_name(F.col("path")))
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    lines_with_offset = lookup_join(lines, split_offsets, ["feed", "path", "split"])
    return lines_with_offset.select("feed", "file_name", line_no, "line_text", "path")


def landed_file_name(path: Column) -> Column:
    """Extract the original name of a landed or restored file from its ``_metadata.file_path``."""
    marker = f"/{RESTORED_FILE_PREFIX}"
    restored_name = F.substring_index(
        F.substring_index(path, marker, -1), f"{_RESTORED_FILE_SUFFIX}/", 1
    )
    landed_name = F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    return F.url_decode(
        F.when(path.contains(marker), F.translate(restored_name, "~", "%")).otherwise(
            landed_name
        )
    )


def _choose_lines_per_part(lines: DataFrame) -> int:
    """Return a part size that gives each task several parts, clamped to the allowed range."""
    target_lines = lines.count() // (4 * get_shuffle_partitions(lines.sparkSession))
    return min(max(target_lines, _MIN_PART_LINES), _MAX_PART_LINES)


def _part_headers(lines_with_part: DataFrame, fallback: Column) -> DataFrame:
    """Build each part's header row from its file's line 1, or ``fallback`` if blank or missing."""
    text = F.col("line_text")
    file_header = F.when(~F.col("is_data") & ~is_blank(text), text).alias("line_text")
    header = F.coalesce(
        F.max(text).over(Window.partitionBy("feed", "file_name")), fallback
    )
    return (
        lines_with_part.select(*_PART_KEY, file_header)
        .distinct()
        .withColumns(
            {"is_data": F.lit(False), "line_no": F.lit(1), "line_text": header}
        )
        .distinct()
    )


def _encode_name(name: Column) -> Column:
    """Percent-encode a file name, replacing ``%`` with ``~``, which is safe in paths and URIs."""
    encoded = F.translate(
        F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    return F.concat(encoded, F.lit(_RESTORED_FILE_SUFFIX))


def _quote_control_char_line(line: Column) -> Column:
    """Quote a line of tabs or other control characters, which Spark would skip as blank."""
    needs_quoting = line.rlike(r"\A *+[\x00-\x20]++\z")
    return F.when(needs_quoting, F.concat(F.lit('"'), line, F.lit('"'))).otherwise(line)
