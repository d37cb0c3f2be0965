"""Loaders and shared SQL fragments for the tables in a data directory."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from offermill.operators.feeds import merge_tagged_feeds
from offermill.schemas import OFFER_COLUMNS
from offermill.sources.archive import restore_feeds
from offermill.sources.tables import read_table
from offermill.sources.workspace import Workspace

WAVE_TABLES = ("web_offers", "app_offers", "offer_results")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from the data directory."""
    return read_table(spark, table_path(data_dir, table_name))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated campaign history from previous waves."""
    return load(spark, data_dir, "campaign_history")


def load_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the current wave's web and app offers."""
    return load(spark, data_dir, "web_offers"), load(spark, data_dir, "app_offers")


def load_tagged_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union the current wave's offers, tagging each with its source ``feed``."""
    web, app = load_feeds(spark, data_dir)
    return merge_tagged_feeds({"web": web, "app": app})


def load_wave(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the current wave's web offers, app offers and results."""
    return *load_feeds(spark, data_dir), load(spark, data_dir, "offer_results")


def restore_feed_folder(spark: SparkSession, data_dir: str, feed: str) -> str:
    """Restore a feed's archived CSV files to a new directory and return its path."""
    root = Workspace.create(spark).path("landed")
    return restore_feeds(load(spark, data_dir, "feed_lines"), root, [feed])[feed]


def restore_in_batches(
    spark: SparkSession, data_dir: str, feed: str, root: str
) -> Iterator[None]:
    """Restore a feed to ``<root>/<batch>/feed=<feed>`` in two batches, yielding after each."""
    lines = load(spark, data_dir, "feed_lines")
    for batch in range(2):
        restore_feeds(
            lines.filter(F.crc32("file_name") % 2 == batch), f"{root}/{batch}", [feed]
        )
        yield


def round_money_sql(amount: str) -> str:
    """Build SQL that rounds a double to whole currency units as ``DECIMAL(10, 0)``."""
    return f"TRY_CAST(round({amount}) AS DECIMAL(10, 0))"


def average_sql(amount: str) -> str:
    """Build SQL for a four-decimal mean, rounded half away from zero using integer arithmetic."""
    total = f"sum({amount})::HUGEINT"
    count = f"nullif(count({amount}), 0)"
    scaled_mean = f"sign({total}) * ((abs({total}) * 20000 + {count}) // (2 * {count}))"
    return f"(({scaled_mean})::DECIMAL(18, 0) * 0.0001)::DECIMAL(14, 4)"


def segments_sql(table_name: str, columns: tuple[str, ...]) -> str:
    """Build SQL that unpivots columns into ``dimension`` and ``segment``, keeping the originals."""
    return " UNION ALL ".join(
        f"SELECT '{column}' AS dimension, {column}::VARCHAR AS segment, * FROM {table_name}"
        for column in columns
    )


def curated_sql(offers_sql: str, results_sql: str) -> str:
    """Build SQL for the curated table from offer and result queries with pre-rounded amounts."""
    location_sql = "CASE customer_location WHEN 'Suburbs' THEN 'Suburban' ELSE customer_location END"
    return f"""
SELECT * EXCLUDE (dm_campaign) REPLACE ({location_sql} AS customer_location)
FROM (
    SELECT DISTINCT o.*, r.conversion, r.spend
    FROM ({offers_sql}) o LEFT JOIN ({results_sql}) r ON o.customer = r.customer_id
)"""


def cast_field_sql(expr: str, field: StructField) -> str:
    """Build SQL that casts a raw CSV field to its declared type."""
    if field.dataType == StringType():
        return f"nullif({expr}, '')"
    pattern = "[+-]?[0-9]+"
    if isinstance(field.dataType, DecimalType):
        pattern += r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    cast_sql = f"TRY_CAST({expr} AS {field.dataType.simpleString()})"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {cast_sql} END"


def csv_rows_sql(schema: StructType, condition: str, *passthrough_columns: str) -> str:
    """Build SQL that parses non-blank archived lines matching ``condition`` into typed rows."""
    columns = [
        f"{cast_field_sql(f'fields[{position}]', field)} AS {field.name}"
        for position, field in enumerate(schema, start=1)
    ]
    return f"""
SELECT {", ".join([*passthrough_columns, *columns])}
FROM ({SPLIT_LINES_SQL})
WHERE NOT blank AND {condition}"""


SPLIT_LINES_SQL = r"""
SELECT *, regexp_full_match(line_text, ' *') AS blank,
    [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END
     FOR f IN regexp_extract_all(line_text || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)] AS fields
FROM feed_lines"""

OFFER_COLUMNS_SQL = ", ".join(OFFER_COLUMNS)

OUTCOME_TOTALS_SQL = """count(*) AS offers, count(conversion) AS responses,
    count(*) FILTER (conversion = 1) AS conversions, sum(spend)::DECIMAL(20, 0) AS spend"""

TAGGED_OFFERS_SQL = """
SELECT 'web' AS feed, * REPLACE (dm_campaign::VARCHAR AS dm_campaign) FROM web_offers
UNION ALL SELECT 'app', * FROM app_offers"""

ROUNDED_OFFERS_SQL = f"""
SELECT * REPLACE ({round_money_sql("previous_spend")} AS previous_spend) FROM ({TAGGED_OFFERS_SQL})"""

ROUNDED_RESULTS_SQL = (
    f"SELECT * REPLACE ({round_money_sql('spend')} AS spend) FROM offer_results"
)

ROUNDED_STREAM_SQL = f"""
SELECT * REPLACE ({round_money_sql("previous_spend")} AS previous_spend, {round_money_sql("spend")} AS spend)
FROM offer_stream"""

MERGED_OFFERS_SQL = f"SELECT * EXCLUDE (feed) FROM ({ROUNDED_OFFERS_SQL})"

CURATED_WAVE_SQL = curated_sql(MERGED_OFFERS_SQL, ROUNDED_RESULTS_SQL)
