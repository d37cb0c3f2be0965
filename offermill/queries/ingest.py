"""Queries over the raw CSV files, archived in the data directory as the ``feed_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.measures import conversion_count, total_spend
from offermill.operators.feeds import merge_tagged_feeds
from offermill.operators.layout import check_layout, infer_column_types
from offermill.plans.load import (
    QUARANTINE,
    load_by_header,
    load_new_results,
    load_with_quarantine,
    publish_csv_wave,
    read_inferred,
)
from offermill.queries.inputs import (
    SPLIT_LINES_SQL,
    csv_rows_sql,
    curated_sql,
    cast_field_sql,
    restore_in_batches,
    restore_feed_folder,
    load,
)
from offermill.schemas import BATCH_FEEDS, FEEDS, OFFER_FEED_SCHEMA, RESULT_FEED_SCHEMA
from offermill.sources.archive import archive_feeds, restore_feeds
from offermill.sources.csv_files import to_string_schema, read_feed
from offermill.sources.tables import read_table, select_all
from offermill.sources.workspace import Workspace
from offermill.streaming.sinks import Target, read_snapshot


def ingest_web_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web feed files with the declared schema, without cleaning."""
    offers = read_feed(
        spark, restore_feed_folder(spark, data_dir, "web"), OFFER_FEED_SCHEMA
    )
    return offers.withColumnRenamed("customer", "customer_id")


TYPED_WEB_ROWS_SQL = f"""
SELECT * RENAME (customer AS customer_id)
FROM ({csv_rows_sql(OFFER_FEED_SCHEMA, "feed = 'web' AND line_no <> 1")})"""


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the app feed files with every field as a raw string, for initial inspection."""
    return read_feed(
        spark,
        restore_feed_folder(spark, data_dir, "app"),
        to_string_schema(OFFER_FEED_SCHEMA),
    )


APP_ROWS_AS_TEXT_SQL = csv_rows_sql(
    to_string_schema(OFFER_FEED_SCHEMA), "feed = 'app' AND line_no <> 1"
)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web feed files, inferring the schema from all values to avoid data loss."""
    return read_inferred(spark, "web", restore_feed_folder(spark, data_dir, "web"))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types and the common types needed to merge the feeds."""
    root = Workspace.create(spark).path("landed")
    lines = load(spark, data_dir, "feed_lines")
    feed_dirs = restore_feeds(lines, root, BATCH_FEEDS, fill_headers=False)
    return infer_column_types(archive_feeds(spark, feed_dirs))


_NARROWEST_TYPE_SQL = r"""CASE
    WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS INT) NOTNULL THEN 1
    WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) NOTNULL THEN 2
    WHEN regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 3
    ELSE 4 END"""

COLUMN_TYPES_SQL = f"""
WITH cells AS (
    SELECT feed, file_name, line_no, feed = 'results' AS family,
        unnest(fields) AS cell, generate_subscripts(fields, 1)::INT AS field_no
    FROM ({SPLIT_LINES_SQL})
    WHERE feed IN ('web', 'app', 'results') AND NOT blank
), needs AS (
    SELECT *, {_NARROWEST_TYPE_SQL} AS need
    FROM cells WHERE line_no <> 1 AND cell <> ''
)
SELECT feed, file_name, field_no, nullif(cell, '') AS column_name,
    ['int', 'bigint', 'double', 'string'][coalesce(own, 4)] AS inferred_type,
    ['int', 'bigint', 'double', 'string'][coalesce(merged, 4)] AS merged_type
FROM cells
LEFT JOIN (SELECT feed, file_name, field_no, max(need) AS own FROM needs GROUP BY ALL)
    USING (feed, file_name, field_no)
LEFT JOIN (SELECT family, field_no, max(need) AS merged FROM needs GROUP BY ALL)
    USING (family, field_no)
WHERE line_no = 1"""


def csv_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed's files using their own headers, and profile the stored columns."""
    workspace = Workspace.create(spark)
    lines = load(spark, data_dir, "feed_lines")
    feed_dirs = restore_feeds(
        lines, workspace.path("landed"), BATCH_FEEDS, fill_headers=False
    )
    return merge_tagged_feeds(
        {
            feed: load_by_header(spark, feed_dirs[feed], workspace.path(feed))
            for feed in feed_dirs
        }
    )


HEADER_COLUMNS_SQL = f"""
WITH lines AS (
    SELECT * FROM ({SPLIT_LINES_SQL}) WHERE feed IN ('web', 'app', 'results') AND NOT blank
    QUALIFY bool_or(line_no = 1) OVER (PARTITION BY feed, file_name)
), cells AS (
    SELECT feed, file_name, line_no, unnest(fields) AS cell, generate_subscripts(fields, 1) AS place
    FROM lines
), headers AS (
    SELECT feed, file_name, min(place) AS place, if(cell = '', '_c' || (place - 1),
        translate(cell, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS column_name
    FROM cells WHERE line_no = 1 GROUP BY feed, file_name, column_name
), filled AS (
    SELECT feed, column_name, cell,
        max({_NARROWEST_TYPE_SQL}) OVER (PARTITION BY feed, column_name) AS need
    FROM cells JOIN headers USING (feed, file_name, place) WHERE line_no <> 1 AND cell <> ''
)
SELECT feed, column_name,
    ['int', 'bigint', 'double', 'string'][coalesce(max(need), 4)] AS column_type,
    any_value(row_count) AS row_count, count(cell) AS filled_values,
    count(DISTINCT TRY_CAST(cell AS BIGINT)) FILTER (need < 3)
        + count(DISTINCT TRY_CAST(cell AS DOUBLE)) FILTER (need = 3)
        + count(DISTINCT cell) FILTER (need = 4) AS distinct_values
FROM (SELECT DISTINCT feed, column_name FROM headers)
JOIN (SELECT feed, count(*) FILTER (line_no <> 1) AS row_count FROM lines GROUP BY feed)
    USING (feed)
LEFT JOIN filled USING (feed, column_name)
GROUP BY feed, column_name"""


def feed_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header and field counts before feeds are merged by position."""
    return check_layout(load(spark, data_dir, "feed_lines"))


FILE_LAYOUT_SQL = f"""
WITH layouts (feed, width, header) AS (VALUES
    ('web', 10, '{FEEDS["web"].header}'),
    ('app', 10, '{FEEDS["app"].header}'),
    ('results', 3, '{FEEDS["results"].header}'),
    ('stream', 11, NULL)
), lines AS (
    SELECT *, header IS NULL OR line_no <> 1 AS is_body
    FROM ({SPLIT_LINES_SQL}) JOIN layouts USING (feed)
)
SELECT feed, file_name,
    CASE WHEN feed <> 'stream' THEN bool_or(line_no = 1 AND line_text = header) END AS header_ok,
    count(*) FILTER (is_body AND NOT blank) AS data_lines,
    count(*) FILTER (is_body AND blank) AS blank_lines,
    count(*) FILTER (is_body AND NOT blank AND len(fields) < width) AS short_lines,
    count(*) FILTER (is_body AND NOT blank AND len(fields) > width) AS long_lines
FROM lines GROUP BY feed, file_name"""


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files with strict validation and return the quarantined lines."""
    root = Workspace.create(spark).path("strict")
    load_with_quarantine(load(spark, data_dir, "feed_lines"), root)
    return read_table(spark, f"{root}/{QUARANTINE}")


def _rejected_lines_sql(feed: str) -> str:
    schema = FEEDS[feed].schema
    field_exprs = [f"fields[{position + 1}]" for position in range(len(schema))]
    cast_failure_cases = " ".join(
        f"WHEN {expr} <> '' AND {cast_field_sql(expr, field)} ISNULL THEN '{field.name}'"
        for expr, field in zip(field_exprs, schema)
    )
    return f"""
SELECT feed, file_name, line_no,
    CASE WHEN len(fields) <> {len(schema)} THEN 'field_count' ELSE 'bad_number' END AS reason,
    CASE WHEN len(fields) <> {len(schema)} THEN NULL {cast_failure_cases} END AS bad_column,
    line_text
FROM ({SPLIT_LINES_SQL})
WHERE feed = '{feed}' AND line_no <> 1 AND NOT blank
    AND (reason = 'field_count' OR bad_column NOTNULL)"""


REJECTED_LINES_SQL = "\nUNION ALL".join(map(_rejected_lines_sql, BATCH_FEEDS))


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load result files incrementally over three daily runs and return totals per file."""
    workspace = Workspace.create(spark)
    landing_dir = workspace.path("inbox")
    table_name = workspace.table_name("loaded_results")
    target = Target.under(workspace.path("results"))
    for _ in restore_in_batches(spark, data_dir, "results", landing_dir):
        load_new_results(spark, landing_dir, target, table_name)
    load_new_results(spark, landing_dir, target, table_name)
    aggregations = [
        F.count("*").alias("loaded_rows"),
        conversion_count(),
        total_spend(),
    ]
    return read_snapshot(spark, table_name).groupBy("file_name").agg(*aggregations)


RESULT_FILE_TOTALS_SQL = f"""
SELECT file_name, count(*) AS loaded_rows, count(*) FILTER (conversion = 1) AS conversions,
    sum(spend)::DECIMAL(20, 0) AS spend
FROM ({csv_rows_sql(RESULT_FEED_SCHEMA, "feed = 'results' AND line_no <> 1", "file_name")})
GROUP BY file_name"""


def curate_csv_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end load from raw files and read the published table by name."""
    workspace = Workspace.create(spark)
    lines = load(spark, data_dir, "feed_lines")
    feed_dirs = restore_feeds(lines, workspace.path("landed"), BATCH_FEEDS)
    table_name = workspace.table_name("campaigns")
    publish_csv_wave(
        spark, **feed_dirs, path=workspace.path("campaigns"), name=table_name
    )
    return select_all(spark, table_name)


CURATED_FILES_SQL = curated_sql(
    csv_rows_sql(OFFER_FEED_SCHEMA, "feed IN ('web', 'app') AND line_no <> 1"),
    csv_rows_sql(RESULT_FEED_SCHEMA, "feed = 'results' AND line_no <> 1"),
)
