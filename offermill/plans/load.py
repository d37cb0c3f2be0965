"""Jobs that load a wave of offers from source feeds into published tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offermill.operators.curation import join_distinct_results, finalize_curated
from offermill.operators.feeds import (
    FeedError,
    check_merge,
    merge_feeds,
    require_columns,
    row_counts,
)
from offermill.operators.headers import profile_columns, read_by_header
from offermill.operators.layout import (
    accepted_rows,
    check_lines,
    data_lines,
    infer_schema,
    rejected_lines,
)
from offermill.operators.upsert import WAVE_KEY, apply_corrections, upsert_by_key
from offermill.schemas import BATCH_FEEDS, FEEDS, OFFER_FEED_SCHEMA, RESULT_FEED_SCHEMA
from offermill.session import run_concurrently, temporary_settings
from offermill.sources.archive import archive_feeds
from offermill.sources.csv_files import read_feed
from offermill.sources.tables import (
    count_rows,
    publish_table,
    read_table,
    register_table,
    table_layout,
    write_table,
)
from offermill.sources.workspace import checkpoint_to_parquet
from offermill.streaming.sinks import Target, append_to_table, await_termination
from offermill.streaming.sources import csv_stream

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"


@dataclass(frozen=True)
class LoadAudit:
    """Audit metrics for a load."""

    merged_rows: int
    duplicates_removed: int
    published_rows: int
    dm_null_share: float | None


def publish_wave(
    web: DataFrame, app: DataFrame, results: DataFrame, path: str, name: str
) -> LoadAudit:
    """Curate the feeds and overwrite the curated table with the result.

    Feeds that lack a column or do not merge cleanly fail before anything is written. The audit
    metrics are observed during the write, so the join is not recomputed.
    """
    require_columns(web, OFFER_FEED_SCHEMA.names, "web")
    require_columns(app, OFFER_FEED_SCHEMA.names, "app")
    require_columns(results, RESULT_FEED_SCHEMA.names, "results")
    offers = merge_feeds(web, app, by_name=True)
    merged_rows = check_merge(web, app, offers)

    observation = Observation()
    deduplicated = join_distinct_results(offers, results).observe(
        observation,
        F.sum(F.col("copies") - 1).alias("duplicates"),
        F.count("dm_campaign").alias("with_code"),
    )
    publish_table(finalize_curated(deduplicated), path, name)
    row_count = count_rows(web.sparkSession, name)
    audit = LoadAudit(
        merged_rows=merged_rows,
        duplicates_removed=observation.get["duplicates"] if row_count else 0,
        published_rows=row_count,
        dm_null_share=(
            (row_count - observation.get["with_code"]) / row_count
            if row_count
            else None
        ),
    )
    log.info("published %s: %s", name, audit)
    return audit


def publish_csv_wave(
    spark: SparkSession,
    web: str,
    app: str,
    results: str,
    path: str,
    name: str,
    sep: str = ",",
) -> LoadAudit:
    """Run ``publish_wave`` on three folders of CSV files with headers, parsing each file once."""
    folders = {"web": web, "app": app, "results": results}

    def parse_feed(feed: str) -> DataFrame:
        return checkpoint_to_parquet(
            read_feed(spark, folders[feed], FEEDS[feed].schema, sep=sep)
        )

    return publish_wave(*run_concurrently(spark, parse_feed, folders), path, name)


def read_inferred(
    spark: SparkSession, feed: str, folder: str, sep: str = ","
) -> DataFrame:
    """Read a feed's CSV files, inferring the narrowest type that fits all values of each column."""
    schema = infer_schema(
        archive_feeds(spark, {feed: folder}), FEEDS[feed].schema.names, sep
    )
    return read_feed(spark, folder, schema, sep=sep)


def load_by_header(
    spark: SparkSession, folder: str, path: str, sep: str = ","
) -> DataFrame:
    """Load CSV files of unknown schema into a typed table, and profile the stored columns.

    If no file has a header there are no columns, so nothing is written and the profile is empty.
    """
    # Spark needs case sensitivity to keep names such as "É" and "é" as separate columns.
    with temporary_settings(spark, lambda _: {"spark.sql.caseSensitive": "true"}):
        table = read_by_header(spark, folder, sep)
        if table.columns:
            write_table(table, path)
            table = read_table(spark, path)
        return checkpoint_to_parquet(profile_columns(table))


def load_with_quarantine(lines: DataFrame, root: str, sep: str = ",") -> dict[str, int]:
    """Write each feed's valid lines to ``<root>/<feed>`` and rejects to ``<root>/quarantine``.

    Returns the stored row counts, and raises unless they reconcile with the lines validated.
    """
    spark = lines.sparkSession
    validated = {feed: check_lines(lines, feed, sep) for feed in BATCH_FEEDS}
    tables = {feed: accepted_rows(df) for feed, df in validated.items()}
    tables[QUARANTINE] = merge_feeds(*map(rejected_lines, validated.values()))

    def write_and_reload(table: str) -> DataFrame:
        write_table(tables[table], f"{root}/{table}")
        return read_table(spark, f"{root}/{table}")

    counts = row_counts(
        dict(zip(tables, run_concurrently(spark, write_and_reload, tables)))
    )
    expected = data_lines(lines.filter(F.col("feed").isin(*BATCH_FEEDS))).count()
    if sum(counts.values()) != expected:
        raise FeedError(f"{expected} lines were checked, but the tables hold {counts}")
    log.info("loaded %s: %s", root, counts)
    return counts


def load_new_results(
    spark: SparkSession, folder: str, target: Target, name: str
) -> None:
    """Incrementally append result files not yet loaded, with their ``file_name``.

    The checkpoint tracks processed files and commits them together with their rows, so a run that
    fails partway is safe to retry.
    """
    new_results = csv_stream(
        spark,
        folder,
        RESULT_FEED_SCHEMA,
        pattern=None,
        max_files=None,
        header=True,
        with_file_name=True,
    )
    await_termination(append_to_table(new_results, target, name))


def merge_wave(wave: DataFrame, path: str, name: str | None = None) -> None:
    """Upsert a curated wave into the stored curated table, keyed on customer and campaign."""
    existing = read_table(wave.sparkSession, path)
    _publish_merged(
        upsert_by_key(existing, checkpoint_to_parquet(wave), WAVE_KEY), path, name
    )


def correct_results(corrections: DataFrame, path: str, name: str | None = None) -> None:
    """Apply late-arriving and corrected outcomes to the stored results table."""
    existing = read_table(corrections.sparkSession, path)
    _publish_merged(apply_corrections(existing, corrections), path, name)


def _publish_merged(merged: DataFrame, path: str, name: str | None) -> None:
    """Publish the merged table. Readers see the previous version until the write succeeds."""
    layout = table_layout(merged.sparkSession, path)
    write_table(merged, path, layout.fmt, layout.partition_by)
    if name is not None:
        register_table(merged.sparkSession, name, path)
