"""Queries that publish, merge, export and report on the curated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.measures import total_spend
from offermill.operators.curation import attach_results, curate
from offermill.operators.feeds import check_merge, merge_feeds, merge_tagged_feeds
from offermill.operators.ordering import sort_rows
from offermill.plans.daily import (
    FULL_REPORT_SCHEMA,
    SHORT_REPORT_SCHEMA,
    DailyLocations,
    refresh_report,
    run_day,
    read_report,
)
from offermill.plans.load import correct_results, merge_wave, publish_wave
from offermill.queries.inputs import (
    CURATED_WAVE_SQL,
    MERGED_OFFERS_SQL,
    ROUNDED_RESULTS_SQL,
    TAGGED_OFFERS_SQL,
    WAVE_TABLES,
    average_sql,
    load,
    load_feeds,
    load_history,
    load_wave,
    round_money_sql,
    table_path,
)
from offermill.schemas import CURATED_SCHEMA
from offermill.sources.csv_files import read_csv, write_csv
from offermill.sources.tables import publish_table, read_table, select_all, write_table
from offermill.sources.workspace import Workspace, checkpoint_to_parquet


def curate_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate, audit and publish the current wave, and read the table back by name."""
    workspace = Workspace.create(spark)
    table_name = workspace.table_name("campaigns")
    publish_wave(*load_wave(spark, data_dir), workspace.path("campaigns"), table_name)
    return select_all(spark, table_name)


PUBLISHED_WAVE_SQL = CURATED_WAVE_SQL


def merge_feeds_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all web and app offers, sorted by customer."""
    web, app = load_feeds(spark, data_dir)
    merged = merge_feeds(web, app)
    check_merge(web, app, merged)
    return sort_rows(merged, ["customer"])


SORTED_OFFERS_SQL = f"""
SELECT * EXCLUDE (feed) FROM ({TAGGED_OFFERS_SQL}) ORDER BY customer NULLS FIRST"""


def join_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the merged offers to their results, before cleaning drops any rows."""
    web, app, results = load_wave(spark, data_dir)
    return attach_results(merge_feeds(web, app), results)


JOINED_OFFERS_SQL = f"""
SELECT o.*, r.conversion, r.spend
FROM ({MERGED_OFFERS_SQL}) o LEFT JOIN ({ROUNDED_RESULTS_SQL}) r ON customer = customer_id"""


def replace_analyst_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the published history with the new wave, and return totals before and after."""
    workspace = Workspace.create(spark)
    path = workspace.path("campaigns")
    table_name = workspace.table_name("campaigns")
    stages = {
        "before": load_history(spark, data_dir),
        "after": curate(*load_wave(spark, data_dir)),
    }
    aggregations = [F.count("*").alias("row_count"), total_spend()]
    totals_by_stage = {}
    for stage, stage_df in stages.items():
        publish_table(stage_df, path, table_name)
        tables = {
            "name": select_all(spark, table_name),
            "path": read_table(spark, path),
        }
        totals_by_stage[stage] = checkpoint_to_parquet(
            merge_tagged_feeds(
                {read_by: df.agg(*aggregations) for read_by, df in tables.items()},
                "read_by",
            )
        )
    return merge_tagged_feeds(totals_by_stage, "stage")


REPLACEMENT_TOTALS_SQL = f"""
SELECT stage, unnest(['name', 'path']) AS read_by, row_count, spend::DECIMAL(20, 0) AS spend
FROM (
    SELECT 'before' AS stage, count(*) AS row_count, sum(spend) AS spend FROM campaign_history
    UNION ALL SELECT 'after', count(*), sum(spend) FROM ({CURATED_WAVE_SQL})
)"""


def upsert_new_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the curated wave into a stored copy of the history, and read the table back."""
    path = Workspace.create(spark).path("campaigns")
    write_table(load_history(spark, data_dir), path)
    merge_wave(curate(*load_wave(spark, data_dir)), path)
    return read_table(spark, path)


HISTORY_WITH_WAVE_SQL = f"""
WITH wave AS ({CURATED_WAVE_SQL})
SELECT * FROM wave
UNION ALL
SELECT h.* FROM campaign_history h ANTI JOIN wave w
    ON h.customer IS NOT DISTINCT FROM w.customer AND h.campaign IS NOT DISTINCT FROM w.campaign"""


def upsert_late_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late corrections into a stored copy of the results, and read the table back."""
    path = Workspace.create(spark).path("results")
    write_table(load(spark, data_dir, "offer_results"), path)
    correct_results(load(spark, data_dir, "late_results"), path)
    return read_table(spark, path).drop("reported_at")


LATEST_CORRECTIONS_SQL = f"""
SELECT customer_id, correction_id, conversion, {round_money_sql("spend")} AS spend
FROM late_results
WHERE customer_id NOTNULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id ORDER BY reported_at DESC, correction_id DESC
)"""

CORRECTED_RESULTS_SQL = f"""
WITH winners AS ({LATEST_CORRECTIONS_SQL})
SELECT customer_id, conversion, spend, correction_id FROM winners
UNION ALL
SELECT *, NULL FROM ({ROUNDED_RESULTS_SQL}) ANTI JOIN winners USING (customer_id)"""


def export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as tab-separated files with headers, and read them back."""
    export_dir = Workspace.create(spark).path("export")
    write_csv(load_history(spark, data_dir), export_dir, header=True, sep="\t")
    return read_csv(spark, export_dir, CURATED_SCHEMA, header=True, sep="\t")


EXPORTED_ROWS_SQL = """
SELECT * REPLACE (
    nullif(last_purchase, '') AS last_purchase,
    nullif(customer_location, '') AS customer_location,
    nullif(channel, '') AS channel
) FROM campaign_history"""


def daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily report twice to simulate consecutive days, and read the final output."""
    report_dir = Workspace.create(spark).path("report")
    for _ in range(2):
        refresh_report(spark, table_path(data_dir, "campaign_history"), report_dir)
    return read_csv(spark, report_dir, SHORT_REPORT_SCHEMA)


DAILY_REPORT_SQL = f"""
SELECT campaign, {average_sql("spend")} AS average_spend
FROM campaign_history WHERE conversion = 1 GROUP BY campaign"""


def report_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report and read it back as strings, without a header or schema."""
    report_dir = Workspace.create(spark).path("report")
    refresh_report(spark, table_path(data_dir, "campaign_history"), report_dir)
    return read_report(spark, report_dir)


REPORT_AS_TEXT_SQL = f"""
SELECT campaign::VARCHAR AS _c0, average_spend::VARCHAR AS _c1 FROM ({DAILY_REPORT_SQL})"""


def feeds_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline end to end, stopping after the publish step and then resuming."""
    workspace = Workspace.create(spark)
    locations = DailyLocations(
        *(table_path(data_dir, name) for name in WAVE_TABLES),
        table=workspace.path("campaigns"),
        table_name=workspace.table_name("campaigns"),
        report=workspace.path("report"),
    )
    run_day(spark, locations, workspace.token, publish_only=True)
    run_day(spark, locations, workspace.token)
    return read_csv(spark, locations.report, FULL_REPORT_SCHEMA)


WAVE_REPORT_SQL = f"""
SELECT campaign, count(*) AS conversions, {average_sql("spend")} AS average_spend
FROM ({CURATED_WAVE_SQL}) WHERE conversion = 1 GROUP BY campaign"""
