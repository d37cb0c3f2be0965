"""Queries that replay recorded input through a streaming job and return the job's stored output.

Input arrives in batches. Unless a query says otherwise, its job stops after each batch and restarts
from its checkpoint, as it would under a scheduler.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offermill.ml.model import SMALL_FOREST, PurchaseModel
from offermill.ml.profiles import FEATURE_COLUMNS
from offermill.ml.training import Holdout
from offermill.operators.feeds import merge_feeds
from offermill.operators.joins import find_hot_keys
from offermill.plans import live
from offermill.plans.daily import FULL_REPORT_SCHEMA
from offermill.plans.intake import ValidatedIngestion
from offermill.queries.inputs import (
    CURATED_WAVE_SQL,
    OFFER_COLUMNS_SQL,
    ROUNDED_STREAM_SQL,
    SPLIT_LINES_SQL,
    average_sql,
    csv_rows_sql,
    cast_field_sql,
    restore_in_batches,
    restore_feed_folder,
    load,
    load_history,
    load_wave,
)
from offermill.queries.publishing import LATEST_CORRECTIONS_SQL
from offermill.schemas import CURATED_SCHEMA
from offermill.session import create_small_dataframe
from offermill.sources.archive import RESTORED_FILE_PREFIX
from offermill.sources.csv_files import read_csv
from offermill.sources.tables import read_table
from offermill.sources.workspace import Workspace
from offermill.streaming.replay import Replay
from offermill.streaming.sinks import Target, await_termination, running, read_snapshot
from offermill.streaming.sources import (
    LIVE_FILE_GLOB,
    csv_stream,
    line_stream,
    table_stream,
)
from offermill.streaming.transforms import StoredResults

_ZERO_TRIGGER_INTERVAL = "0 seconds"

StreamingJob = Callable[..., StreamingQuery]


def _load_live_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "offer_stream")


def _replay_to_path(source_df: DataFrame, job: StreamingJob) -> str:
    """Replay the input through a job that writes to a path, and return the path."""
    workspace = Workspace.create(source_df.sparkSession)
    target = Target.under(workspace.path("job"))
    Replay(source_df, workspace.path("replay")).run(lambda stream: job(stream, target))
    return target.path


def _replay_to_table(
    source_df: DataFrame, job: StreamingJob, *job_args: object
) -> DataFrame:
    """Replay the input through a job that appends to a named table, and return the table's rows."""
    workspace = Workspace.create(source_df.sparkSession)
    target = Target.under(workspace.path("job"))
    table_name = workspace.table_name("live")
    replay = Replay(source_df, workspace.path("replay"))
    replay.run(lambda stream: job(stream, target, table_name, *job_args))
    return read_snapshot(source_df.sparkSession, table_name)


def stream_ingest_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the completed headerless CSV files into a live table, one file per trigger."""
    workspace = Workspace.create(spark)
    table_name = workspace.table_name("live")
    input_dir = restore_feed_folder(spark, data_dir, "stream")
    offers = csv_stream(spark, input_dir, pattern=RESTORED_FILE_PREFIX + LIVE_FILE_GLOB)
    await_termination(
        live.start_live_table(offers, Target.under(workspace.path("job")), table_name)
    )
    return read_snapshot(spark, table_name)


FINISHED_FILE_ROWS_SQL = csv_rows_sql(
    CURATED_SCHEMA, "feed = 'stream' AND file_name LIKE 'part%'"
)


def stream_checked_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed lines across a restart, and return validation counts for each file."""
    workspace = Workspace.create(spark)
    landing_dir = workspace.path("inbox")
    ingestion = ValidatedIngestion(Target.under(workspace.path("job")))
    for _ in restore_in_batches(spark, data_dir, "stream", landing_dir):
        lines = line_stream(
            spark, landing_dir, f"*/*/{RESTORED_FILE_PREFIX}{LIVE_FILE_GLOB}"
        )
        await_termination(ingestion.start(lines, workspace.table_name("live")))
    return ingestion.account(spark)


def _file_line_counts_sql() -> str:
    casts = {
        f.name: cast_field_sql(f"fields[{i}]", f)
        for i, f in enumerate(CURATED_SCHEMA, start=1)
    }
    cast_failures = [
        f"fields[{i}] <> '' AND {sql} ISNULL" for i, sql in enumerate(casts.values(), 1)
    ]
    return f"""
SELECT file_name, count(*) FILTER (class = 1) AS blank_lines,
    count(*) FILTER (class = 2) AS wrong_width_lines,
    count(*) FILTER (class = 3) AS bad_number_lines, count(*) FILTER (class = 4) AS accepted_rows,
    count(*) FILTER (class = 4 AND {casts["conversion"]} = 1) AS conversions,
    (sum({casts["spend"]}) FILTER (class = 4))::DECIMAL(20, 0) AS spend
FROM (
    SELECT *, CASE WHEN blank THEN 1 WHEN len(fields) <> {len(CURATED_SCHEMA)} THEN 2
        WHEN {" OR ".join(cast_failures)} THEN 3 ELSE 4 END AS class
    FROM ({SPLIT_LINES_SQL}) WHERE feed = 'stream' AND file_name LIKE 'part%'
)
GROUP BY file_name"""


FILE_LINE_COUNTS_SQL = _file_line_counts_sql()


def stream_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the live table across a stop and a restart, then restart again with no new input."""
    workspace = Workspace.create(spark)
    target = Target.under(workspace.path("job"))
    table_name = workspace.table_name("live")
    replay = Replay(_load_live_offers(spark, data_dir), workspace.path("replay"))
    replay.run(lambda offers: live.start_live_table(offers, target, table_name))
    await_termination(live.start_live_table(replay.stream(), target, table_name))
    return read_snapshot(spark, table_name)


LIVE_ROWS_SQL = f"SELECT * EXCLUDE (delivery) FROM ({ROUNDED_STREAM_SQL})"


def stream_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of the records read."""
    deliveries = _load_live_offers(spark, data_dir).select("delivery")
    return read_table(spark, _replay_to_path(deliveries, live.start_row_count))


LIVE_ROW_COUNT_SQL = "SELECT count(*) AS rows_read FROM offer_stream"


def stream_campaign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running response and conversion counts per campaign, most responses first."""
    outcomes = _load_live_offers(spark, data_dir).select(
        "campaign", "conversion", "delivery"
    )
    campaign_counts = read_table(
        spark, _replay_to_path(outcomes, live.start_campaign_counts)
    )
    return campaign_counts.orderBy(F.desc("responses"))


LIVE_CAMPAIGN_COUNTS_SQL = """
SELECT campaign, count(conversion) AS responses, count(*) FILTER (conversion = 1) AS conversions
FROM offer_stream GROUP BY campaign ORDER BY responses DESC"""


def stream_table_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from the live table to aggregate spend per channel while another query writes to it."""
    workspace = Workspace.create(spark)
    table_name = workspace.table_name("live")
    table_target = Target.under(workspace.path("load"), _ZERO_TRIGGER_INTERVAL)
    totals_target = Target.under(workspace.path("totals"), _ZERO_TRIGGER_INTERVAL)
    replay = Replay(_load_live_offers(spark, data_dir), workspace.path("replay"))
    batches = replay.lots(2)
    next(batches)
    with running(
        live.start_live_table(replay.stream(), table_target, table_name)
    ) as writer:
        writer.processAllAvailable()
        with running(
            live.start_channel_spend(table_stream(spark, table_name), totals_target)
        ) as reader:
            next(batches)
            writer.processAllAvailable()
            reader.processAllAvailable()
    return read_table(spark, totals_target.path)


LIVE_CHANNEL_SPEND_SQL = f"""
SELECT channel, count(*) AS offers, sum(spend)::DECIMAL(20, 0) AS spend
FROM ({ROUNDED_STREAM_SQL}) GROUP BY channel"""


def stream_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live table's rows with a batch read after each delivery, while the stream runs."""
    workspace = Workspace.create(spark)
    table_name = workspace.table_name("live")
    target = Target.under(workspace.path("job"), _ZERO_TRIGGER_INTERVAL)
    replay = Replay(_load_live_offers(spark, data_dir), workspace.path("replay"))
    counts = []
    with running(live.start_live_table(replay.stream(), target, table_name)) as writer:
        for delivery in replay.deliveries():
            writer.processAllAvailable()
            counts.append((delivery, read_snapshot(spark, table_name).count()))
    return create_small_dataframe(spark, counts, "delivery int, rows_committed bigint")


ROWS_BY_DELIVERY_SQL = """
SELECT delivery, (sum(count(*)) OVER (ORDER BY delivery))::BIGINT AS rows_committed
FROM offer_stream GROUP BY delivery"""


def stream_clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed offers and normalize spellings before writing to the live table."""
    offers = _load_live_offers(spark, data_dir)
    return _replay_to_table(
        offers, live.start_clean_table, find_hot_keys(offers, ["customer"])
    )


CLEAN_LIVE_ROWS_SQL = f"""
SELECT * REPLACE (
    if(customer_location = 'Suburbs', 'Suburban', customer_location) AS customer_location
) FROM (SELECT DISTINCT * FROM ({LIVE_ROWS_SQL}))"""


def stream_curate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the web and app feeds as streams, joining them to the stored results."""
    workspace = Workspace.create(spark)
    target = Target.under(workspace.path("job"))
    table_name = workspace.table_name("campaigns")
    web, app, results = load_wave(spark, data_dir)
    hot_keys = find_hot_keys(merge_feeds(web, app), ["customer"])
    results_location = workspace.path("results"), workspace.table_name("results")
    stored_results = StoredResults.prepare(results, hot_keys, *results_location)
    replays = Replay(web, workspace.path("web")), Replay(app, workspace.path("app"))
    for _ in zip(*(replay.lots(2) for replay in replays)):
        streams = [replay.stream() for replay in replays]
        await_termination(
            live.start_curation(*streams, stored_results, target, table_name)
        )
    return read_snapshot(spark, table_name)


STREAMED_WAVE_SQL = CURATED_WAVE_SQL


def stream_live_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the CSV report of average spend per conversion, and read its latest version."""
    outcomes = _load_live_offers(spark, data_dir).select(
        "campaign", "conversion", "spend", "delivery"
    )
    return read_csv(
        spark, _replay_to_path(outcomes, live.start_live_report), FULL_REPORT_SCHEMA
    )


LIVE_REPORT_SQL = f"""
SELECT campaign, count(*) AS conversions, {average_sql("spend")} AS average_spend
FROM ({ROUNDED_STREAM_SQL}) WHERE conversion = 1 GROUP BY campaign"""


def stream_upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest outcome from late and out-of-order corrections."""
    path = _replay_to_path(
        load(spark, data_dir, "late_results"), live.start_result_upserts
    )
    return live.read_current_results(spark, path).drop("reported_at")


CURRENT_OUTCOMES_SQL = LATEST_CORRECTIONS_SQL


def stream_pending_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track streamed offers that had no outcome on arrival, and whether one has arrived since."""
    path = _replay_to_path(
        _load_live_offers(spark, data_dir), live.start_pending_outcomes
    )
    return live.read_pending_outcomes(spark, path)


PENDING_OFFERS_SQL = f"""
SELECT {OFFER_COLUMNS_SQL},
    min(delivery) FILTER (conversion ISNULL) AS pending_delivery,
    min(delivery) FILTER (conversion NOTNULL) AS answered_delivery
FROM ({ROUNDED_STREAM_SQL}) WHERE customer NOTNULL GROUP BY ALL HAVING pending_delivery NOTNULL"""


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of offers, conversions and spend per customer."""
    path = _replay_to_path(
        _load_live_offers(spark, data_dir), live.start_customer_totals
    )
    return live.read_customer_totals(spark, path)


CUSTOMER_TOTALS_SQL = f"""
SELECT customer, count(*) AS offers, count(*) FILTER (conversion = 1) AS conversions,
    sum(spend)::DECIMAL(20, 0) AS spend, max(campaign) AS largest_discount,
    max(delivery) AS last_delivery
FROM ({ROUNDED_STREAM_SQL}) WHERE customer NOTNULL GROUP BY customer"""


def stream_score_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed offers as they arrive, using a saved copy of the small forest."""
    model_path = SMALL_FOREST.path_under(Workspace.create(spark).path("models"))
    Holdout.draw(load_history(spark, data_dir)).train(SMALL_FOREST).save(
        spark, model_path
    )
    model = PurchaseModel.load(spark, model_path)
    columns = ["customer", *FEATURE_COLUMNS, "conversion", "delivery"]
    offers = _load_live_offers(spark, data_dir).select(columns)
    scored = _replay_to_table(offers, live.start_scoring, model)
    live.check_scores(scored, model)
    return scored
