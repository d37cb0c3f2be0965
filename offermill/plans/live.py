"""Streaming jobs. Each ``start_`` function starts one query from its checkpoint and returns it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offermill.ml.model import PurchaseModel
from offermill.operators.feeds import cast_money
from offermill.operators.joins import HotKeys
from offermill.operators.latest import latest_per_key
from offermill.operators.spend import conversion_report
from offermill.operators.upsert import (
    CORRECTION_KEY,
    CORRECTION_ORDER,
    clean_corrections,
)
from offermill.schemas import OFFER_COLUMNS
from offermill.sources.csv_files import write_csv
from offermill.sources.tables import read_table
from offermill.streaming import transforms
from offermill.streaming.keyed_table import KeyedTable
from offermill.streaming.sinks import (
    Target,
    append_to_table,
    publish_changes,
    publish_summary,
)

_TRIGGER_COLUMN = "changed_in_trigger"


def start_live_table(offers: DataFrame, target: Target, name: str) -> StreamingQuery:
    """Append every offer to a named table without cleaning."""
    return append_to_table(transforms.live_rows(offers), target, name)


def start_clean_table(
    offers: DataFrame, target: Target, name: str, hot: HotKeys | None = None
) -> StreamingQuery:
    """Append cleaned offers to a named table, deduplicating against all earlier runs."""
    return append_to_table(transforms.clean_offers(offers, hot), target, name)


def start_curation(
    web: DataFrame,
    app: DataFrame,
    results: transforms.StoredResults,
    target: Target,
    name: str,
) -> StreamingQuery:
    """Curate the streaming feeds and append the output to a named table."""
    return append_to_table(transforms.curate_feeds(web, app, results), target, name)


def start_scoring(
    offers: DataFrame, target: Target, name: str, model: PurchaseModel
) -> StreamingQuery:
    """Append every offer to a named table with its ``probability`` and ``prediction``."""
    scored = model.score_each(cast_money(offers))
    return append_to_table(scored.drop(*model.inputs.binned), target, name)


def check_scores(scored: DataFrame, model: PurchaseModel) -> None:
    """Raise if the scores written by ``start_scoring`` differ from the model's batch scores."""
    streamed = scored.drop("prediction").withColumnRenamed("probability", "streamed")
    is_mismatch = ~F.col("probability").eqNullSafe(F.col("streamed"))
    if mismatches := model.score(streamed).filter(is_mismatch).count():
        raise RuntimeError(f"{mismatches} streamed scores differ from the batch scores")


def start_row_count(offers: DataFrame, target: Target) -> StreamingQuery:
    """Maintain a one-row table with the number of records read."""
    return publish_summary(transforms.running_count(offers), target)


def start_campaign_counts(offers: DataFrame, target: Target) -> StreamingQuery:
    """Maintain a table of campaigns ranked by response count."""
    return publish_summary(transforms.campaign_counts(offers), target)


def start_channel_spend(offers: DataFrame, target: Target) -> StreamingQuery:
    """Maintain a table of offer counts and spend per channel."""
    return publish_summary(transforms.channel_spend(offers), target)


def start_live_report(offers: DataFrame, target: Target) -> StreamingQuery:
    """Maintain the headerless CSV report of average spend per conversion."""
    report = conversion_report(cast_money(offers))
    return publish_summary(
        report, target, partial(write_csv, folder=target.path, replace=True)
    )


def start_result_upserts(corrections: DataFrame, target: Target) -> StreamingQuery:
    """Upsert each customer's latest correction. The target table is the only state."""
    table = KeyedTable(target.path, CORRECTION_KEY, CORRECTION_ORDER)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(latest_per_key(batch_df, CORRECTION_KEY, CORRECTION_ORDER))

    return publish_changes(clean_corrections(corrections), target, upsert_batch)


def read_current_results(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by ``start_result_upserts``."""
    return read_table(spark, path)


def start_customer_totals(offers: DataFrame, target: Target) -> StreamingQuery:
    """Maintain totals per customer, upserting only the customers changed in each micro-batch."""
    return _start_keyed_totals(transforms.customer_totals(offers), ["customer"], target)


def read_customer_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by ``start_customer_totals``."""
    return read_table(spark, path).drop(_TRIGGER_COLUMN)


def start_pending_outcomes(offers: DataFrame, target: Target) -> StreamingQuery:
    """Track offers received without an outcome, and whether one has since arrived."""
    return _start_keyed_totals(
        transforms.pending_outcomes(offers), OFFER_COLUMNS, target
    )


def read_pending_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by ``start_pending_outcomes``."""
    return read_table(spark, path).drop(_TRIGGER_COLUMN)


def _start_keyed_totals(
    totals: DataFrame, keys: Sequence[str], target: Target
) -> StreamingQuery:
    table = KeyedTable(target.path, keys, [_TRIGGER_COLUMN])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.withColumn(_TRIGGER_COLUMN, F.lit(batch_id).cast("long")))

    return publish_changes(totals, target, upsert_batch)
