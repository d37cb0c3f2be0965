"""Transformations for streaming offers. Each function returns the same rows on batch input.

Offers have no event time, so there are no watermarks: late rows are kept and state never expires.
All state lives in Spark's built-in operators, and each task pre-aggregates before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.measures import (
    conversion_count,
    offer_count,
    response_count,
    total_spend,
)
from offermill.operators.curation import prepare_results_for_join, finalize_curated
from offermill.operators.feeds import cast_money, conform_to_schema, merge_feeds
from offermill.operators.joins import SALT, HotKeys, equi_join
from offermill.schemas import CURATED_SCHEMA, OFFER_COLUMNS, OFFER_FEED_SCHEMA
from offermill.session import get_shuffle_partitions

_RESULT_KEY = ["customer", SALT]


@dataclass(frozen=True)
class StoredResults:
    """Results bucketed once for a stream-static join, to avoid shuffling them on every trigger."""

    table: DataFrame
    hot: HotKeys

    @classmethod
    def prepare(
        cls, results_df: DataFrame, hot_keys: HotKeys, path: str, name: str
    ) -> "StoredResults":
        """Write the distinct results to a new bucketed table, salting customers in ``hot_keys``.

        Spark does not split skewed joins in stateful streams, and a stream cannot be profiled in
        advance. The caller must therefore detect the hot keys from recent offers.
        """
        num_buckets = get_shuffle_partitions(results_df.sparkSession)
        salted_df = hot_keys.repeated(
            prepare_results_for_join(results_df).distinct()
        ).repartition(num_buckets, *_RESULT_KEY)
        salted_df.write.bucketBy(num_buckets, *_RESULT_KEY).sortBy(
            *_RESULT_KEY
        ).saveAsTable(name, path=path)
        return cls(results_df.sparkSession.table(name), hot_keys)


def live_rows(offers: DataFrame) -> DataFrame:
    """Conform offers to the curated schema and round monetary values, with no other cleaning."""
    return conform_to_schema(offers, CURATED_SCHEMA)


def clean_offers(offers: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Apply the batch cleaning rules in order: round, deduplicate, normalize spelling.

    Passing ``hot_keys`` keeps all other customers' rows in the JVM without changing the result.
    """
    return finalize_curated(_deduplicate_stream(live_rows(offers), hot_keys))


def curate_feeds(
    web_df: DataFrame, app_df: DataFrame, results: StoredResults
) -> DataFrame:
    """Merge and deduplicate the web and app offer streams, then join them to the stored results."""
    offers = _deduplicate_stream(
        conform_to_schema(merge_feeds(web_df, app_df), OFFER_FEED_SCHEMA), results.hot
    )
    return finalize_curated(
        equi_join(results.hot.salted(offers), results.table, _RESULT_KEY)
    )


def running_count(offers: DataFrame) -> DataFrame:
    """Return a single row with the running row count as ``rows_read``."""
    return offers.agg(F.count("*").alias("rows_read"))


def campaign_counts(offers: DataFrame) -> DataFrame:
    """Count responses and conversions per campaign, sorted by responses descending."""
    counts_df = offers.groupBy("campaign").agg(response_count(), conversion_count())
    return counts_df.orderBy(F.desc("responses"))


def channel_spend(offers: DataFrame) -> DataFrame:
    """Return the offer count and total spend per channel."""
    return cast_money(offers).groupBy("channel").agg(offer_count(), total_spend())


def customer_totals(offers: DataFrame) -> DataFrame:
    """Return the totals, largest discount and last delivery for each non-null customer."""
    return (
        _filter_known_customers(offers)
        .groupBy("customer")
        .agg(
            offer_count(),
            conversion_count(),
            total_spend(),
            F.max("campaign").alias("largest_discount"),
            F.max("delivery").alias("last_delivery"),
        )
    )


def pending_outcomes(offers: DataFrame) -> DataFrame:
    """Return offers ever seen without an outcome, with their first pending and answered deliveries.

    ``answered_delivery`` is null until an outcome arrives. Answered offers also remain in state,
    because their pending record may arrive out of order.
    """
    is_pending = F.col("conversion").isNull()
    return (
        _filter_known_customers(offers)
        .groupBy(*OFFER_COLUMNS)
        .agg(
            F.min(F.when(is_pending, F.col("delivery"))).alias("pending_delivery"),
            F.min(F.when(~is_pending, F.col("delivery"))).alias("answered_delivery"),
        )
        .filter(F.col("pending_delivery").isNotNull())
    )


def _deduplicate_stream(df: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Drop exact duplicates, regardless of how far apart they arrive.

    On a stream, ``dropDuplicates`` shuffles every duplicate, so a row resent millions of times
    would overload one task. Deduplicating each Arrow batch first reduces them a thousandfold.
    Only hot keys can have that many duplicates.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    if hot_keys is None:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    elif hot_keys.pieces:
        deduplicated_hot_df = df.filter(hot_keys.matches()).mapInArrow(
            deduplicate_batches, df.schema
        )
        df = df.filter(~hot_keys.matches()).union(deduplicated_hot_df)
    return df.dropDuplicates()


def _filter_known_customers(offers: DataFrame) -> DataFrame:
    return cast_money(offers.filter(F.col("customer").isNotNull()))
