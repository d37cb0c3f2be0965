"""Build the curated table from the merged offer feeds and their results.

Step order affects the output: amounts are rounded, rows are deduplicated, and only then are
spellings normalized and the retired mailing code dropped. Rows that are equal after rounding are
therefore deduplicated, while rows that differed only in spelling or code remain as duplicates.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.operators.feeds import conform_to_schema, merge_feeds
from offermill.operators.joins import (
    equi_join,
    two_sided_salted_join,
    find_hot_keys,
    salted_join,
)
from offermill.operators.sampling import COPY_NUMBER, repeat_rows
from offermill.schemas import CURATED_SCHEMA, OFFER_FEED_SCHEMA, RESULT_FEED_SCHEMA
from offermill.session import run_concurrently

# Maps alternative location spellings to their canonical form.
LOCATION_FIXES = {"Suburbs": "Suburban"}

_JOIN_KEY = ["customer"]


def curate(web: DataFrame, app: DataFrame, results: DataFrame) -> DataFrame:
    """Merge the two offer feeds, join their results and clean the rows."""
    return finalize_curated(join_distinct_results(merge_feeds(web, app), results))


def distinct_offers(web: DataFrame, app: DataFrame) -> DataFrame:
    """Merge the offer feeds, round amounts and deduplicate resent offers, as curation does."""
    return conform_to_schema(merge_feeds(web, app), OFFER_FEED_SCHEMA).distinct()


def attach_results(offers: DataFrame, results: DataFrame) -> DataFrame:
    """Left join offers to results on customer, rounding amounts and keeping duplicates.

    Results with hot keys are deduplicated with counts, joined, then expanded again. Both the join
    and the expansion are distributed across many tasks.
    """
    offers = conform_to_schema(offers, OFFER_FEED_SCHEMA)
    results = prepare_results_for_join(results)
    hot_result_keys = find_hot_keys(results, _JOIN_KEY)
    is_hot = hot_result_keys.matches()
    regular_joined = salted_join(
        offers.filter(~is_hot), results.filter(~is_hot), _JOIN_KEY
    )
    result_counts = _deduplicate_with_counts(results.filter(is_hot), "n")
    hot_joined = two_sided_salted_join(
        offers.filter(is_hot), result_counts, hot_result_keys
    )
    return regular_joined.union(
        repeat_rows(hot_joined.fillna({"n": 1}), "n").drop(COPY_NUMBER)
    )


def join_distinct_results(offers: DataFrame, results: DataFrame) -> DataFrame:
    """Return the distinct rows of ``attach_results``, with their occurrence counts in ``copies``.

    Deduplicating both sides before the join gives the same rows as deduplicating after it, without
    the fan-out from duplicates. Most offers need one shuffle, by customer, for both steps. Offers
    whose key is hot on either side are first partitioned by all columns and then go through a
    salted join.
    """
    offers = conform_to_schema(offers, OFFER_FEED_SCHEMA)
    results = prepare_results_for_join(results)
    hot_offer_keys, hot_result_keys = run_concurrently(
        offers.sparkSession, lambda df: find_hot_keys(df, _JOIN_KEY), [offers, results]
    )
    is_hot = hot_offer_keys.matches() | hot_result_keys.matches()
    result_counts = _deduplicate_with_counts(results, "result_copies")
    regular_offers = _deduplicate_with_counts(
        offers.filter(~is_hot).repartition(*_JOIN_KEY), "offer_copies"
    )
    hot_offers = _deduplicate_with_counts(offers.filter(is_hot), "offer_copies")
    joined = equi_join(
        regular_offers, result_counts.filter(~hot_result_keys.matches()), _JOIN_KEY
    ).union(
        two_sided_salted_join(
            hot_offers, result_counts.filter(is_hot), hot_result_keys, hot_offer_keys
        )
    )
    copies = F.col("offer_copies") * F.coalesce("result_copies", F.lit(1))
    return joined.withColumn("copies", copies).drop("offer_copies", "result_copies")


def prepare_results_for_join(results: DataFrame) -> DataFrame:
    """Round amounts, rename the join key to ``customer`` and drop results with a null key."""
    keyed = conform_to_schema(results, RESULT_FEED_SCHEMA).withColumnRenamed(
        "customer_id", "customer"
    )
    return keyed.filter(F.col("customer").isNotNull())


def normalize_values(
    df: DataFrame, column: str, replacements: Mapping[str, str]
) -> DataFrame:
    """Replace exact matches in one column; nulls and case or whitespace variants are unchanged."""
    return df.replace(dict(replacements), subset=[column])


def normalize_locations(df: DataFrame) -> DataFrame:
    """Replace location spellings with their canonical form."""
    return normalize_values(df, "customer_location", LOCATION_FIXES)


def finalize_curated(df: DataFrame) -> DataFrame:
    """Normalize location spellings and select the curated schema's columns."""
    return normalize_locations(df).select(CURATED_SCHEMA.names)


def _deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(df.columns).agg(F.count("*").alias(count_col))
