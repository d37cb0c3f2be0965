"""Data quality audits of a wave's feeds: duplicates, join fan-out, rounding and dropped rows.

Join audits use per-customer counts and never materialize the full join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.measures import is_conversion, is_labelled
from offermill.functions.money import to_money
from offermill.functions.ratios import safe_divide
from offermill.operators.curation import normalize_locations, prepare_results_for_join
from offermill.operators.feeds import cast_money, merge_tagged_feeds
from offermill.operators.joins import salted_join
from offermill.operators.sampling import COPY_NUMBER, repeat_rows
from offermill.operators.segments import counts_by_segment
from offermill.schemas import CATEGORY_COLUMNS

PROFILE_ATTRIBUTES = (
    "last_purchase",
    "previous_spend",
    "mens",
    "womens",
    "customer_location",
    "newbie",
)


def reconcile_load(web: DataFrame, app: DataFrame, results: DataFrame) -> DataFrame:
    """Return a one-row reconciliation of row counts across the merge, join and deduplication."""
    offer_counts = (
        _count_copies_by_feed(web, app)
        .groupBy("customer")
        .agg(
            F.sum("web_copies").alias("web_rows"),
            F.sum("app_copies").alias("app_rows"),
            F.count("*").alias("distinct_offers"),
            F.count_if(F.col("dm_campaign").isNull()).alias("without_code"),
        )
    )
    result_counts = (
        cast_money(results)
        .groupBy(F.col("customer_id").alias("customer"), "conversion", "spend")
        .count()
        .groupBy("customer")
        .agg(
            F.sum("count").alias("result_rows"), F.count("*").alias("distinct_results")
        )
    )
    customer_counts = offer_counts.join(result_counts, "customer", "full")
    merged_rows = F.col("web_rows") + F.col("app_rows")
    distinct_matches = F.greatest("distinct_results", F.lit(1))
    totals = customer_counts.agg(
        *[
            _total(F.col(name), name)
            for name in ("web_rows", "app_rows", "result_rows")
        ],
        _total(merged_rows, "merged_rows"),
        _total(merged_rows * _rows_per_offer(), "joined_rows"),
        _total(F.col("distinct_offers") * distinct_matches, "curated_rows"),
        _total(F.col("without_code") * distinct_matches, "dm_null_rows"),
    )
    return totals.select(
        "web_rows",
        "app_rows",
        "result_rows",
        "merged_rows",
        "joined_rows",
        (F.col("joined_rows") - F.col("curated_rows")).alias("duplicate_rows"),
        "curated_rows",
        "dm_null_rows",
        safe_divide("dm_null_rows", "curated_rows").alias("dm_null_share"),
        safe_divide("dm_null_rows", "merged_rows").alias("dm_null_per_merged"),
    )


def find_duplicate_offers(web: DataFrame, app: DataFrame) -> DataFrame:
    """Return the offers that are duplicates after rounding, with their count in each feed."""
    return _count_copies_by_feed(web, app).filter(
        F.col("web_copies") + F.col("app_copies") > 1
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with total, distinct and duplicate row counts and the largest group size."""
    counts_df = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    return counts_df.agg(
        _total(F.col("_copies"), "row_count"),
        F.count("*").alias("distinct_rows"),
        _total(F.col("_copies") - 1, "duplicate_rows"),
        F.max("_copies").alias("most_copies"),
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in each column of each table, scanning each table once."""
    profiles = {}
    for name, df in tables.items():
        null_stats = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(column)).alias("null_count"),
            )
            for column in df.columns
        ]
        profiles[name] = df.agg(F.array(*null_stats).alias("columns")).select(
            F.inline("columns")
        )
    profile = merge_tagged_feeds(profiles, "source_table")
    return profile.withColumn("null_share", safe_divide("null_count", "row_count"))


def value_profile(
    web: DataFrame,
    app: DataFrame,
    columns: Sequence[str] = (*CATEGORY_COLUMNS, "dm_campaign"),
) -> DataFrame:
    """Return value counts for the given columns, with one count column per feed."""
    counts_df = counts_by_segment({"web": web, "app": app}, columns)
    return counts_df.withColumnsRenamed(
        {"dimension": "column_name", "segment": "category"}
    )


def offers_without_outcome(
    web: DataFrame, app: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the rows of the offer-result join that have a null conversion, with a ``reason``."""
    output_columns = ["feed", "customer", "channel", "campaign"]
    offers = merge_tagged_feeds({"web": web, "app": app}).select(output_columns)
    null_conversion_counts = (
        prepare_results_for_join(results)
        .groupBy("customer")
        .agg(F.count_if(F.col("conversion").isNull()).alias("empty_results"))
    )
    reason = (
        F.when(F.col("customer").isNull(), "no_customer")
        .when(F.col("empty_results").isNull(), "no_result")
        .otherwise("empty_result")
    )
    missing_outcomes = (
        salted_join(offers, null_conversion_counts, ["customer"])
        .select(
            *output_columns,
            reason.alias("reason"),
            F.ifnull("empty_results", F.lit(1)).alias("times"),
        )
        .filter(F.col("times") > 0)
    )
    return repeat_rows(missing_outcomes, "times").drop(COPY_NUMBER)


def audit_join_keys(web: DataFrame, app: DataFrame, results: DataFrame) -> DataFrame:
    """Summarize join cardinality, grouping customers by zero, one or many offers and results."""
    keys_df = merge_tagged_feeds(
        {
            "web": web.select("customer"),
            "app": app.select("customer"),
            "results": results.select("customer_id"),
        }
    )
    customer_counts = keys_df.groupBy("customer").agg(
        F.count_if(F.col("feed") != "results").alias("offer_rows"),
        F.count_if(F.col("feed") == "results").alias("result_rows"),
    )
    return customer_counts.groupBy(
        _classify_cardinality("offer_rows").alias("offer_side"),
        _classify_cardinality("result_rows").alias("result_side"),
    ).agg(
        F.count("customer").alias("customers"),
        F.sum("offer_rows").alias("offer_rows"),
        F.sum("result_rows").alias("result_rows"),
        F.sum(F.col("offer_rows") * _rows_per_offer()).alias("joined_rows"),
    )


def cross_feed_conflicts(
    web: DataFrame, app: DataFrame, attributes: Sequence[str] = PROFILE_ATTRIBUTES
) -> DataFrame:
    """Find customer attributes that are populated in both feeds but with different sets of values.

    Sets are compared by counts rather than collected, since a shared account can have millions of
    values. Most customers appear in only one feed and are filtered out before the unpivot.
    """
    offers = merge_tagged_feeds({"web": web, "app": app}).select(
        "feed", "customer", *attributes
    )
    offers = normalize_locations(
        cast_money(offers.filter(F.col("customer").isNotNull()))
    )
    feed_flags = [
        F.bool_or(F.col("feed") == feed).alias(f"in_{feed}") for feed in ("web", "app")
    ]
    common_customers = (
        offers.groupBy("customer")
        .agg(*feed_flags)
        .filter(F.col("in_web") & F.col("in_app"))
    )
    attribute_values = (
        salted_join(offers, common_customers, ["customer"], "left_semi")
        .withColumns({name: F.col(name).cast("string") for name in attributes})
        .unpivot(["customer", "feed"], list(attributes), "attribute", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("customer", "attribute", "value")
        .agg(*feed_flags)
    )
    distinct_counts = attribute_values.groupBy("customer", "attribute").agg(
        F.count_if("in_web").alias("web_values"),
        F.count_if("in_app").alias("app_values"),
        F.count_if(F.col("in_web") & F.col("in_app")).alias("shared_values"),
    )
    return distinct_counts.filter(
        (F.least("web_values", "app_values") > 0)
        & (F.greatest("web_values", "app_values") > F.col("shared_values"))
    )


def audit_money_rounding(amounts: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the effect of rounding on each single-column DataFrame of raw amounts."""
    raw, rounded = F.col("raw"), F.col("rounded")
    audits = {
        name: df.toDF("raw")
        .withColumn("rounded", to_money(raw))
        .agg(
            F.count(raw).alias("amounts"),
            (F.count(raw) - F.count(rounded)).alias("unfit_amounts"),
            F.count_if(rounded.cast("long") > raw).alias("rounded_up"),
            F.count_if(rounded.cast("long") < raw).alias("rounded_down"),
            F.sum(F.when(rounded.isNotNull(), raw)).alias("raw_total"),
            F.sum(rounded).alias("rounded_total"),
        )
        for name, df in amounts.items()
    }
    return merge_tagged_feeds(audits, "source_table")


def check_training_input(history: DataFrame) -> DataFrame:
    """Count each campaign's usable purchase model training rows, and excluded rows by reason."""
    has_spend = F.col("previous_spend").isNotNull()
    usable_count = F.count_if(is_labelled() & has_spend)
    return history.groupBy("campaign").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("conversion").isNull()).alias("missing_label"),
        F.count_if(~is_labelled()).alias("bad_label"),
        F.count_if(is_labelled() & ~has_spend).alias("missing_previous_spend"),
        usable_count.alias("usable"),
        safe_divide(F.count_if(is_conversion() & has_spend), usable_count).alias(
            "positive_share"
        ),
    )


def _count_copies_by_feed(web: DataFrame, app: DataFrame) -> DataFrame:
    offers = cast_money(merge_tagged_feeds({"web": web, "app": app}))
    return offers.groupBy(web.columns).agg(
        F.count_if(F.col("feed") == "web").alias("web_copies"),
        F.count_if(F.col("feed") == "app").alias("app_copies"),
    )


def _rows_per_offer() -> Column:
    """Return the number of rows a left join produces for each of a customer's offers."""
    return F.greatest(
        F.when(F.col("customer").isNotNull(), F.col("result_rows")), F.lit(1)
    )


def _classify_cardinality(count_col: str) -> Column:
    return (
        F.when(F.col("customer").isNull(), "null_key")
        .when(F.col(count_col) == 0, "none")
        .when(F.col(count_col) == 1, "one")
        .otherwise("many")
    )


def _total(count: Column, alias: str) -> Column:
    return F.zeroifnull(F.sum(count)).alias(alias)
