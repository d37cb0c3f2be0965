"""Statistics that avoid a full-table shuffle: sketches, heavy hitters and confidence intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.draws import (
    build_poisson_cdf_tables,
    uniform,
    with_poisson_draw,
)
from offermill.functions.measures import is_conversion, offer_count
from offermill.functions.ratios import safe_divide
from offermill.operators.cumulative import cumulative_histogram
from offermill.operators.feeds import merge_feeds
from offermill.operators.joins import equi_join, find_hot_keys, lookup_join
from offermill.operators.sampling import SEED
from offermill.operators.spend import conversion_report
from offermill.session import repartition_across_cores
from offermill.sources.workspace import checkpoint_to_parquet

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_REACH_PRECISION = 15
_SKETCH_MERGE_PARTITIONS = 256


def campaign_reach(*offer_tables: DataFrame) -> DataFrame:
    """Count ``offers`` exactly and estimate distinct customers (``reach``), per campaign and in total.

    The total merges the per-campaign sketches, so the tables are read once. Each scan task yields a
    sketch per campaign; these are merged in two stages so that no task receives all of them.
    """
    offers = merge_feeds(
        *[table.select("campaign", "customer") for table in offer_tables]
    )
    partial_sketches = (
        offers.withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .groupBy("campaign", "merger")
        .agg(
            offer_count(),
            F.hll_sketch_agg("customer", _REACH_PRECISION).alias("customers"),
        )
    )
    aggs = [
        F.zeroifnull(F.sum("offers")).alias("offers"),
        F.hll_union_agg("customers").alias("customers"),
    ]
    campaigns = checkpoint_to_parquet(
        partial_sketches.groupBy("campaign").agg(
            F.lit("campaign").alias("grain"), *aggs
        )
    )
    total = campaigns.agg(F.lit("total").alias("grain"), *aggs)
    return campaigns.unionByName(total, allowMissingColumns=True).select(
        "grain", "campaign", "offers", F.hll_sketch_estimate("customers").alias("reach")
    )


def spend_quantiles(
    offers: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute each campaign's percentiles of spend per conversion, as ``p<percentile>`` columns.

    Amounts are whole numbers, so the histogram is small and gives exact results without a sketch.
    """
    purchases = _filter_purchases(offers).withColumn("rows", F.lit(1))
    cumulative_count = F.col("rows_through")
    total_count = F.col("rows_total")
    percentile_aggs = [
        F.min(
            F.when(100 * cumulative_count >= percentile * total_count, F.col("spend"))
        ).alias(f"p{percentile}")
        for percentile in percentiles
    ]
    histogram = cumulative_histogram(purchases, ["campaign"], "spend", ["rows"])
    return histogram.groupBy("campaign").agg(
        F.sum("rows").alias("conversions"), *percentile_aggs
    )


def find_heavy_hitters(offers: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return customers with at least ``1 / inverse_support`` of all offers to non-null customers.

    A sketch that never underestimates prunes nearly all customers. The remaining candidates are
    then counted, so the result is exact.
    """
    customer_offers = offers.filter(F.col("customer").isNotNull())
    candidates = find_hot_keys(customer_offers, ["customer"], inverse_support)
    return (
        customer_offers.filter(candidates.matches())
        .groupBy("customer")
        .agg(F.count("*").alias("estimated_offers"))
        .filter(F.col("estimated_offers") * inverse_support >= candidates.rows)
    )


def bootstrap_report(
    offers: DataFrame,
    num_resamples: int = 200,
    min_conversions: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Return the conversion report with a standard error and 95% confidence interval for each mean.

    Both are null for campaigns with fewer than ``min_conversions`` conversions.
    """
    purchases = _filter_purchases(offers)
    error_aggs = {
        "standard_error": F.stddev("mean"),
        "interval_low": F.percentile("mean", 0.025),
        "interval_high": F.percentile("mean", 0.975),
    }
    error_stats = (
        _bootstrap_means(purchases, num_resamples, seed)
        .groupBy("campaign")
        .agg(*[expr.alias(name) for name, expr in error_aggs.items()])
    )
    report = equi_join(
        conversion_report(purchases), error_stats, ["campaign"], nulls_match=True
    )
    has_min_conversions = F.col("conversions") >= min_conversions
    return report.withColumns(
        {name: F.when(has_min_conversions, F.col(name)) for name in error_aggs}
    )


def _filter_purchases(offers: DataFrame) -> DataFrame:
    return offers.filter(is_conversion() & F.col("spend").isNotNull())


def _bootstrap_means(purchases: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Compute mean spend per campaign and resample using a Poisson bootstrap.

    Each row has a Poisson(1) weight, so ``n`` equal amounts need only one Poisson(n) draw. Cost
    therefore scales with the number of distinct amounts, not the number of purchases.
    """
    spend_counts = checkpoint_to_parquet(
        purchases.groupBy("campaign", F.col("spend").cast("double")).count()
    )
    repartitioned = repartition_across_cores(spend_counts, ["campaign", "spend"])
    with_cdf = lookup_join(
        repartitioned, build_poisson_cdf_tables(spend_counts, "count"), ["count"]
    )
    resamples = with_cdf.withColumn(
        "resample", F.explode(F.sequence(F.lit(1), F.lit(num_resamples)))
    )
    uniform_draw = uniform(
        F.xxhash64("campaign", "spend", "resample"), seed, "bootstrap"
    )
    return (
        with_poisson_draw(resamples, "weight", uniform_draw)
        .groupBy("campaign", "resample")
        .agg(
            safe_divide(F.sum(F.col("weight") * F.col("spend")), F.sum("weight")).alias(
                "mean"
            )
        )
    )
