"""Spend and conversion reports over the curated table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.functions.measures import (
    conversion_count,
    is_conversion,
    offer_count,
    outcome_totals,
    response_count,
    total_spend,
)
from offermill.functions.money import average_money
from offermill.functions.ratios import safe_divide
from offermill.operators.cumulative import exact_quantiles
from offermill.operators.feeds import cast_money, merge_tagged_feeds
from offermill.operators.joins import find_hot_keys
from offermill.operators.segments import sum_aggregates, totals_by_segment
from offermill.session import get_shuffle_partitions
from offermill.sources.workspace import checkpoint_to_parquet

SPEND_DIMENSIONS = ("customer_location", "previous_spend", "mens", "womens", "newbie")

_CELL_KEY = ["channel", "campaign"]
# Coarsest first, so that the window of each later grain can reuse the first one's shuffle.
_GRAINS = {
    "total": [],
    "channel": ["channel"],
    "campaign": ["campaign"],
    "cell": _CELL_KEY,
}
_OFFERS_PER_TASK = 500_000


def spend_by(offers: DataFrame, column: str) -> DataFrame:
    """Return total spend for each value of a column, sorted by ascending spend."""
    return offers.groupBy(column).agg(total_spend()).orderBy("spend")


def spend_by_dimension(
    offers: DataFrame, dimensions: Sequence[str] = SPEND_DIMENSIONS
) -> DataFrame:
    """Return the offer count and total spend for each value of each dimension."""
    return totals_by_segment(offers, dimensions, [offer_count(), total_spend()])


def conversion_report(offers: DataFrame) -> DataFrame:
    """Return ``conversions`` and their ``average_spend`` per campaign. Supports streaming."""
    return (
        offers.filter(is_conversion())
        .groupBy("campaign")
        .agg(conversion_count(), average_money(F.col("spend")).alias("average_spend"))
    )


def spend_crosstab(offers: DataFrame) -> DataFrame:
    """Return totals by channel and campaign, subtotals and a grand total, labelled by ``grain``.

    Distinct customer counts are not additive across cells. Instead of shuffling the table once per
    grain, each customer is counted in just one cell per coarser group, making the counts additive.
    """
    non_hot, hot = map(_with_customer_count_flags, _partition_by_customer(offers))
    flagged = non_hot.union(hot)
    cells = checkpoint_to_parquet(
        flagged.groupBy(_CELL_KEY).agg(
            *sum_aggregates(flagged, [*_CELL_KEY, "customer"])
        )
    )
    crosstab = merge_tagged_feeds(
        {grain: _roll_up(cells, grain) for grain in _GRAINS}, "grain"
    )
    return crosstab.withColumn(
        "conversion_rate", safe_divide("conversions", "responses")
    )


def previous_spend_bands(offers: DataFrame, num_bands: int = 5) -> DataFrame:
    """Aggregate by campaign and exact quantile band of previous spend (upper bound inclusive)."""
    amount = F.col("previous_spend")
    bounds = exact_quantiles(offers, "previous_spend", num_bands)
    band = sum(
        ((amount > bound).cast("int") for bound in bounds),
        F.when(amount.isNotNull(), 1),
    )
    return offers.groupBy(band.alias("band"), "campaign").agg(
        F.min(amount).alias("lowest"), F.max(amount).alias("highest"), *outcome_totals()
    )


def response_by_customer_status(wave: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate a curated wave by campaign and customer status (``standing``) in earlier waves.

    Both sides are pre-aggregated per customer, so shared accounts neither skew the join nor cause
    fan-out.
    """
    key = ["customer", "campaign"]
    current = wave.groupBy(key).agg(*outcome_totals())
    past = history.groupBy("customer").agg(conversion_count().alias("past_conversions"))
    status = (
        F.when(F.col("customer").isNull(), "unknown")
        .when(F.col("past_conversions") > 0, "bought_before")
        .when(F.col("past_conversions") == 0, "never_bought")
        .otherwise("first_offer")
    )
    return (
        current.join(past, "customer", "left")
        .groupBy(status.alias("standing"), "campaign")
        .agg(*sum_aggregates(current, key))
    )


def compare_campaigns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each campaign's responses, conversion rate and average spend across offer tables.

    The metrics are pivoted into columns prefixed with the table name.
    """
    metrics = {
        "responses": response_count(),
        "rate": safe_divide(conversion_count(), response_count()),
        "average_spend": average_money(F.when(is_conversion(), F.col("spend"))),
    }
    sources = {
        source: cast_money(offers)
        .groupBy("campaign")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        for source, offers in tables.items()
    }
    pivot_columns = [
        F.max(F.when(F.col("source") == source, F.col(name))).alias(f"{source}_{name}")
        for name in metrics
        for source in sources
    ]
    pivoted = (
        merge_tagged_feeds(sources, "source").groupBy("campaign").agg(*pivot_columns)
    )
    return pivoted.fillna(0, [f"{source}_responses" for source in sources])


def _partition_by_customer(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split offers into non-hot customers, in partitions of bounded size, and hot customers.

    Non-hot customers rarely repeat within a cell, so map-side aggregation would only hold a whole
    input split in memory. It reduces hot customers to a few rows, so those are not repartitioned.
    """
    hot = find_hot_keys(offers, ["customer"])
    num_partitions = max(
        get_shuffle_partitions(offers.sparkSession), hot.rows // _OFFERS_PER_TASK + 1
    )
    return offers.filter(~hot.matches()).repartition(
        num_partitions, "customer"
    ), offers.filter(hot.matches())


def _with_customer_count_flags(offers: DataFrame) -> DataFrame:
    customer_cells = offers.groupBy(*_CELL_KEY, "customer").agg(*outcome_totals())
    return customer_cells.withColumns(
        {
            f"{grain}_customers": _distinct_customer_flag(columns)
            for grain, columns in _GRAINS.items()
        }
    )


def _distinct_customer_flag(grain_columns: list[str]) -> Column:
    """Flag one cell per customer and group of the grain with 1. Even a hot key has few cells."""
    is_counted = F.col("customer").isNotNull()
    if grain_columns != _CELL_KEY:
        order_columns = [name for name in _CELL_KEY if name not in grain_columns]
        customer_window = Window.partitionBy("customer", *grain_columns).orderBy(
            order_columns
        )
        is_counted &= F.row_number().over(customer_window) == 1
    return is_counted.cast("long")


def _roll_up(cells: DataFrame, grain: str) -> DataFrame:
    count_columns = {name: name for name in ("offers", "responses", "conversions")}
    count_columns["customers"] = f"{grain}_customers"
    totals = cells.groupBy(_GRAINS[grain]).agg(
        *[
            F.zeroifnull(F.sum(source)).alias(name)
            for name, source in count_columns.items()
        ],
        *sum_aggregates(cells.select("spend"), []),
    )
    rolled_up = [name for name in _CELL_KEY if name not in _GRAINS[grain]]
    null_columns = {
        name: F.lit(None).cast(cells.schema[name].dataType) for name in rolled_up
    }
    return totals.withColumns(null_columns).select(*_CELL_KEY, *count_columns, "spend")
