"""Find segments where a lower discount performs at least as well as a higher one.

``campaign`` is the discount shown. Comparisons use responses (offers with a campaign and an
outcome) and are based on conversion rate and mean spend, since totals would favour the larger tier.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from offermill.functions.measures import is_conversion, response_count
from offermill.functions.ratios import safe_divide, ratio_exceeds
from offermill.operators.segments import sum_aggregates, totals_by_segment
from offermill.session import create_small_dataframe
from offermill.sources.workspace import checkpoint_to_parquet

# Discounts below this threshold form the low tier in every comparison.
LOW_DISCOUNT_LIMIT = 15
MIN_RESPONSES = 30
ATTRIBUTES = ("customer_location", "channel", "mens", "womens", "newbie")
SEGMENT_COLUMNS = ("customer_location", "channel", "newbie")

_DISCOUNT_TIERS = ("low", "high")


def compare_discounts_by_segment(
    offers: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    threshold: int = LOW_DISCOUNT_LIMIT,
) -> DataFrame:
    """Compare low and high discounts for each value of each attribute."""
    totals = totals_by_segment(_responses(offers), attributes, _tier_totals(threshold))
    lower_wins = (_min_group_responses() > 0) & _low_discount_outperforms()
    return totals.select(
        "dimension",
        "segment",
        *_discount_group_metrics(),
        lower_wins.alias("lower_wins"),
    )


def rate_significance(
    offers: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    threshold: int = LOW_DISCOUNT_LIMIT,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Test each segment for a significant difference in conversion rate between discount tiers.

    Uses a pooled two-proportion z-test. To allow for multiple comparisons across dozens of segments,
    a ``verdict`` other than 'unclear' requires three standard errors by default, not the usual two.
    """
    n_low = F.col("low_responses")
    n_high = F.col("high_responses")
    pooled_rate = safe_divide(
        F.col("low_conversions") + F.col("high_conversions"), n_low + n_high
    )
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (safe_divide(F.lit(1), n_low) + safe_divide(F.lit(1), n_high))
    )
    rate_diff = _mean_per_response("low", "conversions") - _mean_per_response(
        "high", "conversions"
    )
    verdict = (
        F.when(_min_group_responses() < MIN_RESPONSES, "unclear")
        .when(F.col("z_score") >= min_z_score, "lower_wins")
        .when(F.col("z_score") <= -min_z_score, "higher_wins")
        .otherwise("unclear")
    )
    return (
        totals_by_segment(_responses(offers), attributes, _tier_totals(threshold))
        .select(
            "dimension",
            "segment",
            *_tier_rates(),
            safe_divide(rate_diff, std_error).alias("z_score"),
        )
        .withColumn("verdict", verdict)
    )


def find_low_discount_segments(
    offers: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    threshold: int = LOW_DISCOUNT_LIMIT,
    min_responses: int = MIN_RESPONSES,
) -> DataFrame:
    """Return all attribute value combinations where low discounts outperform; null means 'any'."""
    return (
        _cube_slices(
            _aggregate_by_attributes(offers, attributes, threshold),
            attributes,
            min_responses,
        )
        .dropna(how="all", subset=list(attributes))
        .filter(_low_discount_outperforms())
        .select(*attributes, *_discount_group_metrics())
    )


def drill_down(
    offers: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    threshold: int = LOW_DISCOUNT_LIMIT,
    min_responses: int = MIN_RESPONSES,
) -> DataFrame:
    """Greedily add conditions that maximize the conversion rate difference (low tier minus high).

    A slice must cover at least 1% of all responses, so each attribute subset has at most 100
    eligible slices. One aggregation finds them all, so the search needs no further scans and can
    compare rate differences as exact fractions.
    """
    aggregates = checkpoint_to_parquet(
        _aggregate_by_attributes(offers, attributes, threshold)
    )
    grand_totals = (
        aggregates.agg(*sum_aggregates(aggregates, attributes)).fillna(0).first()
    )
    total_responses = grand_totals.low_responses + grand_totals.high_responses
    eligible = (
        _cube_slices(aggregates, attributes, min_responses)
        .filter(
            (F.col("low_responses") + F.col("high_responses")) * 100 >= total_responses
        )
        .withColumns({name: F.col(name).cast("string") for name in attributes})
    )
    slices = {
        frozenset(
            (name, row[name]) for name in attributes if row[name] is not None
        ): row
        for row in eligible.collect()
    }
    path = [(None, None, grand_totals), *_find_drill_down_path(slices)]
    count_cols = [
        f"{tier}_{metric}"
        for metric in ("responses", "conversions")
        for tier in _DISCOUNT_TIERS
    ]
    steps = create_small_dataframe(
        offers.sparkSession,
        [
            (round_no, dimension, segment, *(row[name] for name in count_cols))
            for round_no, (dimension, segment, row) in enumerate(path)
        ],
        "round_no int, dimension string, segment string, "
        + ", ".join(f"{name} bigint" for name in count_cols),
    )
    return steps.select("round_no", "dimension", "segment", *_tier_rates())


def detect_spend_drops(offers: DataFrame) -> DataFrame:
    """Flag discounts with lower mean spend than the next smaller discount in the same channel."""
    channel_window = Window.partitionBy("channel").orderBy("campaign")
    with_previous = _campaign_totals(offers, ["channel"]).withColumns(
        {
            f"lower_{name}": F.lag(name).over(channel_window)
            for name in ("campaign", "responses", "spend")
        }
    )
    is_spend_drop = ratio_exceeds(
        ("lower_spend", "lower_responses"), ("spend", "responses")
    )
    return with_previous.select(
        "channel",
        "campaign",
        "responses",
        safe_divide("spend", "responses").alias("mean_spend"),
        "lower_campaign",
        safe_divide("lower_spend", "lower_responses").alias("lower_mean_spend"),
        F.coalesce(is_spend_drop, F.lit(False)).alias("dip"),
    )


def best_discounts(
    offers: DataFrame,
    segment_cols: Sequence[str] = SEGMENT_COLUMNS,
    min_responses: int = MIN_RESPONSES,
) -> DataFrame:
    """Return each segment's discount with the highest spend per response; ties go to the smaller one."""
    candidates = (
        _campaign_totals(offers, segment_cols)
        .filter(F.col("responses") >= min_responses)
        .withColumn("mean_spend", safe_divide("spend", "responses"))
    )
    best_candidate = F.min_by(
        F.struct(F.col("campaign").alias("best_campaign"), "responses", "mean_spend"),
        F.struct(-F.col("mean_spend"), "campaign"),
    )
    best = candidates.groupBy(*segment_cols).agg(
        best_candidate.alias("best"), F.count("*").alias("candidates")
    )
    return best.select(*segment_cols, "best.*", "candidates")


def _responses(offers: DataFrame) -> DataFrame:
    return offers.filter(
        F.col("campaign").isNotNull() & F.col("conversion").isNotNull()
    )


def _campaign_totals(offers: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    spend = F.zeroifnull(F.sum("spend")).alias("spend")
    return (
        _responses(offers).groupBy(*group_cols, "campaign").agg(response_count(), spend)
    )


def _tier_totals(threshold: int) -> list[Column]:
    is_low = F.col("campaign") < threshold
    return [
        total
        for tier, in_tier in zip(_DISCOUNT_TIERS, (is_low, ~is_low))
        for total in (
            F.count_if(in_tier).alias(f"{tier}_responses"),
            F.count_if(in_tier & is_conversion()).alias(f"{tier}_conversions"),
            F.zeroifnull(F.sum(F.when(in_tier, F.col("spend")))).alias(f"{tier}_spend"),
        )
    ]


def _tier_rates() -> list[Column]:
    return [
        *(F.col(f"{tier}_responses") for tier in _DISCOUNT_TIERS),
        *(
            _mean_per_response(tier, "conversions").alias(f"{tier}_rate")
            for tier in _DISCOUNT_TIERS
        ),
    ]


def _discount_group_metrics() -> list[Column]:
    means = [
        _mean_per_response(tier, "spend").alias(f"{tier}_mean_spend")
        for tier in _DISCOUNT_TIERS
    ]
    return [*_tier_rates(), *means]


def _mean_per_response(tier: str, metric: str) -> Column:
    return safe_divide(f"{tier}_{metric}", f"{tier}_responses")


def _min_group_responses() -> Column:
    return F.least("low_responses", "high_responses")


def _low_discount_outperforms() -> Column:
    has_higher_rate, has_higher_spend = (
        ratio_exceeds(
            (f"low_{metric}", "low_responses"), (f"high_{metric}", "high_responses")
        )
        for metric in ("conversions", "spend")
    )
    return has_higher_rate | has_higher_spend


def _aggregate_by_attributes(
    offers: DataFrame, attributes: Sequence[str], threshold: int
) -> DataFrame:
    return _responses(offers).groupBy(*attributes).agg(*_tier_totals(threshold))


def _cube_slices(
    aggregates: DataFrame, attributes: Sequence[str], min_responses: int
) -> DataFrame:
    """Compute tier totals for every combination of non-null attribute values, plus the grand total.

    The cube expands its input 32-fold, so it runs on pre-aggregated data instead of raw rows.
    """
    null_key_flags = [
        (F.grouping(name) == 0) & F.col(name).isNull() for name in attributes
    ]
    return (
        aggregates.cube(*attributes)
        .agg(
            *sum_aggregates(aggregates, attributes),
            F.array(*null_key_flags).alias("fixed_to_null"),
        )
        .filter(~F.array_contains("fixed_to_null", True))
        .filter(_min_group_responses() >= max(min_responses, 1))
        .drop("fixed_to_null")
    )


def _find_drill_down_path(slices: dict[frozenset, Row]) -> list[tuple[str, str, Row]]:
    """Greedily narrow the full population while the conversion rate difference strictly increases."""

    def rate_diff(conditions: frozenset) -> Fraction:
        row = slices[conditions]
        low_rate = Fraction(row.low_conversions, row.low_responses)
        return low_rate - Fraction(row.high_conversions, row.high_responses)

    path, current = [], frozenset()
    while True:
        # ``max`` returns the first maximum, so sorting breaks ties by dimension, then segment.
        next_conditions = sorted(
            min(candidate - current)
            for candidate in slices
            if candidate > current and len(candidate) == len(current) + 1
        )
        best = max(
            next_conditions,
            key=lambda condition: rate_diff(current | {condition}),
            default=None,
        )
        if best is None or rate_diff(current | {best}) <= rate_diff(current):
            return path
        current |= {best}
        path.append((*best, slices[current]))
