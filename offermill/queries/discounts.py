"""Queries that analyse the effect of discounts on conversion and spend."""

from pyspark.sql import DataFrame, SparkSession

from offermill.operators import discounts
from offermill.queries.inputs import load_history, segments_sql

_RESPONSES_SQL = """
SELECT *, campaign < 15 AS low, (conversion = 1)::INT AS bought, coalesce(spend, 0)::BIGINT AS paid
FROM campaign_history WHERE campaign NOTNULL AND conversion NOTNULL"""

_DISCOUNT_GROUP_METRICS_SQL = """
    count(*) FILTER (low) AS low_responses, count(*) FILTER (NOT low) AS high_responses,
    sum(bought) FILTER (low) / low_responses AS low_rate,
    sum(bought) FILTER (NOT low) / high_responses AS high_rate,
    sum(paid) FILTER (low) / low_responses AS low_mean_spend,
    sum(paid) FILTER (NOT low) / high_responses AS high_mean_spend"""

_ATTRIBUTES_SQL = ", ".join(discounts.ATTRIBUTES)


def discount_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag segments where discounts under 15 have a higher conversion rate or mean spend."""
    return discounts.compare_discounts_by_segment(load_history(spark, data_dir))


SEGMENT_COMPARISON_SQL = f"""
WITH responses AS ({_RESPONSES_SQL})
SELECT dimension, segment, {_DISCOUNT_GROUP_METRICS_SQL},
    coalesce(low_rate > high_rate OR low_mean_spend > high_mean_spend, false) AS lower_wins
FROM ({segments_sql("responses", discounts.ATTRIBUTES)}) GROUP BY dimension, segment"""


def discount_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test on low- versus high-discount conversion rates per segment."""
    return discounts.rate_significance(load_history(spark, data_dir))


RATE_TESTS_SQL = f"""
SELECT dimension, segment, low_responses, high_responses, low_rate, high_rate,
    (low_rate - high_rate)
        / nullif(sqrt(rate * (1 - rate) * (1 / low_responses + 1 / high_responses)), 0) AS z_score,
    CASE WHEN least(low_responses, high_responses) >= 30 AND abs(z_score) >= 3
        THEN if(z_score > 0, 'lower_wins', 'higher_wins') ELSE 'unclear' END AS verdict
FROM (
    WITH responses AS ({_RESPONSES_SQL})
    SELECT dimension, segment, {_DISCOUNT_GROUP_METRICS_SQL}, avg(bought) AS rate
    FROM ({segments_sql("responses", discounts.ATTRIBUTES)}) GROUP BY dimension, segment
)"""


def discount_slice_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all attribute combinations for segments where discounts under 15 perform better."""
    return discounts.find_low_discount_segments(load_history(spark, data_dir))


WINNING_SLICES_SQL = f"""
SELECT {_ATTRIBUTES_SQL}, {_DISCOUNT_GROUP_METRICS_SQL}
FROM ({_RESPONSES_SQL})
GROUP BY CUBE ({_ATTRIBUTES_SQL})
HAVING grouping({_ATTRIBUTES_SQL}) < 31
    AND {" AND ".join(f"(grouping({attr}) = 1 OR {attr} NOTNULL)" for attr in discounts.ATTRIBUTES)}
    AND least(low_responses, high_responses) >= 30
    AND (low_rate > high_rate OR low_mean_spend > high_mean_spend)"""


def discount_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drill down to the segment where a lower discount improves conversion most."""
    return discounts.drill_down(load_history(spark, data_dir))


def discount_spend_dip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per channel, where mean spend drops as the discount increases."""
    return discounts.detect_spend_drops(load_history(spark, data_dir))


SPEND_BY_DISCOUNT_LEVEL_SQL = f"""
SELECT *, lag(campaign) OVER ladder AS lower_campaign,
    lag(mean_spend) OVER ladder AS lower_mean_spend,
    coalesce(mean_spend < lower_mean_spend, false) AS dip
FROM (
    SELECT channel, campaign, count(*) AS responses, sum(paid) / count(*) AS mean_spend
    FROM ({_RESPONSES_SQL}) GROUP BY channel, campaign
)
WINDOW ladder AS (PARTITION BY channel ORDER BY campaign)"""


def best_discount_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount with the highest mean spend per response in each segment."""
    return discounts.best_discounts(load_history(spark, data_dir))


BEST_DISCOUNTS_SQL = f"""
SELECT customer_location, channel, newbie, campaign AS best_campaign, count(*) AS responses,
    sum(paid) / count(*) AS mean_spend, count(*) OVER segment AS candidates
FROM ({_RESPONSES_SQL})
GROUP BY customer_location, channel, newbie, campaign
HAVING count(*) >= 30
WINDOW segment AS (PARTITION BY customer_location, channel, newbie)
QUALIFY row_number() OVER (segment ORDER BY mean_spend DESC, campaign) = 1"""
