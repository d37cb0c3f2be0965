"""Analytical queries on spend, campaign reach and returning customers."""

from pyspark.sql import DataFrame, SparkSession

from offermill.operators import estimates, spend
from offermill.operators.curation import (
    curate,
    distinct_offers,
    prepare_results_for_join,
)
from offermill.operators.joins import find_hot_keys, salted_join
from offermill.operators.ordering import preview
from offermill.operators.upsert import apply_corrections
from offermill.queries.inputs import (
    CURATED_WAVE_SQL,
    MERGED_OFFERS_SQL,
    OUTCOME_TOTALS_SQL,
    ROUNDED_STREAM_SQL,
    average_sql,
    curated_sql,
    load,
    load_history,
    load_wave,
    segments_sql,
)
from offermill.queries.publishing import CORRECTED_RESULTS_SQL
from offermill.schemas import CURATED_SCHEMA
from offermill.sources.workspace import checkpoint_to_parquet


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 rows of the history, sorted by customer."""
    return preview(load_history(spark, data_dir), ["customer"])


PREVIEW_ROWS_SQL = f"""
SELECT row_number() OVER (
    ORDER BY {", ".join(f"{column} NULLS FIRST" for column in CURATED_SCHEMA.names)}
)::INT AS row_no, *
FROM campaign_history QUALIFY row_no <= 1000"""


def spend_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per channel."""
    return spend.spend_by(load_history(spark, data_dir), "channel")


CHANNEL_SPEND_SQL = """
SELECT channel, sum(spend)::DECIMAL(20, 0) AS spend
FROM campaign_history GROUP BY channel ORDER BY 2 NULLS FIRST"""


def spend_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per campaign (discount amount)."""
    return spend.spend_by(load_history(spark, data_dir), "campaign")


CAMPAIGN_SPEND_SQL = """
SELECT campaign, sum(spend)::DECIMAL(20, 0) AS spend
FROM campaign_history GROUP BY campaign ORDER BY 2 NULLS FIRST"""


def spend_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break spend down by each customer attribute."""
    return spend.spend_by_dimension(load_history(spark, data_dir))


SEGMENT_SPEND_SQL = f"""
SELECT dimension, segment, count(*) AS offers, sum(spend)::DECIMAL(20, 0) AS spend
FROM ({segments_sql("campaign_history", spend.SPEND_DIMENSIONS)}) GROUP BY dimension, segment"""


def spend_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate spend by channel and campaign, with subtotals and a grand total."""
    return spend.spend_crosstab(load_history(spark, data_dir))


CROSSTAB_SQL = """
SELECT ['cell', 'channel', 'campaign', 'total'][grouping(channel, campaign) + 1] AS grain,
    channel, campaign, count(*) AS offers, count(conversion) AS responses,
    count(*) FILTER (conversion = 1) AS conversions, count(DISTINCT customer) AS customers,
    sum(spend)::DECIMAL(20, 0) AS spend, conversions / nullif(responses, 0) AS conversion_rate
FROM campaign_history GROUP BY CUBE (channel, campaign)"""


def previous_spend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare campaigns across exact quintiles of previous spend."""
    return spend.previous_spend_bands(load_history(spark, data_dir))


SPEND_QUINTILES_SQL = """
SELECT [sorted[(k * len(sorted) + 4) // 5] FOR k IN [1, 2, 3, 4]]
FROM (
    SELECT list(previous_spend ORDER BY previous_spend) AS sorted
    FROM campaign_history WHERE previous_spend NOTNULL
)"""

BAND_TOTALS_SQL = f"""
SELECT
    if(previous_spend NOTNULL, 1 + len([c FOR c IN cuts IF c < previous_spend]), NULL)::INT AS band,
    campaign, min(previous_spend) AS lowest, max(previous_spend) AS highest, {OUTCOME_TOTALS_SQL}
FROM (SELECT *, ({SPEND_QUINTILES_SQL}) AS cuts FROM campaign_history) GROUP BY band, campaign"""


def returning_customer_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the wave's results for past buyers, past non-buyers and first-time customers."""
    wave = curate(*load_wave(spark, data_dir))
    return spend.response_by_customer_status(wave, load_history(spark, data_dir))


CUSTOMER_STATUS_TOTALS_SQL = f"""
SELECT CASE
        WHEN customer ISNULL THEN 'unknown'
        WHEN customer IN (SELECT customer FROM campaign_history WHERE conversion = 1)
            THEN 'bought_before'
        WHEN customer IN (SELECT customer FROM campaign_history) THEN 'never_bought'
        ELSE 'first_offer'
    END AS standing,
    campaign, {OUTCOME_TOTALS_SQL}
FROM ({CURATED_WAVE_SQL}) GROUP BY standing, campaign"""


def live_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's streaming results to date with its historical results."""
    live_offers = load(spark, data_dir, "offer_stream")
    return spend.compare_campaigns(
        {"history": load_history(spark, data_dir), "live": live_offers}
    )


def _campaign_metrics_sql(**source_queries: str) -> str:
    metric_templates = {
        "responses": "count({conversion})",
        "rate": "avg(({conversion} = 1)::INT)",
        "average_spend": average_sql("if({conversion} = 1, spend, NULL)"),
    }
    columns = [
        template.format(conversion=f"if(source = '{name}', conversion, NULL)")
        + f" AS {name}_{metric}"
        for metric, template in metric_templates.items()
        for name in source_queries
    ]
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS source, campaign, conversion, spend FROM ({sql})"
        for name, sql in source_queries.items()
    )
    return f"SELECT campaign, {', '.join(columns)} FROM ({union_sql}) GROUP BY campaign"


LIVE_VS_HISTORY_METRICS_SQL = _campaign_metrics_sql(
    history="SELECT * FROM campaign_history", live=ROUNDED_STREAM_SQL
)


def late_results_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current wave's campaign metrics before and after late corrections."""
    web, app, results = load_wave(spark, data_dir)
    corrected = apply_corrections(results, load(spark, data_dir, "late_results"))
    offers = checkpoint_to_parquet(
        distinct_offers(web, app).select("customer", "campaign")
    )
    hot_keys = find_hot_keys(offers, ["customer"])
    return spend.compare_campaigns(
        {
            name: salted_join(
                offers,
                prepare_results_for_join(outcomes).distinct(),
                ["customer"],
                hot=hot_keys,
            )
            for name, outcomes in {"reported": results, "restated": corrected}.items()
        }
    )


RESTATED_METRICS_SQL = _campaign_metrics_sql(
    reported=CURATED_WAVE_SQL,
    restated=curated_sql(MERGED_OFFERS_SQL, CORRECTED_RESULTS_SQL),
)


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per campaign across the history, current wave and stream."""
    table_names = ("campaign_history", "web_offers", "app_offers", "offer_stream")
    return estimates.campaign_reach(
        *[load(spark, data_dir, name) for name in table_names]
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of spend per conversion to complement the report's mean."""
    return estimates.spend_quantiles(load_history(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: shared accounts with enough offers to skew joins and reports."""
    return estimates.find_heavy_hitters(load_history(spark, data_dir))


HEAVY_HITTERS_SQL = """
SELECT customer, count(*) AS estimated_offers
FROM campaign_history WHERE customer NOTNULL GROUP BY customer
HAVING 1000 * count(*) >= (SELECT count(customer) FROM campaign_history)"""


def report_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for the report's average spend per conversion."""
    return estimates.bootstrap_report(load_history(spark, data_dir))
