"""Queries that evaluate the models in the serving log."""

from pyspark.sql import DataFrame, SparkSession

from offermill.ml import evaluation
from offermill.queries.inputs import load

_VALID_SCORES_SQL = """
SELECT * FROM scored_offers WHERE conversion IN (0, 1) AND score BETWEEN 0 AND 1"""


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.prepare_labelled_scores(load(spark, data_dir, "scored_offers"))


def auc_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, from scores and from predicted labels."""
    return evaluation.exact_auc(_load_scores(spark, data_dir))


MODEL_AREAS_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM ({_VALID_SCORES_SQL})
), totals AS (
    SELECT model_name,
        count(*) FILTER (conversion = 1) AS positives,
        count(*) FILTER (conversion = 0) AS negatives,
        count(*) FILTER (conversion = 1 AND score > 0.5) AS true_positives,
        count(*) FILTER (conversion = 0 AND score > 0.5) AS false_positives,
        sum(mid_rank * conversion) AS rank_sum, nullif(positives * negatives, 0) AS pairs,
        true_positives * negatives + (negatives - false_positives) * positives AS rates
    FROM ranked GROUP BY model_name
)
SELECT model_name, positives, negatives, true_positives, false_positives,
    (rank_sum - positives * (positives + 1) / 2) / pairs AS auc_score,
    rates / (2 * pairs) AS auc_label,
    ((100 * rates + pairs) // (2 * pairs) * 0.01)::DECIMAL(3, 2) AS auc_reported
FROM totals"""


def auc_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC from a curve of about 1,000 points."""
    return evaluation.approximate_auc(_load_scores(spark, data_dir))


def roc_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC curve, used to choose a threshold for sending offers."""
    return evaluation.roc_curve(_load_scores(spark, data_dir))


ROC_POINTS_SQL = f"""
SELECT DISTINCT model_name, score AS threshold,
    (sum(conversion) OVER from_best)::BIGINT AS true_positives,
    (sum(1 - conversion) OVER from_best)::BIGINT AS false_positives,
    true_positives / nullif(sum(conversion) OVER model, 0) AS true_positive_rate,
    false_positives / nullif(sum(1 - conversion) OVER model, 0) AS false_positive_rate
FROM ({_VALID_SCORES_SQL})
WINDOW model AS (PARTITION BY model_name),
    from_best AS (PARTITION BY model_name ORDER BY score DESC)"""


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains and lift by score decile, highest scores first."""
    return evaluation.gains_by_decile(_load_scores(spark, data_dir))


DECILE_GAINS_SQL = f"""
WITH placed AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY model_name ORDER BY score DESC) - 1)
        // count(*) OVER (PARTITION BY model_name) AS decile
    FROM ({_VALID_SCORES_SQL})
), tenths AS (
    SELECT model_name, decile::INT AS decile, count(*) AS offers,
        sum(conversion)::BIGINT AS conversions
    FROM placed GROUP BY ALL
)
SELECT *,
    sum(conversions) OVER (model ORDER BY decile) / nullif(sum(conversions) OVER model, 0)
        AS captured_share,
    conversions / offers / (nullif(sum(conversions) OVER model, 0) / sum(offers) OVER model) AS lift
FROM tenths WINDOW model AS (PARTITION BY model_name)"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed rates; class balancing distorts calibration."""
    return evaluation.calibration(_load_scores(spark, data_dir))


SCORE_BANDS_SQL = f"""
SELECT model_name, least(floor(10 * score), 9)::INT AS band, count(*) AS offers,
    avg(score) AS mean_score, avg(conversion) AS conversion_rate,
    avg((score - conversion) ** 2) AS brier
FROM ({_VALID_SCORES_SQL}) GROUP BY ALL"""
