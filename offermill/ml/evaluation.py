"""Ranking and calibration metrics for purchase scores.

Each metric takes the output of ``prepare_labelled_scores`` and the columns that identify a model.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.functions.measures import is_labelled, offer_count
from offermill.functions.ratios import safe_divide, integer_divide, to_wide_decimal
from offermill.functions.search import with_count_below
from offermill.operators.cumulative import cumulative_histogram
from offermill.operators.joins import lookup_join

# A score above this predicts a purchase.
DECISION_THRESHOLD = 0.5
BY_MODEL = ("model_name",)

_CLASSES = ("positives", "negatives")
_SKETCH_MERGE_TASKS = 256


def prepare_labelled_scores(
    scored: DataFrame, score_column: str = "score", weight: str | None = None
) -> DataFrame:
    """Keep rows with a 0/1 label and a score in [0, 1]; add ``positives`` and ``negatives``.

    Each row counts as one offer, unless ``weight`` names a column of offer counts.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    return scored.filter(is_labelled() & F.col(score_column).between(0, 1)).withColumns(
        {
            "score": F.col(score_column),
            "positives": row_weight * F.col("conversion"),
            "negatives": row_weight * (1 - F.col("conversion")),
        }
    )


def roc_curve(labelled: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the ROC curve, using each distinct score as an inclusive threshold."""
    return _cumulative_counts_by_score(labelled, by).select(
        *by,
        F.col("score").alias("threshold"),
        F.col("positives_through").alias("true_positives"),
        F.col("negatives_through").alias("false_positives"),
        safe_divide("positives_through", "positives_total").alias("true_positive_rate"),
        safe_divide("negatives_through", "negatives_total").alias(
            "false_positive_rate"
        ),
    )


def exact_auc(labelled: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return the ``prediction_auc`` columns plus ``auc_score``, the exact ROC AUC of the scores."""
    cumulative_counts = _cumulative_counts_by_score(labelled, by)
    return _with_prediction_auc(
        cumulative_counts.groupBy(*by).agg(
            *_confusion_counts(), _auc_aggregate().alias("auc_score")
        )
    )


def prediction_auc(labelled: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the ROC AUC of the binary predictions, or null if a class is missing.

    ``auc_label`` is the mean of the true-positive and true-negative rates, and ``auc_reported``
    is that value rounded to two decimals.
    """
    return _with_prediction_auc(labelled.groupBy(*by).agg(*_confusion_counts()))


def approximate_auc(
    labelled: DataFrame, by: Sequence[str] = BY_MODEL, num_bins: int = 1000
) -> DataFrame:
    """Estimate the ROC AUC to within about ``1 / num_bins``, without shuffling the input rows.

    Scores are binned by each model's own quantiles, so the error bound holds for any distribution.
    A score equal to a quantile may be very frequent, so it gets its own bin.
    The scan tasks' sketches are merged in two stages, so that no task receives all of them.
    """
    probabilities = F.lit(np.arange(1, num_bins + 1) / num_bins)
    partial_quantiles = (
        labelled.withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy(*by, "merger")
        .agg(
            F.percentile_approx("score", probabilities, 2 * num_bins).alias("edges"),
            offer_count(),
        )
        .select(*by, "offers", F.explode("edges").alias("edge"))
    )
    quantiles = F.sort_array(
        F.array_distinct(F.percentile("edge", probabilities, F.col("offers")))
    )
    edges = partial_quantiles.groupBy(*by).agg(quantiles.alias("edges"))
    binned = lookup_join(labelled.select(*by, "score", *_CLASSES), edges, by)
    binned = with_count_below(binned, "below", "edges", "score", num_bins)
    bin_index = F.col("below")
    is_on_edge = F.get("edges", bin_index).eqNullSafe(F.col("score")).alias("on_edge")
    descending_window = Window.partitionBy(*by).orderBy(
        F.desc("below"), F.desc("on_edge")
    )
    return (
        binned.groupBy(*by, bin_index, is_on_edge)
        .agg(*_class_totals())
        .withColumn("positives_through", F.sum("positives").over(descending_window))
        .groupBy(*by)
        .agg(*_class_totals(), _auc_aggregate().alias("auc_estimate"))
    )


def gains_by_decile(labelled: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute cumulative gain and lift per decile (1 = highest scores). Ties share a decile."""
    offers = F.col("positives") + F.col("negatives")
    higher_scored_offers = (
        F.col("positives_through") + F.col("negatives_through") - offers
    )
    total_offers = F.col("positives_total") + F.col("negatives_total")
    decile = (
        (integer_divide(higher_scored_offers * 10, total_offers) + 1)
        .cast("int")
        .alias("decile")
    )
    overall_rate = F.max(safe_divide("positives_total", total_offers))
    return (
        _cumulative_counts_by_score(labelled, by)
        .groupBy(*by, decile)
        .agg(
            F.sum(offers).alias("offers"),
            F.sum("positives").alias("conversions"),
            F.max(safe_divide("positives_through", "positives_total")).alias(
                "captured_share"
            ),
            safe_divide(
                safe_divide(F.sum("positives"), F.sum(offers)), overall_rate
            ).alias("lift"),
        )
    )


def calibration(
    labelled: DataFrame, by: Sequence[str] = BY_MODEL, num_bands: int = 10
) -> DataFrame:
    """Compute predicted and observed purchase rates and the Brier score per equal-width band."""
    score = F.col("score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    offers = F.sum(positives + negatives)
    band = (
        F.least(F.floor(score * num_bands), F.lit(num_bands - 1))
        .cast("int")
        .alias("band")
    )
    squared_error = positives * (1 - score) * (1 - score) + negatives * score * score
    return labelled.groupBy(*by, band).agg(
        offers.alias("offers"),
        safe_divide(F.sum(score * (positives + negatives)), offers).alias("mean_score"),
        safe_divide(F.sum(positives), offers).alias("conversion_rate"),
        safe_divide(F.sum(squared_error), offers).alias("brier"),
    )


def _cumulative_counts_by_score(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    return cumulative_histogram(labelled, by, "score", _CLASSES, descending=True)


def _class_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in _CLASSES]


def _confusion_counts() -> list[Column]:
    prediction = (F.col("score") > DECISION_THRESHOLD).cast("int")
    return [
        *_class_totals(),
        F.sum(prediction * F.col("positives")).alias("true_positives"),
        F.sum(prediction * F.col("negatives")).alias("false_positives"),
    ]


def _with_prediction_auc(confusion_counts: DataFrame) -> DataFrame:
    """Add the prediction AUC columns, using integer arithmetic so that 0.625 rounds to 0.63."""
    pair_count = to_wide_decimal("positives") * F.col("negatives")
    true_negatives = F.col("negatives") - F.col("false_positives")
    numerator = to_wide_decimal("true_positives") * F.col(
        "negatives"
    ) + to_wide_decimal(true_negatives) * F.col("positives")
    hundredths = integer_divide(numerator * 100 + pair_count, pair_count * 2)
    return confusion_counts.withColumns(
        {
            "auc_label": safe_divide(numerator, pair_count * 2),
            "auc_reported": (hundredths / 100).cast("decimal(3,2)"),
        }
    )


def _auc_aggregate() -> Column:
    """Compute AUC from cumulative counts as the share of concordant pairs; ties count as half."""
    concordant_pairs = F.col("negatives") * (
        F.col("positives_through") - F.col("positives") / 2
    )
    return safe_divide(
        F.sum(concordant_pairs),
        to_wide_decimal(F.sum("positives")) * F.sum("negatives"),
    )
