"""Interpretable logistic regression baseline for the random forest."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.measures import offer_count
from offermill.ml.training import LABEL, filter_usable_offers
from offermill.session import create_small_dataframe
from offermill.sources.workspace import checkpoint_to_parquet


def fit_odds_ratios(history: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Fit a logistic regression and return the purchase odds ratio per unit of each ``term``.

    Minimises the mean log loss plus ``l2_penalty`` times the squared coefficients, excluding the
    intercept. Identical rows are aggregated into one weighted row, which gives the same optimum
    and lets the optimizer iterate on a small table. Ratios are null unless both classes occur.
    """
    terms = _regression_terms()
    usable_offers = filter_usable_offers(history).filter(F.col("campaign").isNotNull())
    training_df = checkpoint_to_parquet(
        usable_offers.groupBy(
            "previous_spend", "mens", "womens", "newbie", "campaign", LABEL
        )
        .agg(offer_count())
        .select(
            array_to_vector(F.array(*terms.values())).alias("features"), LABEL, "offers"
        )
    )
    class_counts = dict(training_df.groupBy(LABEL).sum("offers").collect())
    odds_ratios = [None] * (1 + len(terms))
    if len(class_counts) == 2:
        model = LogisticRegression(
            labelCol=LABEL,
            weightCol="offers",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-14,
            maxIter=200,
        ).fit(training_df)
        odds_ratios = [
            math.exp(value) for value in (model.intercept, *model.coefficients)
        ]
    return create_small_dataframe(
        history.sparkSession,
        [
            (*pair, sum(class_counts.values()))
            for pair in zip(["intercept", *terms], odds_ratios)
        ],
        "term string, odds_ratio double, training_rows bigint",
    )


def _regression_terms() -> dict[str, Column]:
    return {
        "log_previous_spend": F.log1p(F.greatest("previous_spend", F.lit(0))),
        **{
            name: F.col(name).eqNullSafe(1).cast("double")
            for name in ("mens", "womens", "newbie")
        },
        "campaign_tens": F.col("campaign") / 10,
    }
