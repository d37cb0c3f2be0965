"""Tests comparing query results with hand-computed rows on small synthetic tables."""

import math
from datetime import datetime

import pytest

from offermill.operators.discounts import rate_significance
from offermill.queries import (
    audits,
    discounts,
    evaluation,
    experiments,
    features,
    ingest,
    reports,
)
from offermill.session import create_small_dataframe
from tests.shop import write_tables
from tests.support import assert_same_rows

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)


def offer(customer, previous_spend, place, *extra_fields, channel="Web", campaign=5):
    return (
        customer,
        "never",
        previous_spend,
        0,
        1,
        place,
        0,
        channel,
        campaign,
        *extra_fields,
    )


def run(run_id, experiment, status, started_at, trees):
    params = [{"key": "numTrees", "value": trees}, {"key": "numTrees", "value": "99"}]
    return run_id, experiment, status, started_at, None, None, params


TABLES = {
    "web_offers": [
        offer(1, 10.2, "Urban", None),
        offer(1, 10.2, "Urban", None),
        offer(2, 10.5, "Suburbs", 1),
        offer(None, math.nan, None, None),
    ],
    "app_offers": [
        offer(1, 9.5, "Urban", None),
        offer(2, 3.0, "Suburban", "01"),
        offer(3, None, "urban", "1"),
    ],
    "offer_results": [
        (1, 1, 7.5),
        (1, 0, None),
        (2, None, -0.5),
        (9, 1, 1.0),
        (None, 1, 2.0),
    ],
    "campaign_history": [
        offer(1, 10, "Urban", 1, 30),
        offer(1, 10, "Urban", 1, 30),
        offer(2, 20, "Rural", 0, None),
        offer(4, 30, "Rural", 1, 12, campaign=20),
        offer(None, 40, "Urban", 2, 6, campaign=20),
        offer(5, None, "Rural", None, None, channel=None, campaign=None),
    ],
    "offer_stream": [
        offer(7, 1.0, "Urban", 1, 4.5, 1, campaign=20),
        offer(8, 1.0, "Coast", 0, None, 2, channel=None, campaign=7),
    ],
    "scored_offers": [
        *[
            ("m", 1, 5, score, label)
            for score, label in [(1.0, 1), (0.5, 1), (0.5, 0), (0.1, 0)]
        ],
        *[
            ("m", 1, 5, score, label)
            for score, label in [(None, 1), (-1.0, 0), (0.7, None)]
        ],
        ("no buyer", 1, 5, 0.25, 0),
    ],
    "experiment_runs": [
        run(1, "/a", "FINISHED", LATE, "10"),
        run(2, "/a", "FINISHED", EARLY, "auto"),
        run(3, "/a", "FAILED", EARLY, "10"),
        run(4, "/A", "FINISHED", EARLY, "010"),
        run(5, "/b", "FINISHED", EARLY, "10"),
    ],
    "run_metrics": [
        *[
            (1, "auc", 0.9, 0, LATE),
            (1, "auc", 0.7, 1, EARLY),
            (1, "auc", 0.7, 1, EARLY),
        ],
        *[(2, "auc", 0.7, 0, EARLY), (2, "auc", math.nan, 1, LATE)],
        *[
            (3, "auc", 0.99, 0, EARLY),
            (4, "auc", 0.5, 0, EARLY),
            (5, "AUC", 0.8, 0, EARLY),
        ],
    ],
    "feed_lines": [
        *[
            ("w", "web", line_no, text)
            for line_no, text in enumerate(["a,,c", "1,2,", "-3,2.5"], 1)
        ],
        *[
            ("p", "app", line_no, text)
            for line_no, text in enumerate(["A,B", "3000000000, 1,7"], 1)
        ],
    ],
}

# Each case is (query, filter applied to the result, expected rows).
CASES = [
    (audits.load_reconciliation, "true", [(4, 3, 5, 7, 10, 4, 6, 3, 3 / 6, 3 / 7)]),
    (
        audits.null_profile,
        "column_name IN ('previous_spend', 'spend')",
        [
            ("web_offers", "previous_spend", 4, 0, 0.0),
            ("app_offers", "previous_spend", 3, 1, 1 / 3),
            ("offer_results", "spend", 5, 1, 0.2),
        ],
    ),
    (
        audits.value_profile,
        "column_name = 'dm_campaign'",
        [
            ("dm_campaign", None, 3, 1),
            ("dm_campaign", "1", 1, 1),
            ("dm_campaign", "01", 0, 1),
        ],
    ),
    (
        audits.duplicate_count,
        "true",
        [
            ("web_offers", 4, 3, 1, 2),
            ("app_offers", 3, 3, 0, 1),
            ("offer_results", 5, 5, 0, 1),
            ("campaign_history", 6, 5, 1, 2),
        ],
    ),
    (audits.duplicate_groups, "true", [offer(1, 10, "Urban", None, 2, 1)]),
    (
        audits.join_key_audit,
        "true",
        [
            ("many", "many", 1, 3, 2, 6),
            ("many", "one", 1, 2, 1, 2),
            ("one", "none", 1, 1, 0, 1),
            ("none", "one", 1, 0, 1, 0),
            ("null_key", "null_key", 0, 1, 1, 1),
        ],
    ),
    (audits.cross_feed_conflicts, "true", [(2, "previous_spend", 1, 1, 0)]),
    (
        audits.offers_without_outcome,
        "true",
        [
            ("web", 2, "Web", 5, "empty_result"),
            ("web", None, "Web", 5, "no_customer"),
            ("app", 2, "Web", 5, "empty_result"),
            ("app", 3, "Web", 5, "no_result"),
        ],
    ),
    (
        audits.money_rounding_audit,
        "true",
        [
            ("web_offers", 4, 1, 1, 2, 30.9, 31),
            ("app_offers", 2, 0, 1, 0, 12.5, 13),
            ("offer_results", 4, 0, 1, 1, 10.0, 10),
        ],
    ),
    (
        audits.training_input_check,
        "true",
        [
            (5, 3, 0, 0, 0, 3, 2 / 3),
            (20, 2, 0, 1, 0, 1, 1.0),
            (None, 1, 1, 0, 0, 0, None),
        ],
    ),
    (
        ingest.csv_infer_schema,
        "true",
        [
            ("web", "w", 1, "a", "int", "bigint"),
            ("web", "w", 2, None, "double", "string"),
            ("web", "w", 3, "c", "string", "int"),
            ("app", "p", 1, "A", "bigint", "bigint"),
            ("app", "p", 2, "B", "string", "string"),
        ],
    ),
    (
        discounts.discount_slices,
        "dimension = 'customer_location'",
        [
            ("customer_location", "Urban", 2, 1, 1.0, 0.0, 30.0, 6.0, True),
            ("customer_location", "Rural", 1, 1, 0.0, 1.0, 0.0, 12.0, False),
        ],
    ),
    (
        discounts.discount_spend_dip,
        "true",
        [("Web", 5, 3, 20.0, None, None, False), ("Web", 20, 2, 9.0, 5, 20.0, True)],
    ),
    (
        reports.spend_crosstab,
        "grain != 'campaign'",
        [
            ("cell", "Web", 5, 3, 3, 2, 2, 60, 2 / 3),
            ("cell", "Web", 20, 2, 2, 1, 1, 18, 0.5),
            ("cell", None, None, 1, 0, 0, 1, None, None),
            ("channel", "Web", None, 5, 5, 3, 3, 78, 0.6),
            ("channel", None, None, 1, 0, 0, 1, None, None),
            ("total", None, None, 6, 5, 3, 4, 78, 0.6),
        ],
    ),
    (
        reports.previous_spend_bands,
        "true",
        [
            (1, 5, 10, 10, 2, 2, 2, 60),
            (3, 5, 20, 20, 1, 1, 0, None),
            (4, 20, 30, 30, 1, 1, 1, 12),
            (5, 20, 40, 40, 1, 1, 0, 6),
            (None, None, None, None, 1, 0, 0, None),
        ],
    ),
    (
        reports.returning_customer_response,
        "true",
        [
            ("bought_before", 5, 2, 2, 1, 8),
            ("never_bought", 5, 2, 0, 0, -2),
            ("first_offer", 5, 1, 0, 0, None),
            ("unknown", 5, 1, 0, 0, None),
        ],
    ),
    (
        reports.live_vs_history,
        "true",
        [
            (5, 3, 0, 2 / 3, None, 30, None),
            (20, 2, 1, 0.5, 1.0, 12, 5),
            (7, 0, 1, None, 0.0, None, None),
            (None, 0, 0, None, None, None, None),
        ],
    ),
    (
        features.quantile_bin,
        "true",
        [(10, 2, 1), (20, 1, 2), (30, 1, 3), (40, 1, 3), (None, 1, None)],
    ),
    (
        features.string_index,
        "feature = 'customer_location'",
        [
            ("customer_location", "Rural", 0, 3, 0),
            ("customer_location", "Urban", 1, 3, 1),
            ("customer_location", "Coast", 2, 0, 1),
        ],
    ),
    (
        features.one_hot_encode,
        "true",
        [(7, 1, 8, 0, 1, 3, 4, 5, 7), (8, 2, 8, 0, 1, None, 4, None, None)],
    ),
    (
        features.feature_drift,
        "feature IN ('mens', 'channel', 'campaign')",
        [("mens", 0, 0, 0.0), ("channel", 0, 0, 1 / 3), ("campaign", 1, 1, 2 / 3)],
    ),
    (
        experiments.best_run_per_experiment,
        "true",
        [("/a", 2, 0.7, None, None, None, 2), ("/A", 4, 0.5, 10, None, None, 1)],
    ),
    (
        experiments.run_overview,
        "run_id IN (1, 5)",
        [
            (1, "/a", "FINISHED", None, None, 10, None, None, 0.7, 2),
            (5, "/b", "FINISHED", None, None, 10, None, None, None, 0),
        ],
    ),
    (
        experiments.run_param_effects,
        "true",
        [
            (10, None, None, 2, 2, 0.6, 0.5, 0.7),
            (None, None, None, 1, 1, 0.7, 0.7, 0.7),
        ],
    ),
    (
        evaluation.gains_by_decile,
        "true",
        [
            ("m", 1, 1, 1, 0.5, 2.0),
            ("m", 3, 2, 1, 1.0, 1.0),
            ("m", 8, 1, 0, 1.0, 0.0),
            ("no buyer", 1, 1, 0, None, None),
        ],
    ),
    (
        evaluation.roc_thresholds,
        "true",
        [
            ("m", 1.0, 1, 0, 0.5, 0.0),
            ("m", 0.5, 2, 1, 1.0, 0.5),
            ("m", 0.1, 2, 2, 1.0, 1.0),
            ("no buyer", 0.25, 0, 1, None, 1.0),
        ],
    ),
    (
        evaluation.score_calibration,
        "model_name = 'm'",
        [
            ("m", 9, 1, 1.0, 1.0, 0.0),
            ("m", 5, 2, 0.5, 0.5, 0.25),
            ("m", 1, 1, 0.1, 0.0, 0.01),
        ],
    ),
]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize(
    "query, condition, expected", CASES, ids=[c[0].__name__ for c in CASES]
)
def test_query_matches_hand_computed_rows(spark, tiny_dir, query, condition, expected):
    assert_same_rows(query(spark, tiny_dir).filter(condition), expected)


def test_rate_significance_requires_sufficient_sample_size(spark):
    def make_responses(channel, campaign, num_buyers, num_non_buyers):
        return [(channel, campaign, 1, 0)] * num_buyers + [
            (channel, campaign, 0, 0)
        ] * num_non_buyers

    # Rates of 3/4 and 1/4 give a pooled rate of 1/2, so z = (1/2) / sqrt((1/4) * (2/n)) = sqrt(n / 2).
    rows = make_responses("Web", 5, 54, 18) + make_responses("Web", 20, 18, 54)
    rows += (
        make_responses(None, 5, 2, 6)
        + make_responses(None, 20, 6, 2)
        + make_responses("App", 5, 1, 0)
    )
    offers_df = create_small_dataframe(
        spark, rows, "channel string, campaign int, conversion int, spend long"
    )
    assert_same_rows(
        rate_significance(offers_df, ["channel"]).select(
            "segment", "z_score", "verdict"
        ),
        [("Web", 6.0, "lower_wins"), (None, -2.0, "unclear"), ("App", None, "unclear")],
    )
