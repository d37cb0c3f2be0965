"""Check that estimates stay within their stated error bounds of the exact results."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from offermill.ml.evaluation import approximate_auc, exact_auc, prepare_labelled_scores
from offermill.operators.estimates import bootstrap_report, find_heavy_hitters
from offermill.queries import evaluation, reports
from offermill.queries.inputs import load, load_history
from offermill.session import create_small_dataframe
from tests.support import assert_same_rows


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sorted_spend_by_campaign(history):
    amounts = defaultdict(list)
    for row in (
        history.filter("conversion = 1 AND spend IS NOT NULL")
        .orderBy("spend")
        .collect()
    ):
        amounts[row.campaign].append(int(row.spend))
    return amounts


def assert_valid_error_bars(report, history):
    amounts = sorted_spend_by_campaign(history)
    rows = report.collect()
    assert {row.campaign for row in rows} == set(amounts)
    for campaign, conversions, mean, std_error, ci_lower, ci_upper in rows:
        spend = amounts[campaign]
        assert conversions == len(spend)
        assert float(mean) == pytest.approx(statistics.fmean(spend), abs=0.00005)
        if conversions < 100:
            assert std_error is ci_lower is ci_upper is None
            continue
        assert std_error == pytest.approx(
            statistics.pstdev(spend) / math.sqrt(conversions), rel=0.2
        )
        assert ci_lower <= mean <= ci_upper
        assert 3 * std_error <= ci_upper - ci_lower <= 5 * std_error


def test_reach_is_within_three_percent(spark, data_dir):
    customers = defaultdict(list, {("total", None): []})
    for table in ("campaign_history", "web_offers", "app_offers", "offer_stream"):
        for row in (
            load(spark, data_dir, table).select("campaign", "customer").collect()
        ):
            customers["campaign", row.campaign].append(row.customer)
            customers["total", None].append(row.customer)
    rows = reports.approx_campaign_reach(spark, data_dir).collect()
    assert len(rows) == len(customers)
    for grain, campaign, offer_count, reach in rows:
        assert offer_count == len(customers[grain, campaign])
        assert reach == pytest.approx(
            len(set(customers[grain, campaign]) - {None}), rel=0.03
        )


def test_spend_quantiles_are_within_rank_error_bound(spark, data_dir):
    amounts = sorted_spend_by_campaign(load_history(spark, data_dir))
    rows = reports.approx_spend_quantiles(spark, data_dir).collect()
    assert {row.campaign for row in rows} == set(amounts)
    for campaign, n, *estimates in rows:
        spend = amounts[campaign]
        assert n == len(spend)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(spend, value) + 1
            max_rank = bisect_right(spend, value)
            assert min_rank <= max_rank
            assert min_rank - 0.001 * n - 2 <= quantile * n <= max_rank + 0.001 * n + 2


def test_heavy_hitter_threshold_is_inclusive(spark):
    customer = (
        F.when(F.col("id") < 9, -1).when(F.col("id") < 17, -2).otherwise(F.col("id"))
    )
    offers = spark.range(9000).select(customer.alias("customer"))
    assert_same_rows(find_heavy_hitters(offers), [(-1, 9)])


def test_error_bars_match_analytical_standard_error(spark, medium_dir):
    report = reports.report_bootstrap_interval(spark, medium_dir)
    assert_valid_error_bars(report, load_history(spark, medium_dir))


def test_error_bars_are_valid_for_low_cardinality_spend(spark):
    amounts = {
        None: [10, 20, -5] * 400,
        5: [7] * 150,
        10: [1] * 99,
        15: [0] * 500 + [90] * 20,
    }
    rows = [
        (campaign, 1, spend) for campaign, values in amounts.items() for spend in values
    ]
    history = create_small_dataframe(
        spark, [*rows, (20, 1, None)], "campaign int, conversion int, spend long"
    )
    report = bootstrap_report(history)
    assert_valid_error_bars(report, history)
    assert report.filter("campaign = 5").first()[-3:] == (0, 7, 7)


def test_approximate_auc_is_close_to_exact_auc(spark, data_dir):
    exact = {
        row.model_name: row
        for row in evaluation.auc_evaluate(spark, data_dir).collect()
    }
    estimated = evaluation.auc_approximate(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for model, positives, negatives, estimate in estimated:
        assert (positives, negatives) == (
            exact[model].positives,
            exact[model].negatives,
        )
        assert estimate == pytest.approx(exact[model].auc_score, abs=0.002)


def test_approximate_auc_separates_rare_positives_from_nearby_frequent_score(spark):
    rows = [("m", 0.5, 0)] * 20_000 + [
        ("m", 0.4999, 1),
        ("m", 0.5001, 1),
        ("m", 0.5002, 1),
    ]
    scores = create_small_dataframe(
        spark, rows, "model_name string, score double, conversion int"
    )
    assert approximate_auc(
        prepare_labelled_scores(scores)
    ).first().auc_estimate == pytest.approx(2 / 3)


def test_exact_auc_does_not_overflow_with_trillions_of_offers(spark):
    rows = [(0.9, 1, 1), (0.1, 1, 3), (0.1, 0, 4)]
    scores = create_small_dataframe(spark, rows, "score double, conversion int, n long")
    labelled = prepare_labelled_scores(
        scores.withColumn("n", F.col("n") * 10**12), weight="n"
    )
    metrics = exact_auc(labelled, by=[]).first()
    assert (metrics.auc_score, metrics.auc_label) == pytest.approx(
        (0.625, 0.625), rel=1e-15
    )
    assert str(metrics.auc_reported) == "0.63"
