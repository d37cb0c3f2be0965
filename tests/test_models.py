"""Tests for the purchase model: holdout performance and consistency across scoring methods."""

import math
from collections import Counter, defaultdict
from statistics import fmean
from types import SimpleNamespace

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from offermill.ml.experiments import (
    MODEL_TAG,
    ExperimentLog,
    rank_models,
    run_overview,
    utc_now,
)
from offermill.ml.features import FeatureStages
from offermill.ml.model import LARGE_FOREST, SMALL_FOREST, ForestSettings, PurchaseModel
from offermill.ml.profiles import FEATURE_COLUMNS, FeatureSet
from offermill.ml.rules import export_rules
from offermill.ml.training import (
    Holdout,
    SamplingSettings,
    train_on_all,
    build_training_examples,
    filter_usable_offers,
)
from offermill.ml.trees import read_leaves
from offermill.operators.curation import curate
from offermill.operators.feeds import cast_money
from offermill.operators.sampling import split_customers
from offermill.plans.modelling import (
    forecast_conversions,
    refresh_model,
    run_experiment,
    score_to_table,
)
from offermill.queries import experiments, features, live, models
from offermill.queries.inputs import load, load_history, load_tagged_offers, load_wave
from offermill.sources.tables import read_table, list_versions
from tests.support import assert_same_rows, with_failing_tasks, pairwise_auc


@pytest.fixture(scope="module")
def odd_holdout(spark, odd_dir):
    return Holdout.draw(load_history(spark, odd_dir))


@pytest.fixture(scope="module")
def odd_model(odd_holdout):
    return odd_holdout.train(ForestSettings(num_trees=8, max_depth=7, max_bins=10))


@pytest.fixture(scope="module")
def usable_rows(spark, medium_dir):
    return filter_usable_offers(load_history(spark, medium_dir)).count()


def test_model_job_keeps_all_usable_rows_and_scores_holdout(spark, medium_dir):
    result_df = models.conversion_model_job(spark, medium_dir)
    usable_df = filter_usable_offers(load_history(spark, medium_dir), "customer")
    rows = result_df.collect()
    assert_same_rows([row[: len(usable_df.columns)] for row in rows], usable_df)

    split_counts = Counter((row.side, row.conversion) for row in rows)
    validation_rows = [row for row in rows if row.side == "validation"]
    assert len(validation_rows) / len(rows) == pytest.approx(0.3, abs=0.01)
    assert split_counts["dropped", 0] / split_counts["train", 0] == pytest.approx(
        1, abs=0.05
    )
    assert split_counts["dropped", 1] == 0
    assert all(
        row[-3:] == (None, None, None) for row in rows if row.side != "validation"
    )
    assert all(row.prediction == (row.probability > 0.5) for row in validation_rows)
    assert {row.previous_spend_binned for row in validation_rows} == {0, 1, 2, 3, 4}
    assert (
        pairwise_auc((row.probability, row.conversion) for row in validation_rows)
        >= 0.70
    )

    validation_df = features.train_test_split(spark, medium_dir).filter(
        "side = 'validation'"
    )
    assert_same_rows(
        [row[:9] for row in validation_rows],
        filter_usable_offers(validation_df, "customer"),
    )


def test_both_forests_are_evaluated_on_same_holdout(spark, medium_dir, usable_rows):
    small, large = models.forest_param_compare(spark, medium_dir).collect()
    assert (small[:3], large[:3]) == ((25, 5, 5), (30, 10, 10))
    assert small[3:6] == large[3:6] and small.usable_rows == usable_rows
    for forest in (small, large):
        assert 0.70 <= forest.auc_score <= 0.85 and forest.auc_label >= 0.52


def test_grid_search_selects_best_mean_auc_over_shared_folds(
    spark, medium_dir, usable_rows
):
    folds_by_params = defaultdict(list)
    for row in models.forest_param_search(spark, medium_dir).collect():
        folds_by_params[row.max_depth, row.num_trees].append(row)
        assert 0.70 <= row.auc <= 0.85
    assert set(folds_by_params) == {(5, 25), (5, 30), (10, 25), (10, 30)}
    (fold_sizes,) = {
        tuple(row.fold_rows for row in folds) for folds in folds_by_params.values()
    }
    assert sum(fold_sizes) == usable_rows and max(fold_sizes) < 1.05 * min(fold_sizes)
    best_params = max(
        sorted(folds_by_params),
        key=lambda params: fmean(row.auc for row in folds_by_params[params]),
    )
    assert all(
        row.chosen == (params == best_params)
        for params, folds in folds_by_params.items()
        for row in folds
    )


def test_previous_spend_and_newbie_have_highest_feature_importance(spark, medium_dir):
    rows = (
        models.forest_feature_importance(spark, medium_dir)
        .orderBy("importance")
        .collect()
    )
    assert {row.feature for row in rows} == set(FEATURE_COLUMNS)
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert {row.feature for row in rows[-2:]} == {"previous_spend", "newbie"}


def test_saved_model_meets_auc_threshold_on_next_wave(spark, medium_dir):
    scored_df = models.model_save_and_score(spark, medium_dir)
    input_columns = ["feed", "customer", *FEATURE_COLUMNS]
    offers_df = cast_money(load_tagged_offers(spark, medium_dir))
    assert_same_rows(scored_df.select(input_columns), offers_df.select(input_columns))
    results_df = load(spark, medium_dir, "offer_results").filter("conversion IN (0, 1)")
    labelled_df = scored_df.filter("scored").join(
        results_df, scored_df.customer == results_df.customer_id
    )
    assert (
        pairwise_auc(labelled_df.select("probability", "conversion").collect()) >= 0.68
    )


def test_saved_model_meets_auc_threshold_on_streaming_offers(spark, medium_dir):
    scored_df = live.stream_score_offers(spark, medium_dir)
    input_columns = scored_df.columns[:-2]
    offers_df = cast_money(load(spark, medium_dir, "offer_stream"))
    assert_same_rows(scored_df.select(input_columns), offers_df.select(input_columns))
    assert scored_df.filter("isnull(probability) != isnull(previous_spend)").isEmpty()
    labelled_df = (
        scored_df.filter("conversion IN (0, 1)")
        .select("probability", "conversion")
        .dropna()
    )
    assert pairwise_auc(labelled_df.collect()) >= 0.70


def test_forecast_approximates_conversion_rates_on_unseen_data(spark, medium_dir):
    model = train_on_all(load_history(spark, medium_dir), LARGE_FOREST)
    offers_df = load(spark, medium_dir, "offer_stream").filter("conversion IN (0, 1)")
    observed_rates = dict(offers_df.groupBy("campaign").avg("conversion").collect())
    large_campaigns = (
        forecast_conversions(offers_df, model).filter("scored_offers > 1000").collect()
    )
    assert len(large_campaigns) >= 4
    for row in large_campaigns:
        assert row.expected_rate == pytest.approx(
            observed_rates[row.campaign], abs=0.03
        )


def test_wave_forecast_approximates_observed_conversion_rates(spark, medium_dir):
    labelled_df = curate(*load_wave(spark, medium_dir)).filter("conversion IN (0, 1)")
    observed_rates = dict(labelled_df.groupBy("campaign").avg("conversion").collect())
    large_campaigns = (
        models.wave_forecast(spark, medium_dir).filter("scored_offers > 1000").collect()
    )
    assert len(large_campaigns) >= 4
    for row in large_campaigns:
        assert row.expected_rate == pytest.approx(
            observed_rates[row.campaign], abs=0.03
        )


def test_wave_forecast_counts_all_deduplicated_offers(spark, odd_dir):
    offers_df = cast_money(load_tagged_offers(spark, odd_dir)).drop("feed").distinct()
    assert_same_rows(
        models.wave_forecast(spark, odd_dir).select(
            "campaign", "offers", "scored_offers"
        ),
        offers_df.groupBy("campaign").agg(F.count("*"), F.count("previous_spend")),
    )


def test_tracked_run_is_appended_to_experiment_log(spark, medium_dir):
    existing_run_ids = {
        row.run_id for row in load(spark, medium_dir, "experiment_runs").collect()
    }
    (run,) = experiments.experiment_log_run(spark, medium_dir).collect()
    assert run[1:8] == (
        "marketing",
        "FINISHED",
        "marketing",
        "probability of purchase",
        30,
        10,
        10,
    )
    assert (
        run.run_id not in existing_run_ids
        and run.stored_runs == len(existing_run_ids) + 1
    )
    assert 0.55 <= run.auc <= 0.75


def test_failed_runs_are_recorded_in_new_experiment_log(spark, odd_dir, tmp_path):
    log = ExperimentLog(spark, str(tmp_path))
    for _ in range(2):
        with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
            run_experiment(with_failing_tasks(load_history(spark, odd_dir)), log)
    runs_df = run_overview(log.runs(), log.metrics()).select("run_id", "status", "auc")
    assert_same_rows(runs_df, [(1, "FAILED", None), (2, "FAILED", None)])


def test_lookup_scoring_matches_per_row_scoring(spark, odd_dir, odd_model):
    spend_values = F.explode(F.sequence(F.lit(-2), F.lit(402)))
    offers_df = cast_money(load(spark, odd_dir, "web_offers"))
    offers_df = offers_df.union(
        offers_df.limit(10).withColumn("previous_spend", spend_values)
    )
    assert_same_rows(odd_model.score(offers_df), odd_model.score_each(offers_df))


def test_validation_auc_matches_pairwise_auc(odd_holdout, odd_model):
    scored_profiles = odd_model.score_each(odd_holdout.side("validation")).collect()
    rows = [row for row in scored_profiles for _ in range(row.offers)]
    auc_score, auc_label = odd_holdout.validate(odd_model)
    assert auc_score == pytest.approx(
        pairwise_auc((row.probability, row.conversion) for row in rows)
    )
    assert auc_label == round(
        pairwise_auc((row.prediction, row.conversion) for row in rows), 2
    )
    assert auc_score > 0.7


def test_location_is_normalized_for_scoring_but_stored_unchanged(
    spark, odd_dir, odd_model, tmp_path
):
    odd_model.save(spark, f"{tmp_path}/model")
    loaded_model = PurchaseModel.load(spark, f"{tmp_path}/model")
    offers_df = load(spark, odd_dir, "web_offers").withColumn(
        "customer_location", F.lit("Suburbs")
    )
    score_to_table(offers_df, loaded_model, f"{tmp_path}/scores")
    stored_df = read_table(spark, f"{tmp_path}/scores")
    expected_df = odd_model.score(
        offers_df.withColumn("customer_location", F.lit("Suburban"))
    )
    assert_same_rows(
        stored_df.select("customer_location", "scored", "probability"),
        expected_df.select(
            F.lit("Suburbs"), F.col("previous_spend").isNotNull(), "probability"
        ),
    )


def test_best_discounts_match_brute_force_search(spark, odd_dir, odd_model):
    offers_df = cast_money(load(spark, odd_dir, "web_offers")).dropna(
        subset="previous_spend"
    )
    indexed_df = offers_df.withColumn("number", F.monotonically_increasing_id())
    campaigns = [
        int(row.category) for row in odd_model.features.categories("campaign").collect()
    ]
    candidates = defaultdict(list)
    exploded_df = indexed_df.withColumn("campaign", F.explode(F.lit(campaigns)))
    for row in odd_model.score_each(exploded_df).collect():
        candidates[row.number].append((-row.probability, row.campaign))
    expected = [
        (
            row.number,
            row.probability,
            min(candidates[row.number])[1],
            -min(candidates[row.number])[0],
        )
        for row in odd_model.score_each(indexed_df).collect()
    ]
    result_df = odd_model.best_discounts(indexed_df)
    assert_same_rows(result_df.select("number", *result_df.columns[-3:]), expected)


def test_best_discount_is_assigned_to_all_web_offers_with_previous_spend(
    spark, odd_dir
):
    result_df = models.best_discount_per_offer(spark, odd_dir)
    offers_df = cast_money(load(spark, odd_dir, "web_offers")).dropna(
        subset="previous_spend"
    )
    input_columns = result_df.columns[:-3]
    assert_same_rows(
        result_df.dropna(subset=result_df.columns[-3:]).select(input_columns),
        offers_df.select(input_columns),
    )


def test_exported_rule_metrics_match_selected_rows(spark, odd_dir, odd_model):
    history_df = load_history(spark, odd_dir)
    rules = export_rules(odd_model, history_df).collect()
    evaluated_rows = history_df.select(
        "conversion", F.array(*[F.expr(row.rule) for row in rules])
    ).collect()
    assert len(rules) == (odd_model.forest.totalNumNodes + 8) // 2
    for rule_index, rule in enumerate(rules):
        outcomes = [
            conversion
            for conversion, rule_matches in evaluated_rows
            if rule_matches[rule_index]
        ]
        expected_counts = (
            len(outcomes),
            len(outcomes) - outcomes.count(None),
            outcomes.count(1),
        )
        assert (
            rule.offers,
            rule.responses,
            rule.conversions,
        ) == expected_counts, rule.rule
        assert rule.reach == pytest.approx(len(outcomes) / len(evaluated_rows))


def test_rules_of_each_tree_cover_all_offers_with_previous_spend(spark, small_dir):
    count_bounds = (
        load_history(spark, small_dir)
        .agg(F.count("previous_spend"), F.count("*"))
        .first()
    )
    tree_totals = (
        models.forest_rules_export(spark, small_dir)
        .groupBy("tree")
        .sum("offers")
        .collect()
    )
    assert len(tree_totals) == SMALL_FOREST.num_trees
    assert all(
        count_bounds[0] <= offer_count <= count_bounds[1]
        for _, offer_count in tree_totals
    )


def test_training_is_deterministic_regardless_of_partitioning(
    spark, odd_dir, odd_model
):
    repartitioned_df = load_history(spark, odd_dir).repartition(3)
    retrained_model = Holdout.draw(repartitioned_df).train(
        ForestSettings(num_trees=8, max_depth=7, max_bins=10)
    )
    assert retrained_model.importances() == pytest.approx(odd_model.importances())


def test_large_input_yields_one_training_example_per_offer(odd_holdout):
    profiles_df = odd_holdout.side("train").withColumn("offers", F.col("offers") * 201)
    offer_counts = dict(profiles_df.groupBy("conversion").sum("offers").collect())
    examples_df = build_training_examples(profiles_df, FeatureStages.fit(profiles_df))
    assert sum(offer_counts.values()) > 200_000
    assert dict(examples_df.groupBy("conversion").count().collect()) == offer_counts


def test_read_leaves_rejects_unknown_debug_string_format(odd_model):
    forest = odd_model.forest
    malformed_forest = SimpleNamespace(
        toDebugString=forest.toDebugString.replace("feature 0 <=", "feature 0 at most"),
        totalNumNodes=forest.totalNumNodes,
        getNumTrees=forest.getNumTrees,
    )
    with pytest.raises(RuntimeError, match="unknown form"):
        read_leaves(malformed_forest)


def test_features_and_sampling_are_configurable(spark, odd_dir, tmp_path):
    history_df = load_history(spark, odd_dir).withColumn(
        "share", F.col("campaign") / 100
    )
    feature_set = FeatureSet(
        numeric=["share", "previous_spend"], categorical=["newbie"], bins=3
    )
    holdout = Holdout.draw(
        history_df, feature_set, SamplingSettings(0.5, {0: 1.0, 1: 1.0}, seed=7)
    )
    sizes = holdout.sizes()
    assert sizes["dropped"] == 0 and sizes["train"] == pytest.approx(
        sizes["validation"], rel=0.1
    )
    holdout.train(SMALL_FOREST).save(spark, str(tmp_path))
    model = PurchaseModel.load(spark, str(tmp_path))
    assert tuple(model.importances()) == feature_set.columns
    assert_same_rows(model.score(history_df), model.score_each(history_df))


def test_ablating_previous_spend_or_newbie_causes_largest_auc_loss(
    spark, medium_dir, usable_rows
):
    rows = (
        models.forest_feature_ablation(spark, medium_dir).orderBy("auc_loss").collect()
    )
    (baseline,) = [row for row in rows if row.left_out == "none"]
    assert {row.left_out for row in rows} == {"none", *FEATURE_COLUMNS}
    assert {row[1:4] for row in rows} == {(usable_rows, *baseline[2:4])}
    assert 0.70 <= baseline.auc <= 0.85 and all(
        row.auc_loss == baseline.auc - row.auc for row in rows
    )
    assert {row.left_out for row in rows[-2:]} == {"previous_spend", "newbie"}
    assert rows[-2].auc_loss > 0.02


def test_model_with_higher_holdout_auc_is_served(spark, medium_dir, usable_rows):
    current, retrained = models.feeds_to_model(spark, medium_dir).collect()
    wave_df = filter_usable_offers(curate(*load_wave(spark, medium_dir)), "customer")
    validation_df = split_customers(wave_df).filter("side = 'validation'")
    holdout_counts = tuple(
        validation_df.agg(F.sum("offers"), F.sum("conversions")).first()
    )
    assert current[:4] == ("current", usable_rows, *holdout_counts)
    assert retrained[:4] == (
        "retrained",
        usable_rows + wave_df.count() - holdout_counts[0],
        *holdout_counts,
    )
    assert all(0.70 <= model.auc <= 0.85 for model in (current, retrained))
    assert retrained.serving == (retrained.auc > current.auc) != current.serving


def test_refresh_replaces_model_only_if_improved_and_preserves_it_on_failure(
    spark, odd_dir, tmp_path
):
    history_df = load_history(spark, odd_dir)
    path = str(tmp_path)
    train_on_all(history_df.limit(0), SMALL_FOREST).save(spark, path)
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        refresh_model(history_df, with_failing_tasks(history_df), path, SMALL_FOREST)
    assert PurchaseModel.load(spark, path).forest is None
    replaced_flags = [
        refresh_model(history_df, history_df, path, SMALL_FOREST).replaced
        for _ in range(2)
    ]
    assert (
        replaced_flags == [True, False] and len(list(list_versions(spark, path))) == 2
    )


def test_rank_models_excludes_runs_without_model_and_breaks_ties_by_earliest_run(
    spark, tmp_path
):
    log = ExperimentLog(spark, str(tmp_path))
    for run_id, auc in [(1, 0.9), (2, None), (4, 0.6), (3, 0.6)]:
        tags = {MODEL_TAG: "somewhere"} if run_id > 1 else {}
        log.record(run_id, "trial", utc_now(), tags, {}, {"auc": auc})
    assert [row.run_id for row in rank_models(log.runs(), log.metrics()).collect()] == [
        4,
        3,
        2,
    ]


def test_wave_is_scored_with_best_logged_model(spark, medium_dir):
    scored_df = experiments.best_run_to_scores(spark, medium_dir)
    input_columns = ["feed", "customer", *FEATURE_COLUMNS]
    run_columns = [
        "run_id",
        "num_trees",
        "max_depth",
        "max_bins",
        "auc",
        "runner_up_auc",
    ]
    assert scored_df.columns == [*input_columns, *run_columns, "probability"]
    assert scored_df.count() == load_tagged_offers(spark, medium_dir).count()
    (best_run,) = scored_df.select(run_columns).distinct().collect()
    assert best_run.auc >= best_run.runner_up_auc > 0.5
    results_df = load(spark, medium_dir, "offer_results").filter("conversion IN (0, 1)")
    labelled_df = scored_df.join(
        results_df, scored_df.customer == results_df.customer_id
    )
    assert (
        pairwise_auc(labelled_df.select("probability", "conversion").dropna().collect())
        >= 0.68
    )


def test_rural_offers_get_low_discounts_more_often_than_urban_ones(spark, large_dir):
    by_location = models.best_discount_per_offer(spark, large_dir).groupBy(
        "customer_location"
    )
    low_discount_rates = dict(
        by_location.agg(F.avg((F.col("best_campaign") < 15).cast("int"))).collect()
    )
    assert low_discount_rates["Rural"] > low_discount_rates["Urban"]


@pytest.mark.parametrize("outcome", [0, 1])
def test_single_class_yields_constant_model_and_null_auc(spark, odd_dir, outcome):
    history_df = load_history(spark, odd_dir).filter(F.col("conversion") == outcome)
    holdout = Holdout.draw(history_df)
    model = holdout.train(SMALL_FOREST)
    assert holdout.validate(model) == (None, None)
    assert set(model.importances().values()) == {0}
    assert_same_rows(
        model.score(history_df).select("probability").dropna().distinct(), [(outcome,)]
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (models.conversion_model_job, 0),
        (models.forest_param_compare, 2),
        (models.forest_param_search, 12),
        (models.forest_feature_importance, 7),
        (models.forest_rules_export, 0),
        (models.model_save_and_score, 0),
        (models.best_discount_per_offer, 0),
        (models.wave_forecast, 0),
        (models.logistic_baseline, 6),
        (models.forest_feature_ablation, 8),
        (models.feeds_to_model, 2),
        (experiments.best_run_to_scores, 0),
        (experiments.experiment_log_run, 1),
        (live.stream_score_offers, 0),
    ],
)
def test_model_queries_handle_empty_tables(spark, empty_dir, query, rows):
    assert len(query(spark, empty_dir).collect()) == rows


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_odds_ratios_match_newton_raphson_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = (
        filter_usable_offers(load_history(spark, data_dir))
        .dropna(subset="campaign")
        .collect()
    )
    design_matrix = np.array(
        [
            [1, math.log1p(max(row.previous_spend, 0))]
            + [row.mens == 1, row.womens == 1, row.newbie == 1, row.campaign / 10]
            for row in rows
        ]
    )
    labels = np.array([row.conversion for row in rows])
    l2_penalty = np.diag([0, *[0.001] * 5])
    weights = np.zeros(6)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (probs - labels) / len(rows) + l2_penalty @ weights
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix / len(
            rows
        ) + l2_penalty
        weights -= np.linalg.solve(hessian, gradient)
    result_rows = models.logistic_baseline(spark, data_dir).collect()
    assert [row.odds_ratio for row in result_rows] == pytest.approx(
        np.exp(weights), rel=1e-6
    )
    assert {row.training_rows for row in result_rows} == {len(rows)}
