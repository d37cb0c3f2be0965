"""Forests trained on count-weighted examples must match those trained on one example per offer."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from offermill.ml import bagging
from offermill.ml.experiments import ExperimentLog
from offermill.ml.features import FeatureStages
from offermill.ml.model import ForestSettings, PurchaseModel
from offermill.ml.profiles import SPEND, FeatureSet, count_profiles
from offermill.ml.rules import export_rules
from offermill.ml.training import (
    LABEL,
    Holdout,
    ablate_features,
    search_settings,
    train_models,
    train_on_all,
    build_training_examples,
    validate,
)
from offermill.plans.modelling import refresh_model, run_experiment, score_with_best_run
from offermill.session import create_small_dataframe
from offermill.sources.tables import read_table
from tests.support import assert_same_rows

FOREST_SETTINGS = ForestSettings(num_trees=3, max_depth=4, max_bins=5)
# At most 9 previous-spend bins for each combination of newbie, channel and outcome.
MAX_EXAMPLES = 9 * 2 * 3 * 2


def make_synthetic_history(spark, num_rows):
    """Generate synthetic offers where high spenders and existing customers convert more often."""

    def hash_bucket(salt, num_buckets):
        return F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(num_buckets)).cast("int")

    spend = hash_bucket("spend", 100)
    newbie = hash_bucket("newbie", 2)
    return spark.range(num_rows, numPartitions=4).select(
        F.col("id").alias("customer"),
        spend.cast("decimal(10,0)").alias(SPEND),
        F.lit(1).alias("mens"),
        F.lit(None).cast("int").alias("womens"),
        F.lit("Urban").alias("customer_location"),
        newbie.alias("newbie"),
        F.get(F.lit(["Web", "Phone"]), hash_bucket("channel", 3)).alias("channel"),
        F.lit(10).alias("campaign"),
        (hash_bucket("outcome", 200) < spend + 60 * (1 - newbie))
        .cast("int")
        .alias(LABEL),
    )


@pytest.fixture(scope="module")
def history(spark):
    return make_synthetic_history(spark, 5_000)


@pytest.fixture(scope="module")
def long_history(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("long") / "history")
    make_synthetic_history(spark, 1_100_000).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def profiles(history):
    return count_profiles(history, LABEL)


@pytest.fixture(scope="module")
def counted_model(profiles):
    return train_models(profiles, [FOREST_SETTINGS], unfold_up_to=0)[0]


@pytest.fixture
def fitted_rows(monkeypatch):
    """Record the number of training examples passed to each `RandomForestClassifier.fit` call."""
    row_counts = []
    original_fit = RandomForestClassifier.fit

    def fit_spy(estimator, examples):
        row_counts.append(examples.count())
        return original_fit(estimator, examples)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    return row_counts


def test_hyperparameter_search_on_large_history_trains_on_aggregated_examples(
    long_history, fitted_rows
):
    rows = search_settings(
        long_history, [FOREST_SETTINGS, FOREST_SETTINGS._replace(num_trees=2)]
    ).collect()
    assert (
        max(fitted_rows) <= MAX_EXAMPLES
        and len(fitted_rows) == 3 * FOREST_SETTINGS.num_trees
    )
    assert len(rows) == 6 and all(
        row.usable_rows == 1_100_000 and row.auc > 0.65 for row in rows
    )


def test_bootstrap_weights_match_per_offer_sampling(profiles, counted_model):
    examples = bagging.build_weighted_examples(
        profiles, counted_model.features, LABEL, 60, seed=1
    )
    counts_and_weights = np.array(examples.drop("features", LABEL).collect())
    offer_counts = counts_and_weights[:, :1]
    weights = counts_and_weights[:, 1:]
    z_scores = (weights - offer_counts) / np.sqrt(offer_counts)
    assert offer_counts.sum() == 5_000 and z_scores.mean() == pytest.approx(0, abs=0.05)
    for axis in (0, 1):
        assert z_scores.var(axis, ddof=1).mean() == pytest.approx(1, abs=0.07)


def test_weighted_tree_matches_tree_trained_on_one_example_per_offer(history):
    features = FeatureSet(categorical=["newbie", "channel"])
    profiles = count_profiles(history.withColumn(SPEND, F.floor(F.sqrt(SPEND))), LABEL)
    stages = FeatureStages.fit(profiles, features)
    binned_stages = stages.banded(profiles, 10)
    estimator = RandomForestClassifier(
        labelCol=LABEL, numTrees=1, maxBins=10, bootstrap=False, seed=1
    )
    examples = bagging.build_weighted_examples(
        profiles, binned_stages, LABEL, trees=1, seed=1
    )
    (weighted_tree,) = bagging.fit_forests(
        examples.withColumn("weight_0", F.col("offers")), [estimator]
    )
    per_offer_tree = estimator.fit(build_training_examples(profiles, stages)).copy()
    assert weighted_tree.totalNumNodes > 5
    assert_same_rows(
        PurchaseModel(binned_stages, weighted_tree).score_each(profiles),
        PurchaseModel(stages, per_offer_tree).score_each(profiles),
    )


@pytest.mark.parametrize(
    ("offers", "tops"),
    [
        ([1, 1, 1, 1, 1, 1], [15, 35, 50]),
        ([4, 1, 3, 1, 1, 2], [5, 25, 50]),
        ([98, 1, 1], [5, 15, 20]),
        ([7], [0]),
    ],
)
def test_bins_are_equal_frequency_or_one_per_distinct_value(
    spark, counted_model, offers, tops
):
    rows = [(10 * i, count) for i, count in enumerate(offers)]
    amounts = create_small_dataframe(spark, rows, f"{SPEND} long, offers long")
    assert counted_model.features.banded(amounts, 3).statistics.band_tops == {
        SPEND: tops
    }


def test_forest_is_independent_of_batching_and_partitioning(
    profiles, counted_model, monkeypatch
):
    monkeypatch.setattr(bagging, "_EXAMPLES_PER_TASK", 30)
    settings = [
        FOREST_SETTINGS._replace(num_trees=5),
        FOREST_SETTINGS,
        FOREST_SETTINGS._replace(max_depth=1),
    ]
    larger, retrained, stumps = train_models(
        profiles.repartition(3), settings, unfold_up_to=0
    )
    assert retrained.leaves == counted_model.leaves
    assert (
        len({tree.toDebugString.split("\n", 1)[1] for tree in larger.forest.trees}) == 5
    )
    assert max(len(leaf.path) for leaf in stumps.leaves) == 1


def test_weighted_forest_save_load_round_trip(spark, profiles, counted_model, tmp_path):
    counted_model.save(spark, str(tmp_path))
    loaded = PurchaseModel.load(spark, str(tmp_path))
    amounts = F.explode(F.lit([None, *range(-2, 103)]).cast("array<decimal(10,0)>"))
    offers = make_synthetic_history(spark, 20).withColumn(SPEND, amounts)
    assert_same_rows(loaded.score(offers), counted_model.score_each(offers))
    forest = loaded.forest
    assert (
        forest.getNumTrees,
        forest.getMaxDepth(),
        forest.getMaxBins(),
    ) == FOREST_SETTINGS
    assert sum(loaded.importances().values()) == pytest.approx(1)
    assert validate(loaded, profiles).auc_score > 0.65


def test_weighted_forest_rules_match_reported_offer_counts(history, counted_model):
    rules = export_rules(counted_model, history).collect()
    assert any(split.slot == 0 for leaf in counted_model.leaves for split in leaf.path)
    match_counts = history.agg(*[F.count_if(F.expr(row.rule)) for row in rules]).first()
    assert [row.offers for row in rules] == list(match_counts)


def test_model_refresh_trains_on_aggregated_examples(
    spark, long_history, history, fitted_rows, tmp_path
):
    train_on_all(history.limit(0), FOREST_SETTINGS).save(spark, str(tmp_path))
    refresh = refresh_model(long_history, history, str(tmp_path), FOREST_SETTINGS)
    assert max(fitted_rows) <= MAX_EXAMPLES
    assert refresh.replaced and refresh.retrained_auc > 0.65
    assert (
        PurchaseModel.load(spark, str(tmp_path)).forest.getNumTrees
        == FOREST_SETTINGS.num_trees
    )


def test_feature_ablation_trains_on_aggregated_examples(long_history, fitted_rows):
    holdout = Holdout.draw(long_history, FeatureSet(categorical=["newbie"], bins=None))
    baseline, *ablations = ablate_features(holdout, FOREST_SETTINGS).collect()
    assert max(fitted_rows) <= MAX_EXAMPLES and baseline.usable_rows == 1_100_000
    assert [row.left_out for row in ablations if row.auc_loss > 0.02] == [
        SPEND,
        "newbie",
    ]


def test_experiment_run_trains_on_aggregated_examples(
    spark, long_history, history, fitted_rows, tmp_path
):
    log = ExperimentLog(spark, f"{tmp_path}/log")
    run_id = run_experiment(long_history, log, settings=FOREST_SETTINGS)
    assert max(fitted_rows) <= MAX_EXAMPLES
    predictions = read_table(spark, log.artifact_path(run_id, "predictions"))
    validation_size = Holdout.draw(long_history).sizes()["validation"]
    assert predictions.dropna(subset="probability").count() == validation_size
    score_with_best_run(history, log, f"{tmp_path}/scores")
    scored = read_table(spark, f"{tmp_path}/scores").dropna(subset="probability")
    assert_same_rows(scored.groupBy("run_id").count(), [(run_id, 5_000)])
