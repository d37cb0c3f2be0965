"""Tests that model jobs minimize scans of large tables without changing results."""

import pytest
from pyspark.sql import functions as F

from offermill.ml.experiments import ExperimentLog
from offermill.ml.model import PurchaseModel
from offermill.ml.profiles import ALL_FEATURES, SPEND
from offermill.ml.training import Holdout, assign_splits, train_on_all
from offermill.operators.feeds import row_counts
from offermill.operators.sampling import with_value_keys
from offermill.plans.modelling import refresh_model, run_experiment
from offermill.session import create_small_dataframe
from offermill.sources.tables import read_table
from tests.support import assert_same_rows, pairwise_auc
from tests.test_bagging import FOREST_SETTINGS, make_synthetic_history

NUM_OFFERS = 1_000


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("passes") / "history")
    make_synthetic_history(spark, NUM_OFFERS).write.parquet(path)
    return spark.read.parquet(path)


def with_read_counter(df):
    """Return the same rows and an accumulator that counts reads of their conversion values."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("int", useArrow=False)
    def count_read(conversion):
        read_counter.add(1)
        return conversion

    return (
        df.withColumn("conversion", count_read.asNondeterministic()("conversion")),
        read_counter,
    )


def test_model_refresh_scans_wave_once(spark, history, tmp_path):
    train_on_all(history.limit(0), FOREST_SETTINGS).save(spark, str(tmp_path))
    wave_df, read_counter = with_read_counter(history)
    assert refresh_model(history, wave_df, str(tmp_path), FOREST_SETTINGS).replaced
    assert read_counter.value == NUM_OFFERS


def test_pre_aggregation_preserves_value_keys_and_row_counts(spark):
    df = create_small_dataframe(
        spark, [(1, None)] * 3 + [(None, 1)] * 2 + [(None, None)], "a int, b int"
    )
    counts_df = df.groupBy("a", "b").count()
    assert_same_rows(with_value_keys(counts_df, times="count"), with_value_keys(df))
    dataframes = {"plain": df, "counted": counts_df, "empty": counts_df.limit(0)}
    assert row_counts(dataframes, times="count") == {
        "plain": 6,
        "counted": 6,
        "empty": 0,
    }


@pytest.mark.parametrize(("shares_holdout", "passes"), [(False, 2), (True, 1)])
def test_experiment_scans_history_only_to_split_and_write_predictions(
    spark, history, tmp_path, shares_holdout, passes
):
    log = ExperimentLog(spark, str(tmp_path))
    df, read_counter = with_read_counter(history)
    holdout_kwargs = {"holdout": Holdout.draw(history)} if shares_holdout else {}
    run_id = run_experiment(df, log, settings=FOREST_SETTINGS, **holdout_kwargs)
    assert read_counter.value == passes * NUM_OFFERS
    model = PurchaseModel.load(spark, log.artifact_path(run_id, "model"))
    validation_df = (
        assign_splits(history, "customer").filter("side = 'validation'").drop("side")
    )
    predictions_df = read_table(spark, log.artifact_path(run_id, "predictions"))
    assert_same_rows(predictions_df, model.score(validation_df))


def test_excluded_spend_feature_does_not_inflate_scored_profile_count(
    history, monkeypatch
):
    holdout = Holdout.draw(history)
    model = holdout.train(FOREST_SETTINGS, ALL_FEATURES.without(SPEND))
    scored_df = model.score_each(assign_splits(history).filter("side = 'validation'"))
    expected_auc = pairwise_auc(scored_df.select("probability", "conversion").collect())
    scored_counts = []
    original_score_each = PurchaseModel.score_each

    def score_each_spy(self, offers_df):
        scored_counts.append(offers_df.count())
        return original_score_each(self, offers_df)

    monkeypatch.setattr(PurchaseModel, "score_each", score_each_spy)
    assert holdout.validate(model).auc_score == pytest.approx(expected_auc, abs=1e-12)
    # One profile per combination of newbie, channel and outcome.
    assert scored_counts == [2 * 3 * 2]
