"""Queries that train, tune, explain and apply the purchase model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.ml.baseline import fit_odds_ratios
from offermill.ml.model import LARGE_FOREST, SMALL_FOREST
from offermill.ml.profiles import FEATURE_COLUMNS, SPEND
from offermill.ml.rules import export_rules
from offermill.ml.training import (
    Holdout,
    ablate_features,
    compare_settings,
    search_settings,
    train_on_all,
    filter_usable_offers,
)
from offermill.operators.curation import distinct_offers
from offermill.operators.feeds import row_counts
from offermill.plans.load import publish_wave
from offermill.plans.modelling import (
    forecast_conversions,
    refresh_model,
    score_to_table,
    split_wave,
    train_and_save,
    train_and_validate,
)
from offermill.queries.inputs import (
    load,
    load_feeds,
    load_history,
    load_tagged_offers,
    load_wave,
)
from offermill.session import create_small_dataframe
from offermill.sources.tables import read_table
from offermill.sources.workspace import Workspace


def conversion_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the data, balance classes, build features, fit the small forest and score the holdout."""
    validation_df, _, _ = train_and_validate(load_history(spark, data_dir))
    return validation_df


def forest_param_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the small and large random forests on the same holdout set."""
    return compare_settings(Holdout.draw(load_history(spark, data_dir)))


def forest_param_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the number and depth of trees with three-fold cross-validation."""
    return search_settings(load_history(spark, data_dir)).drop("max_bins")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the small forest."""
    holdout = Holdout.draw(load_history(spark, data_dir))
    usable_count = sum(holdout.sizes().values())
    importances = holdout.train(SMALL_FOREST).importances()
    return create_small_dataframe(
        spark,
        [
            (feature, importance, usable_count)
            for feature, importance in importances.items()
        ],
        "feature string, importance double, usable_rows bigint",
    )


def forest_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the small forest without each feature in turn to measure its contribution."""
    return ablate_features(Holdout.draw(load_history(spark, data_dir)))


def feeds_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a model fit on the history, publish the wave, retrain and report the serving model."""
    workspace = Workspace.create(spark)
    history = load_history(spark, data_dir)
    serving_path = workspace.path("serving")
    table_path = workspace.path("wave")
    train_on_all(history, LARGE_FOREST).save(spark, serving_path)
    publish_wave(*load_wave(spark, data_dir), table_path, workspace.table_name("wave"))
    wave_split = split_wave(read_table(spark, table_path))
    serving_auc, retrained_auc, replaced = refresh_model(
        history, wave_split, serving_path
    )

    train_df, holdout_df = wave_split
    datasets = {
        "past": filter_usable_offers(history),
        "fresh": train_df,
        "held_out": holdout_df,
    }
    datasets["bought"] = holdout_df.filter(F.col("conversion") == 1)
    history_count, wave_train_count, *holdout_counts = row_counts(
        datasets, times="offers"
    ).values()
    return create_small_dataframe(
        spark,
        [
            ("current", history_count, *holdout_counts, serving_auc, not replaced),
            (
                "retrained",
                history_count + wave_train_count,
                *holdout_counts,
                retrained_auc,
                replaced,
            ),
        ],
        "model string, training_rows long, holdout_rows long, holdout_conversions long, "
        "auc double, serving boolean",
    )


def forest_rules_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the small forest as SQL rules, each with its historical coverage and conversion rate."""
    history = load_history(spark, data_dir)
    return export_rules(Holdout.draw(history).train(SMALL_FOREST), history)


def model_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the large forest, then score the current wave with the saved model."""
    workspace = Workspace.create(spark)
    model = train_and_save(load_history(spark, data_dir), workspace.path("models"))
    offers = load_tagged_offers(spark, data_dir).select(
        "feed", "customer", *FEATURE_COLUMNS
    )
    score_to_table(offers, model, workspace.path("scores"))
    return read_table(spark, workspace.path("scores"))


def best_discount_per_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each web offer, find the discount that the large forest predicts will convert best."""
    model = train_on_all(load_history(spark, data_dir), LARGE_FOREST)
    offers = load(spark, data_dir, "web_offers").select("customer", *FEATURE_COLUMNS)
    return model.best_discounts(offers).dropna(subset=SPEND)


def wave_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast conversions per campaign from the current wave's deduplicated offers."""
    model = train_on_all(load_history(spark, data_dir), LARGE_FOREST)
    return forecast_conversions(distinct_offers(*load_feeds(spark, data_dir)), model)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase odds ratios for each customer attribute and the discount."""
    return fit_odds_ratios(load_history(spark, data_dir))
