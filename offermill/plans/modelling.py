"""Model jobs: train and validate, track a run, save a model, and build feature and score tables."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.measures import offer_count
from offermill.ml.experiments import (
    MODEL_TAG,
    PARAMETER_KEYS,
    ExperimentLog,
    rank_models,
    utc_now,
)
from offermill.ml.features import FEATURES, SPEND_BIN, FeatureStages
from offermill.ml.model import LARGE_FOREST, SMALL_FOREST, ForestSettings, PurchaseModel
from offermill.ml.profiles import ALL_FEATURES, SPEND, FeatureSet, count_profiles
from offermill.ml.training import (
    LABEL,
    Holdout,
    SamplingSettings,
    ValidationMetrics,
    assign_splits,
    train_on_all,
    filter_usable_offers,
    validate,
)
from offermill.operators.curation import normalize_locations
from offermill.operators.sampling import (
    SAMPLE_FRACTIONS,
    ROW_KEY,
    is_training_customer,
    with_row_keys,
    with_value_keys,
)
from offermill.session import run_concurrently
from offermill.sources.tables import write_table

log = logging.getLogger(__name__)

# Tags that identify purchase-model runs in the experiment log.
RUN_TAGS = {"domain": "marketing", "predict": "probability of purchase"}


class RefreshResult(NamedTuple):
    """The holdout AUC of both models, and whether the retrained one was promoted."""

    serving_auc: float | None
    retrained_auc: float | None
    replaced: bool


class WaveSplit(NamedTuple):
    """A wave's profile counts, split by customer into training and holdout sets."""

    fresh: DataFrame
    held_out: DataFrame


def train_and_validate(
    history: DataFrame,
    settings: ForestSettings = SMALL_FOREST,
    features: FeatureSet = ALL_FEATURES,
    sampling: SamplingSettings = SamplingSettings(),
    holdout: Holdout | None = None,
) -> tuple[DataFrame, PurchaseModel, ValidationMetrics]:
    """Train a model and return all usable rows, the model and its validation AUC metrics.

    Each row carries its split in ``side``; only validation rows are scored. Jobs may share a
    ``holdout`` that was drawn from the same history, features and sampling.
    """
    holdout = holdout or Holdout.draw(history, features, sampling)
    model = holdout.train(settings)
    split_df = assign_splits(history, "customer", features=features, sampling=sampling)
    is_validation = F.col("side") == "validation"
    steps = [
        lambda: holdout.validate(model),
        lambda: model.score(split_df.filter(is_validation), holdout.side("validation")),
    ]
    validation, scored = run_concurrently(
        history.sparkSession, lambda step: step(), steps
    )
    aucs = [auc and round(auc, 2) for auc in validation]
    log.info(
        "%s: validation AUC %s from probabilities, %s from predictions", settings, *aucs
    )
    return (
        scored.unionByName(split_df.filter(~is_validation), allowMissingColumns=True),
        model,
        validation,
    )


def run_experiment(
    history: DataFrame,
    experiments: ExperimentLog,
    name: str = "marketing",
    settings: ForestSettings = LARGE_FOREST,
    tags: Mapping[str, str] = RUN_TAGS,
    holdout: Holdout | None = None,
) -> int:
    """Train and validate as one tracked run and return its ID. Failed runs are recorded too.

    The run saves its ``model`` and its validation ``predictions`` as artifacts. Runs that share
    ``Holdout.draw(history)`` as their ``holdout`` each avoid a scan of the history.
    """
    run_id = experiments.unused_id()
    started_at = utc_now()
    params = {
        PARAMETER_KEYS[field]: value for field, value in settings._asdict().items()
    }
    model_path = experiments.artifact_path(run_id, "model")
    try:
        split_df, model, validation = train_and_validate(
            history, settings, holdout=holdout
        )
        predictions = split_df.filter(F.col("side") == "validation").drop("side")
        write_table(predictions, experiments.artifact_path(run_id, "predictions"))
        model.save(history.sparkSession, model_path)
    except Exception:
        experiments.record(run_id, name, started_at, tags, params, {}, status="FAILED")
        raise
    metrics = {"auc": validation.auc_label, "auc_score": validation.auc_score}
    experiments.record(
        run_id, name, started_at, {**tags, MODEL_TAG: model_path}, params, metrics
    )
    return run_id


def score_with_best_run(
    offers: DataFrame, experiments: ExperimentLog, table_path: str
) -> None:
    """Run ``score_to_table`` with the best logged run's model, adding its metrics to each row."""
    ranked_runs = rank_models(experiments.runs(), experiments.metrics())
    if not (top_two := ranked_runs.take(2)):
        raise LookupError(f"no run in {experiments.folder} has a saved model")
    best_run, *other_runs = top_two
    run_columns = {
        f.name: F.lit(best_run[f.name]).cast(f.dataType)
        for f in ranked_runs.drop("model").schema
    }
    run_columns["runner_up_auc"] = F.lit(
        other_runs[0].auc if other_runs else None
    ).cast("double")
    model = PurchaseModel.load(offers.sparkSession, best_run.model)
    score_to_table(offers.withColumns(run_columns), model, table_path)


def split_wave(wave: DataFrame) -> WaveSplit:
    """Count a curated wave's usable rows per split, in one pass because each row must be hashed."""
    split_df = wave.withColumn("held_out", is_training_customer().eqNullSafe(False))
    profiles = count_profiles(
        filter_usable_offers(split_df, "held_out"), LABEL, "held_out"
    )
    held_out = F.col("held_out")
    return WaveSplit(
        *[
            profiles.filter(condition).drop("held_out")
            for condition in (~held_out, held_out)
        ]
    )


def refresh_model(
    history: DataFrame,
    wave: DataFrame | WaveSplit,
    serving_path: str,
    settings: ForestSettings = LARGE_FOREST,
) -> RefreshResult:
    """Retrain on the history and a curated wave; promote the new model only if its AUC is higher.

    Both models are evaluated on the wave's held-out customers. The new one is saved last, as a new
    version, so a refresh that fails at any point leaves the serving model in place. ``wave`` may
    also be a precomputed result of ``split_wave``.
    """
    spark = history.sparkSession
    serving = PurchaseModel.load(spark, serving_path)
    train_df, holdout_df = wave if isinstance(wave, WaveSplit) else split_wave(wave)
    usable_history = filter_usable_offers(with_row_keys(history), ROW_KEY)
    # File names change on every publish, so key the wave by value to keep sampling deterministic.
    retrained = train_on_all(
        usable_history.unionByName(with_value_keys(train_df, times="offers")), settings
    )
    old_auc, new_auc = run_concurrently(
        spark, lambda model: validate(model, holdout_df).auc_score, [serving, retrained]
    )
    result = RefreshResult(
        old_auc, new_auc, replaced=new_auc is not None and new_auc > old_auc
    )
    if result.replaced:
        retrained.save(spark, serving_path)
    log.info("refreshed %s: %s", serving_path, result)
    return result


def train_and_save(
    history: DataFrame, root: str, settings: ForestSettings = LARGE_FOREST
) -> PurchaseModel:
    """Train a model, save it at ``settings.path_under(root)`` and return the reloaded model.

    Raises unless the reloaded model scores the validation split exactly as the original does.
    """
    spark = history.sparkSession
    holdout = Holdout.draw(history)
    trained = holdout.train(settings)
    path = settings.path_under(root)
    trained.save(spark, path)
    reloaded = PurchaseModel.load(spark, path)

    profiles = trained.merge_alike(holdout.side("validation"))
    expected = trained.score_each(profiles).select(
        *profiles.columns, F.col("probability").alias("expected")
    )
    has_mismatch = F.bool_or(F.col("probability") != F.col("expected"))
    if reloaded.score_each(expected).agg(has_mismatch).first()[0]:
        raise RuntimeError(
            f"the model saved at {path} does not score as the trained one"
        )
    log.info("saved %s", path)
    return reloaded


def score_to_table(offers: DataFrame, model: PurchaseModel, table_path: str) -> None:
    """Score raw offers and write them to a table.

    Locations are normalized for scoring, as they were for training; the table keeps the raw values.
    """
    normalized = normalize_locations(
        offers.withColumn("raw_location", F.col("customer_location"))
    )
    scored = model.score(normalized).withColumns(
        {
            "customer_location": F.col("raw_location"),
            "scored": model.inputs.is_complete(),
        }
    )
    write_table(
        scored.select(*offers.columns, "scored", "probability", "prediction"),
        table_path,
    )


def forecast_conversions(offers: DataFrame, model: PurchaseModel) -> DataFrame:
    """Forecast conversions per campaign from raw offers, before any results arrive.

    Downsampling non-buyers for training inflates the model's odds by the inverse of the sampling
    fraction, so they are recalibrated first. Offers without an amount cannot be scored.
    """
    positive_weight = F.col("probability") / SAMPLE_FRACTIONS[1]
    calibrated = positive_weight / (
        positive_weight + (1 - F.col("probability")) / SAMPLE_FRACTIONS[0]
    )
    return (
        model.score(normalize_locations(offers))
        .groupBy("campaign")
        .agg(
            offer_count(),
            F.count("probability").alias("scored_offers"),
            F.sum(calibrated).alias("expected_conversions"),
            F.avg(calibrated).alias("expected_rate"),
        )
    )


def build_feature_table(
    offers: DataFrame,
    stages_path: str,
    table_path: str,
    kept: Sequence[str] = ("customer",),
) -> None:
    """Apply saved feature stages to raw offers, without refitting, and write the result."""
    features_df = FeatureStages.load(offers.sparkSession, stages_path).tabulate(offers)
    scaled_spend = F.col("scaled_numbers")[0].alias("scaled_spend")
    columns = [*kept, SPEND, SPEND_BIN, "known_categories", scaled_spend, FEATURES]
    write_table(features_df.select(columns), table_path)
