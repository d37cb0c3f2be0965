"""Training, validating and tuning the purchase model."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.measures import is_labelled
from offermill.ml.bagging import build_weighted_examples, fit_forests
from offermill.ml.evaluation import prepare_labelled_scores, prediction_auc
from offermill.ml.features import FEATURES, FeatureStages
from offermill.ml.model import LARGE_FOREST, SMALL_FOREST, ForestSettings, PurchaseModel
from offermill.ml.profiles import ALL_FEATURES, FeatureSet, count_profiles
from offermill.operators.sampling import (
    SAMPLE_FRACTIONS,
    ROW_KEY,
    SEED,
    TRAIN_FRACTION,
    fold_number,
    in_balanced_sample,
    is_training_row,
    with_row_keys,
)
from offermill.session import run_concurrently, create_small_dataframe
from offermill.sources.workspace import checkpoint_to_parquet

log = logging.getLogger(__name__)

LABEL = "conversion"
SEARCH_GRID = tuple(
    ForestSettings(trees, depth, 10) for trees in (25, 30) for depth in (5, 10)
)
# For small inputs, a single fit on one row per offer is faster than a fit per tree on weighted rows.
MAX_EXPANDED_OFFERS = 500_000

_EXAMPLES_PER_CHUNK = 2_000
_EXAMPLES_PER_TASK = 500_000
_MIN_TASKS = 8
# Declaring both classes saves a pass over the data and works even when only one class is present.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class ValidationMetrics(NamedTuple):
    """ROC AUC from probabilities, and from predicted labels (the latter to two decimals)."""

    auc_score: float | None
    auc_label: float | None


@dataclass(frozen=True)
class SamplingSettings:
    """The training fraction, per-label sampling fractions for the training set, and random seed."""

    train_share: float = TRAIN_FRACTION
    keep_shares: Mapping[int, float] = field(default_factory=SAMPLE_FRACTIONS.copy)
    seed: int = SEED

    def is_kept(self) -> Column:
        """Return whether a keyed row is in the class-balanced sample."""
        return in_balanced_sample(self.keep_shares, self.seed)

    def side(self) -> Column:
        """Return a keyed row's split: 'validation', 'train', or 'dropped' by class balancing."""
        is_validation = ~is_training_row(self.train_share, self.seed)
        return (
            F.when(is_validation, "validation")
            .when(self.is_kept(), "train")
            .otherwise("dropped")
        )


def filter_usable_offers(
    history: DataFrame, *extra_cols: str, features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Select ``extra_cols``, features and label from labelled rows with complete features."""
    usable = history.filter(is_labelled() & features.is_complete())
    return usable.select(*extra_cols, *features.columns, LABEL)


def assign_splits(
    history: DataFrame,
    *extra_cols: str,
    features: FeatureSet = ALL_FEATURES,
    sampling: SamplingSettings = SamplingSettings(),
) -> DataFrame:
    """Return usable offers with their split (``side``), which is independent of the selected columns."""
    usable = filter_usable_offers(
        with_row_keys(history), ROW_KEY, *extra_cols, features=features
    )
    return usable.withColumn("side", sampling.side()).drop(ROW_KEY)


@dataclass(frozen=True)
class Holdout:
    """A train/validation split of labelled profiles that several models can share."""

    profiles: DataFrame
    features: FeatureSet = ALL_FEATURES
    seed: int = SEED

    @classmethod
    def draw(
        cls,
        history: DataFrame,
        features: FeatureSet = ALL_FEATURES,
        sampling: SamplingSettings = SamplingSettings(),
    ) -> "Holdout":
        """Split the usable rows of the curated table and balance the training classes."""
        split_offers = assign_splits(history, features=features, sampling=sampling)
        return cls(
            count_profiles(split_offers, LABEL, "side", features=features),
            features,
            sampling.seed,
        )

    def side(self, name: str) -> DataFrame:
        """Return the profiles in the given split."""
        return self.profiles.filter(F.col("side") == name).drop("side")

    def sizes(self) -> dict[str, int]:
        """Return the number of offers in each split."""
        return {"train": 0, "dropped": 0, "validation": 0} | _count_offers_by(
            self.profiles, "side"
        )

    def train(
        self, settings: ForestSettings, features: FeatureSet | None = None
    ) -> PurchaseModel:
        """Fit a model on the training split, optionally with a subset of the holdout's features."""
        return train_models(
            self.side("train"), [settings], self.seed, features or self.features
        )[0]

    def validate(self, model: PurchaseModel) -> ValidationMetrics:
        """Evaluate a model on the validation split."""
        return validate(model, self.side("validation"))


def train_models(
    profiles: DataFrame,
    settings: Sequence[ForestSettings],
    seed: int = SEED,
    features: FeatureSet = ALL_FEATURES,
    unfold_up_to: int = MAX_EXPANDED_OFFERS,
) -> list[PurchaseModel]:
    """Fit the feature stages once on labelled profiles, then one forest per entry in ``settings``.

    Inputs of up to ``unfold_up_to`` offers are expanded to one example per offer; larger inputs use
    weighted examples. Both paths use all offers, and each tree's bootstrap samples them independently.
    """
    stages = FeatureStages.fit(profiles, features)
    if stages.is_empty:
        log.warning(
            "no rows to train on: the model will be undecided about every offer"
        )
        return [PurchaseModel(stages, None) for _ in settings]
    if stages.statistics.offers > unfold_up_to:
        return _train_on_counts(profiles, stages, settings, seed)
    examples = build_training_examples(profiles, stages)

    def fit(setting: ForestSettings) -> PurchaseModel:
        # Copying drops the training summary, which would serialize the session into every scoring task.
        return PurchaseModel(
            stages, _build_classifier(setting, seed).fit(examples).copy()
        )

    try:
        examples.persist()
        return run_concurrently(profiles.sparkSession, fit, settings)
    finally:
        examples.unpersist()


def build_training_examples(profiles: DataFrame, stages: FeatureStages) -> DataFrame:
    """Expand profiles into one labelled feature vector per offer, regardless of input size.

    Identical offers are shuffled as small chunks, each encoded once and exploded within its task.
    Partitioning depends only on the data, so the same seed produces the same forest on any cluster.
    """
    chunk_key = [*stages.features.columns, LABEL, "first", "offers"]
    chunk_offsets = F.sequence(
        F.lit(0), F.col("offers") - 1, F.lit(_EXAMPLES_PER_CHUNK)
    )
    chunks = profiles.withColumn("first", F.explode(chunk_offsets)).select(chunk_key)
    num_partitions = max(_MIN_TASKS, stages.statistics.offers // _EXAMPLES_PER_TASK)
    chunk_size = F.least(F.col("offers") - F.col("first"), F.lit(_EXAMPLES_PER_CHUNK))
    return (
        stages.transform(chunks.repartition(num_partitions, *chunk_key))
        .sortWithinPartitions(chunk_key)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select(FEATURES, F.col(LABEL).alias(LABEL, metadata=_BINARY_LABEL_METADATA))
    )


def train_on_all(
    history: DataFrame,
    settings: ForestSettings,
    features: FeatureSet = ALL_FEATURES,
    sampling: SamplingSettings = SamplingSettings(),
) -> PurchaseModel:
    """Fit on a class-balanced sample of all usable rows, with no validation split."""
    balanced = filter_usable_offers(
        with_row_keys(history).filter(sampling.is_kept()), features=features
    )
    profiles = count_profiles(balanced, LABEL, features=features)
    return train_models(profiles, [settings], sampling.seed, features)[0]


def validate(model: PurchaseModel, profiles: DataFrame) -> ValidationMetrics:
    """Evaluate a model on labelled profiles."""
    # Drop columns the model does not use so that profiles with identical inputs can be merged.
    unused_cols = set(profiles.columns) - {*model.inputs.columns, LABEL, "offers"}
    merged = model.merge_alike(profiles.drop(*unused_cols))
    return compute_validation_metrics(model.score_each(merged), F.col("offers"))


def compute_validation_metrics(scored: DataFrame, weight: Column) -> ValidationMetrics:
    """Evaluate scored rows that each represent ``weight`` offers; both AUCs require both classes."""
    score_counts = checkpoint_to_parquet(
        scored.groupBy("probability", LABEL).agg(F.sum(weight).alias("offers"))
    )
    labelled = prepare_labelled_scores(score_counts, "probability", "offers")
    label_auc = prediction_auc(labelled, by=[]).first().auc_reported
    if label_auc is None:
        return ValidationMetrics(None, None)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=LABEL, weightCol="offers", numBins=0
    )
    return ValidationMetrics(evaluator.evaluate(labelled), float(label_auc))


def compare_settings(
    holdout: Holdout, settings: Sequence[ForestSettings] = (SMALL_FOREST, LARGE_FOREST)
) -> DataFrame:
    """Train and evaluate each forest on the same split, returning one row of metrics per forest."""
    spark = holdout.profiles.sparkSession
    sizes = holdout.sizes()
    counts = (sum(sizes.values()), sizes["train"], sizes["validation"])
    models = train_models(
        holdout.side("train"), settings, holdout.seed, holdout.features
    )
    results = run_concurrently(spark, holdout.validate, models)
    return create_small_dataframe(
        spark,
        [(*setting, *counts, *result) for setting, result in zip(settings, results)],
        "num_trees int, max_depth int, max_bins int, usable_rows bigint, train_rows bigint, "
        "validation_rows bigint, auc_score double, auc_label double",
    )


def ablate_features(
    holdout: Holdout, settings: ForestSettings = SMALL_FOREST
) -> DataFrame:
    """Return the validation AUC with all features, and the AUC loss when each one is ``left_out``."""
    spark = holdout.profiles.sparkSession
    sizes = holdout.sizes()
    counts = (sum(sizes.values()), sizes["train"], sizes["validation"])
    feature_sets = {"none": holdout.features}
    feature_sets |= {
        column: holdout.features.without(column) for column in holdout.features.columns
    }

    def compute_auc(features: FeatureSet) -> float | None:
        return holdout.validate(holdout.train(settings, features)).auc_score

    aucs = run_concurrently(spark, compute_auc, feature_sets.values())
    return create_small_dataframe(
        spark,
        [(left_out, *counts, auc) for left_out, auc in zip(feature_sets, aucs)],
        "left_out string, usable_rows long, train_rows long, validation_rows long, auc double",
    ).withColumn("auc_loss", F.lit(aucs[0]).cast("double") - F.col("auc"))


def search_settings(
    history: DataFrame,
    grid: Sequence[ForestSettings] = SEARCH_GRID,
    num_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate every setting on the same folds, and mark the best as ``chosen``.

    ``CrossValidator`` would refit the features for every setting, and cannot balance the training
    folds while leaving the validation fold intact. Ties are broken by lower depth, then fewer trees.
    """
    spark = history.sparkSession
    offers_with_folds = filter_usable_offers(
        with_row_keys(history), ROW_KEY
    ).withColumns(
        {"fold": fold_number(num_folds, seed), "kept": in_balanced_sample(seed=seed)}
    )
    profiles = count_profiles(offers_with_folds, LABEL, "fold", "kept")
    sizes = _count_offers_by(profiles, "fold")

    def evaluate_fold(fold: int) -> list[float | None]:
        validation = profiles.filter(F.col("fold") == fold).drop("kept")
        models = train_models(
            profiles.filter((F.col("fold") != fold) & F.col("kept")), grid, seed
        )
        return run_concurrently(
            spark, lambda model: validate(model, validation).auc_score, models
        )

    aucs = dict(
        zip(grid, zip(*run_concurrently(spark, evaluate_fold, range(1, num_folds + 1))))
    )

    def ranking_key(setting: ForestSettings) -> tuple:
        valid_aucs = [auc for auc in aucs[setting] if auc is not None]
        return (
            -fmean(valid_aucs or [0]),
            setting.max_depth,
            setting.num_trees,
            setting.max_bins,
        )

    best_setting = min(grid, key=ranking_key)
    return create_small_dataframe(
        spark,
        [
            (
                *setting,
                fold,
                sum(sizes.values()),
                sizes.get(fold, 0),
                auc,
                setting == best_setting,
            )
            for setting in grid
            for fold, auc in enumerate(aucs[setting], start=1)
        ],
        "num_trees int, max_depth int, max_bins int, fold int, usable_rows bigint, "
        "fold_rows bigint, auc double, chosen boolean",
    )


def _train_on_counts(
    profiles: DataFrame,
    stages: FeatureStages,
    settings: Sequence[ForestSettings],
    seed: int,
) -> list[PurchaseModel]:
    models = {}
    for max_bins in {setting.max_bins for setting in settings}:
        batch = [setting for setting in settings if setting.max_bins == max_bins]
        binned_stages, max_trees = stages.banded(profiles, max_bins), max(
            setting.num_trees for setting in batch
        )
        examples = build_weighted_examples(
            profiles, binned_stages, LABEL, max_trees, seed
        )
        labelled = examples.withMetadata(LABEL, _BINARY_LABEL_METADATA)
        forests = fit_forests(
            labelled, [_build_classifier(setting, seed) for setting in batch]
        )
        models.update(
            zip(batch, (PurchaseModel(binned_stages, forest) for forest in forests))
        )
    return [models[setting] for setting in settings]


def _count_offers_by(profiles: DataFrame, column: str) -> dict:
    return dict(profiles.groupBy(column).sum("offers").collect())


def _build_classifier(settings: ForestSettings, seed: int) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL,
        probabilityCol="_class_probabilities",
        rawPredictionCol="_class_votes",
        predictionCol="_likeliest_class",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=-1,
    )
