"""A trained purchase model: scoring, feature importances and persistence."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermill.ml.evaluation import DECISION_THRESHOLD
from offermill.ml.features import FeatureStages
from offermill.ml.profiles import (
    FeatureSet,
    apply_by_profile,
    merge_equivalent_profiles,
)
from offermill.ml.trees import Leaf, read_leaves
from offermill.operators.feeds import cast_money
from offermill.session import repartition_across_cores
from offermill.sources import folders
from offermill.sources.tables import current_location, new_version

_NEUTRAL_SCORE = 0.5


class ForestSettings(NamedTuple):
    """Random forest hyperparameters."""

    num_trees: int
    max_depth: int
    max_bins: int

    def path_under(self, root: str) -> str:
        """Return the path under ``root`` for models trained with these settings."""
        return f"{root}/forest-{self.num_trees}-{self.max_depth}-{self.max_bins}"


# Standard presets: a fast initial model and the tuned model.
SMALL_FOREST = ForestSettings(num_trees=25, max_depth=5, max_bins=5)
LARGE_FOREST = ForestSettings(num_trees=30, max_depth=10, max_bins=10)


@dataclass(frozen=True)
class PurchaseModel:
    """Fitted feature stages and a random forest. If the training data was empty, ``forest`` is None
    and every offer gets a probability of 0.5.
    """

    features: FeatureStages
    forest: RandomForestClassificationModel | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PurchaseModel":
        """Load the latest version of the model saved under a path."""
        folder = current_location(spark, path)
        features = FeatureStages.load(spark, folder)
        if not folders.exists(spark, f"{folder}/forest"):
            return cls(features, None)
        return cls(features, RandomForestClassificationModel.load(f"{folder}/forest"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the feature stages and forest together as a new version under a path."""
        with new_version(spark, path) as folder:
            self.features.write(folder)
            if self.forest:
                self.forest.save(f"{folder}/forest")

    @property
    def inputs(self) -> FeatureSet:
        """The model's input columns."""
        return self.features.features

    @cached_property
    def leaves(self) -> list[Leaf]:
        """The leaves of all trees."""
        return read_leaves(self.forest) if self.forest else []

    def score_each(self, offers: DataFrame) -> DataFrame:
        """Score rows individually, as streaming requires. Amounts must already be cast to money.

        Adds the bins, ``probability`` and ``prediction``. The last two are null if a numeric
        feature is missing.
        """
        df = self.features.transform(offers)
        probability = F.lit(_NEUTRAL_SCORE)
        if self.forest:
            df = self.forest.transform(df)
            probability = vector_to_array(F.col(self.forest.getProbabilityCol()))[1]
        probability = F.when(self.inputs.is_complete(), probability).alias(
            "probability"
        )
        prediction = (F.col("probability") > DECISION_THRESHOLD).cast("int")
        return df.select(*offers.columns, *self.inputs.binned, probability).withColumn(
            "prediction", prediction
        )

    def score(self, offers: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
        """Round monetary amounts and add the same columns as ``score_each`` using a lookup join.

        The model distinguishes only a few thousand profiles, and each is scored once. Finding them
        takes an extra scan of the offers, unless ``profiles`` is given; it must cover every offer.
        """
        rounded_offers = cast_money(offers)
        known_profiles = None if profiles is None else cast_money(profiles)
        return apply_by_profile(
            rounded_offers, self.inputs, self._steps, self.score_each, known_profiles
        )

    def best_discounts(self, offers: DataFrame) -> DataFrame:
        """Add ``shown_probability``, the known campaign most likely to convert, and its
        probability. Ties go to the smaller discount.
        """
        return apply_by_profile(
            cast_money(offers), self.inputs, self._steps, self._try_campaigns
        )

    def merge_alike(self, profiles: DataFrame) -> DataFrame:
        """Merge profiles whose amounts the model treats as equivalent, summing their ``offers``."""
        return merge_equivalent_profiles(profiles, self.inputs, self._steps).drop(
            *self._steps
        )

    def importances(self) -> dict[str, float]:
        """Return the forest's Gini feature importances, summed by source column."""
        column_importances = dict.fromkeys(self.inputs.columns, 0.0)
        if self.forest:
            slot_importances = self.forest.featureImportances
            for slot, (feature, _) in sorted(
                self.features.describe(self._thresholds).items()
            ):
                column_importances[self.inputs.binned.get(feature, feature)] += float(
                    slot_importances[slot]
                )
        return column_importances

    @cached_property
    def _thresholds(self) -> dict[int, set[float]]:
        """The forest's split thresholds, keyed by vector slot."""
        thresholds = defaultdict(set)
        for split in {split for leaf in self.leaves for split in leaf.path}:
            thresholds[split.slot].add(split.threshold)
        return dict(thresholds)

    @cached_property
    def _steps(self) -> dict[str, Column]:
        return self.features.steps(self._thresholds)

    def _rival_campaigns(self) -> list[int]:
        """Return the campaigns used in splits, plus the smallest of the rest, which all tie."""
        split_slot = F.when(F.col("slot").isin(list(self._thresholds)), F.col("slot"))
        campaign_groups = self.features.categories("campaign").groupBy(split_slot)
        min_campaigns = campaign_groups.agg(F.min(F.col("category").cast("int")))
        return [campaign for _, campaign in min_campaigns.collect()]

    def _try_campaigns(self, profiles: DataFrame) -> DataFrame:
        candidates = F.lit(self._rival_campaigns()).cast("array<int>")
        partition_keys = [*self._steps, *self.inputs.without("campaign").categorical]
        campaigns_to_score = F.array_append(candidates, F.col("campaign"))
        scenarios = profiles.withColumn("campaign", F.explode(campaigns_to_score))
        scenarios = merge_equivalent_profiles(
            scenarios.select(*self.inputs.columns), self.inputs, self._steps
        )
        sort_key = F.struct((-F.col("probability")).alias("loss"), "campaign")
        best_candidate = F.min(
            F.when(F.array_contains(candidates, F.col("campaign")), sort_key)
        )
        return (
            self.score_each(repartition_across_cores(scenarios, partition_keys))
            .withColumn("best", best_candidate.over(Window.partitionBy(partition_keys)))
            .select(
                *profiles.columns,
                F.col("probability").alias("shown_probability"),
                F.col("best.campaign").alias("best_campaign"),
                (-F.col("best.loss")).alias("best_probability"),
            )
        )
