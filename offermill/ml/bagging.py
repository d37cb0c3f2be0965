"""Train random forests on aggregated offers, so cost scales with the number of distinct examples.

A tree's bootstrap samples each offer Poisson(1) times, so ``n`` indistinguishable offers are sampled
Poisson(n) times in total. A single example with that weight gives the tree the same statistics.
Spark ML's built-in bootstrap would sample a weighted example as one unit, so the weights are drawn
here and Spark ML fits one tree per set of weights.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.ml.features import FEATURES, FeatureStages
from offermill.ml.profiles import merge_equivalent_profiles
from offermill.session import repartition_across_cores, run_concurrently
from offermill.sources.workspace import checkpoint_to_parquet

_EXAMPLES_PER_TASK = 40_000
_MAX_CONCURRENT_TREES = 8


def build_weighted_examples(
    profiles: DataFrame, stages: FeatureStages, label_column: str, trees: int, seed: int
) -> DataFrame:
    """Return one row per distinct binned feature vector and label, with its count of ``offers``.

    ``weight_0``, ``weight_1`` and so on hold each tree's bootstrap sample count for those offers.
    """

    @F.udf("array<long>", useArrow=False)
    def sample_weights(key: int, num_offers: int) -> list[int]:
        return np.random.default_rng(key % 2**64).poisson(num_offers, trees).tolist()

    features = stages.features
    band_steps = stages.band_steps()
    merged_df = checkpoint_to_parquet(
        merge_equivalent_profiles(
            profiles.select(*features.columns, label_column, "offers"),
            features,
            band_steps,
        )
    )
    key_columns = [*band_steps, *features.categorical, label_column]
    # xxhash64 skips nulls, so without null flags (1, null) and (null, 1) would share a random seed.
    key = F.xxhash64(
        F.lit(seed), *key_columns, *[F.col(name).isNull() for name in key_columns]
    )
    num_partitions = math.ceil(merged_df.count() / _EXAMPLES_PER_TASK)
    weight_columns = [
        F.col("weights")[number].alias(f"weight_{number}") for number in range(trees)
    ]
    examples = checkpoint_to_parquet(
        stages.transform(repartition_across_cores(merged_df, key_columns))
        .select(
            FEATURES,
            label_column,
            "offers",
            key.alias("key"),
            sample_weights(key, "offers").alias("weights"),
        )
        .repartition(num_partitions, "key")
        .sortWithinPartitions("key")
        .select(FEATURES, label_column, "offers", *weight_columns)
    )
    return examples.withMetadata(FEATURES, _build_feature_metadata(stages))


def fit_forests(
    examples: DataFrame, forests: Sequence[RandomForestClassifier]
) -> list[RandomForestClassificationModel]:
    """Fit forests that differ only in tree count and depth on ``build_weighted_examples`` output.

    A tree does not depend on how many follow it, so forests of equal depth share their first trees.
    """
    spark = examples.sparkSession

    def get_tree_keys(forest: RandomForestClassifier) -> list[tuple[int, int]]:
        return [
            (forest.getMaxDepth(), number) for number in range(forest.getNumTrees())
        ]

    forest_by_tree_key = {
        key: forest for forest in forests for key in get_tree_keys(forest)
    }

    def fit_tree_for_key(key: tuple[int, int]) -> DecisionTreeClassificationModel:
        return _fit_tree(examples, forest_by_tree_key[key], number=key[1])

    trees = dict(
        zip(
            forest_by_tree_key,
            run_concurrently(
                spark, fit_tree_for_key, forest_by_tree_key, _MAX_CONCURRENT_TREES
            ),
        )
    )
    return [
        _assemble_forest(spark, forest, [trees[key] for key in get_tree_keys(forest)])
        for forest in forests
    ]


def _build_feature_metadata(stages: FeatureStages) -> dict:
    """Mark indicator features as binary so Spark ML does not infer their values from a sample."""
    attrs = [{"idx": index} for index in range(stages.statistics.width)]
    num_numeric = len(stages.features.numeric)
    attrs_by_type = {"numeric": attrs[:num_numeric], "binary": attrs[num_numeric:]}
    nonempty_groups = {
        attr_type: group for attr_type, group in attrs_by_type.items() if group
    }
    return {"ml_attr": {"attrs": nonempty_groups, "num_attrs": len(attrs)}}


def _fit_tree(
    examples: DataFrame, forest: RandomForestClassifier, number: int
) -> DecisionTreeClassificationModel:
    weight_column = f"weight_{number}"
    overrides = {
        "numTrees": 1,
        "bootstrap": False,
        "weightCol": weight_column,
        "seed": forest.getSeed() + number,
        # Spark ML may allocate a bin to zero, which no band uses.
        "maxBins": forest.getMaxBins() + 1,
        "cacheNodeIds": False,
    }
    if forest.getFeatureSubsetStrategy() == "auto" and forest.getNumTrees() > 1:
        # 'auto' means 'sqrt' for a forest, but a single tree would use all features at each node.
        overrides["featureSubsetStrategy"] = "sqrt"
    sample_df = examples.select(FEATURES, forest.getLabelCol(), weight_column).filter(
        F.col(weight_column) > 0
    )
    return (
        RandomForestClassifier(**_get_explicit_params(forest) | overrides)
        .fit(sample_df)
        .trees[0]
    )


def _assemble_forest(
    spark: SparkSession,
    forest: RandomForestClassifier,
    trees: Sequence[DecisionTreeClassificationModel],
) -> RandomForestClassificationModel:
    """Build a standard forest model from fitted trees. Only the JVM class has this constructor."""
    jvm_package = spark._jvm.org.apache.spark.ml.classification
    gateway = spark.sparkContext._gateway
    java_trees = gateway.new_array(
        jvm_package.DecisionTreeClassificationModel, len(trees)
    )
    for number, tree in enumerate(trees):
        java_trees[number] = tree._java_obj
    shape = trees[0].numFeatures, trees[0].numClasses
    model = RandomForestClassificationModel(
        jvm_package.RandomForestClassificationModel(forest.uid, java_trees, *shape)
    )
    return model.copy(
        {
            model.getParam(name): value
            for name, value in _get_explicit_params(forest).items()
        }
    )


def _get_explicit_params(forest: RandomForestClassifier) -> dict:
    return {
        param.name: forest.getOrDefault(param)
        for param in forest.params
        if forest.isSet(param)
    }
