"""Tests for random splits and class balancing."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from offermill.operators.sampling import split_rows, with_value_keys
from offermill.queries.features import class_balance, train_test_split
from offermill.queries.inputs import load_history
from tests.support import assert_same_rows


def assert_stratified_share(rows, is_sampled, fraction):
    """Assert the sampling fraction holds overall and within each outcome, campaign and channel."""
    strata = defaultdict(list)
    for row in rows:
        strata["all"].append(is_sampled(row))
        for column in ("conversion", "campaign", "channel"):
            strata[column, row[column]].append(is_sampled(row))
    for flags in strata.values():
        assert abs(sum(flags) - fraction * len(flags)) <= 2 * math.sqrt(len(flags))


def test_split_includes_each_labelled_row_once(spark, odd_dir):
    labelled_df = load_history(spark, odd_dir).filter("conversion IN (0, 1)")
    assert_same_rows(train_test_split(spark, odd_dir).drop("side"), labelled_df)


def test_split_assigns_seventy_percent_to_training(spark, medium_dir):
    rows = train_test_split(spark, medium_dir).collect()
    assert {row.side for row in rows} == {"train", "validation"}
    assert_stratified_share(rows, lambda row: row.side == "train", 0.7)


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark, odd_dir):
    history = load_history(spark, odd_dir)
    split_df = split_rows(history)
    assert_same_rows(
        split_rows(history.repartition(5).sortWithinPartitions("channel")), split_df
    )
    assert split_rows(history, seed=1).exceptAll(split_df).count() > 1000


def test_value_keys_are_stable_across_table_rewrites(spark, odd_dir, tmp_path):
    history = load_history(spark, odd_dir)
    history.repartition(3).write.parquet(f"{tmp_path}/copy")
    copy_df = spark.read.parquet(f"{tmp_path}/copy")
    assert_same_rows(
        split_rows(with_value_keys(copy_df)), split_rows(with_value_keys(history))
    )


def test_split_is_independent_of_selected_columns(spark, odd_dir):
    history = load_history(spark, odd_dir)
    projected_split_df = split_rows(history.select("customer"))
    assert_same_rows(projected_split_df, split_rows(history).select("customer", "side"))


def test_duplicate_rows_are_sampled_independently(spark):
    duplicates_df = spark.range(40_000).select(F.lit(1).alias("conversion"))
    assert (
        abs(split_rows(duplicates_df).filter("side = 'train'").count() - 28_000) < 400
    )


def test_balancing_keeps_all_positives_half_of_negatives_and_no_invalid_labels(
    spark, odd_dir
):
    balanced_df = class_balance(spark, odd_dir)
    assert_same_rows(balanced_df.drop("kept"), load_history(spark, odd_dir))
    rows = balanced_df.collect()
    assert all(row.kept is (row.conversion == 1) for row in rows if row.conversion != 0)
    assert_stratified_share(
        [row for row in rows if row.conversion == 0], lambda row: row.kept, 0.5
    )
