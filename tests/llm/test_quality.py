"""Tests for the Bradley-Terry quality ranker: weights, quantile cutoffs and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest

from offermill.llm.quality import (
    QualityRanker,
    classify_by_quantile,
    fit_bradley_terry,
    estimate_low_quality_fraction,
    build_preference_pairs,
    strength_quantile,
)
from offermill.llm.queries import document_quality
from offermill.session import create_small_dataframe
from tests.llm.corpus import documents, random_words, read_table_rows
from tests.support import pairwise_auc

LABELS_SCHEMA = "doc_id long, quality int"


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2_000, 3))
    true_weights = np.array([2.0, -1.0, 0.0])
    pairs = rng.integers(0, 2_000, (50_000, 2))
    margins = (features[pairs[:, 0]] - features[pairs[:, 1]]) @ true_weights
    first_wins = rng.random(len(pairs)) < 1 / (1 + np.exp(-margins))
    preference_pairs = np.where(first_wins[:, None], pairs, pairs[:, ::-1])
    assert fit_bradley_terry(features, preference_pairs) == pytest.approx(
        true_weights, abs=0.1
    )


def test_pairs_prefer_high_quality_and_respect_max_training_rows(spark):
    rows = [(doc_id, doc_id % 2) for doc_id in range(100)] + [
        (200, None),
        (201, 7),
        (None, 1),
    ]
    pairs = build_preference_pairs(
        create_small_dataframe(spark, rows, LABELS_SCHEMA), max_training_rows=10
    ).collect()
    assert pairs and all(
        better_id % 2 == 1 and worse_id % 2 == 0 for better_id, worse_id in pairs
    )
    assert len(np.unique(pairs)) <= 10 and np.max(pairs) < 100


@pytest.mark.parametrize(
    "share, cut", [(0, 0.0), (0.2, 1.5), (0.5, 1.5), (0.8, 5.0), (1, 9.0)]
)
def test_quantile_cutoff_does_not_split_tied_strengths(spark, share, cut):
    ranked_df = create_small_dataframe(
        spark, [(1.0,), (2.0,), (2.0,), (2.0,), (8.0,)], "strength double"
    )
    assert strength_quantile(ranked_df, share) == cut


def test_low_quality_fraction_reflects_corpus_not_label_distribution(spark):
    ranked_df = spark.range(100).selectExpr(
        "id AS doc_id", "double(id) AS strength", "'x' AS score"
    )
    labels_df = create_small_dataframe(
        spark, [(3, 0), (9, 0), (10, 1), (80, 1), (50, None)], LABELS_SCHEMA
    )
    assert estimate_low_quality_fraction(ranked_df, labels_df) == 0.1
    predictions = classify_by_quantile(ranked_df, 0.1).orderBy("doc_id").collect()
    assert [row.predicted for row in predictions] == [0] * 10 + [1] * 90


def test_ranker_scores_edge_case_texts_and_does_not_truncate_long_text(spark):
    rng = random.Random(0)
    high_quality_texts = [" ".join(random_words(rng, 50)) for _ in range(10)]
    low_quality_texts = [" ".join(random_words(rng, 2) * 25) for _ in range(10)]
    long_text = " ".join(random_words(rng, 100_000))
    texts = [
        *high_quality_texts,
        *low_quality_texts,
        None,
        "",
        " \n",
        long_text,
        long_text + " buy now" * 300_000,
    ]
    docs_df = documents(spark, texts).selectExpr("*", "0 AS strength", "0 AS features")
    pairs = [(doc_id, doc_id + 10) for doc_id in range(10)] + [
        (0, 10),
        (None, 1),
        (1, 999),
    ]
    ranker = QualityRanker.fit(
        docs_df, create_small_dataframe(spark, pairs, "better_id long, worse_id long")
    )
    strengths = [
        row.strength for row in ranker.rank(docs_df).select("strength").collect()
    ]
    assert min(strengths[:10]) > max(strengths[10:20])
    assert strengths[20:23] == [0, 0, 0]
    assert strengths[23] > strengths[24]


def test_rejects_nothing_when_preferences_or_input_are_empty(spark):
    docs_df = documents(spark, ["a", "b"])
    labels_df = create_small_dataframe(spark, [(0, 1)], LABELS_SCHEMA)
    ranked_df = QualityRanker.fit(docs_df, build_preference_pairs(labels_df)).rank(
        docs_df
    )
    predictions_df = classify_by_quantile(
        ranked_df, estimate_low_quality_fraction(ranked_df, labels_df)
    )
    assert [row.predicted for row in predictions_df.collect()] == [1, 1]
    assert classify_by_quantile(ranked_df.limit(0), 0.5).count() == 0


def test_held_out_accuracy(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    results = document_quality(spark, medium_dir).collect()
    assert len(results) == len(read_table_rows(medium_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in results
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in results
    )
    test_set = [
        (row, labels[row.doc_id])
        for row in results
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted == label for row, label in test_set]) > 0.96
    assert pairwise_auc((row.score, label) for row, label in test_set) > 0.98
