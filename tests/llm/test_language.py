"""Tests for language identification: network gradients, edge cases and held-out accuracy."""

import dataclasses
import random
import zlib

import numpy as np
import pytest

from offermill.llm.byte_network import ByteNetwork, NetworkSettings
from offermill.llm.language import LanguageIdentifier
from offermill.llm.queries import document_languages
from offermill.session import create_small_dataframe
from tests.llm.corpus import documents, read_table_rows
from tests.support import assert_same_rows

# Two synthetic languages for the tests.
SYLLABLES = {"ka": ["ka", "ki", "ko", "ta", " "], "lü": ["lü", "men", "sch", "ör", " "]}
FAST_TRAINING_SETTINGS = NetworkSettings(steps=60)


def generate_text(language: str, num_syllables: int, seed: int = 0) -> str:
    return "".join(random.Random(seed).choices(SYLLABLES[language], k=num_syllables))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(lang, 80, seed), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [(None, "xx"), ("", "xx"), ("123", "xx"), ("kakiko", None), rows[0]]
    return create_small_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(labelled, settings=FAST_TRAINING_SETTINGS)


def test_gradients_match_finite_differences_of_batched_forward_pass():
    rng = np.random.default_rng(0)
    params = [rng.normal(size=shape) for shape in [(3, 256, 4), (4, 3), (3,)]]
    network = ByteNetwork(*params, window_bytes=8)
    windows = rng.integers(0, 256, (6, 8), np.uint8)
    labels = rng.integers(0, 3, 6)

    def compute_loss() -> float:
        return -np.log(
            dataclasses.replace(network).classify(windows)[range(6), labels]
        ).mean()

    for param, gradient in zip(params, network.gradients(windows, labels)):
        for i in np.argsort(-np.abs(gradient), axis=None)[:3]:
            base_loss = compute_loss()
            param.flat[i] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[i], rel=1e-3
            )


def test_texts_without_letters_are_undetermined(spark, identifier):
    texts = [None, "", " \n", "12 + 3 = 15!", "kaki", "lümen", "lümen"]
    results = identifier.identify(
        documents(spark, texts).selectExpr("*", "'x' AS score")
    ).collect()
    assert identifier.languages == ["ka", "lü"]
    assert [row.lang_pred for row in results] == ["und"] * 4 + ["ka", "lü", "lü"]
    assert [row.score for row in results[:4]] == [0] * 4
    assert all(0.5 < row.score <= 1 for row in results[4:])


def test_long_text_is_classified_without_truncation(spark, identifier):
    text = generate_text("ka", 300_000) + generate_text("lü", 900_000)
    result = identifier.identify(documents(spark, [text])).drop("text").first()
    assert result.lang_pred == "lü"
    assert 0.7 < result.score < 0.9


def test_filtering_leaves_accepted_rows_unchanged(spark, identifier):
    docs_df = documents(spark, ["kakiko", "lümen", "42", None]).selectExpr(
        "*", "7 score", "8 `a.b`"
    )
    assert_same_rows(
        identifier.keep_identified(docs_df), [(0, "kakiko", 7, 8), (1, "lümen", 7, 8)]
    )
    assert_same_rows(identifier.keep_identified(docs_df, ["lü"]), [(1, "lümen", 7, 8)])
    assert identifier.keep_identified(docs_df.limit(0)).count() == 0


def test_model_does_not_depend_on_partitioning(labelled, identifier):
    retrained = LanguageIdentifier.fit(
        labelled.repartition(5), settings=FAST_TRAINING_SETTINGS
    )
    assert np.array_equal(retrained.network.filters, identifier.network.filters)


def test_model_trained_without_labels_predicts_undetermined(spark, labelled):
    result_df = LanguageIdentifier.fit(labelled.limit(0)).identify(
        documents(spark, ["kaki"])
    )
    assert_same_rows(result_df, [(0, "kaki", "und", 0.0)])


def test_held_out_accuracy(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    results = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in results
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in results if row.held_out]
        )
        > 0.97
    )
