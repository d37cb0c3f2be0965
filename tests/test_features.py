"""Compare feature vectors with a pure Python reference encoder."""

import math
from collections import Counter

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from offermill.ml.features import FEATURES, FeatureStages
from offermill.ml.profiles import FeatureSet, count_profiles
from offermill.operators import joins
from offermill.operators.feeds import cast_money
from offermill.queries.features import assemble_and_scale, feature_stages_reuse
from offermill.queries.inputs import load, load_history, load_tagged_offers
from offermill.schemas import CATEGORY_COLUMNS
from tests.shop import write_tables
from tests.support import assert_same_rows


class ReferenceEncoder:
    def __init__(self, history, binned):
        rows = collect_rows_with_spend(history)
        amounts = sorted(row.previous_spend for row in rows)
        self.cuts = {
            amounts[math.ceil(k * len(amounts) / 5) - 1] for k in range(1, 5) if amounts
        }
        self.binned = binned
        counts = [Counter(column) for column in zip(*map(self.categories, rows))]
        self.known = [
            sorted(c.keys() - {None}, key=lambda value: (-c[value], value))
            for c in counts
        ]
        self.ranges = [
            (min(values), max(values)) for values in zip(*map(self.unscaled, rows))
        ]

    def bin(self, row):
        return sum(boundary <= row.previous_spend for boundary in self.cuts)

    def categories(self, row):
        values = [
            *([self.bin(row)] if self.binned else []),
            *(row[c] for c in CATEGORY_COLUMNS),
        ]
        return [None if value is None else str(value) for value in values]

    def known_categories(self, row):
        return sum(
            [value in vocab for value, vocab in zip(self.categories(row), self.known)][
                -6:
            ]
        )

    def unscaled(self, row):
        pairs = zip(self.categories(row), self.known)
        return [
            int(row.previous_spend),
            *(value == category for value, vocab in pairs for category in vocab),
        ]

    def vector(self, row):
        return [
            (value - low) / (high - low) if high > low else 0.5
            for value, (low, high) in zip(self.unscaled(row), self.ranges)
        ]


def collect_rows_with_spend(offers):
    return cast_money(offers).filter("previous_spend IS NOT NULL").collect()


@pytest.fixture(scope="module")
def constant_dir(tmp_path_factory):
    """Write a dataset whose history has constant spend and channel, and some all-null columns."""
    tables = {
        "campaign_history": [
            (1, None, 8, None, None, location, None, "Web", None, 0, 0)
            for location in ("", None)
        ],
        "offer_stream": [(2, None, 99.0, 1, 0, "", 1, "App", 5, 0, 0.0, 1)],
        "web_offers": [(3, None, 7.4, None, 0, "Urban", 1, "Web", 5, None)],
    }
    return write_tables(tmp_path_factory.mktemp("constant"), tables)


@pytest.fixture(params=["odd_dir", "constant_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_live_offers_are_scaled_with_ranges_fitted_on_history(spark, data_dir):
    encoder = ReferenceEncoder(load_history(spark, data_dir), binned=False)
    expected = [
        (
            row.customer,
            row.previous_spend,
            encoder.vector(row)[0],
            encoder.vector(row)[1:],
        )
        for row in collect_rows_with_spend(load(spark, data_dir, "offer_stream"))
    ]
    assert_same_rows(assemble_and_scale(spark, data_dir), expected)


def test_saved_stages_build_feature_table(spark, data_dir):
    encoder = ReferenceEncoder(load_history(spark, data_dir), binned=True)
    expected = [
        (
            *(row.feed, row.customer, row.previous_spend),
            *(encoder.bin(row), encoder.known_categories(row)),
            *(encoder.vector(row)[0], encoder.vector(row)),
        )
        for row in collect_rows_with_spend(load_tagged_offers(spark, data_dir))
    ]
    assert_same_rows(feature_stages_reuse(spark, data_dir), expected)


def test_model_input_vectors_match_feature_table(spark, odd_dir):
    history = load_history(spark, odd_dir).filter("previous_spend IS NOT NULL")
    stages = FeatureStages.fit(count_profiles(history))
    assert_same_rows(
        stages.transform(history).select(*history.columns, vector_to_array(FEATURES)),
        stages.tabulate(history).select(*history.columns, FEATURES),
    )


def test_vocabulary_above_broadcast_threshold_indexes_every_category(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    features = FeatureSet(numeric=(), categorical=("note",))
    notes = spark.range(250_000).withColumn("note", F.format_string("%06d", "id"))
    stages = FeatureStages.fit(count_profiles(notes, features=features), features)
    rows = stages.transform(notes.filter("id % 50000 = 49999")).collect()
    assert len(rows) == 5
    assert all(
        (row.features.size, *row.features.indices) == (250_000, row.id) for row in rows
    )


def test_feature_table_retains_offers_when_historical_spend_is_all_null(
    spark, tmp_path
):
    tables = {
        "campaign_history": [(1, None, None, 0, 1, "Urban", 0, "Web", 5, 0, 0)],
        "offer_stream": [(2, None, 9.0, 0, 1, "Urban", 0, "Web", 5, 0, 0.0, 1)],
        "web_offers": [(3, None, 7.4, 0, 1, "Urban", 0, "Web", 5, None)],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_same_rows(
        feature_stages_reuse(spark, data_dir), [("web", 3, 7, 0, 0, None, [None])]
    )
    assert assemble_and_scale(spark, data_dir).isEmpty()
