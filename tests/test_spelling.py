"""Tests for spelling suggestions, checked against a brute-force pairwise comparison."""

import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offermill.operators.spelling import find_spelling_variants
from offermill.session import create_small_dataframe
from tests.support import assert_same_rows

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(prev[j] + (left_char != right_char), prev[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def brute_force_suggestions(counts):
    normalized = {value: value.strip(" ").translate(_LOWER_ASCII) for value in counts}
    for variant, frequency in counts.items():
        candidates = sorted(
            (-count, value) for value, count in counts.items() if count > frequency
        )
        for _, value in candidates:
            if (distance := edit_distance(normalized[variant], normalized[value])) <= 2:
                yield "place", variant, value, frequency, counts[value], distance
                break


def misspell(rng, text, alphabet):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("alphabet", ["ab", "aA :1", "xéÉ́\U0001f3e0\n"])
def test_suggestions_match_brute_force(spark, alphabet):
    # The misspelled values are synthetic.
    rng = random.Random(alphabet)
    words = [
        "".join(rng.choices(alphabet, k=size))
        for size in [0, 3, 6, 9, 12, 12, 25, 40] * 5
    ]
    counts = {misspell(rng, word, alphabet): rng.randint(1, 9) for word in words * 5}
    rows = [(value,) for value in [None, *Counter(counts).elements()]]
    variants_df = find_spelling_variants(
        create_small_dataframe(spark, rows, "place string"), ["place"]
    )
    assert_same_rows(variants_df, brute_force_suggestions(counts))


def test_finds_all_variants_among_thousands_of_similar_values(spark):
    number = F.when(F.col("id") < 10_000, F.col("id")).otherwise(0)
    df = spark.range(10_001).select(
        F.format_string("Pickup point %04d", number).alias("place")
    )
    counts_df = (
        find_spelling_variants(df, ["place"]).groupBy("suggestion", "distance").count()
    )
    assert_same_rows(
        counts_df, [("Pickup point 0000", 1, 4 * 9), ("Pickup point 0000", 2, 6 * 81)]
    )


def test_finds_all_variants_of_long_string(spark):
    # The note and its misspellings are synthetic.
    note = "".join(random.Random(0).choices(string.ascii_lowercase, k=2_000))
    rows = [(note,)] * 2 + [
        (f"{note[:pos]}#{note[pos + 1 :]}",) for pos in range(0, 2_000, 2)
    ]
    variants_df = find_spelling_variants(
        create_small_dataframe(spark, rows, "place string"), ["place"]
    )
    assert_same_rows(
        variants_df.groupBy("suggestion", "distance").count(), [(note, 1, 1_000)]
    )
