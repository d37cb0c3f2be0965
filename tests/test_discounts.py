"""Compare the discount drill-down with a pure Python reference implementation."""

from fractions import Fraction

import pytest

from offermill.operators.discounts import ATTRIBUTES, drill_down
from offermill.queries.discounts import discount_drill_down
from offermill.queries.inputs import load_history
from offermill.session import create_small_dataframe
from tests.support import assert_same_rows


def split_by_discount(rows):
    low = [row.conversion == 1 for row in rows if row.campaign < 15]
    high = [row.conversion == 1 for row in rows if row.campaign >= 15]
    return low, high


def conversion_rate_gap(rows):
    low, high = split_by_discount(rows)
    return Fraction(sum(low), len(low)) - Fraction(sum(high), len(high))


def compute_expected_steps(history):
    rows = [
        row
        for row in history
        if row.campaign is not None and row.conversion is not None
    ]
    total_rows = len(rows)
    remaining_attributes = sorted(ATTRIBUTES)
    condition = (None, None)
    for step in range(len(ATTRIBUTES) + 1):
        rates = [
            sum(group) / len(group) if group else None
            for group in split_by_discount(rows)
        ]
        yield step, *condition, *map(len, split_by_discount(rows)), *rates
        best_segment = rows
        for attribute in remaining_attributes:
            for value in sorted({row[attribute] for row in rows} - {None}, key=str):
                segment = [row for row in rows if row[attribute] == value]
                eligible = (
                    100 * len(segment) >= total_rows
                    and min(map(len, split_by_discount(segment))) >= 30
                )
                if eligible and conversion_rate_gap(segment) > conversion_rate_gap(
                    best_segment
                ):
                    best_segment = segment
                    condition = (attribute, str(value))
        if best_segment is rows:
            return
        rows = best_segment
        remaining_attributes.remove(condition[0])


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_drill_down_matches_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = compute_expected_steps(load_history(spark, data_dir).collect())
    assert_same_rows(discount_drill_down(spark, data_dir), expected)


def test_tied_gaps_select_first_segment_despite_floating_point_error(spark):
    # As doubles, 0.3 - 0.1 is less than 0.4 - 0.2.
    conversions = {
        ("A", 5): 12,
        ("A", 20): 4,
        ("B", 5): 16,
        ("B", 20): 8,
        ("C", 5): 0,
        ("C", 20): 0,
    }
    rows = [
        (*key, int(n < count), 0)
        for key, count in conversions.items()
        for n in range(40)
    ]
    offers = create_small_dataframe(
        spark, rows, "channel string, campaign int, conversion int, spend long"
    )
    assert [step.segment for step in drill_down(offers, ["channel"]).collect()] == [
        None,
        "A",
    ]
