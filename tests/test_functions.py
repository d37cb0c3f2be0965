"""Tests for column expressions: money, CSV parsing, high-precision ratios and random sampling."""

import math
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from offermill.functions.draws import (
    build_poisson_cdf_tables,
    uniform,
    with_poisson_draw,
)
from offermill.functions.money import average_money, to_money
from offermill.functions.parsing import parse_field, split_fields
from offermill.functions.ratios import ratio_exceeds
from offermill.operators.feeds import cast_money
from offermill.schemas import MONEY_TYPE
from offermill.session import create_small_dataframe


def evaluate(spark, expression, values, value_type):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {value_type}"
    )
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def test_to_money_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    expected = {
        10.49: 10,
        10.5: 11,
        -10.5: -11,
        0.49999999999999994: 0,
        9_999_999_999.49: 9_999_999_999,
        9_999_999_999.5: None,
        -math.inf: None,
        math.nan: None,
        None: None,
    }
    assert evaluate(spark, to_money, expected, "double") == list(expected.values())


def test_to_money_matches_decimal_cast(spark):
    amount = (F.col("id") - 100_000) * F.pow(10, F.col("id") % 11 - 4) / 2
    is_mismatch = ~to_money(amount).eqNullSafe(amount.try_cast(MONEY_TYPE))
    assert spark.range(200_000).filter(is_mismatch).count() == 0


def test_cast_money_supports_custom_decimal_scale(spark):
    df = create_small_dataframe(
        spark, [(10.495, "2.005")], "spend double, previous_spend string"
    )
    assert cast_money(df, money=DecimalType(12, 2)).first() == (
        Decimal("10.50"),
        Decimal("2.01"),
    )


def test_average_money_rounds_half_away_from_zero(spark):
    amounts = [Decimal(-1), *[Decimal(0)] * 31, None]
    assert evaluate(spark, average_money, amounts, "decimal(10,0)") == [
        Decimal("-0.0313")
    ]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            IntegerType(),
            {"+7": 7, "007": 7, "1.0": None, " 1": None, "1\n": None, "٣": None},
        ),
        (
            IntegerType(),
            {"-2147483648": -(2**31), "2147483648": None, "": None, None: None},
        ),
        (
            MONEY_TYPE,
            {"2.5": 3, "-2.5": -3, "25e-1": 3, "2.4999999999999999999": 2, "1,5": None},
        ),
        (
            MONEY_TYPE,
            {"0e50": 0, "1e-99999999": 0, "1e99999999": None, "9999999999.5": None},
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, data_type, expected):
    parsed = evaluate(
        spark, lambda text: parse_field(text, data_type), expected, "string"
    )
    assert parsed == list(expected.values())


def test_split_fields_splits_on_unquoted_commas(spark):
    long_field = 'a \\"long\\", note ' * 20_000
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","",c': ["a,b", "", "c"],
        '"say \\"hi\\"", x ,': ['say "hi"', " x ", ""],
        f'"{long_field}",1': [long_field.replace('\\"', '"'), "1"],
    }
    assert evaluate(spark, split_fields, expected, "string") == list(expected.values())


def test_ratio_exceeds_compares_beyond_double_precision(spark):
    n = 10**12
    df = create_small_dataframe(
        spark, [(n, n + 1, n - 1, n)], "a long, b long, c long, d long"
    )
    assert n / (n + 1) == (n - 1) / n
    assert df.select(ratio_exceeds(("a", "b"), ("c", "d"))).first()[0]


@pytest.mark.parametrize("sep", ["\t", "|", "]", "s", "::", "§"])
def test_split_fields_supports_custom_delimiters(spark, sep):
    lines = [f"a{sep}{sep}b,c", f'"a{sep}b"{sep}c{sep}']
    fields = evaluate(spark, lambda line: split_fields(line, sep), lines, "string")
    assert fields == [["a", "", "b,c"], [f"a{sep}b", "c", ""]]


def test_poisson_cdf_tables_are_accurate_for_small_and_large_means(spark):
    means_df = create_small_dataframe(
        spark, [(1,), (29,), (30,), (30,), (100_000,)], "mean long"
    )
    tables = build_poisson_cdf_tables(means_df, "mean").collect()
    assert len(tables) == 4
    for mean, lower_bound, cdf in tables:
        values = range(lower_bound, lower_bound + len(cdf))
        pmf = [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in values]
        assert cdf == pytest.approx(list(accumulate(pmf)), abs=1e-9)


@pytest.mark.parametrize("mean", [1, 400])
def test_random_draws_have_expected_moments_and_are_uncorrelated(spark, mean):
    cdf_df = build_poisson_cdf_tables(
        create_small_dataframe(spark, [(mean,)], "mean long"), "mean"
    )
    df = cdf_df.withColumn("id", F.explode(F.sequence(F.lit(1), F.lit(100_000))))
    key = F.col("id")
    draws_df = with_poisson_draw(df, "count", uniform(key, 1, "second")).select(
        uniform(key, 1, "first").alias("uniform"),
        ((F.col("count") - mean) / math.sqrt(mean)).alias("poisson"),
    )
    moments_df = draws_df.agg(
        *[moment(name) for name in draws_df.columns for moment in (F.avg, F.variance)],
        F.corr("uniform", "poisson"),
    )
    assert list(moments_df.first()) == pytest.approx([0.5, 1 / 12, 0, 1, 0], abs=0.02)
