import math
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from flowtally.functions.money import round_cents, valid_rate_or_null, usd_sum


def evaluate_column(spark, column, values):
    df = spark.createDataFrame([(value,) for value in values], "x DOUBLE")
    return [row[0] for row in df.select(column).collect()]


def test_round_cents_uses_exact_binary_value(spark):
    values = [1.005, 2.675, 0.125, 0.015, -0.125, -1.005, 0.004, 0.0, None]
    expected = [1.0, 2.67, 0.13, 0.01, -0.13, -1.0, 0.0, 0.0, None]
    assert evaluate_column(spark, round_cents("x"), values) == expected


def test_round_cents_is_exact_near_half_cents_at_any_magnitude(spark):
    rng = Random(1)
    midpoints = [
        (rng.randrange(10**exponent) + 0.5) / 100
        for exponent in range(22)
        for _ in range(300)
    ]
    midpoints += [2.0**46, 2.0**-8, 5e-324]
    values = [
        sign * math.nextafter(midpoint, toward)
        for midpoint in midpoints
        for toward in (0, midpoint, math.inf)
        for sign in (1, -1)
    ]
    expected = [
        float(Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)) for x in values
    ]
    assert evaluate_column(spark, round_cents("x"), values) == expected


def test_only_finite_nonzero_rates_are_valid(spark):
    rates = [2.5, -1.0, 0.0, None, math.nan, math.inf, -math.inf]
    assert evaluate_column(spark, valid_rate_or_null("x"), rates) == [
        2.5,
        -1.0,
        None,
        None,
        None,
        None,
        None,
    ]


def test_usd_sum_is_exact_to_the_cent(spark):
    rng = Random(2)
    cents = [
        rng.randrange(-(10**exponent), 10**exponent)
        for exponent in range(15)
        for _ in range(99)
    ]
    assert evaluate_column(spark, usd_sum("x"), [amount / 100 for amount in cents]) == [
        sum(cents) / 100
    ]


def test_usd_sum_preserves_single_value_at_any_magnitude(spark):
    rng = Random(3)
    values = [
        round(rng.uniform(0, 10**exponent), 2)
        for exponent in range(22)
        for _ in range(99)
    ]
    indexed_df = spark.createDataFrame(enumerate(values), "number BIGINT, x DOUBLE")
    assert dict(indexed_df.groupBy("number").agg(usd_sum("x")).collect()) == dict(
        enumerate(values)
    )


def test_usd_sum_preserves_cents_when_subtracting_large_values(spark):
    pairs_df = spark.createDataFrame([(2e17, 0.01), (0.04, 2e17)], "x DOUBLE, y DOUBLE")
    assert pairs_df.agg(usd_sum("x", minus="y")).first()[0] == 0.03


@pytest.mark.parametrize(
    "values, total",
    [
        ([0.1, 0.2, None], 0.3),
        ([None, None], None),
        ([3e18, 0.01, -3e18], 0.01),
        ([1e60], 1e60),
    ],
)
def test_usd_sum_ignores_nulls_and_handles_large_values(spark, values, total):
    assert evaluate_column(spark, usd_sum("x"), values) == [total]
