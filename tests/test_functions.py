"""Test column expressions against known values and Python reference implementations."""

import math
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from starcart.functions import money, numbers, text
from starcart.functions.bands import AGE_BANDS, PRICE_BANDS, Bands
from starcart.functions.dates import calendar_attributes
from tests.support import make_df, rows


def evaluate_expression(spark, data_type, build_expr, inputs):
    """Evaluate an expression over column ``x`` and return a dict of each input to its result."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(zip(inputs, (value for (value,) in rows(df, build_expr("x")))))


def test_round_cents_uses_floating_point_half_even_rounding(spark):
    expected = {
        0.125: 0.12,
        0.545: 0.55,
        1.015: 1.01,
        2.675: 2.68,
        -0.125: -0.12,
        None: None,
    }
    assert evaluate_expression(spark, "double", money.round_cents, expected) == expected


def test_line_amounts_match_numpy_rounding(spark):
    rng = np.random.default_rng(1)
    price = rng.integers(-500, 500_000, 20_000) / 1000
    quantity = rng.integers(-2, 30, price.size)
    discount_pct = rng.integers(0, 12_000, price.size) / 100
    gross = (price * quantity).round(2)
    discount = (gross * discount_pct / 100).round(2)

    lines_df = make_df(
        spark, "p double, q long, d double", zip(price, quantity, discount_pct)
    )
    actual = rows(lines_df, *money.line_amounts("p", "q", "d").values())
    assert actual == list(zip(gross, discount, (gross - discount).round(2)))


def test_line_amounts_are_null_for_null_or_non_finite_operands(spark):
    expected = {
        (None, 1, 0.0): (None, None, None),
        (2.0, None, 0.0): (None, None, None),
        (2.0, 1, None): (2.0, None, None),
        (2.0, 1, math.nan): (2.0, None, None),
        (math.inf, 1, 10.0): (None, None, None),
        (1e308, 5, 10.0): (None, None, None),
    }
    lines_df = make_df(spark, "p double, q long, d double", expected)
    assert rows(lines_df, *money.line_amounts("p", "q", "d").values()) == list(
        expected.values()
    )


def test_sums_are_exact_to_the_cent(spark):
    amounts_df = spark.range(100_000, numPartitions=7).select(F.lit(0.1).alias("x"))
    assert rows(amounts_df.agg(money.sum_money("x"))) == [(10_000.0,)]
    assert rows(
        amounts_df.limit(0).agg(money.sum_money("x"), money.total_money("x"))
    ) == [(None, 0.0)]


def test_sum_money_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        make_df(spark, "x double", [(9e13,)] * 2_000).agg(
            money.sum_money("x")
        ).collect()


def test_amounts_too_large_for_cents_are_summed_as_doubles(spark):
    large_amounts_df = make_df(spark, "x double", [(9e16,), (9e16,), (None,)])
    assert rows(large_amounts_df.agg(money.sum_money("x"))) == [(1.8e17,)]


def test_ratios_round_half_away_from_zero(spark):
    def divide_half_up(dividend, divisor):
        quotient = Decimal(dividend) / divisor
        return float(quotient.quantize(Decimal("0.01"), ROUND_HALF_UP))

    rng = random.Random(2)
    divisors = [-8, -2, 1, 2, 3, 4, 8, 400, 20_000]
    cases = [(rng.randint(-(10**9), 10**9), rng.choice(divisors)) for _ in range(3_000)]
    df = make_df(spark, "cents long, n long", [*cases, (5, 0), (None, 2)])
    amount = money.from_cents("cents")
    total = money.from_cents("n")

    actual = rows(
        df, money.average_money(amount, "n"), money.rounded_percent(amount, total)
    )
    expected = [
        (divide_half_up(cents, 100 * n), divide_half_up(100 * cents, n))
        for cents, n in cases
    ]
    assert actual == [*expected, (None, None), (None, None)]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {" 29\t": 29, "29.5": 29.5, "+7.": 7, "-.5": -0.5, "2E2": 200, "1e-999": 0}
    invalid = [
        "",
        "abc",
        "NaN",
        "inf",
        "12d",
        "0x1p3",
        "1,299.00",
        "1e999",
        "\u00a05",
        "٣",
    ]
    expected = valid | dict.fromkeys([*invalid, None])
    assert (
        evaluate_expression(spark, "string", numbers.parse_number, expected) == expected
    )


def test_parse_whole_number_accepts_zero_fractional_part(spark):
    expected = {
        "3": 3,
        "3.0": 3,
        "9007199254740993.0": 9007199254740993,
        "3.5": None,
        "#": None,
    }
    assert (
        evaluate_expression(spark, "string", numbers.parse_whole_number, expected)
        == expected
    )


def test_age_bands_exclude_upper_bound(spark):
    expected = {
        17.0: "18-24",
        24.9: "18-24",
        25.0: "25-34",
        35.0: "35-44",
        54.0: "45-54",
    }
    expected |= {55.0: "55+", math.nan: "Desconhecida", None: "Desconhecida"}
    assert evaluate_expression(spark, "double", AGE_BANDS.label, expected) == expected


def test_price_bands_exclude_upper_bound(spark):
    expected = {-1.0: "Ate R$10", 9.99: "Ate R$10", 10.0: "R$10-50", 50.0: "R$50-200"}
    expected |= {999.99: "R$200-1000", 1000.0: "Acima de R$1000", None: "Desconhecido"}
    assert evaluate_expression(spark, "double", PRICE_BANDS.label, expected) == expected


@pytest.mark.parametrize("edges", [(2, 1), (1,)])
def test_bands_reject_unsorted_or_mismatched_edges(edges):
    with pytest.raises(ValueError):
        Bands(edges, ("low", "middle", "high"), "unknown")


def test_full_name_trims_only_outer_whitespace(spark):
    expected = {
        ("Ana", "Lima"): "Ana Lima",
        (None, "Reis"): "Reis",
        ("Rui", None): "Rui",
        (None, None): "",
        ("\t\u00a0Ana ", " Lima\u2003"): "Ana   Lima",
    }
    names_df = make_df(spark, "a string, b string", expected)
    assert rows(names_df, text.full_name("a", "b")) == [
        (name,) for name in expected.values()
    ]


def test_strip_preserves_long_internal_whitespace(spark):
    value = "a" + " " * 300_000 + "b"
    assert evaluate_expression(spark, "string", text.strip, [f" {value} "]) == {
        f" {value} ": value
    }


def test_default_brand_replaces_only_nulls(spark):
    expected = {None: "Sem marca", "": "", "NA": "NA"}
    assert (
        evaluate_expression(spark, "string", text.default_brand, expected) == expected
    )


def test_calendar_attributes_over_a_leap_year(spark):
    months = "Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez".split()
    weekdays = "Seg Ter Qua Qui Sex Sab Dom".split()
    days = [date(2023, 12, 25) + timedelta(offset) for offset in range(380)]

    def expected_row(day):
        period_attrs = (
            day.year,
            day.month,
            months[day.month - 1],
            f"{day:%Y-%m}",
            (day.month + 2) // 3,
        )
        return (
            *period_attrs,
            day.weekday(),
            weekdays[day.weekday()],
            day.weekday() >= 5,
        )

    df = make_df(spark, "day date", [(day,) for day in [*days, None]])
    assert rows(df, *calendar_attributes("day").values()) == [
        *map(expected_row, days),
        (None,) * 8,
    ]
