"""Tests for the formatting, rounding and identifier column functions."""

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgermatch.functions.money import mean_rounded_to_cents
from ledgermatch.functions.text import (
    count_text,
    escape_html,
    fold_name,
    format_id,
    identifier_number,
    money_text,
    percent_text,
)
from ledgermatch.functions.variance import percent
from ledgermatch.sources.tables import create_literal_df

TOTALS_AND_COUNTS = st.lists(
    st.tuples(st.integers(-(10**25), 10**25), st.integers(1, 10**12)), min_size=1
)


def evaluate(spark, expression):
    return spark.range(1).select(expression).first()[0]


@settings(max_examples=10, deadline=None, database=None)
@given(cases=TOTALS_AND_COUNTS)
@example(
    cases=[
        (1, 2),
        (3, 2),
        (-1, 2),
        (-3, 2),
        (-1, 3),
        (0, 5),
        (500_000_001, 10**9),
        (1_499_999_999, 10**9),
    ]
)
def test_means_use_exact_half_even_rounding(spark, cases):
    totals_df = create_literal_df(
        spark,
        [(Decimal(cents) / 100, n) for cents, n in cases],
        "total decimal(38,2), n bigint",
    )
    actual = [
        row[0]
        for row in totals_df.select(
            money_text(mean_rounded_to_cents("total", "n"))
        ).collect()
    ]
    assert actual == [
        f"${Decimal(round(Fraction(cents, n))) / 100:,.2f}" for cents, n in cases
    ]


@pytest.mark.parametrize(
    ("part", "whole", "text"),
    [(23, 80, "28.7%"), (1, 16, "6.2%"), (3, 16, "18.8%"), (0, 0, "0.0%")],
)
def test_percentages_divide_first_and_round_half_even(spark, part, whole, text):
    assert evaluate(spark, percent_text(percent(F.lit(part), F.lit(whole)))) == text


@pytest.mark.parametrize(
    ("function", "value", "expected"),
    [
        (count_text, 1234567, "1,234,567"),
        (money_text, Decimal("-1234.5"), "$-1,234.50"),
        (escape_html, "a&lt;<b>\"'\r\n", "a&amp;lt;&lt;b&gt;&quot;'&#13;&#10;"),
        (fold_name, " ÄRZTE\t\n Haus\xa0 ", "ärzte haus\xa0"),
        (fold_name, " \r\n", None),
        (identifier_number, " c-001 20", "120"),
        (identifier_number, "C000", None),
        (lambda number: format_id("P", number, 4), 7, "P0007"),
        (lambda number: format_id("P", number, 4), 123456, "P123456"),
    ],
)
def test_text_functions(spark, function, value, expected):
    assert evaluate(spark, function(F.lit(value))) == expected
