from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    integer_key,
    line_total,
    sum_money,
    plain_number,
    safe_divide,
)
from tests.helpers import applied, collect_tuples, to_decimals, table


def test_plain_number_parses_exact_decimals():
    texts = ["12.5", " -0.01 ", "+7", "99999999.99", "007"]
    assert applied(plain_number, texts) == to_decimals(12.5, -0.01, 7, "99999999.99", 7)


def test_plain_number_returns_null_for_invalid_input():
    texts = [
        "Free",
        "",
        None,
        "12,50",
        "$5",
        "1e3",
        ".5",
        "5.",
        "1.234",
        "123456789",
        "7\n",
        "٣",
    ]
    assert applied(plain_number, texts) == [None] * len(texts)


def test_integer_key_parses_decimal_notation_without_precision_loss():
    cases = {"123": 123, " 123.00 ": 123, "-4.0": -4, f"{2**53 + 1}.0": 2**53 + 1}
    cases |= dict.fromkeys(["123.5", "123.", "1e2", "", None, "9" * 20, "12\n"])
    assert applied(integer_key, cases) == list(cases.values())


def test_sum_money_returns_zero_when_all_amounts_are_null():
    df = table("amount decimal(10,2)", [(None,)])
    assert collect_tuples(df.agg(sum_money("amount"))) == [(0,)]


def test_quotient_just_above_midpoint_rounds_up():
    df = table(
        "total bigint, count bigint",
        [(25_000_000_001, 100_000_000_000), (1, 4), (1, 0)],
    )
    rounded_df = df.select(F.bround(safe_divide("total", "count"), 1))
    assert [value for (value,) in collect_tuples(rounded_df)] == to_decimals(
        0.3, 0.2, None
    )


def test_discounted_line_total_is_not_rounded():
    df = table("price decimal(10,2), quantity int, discount int", [("0.33", -3, 7)])
    totals_df = df.select(line_total("price", "quantity"), line_total(*df.columns))
    assert collect_tuples(totals_df) == [(Decimal("-0.99"), Decimal("-0.9207"))]
