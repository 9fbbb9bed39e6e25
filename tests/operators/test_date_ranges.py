from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.date_ranges import daily_totals, explode_date_range
from tests.helpers import to_multiset, collect_tuples, table


@pytest.fixture
def ranges():
    rows = [
        ("leap", "2024-02-28", "2024-03-01", 5),
        ("single", "2024-03-01", "2024-03-01", None),
        ("pair", "2024-03-05", "2024-03-06", -2),
        ("century", "1900-01-01", "1999-12-31", 1),
        ("reversed", "2024-03-09", "2024-03-08", 1),
        ("open", "2024-03-09", None, 1),
    ]
    return table("name string, first date, last date, stock int", rows)


def test_ranges_are_inclusive_and_not_truncated(ranges):
    days_df = explode_date_range(ranges, "first", "last", "day")
    expected_counts = {"leap": 3, "single": 1, "pair": 2, "century": 36_524}
    assert dict(collect_tuples(days_df.groupBy("name").count())) == expected_counts
    assert (date(2024, 2, 29),) in collect_tuples(
        days_df.filter("name = 'leap'").select("day")
    )


def test_excludes_ranges_below_minimum_length(ranges):
    days_df = explode_date_range(ranges, "first", "last", "day", fewest_days=3)
    assert to_multiset(days_df.select("name").distinct()) == to_multiset(
        [("leap",), ("century",)]
    )


def test_daily_totals_match_sums_over_exploded_ranges(ranges):
    expected_df = (
        explode_date_range(ranges, "first", "last", "day")
        .fillna(0)
        .groupBy("day")
        .sum("stock")
    )
    totals_df = daily_totals(ranges, "first", "last", "day", {"stock": F.col("stock")})
    assert to_multiset(totals_df) == to_multiset(expected_df)
