from datetime import date, datetime, timedelta

import pytest

from tallyhouse.functions import dates
from tests.helpers import applied, collect_tuples, table


def test_iso_date_requires_valid_date_without_surrounding_text():
    cases = {"2024-02-29": date(2024, 2, 29), "2023-2-1": date(2023, 2, 1)}
    cases |= dict.fromkeys(
        ["2023-02-29", "2024", "2024-02", " 2024-02-01", "2024-02-01\n", ""]
    )
    cases |= dict.fromkeys(["2024-02-01T00:00", "24-02-01", "0000-01-01", None])
    assert applied(dates.iso_date, cases) == list(cases.values())


def test_iso_day_accepts_optional_time_suffix():
    texts = [
        "2024-02-01",
        "2024-02-01T23:59",
        "2024-02-01 10:00:00.5",
        "2024-02-01 soon",
    ]
    assert applied(dates.iso_day, texts) == [date(2024, 2, 1)] * 3 + [None]


@pytest.mark.parametrize(
    ("style", "pattern"),
    [
        ("month_first", "%A, %B %d, %Y"),
        ("dotted", "%A, %d.%m.%y"),
        ("day_first", "%A, %d %B %Y"),
    ],
)
def test_newspaper_date_round_trips_a_century_of_dates(style, pattern):
    days = [date(1969, 1, 1) + timedelta(days=offset) for offset in range(36_525)]
    parsed = applied(dates.newspaper_date, [day.strftime(pattern) for day in days])
    assert parsed == [(day, style) for day in days]


def test_newspaper_date_ignores_case_and_weekday_mismatch():
    parsed = applied(dates.newspaper_date, ["MONDAY, march 7, 2004", "friday, 7.3.04"])
    assert [result.day for result in parsed] == [date(2004, 3, 7)] * 2


def test_newspaper_date_returns_null_for_invalid_input():
    texts = [
        "Sun, March 7, 2004",
        "Sunday, Mar 7, 2004",
        "Sunday, 30.02.04",
        "March 7, 2004",
        "",
    ]
    texts += [
        "Sunday, 07.03.2004",
        "Sunday,7 March 2004",
        "Sunday, 7 March 2004 ",
        None,
    ]
    assert applied(dates.newspaper_date, texts) == [None] * len(texts)


def test_last_microsecond_does_not_roll_over_to_next_day():
    timestamps = [
        "2024-03-09 23:59:59.999999",
        "2024-03-10 02:30:00",
        "2024-03-11 00:00:00",
    ]
    df = table("at timestamp_ntz", zip(timestamps))
    result_df = df.select(
        dates.to_date_key("at"),
        dates.format_timestamp_seconds("at"),
        dates.is_on_date("at", date(2024, 3, 10)),
    )
    assert collect_tuples(result_df) == [
        (20240309, "2024-03-09 23:59:59", False),
        (20240310, "2024-03-10 02:30:00", True),
        (20240311, "2024-03-11 00:00:00", False),
    ]


def test_load_timestamp_is_constant_across_rows(spark):
    df = spark.range(1000)
    load_time = datetime(2024, 3, 10, 2, 30)
    assert df.select(dates.load_timestamp()).distinct().count() == 1
    assert collect_tuples(df.select(dates.load_timestamp(load_time)).distinct()) == [
        (load_time,)
    ]
