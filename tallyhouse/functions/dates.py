"""Date parsing and date key functions, all independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column, make_struct

# Full English names of the weekdays and months.
_WEEKDAY = "(?:Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday)"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

_YEAR = "(?!0000)[0-9]{4}"
_ONE_OR_TWO_DIGITS = "[0-9]{1,2}"
_ISO_DATE = f"{_YEAR}-{_ONE_OR_TWO_DIGITS}-{_ONE_OR_TWO_DIGITS}"
_TIME_OF_DAY = r"[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"

# Maps each date pattern field to its date part and the regex for its digits.
_PATTERN_FIELDS = {
    "yyyy": ("year", "[0-9]{4}"),
    "MM": ("month", "[0-9]{2}"),
    "M": ("month", _ONE_OR_TWO_DIGITS),
    "dd": ("day", "[0-9]{2}"),
    "d": ("day", _ONE_OR_TWO_DIGITS),
}

# Maps each style to a regex for the text after the weekday and a four-digit-year date pattern.
_NEWSPAPER_DATE_FORMATS = {
    "month_first": (f"{_MONTH} {_ONE_OR_TWO_DIGITS}, {_YEAR}", "MMMM d, yyyy"),
    "dotted": (rf"{_ONE_OR_TWO_DIGITS}\.{_ONE_OR_TWO_DIGITS}\.[0-9][0-9]", "d.M.yyyy"),
    "day_first": (f"{_ONE_OR_TWO_DIGITS} {_MONTH} {_YEAR}", "d MMMM yyyy"),
}

# Two-digit years at or above the pivot map to the 1900s, as in POSIX.
_TWO_DIGIT_YEAR_PIVOT = "69"


def iso_date(text: ColumnOrName) -> Column:
    """Parse the entire string as year-month-day (`2023-2-1` is accepted), or return null."""
    text = column(text)
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def iso_day(text: ColumnOrName) -> Column:
    """Parse a date like `iso_date`, allowing an optional trailing time component."""
    text = column(text)
    return F.when(
        text.rlike(rf"\A{_ISO_DATE}(?:{_TIME_OF_DAY})?\z"), text.try_cast("date")
    )


def parse_date_with_patterns(text: ColumnOrName, patterns: Sequence[str]) -> Column:
    """Parse a date with the first pattern that matches the entire string, or return null.

    A pattern such as `dd.MM.yyyy` contains `yyyy`, `MM` or `M`, and `dd` or `d`, with any
    non-letter separators. `MM` and `dd` require two digits. Invalid calendar dates do not match.
    """
    text = column(text)

    def parse_with_pattern(pattern: str) -> Column:
        tokens = re.split("([A-Za-z])(\\1*)", pattern)
        fields = [
            _PATTERN_FIELDS.get(a + b, ("", ""))
            for a, b in zip(tokens[1::3], tokens[2::3])
        ]
        if sorted(part for part, _ in fields) != ["day", "month", "year"]:
            raise ValueError(
                f"A date pattern has yyyy, MM or M, and dd or d, unlike {pattern}."
            )
        groups = [*(f"(?<{part}>{digits})" for part, digits in fields), r"\z"]
        regex = r"\A" + "".join(
            re.escape(literal) + group for literal, group in zip(tokens[::3], groups)
        )
        iso_text = F.regexp_replace(text, regex, "${year}-${month}-${day}")
        return F.when(text.rlike(regex), iso_date(iso_text))

    return F.coalesce(*map(parse_with_pattern, patterns))


def iso_date_variants(day: date) -> list[str]:
    """Return every string that `iso_date` parses as `day`."""
    months, days = ({str(number), f"{number:02}"} for number in (day.month, day.day))
    return sorted(
        f"{day.year:04}-{month}-{number}" for month in months for number in days
    )


def newspaper_date(text: ColumnOrName) -> Column:
    """Parse a weekday-prefixed date into a struct of `day` and `style`, or return null.

    Accepts `Sunday, March 7, 2004`, `Sunday, 07.03.04` and `Sunday, 7 March 2004`, ignoring case.
    The date must be a valid calendar date, but the weekday is not validated against it.
    """
    text = column(text)
    date_text = F.substr(text, F.instr(text, ",") + 2)
    short_year = F.right(date_text, F.lit(2))
    century = F.when(short_year >= _TWO_DIGIT_YEAR_PIVOT, ".19").otherwise(".20")
    with_century = F.concat(F.substring_index(date_text, ".", 2), century, short_year)

    candidates = []
    for style, (regex, pattern) in _NEWSPAPER_DATE_FORMATS.items():
        parsed_date = F.try_to_date(
            with_century if style == "dotted" else date_text, pattern
        )
        is_match = text.rlike(rf"(?i)\A{_WEEKDAY}, {regex}\z") & parsed_date.isNotNull()
        candidates.append(F.when(is_match, make_struct(day=parsed_date, style=style)))
    return F.coalesce(*candidates)


def to_date_key(timestamp: ColumnOrName) -> Column:
    """Convert a date or timestamp to a yyyyMMdd integer date key."""
    return (
        F.year(timestamp) * 10000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )


def format_timestamp_seconds(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return F.substring_index(column(timestamp).cast("string"), ".", 1)


def is_on_date(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a date or timestamp falls on `day`, using a range for predicate pushdown."""
    timestamp = column(timestamp)
    return (timestamp >= F.lit(day)) & (timestamp < F.lit(day + timedelta(days=1)))


def load_timestamp(load_time: datetime | None = None) -> Column:
    """Return one `timestamp_ntz` for the whole load: `load_time`, or else the query start time."""
    if load_time is None:
        return F.localtimestamp()
    return F.lit(load_time.isoformat()).cast("timestamp_ntz")
