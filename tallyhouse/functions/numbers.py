"""Numeric parsing and exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column

PRICE_TYPE = "decimal(10,2)"
MONEY_TYPE = "decimal(20,2)"

_DECIMAL_PATTERN = r"\A *[+-]?[0-9]{1,8}(\.[0-9]{1,2})? *\z"
_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.0+)? *\z"


def plain_number(text: ColumnOrName) -> Column:
    """Parse a price (optional sign, up to eight integer digits and two decimals), or return null.

    Surrounding spaces are ignored. Words, currency signs, exponents and decimal commas are invalid.
    """
    text = column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(PRICE_TYPE))


def integer_key(text: ColumnOrName) -> Column:
    """Parse an integer ID, accepting spreadsheet-style values such as `123.0`, or return null.

    The value is never cast to a floating-point type, so large IDs do not lose precision.
    """
    return F.regexp_extract(column(text), _INTEGER_PATTERN, 1).try_cast("bigint")


def sum_money(amount: ColumnOrName) -> Column:
    """Sum a monetary column, returning 0 for a group with no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide counts or amounts to 18 decimal places, returning null when the divisor is 0.

    Spark averages low-precision decimals in floating point and keeps six decimal places, which can
    push a value across a rounding boundary. Use `safe_divide` for means that will be rounded.
    """
    return F.try_divide(
        column(dividend).cast(MONEY_TYPE), column(divisor).cast(MONEY_TYPE)
    )


def line_total(
    price: ColumnOrName,
    quantity: ColumnOrName,
    discount_pct: ColumnOrName | None = None,
) -> Column:
    """Multiply price by quantity without rounding, applying an optional percentage discount."""
    total = column(price) * column(quantity)
    return total if discount_pct is None else apply_discount(total, discount_pct)


def apply_discount(amount: ColumnOrName, discount_pct: ColumnOrName) -> Column:
    """Apply an integer percentage discount to an amount without rounding the result."""
    return (
        column(amount)
        * (100 - column(discount_pct).cast("decimal(10,0)"))
        * F.expr("0.01")
    )
