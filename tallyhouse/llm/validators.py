"""Checksum and range validators that filter out false-positive identifier matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import let

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Digit sum of 2 * d for each digit d from 0 to 9.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def is_ipv4(candidate: Column) -> Column:
    """Check for four dot-separated octets, each at most 255."""
    return candidate.rlike(rf"\A(?>{_OCTET}\.){{3}}{_OCTET}\z")


def is_phone_number(candidate: Column) -> Column:
    """Check for the 9 to 15 digits of an international phone number."""
    return F.length(_extract_digits(candidate)).between(9, 15)


def is_local_phone_number(candidate: Column) -> Column:
    """Check for the 9 to 11 digits of a phone number with area code, excluding IPv4 addresses."""
    return F.length(_extract_digits(candidate)).between(9, 11) & ~is_ipv4(candidate)


def is_card_number(candidate: Column) -> Column:
    """Check for 13 to 19 digits with a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return F.when(
            index % 2 == 1, F.lit(list(_LUHN_DOUBLED_DIGITS))[digit]
        ).otherwise(digit)

    def is_valid(digits: Column) -> Column:
        checksum = _array_sum(
            F.transform(_base36_values(F.reverse(digits)), luhn_value)
        )
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(candidate), is_valid)


def is_iban(candidate: Column) -> Column:
    """Check for 15 to 34 alphanumeric characters with a valid IBAN mod-97 checksum."""

    def mod97_step(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    def is_valid(iban: Column) -> Column:
        rotated = F.concat(F.substring(iban, 5, 30), F.substring(iban, 1, 4))
        remainder = F.aggregate(_base36_values(rotated), F.lit(0), mod97_step)
        return F.length(iban).between(15, 34) & (remainder == 1)

    return let(F.replace(candidate, F.lit(" ")), is_valid)


def is_nhs_number(candidate: Column) -> Column:
    """Check that a ten-digit number's digit sum, weighted from 10 down to 1, is divisible by 11."""
    weighted = F.transform(
        _base36_values(_extract_digits(candidate)),
        lambda digit, index: digit * (10 - index),
    )
    return _array_sum(weighted) % 11 == 0


def is_social_security_number(candidate: Column) -> Column:
    """Check for nine digits with valid SSN area, group and serial numbers."""
    return _extract_digits(candidate).rlike(
        r"\A(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}\z"
    )


def _extract_digits(candidate: Column) -> Column:
    return F.regexp_replace(candidate, "[^0-9]", "")


def _base36_values(text: Column) -> Column:
    """Return the base-36 value of each digit or uppercase letter (A = 10)."""
    chars = F.regexp_extract_all(text, F.lit("."), 0)
    return F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)
