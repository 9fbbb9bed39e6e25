"""Functions for splitting, searching and cleaning free text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column

# The twelve uppercase Cyrillic letters allowed on Russian license plates.
PLATE_LETTERS = "АВЕКМНОРСТУХ"
PLATE_NUMBER_LENGTH = 6

ANY_LETTER = r"\p{L}"
_WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}_"
_SUPPLEMENTARY_RANGE = r"\x{10000}-\x{10FFFF}"
_SUPPLEMENTARY_WORD_CHARACTER = f"[{_SUPPLEMENTARY_RANGE}&&[{_WORD_CHARACTERS}]]"


def words(text: ColumnOrName, keep_empty: bool = False) -> Column:
    """Split text on single spaces, preserving case and punctuation."""
    tokens = F.split(column(text), " ")
    return tokens if keep_empty else F.array_remove(tokens, "")


def list_items(
    text: ColumnOrName, separator: str = ",", skip_blank: bool = False
) -> Column:
    """Split a delimited string into an array. `skip_blank` trims items and drops empty ones."""
    items = F.split(column(text), re.escape(separator))
    if skip_blank:
        return F.array_remove(F.transform(items, lambda item: F.trim(item)), "")
    return items


def split_name_and_description(
    text: ColumnOrName, separator: str = "|", default_description: str = "empty"
) -> tuple[Column, Column]:
    """Return the first two fields of `name|description`, untrimmed. Null input gives two nulls."""
    parts = list_items(text, separator)
    fallback = F.when(column(text).isNotNull(), default_description)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), fallback)


def plate_pattern(letters: str = PLATE_LETTERS, whole_text: bool = False) -> str:
    """Build a license plate regex: a letter, three digits, two letters and a 2-3 digit region."""
    pattern = f"[{letters}][0-9]{{3}}[{letters}]{{2}}[0-9]{{2,3}}"
    return rf"\A{pattern}\z" if whole_text else pattern


def collapse_repeats(
    text: ColumnOrName, letters: str = ANY_LETTER, whole_words: bool = True
) -> Column:
    """Remove consecutive duplicate words separated only by whitespace, ignoring case.

    A word is a maximal run of letters, marks, digits and underscores. Only words made entirely of
    `letters` (the body of a regex character class) are collapsed; all other text is unchanged.
    With `whole_words=False`, a word's suffix repeated at the start of the next word also counts.
    """
    text = column(text)
    if not whole_words:
        word_fragment = f"[{letters}&&[^{_SUPPLEMENTARY_RANGE}]]++"
        return F.regexp_replace(text, rf"(?U)({word_fragment})(?:\s++(?i:\1))++", "$1")
    word_char = f"[{_WORD_CHARACTERS}]"
    # Possessive quantifiers prevent a stack overflow on long runs of duplicates.
    duplicates_pattern = (
        rf"(?U)(?<!{word_char})([{letters}]++)(?:\s++(?i:\1)(?!{word_char}))++"
    )
    # Java 17 fails on case-insensitive backreferences to characters above U+FFFF.
    return F.when(
        text.rlike(_SUPPLEMENTARY_WORD_CHARACTER),
        _collapse_repeats_by_word(text, letters),
    ).otherwise(F.regexp_replace(text, duplicates_pattern, "$1"))


def _collapse_repeats_by_word(text: Column, letters: str) -> Column:
    """Collapse repeats by comparing adjacent tokens: slower, but safe for all Unicode scripts."""
    token_pattern = (
        rf"(?U)\s*+(?:[{_WORD_CHARACTERS}]++|[^\s{_WORD_CHARACTERS}]++)|\s++"
    )
    tokens = F.regexp_extract_all(text, F.lit(token_pattern), 0)

    def extract_supplementary_chars(word: Column) -> Column:
        return F.lower(F.regexp_replace(word, f"[^{_SUPPLEMENTARY_RANGE}]++", ""))

    def blank_if_duplicate(current: Column, previous: Column) -> Column:
        is_word = current.rlike(rf"(?U)\A\s++[{letters}]++\z")
        # Compare BMP characters with the same backreference so both paths fold case identically.
        masked = F.regexp_replace(
            F.concat(previous, current), f"[{_SUPPLEMENTARY_RANGE}]", "#"
        )
        is_duplicate = masked.rlike(r"(?U)\A\s*+(\S++)\s++(?i:\1)\z")
        is_duplicate &= extract_supplementary_chars(
            current
        ) == extract_supplementary_chars(previous)
        return F.when(is_word & is_duplicate, "").otherwise(current)

    return F.array_join(
        F.zip_with(tokens, F.array_prepend(tokens, ""), blank_if_duplicate), ""
    )
