"""Text as it comes out of spreadsheets, where padding is often a tab or a no-break space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, substring_index, upper

# Every character with the Unicode White_Space property.
UNICODE_SPACE_CODE_POINTS = (
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_CHARS = "\t\n\v\f\r \x85\xa0" + "".join(map(chr, UNICODE_SPACE_CODE_POINTS))
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Remove outer white space of every kind; ``trim`` removes only plain spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def canonical(value: Column) -> Column:
    """The form in which hand-typed keys are compared: text, stripped and upper-cased."""
    return upper(strip(value.cast("string")))


def empty_to_null(text: Column) -> Column:
    """``text``, or null where it is empty."""
    return nullif(text, lit(""))


def base_name(path: Column) -> Column:
    """What follows the last ``/``."""
    return substring_index(path, "/", -1)
