"""Parsers for measurement strings such as ``26,5 %``, ``664 Kbps`` or ``20.6 GB``.

Every parser returns ``default`` for null or unparseable input. The default is 0; pass ``None`` to
distinguish a parse failure from an idle link.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract,
    replace,
    substring_index,
    when,
)

from linkgauge.functions.text import WHITESPACE_PATTERN, strip

# Conversion factors: rates to Mbps and volumes to binary megabytes.
RATE_UNITS = {
    "bps": Fraction(1, 1_000_000),
    "kbps": Fraction(1, 1000),
    "mbps": Fraction(1),
    "gbps": Fraction(1000),
}
VOLUME_UNITS = {
    "b": Fraction(1, 1024**2),
    "kb": Fraction(1, 1024),
    "mb": Fraction(1),
    "gb": Fraction(1024),
    "tb": Fraction(1024**2),
}

# Fast path for the most common number format. Matches skip the general search, which is three times as expensive.
PLAIN_NUMBER_PATTERN = r"[0-9]++(?:[.,][0-9]++)?"
# Matches a number embedded in text. The lookbehind prevents a failed match from being retried at every digit.
NUMBER_PATTERN = r"[-+]?[0-9](?<![0-9][.,]?[0-9])[0-9.,]*+"
# Matches only if the entire string is a decimal number.
FULL_DECIMAL_PATTERN = r"\A[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z"
WORD_END_PATTERN = r"(?![\p{L}\p{N}_])"


def decimal_number(text: Column, default: float | None = 0.0) -> Column:
    """Parse the entire string as a number, ignoring spaces."""
    without_spaces = replace(text, lit(" "))
    is_plain = without_spaces.rlike(rf"\A{PLAIN_NUMBER_PATTERN}\z")
    return coalesce(
        _parse_numeric_value(
            when(is_plain, without_spaces).otherwise(strip(without_spaces)), is_plain
        ),
        lit(default),
    )


def first_number(text: Column, default: float | None = 0.0) -> Column:
    """Extract the first number in the string."""
    return coalesce(
        _parse_numeric_value(regexp_extract(text, NUMBER_PATTERN, 0)), lit(default)
    )


def percent_to_fraction(text: Column, default: float | None = 0.0) -> Column:
    """Convert a percentage, with or without a ``%`` sign, to a fraction. The result is not clamped."""
    return coalesce(decimal_number(replace(text, lit("%")), None) / 100.0, lit(default))


def rate_to_mbps(text: Column, default: float | None = 0.0) -> Column:
    """Convert the first number with a rate unit to Mbps. If none has one, treat the first number as Mbps."""
    return coalesce(_parse_quantity(text, RATE_UNITS), lit(default))


def volume_to_mb(text: Column, default: float | None = 0.0) -> Column:
    """Convert the first number with a byte unit to binary MB. If none has one, treat the first number as MB."""
    return coalesce(_parse_quantity(text, VOLUME_UNITS), lit(default))


def _parse_numeric_value(number: Column, is_plain: Column | bool = False) -> Column:
    """Parse a double. A comma is a thousands separator if a period is present, and the decimal separator otherwise.

    The format is validated first because a cast would also accept ``7d`` and ``inf``, and is slow on invalid input.
    Validation is skipped where ``is_plain`` is true, since those values have already passed a stricter check.
    """
    normalized = replace(
        number, lit(","), when(number.contains("."), "").otherwise(".")
    )
    return when(
        lit(is_plain) | normalized.rlike(FULL_DECIMAL_PATTERN),
        normalized.cast("double"),
    )


def _parse_quantity(text: Column, units: Mapping[str, Fraction]) -> Column:
    unit_pattern = f"((?i){'|'.join(units)})"
    is_plain = text.rlike(rf"\A{PLAIN_NUMBER_PATTERN} {unit_pattern}\z")
    quantity_pattern = (
        f"({NUMBER_PATTERN}){WHITESPACE_PATTERN}*+{unit_pattern}{WORD_END_PATTERN}"
    )
    # Extract the first number with a unit, falling back to the first number.
    number_text = regexp_extract(
        text, rf"(?s)\A(?:.*?(?={quantity_pattern})|.*?)({NUMBER_PATTERN})", 3
    )
    amount = _parse_numeric_value(
        when(is_plain, substring_index(text, " ", 1)).otherwise(number_text), is_plain
    )
    unit_name = when(is_plain, substring_index(text, " ", -1)).otherwise(
        regexp_extract(text, quantity_pattern, 2)
    )

    # Dividing by 1000 is correctly rounded, whereas multiplying by 0.001 is not.
    factors = [Fraction(1), *units.values()]
    multipliers = lit([float(f.numerator) for f in factors])
    divisors = lit([float(f.denominator) for f in factors])
    unit_index = array_position(lit(list(units)), lower(unit_name)).cast("int")
    return amount * get(multipliers, unit_index) / get(divisors, unit_index)
