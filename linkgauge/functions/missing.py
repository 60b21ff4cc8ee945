"""Column expressions for detecting and normalising missing values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, lit, nanvl, when
from pyspark.sql.types import DoubleType, FloatType, StructField

from linkgauge.functions.names import col
from linkgauge.functions.text import WHITESPACE_PATTERN

# Null placeholders that earlier exports wrote to empty cells of the site master.
MASTER_NULL_TOKENS = ("nan", "None", "<NA>", "NAT")
# Values treated as missing in the model-ready table (exact match).
NULL_TOKENS = ("nan", "NaN", "None", "NULL", "null", "")
# Values treated as missing in model input, ignoring leading and trailing whitespace.
INVALID_TOKENS = ("", "nan", "NaN", "NAN", "none", "None", "NONE", "null", "NULL")


def blank_tokens(value: Column, tokens: Sequence[str] = MASTER_NULL_TOKENS) -> Column:
    """Cast ``value`` to string, replacing null and any of ``tokens`` with an empty string."""
    text = value.cast("string")
    return when(~text.isin(*tokens), text).otherwise("")


def nullify_tokens(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return ``text``, or null if it exactly matches one of ``tokens``."""
    return when(~text.isin(*tokens), text)


def usable_text(text: Column) -> Column:
    """Return ``text`` unchanged, or null if it is blank or in ``INVALID_TOKENS``, ignoring surrounding whitespace."""
    padding = f"{WHITESPACE_PATTERN}*+"
    return when(
        ~text.rlike(rf"\A{padding}(?:{'|'.join(INVALID_TOKENS)}){padding}\z"), text
    )


def finite(number: Column) -> Column:
    """Cast ``number`` to double, replacing NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    value = number.cast("double")
    return when(F.abs(value) < math.inf, value)


def nan_to_null(number: Column) -> Column:
    """Return ``number`` as a double, replacing NaN with null. Infinite values are preserved."""
    return nanvl(number, lit(None).cast("double"))


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_missing(field: StructField) -> Column:
    """Return whether the field's value is null or NaN."""
    value = col(field.name)
    return value.isNull() | isnan(value) if is_floating(field) else value.isNull()


def is_infinite(field: StructField) -> Column:
    """Return whether the field's value is positive or negative infinity."""
    return (
        F.abs(col(field.name)).eqNullSafe(math.inf)
        if is_floating(field)
        else lit(False)
    )
