"""Date and time expressions. All use timezone-naive values, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    greatest,
    hour,
    left,
    lit,
    lower,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    right,
    substring,
    substring_index,
    timestamp_micros,
    transform,
    trunc,
    try_make_timestamp_ntz,
    weekday,
    when,
)

from linkgauge.functions.text import WHITESPACE_PATTERN, strip

# Spanish month names in calendar order.
SPANISH_MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

# Matches a date in a report's file name, such as "23 de febrero de 2026".
SPANISH_DATE_PATTERN = "([0-9]{1,2}) de ([a-z]+) de ([0-9]{4})".replace(
    " ", f"{WHITESPACE_PATTERN}+"
)

# Supported poll timestamp formats: dd/MM/yyyy HH:mm, and yyyy-MM-dd with an optional HH:mm:ss after a space or T.
DAY_FIRST_TIME_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"
YEAR_FIRST_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

TIME_FEATURES = ("hour", "day_of_week", "month")


def report_date(file_name: Column) -> Column:
    """Parse the first Spanish date in a file name as a midnight timestamp, or return null if it is missing or invalid.

    An unrecognised month name defaults to January; use :func:`has_unknown_month` to detect these cases.
    """
    date_text = regexp_extract(lower(file_name), SPANISH_DATE_PATTERN, 0)
    # Using transform() scans the file name only once. It also excludes the enclosing projection from whole-stage code
    # generation, which would combine a report's dozen parsers into one method too large for the JVM to compile.
    return transform(array(date_text), _parse_spanish_date)[0]


def _parse_spanish_date(words: Column) -> Column:
    day = left(words, when(substring(words, 2, 1).between("0", "9"), 2).otherwise(1))
    month = greatest(
        array_position(
            lit(list(SPANISH_MONTHS)), regexp_extract(words, SPANISH_DATE_PATTERN, 2)
        ),
        lit(1),
    )
    year = right(words, lit(4))
    midnight = [lit(0)] * 3
    return when(
        year > "0000",
        try_make_timestamp_ntz(*(p.cast("int") for p in (year, month, day)), *midnight),
    )


def has_unknown_month(file_name: Column) -> Column:
    """Return whether the file name contains a date with an unrecognised month name."""
    return ~regexp_extract(lower(file_name), SPANISH_DATE_PATTERN, 2).isin(
        "", *SPANISH_MONTHS
    )


def parse_time(text: Column) -> Column:
    """Parse a poll timestamp in one of the supported formats, returning null for anything else."""
    year_first = regexp_replace(strip(text), DAY_FIRST_TIME_PATTERN, "$3-$2-$1 $4:00")
    normalized = regexp_substr(year_first, lit(YEAR_FIRST_TIME_PATTERN))
    return (
        when(text.rlike(YEAR_FIRST_TIME_PATTERN), text.cast("string"))
        .otherwise(normalized)
        .try_cast("timestamp_ntz")
    )


def time_features(timestamp: Column) -> dict[str, Column]:
    """Extract the hour, day of week (Monday is 0) and month, keyed by feature name."""
    return dict(
        zip(
            TIME_FEATURES,
            (hour(timestamp), weekday(timestamp), F.month(timestamp)),
            strict=True,
        )
    )


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def week_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(timestamp.cast("date"), "week")


def format_year_month(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return substring_index(timestamp.cast("date").cast("string"), "-", 2)


def day_interval(n_days: int | Column) -> Column:
    """Return an interval of ``n_days`` days."""
    return make_dt_interval(lit(n_days))


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a Python date or datetime to a ``timestamp_ntz`` literal. ``lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def ntz_to_utc_timestamp(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` column to ``timestamp``, interpreting its values as UTC."""
    epoch_seconds = (timestamp - timestamp_ntz_literal(date(1970, 1, 1))).cast(
        "decimal(20,6)"
    )
    return timestamp_micros((epoch_seconds * 1_000_000).cast("long"))
