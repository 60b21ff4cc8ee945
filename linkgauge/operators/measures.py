"""DataFrame-level parsing of measure and timestamp columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, when
from pyspark.sql.types import NumericType, StringType, TimestampNTZType

from linkgauge.functions.missing import nan_to_null
from linkgauge.functions.names import col
from linkgauge.functions.times import has_unknown_month, parse_time, report_date
from linkgauge.functions.units import percent_to_fraction, rate_to_mbps, volume_to_mb
from linkgauge.operators.joins import lookup_join
from linkgauge.operators.statistics import aggregate_per_column
from linkgauge.schema import (
    PERCENT_COLUMNS,
    RATE_COLUMNS,
    REPORT_DATE,
    SERVICE,
    SOURCE_FILE,
    VOLUME_COLUMNS,
)

Parser = Callable[[Column, float | None], Column]

MEASURE_PARSERS: Mapping[str, Parser] = {
    **dict.fromkeys(PERCENT_COLUMNS, percent_to_fraction),
    **dict.fromkeys(RATE_COLUMNS, rate_to_mbps),
    **dict.fromkeys(VOLUME_COLUMNS, volume_to_mb),
}


def parse_measures(
    lines_df: DataFrame,
    parsers: Mapping[str, Parser] = MEASURE_PARSERS,
    default: float | None = 0.0,
) -> DataFrame:
    """Convert the measure columns that are present to fractions, Mbps and MB.

    Numeric columns are assumed to be in percent, Mbps or MB. Missing and unparseable values are replaced with
    ``default``.
    """
    parsed_columns = {}
    for field in lines_df.schema.fields:
        if field.name in parsers and isinstance(field.dataType, NumericType):
            divisor = 100.0 if parsers[field.name] is percent_to_fraction else 1.0
            parsed_columns[field.name] = coalesce(
                nan_to_null(col(field.name)) / divisor, lit(default)
            )
        elif field.name in parsers:
            parsed_columns[field.name] = parsers[field.name](col(field.name), default)
    return lines_df.withColumns(parsed_columns)


def audit_measures(
    lines_df: DataFrame, parsers: Mapping[str, Parser] = MEASURE_PARSERS
) -> DataFrame:
    """Count missing, unparseable, zero and nonzero values per measure, to tell defaulted zeros from real ones."""
    parse_statuses = {}
    for name in (name for name in lines_df.columns if name in parsers):
        value = parsers[name](col(name), None)
        parse_statuses[name] = coalesce(
            when(value == 0, "zero").when(value.isNotNull(), "nonzero"),
            when(col(name).isNull(), "missing").otherwise("unreadable"),
        )

    def count_by_status(status_col: Column) -> dict[str, Column]:
        return {
            f"n_{status}": count_if(status_col == status)
            for status in ("missing", "unreadable", "zero", "nonzero")
        }

    return aggregate_per_column(
        lines_df.withColumns(parse_statuses),
        {name: col(name) for name in parse_statuses},
        count_by_status,
    )


def with_report_date(lines_df: DataFrame) -> DataFrame:
    """Add the report date parsed from the file name, unless staging has already added it."""
    return (
        lines_df
        if REPORT_DATE in lines_df.columns
        else lines_df.withColumn(REPORT_DATE, report_date(F.col(SOURCE_FILE)))
    )


def with_report_date_by_file(
    lines_df: DataFrame, reports_df: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`with_report_date` to a stored table, scanning for distinct file names to parse each only once.

    Pass a ``reports_df`` containing every ``source_file`` in ``lines_df`` to avoid that extra scan.
    """
    if REPORT_DATE in lines_df.columns:
        return lines_df
    file_names_df = (
        (lines_df if reports_df is None else reports_df).select(SOURCE_FILE).distinct()
    )
    return lookup_join(
        lines_df, with_report_date(file_names_df), [SOURCE_FILE], [SERVICE]
    )


def summarize_report_dates(lines_df: DataFrame) -> DataFrame:
    """Return one row per report with its date, whether its month was unrecognized, and its line count."""
    file_name = F.col(SOURCE_FILE)
    return lines_df.groupBy(SOURCE_FILE).agg(
        report_date(file_name).alias(REPORT_DATE),
        has_unknown_month(file_name).alias("unknown_month"),
        count("*").alias("n_lines"),
    )


def parse_times(df: DataFrame, column: str) -> DataFrame:
    """Add ``parsed_time`` and a ``status`` of parsed, missing or failed. Invalid values never fail the job."""
    status = when(F.col("parsed_time").isNotNull(), "parsed").when(
        col(column).isNull(), "missing"
    )
    return df.withColumn("parsed_time", parse_time(col(column))).withColumn(
        "status", status.otherwise("failed")
    )


def coerce_time(df: DataFrame, column: str) -> DataFrame:
    """Convert a column to ``timestamp_ntz``, with null for invalid values. Strings may include fractional seconds."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampNTZType):
        return df
    cast_time = col(column).try_cast("timestamp_ntz")
    is_string = isinstance(data_type, StringType)
    return df.withColumn(
        column, coalesce(parse_time(col(column)), cast_time) if is_string else cast_time
    )
