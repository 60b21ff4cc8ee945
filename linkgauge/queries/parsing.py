"""Queries that parse raw strings into numbers and timestamps, infer column types and normalize nulls."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkgauge.execution import materialize, repartition_small_scan
from linkgauge.functions.missing import MASTER_NULL_TOKENS, NULL_TOKENS
from linkgauge.functions.units import decimal_number, first_number, rate_to_mbps
from linkgauge.operators import measures, model_ready
from linkgauge.operators.columns import string_columns, union_by_name
from linkgauge.queries.tables import history, get_measure_columns, table
from linkgauge.schema import PERCENT_COLUMNS, RATE_COLUMNS, SHEET_ROW, VOLUME_COLUMNS

log = logging.getLogger(__name__)


def percent_to_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each traffic line's utilization percentages to fractions."""
    return _parse_measure_columns(spark, data_dir, PERCENT_COLUMNS)


def throughput_to_mbps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each traffic line's link speed and traffic rates to Mbps."""
    return _parse_measure_columns(spark, data_dir, RATE_COLUMNS)


def bytes_to_mb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each traffic line's volumes to binary megabytes (MiB)."""
    return _parse_measure_columns(spark, data_dir, VOLUME_COLUMNS)


def _parse_measure_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return measures.parse_measures(
        repartition_small_scan(
            table(spark, data_dir, "traffic_lines").select("line_id", *columns)
        )
    )


def contracted_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each site's free-text bandwidth three ways: as a plain number, by extracting its first number, and as Mbps."""
    raw_bandwidth = col("bw")
    return table(spark, data_dir, "site_master").select(
        SHEET_ROW,
        raw_bandwidth,
        decimal_number(raw_bandwidth).alias("whole_number"),
        first_number(raw_bandwidth).alias("first_number"),
        rate_to_mbps(raw_bandwidth, None).alias("mbps"),
    )


def measure_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each measure's true zeros and the missing or unparseable values that default to zero."""
    return measures.audit_measures(
        repartition_small_scan(table(spark, data_dir, "traffic_lines"))
    )


def report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's date from its Spanish-language file name."""
    return measures.summarize_report_dates(table(spark, data_dir, "traffic_lines"))


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traffic line's parsed poll time and parse status, and log the number of failures."""
    lines_df = repartition_small_scan(
        table(spark, data_dir, "traffic_lines").select("line_id", "reading_time")
    )
    parsed_df = materialize(
        measures.parse_times(lines_df, "reading_time").drop("reading_time")
    )
    if n_failed := parsed_df.filter(col("status") == "failed").count():
        log.warning("%d poll times could not be parsed", n_failed)
    return parsed_df


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each string column of the traffic lines and site master as timestamp, category or text, with supporting counts."""
    null_tokens_by_table = {
        "traffic_lines": NULL_TOKENS,
        "site_master": NULL_TOKENS + MASTER_NULL_TOKENS,
    }
    return union_by_name(
        model_ready.type_inference_stats(
            repartition_small_scan(table(spark, data_dir, table_name)), null_tokens
        ).select(lit(table_name).alias("table_name"), "*")
        for table_name, null_tokens in null_tokens_by_table.items()
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each string column of the traffic lines."""
    return model_ready.estimate_cardinality(table(spark, data_dir, "traffic_lines"))


def nullify_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link history's string and measure columns with null tokens and non-finite values set to null."""
    readings_df = history(spark, data_dir)
    return model_ready.nullify_invalid(
        readings_df.select(
            "row_id", *string_columns(readings_df), *get_measure_columns(readings_df)
        )
    )


def fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the link history's measure columns with each column's exact median."""
    readings_df = history(spark, data_dir)
    return model_ready.impute_medians(
        readings_df.select("row_id", *get_measure_columns(readings_df)),
        get_measure_columns(readings_df),
    )
