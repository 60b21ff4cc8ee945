"""Build the site master table: one row per installation, with node name corrections applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from linkgauge.functions.missing import blank_tokens
from linkgauge.functions.names import col
from linkgauge.functions.text import canonical, empty_to_null
from linkgauge.operators.columns import (
    find_column,
    map_columns,
    normalize_headers,
    select_columns,
)
from linkgauge.operators.ordering import keep_last
from linkgauge.schema import NODE, SHEET_ROW

# The installation id and node name are each read from the first column whose header contains one of these substrings.
KEY_FRAGMENTS = ("DS",)
NAME_FRAGMENTS = ("NODE", "NAME")


def build_master(
    sites_df: DataFrame, recovered_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the site list and apply corrected node names.

    Both inputs require ``sheet_row`` and are deduplicated to the last row per installation id, ignoring case and
    surrounding whitespace. Sites without an id are all kept and never matched. Every site column is returned as a
    string, with ``''`` for missing values. Corrections are skipped if ``recovered_df`` is ``None`` or lacks an id
    or name column.
    """
    sites_df = normalize_headers(sites_df)
    if NODE in sites_df.columns:
        sites_df = sites_df.withColumn(NODE, F.col(NODE).cast("string"))
    key_column = find_column(sites_df, KEY_FRAGMENTS)
    if not key_column:
        return _normalize_text_columns(sites_df)

    keyed_df = sites_df.withColumn("_key", empty_to_null(canonical(col(key_column))))
    deduplicated_df = keep_last(
        keyed_df.filter(F.col("_key").isNotNull()), ["_key"], [SHEET_ROW]
    )
    corrections_df = _get_name_corrections(recovered_df)
    if corrections_df is not None:
        original_name = F.col(NODE) if NODE in sites_df.columns else lit(None)
        corrected_df = deduplicated_df.join(corrections_df, "_key", "left").withColumn(
            NODE, coalesce("_name", original_name)
        )
        deduplicated_df = select_columns(corrected_df, [*keyed_df.columns, NODE])
    # Sites without an id bypass the shuffle, where their shared null key would cause skew.
    all_sites_df = deduplicated_df.unionByName(
        keyed_df.filter(F.col("_key").isNull()), allowMissingColumns=True
    )
    return _normalize_text_columns(all_sites_df.drop("_key"))


def _get_name_corrections(recovered_df: DataFrame | None) -> DataFrame | None:
    if recovered_df is None:
        return None
    recovered_df = normalize_headers(recovered_df)
    key_column = find_column(recovered_df, KEY_FRAGMENTS)
    name_column = find_column(recovered_df, NAME_FRAGMENTS)
    if not (key_column and name_column):
        return None
    corrections_df = recovered_df.select(
        canonical(col(key_column)).alias("_key"),
        col(name_column).cast("string").alias("_name"),
        SHEET_ROW,
    )
    return keep_last(
        corrections_df.filter(F.col("_key") != ""), ["_key"], [SHEET_ROW]
    ).drop(SHEET_ROW)


def _normalize_text_columns(sites_df: DataFrame) -> DataFrame:
    return map_columns(
        sites_df, [name for name in sites_df.columns if name != SHEET_ROW], blank_tokens
    )
