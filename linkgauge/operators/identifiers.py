"""Build the mapping from node name to installation id from monthly sheets with inconsistent layouts.

Sheets are passed as rows of ``file_name``, ``row_no`` and ``cells``, including title and header rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    min_by,
    nullifzero,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from linkgauge.errors import InputError
from linkgauge.execution import measure
from linkgauge.functions.text import canonical
from linkgauge.operators.joins import lookup_join
from linkgauge.operators.ordering import keep_last
from linkgauge.schema import NODE, SERVICE, SHEET_ROW

# The header row is detected by matching the pattern against this many leading rows.
HEADER_SEARCH_ROWS = 10
HEADER_PATTERN = "NODE NAME|DS_INSTALA"


def locate_headers(sheets_df: DataFrame) -> DataFrame:
    """Find each file's header row, and the position and header text of its name and id columns.

    The header is the first row within ``HEADER_SEARCH_ROWS`` that matches ``HEADER_PATTERN``. If none matches, the
    first row is used and ``detected`` is false.
    """
    row_text = upper(array_join("cells", " ", ""))
    is_header = (col("row_no") <= HEADER_SEARCH_ROWS) & row_text.rlike(HEADER_PATTERN)
    candidate = struct(
        col("row_no").alias("header_row"), is_header.alias("detected"), "cells"
    )
    headers_df = sheets_df.groupBy("file_name").agg(
        min_by(candidate, struct(~is_header, "row_no")).alias("header")
    )

    titles = transform("header.cells", canonical)
    name_position = _first_position(
        titles, lambda title: title.contains("NODE") | title.contains("SERVICIO")
    )
    id_position = _first_position(
        titles, lambda title: title.contains("DS") & title.contains("INSTALA")
    )
    return headers_df.select(
        "file_name",
        "header.header_row",
        "header.detected",
        name_position.alias("name_position"),
        id_position.alias("id_position"),
        try_element_at(titles, name_position).alias("name_header"),
        try_element_at(titles, id_position).alias("id_header"),
    )


def describe_sheets(sheets_df: DataFrame) -> DataFrame:
    """Return the output of :func:`locate_headers` plus ``n_data_rows``, the number of rows below the header."""
    headers = measure(locate_headers(sheets_df))
    joined_df = lookup_join(
        sheets_df.select("file_name", "row_no"), headers, ["file_name"], ["row_no"]
    )
    return joined_df.groupBy(headers.frame.columns).agg(
        count_if(expr("row_no > header_row")).alias("n_data_rows")
    )


def build_identifier_map(sheets_df: DataFrame) -> DataFrame:
    """Extract one ``ds_instalacion`` per ``node_name`` from the ``.xlsx`` files, both trimmed and upper-cased.

    Deduplication keeps the last pair by file name and row number. Files missing either column are skipped, and
    ``InputError`` is raised if no file has both.
    """
    workbooks_df = sheets_df.filter(col("file_name").endswith(".xlsx"))
    positions_df = locate_headers(workbooks_df).select(
        "file_name", "header_row", "name_position", "id_position"
    )
    layouts = measure(positions_df.dropna())
    if layouts.frame.isEmpty():
        raise InputError(
            "no monthly workbook has both a node name column and an installation id column"
        )
    pairs_df = (
        lookup_join(workbooks_df, layouts, ["file_name"], ["row_no"])
        .filter(col("row_no") > col("header_row"))
        .select(
            canonical(try_element_at("cells", "name_position")).alias(NODE),
            canonical(try_element_at("cells", "id_position")).alias("ds_instalacion"),
            "file_name",
            "row_no",
        )
        .filter(col(NODE).isNotNull() & (col("ds_instalacion") != ""))
    )
    return keep_last(pairs_df, [NODE], ["file_name", "row_no"]).select(
        NODE, "ds_instalacion"
    )


def diagnose_unmatched(
    lines_df: DataFrame, master_df: DataFrame, identifier_map_df: DataFrame
) -> DataFrame:
    """Return each ``servicio`` with no exact match in the master, with its ``n_lines`` and a diagnosis.

    Ignoring case and surrounding whitespace, ``finding`` is ``spelling`` if the master contains the name,
    ``identifier`` if it contains the name's installation id, ``unlisted`` if only the identifier map has an id for it,
    and ``unknown`` otherwise. The first two cases also report the last matching master row.
    """
    service_counts_df = (
        lines_df.filter(col(SERVICE) != "")
        .groupBy(SERVICE)
        .agg(count("*").alias("n_lines"))
    )
    master_names_df = master_df.select(col(NODE).alias(SERVICE)).distinct()
    unmatched_df = service_counts_df.join(
        master_names_df, SERVICE, "left_anti"
    ).withColumn("name", canonical(col(SERVICE)))

    def get_last_site_per_key(
        source_col: str, key_col: str, output_col: str
    ) -> DataFrame:
        grouped = master_df.groupBy(canonical(col(source_col)).alias(key_col))
        return grouped.agg(F.max(struct(SHEET_ROW, NODE)).alias(output_col))

    lookup_dfs = [
        get_last_site_per_key(NODE, "name", "by_spelling"),
        identifier_map_df.withColumnRenamed(NODE, "name"),
        get_last_site_per_key("ds", "ds_instalacion", "by_identifier"),
    ]
    for lookup_df in lookup_dfs:
        unmatched_df = lookup_join(
            unmatched_df,
            lookup_df.filter(lookup_df[0] != ""),
            lookup_df.columns[:1],
            [SERVICE],
        )
    finding_columns = {
        "spelling": "by_spelling",
        "identifier": "by_identifier",
        "unlisted": "ds_instalacion",
        "unknown": SERVICE,
    }
    finding = coalesce(
        *(
            when(col(column).isNotNull(), name)
            for name, column in finding_columns.items()
        )
    )
    site = coalesce("by_spelling", "by_identifier").alias("site")
    return (
        unmatched_df.select(
            SERVICE, "n_lines", "ds_instalacion", finding.alias("finding"), site
        )
        .select("*", "site.*")
        .drop("site")
    )


def _first_position(titles: Column, predicate: Callable[[Column], Column]) -> Column:
    return nullifzero(array_position(transform(titles, predicate), True)).cast("int")
