"""Manually maintained lookup tables: the site master, recovered names, critical channels and monthly identifier sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from linkgauge.errors import InputError
from linkgauge.execution import materialize
from linkgauge.functions.text import canonical, empty_to_null
from linkgauge.operators.columns import normalize_headers
from linkgauge.operators.ordering import ranked
from linkgauge.schema import SHEET_ROW
from linkgauge.sources import filesystem
from linkgauge.sources.decoding import decode_files, select_lines, select_file_statuses
from linkgauge.sources.landing import has_extension, scan_folder

LOOKUP_HEADER_ROWS = {".xlsx": 1, ".parquet": 1}


def decode_lookups(files_df: DataFrame) -> DataFrame:
    """Decode workbooks and Parquet files into lines and file status rows, with trimmed, upper-cased headers.

    A file with duplicate headers after normalisation is rejected in the same way as an unreadable file.
    """
    lookup_files_df = files_df.filter(
        has_extension(col("file_name"), list(LOOKUP_HEADER_ROWS))
    )
    decoded_df = decode_files(lookup_files_df, LOOKUP_HEADER_ROWS)
    headers = array_compact("header")
    collision_error = when(
        array_size(headers) > array_size(array_distinct(headers)),
        "headers collide once normalised",
    )
    return (
        decoded_df.withColumn(
            "header", transform("header", lambda name: empty_to_null(canonical(name)))
        )
        .withColumn("problem", coalesce("problem", collision_error))
        .filter(col("problem").isNull() | col("line_no").isNull())
    )


def to_lookup_records(decoded_df: DataFrame) -> DataFrame:
    """Return one row per line with ``headers`` and a map of values, so lookups with any schema can share one table."""
    entries = F.filter(
        arrays_zip("header", "cells"),
        lambda entry: entry.header.isNotNull() & entry.cells.isNotNull(),
    )
    headers = array_compact("header").alias("headers")
    record = map_from_entries(entries).alias("record")
    return select_lines(decoded_df).select(
        "file_path", "file_name", "line_no", headers, record
    )


def pivot_lookup_records(records_df: DataFrame, file_name: str) -> DataFrame:
    """Pivot one file's :func:`to_lookup_records` output to a column per header, with the row order in ``sheet_row``."""
    lines_df = records_df.filter(col("file_name") == file_name)
    first_row = lines_df.select("headers").first()
    if first_row is None:
        raise InputError(f"no lines were converted from {file_name}")
    columns = [
        try_element_at("record", lit(name)).alias(name) for name in first_row.headers
    ]
    return lines_df.select(col("line_no").alias(SHEET_ROW), *columns)


def select_sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Select ``file_name``, ``row_no`` and ``cells`` from sheets that were decoded without a header."""
    return select_lines(decoded_df).select("file_name", "row_no", "cells")


def read_lookup(
    spark: SparkSession, path: str | None, ordered: bool = False
) -> DataFrame | None:
    """Read a workbook, CSV file or Parquet table with normalised headers. Return ``None`` if it does not exist.

    If ``ordered`` is true, the result includes ``sheet_row``: the existing column if present, otherwise the row position.
    """
    if not path or not filesystem.exists(spark, path):
        return None
    if path.lower().endswith((".xlsx", ".xls", ".csv")):
        sheet_df = normalize_headers(_read_sheet(spark, path))
        return sheet_df if ordered else sheet_df.drop(SHEET_ROW)
    raw_df = spark.read.parquet(path)
    lookup_df = normalize_headers(raw_df)
    if not ordered or SHEET_ROW in lookup_df.columns:
        return lookup_df
    indexed_df = raw_df.withColumn(
        "_place", struct("_metadata.file_path", "_metadata.row_index")
    )
    return ranked(
        indexed_df.toDF(*lookup_df.columns, "_place"), ["_place"], SHEET_ROW
    ).select(SHEET_ROW, *lookup_df.columns)


def _read_sheet(spark: SparkSession, path: str) -> DataFrame:
    decoded_df = materialize(
        decode_files(scan_folder(spark, path), {".xlsx": 1, ".csv": 1})
    )
    file_status = select_file_statuses(decoded_df).first()
    if file_status is None or file_status.problem:
        raise InputError(
            f"cannot read {path}: {file_status.problem if file_status else 'the file is empty'}"
        )
    columns = [
        get("cells", position).alias(name)
        for position, name in enumerate(file_status.header)
        if name
    ]
    order_columns = (
        []
        if SHEET_ROW in file_status.header
        else [col("row_no").cast("long").alias(SHEET_ROW)]
    )
    return (
        select_lines(decoded_df)
        .select(*order_columns, *columns)
        .withColumn(SHEET_ROW, col(SHEET_ROW).cast("long"))
    )
