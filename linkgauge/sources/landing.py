"""List and read the files in landing folders as DataFrames.

A file listing has ``file_path``, ``file_name``, ``modified_at`` and ``size_bytes``. It comes from a filesystem folder,
or from a landing table into which an upstream collector has packed many small files. The latter also has ``content``.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    timestamp_millis,
    unix_seconds,
)

from linkgauge.errors import InputError
from linkgauge.execution import new_scratch_path, create_local_dataframe
from linkgauge.functions.text import base_name
from linkgauge.functions.times import ntz_to_utc_timestamp
from linkgauge.sources import filesystem
from linkgauge.sources.formats import can_open

LANDING_SCHEMA = "file_path string, modified_at timestamp_ntz, content binary"
MAX_ROW_BYTES = 1024**3
REPORT_EXTENSIONS = (".xlsx", ".xls", ".csv")
SIGNATURE_COLUMNS = ("file_name", "mtime_s", "size_bytes")


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder non-recursively, or a single file. No files are opened, so the result has no ``content``."""
    if not filesystem.exists(spark, folder):
        raise InputError(f"there is no folder {folder}")
    listing_df = create_local_dataframe(
        spark,
        filesystem.list_files(spark, folder),
        "file_path string, ms long, size_bytes long",
    )
    name = base_name(col("file_path"))
    modified_at = timestamp_millis("ms")
    return listing_df.select(
        "file_path",
        name.alias("file_name"),
        modified_at.alias("modified_at"),
        "size_bytes",
    )


def read_file_contents(files_df: DataFrame) -> DataFrame:
    """Read exactly the listed files on the executors and return ``file_path``, ``file_name`` and ``content``.

    Spark cannot read files that are named ``_...`` or are too large for a row. Their ``content`` is null, which tells
    the task to stream them by path. If only Spark can access the storage, it reads renamed copies of those that fit.
    """
    if "content" in files_df.columns:
        return files_df.select("file_path", "file_name", "content")
    spark = files_df.sparkSession
    size = col("size_bytes")
    name = col("file_name")
    # As with any Spark file scan, planning needs the file list on the driver.
    is_scannable = (size > 0) & (size <= MAX_ROW_BYTES) & ~name.rlike("^[_.]")
    file_rows = files_df.select("file_path", "file_name", size, is_scannable).collect()
    scannable_paths = [path for path, _, _, scannable in file_rows if scannable]
    empty_files = [(path, name, b"") for path, name, size, _ in file_rows if not size]
    streamed_files = [
        (path, name, None)
        for path, name, size, scannable in file_rows
        if size and not scannable
    ]
    scan_dfs = [
        filesystem.scan_binary_files(spark, scannable_paths).select(
            "path", base_name(col("path")), "content"
        )
    ]
    if streamed_files and not can_open(streamed_files[0][0]):
        paths_within_limit = {
            path for path, _, size, _ in file_rows if size <= MAX_ROW_BYTES
        }
        scan_dfs.append(
            _scan_copies(
                spark,
                [path for path, _, _ in streamed_files if path in paths_within_limit],
            )
        )
        streamed_files = [
            entry for entry in streamed_files if entry[0] not in paths_within_limit
        ]
    unscanned_df = create_local_dataframe(
        spark,
        empty_files + streamed_files,
        "file_path string, file_name string, content binary",
    )
    return reduce(lambda acc, df: acc.union(df), scan_dfs, unscanned_df)


def _scan_copies(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    folder = new_scratch_path(spark, "copies")
    for index, path in enumerate(paths):
        filesystem.copy_file(spark, path, f"{folder}/{index}")
    copies_df = filesystem.scan_binary_files(
        spark, [f"{folder}/{index}" for index in range(len(paths))]
    )
    original_paths_df = create_local_dataframe(
        spark, enumerate(paths), "number long, file_path string"
    )
    joined_df = copies_df.withColumn(
        "number", base_name(col("path")).cast("long")
    ).join(original_paths_df, "number")
    return joined_df.select("file_path", base_name(col("file_path")), "content")


def filter_landed_files(landing_df: DataFrame, folder: str) -> DataFrame:
    """Return the files directly under ``folder`` in a landing table, which stores relative paths and UTC timestamps."""
    name = base_name(col("file_path"))
    prefix = folder.rstrip("/") + "/"
    in_folder = col("file_path").startswith(prefix) & (
        col("file_path") == concat(lit(prefix), name)
    )
    return landing_df.filter(in_folder).select(
        "file_path",
        name.alias("file_name"),
        ntz_to_utc_timestamp(col("modified_at")).alias("modified_at"),
        octet_length("content").cast("long").alias("size_bytes"),
        "content",
    )


def has_extension(name: Column, extensions: Sequence[str]) -> Column:
    return reduce(operator.or_, (name.endswith(extension) for extension in extensions))


def filter_report_files(files_df: DataFrame) -> DataFrame:
    """Keep files with a traffic report extension, excluding hidden files."""
    name = col("file_name")
    return files_df.filter(
        has_extension(name, REPORT_EXTENSIONS) & ~name.startswith(".")
    )


def manifest(files_df: DataFrame) -> DataFrame:
    """Return each report's signature (name, modification time in whole seconds and size) for detecting rewrites."""
    return filter_report_files(files_df).select(
        "file_name",
        unix_seconds("modified_at").alias("mtime_s"),
        "size_bytes",
        "modified_at",
    )
