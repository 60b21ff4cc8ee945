"""Read many CSV files with Spark's native reader, using one scan per distinct header.

A scan maps columns by position, so it would misalign a file with a different column order. An initial pass over all
lines therefore finds each file's header. It also detects *plain* files: valid UTF-8 with one well-formed record per
line. Plain files are splittable across any number of tasks, and their rows never pass through Python.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    bool_and,
    col,
    collect_set,
    count,
    expr,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from linkgauge.execution import run_concurrently, materialize, create_local_dataframe
from linkgauge.functions.text import base_name
from linkgauge.operators.joins import lookup_join
from linkgauge.sources import filesystem
from linkgauge.sources.exports import CSV_OPTIONS

# Headers are collected to the driver, so a first line longer than this is not treated as a header.
MAX_HEADER_BYTES = 64 * 1024

QUOTED_FIELD_PATTERN = '(?<![^,])"(?:[^"]++|"")*+"(?![^,])'
# Spark's reader would drop lines with only spaces or control characters, and strip a byte-order mark at line start.
ALTERED_LINE_PATTERN = r"\A(?:[\x00-\x20]++\z|\x{FEFF})"

Header = tuple[str | None, ...]


class CsvFile(NamedTuple):
    """Metadata for a CSV file.

    ``width`` is the maximum number of fields per record, and is only reliable if ``is_plain`` is true.
    ``is_split`` is true if the file is large enough to span multiple input splits.
    """

    path: str
    header: Header
    width: int
    n_lines: int
    is_plain: bool
    is_split: bool


class CsvScan(NamedTuple):
    """Files that share a header, and their records in :func:`scan_group` format: contiguous and ordered per split."""

    files: Sequence[CsvFile]
    records: DataFrame


def inspect_csv_files(spark: SparkSession, paths: Sequence[str]) -> list[CsvFile]:
    """Collect file metadata in a single scan. Empty files and files that Spark treats as hidden are omitted."""
    if not paths:
        return []
    line = col("value")
    unquoted_text = col("bare")
    split_start = col("_metadata.file_block_start")
    lines = filesystem.scan_files(spark.read.format("text"), paths).select(
        col("_metadata.file_path").alias("uri"),
        when(split_start == 0, monotonically_increasing_id()).alias("place"),
        line,
        when(line.contains('"'), regexp_replace(line, QUOTED_FIELD_PATTERN, ""))
        .otherwise(line)
        .alias("bare"),
    )
    is_altered_by_reader = line.contains("\0") | (
        ~F.ascii(line).between(0x21, 0xFEFE) & line.rlike(ALTERED_LINE_PATTERN)
    )
    header_candidate = when(octet_length(line) <= MAX_HEADER_BYTES, line)
    file_stats = lines.groupBy("uri").agg(
        make_valid_utf8(min_by(header_candidate, "place")),
        F.max(
            octet_length(unquoted_text)
            - octet_length(replace(unquoted_text, lit(",")))
            + 1
        ),
        count("*"),
        bool_and(
            is_valid_utf8(line) & ~unquoted_text.contains('"') & ~is_altered_by_reader
        ),
        # collect_set makes Spark use hash aggregation. Otherwise the header's string aggregate would sort all lines.
        array_contains(collect_set(split_start > 0), True),
    )
    requested_paths = set(paths)
    return [
        CsvFile(
            path,
            _parse_header(first_line),
            width,
            n_lines,
            is_plain and bool(first_line),
            is_split,
        )
        for path, first_line, width, n_lines, is_plain, is_split in file_stats.withColumn(
            "uri", uri_to_path(col("uri"))
        ).collect()
        if path in requested_paths
    ]


def group_by_header(files: Iterable[CsvFile]) -> list[list[CsvFile]]:
    """Group files by header so each group can share a scan. Groups are sorted by total line count, descending."""
    groups: dict[Header, list[CsvFile]] = {}
    for file in sorted(files):
        groups.setdefault(file.header, []).append(file)
    return sorted(
        groups.values(), key=lambda group: -sum(file.n_lines for file in group)
    )


def scan_group(spark: SparkSession, group: Sequence[CsvFile]) -> DataFrame:
    """Read the data records as ``cells`` arrays, with the file's ``uri`` and the split's ``start`` offset.

    Empty or missing fields are null. If any file is not plain, each file is read by a single task.
    """
    all_plain = all(file.is_plain for file in group)
    width = max(file.width if file.is_plain else len(file.header) for file in group)
    column_names = [f"_{position}" for position in range(width)]
    reader = spark.read.format("csv").schema(
        ", ".join(f"{name} string" for name in column_names)
    )
    reader = reader.options(
        **CSV_OPTIONS, multiLine=not all_plain, maxColumns=max(width + 1, 20_480)
    )
    records = filesystem.scan_files(reader, [file.path for file in group])
    return records.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS start",
        f"array({', '.join(column_names)}) AS cells",
    )


def read_lines(
    spark: SparkSession, scans: Sequence[CsvScan], titles: Sequence[str]
) -> DataFrame:
    """Return materialized lines and file status rows, as :func:`~linkgauge.sources.decoding.decode_files` would.

    Each task assigns increasing IDs to the lines it reads. Per-split offsets then convert those IDs to line numbers
    within the file, which avoids sorting the lines.
    """
    mapped_dfs = run_concurrently(
        spark, [partial(_map_lines_to_columns, scan, titles) for scan in scans]
    )
    # Materialize the IDs before anything depends on them, so task retries cannot change them.
    lines_with_ids = materialize(
        reduce(DataFrame.union, mapped_dfs).withColumn(
            "place", monotonically_increasing_id()
        )
    )
    running_window = Window.partitionBy("uri").orderBy("start")
    split_stats = lines_with_ids.groupBy("uri", "start").agg(
        count("*").alias("n_lines"), F.max("place").alias("last")
    )
    offset = F.sum("n_lines").over(running_window) - col("last")
    path = uri_to_path(col("uri"))
    split_offsets = split_stats.select(
        "uri", "start", offset.alias("shift"), path.alias("file_path")
    )
    lines = lookup_join(
        lines_with_ids, _with_file_name(split_offsets), ["uri", "start"], ["place"]
    ).select(
        "file_path",
        "file_name",
        (col("place") + col("shift")).alias("line_no"),
        "cells",
        "extra",
    )
    headers = [(file.path, file.header) for scan in scans for file in scan.files]
    file_statuses = _with_file_name(
        create_local_dataframe(spark, headers, "file_path string, header array<string>")
    )
    return lines.unionByName(file_statuses, allowMissingColumns=True)


def uri_to_path(uri: Column) -> Column:
    """Decode a scan's file URI to the path used in file listings. Scans URL-encode paths but leave ``+`` unescaped."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _parse_header(line: str | None) -> Header:
    return tuple(
        field or None
        for field in next(csv.reader(io.StringIO(line or "", newline="")), ())
    )


def _map_lines_to_columns(scan: CsvScan, titles: Sequence[str]) -> DataFrame:
    """Drop all-null records, align ``cells`` with ``titles``, and put the remaining columns in the ``extra`` map."""
    header = scan.files[0].header
    positions = {
        title: position
        for position, title in reversed(list(enumerate(header)))
        if title
    }
    extra_titles = [
        title for title in dict.fromkeys(header) if title and title not in titles
    ]

    def select_cells(selected_titles: Sequence[str]) -> Column:
        cell_exprs = (
            f"get(cells, {positions[title]})" if title in positions else "NULL"
            for title in selected_titles
        )
        return expr(f"array({', '.join(cell_exprs)})").cast("array<string>")

    extra = map_from_arrays(
        lit(extra_titles).cast("array<string>"), select_cells(extra_titles)
    )
    records = scan.records.filter(array_max("cells").isNotNull())
    return records.select(
        "uri", "start", select_cells(titles).alias("cells"), extra.alias("extra")
    )


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn("file_name", base_name(col("file_path")))
