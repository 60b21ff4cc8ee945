"""Read traffic reports, whose columns may be reordered or missing from one file to the next."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, array_join, array_size, col, lit, when

from linkgauge.execution import run_concurrently, materialize, create_local_dataframe
from linkgauge.functions.times import report_date
from linkgauge.operators.quality import enforce
from linkgauge.schema import (
    EXTRA_COLUMNS,
    REPORT_DATE,
    REPORT_HEADERS,
    REQUIRED_HEADERS,
    SOURCE_FILE,
)
from linkgauge.sources import csv_scans
from linkgauge.sources.csv_records import scan_records
from linkgauge.sources.decoding import decode_files, select_lines, select_file_statuses
from linkgauge.sources.landing import filter_report_files

# Header row number by file extension. Workbooks start with two title rows.
HEADER_ROWS = {".xlsx": 3, ".csv": 1}
# Limit the query plan size. Reports with rarer headers or more fields fall back to the decoder, with the same output.
MAX_CSV_SCANS = 32
MAX_SCANNED_FIELDS = 500


def read_reports(files: DataFrame) -> DataFrame:
    """Read the reports in ``files`` and return their materialised lines and file status rows.

    Plain CSV files in a filesystem folder use Spark's CSV reader, which splits large files. Large files with quoted
    line breaks are split by :mod:`~linkgauge.sources.csv_records`. All other files go through the decoder.
    """
    spark = files.sparkSession
    scans = [] if "content" in files.columns else _build_csv_scans(files)
    if not scans:
        return materialize(decode_reports(files))
    scanned_paths_df = create_local_dataframe(
        spark,
        [(file.path,) for scan in scans for file in scan.files],
        "file_path string",
    )
    decoded_df, scanned_df = run_concurrently(
        spark,
        [
            lambda: materialize(
                decode_reports(files.join(scanned_paths_df, "file_path", "left_anti"))
            ),
            lambda: csv_scans.read_lines(spark, scans, list(REPORT_HEADERS)),
        ],
    )
    return decoded_df.unionByName(scanned_df, allowMissingColumns=True)


def _build_csv_scans(files: DataFrame) -> list[csv_scans.CsvScan]:
    spark = files.sparkSession
    name = col("file_name")
    path_rows = (
        filter_report_files(files)
        .filter(name.endswith(".csv") & ~name.startswith("_"))
        .select("file_path")
        .collect()
    )
    csv_files = csv_scans.inspect_csv_files(spark, [path for (path,) in path_rows])
    plain_files = {
        file for file in csv_files if file.is_plain and file.width <= MAX_SCANNED_FIELDS
    }
    large_files = {
        file
        for file in csv_files
        if file.is_split and 0 < len(file.header) <= MAX_SCANNED_FIELDS
    } - plain_files

    def scan_plain_files(group: list[csv_scans.CsvFile]) -> csv_scans.CsvScan:
        return csv_scans.CsvScan(group, csv_scans.scan_group(spark, group))

    scan_builders = [
        partial(scan_plain_files, group)
        for group in csv_scans.group_by_header(plain_files)[:MAX_CSV_SCANS]
    ]
    scan_builders += [
        partial(scan_records, spark, group)
        for group in csv_scans.group_by_header(large_files)[:MAX_CSV_SCANS]
    ]
    return [scan for scan in run_concurrently(spark, scan_builders) if scan.files]


def decode_reports(files: DataFrame) -> DataFrame:
    """Decode the reports in ``files`` into lines and file status rows. Each file is parsed by a single task."""
    return decode_files(filter_report_files(files), HEADER_ROWS, list(REPORT_HEADERS))


def to_staged_lines(decoded_df: DataFrame) -> DataFrame:
    """Return report lines as string columns, with the source file, line number and date parsed from the file name.

    Each report column maps to the first header that matches exactly, and is null if the file has no such header.
    Values under other headers go into the ``extra_columns`` map, so that a new column in one file does not
    change the table's schema.
    """
    return select_lines(decoded_df).select(
        col("file_name").alias(SOURCE_FILE),
        "line_no",
        report_date(col("file_name")).alias(REPORT_DATE),
        *(
            col("cells")[position].alias(name)
            for position, name in enumerate(REPORT_HEADERS.values())
        ),
        col("extra").alias(EXTRA_COLUMNS),
    )


def select_readable_reports(decoded_df: DataFrame) -> DataFrame:
    """Return the ``source_file`` of every readable report, including those with no lines."""
    return (
        select_file_statuses(decoded_df)
        .filter(col("problem").isNull())
        .select(col("file_name").alias(SOURCE_FILE))
    )


def check_headers(files: DataFrame, strict: bool = False) -> DataFrame:
    """Return each report's ``status`` (ok, incomplete or unreadable), missing required headers and unknown header count."""
    header = col("header")
    missing_headers = array_join(array_except(lit(list(REQUIRED_HEADERS)), header), ";")
    results_df = decode_files(
        filter_report_files(files), HEADER_ROWS, with_lines=False
    ).select(
        "file_name",
        when(header.isNull(), "unreadable")
        .when(missing_headers == "", "ok")
        .otherwise("incomplete")
        .alias("status"),
        missing_headers.alias("missing_columns"),
        array_size(array_except(header, lit([*REPORT_HEADERS, None]))).alias(
            "n_unknown"
        ),
    )
    return enforce(results_df, col("status") == "ok") if strict else results_df
