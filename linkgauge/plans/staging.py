"""File ingestion jobs: stage traffic reports and convert lookup lists to tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from linkgauge.errors import InputError
from linkgauge.execution import run_concurrently, materialize, scratch_scope
from linkgauge.operators.columns import select_columns
from linkgauge.operators.extra_columns import data_dictionary
from linkgauge.operators.measures import with_report_date_by_file
from linkgauge.operators.ordering import ranked
from linkgauge.operators.quality import enforce
from linkgauge.plans.manifest import RunManifest
from linkgauge.schema import NODE, REPORT_DATE, SERVICE, SOURCE_FILE
from linkgauge.sources.decoding import log_rejected, rejected_files
from linkgauge.sources.exports import write_csv
from linkgauge.sources.landing import scan_folder
from linkgauge.sources.lookups import decode_lookups, to_lookup_records
from linkgauge.sources.reports import (
    check_headers,
    read_reports,
    select_readable_reports,
    to_staged_lines,
)
from linkgauge.sources.tables import BatchTable, PartitionedTable, WriteResult

# Maximum lines per report to number in a single task. Longer reports are range-partitioned.
MAX_WINDOW_LINES = 500_000


def lines_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table of report lines partitioned by report, so replacing a report rewrites only its partition."""
    return PartitionedTable(
        spark, path, [SOURCE_FILE], spread_by=[SERVICE], watched=[REPORT_DATE, NODE]
    )


def monthly_table(spark: SparkSession, path: str) -> BatchTable:
    """Return a table of report lines partitioned by month, for jobs that always do a full overwrite."""
    return BatchTable(spark, path, time=REPORT_DATE, watched=[REPORT_DATE, NODE])


class StagingArea:
    """The staging tables in a folder: the staged ``lines`` and the files ``rejected`` during ingestion."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.lines = lines_table(spark, f"{folder}/staging")
        self.rejected = BatchTable(spark, f"{folder}/rejected_files")

    def replace(self, files: DataFrame) -> WriteResult:
        """Overwrite the staging tables with the reports in ``files``. Raises ``InputError`` if there are none."""
        decoded = read_reports(files)
        if decoded.isEmpty():
            raise InputError("there are no report files to stage")
        rejected = rejected_files(decoded)
        write_result, *_ = run_concurrently(
            self._spark,
            [
                lambda: self.lines.replace(
                    self.lines.gather(to_staged_lines(decoded)), clustered=True
                ),
                lambda: self.rejected.replace(rejected),
                lambda: log_rejected(rejected),
            ],
        )
        return write_result

    def adopt(
        self, lines: DataFrame, line_counts: DataFrame | None = None
    ) -> WriteResult:
        """Overwrite the table with externally staged lines. Lines with only a ``line_id`` are numbered per file.

        Unless a report is too long for one task, a single shuffle both numbers the lines and clusters them by partition.
        ``line_counts`` holds the line count of each report, if the caller has already computed it.
        """
        line_counts = (
            self.lines.count_keys(lines) if line_counts is None else line_counts
        )
        dated_lines = with_report_date_by_file(lines, line_counts)
        if "line_no" in lines.columns:
            return self.lines.replace(dated_lines, sizes=line_counts)
        columns = list(
            dict.fromkeys([*lines.drop("line_id").columns, "line_no", REPORT_DATE])
        )
        if (
            not line_counts.toDF(SOURCE_FILE, "n_lines")
            .filter(col("n_lines") > MAX_WINDOW_LINES)
            .isEmpty()
        ):
            return self.lines.replace(
                select_columns(add_line_numbers(dated_lines, "line_id"), columns),
                sizes=line_counts,
            )
        repartitioned = dated_lines.withColumn(
            "_folder", self.lines.folder_name(lines, line_counts)
        ).repartition("_folder")
        line_no = (
            row_number()
            .over(Window.partitionBy("_folder", SOURCE_FILE).orderBy("line_id"))
            .cast("long")
        )
        return self.lines.replace(
            select_columns(repartitioned.withColumn("line_no", line_no), columns),
            clustered=True,
            sizes=line_counts,
        )

    def merge(self, files: DataFrame) -> ReportBatch:
        """Upsert the reports in ``files``. Each readable report replaces its existing lines, even if it is now empty.

        Unreadable reports leave their existing lines unchanged. All replacements in a call are committed atomically.
        """
        batch = self.receive(files)
        self.lines.upsert(self.lines.gather(batch.lines), batch.reports, clustered=True)
        return batch

    def receive(self, files: DataFrame, token: str | None = None) -> ReportBatch:
        """Read the reports in ``files`` once and append the unreadable ones to the ``rejected`` table."""
        decoded = read_reports(files)
        n_rejected = log_rejected(rejected_files(decoded))
        if n_rejected:
            self.rejected.append(rejected_files(decoded), token)
        return ReportBatch(
            to_staged_lines(decoded), select_readable_reports(decoded), n_rejected
        )


class ReportBatch(NamedTuple):
    """The lines and names of the readable reports in a batch of files, and the number of unreadable reports."""

    lines: DataFrame
    reports: DataFrame
    n_rejected: int


def stage_input_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> StagingArea:
    """Stage all reports at the top level of a landing folder, overwriting the staging table."""
    staging = StagingArea(spark, output_dir)
    with scratch_scope(spark):
        RunManifest(spark, output_dir).record(
            "stage", {"staging": staging.replace(scan_folder(spark, input_dir))}
        )
    return staging


def write_data_dictionary(
    spark: SparkSession, staging_path: str, output_dir: str
) -> DataFrame:
    """Write a ``data_dictionary`` describing every column found in a staging table's reports."""
    dictionary = materialize(data_dictionary(lines_table(spark, staging_path).read()))
    write_csv(
        dictionary.orderBy(desc("is_known"), "column_name"),
        f"{output_dir}/data_dictionary",
    )
    return dictionary


def validate_input_folder(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write ``header_findings`` for all reports in a landing folder, then fail if any is unreadable or incomplete."""
    findings = BatchTable(spark, f"{output_dir}/header_findings").replace(
        check_headers(scan_folder(spark, input_dir))
    )
    enforce(findings.read(), col("status") == "ok")


def add_line_numbers(lines: DataFrame, order_by: str) -> DataFrame:
    """Replace the global ordering column ``order_by`` with the per-file ``line_no`` that staging would assign."""
    return ranked(
        lines, [order_by], "line_no", [SOURCE_FILE], n_rows=lines.count()
    ).drop("line_no_total", order_by)


def convert_lookups(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the lookup lists in ``files`` to the Parquet table ``lookups``, and rejects to ``rejected_lookups``."""
    spark = files.sparkSession
    decoded = materialize(decode_lookups(files))
    lookups = BatchTable(spark, f"{output_dir}/lookups")
    rejected = BatchTable(spark, f"{output_dir}/rejected_lookups")
    log_rejected(rejected.replace(rejected_files(decoded)).read())
    return lookups.replace(to_lookup_records(decoded)).read()
