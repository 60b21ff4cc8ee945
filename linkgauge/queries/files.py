"""Queries that list, validate and ingest the files in the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from linkgauge.execution import (
    run_concurrently,
    new_scratch_path,
    repartition_small_scan,
)
from linkgauge.operators.joins import lookup_join
from linkgauge.operators.measures import with_report_date
from linkgauge.plans.incremental import Warehouse
from linkgauge.plans.staging import StagingArea, convert_lookups, add_line_numbers
from linkgauge.plans.upkeep import preview_load
from linkgauge.queries.tables import STAGED_COLUMNS, read_landed_files, table
from linkgauge.schema import REPORT_COLUMNS, SOURCE_FILE
from linkgauge.sources.landing import SIGNATURE_COLUMNS, manifest
from linkgauge.sources.ledger import Ledger, open_pending, pending_reports
from linkgauge.sources.reports import check_headers
from linkgauge.sources.versions import VERSION_COLUMN, with_version


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report files with the signature that identifies each file's version."""
    return manifest(read_landed_files(spark, data_dir)).select(*SIGNATURE_COLUMNS)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports that are new or modified since the last load, and flag the latest one."""
    return pending_reports(
        read_landed_files(spark, data_dir), table(spark, data_dir, "processed_files")
    )


def commit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the existing ledger entries, commit every report's signature, and flag the new signatures."""
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    ledger.reset()
    ledger.commit(table(spark, data_dir, "processed_files"))
    base_version = ledger.table.last_version()
    ledger.commit(manifest(read_landed_files(spark, data_dir)))
    return with_version(ledger.table.read()).select(
        *SIGNATURE_COLUMNS, (col(VERSION_COLUMN) > base_version.name).alias("is_new")
    )


def validate_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify reports that are unreadable or missing a column required for enrichment or labelling."""
    return check_headers(repartition_small_scan(read_landed_files(spark, data_dir)))


def read_csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV reports as string columns, regardless of column order."""
    return _read_reports(spark, data_dir, ".csv")


def read_workbook_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of every Excel report as string columns."""
    return _read_reports(spark, data_dir, ".xlsx")


def _read_reports(spark: SparkSession, data_dir: str, extension: str) -> DataFrame:
    files = repartition_small_scan(
        read_landed_files(spark, data_dir).filter(col("file_path").endswith(extension))
    )
    batch = StagingArea(spark, new_scratch_path(spark, "staging")).receive(files)
    return batch.lines.select(SOURCE_FILE, "line_no", *REPORT_COLUMNS)


def stage_traffic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reports to one staging table that records each line's source file and report date."""
    staging = StagingArea(spark, new_scratch_path(spark, "staging"))
    staging.replace(repartition_small_scan(read_landed_files(spark, data_dir)))
    return staging.lines.read().select(*STAGED_COLUMNS)


def upsert_redelivered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending reports into the staging table. ``origin`` marks each line as kept, replaced or added."""
    staging = StagingArea(spark, new_scratch_path(spark, "staging"))
    existing_lines = table(spark, data_dir, "traffic_lines")
    files = repartition_small_scan(read_landed_files(spark, data_dir))
    _, pending = run_concurrently(
        spark,
        [
            lambda: staging.lines.replace(
                with_report_date(add_line_numbers(existing_lines, "line_id"))
            ),
            lambda: open_pending(files, pending_files(spark, data_dir)),
        ],
    )
    upserted_reports = staging.merge(pending).reports
    existing_reports = (
        existing_lines.select(SOURCE_FILE)
        .distinct()
        .withColumn("origin", lit("replaced"))
    )
    origins = upserted_reports.join(existing_reports, SOURCE_FILE, "left").fillna(
        {"origin": "added"}
    )
    merged = lookup_join(
        staging.lines.read(), origins, [SOURCE_FILE], ["line_no"]
    ).fillna({"origin": "kept"})
    return merged.select(SOURCE_FILE, "line_no", "origin", *REPORT_COLUMNS)


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged lines that loading each pending report would remove and add."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    existing_lines = table(spark, data_dir, "traffic_lines")
    warehouse.ledger.commit(table(spark, data_dir, "processed_files"))
    warehouse.staging.lines.replace(
        with_report_date(add_line_numbers(existing_lines, "line_id"))
    )
    return preview_load(
        repartition_small_scan(read_landed_files(spark, data_dir)), warehouse
    )


def convert_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the lookup files to Parquet with normalised headers, and return one row per cell."""
    converted = convert_lookups(
        repartition_small_scan(read_landed_files(spark, data_dir, "mapping")),
        new_scratch_path(spark, "lookups"),
    )
    return converted.select(
        "file_path", "line_no", explode("record").alias("column_name", "cell_value")
    )
