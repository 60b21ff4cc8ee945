"""Warehouse checks to run before and after a load: dry-run preview, table reconciliation and missing deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from linkgauge.execution import materialize, scratch_scope
from linkgauge.operators.deliveries import (
    CADENCE_DAYS,
    ZONE_PATTERN,
    delivery_calendar,
    silent_spells,
)
from linkgauge.operators.measures import parse_measures
from linkgauge.operators.quality import enforce
from linkgauge.operators.reconciliation import AGREES, line_changes
from linkgauge.plans.incremental import Warehouse
from linkgauge.schema import SOURCE_FILE
from linkgauge.sources.decoding import select_file_statuses
from linkgauge.sources.exports import write_csv
from linkgauge.sources.landing import scan_folder
from linkgauge.sources.ledger import open_pending, pending_reports
from linkgauge.sources.reports import read_reports, to_staged_lines


def preview_load(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return how loading each pending report would change its staged lines, without writing to the warehouse.

    ``effect`` is ``unreadable``, ``unchanged``, ``new``, ``emptied`` or ``corrected``. The counts come from
    :func:`~linkgauge.operators.reconciliation.line_changes`, except that ``n_removed`` is 0 for unreadable reports.
    Only the stored lines of the pending reports are read.
    """
    staging = warehouse.staging.lines
    with scratch_scope(files.sparkSession) as run_in_outer_scope:
        decoded = read_reports(
            open_pending(files, pending_reports(files, warehouse.ledger.signatures()))
        )
        reports = select_file_statuses(decoded).select(
            col("file_name").alias(SOURCE_FILE), "problem"
        )
        incoming = to_staged_lines(decoded)
        stored = (
            staging.read_keys(reports.select(SOURCE_FILE))
            if staging.exists()
            else incoming.limit(0)
        )
        changes = reports.join(
            line_changes(stored, incoming), SOURCE_FILE, "left"
        ).fillna(0)
        is_unreadable = col("problem").isNotNull()
        effect = (
            when(is_unreadable, "unreadable")
            .when(col("n_removed") + col("n_added") == 0, "unchanged")
            .when(col("n_stored") == 0, "new")
            .when(col("n_delivered") == 0, "emptied")
            .otherwise("corrected")
        )
        preview_columns = {
            "effect": effect,
            "n_removed": when(is_unreadable, 0).otherwise(col("n_removed")),
        }
        return run_in_outer_scope(
            materialize, changes.withColumns(preview_columns).drop("problem")
        )


def write_load_preview(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Run :func:`preview_load` on a landing folder and write the result to ``load_preview`` in the warehouse folder."""
    preview = preview_load(scan_folder(spark, input_dir), Warehouse(spark, output_dir))
    write_csv(preview, f"{output_dir}/load_preview")
    return preview


def reconcile_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each report across the three traffic tables, write ``reconciliation``, and fail on any mismatch."""
    findings = materialize(Warehouse(spark, folder).reconcile())
    write_csv(findings, f"{folder}/reconciliation")
    return enforce(findings, col("status") == AGREES)


def check_deliveries(
    spark: SparkSession,
    folder: str,
    zone_pattern: str = ZONE_PATTERN,
    cadence_days: int = CADENCE_DAYS,
) -> DataFrame:
    """Write the ``deliveries`` and ``silent_links`` reports for the staged lines, and return each zone's latest delivery.

    Fails if a zone's latest delivery is incomplete or its next one is overdue. Earlier gaps are only reported.
    """
    lines = Warehouse(spark, folder).staging.lines.read()
    calendar = materialize(delivery_calendar(lines, zone_pattern, cadence_days))
    write_csv(calendar.orderBy("zone", "day"), f"{folder}/deliveries")
    write_csv(
        silent_spells(parse_measures(lines), zone_pattern), f"{folder}/silent_links"
    )
    latest = calendar.withColumn(
        "last_day", F.max("day").over(Window.partitionBy("zone"))
    ).filter("day = last_day")
    return enforce(
        latest.drop("last_day"), (col("status") != "short") & (col("n_missed") == 0)
    )
