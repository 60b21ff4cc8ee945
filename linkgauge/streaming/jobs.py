"""Structured Streaming jobs.

Each job runs its micro-batches through the same operators as the batch jobs, so results are consistent and large
lookups use the same skew-safe joins. A micro-batch is committed with its batch ID as an idempotency token, and the
checkpoint is stored inside the target table, so a batch replayed after a restart is detected and skipped.
There is no watermark, because late readings must never be dropped.

Without ``interval``, a job processes the available data and stops. With one, such as ``"1 minute"``, it keeps running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkgauge.config import DECISION_THRESHOLD, check_decision_threshold
from linkgauge.execution import scratch_scope
from linkgauge.ml.model import RiskModel
from linkgauge.operators.columns import select_columns
from linkgauge.operators.enrichment import SiteLookup
from linkgauge.plans.incremental import Warehouse, load_reports
from linkgauge.plans.label_tables import NodeLabels
from linkgauge.plans.staging import StagingArea
from linkgauge.plans.transform import SiteLists
from linkgauge.schema import RISK_PREDICTION, RISK_PROBABILITY
from linkgauge.sources.landing import scan_folder
from linkgauge.sources.ledger import Ledger, open_pending, pending_reports
from linkgauge.sources.tables import BatchTable


def stage_arriving_files(
    files_df: DataFrame, staging: StagingArea, interval: str | None = None
) -> StreamingQuery:
    """Append the lines of each incoming report to the staging table. Unreadable reports are recorded and skipped."""

    def stage_batch(batch_df: DataFrame, token: str) -> None:
        # Repartition to decode in parallel: a batch has few Parquet files, but each may hold thousands of reports.
        repartitioned_df = batch_df.repartition(
            max(
                batch_df.sparkSession.sparkContext.defaultParallelism,
                batch_df.rdd.getNumPartitions(),
            )
        )
        staging.lines.append(
            staging.lines.gather(staging.receive(repartitioned_df, token).lines),
            token,
            clustered=True,
        )

    return _start(files_df, staging.lines, stage_batch, interval)


def stage_drop_folder(
    spark: SparkSession, folder: str, staging: StagingArea, interval: str | None = None
) -> StreamingQuery:
    """Stage new and modified reports from a drop folder.

    Spark's file source ignores empty files and files named ``_...``, so this job polls using a rate source instead.
    Each trigger upserts the reports missing from the stream's own ledger. A replayed trigger overwrites the lines it
    wrote before.
    """
    ledger = Ledger(spark, f"{staging.lines.path}/stream_ledger")

    def stage_pending_reports(*_: object) -> None:
        files_df = scan_folder(spark, folder)
        pending_df = pending_reports(files_df, ledger.signatures())
        if not pending_df.isEmpty():
            staging.merge(open_pending(files_df, pending_df))
            ledger.commit(pending_df)

    return _start(
        _create_tick_stream(spark), staging.lines, stage_pending_reports, interval
    )


def load_drop_folder(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse,
    site_lists: SiteLists,
    vacuum: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Load new and corrected reports from a drop folder into the model-ready table.

    Each trigger runs an incremental load against the current site lists. With ``vacuum``, rows superseded by a
    correction are deleted immediately if this stream wrote them.
    """

    def run_incremental_load(*_: object) -> None:
        if (
            load_reports(scan_folder(spark, folder), warehouse, site_lists).n_files
            and vacuum
        ):
            warehouse.free()

    return _start(
        _create_tick_stream(spark),
        warehouse.ledger.table,
        run_incremental_load,
        interval,
    )


def enrich_arriving_lines(
    lines_df: DataFrame,
    get_site_lookup: Callable[[], SiteLookup],
    enriched_table: BatchTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich incoming lines and append them to ``enriched_table``.

    ``get_site_lookup`` is called for each micro-batch. It can return a lookup built before the stream started, or
    build a new one per batch to pick up newly published master data.
    """
    return _start(
        lines_df,
        enriched_table,
        lambda batch_df, token: enriched_table.append(
            get_site_lookup().enrich(batch_df), token
        ),
        interval,
    )


def label_arriving_readings(
    readings_df: DataFrame, labels: NodeLabels, interval: str | None = None
) -> StreamingQuery:
    """Keep the label of every node and date up to date, correcting earlier dates as events arrive."""
    return _start(readings_df, labels.table, labels.merge, interval)


def score_arriving_readings(
    readings_df: DataFrame,
    model: RiskModel,
    scores_table: BatchTable,
    passthrough_columns: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each reading and append its ``passthrough_columns``, risk probability and prediction to ``scores_table``."""
    check_decision_threshold(threshold)

    def score_batch(batch_df: DataFrame, token: str) -> None:
        scores_table.append(
            select_columns(
                model.score(batch_df, threshold),
                [*passthrough_columns, RISK_PROBABILITY, RISK_PREDICTION],
            ),
            token,
        )

    return _start(readings_df, scores_table, score_batch, interval)


def _create_tick_stream(spark: SparkSession) -> DataFrame:
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def _start(
    stream_df: DataFrame,
    table: BatchTable,
    handler: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            handler(batch_df, f"batch-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", f"{table.path}/stream_checkpoint")
        .trigger(**trigger)
        .start()
    )
