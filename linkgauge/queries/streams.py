"""Queries that backfill each streaming job from a stored table and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgauge.execution import (
    run_concurrently,
    new_scratch_path,
    repartition_small_scan,
)
from linkgauge.ml.model import ModelStore
from linkgauge.operators.columns import order_columns
from linkgauge.operators.enrichment import SiteLookup
from linkgauge.plans.label_tables import NodeLabels
from linkgauge.plans.staging import StagingArea
from linkgauge.queries.tables import (
    LINE_KEY,
    STAGED_COLUMNS,
    build_current_master,
    history,
    read_optional_lookup,
    create_config_with_saved_model,
    table,
)
from linkgauge.schema import (
    NODE,
    RECEIVED_UTILIZATION,
    REPORT_DATE,
    TRANSMIT_UTILIZATION,
)
from linkgauge.sources.landing import filter_landed_files
from linkgauge.sources.tables import BatchTable
from linkgauge.streaming import jobs
from linkgauge.streaming.arrivals import replay_as_stream


def stream_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each incoming report file exactly once."""
    staging_area = StagingArea(spark, new_scratch_path(spark, "staging"))
    stream_df = _replay_as_stream(
        repartition_small_scan(table(spark, data_dir, "landing_files"))
    )
    jobs.stage_arriving_files(
        filter_landed_files(stream_df, "traffic"), staging_area
    ).awaitTermination()
    return staging_area.lines.read().select(*STAGED_COLUMNS)


def stream_enrich_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming traffic lines with a static site master and critical channel lookup."""
    enriched_table = BatchTable(spark, new_scratch_path(spark, "enriched"))
    critical_channels_df = read_optional_lookup(spark, data_dir, "critical_channels")
    stream_df, site_lookup = run_concurrently(
        spark,
        [
            lambda: _replay_as_stream(
                repartition_small_scan(table(spark, data_dir, "traffic_lines"))
            ),
            lambda: SiteLookup.build(
                build_current_master(spark, data_dir), critical_channels_df
            ),
        ],
    )
    jobs.enrich_arriving_lines(
        stream_df, lambda: site_lookup, enriched_table
    ).awaitTermination()
    return order_columns(enriched_table.read(), LINE_KEY)


def stream_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the risk label for each node and date as readings arrive."""
    labels = NodeLabels(spark, new_scratch_path(spark, "labels"))
    stream_df = _replay_as_stream(
        history(spark, data_dir).select(
            NODE, REPORT_DATE, RECEIVED_UTILIZATION, TRANSMIT_UTILIZATION
        )
    )
    jobs.label_arriving_readings(stream_df, labels).awaitTermination()
    return labels.table.read()


def stream_score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming readings with a saved model."""
    scores_table = BatchTable(spark, new_scratch_path(spark, "scores"))
    stream_df, model = run_concurrently(
        spark,
        [
            lambda: _replay_as_stream(history(spark, data_dir)),
            lambda: ModelStore(
                spark, create_config_with_saved_model(spark, data_dir).models
            ).load(),
        ],
    )
    jobs.score_arriving_readings(
        stream_df, model, scores_table, ["row_id", NODE, REPORT_DATE]
    ).awaitTermination()
    return scores_table.read()


def _replay_as_stream(df: DataFrame) -> DataFrame:
    return replay_as_stream(df, new_scratch_path(df.sparkSession, "inbox"))
