"""Queries that compare newly loaded traffic with the history and calibrate model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgauge.execution import new_scratch_path, repartition_small_scan
from linkgauge.ml.calibration import CALIBRATED_PROBABILITY
from linkgauge.operators.capacity import LINK_KEY, forecast_capacity
from linkgauge.operators.deliveries import delivery_calendar, silent_spells
from linkgauge.operators.measures import parse_measures, with_report_date
from linkgauge.operators.metrics import MODEL
from linkgauge.operators.model_ready import clean_values
from linkgauge.plans.monitoring import calibrate_predictions, feature_skew
from linkgauge.queries.tables import (
    build_enriched_lines,
    history,
    materialize_features,
    table,
)
from linkgauge.schema import (
    PREDICTED_PROBABILITY,
    RECEIVED_UTILIZATION,
    REPORT_DATE,
    SUBSET,
    TRANSMIT_UTILIZATION,
)


def link_capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's 95th-percentile load, growth rate and days to saturation from the history and raw lines."""
    recent_readings = parse_measures(
        with_report_date(
            repartition_small_scan(table(spark, data_dir, "traffic_lines"))
        )
    )
    columns = [*LINK_KEY, REPORT_DATE, RECEIVED_UTILIZATION, TRANSMIT_UTILIZATION]
    return forecast_capacity(
        history(spark, data_dir).select(columns).union(recent_readings.select(columns))
    )


def report_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and baseline line counts and subsequent missed deliveries per zone and report date."""
    return delivery_calendar(table(spark, data_dir, "traffic_lines"))


def silent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in which a link was missing from its zone's reports, and flag whether it was saturated when last seen."""
    return silent_spells(parse_measures(table(spark, data_dir, "traffic_lines")))


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of each feature in the loaded traffic relative to the history's training rows."""
    return feature_skew(
        materialize_features(spark, data_dir),
        clean_values(build_enriched_lines(spark, data_dir)),
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid score with its calibrated probability, fitted per model on the validation rows."""
    calibrated = calibrate_predictions(
        table(spark, data_dir, "model_scores"), new_scratch_path(spark, "calibration")
    )
    return calibrated.select(
        MODEL, "row_id", SUBSET, PREDICTED_PROBABILITY, CALIBRATED_PROBABILITY
    )
