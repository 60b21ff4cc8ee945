"""Monitoring jobs for the network and production models: capacity, feature skew and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from linkgauge.config import DEFAULT_CONFIG, RiskConfig
from linkgauge.functions.names import col, is_extra
from linkgauge.functions.times import time_features
from linkgauge.ml.calibration import calibrate, fit_calibration
from linkgauge.operators.capacity import forecast_capacity
from linkgauge.operators.columns import require_columns
from linkgauge.operators.extra_columns import with_extra_columns
from linkgauge.operators.labels import flag_events
from linkgauge.operators.model_ready import as_written
from linkgauge.operators.stability import population_stability
from linkgauge.plans.features import (
    FeatureTable,
    normalize_readings,
    build_feature_table,
    load_readings,
    read_table,
)
from linkgauge.schema import PREDICTED_PROBABILITY, SUBSET
from linkgauge.sources.exports import write_csv
from linkgauge.sources.tables import BatchTable


def write_capacity_plan(spark: SparkSession, config: RiskConfig) -> None:
    """Write the ``capacity_plan`` report for every link in the input, sorted by days to saturation."""
    readings = _load_raw_readings(spark, config.input_path, config)
    plan = forecast_capacity(
        readings, config.saturation_threshold, config.horizon_days, roles=config.roles
    )
    write_csv(
        plan.orderBy(asc_nulls_last("days_to_saturation"), desc("p95_load")),
        config.output("capacity_plan"),
    )


def feature_skew(
    baseline: FeatureTable, readings: DataFrame, config: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each feature's monthly population stability against the training rows, ignoring null nodes and dates."""
    roles = config.roles
    valid_readings = readings.filter(
        col(roles.entity).isNotNull() & col(roles.time).isNotNull()
    )
    derived = flag_events(
        valid_readings, config.saturation_threshold, roles
    ).withColumns(time_features(col(roles.time)))
    incoming = with_extra_columns(derived, filter(is_extra, baseline.text))
    require_columns(readings=(incoming, baseline.names))
    return population_stability(
        baseline.train,
        incoming,
        baseline.numeric,
        baseline.text,
        roles.time,
        config.min_category_rows,
    )


def write_feature_skew(
    spark: SparkSession, config: RiskConfig, incoming_path: str
) -> None:
    """Write the ``feature_skew`` report, comparing a table of readings with the run's training rows."""
    baseline = (
        build_feature_table(load_readings(spark, config.input_path, config), config)
        .for_models()
        .stored()
    )
    write_csv(
        feature_skew(
            baseline, _load_raw_readings(spark, incoming_path, config), config
        ),
        config.output("feature_skew"),
    )


def calibrate_predictions(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Fit each model's calibration on its ``valid`` rows, then write ``calibration_maps`` and ``calibrated_scores``.

    The maps are read back from storage and applied to all subsets. Rows without a score in [0, 1] are dropped.
    """
    spark = predictions.sparkSession
    usable_predictions = predictions.filter(
        F.col(PREDICTED_PROBABILITY).between(0.0, 1.0)
    )
    maps_table = BatchTable(spark, f"{output_dir}/calibration_maps")
    maps_table.replace(
        fit_calibration(usable_predictions.filter(F.col(SUBSET) == "valid"))
    )
    return (
        BatchTable(spark, f"{output_dir}/calibrated_scores")
        .replace(calibrate(usable_predictions, maps_table.read()))
        .read()
    )


def _load_raw_readings(
    spark: SparkSession, path: str | None, config: RiskConfig
) -> DataFrame:
    return normalize_readings(as_written(read_table(spark, path)), config.roles)
