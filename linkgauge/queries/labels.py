"""Queries that clean, label and split the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from linkgauge.config import RiskConfig
from linkgauge.execution import run_concurrently, materialize, new_scratch_path
from linkgauge.operators import splits
from linkgauge.operators.cleaning import clean_readings, funnel
from linkgauge.operators.columns import numeric_columns, union_by_name
from linkgauge.operators.episodes import find_episodes
from linkgauge.operators.labels import flag_censored, label_readings, sensitivity
from linkgauge.operators.profile import class_balance
from linkgauge.operators.quality import check_training_set
from linkgauge.plans.features import build_feature_table, derive_features
from linkgauge.plans.label_tables import ReadingLabels, flag_late
from linkgauge.queries.tables import history, get_measure_columns
from linkgauge.schema import (
    EVENT,
    LABEL,
    NODE,
    RECEIVED_UTILIZATION,
    REPORT_DATE,
    SERVICE,
    SUBSET,
    TRANSMIT_UTILIZATION,
)


def future_event_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with whether its node is saturated now and whether it will be within 30 days."""
    return label_readings(history(spark, data_dir)).select("row_id", EVENT, LABEL)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings dropped at each cleaning step: undated, incomplete or unmatched."""
    return funnel(history(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, subset and features of every cleaned reading."""
    return build_feature_table(history(spark, data_dir)).matrix


def label_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive rate for each combination of saturation threshold and horizon."""
    return sensitivity(clean_readings(history(spark, data_dir)))


def label_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training labels whose horizon overlaps the test period (``embargoed``) and right-censored negatives."""
    features = build_feature_table(history(spark, data_dir), RiskConfig(embargo=True))
    return (
        flag_censored(features.rows)
        .groupBy(SUBSET)
        .agg(
            count("*").alias("n_rows"),
            F.sum(LABEL).alias("n_positive"),
            count_if("is_censored").alias("n_censored"),
            F.min(REPORT_DATE).alias("first_date"),
            F.max(REPORT_DATE).alias("last_date"),
        )
    )


def saturation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's saturation episodes with their start, length, peak utilization and recovery date."""
    return find_episodes(history(spark, data_dir))


def relabel_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store labels for the on-time readings, merge in the late-arriving readings, and return the label changes."""
    columns = ("row_id", NODE, REPORT_DATE, RECEIVED_UTILIZATION, TRANSMIT_UTILIZATION)
    readings = materialize(flag_late(history(spark, data_dir).select(*columns)))
    label_table = ReadingLabels(spark, new_scratch_path(spark, "labels"))
    label_table.rebuild(readings.filter(~col("is_late")))
    return label_table.merge(readings.filter("is_late"))


def validate_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training set quality checks on the ``raw`` history and on the ``train`` rows."""
    readings = history(spark, data_dir)
    raw, features = run_concurrently(
        spark, [lambda: label_readings(readings), lambda: build_feature_table(readings)]
    )
    check_results = {
        "raw": check_training_set(raw, numeric_columns(readings, ["row_id"])),
        "train": check_training_set(features.train, features.numeric),
    }
    return union_by_name(
        df.select(lit(name).alias("dataset"), "*") for name, df in check_results.items()
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the training rows and the weights that correct for class imbalance."""
    return class_balance(build_feature_table(history(spark, data_dir)).train)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the readings chronologically and assign each to the fit, validation or test subset."""
    return splits.fit_valid_test_split(history(spark, data_dir)).select(
        "row_id", "time_rank", SUBSET
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three expanding-window folds, each training on all rows before its validation rows."""
    return splits.expanding_window_folds(history(spark, data_dir)).select(
        "fold", "row_id", SUBSET
    )


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a reproducible random 15% of each class for validation."""
    return splits.stratified_holdout(
        derive_features(history(spark, data_dir)).rows.select("row_id", LABEL)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to three reproducible random folds, stratified by label."""
    return splits.stratified_folds(
        derive_features(history(spark, data_dir)).rows.select("row_id", LABEL)
    )


def bounded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of at most 20,000 readings for plotting."""
    readings = history(spark, data_dir)
    columns = ["row_id", SERVICE, REPORT_DATE, *get_measure_columns(readings)]
    return splits.bounded_sample(readings.select(columns)).select("sample_no", *columns)
