"""Queries that evaluate the stored scores of previously trained models, per model and subset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkgauge.execution import materialize, new_scratch_path
from linkgauge.operators import curves, episodes, metrics, thresholds
from linkgauge.operators.comparability import check_comparability
from linkgauge.plans.scoring import attach_scores
from linkgauge.queries.tables import history, table
from linkgauge.schema import NODE, PREDICTED_PROBABILITY, REPORT_DATE, SUBSET
from linkgauge.sources.exports import write_csv

GROUP_COLUMNS = (metrics.MODEL, SUBSET)


def prediction_comparability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all models scored the same history readings, without duplicates and with one threshold per model."""
    return check_comparability(
        table(spark, data_dir, "model_scores"), history(spark, data_dir)
    )


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's fit and validation metrics and flag the best model."""
    return metrics.compare_on_holdout(_read_scores(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by exact average precision and export the result to CSV."""
    return _export_report(
        metrics.leaderboard(_read_scores(spark, data_dir), [SUBSET]).drop("n_positive"),
        "leaderboard",
    )


def operational_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and misclassification cost and export the result to CSV."""
    return _export_report(
        metrics.compute_error_costs(_read_scores(spark, data_dir), [SUBSET]),
        "operational_cost",
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curves."""
    return curves.precision_recall_points(_read_scores(spark, data_dir), GROUP_COLUMNS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curves, dropping redundant points."""
    return curves.roc_points(_read_scores(spark, data_dir), GROUP_COLUMNS)


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy."""
    return metrics.class_report(_read_scores(spark, data_dir), GROUP_COLUMNS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at 19 decision thresholds and export the result to CSV."""
    return _export_report(
        thresholds.sweep(_read_scores(spark, data_dir), GROUP_COLUMNS),
        "threshold_sweep",
    )


def threshold_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best threshold for each policy: recall floor, precision floor and lowest cost."""
    return thresholds.choose_thresholds(_read_scores(spark, data_dir), GROUP_COLUMNS)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed risk in ten quantile bins and export the result to CSV."""
    return _export_report(
        curves.calibration_bins(_read_scores(spark, data_dir), GROUP_COLUMNS),
        "calibration",
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count and mean predicted probability per model and subset."""
    return metrics.summarize_scores(_read_scores(spark, data_dir), GROUP_COLUMNS)


def metrics_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly metrics for each model."""
    dated_scores = _read_scores(spark, data_dir).join(
        history(spark, data_dir).select("row_id", REPORT_DATE), "row_id"
    )
    return metrics.evaluate_by_period(dated_scores, REPORT_DATE, [metrics.MODEL]).drop(
        "roc_auc"
    )


def alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model alerted in the 30 days before a saturation episode, and the lead time in days."""
    readings = history(spark, data_dir)
    dated_scores = _read_scores(spark, data_dir).join(
        readings.select("row_id", NODE, REPORT_DATE), "row_id"
    )
    return episodes.compute_lead_times(dated_scores, episodes.find_episodes(readings))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision and ROC AUC to within 0.01, without ranking the scores."""
    return curves.estimate_areas(_read_scores(spark, data_dir), GROUP_COLUMNS)


def prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the test scores to their readings, business columns first, and export the result to CSV."""
    test_rows = _read_scores(spark, data_dir).filter(col(SUBSET) == "test")
    scores = test_rows.select("row_id", metrics.MODEL, PREDICTED_PROBABILITY)
    return _export_report(
        attach_scores(history(spark, data_dir), scores), "predictions"
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "model_scores")


def _export_report(report: DataFrame, name: str) -> DataFrame:
    materialized = materialize(report)
    write_csv(materialized, new_scratch_path(report.sparkSession, name))
    return materialized
