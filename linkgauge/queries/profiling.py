"""Queries that profile the link history and its labelled features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgauge.config import HORIZON_DAYS
from linkgauge.execution import repartition_small_scan
from linkgauge.operators import categories, correlations, distributions, profile, trends
from linkgauge.operators.columns import numeric_columns, text_columns
from linkgauge.operators.labels import label_readings
from linkgauge.plans.features import derive_features
from linkgauge.plans.profiling import profile_features
from linkgauge.queries.tables import history, create_scratch_config
from linkgauge.schema import EVENT, LABEL, REPORT_DATE


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and distinct counts, a sample value and data quality flags for each column."""
    readings_df = repartition_small_scan(history(spark, data_dir))
    return profile.profile_columns(readings_df, _get_data_columns(readings_df))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the link history's size, completeness, positive rate and date range in one row."""
    readings_df = history(spark, data_dir)
    return profile.summarize_table(
        label_readings(readings_df), _get_data_columns(readings_df), REPORT_DATE
    )


def missing_and_infinite_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with missing or infinite values, ranked by descending missing count."""
    return profile.rank_incomplete_columns(history(spark, data_dir))


def missing_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a missing-value mask for each reading."""
    readings_df = history(spark, data_dir)
    return profile.mask_missing(readings_df, _get_data_columns(readings_df))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return distributions.describe(*_load_history_and_numeric_columns(spark, data_dir))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric column, per month and overall."""
    return distributions.estimate_quartiles_by_month(
        *_load_history_and_numeric_columns(spark, data_dir), REPORT_DATE
    )


def outlier_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and the outlier percentage of each numeric column."""
    return distributions.box_statistics(
        *_load_history_and_numeric_columns(spark, data_dir)
    )


def spread_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms for the six numeric columns with the highest standard deviation."""
    return distributions.histograms(*_load_history_and_numeric_columns(spark, data_dir))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed density curves for the six numeric columns with the highest standard deviation."""
    return distributions.densities(*_load_history_and_numeric_columns(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns."""
    return correlations.pairwise_correlations(
        *_load_history_and_numeric_columns(spark, data_dir)
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values for each of the six lowest-cardinality text columns."""
    readings_df = history(spark, data_dir)
    return categories.simplest_categories(readings_df, text_columns(readings_df))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each text column, to expose hot keys and placeholder values."""
    readings_df = repartition_small_scan(history(spark, data_dir))
    return categories.frequent_values(readings_df, text_columns(readings_df), top=5)


def monthly_volume_and_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count of clean readings and the risk rate per month."""
    return trends.risk_by_month(
        derive_features(history(spark, data_dir)).rows, REPORT_DATE
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric feature between the first and last month."""
    features = derive_features(history(spark, data_dir))
    return trends.drift(features.rows, features.numeric, REPORT_DATE)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by absolute correlation with the label."""
    features = derive_features(history(spark, data_dir))
    return correlations.label_correlations(features.rows, features.numeric)


def leakage_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns for possible target leakage at the default horizon and at a zero-day horizon."""
    readings_df = history(spark, data_dir)
    features = derive_features(readings_df)
    labels_by_horizon = {HORIZON_DAYS: LABEL, 0: EVENT}
    return correlations.screen_leakage(
        features.rows, readings_df.columns, features.numeric, labels_by_horizon
    )


def category_target_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk rate for the most frequent categories of the four lowest-cardinality text features."""
    features = derive_features(history(spark, data_dir))
    return categories.risk_shares(features.rows, features.text)


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full profiling job and return its column profile of the test set."""
    report = profile_features(spark, create_scratch_config(spark, data_dir))
    return report.columns.drop("n_levels", "sample_row_id", "sample_value")


def _get_data_columns(readings_df: DataFrame) -> list[str]:
    return [name for name in readings_df.columns if name != "row_id"]


def _load_history_and_numeric_columns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    readings_df = history(spark, data_dir)
    return readings_df, numeric_columns(readings_df, ["row_id"])
