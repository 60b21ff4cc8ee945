"""Queries that fit feature preprocessing on the training set and apply it to all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, inline, lit, struct

from linkgauge.config import MIN_CATEGORY_ROWS
from linkgauge.execution import (
    materialize,
    new_scratch_path,
    create_local_dataframe,
    repartition_small_scan,
)
from linkgauge.functions.names import col, extra_name
from linkgauge.ml.preparation import PreparationModel
from linkgauge.ml.scaling import fit_scaler_stats
from linkgauge.ml.vocabulary import Vocabulary
from linkgauge.operators.columns import numeric_columns, text_columns
from linkgauge.operators.extra_columns import get_extra_headers
from linkgauge.operators.quality import check_training_set
from linkgauge.operators.splits import train_test_split
from linkgauge.plans.features import build_feature_table, load_readings
from linkgauge.plans.incremental import Warehouse, load_reports
from linkgauge.plans.training import build_preparation
from linkgauge.plans.transform import SiteLists
from linkgauge.queries.tables import (
    READING_KEY,
    history,
    read_landed_files,
    materialize_features,
)
from linkgauge.schema import LABEL, SUBSET

EXTRA_FEATURES_SCHEMA = (
    f"source_file string, line_no bigint, match_no int, column_name string, {SUBSET} string, {LABEL} int, "
    "cell_value string, feature_value double"
)


def impute_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the numeric columns of all readings using training statistics (the earliest 80% of rows)."""
    readings_df = history(spark, data_dir)
    split_df = train_test_split(readings_df)
    scaler_stats = fit_scaler_stats(
        split_df.filter(F.col(SUBSET) == "train"),
        numeric_columns(readings_df, ["row_id"]),
    )
    return split_df.select(
        "row_id",
        SUBSET,
        *(stats.apply(col(name)).alias(name) for name, stats in scaler_stats.items()),
    )


def impute_and_collapse_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the text columns of all readings with the training mode and map rare and unseen categories to OTHER."""
    readings_df = history(spark, data_dir)
    text_cols = text_columns(readings_df)
    split_df = train_test_split(readings_df).select("row_id", SUBSET, *text_cols)
    vocabulary = Vocabulary.learn(
        split_df.filter(F.col(SUBSET) == "train"), text_cols, lit(0), MIN_CATEGORY_ROWS
    )
    return vocabulary.collapse(split_df, spread_by=["row_id"])


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target encoding (smoothed risk rate) for each category of each text feature."""
    features = build_feature_table(history(spark, data_dir))
    return Vocabulary.learn(
        features.train, features.text, F.col(LABEL), MIN_CATEGORY_ROWS
    ).table


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload and apply the preprocessing pipeline, then validate that all feature values are finite."""
    features = materialize_features(spark, data_dir)
    model_path = new_scratch_path(spark, "preparation")
    build_preparation(features).fit(features.train).save(model_path)
    prepared_df = materialize(
        PreparationModel.load(model_path).transform(features.matrix)
    )
    check_training_set(prepared_df, features.names, strict=True)
    return prepared_df


def extra_report_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all reports and return the raw and encoded value of each extra column for each reading."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    empty_df = create_local_dataframe(spark, [], EXTRA_FEATURES_SCHEMA)
    if not load_reports(
        repartition_small_scan(read_landed_files(spark, data_dir)),
        warehouse,
        SiteLists.in_folder(data_dir),
    ).n_files:
        return empty_df
    features = build_feature_table(
        load_readings(spark, warehouse.model_ready.path)
    ).stored()
    headers = [
        header
        for header in get_extra_headers(warehouse.staging.lines.read())
        if extra_name(header) in features.text
    ]
    if not headers or features.train.isEmpty():
        return empty_df

    model_path = new_scratch_path(spark, "preparation")
    extra_cols = [extra_name(header) for header in headers]
    build_preparation(features).fit(features.train).save(model_path)
    # The source file name is also a feature, so copy the key along with the raw values before encoding overwrites them.
    raw_df = features.rows.withColumns(
        {"key": struct(*READING_KEY), "cell_value": array(*extra_cols)}
    )
    prepared_df = PreparationModel.load(model_path).transform(raw_df)
    arrays_df = prepared_df.withColumns(
        {"column_name": lit(headers), "feature_value": array(*extra_cols)}
    )
    unpivoted_df = arrays_df.select(
        "key.*",
        SUBSET,
        LABEL,
        inline(arrays_zip("column_name", "cell_value", "feature_value")),
    )
    return unpivoted_df.select(empty_df.columns)
