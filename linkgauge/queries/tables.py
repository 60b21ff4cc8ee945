"""Helpers that read source tables from a data directory and build the derived tables shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgauge.config import RiskConfig, SourceConfig
from linkgauge.execution import new_scratch_path, repartition_small_scan
from linkgauge.ml.model import ModelStore
from linkgauge.operators.enrichment import enrich_lines
from linkgauge.operators.master import build_master
from linkgauge.plans.features import FeatureTable, build_feature_table
from linkgauge.plans.training import fit_models, build_risk_model
from linkgauge.schema import (
    MATCH_NO,
    MEASURE_COLUMNS,
    REPORT_COLUMNS,
    REPORT_DATE,
    SOURCE_FILE,
)
from linkgauge.sources.landing import filter_landed_files
from linkgauge.sources.lookups import read_lookup

STAGED_COLUMNS = (SOURCE_FILE, "line_no", REPORT_DATE, *REPORT_COLUMNS)
READING_KEY = (SOURCE_FILE, "line_no", MATCH_NO)
LINE_KEY = ("line_id", SOURCE_FILE, REPORT_DATE)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_optional_lookup(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    return read_lookup(spark, table_path(data_dir, name))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "link_history")


def get_measure_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in MEASURE_COLUMNS]


def read_landed_files(
    spark: SparkSession, data_dir: str, folder: str = "traffic"
) -> DataFrame:
    return filter_landed_files(table(spark, data_dir, "landing_files"), folder)


def build_current_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_master(
        table(spark, data_dir, "site_master"),
        read_optional_lookup(spark, data_dir, "recovered_names"),
    )


def build_enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = repartition_small_scan(table(spark, data_dir, "traffic_lines"))
    return enrich_lines(
        lines_df,
        build_current_master(spark, data_dir),
        read_optional_lookup(spark, data_dir, "critical_channels"),
    )


def materialize_features(spark: SparkSession, data_dir: str) -> FeatureTable:
    return build_feature_table(history(spark, data_dir)).for_models().stored()


def create_scratch_config(
    spark: SparkSession, data_dir: str, **overrides
) -> RiskConfig:
    """Create a run config that reads the link history in ``data_dir`` and writes to a new scratch directory."""
    return RiskConfig(
        table_path(data_dir, "link_history"),
        new_scratch_path(spark, "run"),
        **overrides,
    )


def create_config_with_saved_model(spark: SparkSession, data_dir: str) -> RiskConfig:
    """Create a config with :func:`create_scratch_config` and save a logistic regression fitted on the training set to its model store."""
    config = create_scratch_config(spark, data_dir)
    fit_result = fit_models(
        materialize_features(spark, data_dir), ["logistic_regression"], config
    )
    ModelStore(spark, config.models).save(
        build_risk_model(fit_result, "logistic_regression", config)
    )
    return config


def build_pipeline_sources(spark: SparkSession, data_dir: str) -> SourceConfig:
    """Build a config that loads the staged lines, processed-file log, landed reports and lookups into a new scratch warehouse."""
    table_names = (
        "landing_files",
        "site_master",
        "critical_channels",
        "recovered_names",
        "traffic_lines",
        "processed_files",
    )
    return SourceConfig(
        new_scratch_path(spark, "warehouse"),
        *(table_path(data_dir, name) for name in table_names),
    )
