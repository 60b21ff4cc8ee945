"""Build the labelled, leakage-free, time-split feature table used for training, profiling, auditing and rescoring."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, when, xxhash64

from linkgauge.config import (
    DEFAULT_CONFIG,
    DEFAULT_COLUMN_ROLES,
    RiskConfig,
    ColumnRoles,
)
from linkgauge.errors import InputError
from linkgauge.execution import run_concurrently, materialize
from linkgauge.functions.names import col, is_extra
from linkgauge.functions.times import (
    TIME_FEATURES,
    day_interval,
    time_features,
    timestamp_ntz_literal,
)
from linkgauge.operators.cleaning import clean_readings
from linkgauge.operators.columns import (
    get_column_kind,
    normalize_headers,
    numeric_columns,
    select_columns,
    require_columns,
    text_columns,
)
from linkgauge.operators.extra_columns import expand_extra_columns
from linkgauge.operators.labels import label_readings
from linkgauge.operators.measures import coerce_time
from linkgauge.operators.model_ready import infer_types_and_impute, reset_inferred_types
from linkgauge.operators.ordering import ranked
from linkgauge.operators.splits import TimeSplitter, train_row_count
from linkgauge.plans.staging import lines_table
from linkgauge.schema import (
    RAW_TEXT,
    EVENT,
    EXTRA_COLUMNS,
    IS_EMPTY,
    LABEL,
    LINE_NUMBER_COLUMNS,
    DERIVED_FROM,
    MATCH_NO,
    POLL_TIME,
    SOURCE_FILE,
    SUBSET,
)
from linkgauge.sources import filesystem


@dataclass(frozen=True)
class FeatureTable:
    """Feature data and column names. ``rows`` holds the clean readings in full, plus the label and derived features."""

    rows: DataFrame
    numeric: list[str]
    text: list[str]
    roles: ColumnRoles
    n_rows: int | None = None

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.text]

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col(SUBSET) == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col(SUBSET) == "test")

    @property
    def test_readings(self) -> DataFrame:
        """The test rows with only the planner-facing columns: the reading, its current event and its label."""
        return self.test.drop(SUBSET, *TIME_FEATURES)

    @property
    def matrix(self) -> DataFrame:
        """The feature and label columns, plus the row id and subset."""
        return select_columns(
            self.rows, [self.roles.row_id, SUBSET, LABEL, *self.names]
        )

    def stored(self) -> FeatureTable:
        """Return a materialized copy for jobs that scan the table repeatedly."""
        return replace(self, rows=materialize(self.rows, self.n_rows))

    def for_models(self) -> FeatureTable:
        """Return a copy without the columns used only by reports and exports."""
        return replace(
            self,
            rows=select_columns(self.rows, [*self.matrix.columns, self.roles.time]),
        )


def read_table(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a plain Parquet table, or one managed by the load jobs, without transforming it."""
    if not path or not filesystem.exists(spark, path):
        raise InputError(f"there is no table of readings at {path}")
    managed_table = lines_table(spark, path)
    return managed_table.read() if managed_table.exists() else spark.read.parquet(path)


def load_readings(
    spark: SparkSession, path: str | None, config: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Load a model-ready table for training. Column types of incrementally loaded tables are inferred on read.

    The map of extra columns is expanded into top-level columns unless ``config.extra_features`` is disabled.
    """
    df = read_table(spark, path)
    if not lines_table(spark, path).exists():
        return normalize_readings(df.drop(RAW_TEXT), config.roles)
    if EXTRA_COLUMNS in df.columns and config.extra_features:
        df = expand_extra_columns(reset_inferred_types(df))
    return normalize_readings(
        infer_types_and_impute(df).drop(RAW_TEXT, EXTRA_COLUMNS), config.roles
    )


def get_reading_key(readings: DataFrame) -> list[str]:
    """Return the key columns that the load jobs use for each reading, or an empty list for an external table."""
    line_columns = [name for name in LINE_NUMBER_COLUMNS if name in readings.columns]
    return (
        [SOURCE_FILE, line_columns[0], MATCH_NO]
        if line_columns and {SOURCE_FILE, MATCH_NO} <= set(readings.columns)
        else []
    )


def normalize_readings(
    df: DataFrame, roles: ColumnRoles = DEFAULT_COLUMN_ROLES
) -> DataFrame:
    """Normalize the headers, cast the time column to a timestamp, and add a row id if it is missing.

    The id concatenates the :func:`get_reading_key` columns, e.g. ``march.csv/12/1``, so it is stable across loads.
    Tables without a key are numbered in time order instead, and those ids are valid only for the current snapshot.
    """
    readings = normalize_headers(df)
    require_columns(readings=(readings, [roles.time]))
    readings = coerce_time(readings, roles.time)
    if roles.row_id in readings.columns:
        return readings
    if key := get_reading_key(readings):
        return readings.select(
            "*", concat_ws("/", *key).alias(roles.row_id, metadata={DERIVED_FROM: key})
        )
    sort_columns = [
        name
        for name in (roles.time, SOURCE_FILE, *LINE_NUMBER_COLUMNS)
        if name in readings.columns
    ]
    row_hash = xxhash64(
        *(
            col(field.name)
            for field in readings.schema
            if get_column_kind(field) != "other"
        )
    )
    return materialize(
        ranked(readings, [*sort_columns, row_hash], roles.row_id).drop(
            f"{roles.row_id}_total"
        )
    )


def derive_features(
    readings: DataFrame, config: RiskConfig = DEFAULT_CONFIG
) -> FeatureTable:
    """Clean, label and add time features, without splitting. Rows dropped in cleaning do not count as events."""
    roles = config.roles
    labelled = label_readings(
        clean_readings(readings, roles),
        config.saturation_threshold,
        config.horizon_days,
        roles,
    )
    rows = labelled.withColumns(time_features(col(roles.time)))
    excluded = {
        *roles.never_features,
        *LINE_NUMBER_COLUMNS,
        MATCH_NO,
        POLL_TIME,
        LABEL,
        SUBSET,
    }
    extra_fields = [field for field in rows.schema if is_extra(field.name)]
    excluded |= {
        field.name
        for field in extra_fields
        if IS_EMPTY in field.metadata or not config.extra_features
    }
    # With a zero horizon the current event equals the label, so using it as a feature would leak the target.
    excluded |= set() if config.horizon_days else {EVENT}
    return FeatureTable(
        rows, numeric_columns(rows, excluded), text_columns(rows, excluded), roles
    )


def build_feature_table(
    readings: DataFrame, config: RiskConfig = DEFAULT_CONFIG
) -> FeatureTable:
    """Run :func:`derive_features` and set ``subset`` to ``train`` for the earliest rows and ``test`` for the rest.

    If ``config.embargo`` is set, training rows whose label window overlaps the test period are marked ``embargoed``.
    """
    roles = config.roles
    require_columns(
        readings=(
            readings,
            [roles.row_id, roles.time, roles.entity, roles.received, roles.transmitted],
        )
    )
    features, (subset, n_rows) = run_concurrently(
        readings.sparkSession,
        [
            lambda: derive_features(readings, config),
            lambda: _build_split_column(clean_readings(readings, roles), config),
        ],
    )
    return replace(
        features, rows=features.rows.withColumn(SUBSET, subset), n_rows=n_rows
    )


def _build_split_column(cleaned: DataFrame, config: RiskConfig) -> tuple[Column, int]:
    """Return the expression that assigns each clean row to a subset, and the clean row count."""
    splitter = TimeSplitter(cleaned, config.roles)
    if not splitter.n_rows:
        return lit("train"), 0
    first_test_key = splitter.key_at(
        train_row_count(splitter.n_rows, config.test_share)
    )
    subset = when(~splitter.before(first_test_key), "test")
    if config.embargo:
        window_end = col(config.roles.time) + day_interval(config.horizon_days)
        subset = subset.when(
            window_end >= timestamp_ntz_literal(first_test_key.time), "embargoed"
        )
    return subset.otherwise("train"), splitter.n_rows
