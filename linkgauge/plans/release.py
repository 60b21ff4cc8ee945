"""The release job: choose a saved model's alert threshold on held-out rows, and publish both as one version."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col, when

from linkgauge.config import RiskConfig
from linkgauge.errors import InputError, QualityError
from linkgauge.ml.model import ModelStore, RiskModel
from linkgauge.ml.releases import ReleaseRegistry
from linkgauge.operators.splits import TimeSplitter, train_row_count
from linkgauge.operators.thresholds import POLICIES, choose_thresholds
from linkgauge.plans.features import FeatureTable, build_feature_table, load_readings
from linkgauge.plans.scoring import as_predictions
from linkgauge.plans.training import fit_models, build_risk_model
from linkgauge.schema import SUBSET

log = logging.getLogger(__name__)


def hold_out_latest(spark: SparkSession, config: RiskConfig) -> FeatureTable:
    """Build and materialize the feature table, then mark the latest ``holdout_share`` of training rows as ``valid``."""
    features = build_feature_table(
        load_readings(spark, config.input_path, config), config
    ).stored()
    splitter = TimeSplitter(features.train, config.roles)
    is_holdout = (col(SUBSET) == "train") & ~splitter.first(
        train_row_count(splitter.n_rows, config.holdout_share)
    )
    return replace(
        features,
        rows=features.rows.withColumn(
            SUBSET, when(is_holdout, "valid").otherwise(col(SUBSET))
        ),
    )


def fit_candidate(features: FeatureTable, config: RiskConfig, model_name: str) -> None:
    """Fit one model on the training rows left by :func:`hold_out_latest`, and save it to the model store."""
    model = build_risk_model(
        fit_models(features, [model_name], config), model_name, config
    )
    ModelStore(features.rows.sparkSession, config.models).save(
        model, {"features": features.names}
    )


def release_at_threshold(
    spark: SparkSession, config: RiskConfig, threshold: float, **metadata: object
) -> int:
    """Publish the model store's current model with the given threshold, and return the release number."""
    store = ModelStore(spark, config.models)
    if not (model_location := store.locate()):
        raise InputError(f"there is no model to release in {config.models}")
    release_number = ReleaseRegistry(spark, config.releases).publish(
        model_location, threshold, store.summary() | metadata
    )
    log.info("release %d is current and alerts from %s", release_number, threshold)
    return release_number


def release_by_policy(features: FeatureTable, config: RiskConfig, policy: str) -> int:
    """Select a threshold by policy on the ``valid`` rows and call :func:`release_at_threshold`. Test rows are not used."""
    if policy not in POLICIES:
        raise ValueError(
            f"the policy must be one of {', '.join(POLICIES)}, not {policy!r}"
        )
    spark = features.rows.sparkSession
    selected = _select_policy_threshold(
        ModelStore(spark, config.models).load(), features, config, policy
    )
    if selected is None or selected.threshold is None:
        raise QualityError(
            [f"no threshold meets the policy {policy} on the held-out rows"]
        )
    return release_at_threshold(
        spark, config, selected.threshold, held_out=selected.asDict()
    )


def _select_policy_threshold(
    model: RiskModel, features: FeatureTable, config: RiskConfig, policy: str
) -> Row | None:
    predictions = as_predictions(
        model.score(features.rows.filter(col(SUBSET) == "valid")), config.roles.row_id
    )
    policy_params = (
        config.recall_floor,
        config.precision_floor,
        config.false_alarm_cost,
        config.miss_cost,
    )
    return (
        choose_thresholds(predictions, (), *policy_params)
        .filter(col("policy") == policy)
        .first()
    )
