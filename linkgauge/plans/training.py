"""The training job: clean, label, split, tune, select the best model, save and report."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, desc

from linkgauge.config import DEFAULT_CONFIG, RiskConfig
from linkgauge.execution import run_concurrently, materialize, scratch_scope
from linkgauge.functions.chance import apply_threshold
from linkgauge.ml.classifiers import BUILDERS, Builders
from linkgauge.ml.model import ModelStore, RiskModel, predict_with_all, rank_features
from linkgauge.ml.preparation import Preparation
from linkgauge.ml.tuning import (
    Candidate,
    Split,
    Trial,
    make_inner_splits,
    run_trials,
    search,
)
from linkgauge.operators import curves, metrics, thresholds
from linkgauge.operators.cleaning import funnel
from linkgauge.operators.columns import select_columns
from linkgauge.operators.metrics import MODEL
from linkgauge.operators.profile import rank_incomplete_columns
from linkgauge.operators.quality import check_training_set, enforce
from linkgauge.plans.features import FeatureTable, build_feature_table, load_readings
from linkgauge.plans.scoring import (
    TRAINING_FOLDER,
    as_predictions,
    export_test_predictions,
)
from linkgauge.schema import LABEL, PREDICTED_PROBABILITY, PREDICTED_RISK, SUBSET
from linkgauge.sources.exports import ReportBuilders, write_reports

log = logging.getLogger(__name__)


class TrainingRun(NamedTuple):
    """The saved best model and its test set predictions."""

    model: RiskModel
    predictions: DataFrame


class ModelSelection(NamedTuple):
    """The hyperparameter search results, a comparison of each model's best candidate, and those candidates refitted."""

    searched: DataFrame
    comparison: DataFrame
    refitted: Trial


def build_preparation(
    features: FeatureTable, config: RiskConfig = DEFAULT_CONFIG
) -> Preparation:
    return Preparation(features.numeric, features.text, LABEL, config.min_category_rows)


def make_outer_split(features: FeatureTable) -> Split:
    """Return the train/test split of the feature matrix."""
    return Split(
        features.matrix.filter(col(SUBSET).isin("train", "test")),
        col(SUBSET) == "train",
    )


def fit_models(
    features: FeatureTable,
    model_names: Sequence[str],
    config: RiskConfig = DEFAULT_CONFIG,
) -> Trial:
    """Fit the named classifiers with default hyperparameters on the training rows of a materialized feature table."""
    candidates = [Candidate(name, 1, {}) for name in model_names]
    return run_trials(
        [make_outer_split(features)],
        build_preparation(features, config),
        candidates,
        config,
    )[0]


def build_risk_model(
    trial: Trial, model_name: str, config: RiskConfig = DEFAULT_CONFIG
) -> RiskModel:
    return RiskModel(
        trial.preparation,
        trial.by_name[model_name],
        config.roles,
        config.saturation_threshold,
    )


def predict_held_out(trial: Trial, threshold: float) -> DataFrame:
    """Return predictions for the held-out rows from every model in the trial."""
    predictions = predict_with_all(trial.held_out, trial.by_name)
    return predictions.withColumn(
        PREDICTED_RISK, apply_threshold(col(PREDICTED_PROBABILITY), threshold)
    )


def make_tuning_splits(
    features: FeatureTable, config: RiskConfig
) -> tuple[Split, list[Split]]:
    return make_inner_splits(
        select_columns(
            features.train,
            [config.roles.row_id, config.roles.time, LABEL, *features.names],
        ),
        config,
    )


def train(
    spark: SparkSession, config: RiskConfig, builders: Builders = BUILDERS
) -> TrainingRun:
    """Train on ``config.input_path``, save the best model to the model store, and write reports to ``training``.

    Hyperparameters are tuned by cross-validation, and the best model is selected on a holdout of training rows
    excluded from the folds. Test rows are used only for scoring.
    """
    with scratch_scope(spark) as run_in_outer_scope:
        predictions = run_in_outer_scope(
            materialize,
            as_predictions(_train(spark, config, builders), config.roles.row_id),
        )
    return TrainingRun(ModelStore(spark, config.models).load(), predictions)


def _train(spark: SparkSession, config: RiskConfig, builders: Builders) -> DataFrame:
    readings = load_readings(spark, config.input_path, config)
    features = build_feature_table(readings, config).stored()
    _validate_inputs(readings, features, config)

    selection = _run_model_selection(features, config, builders)
    best_row = selection.comparison.filter("is_winner").first()
    best_model = build_risk_model(selection.refitted, best_row.model, config)
    summary = {
        "cv_average_precision": best_row.cv_average_precision,
        "params": best_model.classifier.settings,
        "decision_threshold": config.decision_threshold,
        "costs": {"false_alarm": config.false_alarm_cost, "miss": config.miss_cost},
        "split_strategy": config.split_strategy,
        "horizon_days": config.horizon_days,
        "features": features.names,
    }
    test_predictions, *_ = run_concurrently(
        spark,
        [
            lambda: export_test_predictions(best_model, features.test_readings, config),
            lambda: ModelStore(spark, config.models).save(best_model, summary),
            lambda: write_reports(
                spark,
                config.output(TRAINING_FOLDER),
                _build_model_reports(spark, selection, config),
            ),
        ],
    )
    log.info("saved %s: %s", best_row.model, summary)
    return test_predictions


def train_one_model(
    spark: SparkSession, config: RiskConfig, model_name: str
) -> DataFrame:
    """Fit and save one model with default hyperparameters, then reload it to export and return its test predictions."""
    readings = load_readings(spark, config.input_path, config)
    features = build_feature_table(readings, config).stored()
    store = ModelStore(spark, config.models)
    with scratch_scope(spark):
        _validate_inputs(readings, features, config)
        store.save(
            build_risk_model(
                fit_models(features, [model_name], config), model_name, config
            ),
            {"features": features.names},
        )
    return export_test_predictions(store.load(), features.test_readings, config)


def _run_model_selection(
    features: FeatureTable, config: RiskConfig, builders: Builders
) -> ModelSelection:
    """Tune each model, then fit its best candidate twice: without the holdout for comparison, and on all training rows."""
    preparation = build_preparation(features, config)
    holdout, folds = make_tuning_splits(features, config)
    search_results = materialize(search(folds, preparation, config, builders))
    best_params = (
        search_results.filter("is_best")
        .groupBy(MODEL, "draw_no", "params")
        .agg(avg("average_precision").alias("cv_average_precision"))
    )
    candidates = [
        Candidate(row.model, row.draw_no, json.loads(row.params))
        for row in best_params.collect()
    ]
    holdout_trial, refitted = run_trials(
        [holdout, make_outer_split(features)], preparation, candidates, config, builders
    )
    scores = predict_with_all(holdout_trial.prepared, holdout_trial.by_name)
    comparison = metrics.compare_on_holdout(
        scores, config.decision_threshold, list(builders)
    )
    return ModelSelection(
        search_results, materialize(best_params.join(comparison, MODEL)), refitted
    )


def _build_model_reports(
    spark: SparkSession, selection: ModelSelection, config: RiskConfig
) -> ReportBuilders:
    refitted = selection.refitted
    predictions = materialize(predict_held_out(refitted, config.decision_threshold))
    reports: ReportBuilders = {
        "search": lambda: selection.searched.orderBy(MODEL, "draw_no", "fold"),
        "tuning_metrics": lambda: selection.comparison.orderBy(
            desc("cv_average_precision"), desc("valid_f1")
        ),
        "test_metrics": lambda: metrics.leaderboard(
            predictions, threshold=config.decision_threshold
        ),
    }
    if config.diagnostics:
        feature_names = refitted.preparation.feature_names
        reports["feature_importance"] = lambda: rank_features(
            spark, feature_names, refitted.classifiers
        )
        reports |= diagnostics(predictions, config)
    return reports


def diagnostics(predictions: DataFrame, config: RiskConfig) -> ReportBuilders:
    """Return builders for the standard diagnostic reports, covering every model in a materialized prediction table."""
    group_by = [MODEL]
    threshold = config.decision_threshold
    costs = (config.false_alarm_cost, config.miss_cost)
    floors = config.recall_floor, config.precision_floor
    return {
        "pr_curve": lambda: curves.precision_recall_points(predictions, group_by),
        "roc_curve": lambda: curves.roc_points(predictions, group_by),
        "calibration": lambda: curves.calibration_bins(predictions, group_by).orderBy(
            MODEL, "bin_no"
        ),
        "class_report": lambda: metrics.class_report(predictions, group_by, threshold),
        "operational_cost": lambda: metrics.compute_error_costs(
            predictions, (), threshold, *costs
        ),
        "threshold_sweep": lambda: thresholds.sweep(predictions, group_by).orderBy(
            MODEL, "step_no"
        ),
        "threshold_policy": lambda: thresholds.choose_thresholds(
            predictions, group_by, *floors, *costs
        ),
    }


def _validate_inputs(
    readings: DataFrame, features: FeatureTable, config: RiskConfig
) -> None:
    """Write data quality reports and validate the training set. Reports are written even if strict mode then fails."""
    findings = materialize(check_training_set(features.train, features.numeric))
    reports: ReportBuilders = {
        "missing_values": lambda: rank_incomplete_columns(readings),
        "cleaning_funnel": lambda: funnel(readings, config.roles),
        "training_checks": lambda: findings,
    }
    write_reports(readings.sparkSession, config.output(TRAINING_FOLDER), reports)
    if config.strict:
        enforce(findings)
    for finding in findings.filter(~col("passed")).collect():
        log.warning(
            "the training set fails %s in %d places", finding.check_name, finding.n_bad
        )
