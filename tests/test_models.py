"""Test fitting, saving and scoring with individual models."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when
from linkgauge.config import DEFAULT_CONFIG
from linkgauge.execution import create_local_dataframe
from linkgauge.ml.model import ModelStore, rank_features
from linkgauge.ml.tuning import Candidate, run_trials
from linkgauge.plans import training
from linkgauge.plans.features import build_feature_table
from linkgauge.schema import LABEL
from linkgauge.sources.exports import read_csv
from linkgauge.streaming.jobs import score_arriving_readings
from tests import brute_force
from tests.builders import HISTORY_SCHEMA, day, make_history_rows
from tests.compare import assert_same_rows

MODEL_PARAMS = {
    "logistic_regression": {},
    "random_forest": {"trees": 10, "depth": 3},
    "boosted_trees": {"trees": 4},
}
SCORE_COLUMNS = ("row_id", "risk_probability", "risk_prediction")
SCORE_SCHEMA = "row_id long, risk_probability double, risk_prediction int"


def fit_all_models(readings):
    features = build_feature_table(readings).stored()
    candidates = [Candidate(name, 1, params) for name, params in MODEL_PARAMS.items()]
    split = training.make_outer_split(features)
    preparation = training.build_preparation(features)
    return run_trials([split], preparation, candidates, DEFAULT_CONFIG)[0]


@pytest.fixture(scope="module")
def readings(spark):
    return create_local_dataframe(spark, make_history_rows(), HISTORY_SCHEMA)


@pytest.fixture(scope="module")
def trial(readings):
    return fit_all_models(readings)


@pytest.fixture(scope="module")
def logistic(trial):
    return training.build_risk_model(trial, "logistic_regression")


def test_every_model_learns_synthetic_signal(spark, trial):
    for _, scored_pdf in (
        training.predict_held_out(trial, 0.7).toPandas().groupby("model")
    ):
        assert scored_pdf.predicted_probability.between(0, 1).all()
        assert (
            scored_pdf.predicted_risk == (scored_pdf.predicted_probability >= 0.7)
        ).all()
        assert (
            brute_force.compute_roc_auc(
                scored_pdf.actual, scored_pdf.predicted_probability
            )
            > 0.85
        )
    importances = rank_features(
        spark, trial.preparation.feature_names, trial.classifiers
    ).toPandas()
    assert set(importances.query("rank_no == 1").feature) <= {
        "servicio",
        "average_receive_bps",
    }
    assert importances.query("feature == 'hour'").importance.tolist() == [0, 0, 0]
    assert importances.query(
        "model == 'boosted_trees'"
    ).importance.sum() == pytest.approx(1)


def test_fitting_is_independent_of_test_features_and_partitioning(readings, trial):
    is_test = col("fecha_archivo") > day(7 * 24)
    modified_df = readings.withColumns(
        {
            "average_receive_bps": when(is_test, -1e6).otherwise(
                col("average_receive_bps")
            ),
            "medio": when(is_test, "COBRE").otherwise(col("medio")),
        }
    )
    refitted = fit_all_models(modified_df.repartition(3))
    assert_same_rows(
        refitted.preparation.vocabulary.table, trial.preparation.vocabulary.table
    )
    assert_same_rows(
        refitted.preparation.scales.values(), trial.preparation.scales.values()
    )
    for name in ("logistic_regression", "random_forest"):
        assert refitted.by_name[name].importances() == pytest.approx(
            trial.by_name[name].importances(), abs=1e-3
        )


@pytest.mark.parametrize("label", [0, 1])
def test_training_on_single_class_predicts_that_class(spark, label, tmp_path):
    rows = [
        (n, "N", day(n), label * 0.9, 0.0, "N", "RADIO", float(n), 0) for n in range(20)
    ]
    readings = create_local_dataframe(spark, rows, HISTORY_SCHEMA)
    store = ModelStore(spark, str(tmp_path))
    trial = fit_all_models(readings)
    assert [
        row.predicted_probability
        for row in training.predict_held_out(trial, 0.7).collect()
    ] == [label] * 12
    store.save(training.build_risk_model(trial, "boosted_trees"))
    assert {row.risk_probability for row in store.load().score(readings).collect()} == {
        label
    }


def test_model_save_load_round_trip_preserves_scores(spark, readings, trial, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    for name in ("boosted_trees", "random_forest", "logistic_regression"):
        model = training.build_risk_model(trial, name)
        store.save(model)
        assert_same_rows(store.load().score(readings), model.score(readings))
    (tmp_path / "summary.json").unlink()
    assert store.locate().endswith("boosted_trees")
    assert store.locate("random_forest").endswith("random_forest")


def test_logistic_regression_matches_reference_coefficients(trial):
    fit_pdf = pd.DataFrame(
        trial.prepared.collect(), columns=trial.prepared.columns
    ).query("subset == 'fit'")
    expected = brute_force.fit_logistic_regression(
        np.array(fit_pdf["_features"].tolist()), fit_pdf[LABEL].to_numpy()
    )
    model = trial.by_name["logistic_regression"].model
    assert [*model.coefficients, model.intercept] == pytest.approx(expected, abs=0.01)
