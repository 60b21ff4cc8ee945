"""Tests for the scheduling order and concurrency of model fits in a hyperparameter search."""

from __future__ import annotations

import time
from unittest import mock

import pytest
from pyspark.sql.functions import col

from linkgauge.config import RiskConfig
from linkgauge.ml.classifiers import Classifier
from linkgauge.ml.preparation import Preparation
from linkgauge.ml.tuning import Candidate, Split, run_trials
from linkgauge.schema import LABEL


@pytest.fixture
def rows(spark):
    return spark.range(100).selectExpr(
        "id AS row_id", f"int(id % 2) AS {LABEL}", "double(id) AS load"
    )


def test_random_forests_have_limited_concurrency_and_never_overlap_other_models(rows):
    running, snapshots = [], []

    def fake_fit(name, training_data, hyperparams, *_):
        running.append(name)
        snapshots.append(list(running))
        time.sleep(0.3)
        running.remove(name)
        return Classifier(name, hyperparams, None)

    model_specs = [
        (name, {"trees": trees})
        for trees in (1, 2, 3, 4)
        for name in ("boosted_trees", "random_forest")
    ]
    candidates = [Candidate(name, 1, hyperparams) for name, hyperparams in model_specs]
    splits = [Split(rows, col("row_id") < 80)]
    config = RiskConfig(parallel_fits=4)
    with mock.patch.object(Classifier, "fit", fake_fit):
        [trial] = run_trials(splits, Preparation(["load"], []), candidates, config)
    assert all(len(set(concurrent_fits)) == 1 for concurrent_fits in snapshots)
    assert (
        max(concurrent_fits.count("random_forest") for concurrent_fits in snapshots)
        <= 2
    )
    assert [
        (classifier.name, classifier.settings) for classifier in trial.classifiers
    ] == model_specs


def test_fits_on_much_larger_fold_are_scheduled_first(rows):
    splits = [Split(rows, col("row_id") < n_rows) for n_rows in (20, 60)]
    candidates = [Candidate("boosted_trees", 1, {"trees": trees}) for trees in (2, 3)]
    with mock.patch.object(Classifier, "fit") as mock_fit:
        run_trials(
            splits, Preparation(["load"], []), candidates, RiskConfig(parallel_fits=1)
        )
    fit_order = [
        (call.args[1].n_rows, call.args[2]["trees"]) for call in mock_fit.call_args_list
    ]
    assert fit_order == [(60, 3), (60, 2), (20, 3), (20, 2)]
