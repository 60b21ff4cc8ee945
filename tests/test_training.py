"""Tests for hyperparameter tuning and the training, profiling, audit and rescoring jobs that share one config."""

from __future__ import annotations

import inspect
import json
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
import yaml
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import col

from linkgauge import cli
from linkgauge.config import DEFAULT_GRIDS, RiskConfig
from linkgauge.execution import create_local_dataframe
from linkgauge.ml.classifiers import BUILDERS
from linkgauge.ml.tuning import Split, sample_candidates, run_trials, search
from linkgauge.plans import training
from linkgauge.queries.tables import materialize_features
from linkgauge.schema import LABEL
from tests import brute_force
from tests.builders import HISTORY_SCHEMA, make_history_rows
from tests.compare import assert_same_rows

SMALL_PARAM_GRIDS = {
    "logistic_regression": {"C": [0.001, 1.0], "max_iterations": [10]},
    "random_forest": {"trees": [4], "depth": [1, 3]},
    "boosted_trees": {"trees": [2], "depth": [1, 2]},
}
# The 1201 clean rows split into 960 training and 241 test rows; 816 training rows remain for cross-validation.
N_TEST, N_FIT = 241, 816


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("training")
    create_local_dataframe(spark, make_history_rows(), HISTORY_SCHEMA).coalesce(
        1
    ).write.parquet(f"{folder}/link_history.parquet")
    settings = {
        "input_path": f"{folder}/link_history.parquet",
        "output_dir": f"{folder}/out",
        "grids": SMALL_PARAM_GRIDS,
    }
    (folder / "run.yaml").write_text(yaml.safe_dump(settings))
    return folder


@pytest.fixture(scope="module")
def config(spark, folder) -> RiskConfig:
    return cli.read_config(spark, f"{folder}/run.yaml")


def read_report(folder: Path, name: str) -> pd.DataFrame:
    parts = list(
        map(pd.read_csv, sorted(max((folder / "out" / name).iterdir()).glob("*.csv")))
    )
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def test_sampled_candidates_are_distinct_deterministic_and_valid(spark):
    candidates = sample_candidates(DEFAULT_GRIDS, 5, 42, list(BUILDERS))
    assert candidates == sample_candidates(DEFAULT_GRIDS, 5, 42, list(BUILDERS))
    assert len({(model, json.dumps(params)) for model, _, params in candidates}) == 15
    for model, _, params in candidates:
        BUILDERS[model](100, 42, **params)
    with pytest.raises(ValueError, match="no grid"):
        sample_candidates({"random_forest": {"trees": [1]}}, 5, 42, list(BUILDERS))


def test_config_is_validated_on_construction():
    for settings in (
        {"decision_threshold": 7},
        {"split_strategy": "random"},
        {"folds": 1},
        {"test_share": 1},
    ):
        with pytest.raises(ValueError, match=r"must|needs"):
            RiskConfig.from_mapping(settings)
    with pytest.raises(TypeError, match="horizon"):
        RiskConfig.from_mapping({"horizon": 7})


def test_fold_scoring_does_not_leak_future_rows(spark, folder):
    features = materialize_features(spark, str(folder))
    config = RiskConfig(grids=SMALL_PARAM_GRIDS)
    preprocessing = training.build_preparation(features)
    results_df = search(
        training.make_tuning_splits(features, config)[1][:1], preprocessing, config
    )

    ordered_ids = [
        row.row_id for row in features.rows.orderBy("fecha_archivo", "row_id").collect()
    ]
    manual_split = Split(
        features.matrix.where(col("row_id").isin(ordered_ids[:408])),
        col("row_id").isin(ordered_ids[:204]),
    )
    candidates = sample_candidates(
        SMALL_PARAM_GRIDS, config.draws, config.seed, list(BUILDERS)
    )
    [trial] = run_trials([manual_split], preprocessing, candidates, config)
    expected = []
    for (model, draw_no, _), classifier in zip(
        candidates, trial.classifiers, strict=True
    ):
        scored_pdf = classifier.with_probability(trial.held_out, "score").toPandas()
        recall = (scored_pdf.score[scored_pdf[LABEL] == 1] >= 0.7).mean().item()
        expected.append(
            (
                model,
                draw_no,
                recall,
                brute_force.average_precision(scored_pdf[LABEL], scored_pdf.score),
            )
        )
    assert_same_rows(
        results_df.select("model", "draw_no", "recall", "average_precision"), expected
    )


def test_search_supports_custom_classifiers_and_propagates_fit_errors(spark, folder):
    features = materialize_features(spark, str(folder))
    config = RiskConfig(grids={"tree": {"depth": [1, 2]}})
    folds = training.make_tuning_splits(features, config)[1][:1]

    def run_search(label_col: str):
        builders = {
            "tree": lambda n_rows, seed, depth: DecisionTreeClassifier(
                maxDepth=depth, labelCol=label_col
            )
        }
        return search(folds, training.build_preparation(features), config, builders)

    assert run_search("label").count() == 2
    with pytest.raises(Exception, match="absent"):
        run_search("absent")
