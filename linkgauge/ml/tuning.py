"""Random search with cross-validation.

MLlib's ``CrossValidator`` does not support expanding-window folds and would refit preprocessing for every
candidate. Here preprocessing is fitted once per fold, and one scan of a fold's validation rows scores all candidates.
"""

from __future__ import annotations

import itertools
import json
import math
import random
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, when

from linkgauge.config import Grid, RiskConfig
from linkgauge.errors import InputError
from linkgauge.execution import (
    run_concurrently,
    materialize,
    scratch_scope,
    create_local_dataframe,
)
from linkgauge.ml.classifiers import (
    BUILDERS,
    Builders,
    Classifier,
    TrainingSet,
    random_forest,
)
from linkgauge.ml.model import predict_with_all
from linkgauge.ml.preparation import Preparation, PreparationModel
from linkgauge.operators.columns import union_by_name
from linkgauge.operators.metrics import METRICS, MODEL, STABLE_DECIMALS, evaluate
from linkgauge.operators.splits import (
    TimeSplitter,
    expanding_window_bounds,
    train_row_count,
    stratified_folds,
    stratified_holdout,
)
from linkgauge.schema import LABEL, SUBSET


class Candidate(NamedTuple):
    model: str
    draw_no: int
    settings: Mapping[str, Any]

    @property
    def n_levels(self) -> int:
        """Total number of tree levels to build, used as an estimate of the training cost per row."""
        return self.settings.get("trees", 1) * self.settings.get("depth", 1)


class Split(NamedTuple):
    """A DataFrame and a predicate that is true for training rows and false for validation rows."""

    rows: DataFrame
    is_fit: Column


class Trial(NamedTuple):
    """Classifiers fitted on one split, and its preprocessed rows with ``subset`` set to ``fit`` or ``valid``."""

    preparation: PreparationModel
    classifiers: list[Classifier]
    prepared: DataFrame

    @property
    def by_name(self) -> dict[str, Classifier]:
        return {classifier.name: classifier for classifier in self.classifiers}

    @property
    def held_out(self) -> DataFrame:
        return self.prepared.filter(col(SUBSET) == "valid").drop(SUBSET)


def sample_candidates(
    grids: Mapping[str, Grid], draws: int, seed: int, models: Sequence[str]
) -> list[Candidate]:
    """Sample up to ``draws`` distinct hyperparameter combinations from each model's grid."""
    candidates = []
    for model in models:
        grid = grids.get(model)
        if not grid or not all(grid.values()):
            raise ValueError(f"there is no grid to search for model {model}")
        points = list(
            itertools.product(*(dict.fromkeys(values) for values in grid.values()))
        )
        for draw_no, point in enumerate(
            random.Random(seed).sample(points, min(draws, len(points))), 1
        ):
            candidates.append(
                Candidate(model, draw_no, dict(zip(grid, point, strict=True)))
            )
    return candidates


def make_inner_splits(
    train_df: DataFrame, config: RiskConfig
) -> tuple[Split, list[Split]]:
    """Return a holdout split for model selection, and folds of the remaining rows for hyperparameter tuning."""
    if config.split_strategy == "stratified":
        split_df = materialize(
            stratified_holdout(
                train_df, config.holdout_share, config.seed, config.roles
            )
        )
        is_fit = col(SUBSET) == "fit"
        folds_df = materialize(
            stratified_folds(
                split_df.filter(is_fit), config.folds, config.seed, config.roles
            )
        )
        return Split(split_df, is_fit), [
            Split(folds_df, col("fold") != fold) for fold in range(config.folds)
        ]

    splitter = TimeSplitter(train_df, config.roles)
    n_fit = train_row_count(splitter.n_rows, config.holdout_share)
    bounds = expanding_window_bounds(n_fit, config.folds)
    if not bounds:
        raise InputError(f"{n_fit} rows are too few for {config.folds} folds")
    ranks = [bounds[0][0], *(end for _, end in bounds)]
    cutoffs = run_concurrently(
        train_df.sparkSession, [partial(splitter.first, rank) for rank in ranks]
    )
    return Split(train_df, cutoffs[-1]), [
        Split(train_df.filter(end), start) for start, end in itertools.pairwise(cutoffs)
    ]


def run_trials(
    splits: Sequence[Split],
    preparation: Preparation,
    candidates: Sequence[Candidate],
    config: RiskConfig,
    builders: Builders = BUILDERS,
    share_cores: bool = False,
) -> list[Trial]:
    """Fit preprocessing and every candidate on the training rows of each split. Any failed fit aborts the run.

    With ``share_cores``, each fit is partitioned for its share of the cluster, which suits many fits of similar length.

    Random forests run in a separate batch. Otherwise boosting's thousands of short jobs would queue behind their long
    tasks, and their cached data would evict boosting's. They rarely idle between jobs, so they use half the concurrency.
    """
    spark = splits[0].rows.sparkSession
    row_id = config.roles.row_id
    concurrent_fits = (
        min(config.parallel_fits, len(splits) * len(candidates)) if share_cores else 1
    )

    def prepare_split(split: Split) -> tuple[PreparationModel, DataFrame, TrainingSet]:
        prep_model = preparation.fit(split.rows.filter(split.is_fit))
        tagged_df = split.rows.withColumn(
            SUBSET, when(split.is_fit, "fit").otherwise("valid")
        )
        prepared_df = materialize(
            prep_model.with_feature_array(tagged_df, [row_id, SUBSET, LABEL])
        )
        return (
            prep_model,
            prepared_df,
            TrainingSet(
                prepared_df.filter(col(SUBSET) == "fit"), row_id, concurrent_fits
            ),
        )

    prepared_splits = run_concurrently(
        spark, [partial(prepare_split, split) for split in splits]
    )
    training_sets = [training_set for _, _, training_set in prepared_splits]

    def fit_candidate(split_no: int, candidate_no: int) -> Classifier:
        model, _, settings = candidates[candidate_no]
        return Classifier.fit(
            model, training_sets[split_no], settings, config.seed, builders
        )

    costs = {
        (split_no, candidate_no): training_set.n_rows * candidate.n_levels
        for candidate_no, candidate in enumerate(candidates)
        for split_no, training_set in enumerate(training_sets)
    }
    # Schedule the longest fits first to avoid stragglers.
    fit_keys = sorted(costs, key=costs.get, reverse=True)
    forest_keys = [
        (split_no, idx)
        for split_no, idx in fit_keys
        if builders[candidates[idx].model] is random_forest
    ]
    other_keys = [key for key in fit_keys if key not in forest_keys]
    fitted = {}
    for batch, concurrency in (
        (forest_keys, math.ceil(config.parallel_fits / 2)),
        (other_keys, config.parallel_fits),
    ):
        fitted.update(
            zip(
                batch,
                run_concurrently(
                    spark, [partial(fit_candidate, *key) for key in batch], concurrency
                ),
                strict=True,
            )
        )
    return [
        Trial(
            prep_model,
            [fitted[split_no, candidate_no] for candidate_no in range(len(candidates))],
            prepared_df,
        )
        for split_no, (prep_model, prepared_df, _) in enumerate(prepared_splits)
    ]


def search(
    folds: Sequence[Split],
    preparation: Preparation,
    config: RiskConfig,
    builders: Builders = BUILDERS,
) -> DataFrame:
    """Run the random search and return validation metrics for every model, draw and fold.

    ``params`` holds the hyperparameters as JSON. ``is_best`` marks each model's draw with the highest mean average
    precision; ties go to the first draw. Preprocessed rows and predictions are freed once the small result is collected.
    """
    spark = folds[0].rows.sparkSession
    with scratch_scope(spark):
        results_df = _search_hyperparameters(
            spark, folds, preparation, config, builders
        )
        return create_local_dataframe(
            spark, results_df.collect(), results_df.schema.toDDL()
        )


def _search_hyperparameters(
    spark: SparkSession,
    folds: Sequence[Split],
    preparation: Preparation,
    config: RiskConfig,
    builders: Builders,
) -> DataFrame:
    candidates = sample_candidates(
        config.grids, config.draws, config.seed, list(builders)
    )
    trials = run_trials(
        folds, preparation, candidates, config, builders, share_cores=True
    )

    def predict_fold(fold: int, trial: Trial) -> DataFrame:
        validation_df = trial.held_out.drop(config.roles.row_id).withColumn(
            "fold", lit(fold)
        )
        return materialize(
            predict_with_all(
                validation_df, dict(enumerate(trial.classifiers)), "candidate_no"
            )
        )

    predictions = run_concurrently(
        spark, [partial(predict_fold, *fold_trial) for fold_trial in enumerate(trials)]
    )
    train_rows_df = union_by_name(
        trial.prepared.filter(col(SUBSET) == "fit").select(lit(fold).alias("fold"))
        for fold, trial in enumerate(trials)
    )
    rows = [
        (idx, model, draw_no, json.dumps(params))
        for idx, (model, draw_no, params) in enumerate(candidates)
    ]
    candidates_df = create_local_dataframe(
        spark, rows, f"candidate_no int, {MODEL} string, draw_no int, params string"
    )

    mean_score = F.round(
        avg("average_precision").over(Window.partitionBy(MODEL, "draw_no")),
        STABLE_DECIMALS,
    )
    rank_window = Window.partitionBy(MODEL).orderBy(desc("mean_score"), "draw_no")
    return (
        evaluate(
            union_by_name(predictions),
            ["candidate_no", "fold"],
            config.decision_threshold,
        )
        .join(candidates_df, "candidate_no")
        .join(train_rows_df.groupBy("fold").agg(count("*").alias("n_train")), "fold")
        .withColumn("mean_score", mean_score)
        .select(
            MODEL,
            "draw_no",
            "fold",
            "params",
            "n_train",
            col("n_rows").alias("n_valid"),
            col("n_positive").alias("n_valid_positive"),
            *METRICS,
            (F.rank().over(rank_window) == 1).alias("is_best"),
        )
    )
