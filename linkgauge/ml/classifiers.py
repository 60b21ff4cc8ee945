"""Three class-weighted classifiers trained with MLlib. Any other MLlib classifier can be added."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, get, lit

from linkgauge.config import SEED
from linkgauge.errors import InputError
from linkgauge.execution import ensure_checkpoint_dir
from linkgauge.functions.names import col
from linkgauge.ml.preparation import FEATURES_COLUMN
from linkgauge.operators.profile import class_balance
from linkgauge.schema import LABEL

# A fit runs hundreds of short jobs, so partitions must be large enough to amortise task overhead yet fit in memory.
MIN_PARTITION_ROWS = 8_000
# A random forest stores a count per row and tree, about 1 KB per row.
MAX_PARTITION_ROWS = 250_000
# Linear model iterations are so cheap per row that they need larger partitions than tree models.
MIN_LINEAR_PARTITION_ROWS = 100_000
# Up to this many rows * trees, a random forest caches each row's node ID instead of traversing from the root at every
# level. This does not change the trees, but costs an extra 12 bytes per row and tree.
MAX_CACHED_NODE_IDS = 2**27

WEIGHT_COLUMNS = ("balanced_weight", "boosting_weight")


class TrainingSet:
    """Materialised rows with a label and a feature array, exposed in MLlib format: ``features``, ``label`` and weights.

    ``fits_at_once`` is the number of concurrent fits sharing the cluster, on this or any other dataset.
    """

    def __init__(self, prepared_df: DataFrame, row_id_col: str, fits_at_once: int = 1):
        class_stats = {row[LABEL]: row for row in class_balance(prepared_df).collect()}
        if not class_stats:
            raise InputError("a classifier cannot be fitted on no rows")
        self.class_rows = {label: row.n_rows for label, row in class_stats.items()}
        self.n_rows = sum(self.class_rows.values())
        weights = [
            get(
                lit(
                    [
                        class_stats[label][name] if label in class_stats else 0.0
                        for label in (0, 1)
                    ]
                ),
                LABEL,
            ).alias(name)
            for name in WEIGHT_COLUMNS
        ]
        self._columns = [
            array_to_vector(FEATURES_COLUMN).alias("features"),
            col(LABEL).cast("double").alias("label"),
            *weights,
        ]
        self._prepared = prepared_df
        self._row_id = col(row_id_col)
        self._fits_at_once = fits_at_once
        self._laid_out: DataFrame | None = None
        self._lock = threading.Lock()

    def as_stored(self) -> DataFrame:
        """Return the rows without a shuffle, for models that do not depend on row order."""
        return self._prepared.select(self._columns).coalesce(
            math.ceil(self.n_rows / MIN_LINEAR_PARTITION_ROWS)
        )

    def laid_out(self) -> DataFrame:
        """Return deterministically partitioned rows for models that subsample, computed once and shared across fits.

        Sampling depends on partitioning and row order, so rows are repartitioned and sorted by row ID. Checkpointing
        preserves that layout if an executor is lost.
        """
        spark = self._prepared.sparkSession
        with self._lock:
            if self._laid_out is None:
                ensure_checkpoint_dir(spark)
                n_partitions = choose_tree_partitions(
                    self.n_rows,
                    spark.sparkContext.defaultParallelism,
                    self._fits_at_once,
                )
                sorted_df = self._prepared.repartition(
                    n_partitions, self._row_id
                ).sortWithinPartitions(self._row_id)
                self._laid_out = sorted_df.select(self._columns).checkpoint()
        return self._laid_out


def choose_tree_partitions(n_rows: int, n_cores: int, fits_at_once: int = 1) -> int:
    """Return enough partitions to saturate a fit's share of the cores, adding more only if the row count requires it.

    Each partition costs two tasks and a full set of split statistics per tree level. A fit spends about half of its
    time between jobs, so its share of the cores is doubled. Larger datasets are split into full waves of tasks.
    """
    parallelism = min(
        math.ceil(n_rows / MIN_PARTITION_ROWS),
        math.ceil(2 * n_cores / fits_at_once),
        n_cores,
    )
    return parallelism * math.ceil(n_rows / (parallelism * MAX_PARTITION_ROWS))


def logistic_regression(
    n_rows: int, seed: int, C: float = 1.0, max_iterations: int = 2000
) -> Estimator:
    """Build a logistic regression that minimises ``C`` times the total weighted loss plus half the squared L2 norm.

    MLlib averages the loss instead, and balanced weights sum to the row count, so ``regParam`` is ``1 / (C * n_rows)``.
    """
    return LogisticRegression(
        weightCol="balanced_weight",
        regParam=1 / (C * n_rows),
        standardization=False,
        maxIter=max_iterations,
        tol=1e-7,
    )


def random_forest(
    n_rows: int,
    seed: int,
    trees: int = 120,
    depth: int = 6,
    leaf_rows: int = 20,
    features: str | float = "sqrt",
    row_share: float = 0.6,
) -> Estimator:
    return RandomForestClassifier(
        weightCol="balanced_weight",
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=leaf_rows,
        featureSubsetStrategy=str(features),
        subsamplingRate=row_share,
        cacheNodeIds=n_rows * trees <= MAX_CACHED_NODE_IDS,
        seed=seed,
    )


def boosted_trees(
    n_rows: int,
    seed: int,
    trees: int = 200,
    depth: int = 3,
    rate: float = 0.05,
    row_share: float = 0.7,
    feature_share: float = 0.7,
    leaf_rows: int = 1,
) -> Estimator:
    return GBTClassifier(
        weightCol="boosting_weight",
        maxIter=trees,
        maxDepth=depth,
        stepSize=rate,
        subsamplingRate=row_share,
        featureSubsetStrategy=str(float(feature_share)),
        minInstancesPerNode=leaf_rows,
        seed=seed,
    )


# Each builder takes the number of training rows, a seed and the hyperparameters of one grid point.
Builders = Mapping[str, Callable[..., Estimator]]
BUILDERS: Builders = {
    "logistic_regression": logistic_regression,
    "random_forest": random_forest,
    "boosted_trees": boosted_trees,
}


@dataclass(frozen=True)
class Classifier:
    """A fitted MLlib model. With single-class training data, ``model`` is None and every score equals ``only_label``."""

    name: str
    settings: Mapping[str, Any]
    model: Model | None
    only_label: int | None = None

    @classmethod
    def fit(
        cls,
        name: str,
        training_set: TrainingSet,
        settings: Mapping[str, Any] | None = None,
        seed: int = SEED,
        builders: Builders = BUILDERS,
    ) -> Classifier:
        settings = dict(settings or {})
        estimator = builders[name](training_set.n_rows, seed, **settings)
        if len(training_set.class_rows) == 1:
            return cls(name, settings, None, *training_set.class_rows)
        model = estimator.fit(
            training_set.as_stored()
            if isinstance(estimator, LogisticRegression)
            else training_set.laid_out()
        )
        output_params = {
            model.probabilityCol: "_probabilities",
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        return cls(
            name, settings, model.copy({model.featuresCol: "_vector", **output_params})
        )

    def with_probability(self, prepared_df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability to a DataFrame that has a feature array."""
        if self.model is None:
            return prepared_df.withColumn(output_col, lit(float(self.only_label)))
        if isinstance(self.model, LogisticRegressionModel):
            return prepared_df.withColumn(output_col, _logistic_probability(self.model))
        scored_df = self.model.transform(
            prepared_df.withColumn("_vector", array_to_vector(FEATURES_COLUMN))
        )
        return scored_df.withColumn(
            output_col, vector_to_array("_probabilities")[1]
        ).drop("_vector", "_probabilities")

    def importances(self) -> list[float]:
        """Return each feature's normalised split gain or absolute coefficient, or an empty list if the model has neither."""
        for attribute in ("featureImportances", "coefficients"):
            if hasattr(type(self.model), attribute):
                return [
                    abs(float(weight))
                    for weight in getattr(self.model, attribute).toArray()
                ]
        return []


def _logistic_probability(model: LogisticRegressionModel) -> Column:
    """Compute the probability as a native column expression, avoiding the per-row vector conversions of ``transform``."""
    weights = model.coefficients.toArray().tolist()
    margin = sum(
        (
            F.col(FEATURES_COLUMN)[index] * weight
            for index, weight in enumerate(weights)
        ),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-margin))
