"""Feature preparation as a single ``pyspark.ml`` estimator, fitted on training data and applicable to any dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from linkgauge.config import MIN_CATEGORY_ROWS
from linkgauge.errors import InputError, NotFittedError
from linkgauge.execution import run_concurrently
from linkgauge.functions.names import col
from linkgauge.ml.scaling import ScalerStats, fit_scaler_stats
from linkgauge.ml.vocabulary import Fallbacks, Vocabulary
from linkgauge.operators.columns import numeric_columns, require_columns
from linkgauge.schema import LABEL
from linkgauge.sources import filesystem

FEATURES_COLUMN = "_features"


class Preparation(Estimator):
    """Fits :class:`ScalerStats` for each numeric feature and a :class:`Vocabulary` for the text features."""

    def __init__(
        self,
        numeric: Sequence[str],
        text: Sequence[str],
        label: str = LABEL,
        min_category_rows: int = MIN_CATEGORY_ROWS,
    ):
        super().__init__()
        self.numeric = numeric
        self.text = text
        self.label = label
        self.min_category_rows = min_category_rows

    def _fit(self, dataset: DataFrame) -> PreparationModel:
        require_columns(train=(dataset, [*self.numeric, *self.text, self.label]))
        if dataset.isEmpty():
            raise InputError("feature preparation cannot be fitted on no rows")
        scaler_stats, vocabulary = run_concurrently(
            dataset.sparkSession,
            [
                lambda: fit_scaler_stats(dataset, self.numeric),
                lambda: Vocabulary.learn(
                    dataset, self.text, col(self.label), self.min_category_rows
                ),
            ],
        )
        return PreparationModel(scaler_stats, vocabulary)

    def transform(self, dataset: DataFrame) -> DataFrame:
        raise NotFittedError(
            "call fit() on the training rows, then transform() on the model that it returns"
        )


class PreparationModel(Model, MLReadable, MLWritable):
    """Converts every feature to a finite number. Each row is transformed independently."""

    def __init__(self, scales: Mapping[str, ScalerStats], vocabulary: Vocabulary):
        super().__init__()
        self.scales, self.vocabulary = scales, vocabulary

    @property
    def feature_names(self) -> list[str]:
        return [*self.scales, *self.vocabulary.features]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Replace each feature column with its prepared values, keeping the column name."""
        joined_df, feature_exprs = self._prepare(dataset)
        return joined_df.select(
            [feature_exprs.get(name, col(name)).alias(name) for name in dataset.columns]
        )

    def with_feature_array(
        self, dataset: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Select ``passthrough_cols`` unchanged, plus the prepared features as one array in ``feature_names`` order."""
        joined_df, feature_exprs = self._prepare(dataset)
        return joined_df.select(
            *map(col, passthrough_cols),
            array(*feature_exprs.values()).alias(FEATURES_COLUMN),
        )

    def _prepare(self, dataset: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        require_columns(readings=(dataset, self.feature_names))
        joined_df, encoded_exprs = self.vocabulary.encode(
            dataset, spread_by=numeric_columns(dataset)
        )
        return (
            joined_df,
            {name: stats.apply(col(name)) for name, stats in self.scales.items()}
            | encoded_exprs,
        )

    def write(self) -> MLWriter:
        return _PreparationModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PreparationModelReader()


class _PreparationModelWriter(MLWriter):
    """Writes the per-feature statistics as JSON and the vocabulary as Parquet."""

    def __init__(self, model: PreparationModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        self._model.vocabulary.table.write.parquet(f"{path}/vocabulary")
        state = {
            "numeric": {
                name: stats._asdict() for name, stats in self._model.scales.items()
            },
            "text": {
                name: fallbacks._asdict()
                for name, fallbacks in self._model.vocabulary.features.items()
            },
        }
        filesystem.write_json(self.sparkSession, f"{path}/features.json", state)


class _PreparationModelReader(MLReader):
    def load(self, path: str) -> PreparationModel:
        state = filesystem.read_json(self.sparkSession, f"{path}/features.json")
        text_features = {
            name: Fallbacks(**fallbacks) for name, fallbacks in state["text"].items()
        }
        vocabulary = Vocabulary(
            self.sparkSession.read.parquet(f"{path}/vocabulary"), text_features
        )
        return PreparationModel(
            {name: ScalerStats(**stats) for name, stats in state["numeric"].items()},
            vocabulary,
        )
