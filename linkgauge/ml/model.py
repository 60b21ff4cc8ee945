"""An end-to-end risk model that scores raw readings, and a versioned store for saved models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import zip_longest
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, replace, row_number, stack

from linkgauge.config import DECISION_THRESHOLD, ColumnRoles
from linkgauge.errors import InputError, QualityError
from linkgauge.execution import run_concurrently, create_local_dataframe
from linkgauge.functions.chance import apply_threshold
from linkgauge.functions.names import col, is_extra, quoted
from linkgauge.functions.times import time_features
from linkgauge.ml.classifiers import Classifier
from linkgauge.ml.preparation import FEATURES_COLUMN, PreparationModel
from linkgauge.operators.columns import (
    NUMERIC,
    TIMESTAMP,
    get_column_kind,
    require_columns,
)
from linkgauge.operators.extra_columns import with_extra_columns
from linkgauge.operators.labels import flag_events
from linkgauge.operators.metrics import MODEL
from linkgauge.schema import (
    ACTUAL,
    LABEL,
    PREDICTED_PROBABILITY,
    RISK_PREDICTION,
    RISK_PROBABILITY,
)
from linkgauge.sources import filesystem
from linkgauge.sources.versions import VersionedFolder

PREFERRED_MODEL = "boosted_trees"
MODEL_ARTIFACTS = ("model.json", "classifier", "preparation")


@dataclass(frozen=True)
class RiskModel:
    """A classifier bundled with the preparation model and feature configuration it was trained with."""

    preparation: PreparationModel
    classifier: Classifier
    roles: ColumnRoles
    saturation_threshold: float

    def score(
        self, readings: DataFrame, threshold: float = DECISION_THRESHOLD
    ) -> DataFrame:
        """Add ``risk_probability`` and ``risk_prediction`` to every reading, including those with missing values.

        Nothing is fitted or inferred from the input, so each row is scored independently.
        """
        require_columns(readings=(readings, [self.roles.time]))
        features_df = flag_events(
            self._in_trained_types(readings), self.saturation_threshold, self.roles
        )
        features_df = features_df.withColumns(time_features(col(self.roles.time)))
        prepared_df = self.preparation.with_feature_array(features_df, readings.columns)
        scored_df = self.classifier.with_probability(
            prepared_df, RISK_PROBABILITY
        ).drop(FEATURES_COLUMN)
        return scored_df.withColumn(
            RISK_PREDICTION, apply_threshold(F.col(RISK_PROBABILITY), threshold)
        )

    def try_out(self, spark: SparkSession) -> None:
        """Smoke-test the model by scoring an all-null reading, which needs every imputed value and the full vocabulary."""
        column_types = {
            **dict.fromkeys(self.preparation.vocabulary.features, "string"),
            **dict.fromkeys(
                [*self.preparation.scales, self.roles.received, self.roles.transmitted],
                "double",
            ),
            self.roles.time: "timestamp_ntz",
        }
        null_row_df = create_local_dataframe(
            spark,
            [[None] * len(column_types)],
            ", ".join(f"{quoted(n)} {t}" for n, t in column_types.items()),
        )
        probability = self.score(null_row_df).collect()[0][RISK_PROBABILITY]
        if probability is None or not 0 <= probability <= 1:
            raise QualityError(
                [f"the model gives a blank reading the probability {probability}"]
            )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the ``MODEL_ARTIFACTS`` to a new folder."""
        classifier = self.classifier
        stages = [classifier.model] if classifier.model else []
        run_concurrently(
            spark,
            [
                lambda: self.preparation.write()
                .session(spark)
                .save(f"{folder}/preparation"),
                lambda: PipelineModel(stages).save(f"{folder}/classifier"),
            ],
        )
        metadata = {
            "name": classifier.name,
            "settings": classifier.settings,
            "only_label": classifier.only_label,
            "roles": asdict(self.roles),
            "saturation_threshold": self.saturation_threshold,
        }
        filesystem.write_json(spark, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskModel:
        if missing := find_missing_artifacts(spark, folder):
            raise InputError(
                f"no complete model in {folder}: missing {', '.join(missing)}"
            )
        metadata = filesystem.read_json(spark, f"{folder}/model.json")
        preparation, stages = run_concurrently(
            spark,
            [
                lambda: PreparationModel.read()
                .session(spark)
                .load(f"{folder}/preparation"),
                lambda: PipelineModel.load(f"{folder}/classifier").stages,
            ],
        )
        fitted_model = stages[0] if stages else None
        classifier = Classifier(
            metadata["name"], metadata["settings"], fitted_model, metadata["only_label"]
        )
        return cls(
            preparation,
            classifier,
            ColumnRoles(**metadata["roles"]),
            metadata["saturation_threshold"],
        )

    def _in_trained_types(self, readings: DataFrame) -> DataFrame:
        """Cast columns whose types differ from the training schema, as can happen with CSV or spreadsheet input.

        Extra report columns that are absent from the input are added as nulls.
        """
        numeric_cols = {
            *self.preparation.scales,
            self.roles.received,
            self.roles.transmitted,
        }
        readings = with_extra_columns(
            readings, filter(is_extra, self.preparation.feature_names)
        )
        casts = {}
        for field in readings.schema:
            if field.name in numeric_cols and get_column_kind(field) != NUMERIC:
                casts[field.name] = col(field.name).try_cast("double")
            elif (
                field.name in self.preparation.vocabulary.features
                and get_column_kind(field) == TIMESTAMP
            ):
                casts[field.name] = replace(
                    col(field.name).cast("string"), lit(" 00:00:00")
                )
        return readings.withColumns(casts)


def find_missing_artifacts(spark: SparkSession, folder: str) -> list[str]:
    """Return the model artifacts (metadata, classifier, preparation) that are missing or empty."""
    return [
        artifact
        for artifact in MODEL_ARTIFACTS
        if not filesystem.size_bytes(spark, f"{folder}/{artifact}")
    ]


def predict_with_all(
    prepared_df: DataFrame, classifiers: Mapping[Any, Classifier], key_col: str = MODEL
) -> DataFrame:
    """Score labelled, prepared rows with every classifier in one scan, storing each classifier's key in ``key_col``."""
    passthrough_cols = [
        col(column)
        for column in prepared_df.columns
        if column not in (FEATURES_COLUMN, LABEL)
    ]
    stack_args = []
    for index, (key, classifier) in enumerate(classifiers.items()):
        prepared_df = classifier.with_probability(prepared_df, f"_score_{index}")
        stack_args += [lit(key), F.col(f"_score_{index}")]
    scores = stack(lit(len(classifiers)), *stack_args).alias(
        key_col, PREDICTED_PROBABILITY
    )
    return prepared_df.select(*passthrough_cols, F.col(LABEL).alias(ACTUAL), scores)


def rank_features(
    spark: SparkSession,
    feature_names: Sequence[str],
    classifiers: Sequence[Classifier],
    top_n: int = 15,
) -> DataFrame:
    """Return the ``top_n`` most important features for each classifier, breaking ties by feature name."""
    rows = [
        (classifier.name, feature, importance)
        for classifier in classifiers
        for feature, importance in zip_longest(
            feature_names, classifier.importances(), fillvalue=0.0
        )
    ]
    window = Window.partitionBy(MODEL).orderBy(desc("importance"), "feature")
    return (
        create_local_dataframe(
            spark, rows, f"{MODEL} string, feature string, importance double"
        )
        .select(
            MODEL, row_number().over(window).alias("rank_no"), "feature", "importance"
        )
        .filter(F.col("rank_no") <= top_n)
    )


class ModelStore:
    """Versioned model storage. A save becomes visible only once complete and never affects running scoring jobs."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._summary_path = f"{path}/summary.json"

    def save(self, model: RiskModel, summary: Mapping[str, Any] | None = None) -> None:
        """Save the model, then record it as the default in the JSON summary along with the ``summary`` entries."""
        with self._folder.new_version(model.classifier.name) as version:
            model.save(self._spark, version.path)
        filesystem.write_json(
            self._spark,
            self._summary_path,
            {"model": model.classifier.name, **(summary or {})},
        )

    def summary(self) -> dict[str, Any]:
        """Return the saved summary, or an empty dict if there is none."""
        exists = filesystem.exists(self._spark, self._summary_path)
        return filesystem.read_json(self._spark, self._summary_path) if exists else {}

    def locate(self, name: str | None = None) -> str | None:
        """Return the path of the latest model called ``name``, which defaults to the name in the summary.

        If neither is set, prefer boosted trees and fall back to the latest model of any type.
        """
        versions = self._folder.committed()
        name = name or self.summary().get("model")
        matches = [
            version
            for version in versions
            if version.label == (name or PREFERRED_MODEL)
        ]
        candidates = matches if name else matches or versions
        return candidates[-1].path if candidates else None

    def missing_parts(self, name: str | None = None) -> list[str]:
        return find_missing_artifacts(
            self._spark, self.locate(name) or self._folder.path
        )

    def load(self, name: str | None = None) -> RiskModel:
        return RiskModel.load(self._spark, self.locate(name) or self._folder.path)
