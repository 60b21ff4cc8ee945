"""A registry of numbered releases, each a validated model with its alert threshold. The latest release is current."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from linkgauge.config import check_decision_threshold
from linkgauge.errors import InputError, QualityError
from linkgauge.ml.model import RiskModel
from linkgauge.sources import filesystem
from linkgauge.sources.versions import Version, VersionedFolder

SUMMARY_FILE = "summary.json"
REFUSAL_FILE = "refusal.json"


class Release(NamedTuple):
    number: int
    model: RiskModel
    threshold: float
    summary: dict[str, Any]

    def score(self, readings: DataFrame) -> DataFrame:
        return self.model.score(readings, self.threshold)


class ReleaseRegistry:
    """Promotes a release atomically once its saved copy loads and passes a smoke test. Earlier releases stay loadable."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def publish(
        self,
        model_path: str,
        threshold: float,
        summary: Mapping[str, Any] | None = None,
    ) -> int:
        """Publish a copy of the model at ``model_path`` and return the release number.

        A model that is incomplete or fails to load or score is rejected. A rejection still consumes a release number,
        under which :meth:`refusals` reports the reason.
        """
        check_decision_threshold(threshold)
        with self._folder.new_version("release") as version:
            try:
                model = RiskModel.load(self._spark, model_path)
                model.save(self._spark, version.path)
                RiskModel.load(self._spark, version.path).try_out(self._spark)
            except Exception as exc:
                filesystem.write_json(
                    self._spark, f"{version.path}/{REFUSAL_FILE}", {"reason": str(exc)}
                )
                raise QualityError(
                    [f"release {version.number} is refused: {exc}"]
                ) from exc
            metadata = {
                "release_no": version.number,
                "model": model.classifier.name,
                "threshold": threshold,
            }
            filesystem.write_json(
                self._spark,
                f"{version.path}/{SUMMARY_FILE}",
                {**(summary or {}), **metadata},
            )
        return version.number

    def current(self) -> Release:
        if not (version := self._folder.newest()):
            raise InputError(f"nothing is released at {self._folder.path}")
        return self._read(version)

    def load(self, number: int) -> Release:
        for version in self._folder.committed():
            if version.number == number:
                return self._read(version)
        raise InputError(f"there is no release {number} at {self._folder.path}")

    def refusals(self) -> dict[int, str]:
        """Return the reason for each rejected release, keyed by release number."""
        refusal_paths = {
            version.number: f"{version.path}/{REFUSAL_FILE}"
            for version in self._folder.started()
        }
        return {
            number: filesystem.read_json(self._spark, path)["reason"]
            for number, path in refusal_paths.items()
            if filesystem.exists(self._spark, path)
        }

    def _read(self, version: Version) -> Release:
        summary = filesystem.read_json(self._spark, f"{version.path}/{SUMMARY_FILE}")
        return Release(
            version.number,
            RiskModel.load(self._spark, version.path),
            summary["threshold"],
            summary,
        )
