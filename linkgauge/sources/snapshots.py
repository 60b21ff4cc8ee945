"""Versioned monthly snapshots of a table, one of which is current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from linkgauge.errors import InputError
from linkgauge.sources.versions import (
    VERSION_COLUMN,
    Version,
    VersionedFolder,
    merge_schemas,
    with_version,
)


class SnapshotStore:
    """Stores one snapshot per run tag. Republishing a tag replaces its snapshot without affecting other tags."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return self._folder.newest() is not None

    def publish(self, df: DataFrame, run_tag: str) -> None:
        """Write ``df`` under ``run_tag``. It atomically becomes the current snapshot once the write completes."""
        with self._folder.new_version(run_tag, schema=df.schema.jsonValue()) as version:
            df.write.parquet(version.path)

    def current(self) -> DataFrame:
        """Return the most recently published snapshot."""
        return self._read(self._published()[-1:])

    def tagged(self, run_tag: str) -> DataFrame:
        versions = [
            version for version in self._published() if version.label == run_tag
        ]
        if not versions:
            raise InputError(
                f"nothing is published under {run_tag} at {self._folder.path}"
            )
        return self._read(versions[-1:])

    def history(self) -> DataFrame:
        """Return the rows of each tag's latest snapshot, with ``run_tag`` and ``is_current`` columns."""
        versions = self._published()
        df = with_version(
            self._read(list({version.label: version for version in versions}.values()))
        )
        tag = regexp_extract(VERSION_COLUMN, "_(.*)", 1)
        return df.withColumns(
            {"run_tag": tag, "is_current": col(VERSION_COLUMN) == versions[-1].name}
        ).drop(VERSION_COLUMN)

    def _read(self, versions: list[Version]) -> DataFrame:
        schemas = (
            StructType.fromJson(self._folder.facts(version)["schema"])
            for version in versions
        )
        return self._folder.read(
            [version.folder for version in versions], merge_schemas(*schemas)
        )

    def _published(self) -> list[Version]:
        versions = self._folder.committed()
        if not versions:
            raise InputError(f"nothing is published at {self._folder.path}")
        return versions
