"""Atomic writes on a plain file system.

Each write goes to a new numbered version folder and becomes visible once it is listed in ``_current.json``, the
manifest stored next to the versions. Data is never overwritten, so a job can fail at any point and readers never see a
partial write. Any tool can read the listed folders as ordinary Parquet or CSV and get the same data as this library.
Only one job may write to a folder at a time.

Each committed version holds a copy of the manifest as its commit marker. The copy is used for recovery if a store
without atomic renames loses the manifest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from linkgauge.sources import filesystem

VERSION_COLUMN = "table_version"
COMMIT_MARKER = "_COMMITTED"
CURRENT_MANIFEST_FILE = "_current.json"
VERSION_FOLDER_PATTERN = re.compile(
    rf"{VERSION_COLUMN}=(?P<number>[0-9]{{9}})_(?P<label>[\w.-]+)", re.ASCII
)


class Version(NamedTuple):
    number: int
    label: str
    path: str

    @property
    def name(self) -> str:
        """The value of the ``table_version`` column. Names sort in write order."""
        return f"{self.number:09d}_{self.label}"

    @property
    def folder(self) -> str:
        return f"{VERSION_COLUMN}={self.name}"


@dataclass(frozen=True)
class VersionedFolder:
    spark: SparkSession
    path: str

    def record(self) -> dict[str, Any]:
        """Return the manifest: the latest ``version``, current ``folders`` and commit metadata. Empty if no commits."""
        if "version" in (manifest := self._recorded()):
            return manifest
        latest = next(filter(self._is_marked, reversed(self.started())), None)
        return {"version": latest.folder} | self.facts(latest) if latest else {}

    def repair(self) -> None:
        """Restore the manifest if it was lost."""
        if not self._recorded() and (manifest := self.record()):
            filesystem.write_json(
                self.spark, f"{self.path}/{CURRENT_MANIFEST_FILE}", manifest
            )

    def committed(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        if not (latest := self.newest()):
            return []
        earlier_versions = (
            version for version in self.started() if version.number < latest.number
        )
        return [*filter(self._is_marked, earlier_versions), latest]

    def newest(self) -> Version | None:
        """Return the latest committed version, if there is one."""
        return (
            self._version(manifest["version"]) if (manifest := self.record()) else None
        )

    def started(self) -> list[Version]:
        """Return all versions, committed or not, using a single directory listing."""
        return list(
            filter(
                None,
                map(
                    self._version,
                    filesystem.children(self.spark, self.path, f"{VERSION_COLUMN}=*"),
                ),
            )
        )

    def start(self, label: str) -> Version:
        """Return the next version to write. Lists the versions only if an interrupted write already occupies its path."""

        def get_next_version(previous: Version | None) -> Version | None:
            return self._version(
                f"{VERSION_COLUMN}={previous.number + 1 if previous else 1:09d}_{label}"
            )

        if not (version := get_next_version(self.newest())):
            raise ValueError(
                f"a label may hold only ASCII letters, digits, '_', '.' and '-', unlike {label!r}"
            )
        return (
            get_next_version(self.started()[-1])
            if filesystem.exists(self.spark, version.path)
            else version
        )

    def commit(self, version: Version, folders: Sequence[str], **metadata: Any) -> None:
        """Commit a version and set ``folders``, given relative to this folder, as the current ones."""
        for path in (
            f"{version.path}/{COMMIT_MARKER}",
            f"{self.path}/{CURRENT_MANIFEST_FILE}",
        ):
            filesystem.write_json(
                self.spark,
                path,
                {"version": version.folder, "folders": list(folders), **metadata},
            )

    def facts(self, version: Version) -> dict[str, Any]:
        """Return the commit metadata of a committed version."""
        return filesystem.read_json(self.spark, f"{version.path}/{COMMIT_MARKER}")

    @contextmanager
    def new_version(self, label: str, **metadata: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it as the only current folder if the block succeeds."""
        version = self.start(label)
        yield version
        self.commit(version, [version.folder], **metadata)

    def read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read ``folders``, given relative to this folder, in a single Parquet scan."""
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _recorded(self) -> dict[str, Any]:
        path = f"{self.path}/{CURRENT_MANIFEST_FILE}"
        manifest_exists = filesystem.is_folder(
            self.spark, self.path
        ) and filesystem.exists(self.spark, path)
        return filesystem.read_json(self.spark, path) if manifest_exists else {}

    def _version(self, folder: str) -> Version | None:
        match = VERSION_FOLDER_PATTERN.fullmatch(folder)
        return match and Version(
            int(match["number"]), match["label"], f"{self.path}/{folder}"
        )

    def _is_marked(self, version: Version) -> bool:
        return filesystem.exists(self.spark, f"{version.path}/{COMMIT_MARKER}")


def with_version(df: DataFrame) -> DataFrame:
    """Add a ``table_version`` column, derived from the file path, to the output of :meth:`VersionedFolder.read`."""
    return df.withColumn(
        VERSION_COLUMN,
        regexp_extract("_metadata.file_path", f".*/{VERSION_COLUMN}=([^/]+)", 1),
    )


def merge_schemas(*schemas: StructType) -> StructType:
    """Return the union of the schemas' fields, matched by name."""
    return StructType(
        list({field.name: field for schema in schemas for field in schema}.values())
    )


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """A stored Parquet table as any other tool would read it, through ``_current.json`` alone."""
    manifest = filesystem.read_json(spark, f"{path}/{CURRENT_MANIFEST_FILE}")
    return VersionedFolder(spark, path).read(
        manifest["folders"], StructType.fromJson(manifest["schema"])
    )
