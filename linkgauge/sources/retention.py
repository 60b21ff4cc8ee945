"""Clean up files from superseded writes.

A process deletes only the files it wrote itself. Files left by earlier runs, or added to a table's folders by anyone
else, are only listed, so that the storage owner can delete them.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection

from pyspark.sql import SparkSession

from linkgauge.sources import filesystem

# Names of the files written by this process, keyed by the folder it created for them.
_written_files: dict[str, set[str]] = {}


def track_written_files(folder: str, *names: str) -> None:
    _written_files.setdefault(folder, set()).update(names)


def delete_tracked_files(
    spark: SparkSession, superseded_folders: Collection[str]
) -> None:
    """Delete the files this process wrote in these folders or their direct subfolders, and remove folders left empty."""
    target_folders = set(superseded_folders)
    for folder in sorted(list(_written_files), reverse=True):
        if folder in target_folders or posixpath.dirname(folder) in target_folders:
            filesystem.remove_files(spark, folder, _written_files[folder])
            del _written_files[folder]
