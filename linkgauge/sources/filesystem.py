"""File operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work with any storage the session can access, using its credentials.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# NUL cannot appear in a path, so it is safe to use as a delimiter.
SEPARATOR = "\0"


class FileEntry(NamedTuple):
    path: str
    modified_ms: int
    size_bytes: int


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def children(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, _get_jvm_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return sorted(
        path.rpartition("/")[2]
        for path in _map_statuses_in_jvm(spark, statuses, "getPath")
    )


def list_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a single file, or a directory's files non-recursively, including empty and ``_``-prefixed files."""
    fs, hadoop_path = _resolve_path(spark, path)
    return _to_file_entries(spark, fs.listStatus(hadoop_path))


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[FileEntry]:
    """Find files under ``folder`` whose relative paths match a glob pattern. The pattern must contain a wildcard."""
    fs, hadoop_path = _resolve_path(spark, f"{_escape_glob(folder)}/{pattern}")
    return _to_file_entries(spark, fs.globStatus(hadoop_path))


def scan_files(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Load the given files without glob expansion. All paths are passed to the JVM in a single Py4J call."""
    spark = reader._spark
    escaped_paths = SEPARATOR.join(map(_escape_glob, paths))
    java_paths = _get_jvm_class(
        spark, "org.apache.commons.lang3.StringUtils"
    ).splitByWholeSeparator(escaped_paths, SEPARATOR)
    return DataFrame(reader._jreader.load(java_paths), spark)


def scan_binary_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return scan_files(spark.read.format("binaryFile"), paths)


def remove_files(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Delete the named files, then ``folder`` if it is empty. Intended for files and directories this process created."""
    fs, hadoop_path = _resolve_path(spark, folder)
    for name in names:
        fs.delete(hadoop_path.suffix(f"/{name}"), False)
    if fs.exists(hadoop_path) and not len(fs.listStatus(hadoop_path)):
        fs.delete(hadoop_path, False)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    (source_fs, source_path), (target_fs, target_path) = _resolve_path(
        spark, source
    ), _resolve_path(spark, target)
    copy = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").copy
    copy(source_fs, source_path, target_fs, target_path, False, source_fs.getConf())


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _to_file_entries(spark: SparkSession, statuses) -> list[FileEntry]:
    field_values = (
        _map_statuses_in_jvm(spark, statuses, method)
        for method in ("isFile", "getPath", "getModificationTime", "getLen")
    )
    entries = zip(*field_values, strict=True)
    return [
        FileEntry(path, int(modified_ms), int(size))
        for is_file, path, modified_ms, size in entries
        if is_file == "true"
    ]


def _map_statuses_in_jvm(spark: SparkSession, statuses, method: str) -> list[str]:
    """Call ``method`` on each ``FileStatus`` and return the results as strings.

    The loop runs in the JVM to avoid one Py4J round trip per file.
    """
    getter = (
        _get_jvm_class(spark, "org.apache.hadoop.fs.FileStatus")()
        .getClass()
        .getMethod(method, None)
    )
    getter_fn = _get_jvm_class(
        spark, "org.apache.commons.lang3.function.MethodInvokers"
    ).asFunction(getter)
    status_iterator = _get_jvm_class(
        spark, "org.apache.commons.collections4.IteratorUtils"
    ).getIterator(statuses)
    results = (
        _get_jvm_class(spark, "org.apache.commons.lang3.stream.Streams")
        .of(status_iterator)
        .map(getter_fn)
        .toList()
    )
    joined = _get_jvm_class(spark, "org.apache.hadoop.util.StringUtils").join(
        SEPARATOR, results
    )
    return joined.split(SEPARATOR) if joined else []


class TemporaryFolder:
    """A randomly named temporary directory created under ``parent``."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/linkgauge-{uuid.uuid4().hex}"
        self._store, self._location = _resolve_path(spark, self.path)
        self._store.mkdirs(self._location)

    def remove(self) -> None:
        self._store.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._store.deleteOnExit(self._location)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write to a hidden temporary file and then rename it, so readers never see a partial write."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        rename_enum = _get_jvm_class(spark, "org.apache.hadoop.fs.Options$Rename")
        rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context = _get_jvm_class(
            spark, "org.apache.hadoop.fs.FileContext"
        ).getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(
            fs.makeQualified(temp_path), fs.makeQualified(hadoop_path), rename_options
        )


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")
