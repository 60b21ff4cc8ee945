"""Read and write CSV exports for users and external tools, preserving quotes, whitespace and line breaks."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5, regexp_extract, struct, to_json, xxhash64
from pyspark.sql.types import ArrayType, MapType, StructType

from linkgauge.execution import run_concurrently, create_local_dataframe
from linkgauge.functions.names import col
from linkgauge.operators.columns import map_columns
from linkgauge.sources import filesystem
from linkgauge.sources.versions import VersionedFolder

ReportBuilders = dict[str, Callable[[], DataFrame]]

CSV_LABEL = "csv"
# RFC 4180. Spark's defaults would escape quotes with a backslash and trim every value.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Limits rows per task, because a partitioned write first sorts each task's rows in memory.
MAX_SORTED_ROWS = 500_000


def write_csv(table: DataFrame, path: str) -> str:
    """Write CSV part files with headers as a new version under ``path``, and return the version's directory.

    Nested columns are serialized as JSON.
    """
    nested_types = (MapType, ArrayType, StructType)
    nested_columns = [
        field.name for field in table.schema if isinstance(field.dataType, nested_types)
    ]
    with VersionedFolder(table.sparkSession, path).new_version(CSV_LABEL) as version:
        map_columns(table, nested_columns, to_json).write.options(**CSV_OPTIONS).csv(
            version.path
        )
    return version.path


def write_partitioned_csv(
    table: DataFrame, folder: str, partition_column: str
) -> DataFrame:
    """Write a table as CSV partitioned by ``partition_column``, in a single write to the new directory ``folder``.

    Returns the partition value and ``file_path`` of each part file. Directories are named by a hash, since a value may
    not be a valid directory name. Large tables are range-partitioned to spread skewed values across tasks.
    """
    spark = table.sparkSession
    hashed_df = table.withColumn("digest", md5(to_json(struct(col(partition_column)))))
    output_df = hashed_df.drop(partition_column)
    n_partitions = math.ceil(table.count() / MAX_SORTED_ROWS)
    if n_partitions > 1:
        repartitioned_df = output_df.repartitionByRange(
            n_partitions, "digest", xxhash64(*map(col, output_df.columns))
        )
    else:
        repartitioned_df = output_df.hint("rebalance", "digest")
    repartitioned_df.write.options(**CSV_OPTIONS).partitionBy("digest").csv(folder)
    paths = [(entry.path,) for entry in filesystem.find_files(spark, folder, "*/*.csv")]
    digest = regexp_extract("file_path", ".*/digest=([^/]+)/", 1)
    part_files_df = create_local_dataframe(spark, paths, "file_path string").withColumn(
        "digest", digest
    )
    return (
        hashed_df.select(col(partition_column), "digest")
        .distinct()
        .join(part_files_df, "digest")
        .drop("digest")
    )


def write_reports(
    spark: SparkSession, folder: str, reports: ReportBuilders
) -> dict[str, str]:
    """Build independent reports concurrently, write each to ``folder/<name>``, and return their output paths."""

    def write_report(name: str) -> str:
        return write_csv(reports[name](), f"{folder}/{name}")

    return dict(
        zip(
            reports,
            run_concurrently(spark, [partial(write_report, name) for name in reports]),
            strict=True,
        )
    )


def locate_csv(spark: SparkSession, path: str) -> str | None:
    """Return the latest export in ``path``, or ``path`` itself if it is or contains a ``.csv`` file, else ``None``."""
    latest_version = VersionedFolder(spark, path).newest()
    if latest_version:
        return latest_version.path if latest_version.label == CSV_LABEL else None
    return path if filesystem.children(spark, path, "*.{csv,CSV}") else None


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV file, a directory of part files with identical headers, or a versioned export.

    Without ``schema``, all columns are read as strings.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, enforceSchema=False)
    return (reader.schema(schema) if schema else reader).csv(
        locate_csv(spark, path) or path
    )
