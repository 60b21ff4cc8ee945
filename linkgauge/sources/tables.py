"""Batch-written Parquet tables. Each write is one Spark job followed by one update of the table's manifest."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    concat,
    concat_ws,
    count_if,
    crc32,
    explode,
    expr,
    lit,
    md5,
    struct,
    to_json,
    when,
    year,
)
from pyspark.sql.types import StructType

from linkgauge.errors import InputError, QualityError
from linkgauge.execution import (
    MIN_FILE_ROWS,
    SizedTable,
    materialize,
    measure,
    get_shuffle_partitions,
    create_local_dataframe,
)
from linkgauge.functions.names import col, quoted
from linkgauge.operators.joins import fits_broadcast, lookup_join, semi_join
from linkgauge.session import limit_listing_tasks
from linkgauge.sources import filesystem, retention
from linkgauge.sources.versions import (
    COMMIT_MARKER,
    VERSION_COLUMN,
    Version,
    VersionedFolder,
    merge_schemas,
)

# Writing and listing a folder costs about as much as this many rows, so keys with fewer rows are considered small.
DEDICATED_FOLDER_MIN_ROWS = 2_000
# If a write has more small keys than this, they are hashed into buckets of up to about SHARED_FOLDER_ROWS rows.
MAX_SMALL_FOLDERS = 32
SHARED_FOLDER_ROWS = 32_000
# Medium keys (not small, but under half a bucket) are also bucketed if a write has more of them than this.
MAX_MEDIUM_FOLDERS = 64

_MONTH_COLUMN = "table_month"
_KEY_COLUMN = "table_key"
_UNDATED_MONTH = 0
_ROW_COUNT_COLUMN = "table_rows"
_CARRYOVER_SUFFIX = "-carried"
_BUCKET_FOLDER_PATTERN = re.compile(rf"{_KEY_COLUMN}=[0-9]+-of-(?P<n_shares>[0-9]+)")


class WriteResult(NamedTuple):
    """Metrics observed during a write, and the number of existing folders it replaced.

    A bucket folder counts once for each key it holds, so the counts do not depend on how keys are bucketed.
    """

    version: str
    schema: StructType
    n_rows: int
    n_nulls: dict[str, int]
    n_folders: int
    n_replaced_folders: int
    read: Callable[[], DataFrame]


class _TableState(NamedTuple):
    folders: list[str]
    schema: StructType
    token: str | None
    n_folders: int


class _PartitionLayout(NamedTuple):
    """The partition column for a write and, if any of its keys are bucketed, its total key count."""

    partitioning: dict[str, Column]
    n_keys: int | None = None


class _SupersededFolders(NamedTuple):
    """The folders a write supersedes, their count as defined in :class:`WriteResult`, and the rows to carry over."""

    folders: Collection[str] = ()
    n_folders: int = 0
    carried: DataFrame | None = None


class BatchTable:
    """A table whose current rows are exactly those in the folders listed in its manifest.

    A batch can overwrite the table, append to it, or upsert by ``key``. An upsert replaces all existing rows with a
    matching key and rewrites only the folders that contain them. ``spread_by`` names columns that vary within a key,
    for tables with skewed keys. If ``time`` is set, the table is partitioned by the month of that column, which must
    be determined by the key. Each write counts its rows and the nulls in the ``watched`` columns.

    A write may pass an idempotency ``token``. If it matches the last token, the write is skipped and returns ``None``,
    so replaying a micro-batch is safe. Rows already ``clustered`` by partition need no shuffle to avoid small files.
    Passing ``sizes`` from :meth:`PartitionedTable.count_keys` avoids recomputing the row count per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        spread_by: Sequence[str] = (),
        time: str | None = None,
        watched: Sequence[str] = (),
    ):
        limit_listing_tasks(spark)
        self.path = path
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._key = list(key)
        self._spread_by = list(spread_by or key)
        self._time = time
        self._watched = watched

    def exists(self) -> bool:
        return self.last_version() is not None

    def last_version(self) -> Version | None:
        return self._folder.newest()

    def is_replay(self, token: str | None) -> bool:
        """Return whether this token was the last committed. If so, restore a lost manifest for external readers."""
        if not token or token != self._state().token:
            return False
        self._folder.repair()
        return True

    def folders(self) -> list[str]:
        """Return the folders that hold the current rows, relative to the table path."""
        return self._state().folders

    def columns(self) -> list[str]:
        return self._state().schema.names

    def read(self, months: tuple[date, date] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to an inclusive range of ``months`` plus any undated rows."""
        state = self._state()
        if not state.schema:
            raise InputError(f"there is no table at {self.path}")
        if not months:
            return self._folder.read(state.folders, state.schema)
        in_range = F.col(_MONTH_COLUMN).between(
            *(day.year * 100 + day.month for day in months)
        )
        return (
            self._scan(state)
            .filter(in_range | (F.col(_MONTH_COLUMN) == _UNDATED_MONTH))
            .drop(VERSION_COLUMN, _MONTH_COLUMN)
        )

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows by output folder, splitting large folders across several tasks."""
        partitioning = self._layout(rows).partitioning
        return _repartition_by_folder(rows, partitioning).drop(*partitioning)

    def fills_files(self, rows: DataFrame) -> bool:
        """Return whether each task has enough rows per folder to fill a file, so any shuffle counts as ``clustered``."""
        folder_counts_df = rows.groupBy(*self._layout(rows).partitioning.values()).agg(
            F.count("*").alias(_ROW_COUNT_COLUMN)
        )
        return (
            folder_counts_df.agg(avg(_ROW_COUNT_COLUMN)).first()[0] or 0
        ) >= MIN_FILE_ROWS * get_shuffle_partitions(self._spark)

    def replace(
        self, rows: DataFrame, clustered: bool = False, sizes: DataFrame | None = None
    ) -> WriteResult:
        state = self._state()
        superseded = _SupersededFolders(state.folders, state.n_folders)
        return self._write(
            rows,
            state._replace(schema=StructType()),
            superseded,
            clustered,
            self._layout(rows, sizes),
        )

    def append(
        self, rows: DataFrame, token: str | None = None, clustered: bool = False
    ) -> WriteResult | None:
        return (
            None
            if self.is_replay(token)
            else self._write(
                rows, self._admit(rows, token), _SupersededFolders(), clustered
            )
        )

    def upsert(
        self,
        rows: DataFrame,
        emptied: DataFrame | None = None,
        token: str | None = None,
        clustered: bool = False,
        sizes: DataFrame | None = None,
    ) -> WriteResult | None:
        """Replace the existing rows of every key in ``rows`` or in ``emptied``, a DataFrame of keys to delete."""
        if not self._key:
            raise ValueError(f"{self.path} was opened without a key")
        return (
            None
            if self.is_replay(token)
            else self._merge(rows, emptied, self._admit(rows, token), clustered, sizes)
        )

    def drop_keys(self, keys_df: DataFrame) -> WriteResult:
        """Delete the rows with these keys. Their files remain on disk, listed in :meth:`obsolete_paths`."""
        return self.upsert(
            self._folder.read([], self._state().schema), keys_df, clustered=True
        )

    def compact(self) -> None:
        """Merge the folders of each partition that has more than one."""
        state = self._state()
        folder_counts = Counter(map(_get_partition_name, state.folders))
        if fragmented_folders := [
            folder
            for folder in state.folders
            if folder_counts[_get_partition_name(folder)] > 1
        ]:
            superseded = _SupersededFolders(
                fragmented_folders,
                self._count_folders(state._replace(folders=fragmented_folders)),
            )
            self._write(
                self._folder.read(fragmented_folders, state.schema),
                state,
                superseded,
                clustered=False,
            )

    def obsolete_paths(self) -> list[str]:
        """Return the folders with no current rows: entire old versions, and superseded partitions of active ones."""
        latest_version = self.last_version()
        current_folders = set(self.folders())
        active_versions = {folder.partition("/")[0] for folder in current_folders}
        obsolete = []
        for version in self._folder.started():
            if version.folder in active_versions:
                partitions = filesystem.children(
                    self._spark, version.path, f"{{{_MONTH_COLUMN},{_KEY_COLUMN}}}=*"
                )
                obsolete += [
                    f"{version.path}/{partition}"
                    for partition in partitions
                    if f"{version.folder}/{partition}" not in current_folders
                ]
            elif latest_version and version.number < latest_version.number:
                obsolete.append(version.path)
        return obsolete

    def free(self) -> None:
        """Delete the files this process wrote under :meth:`obsolete_paths`. Reads that still reference them will fail."""
        retention.delete_tracked_files(self._spark, self.obsolete_paths())

    def _partitioning(self) -> dict[str, Column]:
        """Return the name and expression of the partition column, if there is one."""
        if not self._time:
            return {}
        return {
            _MONTH_COLUMN: coalesce(
                year(col(self._time)) * 100 + F.month(col(self._time)),
                lit(_UNDATED_MONTH),
            )
        }

    def _layout(
        self, rows: DataFrame, sizes: DataFrame | None = None
    ) -> _PartitionLayout:
        return _PartitionLayout(self._partitioning())

    def _count_folders(self, state: _TableState) -> int:
        return len(state.folders)

    def _folder_of_row(self) -> Column:
        """Return an expression for the source folder of each row from :meth:`_scan`."""
        path_segments = (
            concat(lit(f"{name}="), F.col(name).cast("string"))
            for name in (VERSION_COLUMN, *self._partitioning())
        )
        return concat_ws("/", *path_segments)

    def _is_laid_out(self, state: _TableState) -> bool:
        return all(
            f"/{name}=" in folder
            for name in self._partitioning()
            for folder in state.folders
        )

    def _admit(self, rows: DataFrame, token: str | None) -> _TableState:
        """Validate the batch schema and return the state to write against.

        If another job partitioned the table differently, the table is first rewritten once.
        """
        state = self._state()
        # A batch may add columns, but changing a column's type would make the table unreadable.
        existing_types = {
            field.name: field.dataType.simpleString() for field in state.schema
        }
        if mismatched_columns := [
            name
            for name, dtype in rows.dtypes
            if existing_types.get(name, dtype) != dtype
        ]:
            raise InputError(
                f"{self.path} holds other types in columns: {', '.join(mismatched_columns)}"
            )
        if not self._is_laid_out(state):
            self.replace(self.read())
            state = self._state()
        return state._replace(token=token or state.token)

    def _merge(
        self,
        rows: DataFrame,
        emptied: DataFrame | None,
        state: _TableState,
        clustered: bool,
        sizes: DataFrame | None,
    ) -> WriteResult:
        """Upsert by rewriting the folders with matching keys. Matches can only be in the incoming rows' months."""
        if not state.folders:
            return self._write(rows, state, _SupersededFolders(), clustered)
        rows = materialize(rows)
        existing_df = self._scan(state)
        keys_df = (
            rows.select(self._key)
            if emptied is None
            else rows.select(self._key).union(emptied)
        )
        replaced_keys = measure(keys_df.distinct().withColumn("_replaced", lit(True)))
        if self._time and emptied is None:
            months = (
                rows.select(self._partitioning()[_MONTH_COLUMN]).distinct().collect()
            )
            existing_df = existing_df.filter(
                F.col(_MONTH_COLUMN).isin([month for (month,) in months])
            )

        matched_df = lookup_join(
            existing_df, replaced_keys, self._key, self._spread_by
        ).filter("_replaced")
        affected_folders = [
            folder
            for (folder,) in matched_df.select(self._folder_of_row())
            .distinct()
            .collect()
        ]
        flagged_df = lookup_join(
            self._folder.read(affected_folders, state.schema),
            replaced_keys,
            self._key,
            self._spread_by,
        )
        unchanged_df = flagged_df.filter(F.col("_replaced").isNull()).drop("_replaced")
        merged_df = unchanged_df.unionByName(rows, allowMissingColumns=True)
        return self._write(
            merged_df,
            state,
            _SupersededFolders(affected_folders, len(affected_folders)),
            clustered=False,
        )

    def _write(
        self,
        rows: DataFrame,
        state: _TableState,
        superseded: _SupersededFolders,
        clustered: bool,
        layout: _PartitionLayout | None = None,
    ) -> WriteResult:
        """Commit the rows in place of the ``superseded`` folders. Carried-over rows are excluded from the metrics."""
        partitioning, n_keys = layout or self._layout(rows)
        version = self._folder.start("batch")
        observation = Observation()
        null_counts = [
            count_if(col(name).isNull()).alias(name)
            for name in self._watched
            if name in rows.columns
        ]
        partitioned_df = (
            rows.withColumns(partitioning)
            if clustered
            else _repartition_by_folder(rows, partitioning)
        )
        output_df = partitioned_df.observe(
            observation, F.count("*").alias(_ROW_COUNT_COLUMN), *null_counts
        )
        if superseded.carried is not None:
            output_df = output_df.unionByName(
                superseded.carried, allowMissingColumns=True
            )
        output_df.write.partitionBy(list(partitioning)).parquet(version.path)

        added_folders = self._added_folders(version)
        if self.folders() != state.folders:
            raise QualityError(
                [
                    f"another job has written to {self.path} meanwhile; this write would undo that"
                ]
            )
        batch_folders = [
            folder for folder in added_folders if not folder.endswith(_CARRYOVER_SUFFIX)
        ]
        n_batch_folders = n_keys or len(batch_folders)
        self._folder.commit(
            version,
            sorted(set(state.folders) - set(superseded.folders)) + added_folders,
            token=state.token,
            schema=merge_schemas(state.schema, rows.schema).jsonValue(),
            n_folders=state.n_folders - superseded.n_folders + n_batch_folders,
        )
        metrics = observation.get
        read_batch = partial(self._folder.read, batch_folders, rows.schema)
        return WriteResult(
            version.name,
            rows.schema,
            metrics.pop(_ROW_COUNT_COLUMN),
            metrics,
            n_batch_folders,
            superseded.n_folders,
            read_batch,
        )

    def _added_folders(self, version: Version) -> list[str]:
        """List the folders of a newly written version and track their files as written by this process."""
        depth, folders = len(self._partitioning()), set()
        for entry in filesystem.find_files(
            self._spark, version.path, "*/" * depth + "part-*"
        ):
            *path_segments, file_name = entry.path.split("/")[-2 - depth :]
            folders.add("/".join(path_segments))
            retention.track_written_files(
                "/".join([self.path, *path_segments]), file_name
            )
        retention.track_written_files(version.path, "_SUCCESS", COMMIT_MARKER)
        return sorted(folders)

    def _scan(self, state: _TableState) -> DataFrame:
        """Read the current rows with ``table_version`` and the partition column, which enable partition pruning."""
        empty_df = self._folder.read([], state.schema).withColumns(
            {VERSION_COLUMN: lit("")} | self._partitioning()
        )
        reader = self._spark.read.schema(empty_df.schema).option("basePath", self.path)
        return (
            reader.parquet(*(f"{self.path}/{folder}" for folder in state.folders))
            if state.folders
            else empty_df
        )

    def _state(self) -> _TableState:
        manifest = self._folder.record()
        if not manifest:
            return _TableState([], StructType(), None, 0)
        folders = manifest["folders"]
        schema = StructType.fromJson(manifest["schema"])
        return _TableState(
            folders, schema, manifest["token"], manifest.get("n_folders", len(folders))
        )


class PartitionedTable(BatchTable):
    """A table partitioned by ``key``, such as a report name, with a dedicated folder for each key that has many rows.

    When a write has many small keys, they are hashed into shared bucket folders, so the folder count scales with rows
    rather than keys. An upsert atomically overwrites the partitions of its keys. Apart from the incoming rows, it
    rewrites only the remaining rows of each bucket that held one of those keys. Rows read from one such table are
    already ``clustered`` for writing to another.
    """

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the given keys, scanning only their dedicated folders and the buckets they hash to."""
        state = self._state()
        if not self._is_laid_out(state):
            return semi_join(self.read(), keys_df, self._spread_by)
        dedicated_folders, bucket_folders = self._folders_for(keys_df, state)
        dedicated_df = self._folder.read(dedicated_folders, state.schema)
        if not bucket_folders:
            return dedicated_df
        bucketed_df = self._folder.read(bucket_folders, state.schema)
        return dedicated_df.unionByName(
            semi_join(bucketed_df, keys_df.select(self._key), self._spread_by)
        )

    def count_keys(self, rows: DataFrame) -> DataFrame:
        """Materialize the row count per key, for use as ``sizes`` with any DataFrame that has exactly these keys.

        The counts only determine how keys are bucketed, so counts taken before a join can be reused after it.
        """
        return materialize(self._sizes(rows))

    def folder_name(self, rows: DataFrame, sizes: DataFrame | None = None) -> Column:
        """Return an expression that has the same value for all rows that would be written to the same folder."""
        return self._layout(rows, sizes).partitioning[_KEY_COLUMN]

    def gather(self, rows: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
        """Like :meth:`cluster`, for rows already colocated by key. Shuffles only if some keys are bucketed."""
        partitioning, n_keys = self._layout(rows, sizes)
        return (
            _repartition_by_folder(rows, partitioning).drop(_KEY_COLUMN)
            if n_keys
            else rows
        )

    def _partitioning(self) -> dict[str, Column]:
        """Partition by a hash of the key, since the key may not be a valid folder name. The files retain the key."""
        return {_KEY_COLUMN: md5(self._key_text())}

    def _key_text(self) -> Column:
        return to_json(struct(*map(col, self._key)))

    def _share(self, n_buckets: int) -> Column:
        """Return an expression for the name of a key's bucket folder, such as ``3-of-8``."""
        return concat(
            (crc32(self._key_text()) % n_buckets).cast("string"),
            lit(f"-of-{n_buckets}"),
        )

    def _sizes(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*map(col, self._key)).agg(
            F.count("*").alias(_ROW_COUNT_COLUMN)
        )

    def _layout(
        self, rows: DataFrame, sizes: DataFrame | None = None
    ) -> _PartitionLayout:
        return self._layout_by_size(self._sizes(rows) if sizes is None else sizes)

    def _layout_by_size(self, sizes: DataFrame) -> _PartitionLayout:
        """Choose the layout from the row count per key.

        The driver collects one hash per large key, but only aggregate totals for the small keys.
        """
        key_hash_sql = f"xxhash64({', '.join(map(quoted, self._key))})"
        size_groups = sizes.groupBy(
            when(
                F.col(_ROW_COUNT_COLUMN) >= DEDICATED_FOLDER_MIN_ROWS,
                expr(key_hash_sql),
            )
        )
        large_totals = {
            key_hash: totals
            for key_hash, *totals in size_groups.agg(
                F.count("*"), F.sum(_ROW_COUNT_COLUMN)
            ).collect()
        }
        n_keys = sum(count for count, _ in large_totals.values())
        small_totals = [large_totals.pop(None, (0, 0))]
        medium_hashes = [
            key_hash
            for key_hash, (_, n_rows) in large_totals.items()
            if n_rows < SHARED_FOLDER_ROWS / 2
        ]
        if len(medium_hashes) > MAX_MEDIUM_FOLDERS:
            small_totals += map(large_totals.pop, medium_hashes)
        n_small_keys, n_small_rows = map(sum, zip(*small_totals, strict=True))
        if n_small_keys <= MAX_SMALL_FOLDERS:
            return _PartitionLayout(self._partitioning())
        is_large = expr(
            f"{key_hash_sql} IN ({', '.join(f'{key_hash}L' for key_hash in large_totals)})"
            if large_totals
            else "false"
        )
        partition_value = when(is_large, self._partitioning()[_KEY_COLUMN]).otherwise(
            self._share(_compute_bucket_count(n_small_rows))
        )
        return _PartitionLayout({_KEY_COLUMN: partition_value}, n_keys)

    def _count_folders(self, state: _TableState) -> int:
        return (
            self._scan(state)
            .select(VERSION_COLUMN, *map(col, self._key))
            .distinct()
            .count()
        )

    def _merge(
        self,
        rows: DataFrame,
        emptied: DataFrame | None,
        state: _TableState,
        clustered: bool,
        sizes: DataFrame | None,
    ) -> WriteResult:
        if not state.folders:
            return self._write(
                rows, state, _SupersededFolders(), clustered, self._layout(rows, sizes)
            )
        sizes = self.count_keys(rows) if sizes is None else sizes
        keys_df = (
            sizes.drop(_ROW_COUNT_COLUMN)
            if emptied is None
            else sizes.drop(_ROW_COUNT_COLUMN).union(emptied.select(self._key))
        )
        dedicated_folders, bucket_folders = self._folders_for(keys_df, state)
        affected_buckets = _SupersededFolders()
        if bucket_folders:
            replaced_keys = measure(
                keys_df.distinct().withColumn("_replaced", lit(True))
            )
            affected_buckets = self._leave_shared(
                replaced_keys, state._replace(folders=bucket_folders)
            )
        superseded = _SupersededFolders(
            [*dedicated_folders, *affected_buckets.folders],
            len(dedicated_folders) + affected_buckets.n_folders,
            affected_buckets.carried,
        )
        return self._write(
            rows, state, superseded, clustered, self._layout_by_size(sizes)
        )

    def _folders_for(
        self, keys_df: DataFrame, state: _TableState
    ) -> tuple[list[str], list[str]]:
        """Return the keys' dedicated folders and the buckets that may contain them, without opening any data files."""
        partition_values = {
            folder: folder.rpartition("=")[2].removesuffix(_CARRYOVER_SUFFIX)
            for folder in state.folders
        }
        bucket_counts = {
            folder: int(match["n_shares"])
            for folder in partition_values
            if (match := _BUCKET_FOLDER_PATTERN.search(folder))
        }
        candidates = array(
            self._partitioning()[_KEY_COLUMN],
            *map(self._share, sorted(set(bucket_counts.values()))),
        )
        existing_df = create_local_dataframe(
            self._spark,
            [(value,) for value in set(partition_values.values())],
            f"{_KEY_COLUMN} string",
        )
        matched_df = keys_df.select(explode(candidates).alias(_KEY_COLUMN)).join(
            broadcast(existing_df), _KEY_COLUMN, "left_semi"
        )
        matched_values = {value for (value,) in matched_df.distinct().collect()}
        matched_folders = [
            folder
            for folder, value in partition_values.items()
            if value in matched_values
        ]
        return [folder for folder in matched_folders if folder not in bucket_counts], [
            folder for folder in matched_folders if folder in bucket_counts
        ]

    def _leave_shared(
        self, replaced_keys: SizedTable, state: _TableState
    ) -> _SupersededFolders:
        """Find the buckets with a replaced key by scanning only key columns, and return them with their remaining rows."""
        key_groups = self._scan(state).groupBy(
            self._folder_of_row().alias("_folder"), *map(col, self._key)
        )
        flagged_keys_df = lookup_join(
            key_groups.agg(F.count("*").alias(_ROW_COUNT_COLUMN)),
            replaced_keys,
            self._key,
            ["_folder"],
        )
        n_unchanged = F.sum(
            when(F.col("_replaced"), 0).otherwise(F.col(_ROW_COUNT_COLUMN))
        )
        bucket_stats_df = flagged_keys_df.groupBy("_folder").agg(
            F.count("_replaced").alias("n_replaced"), n_unchanged
        )
        if not (affected_buckets := bucket_stats_df.filter("n_replaced > 0").collect()):
            return _SupersededFolders()
        folders, replaced_counts, carryover_counts = zip(*affected_buckets, strict=True)
        flagged_df = lookup_join(
            self._folder.read(folders, state.schema),
            replaced_keys,
            self._key,
            self._spread_by,
        )
        carryover_df = flagged_df.filter(F.col("_replaced").isNull()).drop("_replaced")
        n_buckets = _compute_bucket_count(sum(carryover_counts))
        partitioning = {
            _KEY_COLUMN: concat(self._share(n_buckets), lit(_CARRYOVER_SUFFIX))
        }
        # Without a shuffle, each old bucket produces one file in every new bucket that its rows hash to.
        n_files = sum(
            max(n_buckets // int(_BUCKET_FOLDER_PATTERN.search(folder)["n_shares"]), 1)
            for folder in folders
        )
        is_clustered = (
            fits_broadcast(replaced_keys)
            and sum(carryover_counts) >= n_files * MIN_FILE_ROWS
        )
        return _SupersededFolders(
            folders,
            sum(replaced_counts),
            (
                carryover_df.withColumns(partitioning)
                if is_clustered
                else _repartition_by_folder(carryover_df, partitioning)
            ),
        )


def _repartition_by_folder(
    rows: DataFrame, partitioning: dict[str, Column]
) -> DataFrame:
    """Add the partition column, if there is one, and rebalance the rows by it."""
    return (
        rows.withColumns(partitioning).hint("rebalance", *partitioning)
        if partitioning
        else rows
    )


def _compute_bucket_count(n_rows: int) -> int:
    """Return a power-of-two bucket count, so that each bucket maps to only a few buckets in a derived table."""
    return 2 ** math.ceil(math.log2(max(n_rows / SHARED_FOLDER_ROWS, 1)))


def _get_partition_name(folder: str) -> str:
    return folder.partition("/")[2]
