"""Utilities for materializing intermediate results and managing parallelism.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss and
their actual size is known before downstream queries are planned.
"""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from linkgauge.functions.names import col
from linkgauge.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MIN_FILE_ROWS = 8_000

# Conservative estimates of hash table memory overhead per row and per field, excluding the data itself.
ROW_OVERHEAD_BYTES = 48
FIELD_OVERHEAD_BYTES = 16

Result = TypeVar("Result")

_process_folders: dict[str, TemporaryFolder] = {}
_current_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)
_scratch_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data, and set it as the checkpoint directory if none is set.

    Falls back to a temporary directory only in local mode, where all tasks share the same disk.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="linkgauge-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted when Spark exits or the enclosing :func:`scratch_scope` ends."""
    return f"{_current_scratch_scope.get() or _get_process_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable]:
    """Delete the intermediate tables created in the block on exit, so they do not accumulate in long-running jobs.

    To create a table that outlives the block, use the yielded function: ``run_in_outer_scope(materialize, frame)``.
    """
    scratch_dir = TemporaryFolder(spark, _get_process_folder(spark))
    run_in_outer_scope = copy_context().run
    token = _current_scratch_scope.set(scratch_dir.path)
    try:
        yield run_in_outer_scope
    finally:
        _current_scratch_scope.reset(token)
        scratch_dir.remove()


def _get_process_folder(spark: SparkSession) -> str:
    checkpoint_dir = ensure_checkpoint_dir(spark)
    with _scratch_lock:
        if checkpoint_dir not in _process_folders:
            _process_folders[checkpoint_dir] = TemporaryFolder(spark, checkpoint_dir)
            _process_folders[checkpoint_dir].remove_on_exit()
    return _process_folders[checkpoint_dir].path


def materialize(frame: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, computing it once and truncating its lineage.

    If ``n_rows`` is given, the output is split into enough files for all cores to read in parallel.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    writer = frame.write
    if n_rows:
        rows_per_core = math.ceil(n_rows / spark.sparkContext.defaultParallelism)
        writer = writer.option("maxRecordsPerFile", max(rows_per_core, MIN_FILE_ROWS))
    writer.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


class SizedTable(NamedTuple):
    """A materialized table and its estimated in-memory size in bytes."""

    frame: DataFrame
    n_bytes: int


def estimate_row_bytes(fields: Sequence[StructField]) -> Column:
    """Estimate the uncompressed size in bytes of a row with the given fields."""
    size = lit(ROW_OVERHEAD_BYTES + FIELD_OVERHEAD_BYTES * len(fields)).cast("long")
    for field in fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += zeroifnull(octet_length(col(field.name)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += zeroifnull(octet_length(col(field.name).cast("string")))
    return size


def measure(frame: DataFrame) -> SizedTable:
    """Materialize ``frame`` and sum its estimated row sizes.

    File size is not a reliable estimate because repetitive data can compress to almost nothing.
    """
    df = materialize(frame)
    return SizedTable(
        df, df.agg(F.sum(estimate_row_bytes(df.schema.fields))).collect()[0][0] or 0
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, so that expensive per-row work uses every core.

    An input that already has enough partitions is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Arrow makes it a local relation that needs no tasks to read."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def head_as_text(frame: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows cast to strings. Unlike ``limit``, this runs only as many tasks as needed."""
    string_df = frame.select([col(name).cast("string") for name in frame.columns])
    return create_local_dataframe(
        frame.sparkSession, string_df.take(n_rows), string_df.schema.toDDL()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The first exception is re-raised, and any actions that have not yet started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
