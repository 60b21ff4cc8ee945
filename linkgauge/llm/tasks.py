"""Helpers for running vectorized Arrow code in Spark tasks with bounded memory and disk usage."""

from __future__ import annotations

import ctypes
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from linkgauge.execution import materialize

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-word and per-character arrays use about 30 times the memory of their source text.
BATCH_BYTES = 4 * 1024**2

Columns = Sequence[Sequence]
Result = TypeVar("Result")


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def as_columns(rows: Sequence[Sequence], n_columns: int = 0) -> Columns:
    """Transpose rows into columns. If ``rows`` is empty, return ``n_columns`` empty columns."""
    return [list(column) for column in zip(*rows, strict=True)] or [[]] * n_columns


def map_partitions(
    frame: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It must yield each output batch as a list of columns."""
    _limit_arrow_batch_size(frame.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(list(columns), schema=schema) for columns in func(batches)
        )
        _release_unused_memory(None)

    return frame.mapInArrow(process_partition, ddl)


def map_batches(
    frame: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each record batch. The columns it returns may have any number of rows."""
    return map_partitions(frame, lambda batches: map(func, batches), ddl)


def map_groups(
    frame: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each group, producing columns with any number of rows. The caller must bound the group size."""
    _limit_arrow_batch_size(frame.sparkSession)
    schema = arrow_schema(ddl)
    return frame.groupBy(*keys).applyInArrow(
        lambda group: _to_arrow_table(func(group), schema), ddl
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    ddl: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``key``."""
    _limit_arrow_batch_size(left.sparkSession)
    schema = arrow_schema(ddl)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: _to_arrow_table(
            func(left_group, right_group), schema
        ),
        ddl,
    )


def map_values(func: Callable[..., pa.Array], ddl: str, *columns: Column) -> Column:
    """Apply ``func`` to ``columns`` as a vectorized Arrow UDF."""
    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(lambda *arrays: _release_unused_memory(func(*arrays)), ddl)(
        *columns
    )


def store(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to shared storage and read it back, immediately cleaning up its upstream shuffle files."""
    conf = frame.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(frame)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def sum_counts(counts: DataFrame, key: str) -> DataFrame:
    """Sum ``count`` by ``key``. The input is already aggregated per batch, so map-side aggregation is skipped."""
    return counts.repartition(key).groupBy(key).agg(F.sum("count").alias("count"))


def count_shards(docs: DataFrame) -> int:
    """Return the number of equal shards needed for each to hold at most ``BATCH_BYTES`` of text."""
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(n_bytes / BATCH_BYTES))


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return _release_unused_memory(pa.table(list(columns), schema=schema))


def _release_unused_memory(result: Result) -> Result:
    """Release freed memory to the OS. Workers are reused across tasks, and their allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
    return result


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets it. Spark's default is too large for text."""
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, str(BATCH_BYTES))
