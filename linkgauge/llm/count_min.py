"""A count-min sketch for identifying keys that are guaranteed to be unique.

Counters saturate at two and are stored as two bit planes: seen at least once, and seen at least twice. The sketch never
underestimates, so an estimate of one guarantees uniqueness. An overloaded sketch only reports more false duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from linkgauge.llm.arrays import GOLDEN_RATIO_64, mix64
from linkgauge.llm.tasks import Columns, map_partitions, map_values

SKETCH_DEPTH = 3
# Counters per key in each sketch row. This gives a false positive rate of about 1 in 600 unique keys.
COUNTERS_PER_KEY = 8
# Per-task sketches are merged slice by slice. These limits cap the broadcast at 64 MiB.
SLICE_BYTES = 2**16
MAX_SLICES = 1_024


def count_keys(rows: DataFrame, key: Column) -> Broadcast:
    """Build a sketch of ``key`` over a materialized DataFrame and broadcast its seen-at-least-twice bit plane."""
    n_bytes = SKETCH_DEPTH * COUNTERS_PER_KEY * rows.count() / 8
    n_slices = min(max(math.ceil(n_bytes / SLICE_BYTES), 1), MAX_SLICES)
    partial_sketches_df = map_partitions(
        rows.select(xxhash64(key)),
        partial(_build_partial_sketch, n_slices=n_slices),
        "slice long, planes binary",
    )
    merged = map_partitions(
        partial_sketches_df.repartition("slice"), _merge, "slice long, twice binary"
    ).toArrow()
    seen_twice = np.zeros((n_slices, SLICE_BYTES), np.uint8)
    for slice_index, plane in zip(
        merged["slice"].to_numpy(), merged["twice"], strict=True
    ):
        seen_twice[slice_index] = np.frombuffer(plane.as_buffer(), np.uint8)
    return rows.sparkSession.sparkContext.broadcast(seen_twice.ravel())


def may_be_duplicate(sketch: Broadcast, key: Column) -> Column:
    """Return false if the key's estimated count is one. Only valid for keys that were added to the sketch."""

    def probe_sketch(hashes: pa.Array) -> pa.Array:
        offsets, masks = _byte_offsets_and_masks(
            _counter_indices(hashes, sketch.value.size)
        )
        return pa.array((sketch.value[offsets] & masks).all(axis=0))

    return map_values(probe_sketch, "boolean", xxhash64(key))


def _counter_indices(hashes: pa.Array, n_bytes: int) -> np.ndarray:
    """Return the index of each key's counter in each row of the sketch."""
    width = np.uint64(8 * n_bytes // SKETCH_DEPTH)
    rows = np.arange(SKETCH_DEPTH, dtype=np.uint64)[:, None]
    return (
        rows * width
        + mix64(hashes.to_numpy().view(np.uint64) + rows * GOLDEN_RATIO_64) % width
    ).view(np.int64)


def _byte_offsets_and_masks(
    counter_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    return counter_indices >> 3, (1 << (counter_indices & 7)).astype(np.uint8)


def _build_partial_sketch(
    batches: Iterator[pa.RecordBatch], n_slices: int
) -> Iterator[Columns]:
    seen_once, seen_twice = planes = np.zeros((2, n_slices * SLICE_BYTES), np.uint8)
    for batch in batches:
        counter_indices, counts = np.unique(
            _counter_indices(batch[0], len(seen_once)), return_counts=True
        )
        offsets, masks = _byte_offsets_and_masks(counter_indices)
        is_repeated = (counts > 1) | (seen_once[offsets] & masks != 0)
        np.bitwise_or.at(seen_twice, offsets[is_repeated], masks[is_repeated])
        np.bitwise_or.at(seen_once, offsets, masks)
    for slice_index, sketch_slice in enumerate(np.split(planes, n_slices, axis=1)):
        if sketch_slice.any():
            yield [slice_index], [sketch_slice.tobytes()]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    merged_slices: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_index, planes in zip(*batch.to_pydict().values(), strict=True):
            sketch_slice = np.frombuffer(planes, np.uint8).reshape(2, -1)
            merged = merged_slices.setdefault(slice_index, np.zeros_like(sketch_slice))
            merged[1] |= merged[0] & sketch_slice[0]
            merged |= sketch_slice
    yield from (
        ([slice_index], [merged[1].tobytes()])
        for slice_index, merged in merged_slices.items()
    )
