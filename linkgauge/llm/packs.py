"""Shuffle a record for every word of a corpus without paying for a row each.

A task sends all its records for one shard as a single compressed row, a *pack*. Were there more shards than a
task has records, packs would shrink to one record. So a task writes to at most ``FAN_OUT`` routes, and a corpus
with more shards than that is dealt out again, one more shuffle for each factor of ``FAN_OUT``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from linkgauge.llm.arrays import find_runs
from linkgauge.llm.tasks import Columns, map_groups

PACK_SCHEMA = "shard long, pack binary"
FAN_OUT = 1_024

Packer = Callable[[np.ndarray, Sequence[np.ndarray]], Columns]


def make_packer(n_shards: int) -> Packer:
    """A function for tasks, from each record's shard and the records' integer fields to the columns of ``PACKS``."""
    return partial(_pack, stride=_routing_strides(n_shards)[0])


def shuffle_to_shards(packs: DataFrame, n_shards: int) -> DataFrame:
    """Pass packs on until ``shard`` is that of all their records. Each relay group holds about one shard's worth."""
    strides = _routing_strides(n_shards)
    for n_relays, stride in zip(strides, strides[1:], strict=False):
        relayed = packs.withColumn("relay", pmod(xxhash64("pack"), lit(n_relays)))
        packs = map_groups(
            relayed, ["shard", "relay"], partial(_repack, stride=stride), PACK_SCHEMA
        )
    return packs


def unpack(packs: pa.Table) -> np.ndarray:
    """The records of one or more packs, as one row of integers per field."""
    return _decode_records(packs)[1:]


def _routing_strides(n_shards: int) -> list[int]:
    """How many shards share a route in each shuffle."""
    strides = [1]
    while strides[0] * FAN_OUT < n_shards:
        strides.insert(0, strides[0] * FAN_OUT)
    return strides


def _pack(shards: np.ndarray, fields: Sequence[np.ndarray], stride: int) -> Columns:
    routes = shards // stride
    # The routes of one call lie within FAN_OUT of each other, so 16 bits tell them apart, and sort in linear time.
    order = np.argsort(routes.astype(np.uint16), kind="stable")
    starts, sizes = find_runs(routes[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    packs = []
    for start, size in zip(starts, sizes, strict=True):
        records = np.array(
            [field[order[start : start + size]] for field in (shards, *fields)],
            np.int64,
        )
        # With bytes of equal significance side by side, the constant high bytes cost next to nothing.
        planes = (
            records.view(np.uint8).reshape(len(records), size, 8).transpose(0, 2, 1)
        )
        packs.append(
            bytes([len(records)]) + compress(np.ascontiguousarray(planes).data)
        )
    return routes[order[starts]], packs


def _decode_records(packs: pa.Table) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    parts = []
    for pack in packs["pack"].to_pylist():
        planes = np.frombuffer(decompress(pack[1:]), np.uint8).reshape(pack[0], 8, -1)
        parts.append(
            np.stack(list(planes.transpose(1, 0, 2)), axis=-1).view(np.int64)[..., 0]
        )
    return np.concatenate(parts, axis=1)


def _repack(packs: pa.Table, stride: int) -> Columns:
    shards, *fields = _decode_records(packs)
    return _pack(shards, fields, stride)
