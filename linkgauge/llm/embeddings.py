"""Find near-duplicate vectors using a subspace pigeonhole join with no false negatives.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. A random rotation spreads
that distance evenly across dimensions, which are then split into blocks, each with a distance budget proportional
to its width. A similar pair must be within budget in at least one block, so each block is range-joined
independently and the candidate pairs are verified by exact cosine similarity.

The range join is an equi-join on grid cells: each vector is replicated to every cell within half the range, so
both vectors of a pair land in the cell containing their midpoint. Skewed cells are split into tiles. A pair is
counted only in its midpoint cell and its first matching block, so deduplicating candidates needs no shuffle, and
tasks emit only link counts and a spanning forest. Rotated coordinates are quantized to integers so that all tasks
agree on which one owns a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    flatten,
    floor,
    forall,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from linkgauge.llm.arrays import to_list_array
from linkgauge.llm.graph import (
    TILE_PAIR_KEYS,
    connected_components,
    replicate_to_tile_pairs,
    union_pairs,
)
from linkgauge.llm.identity import deduplicate_by_id
from linkgauge.llm.tasks import Columns, map_groups, map_values, store
from linkgauge.operators.joins import lookup_join, salted_join

QUANTIZATION_SCALE = 2**14
CELL_RANGES = 3
SWEEP_ROWS = 128

CELL_KEYS = ("label", "n_dims", "block", "cell")


@dataclass(frozen=True)
class Subspaces:
    """Per-block distance bounds for a similarity threshold, with unit vectors scaled to ``QUANTIZATION_SCALE``."""

    threshold: float
    block_dims: int

    @property
    def reach(self) -> float:
        return QUANTIZATION_SCALE * math.sqrt(2 - 2 * self.threshold) + 1

    def budget(self, n_dims: int, width: int) -> float:
        """Return a block's maximum squared distance, allowing for up to one unit of rounding error per axis."""
        return (self.reach + math.sqrt(n_dims)) ** 2 * width / n_dims

    def block_range(self, n_dims: Column) -> Column:
        """Return an integer greater than the square root of any block's :meth:`budget`."""
        return ceil((self.reach / sqrt(n_dims) + 1) * math.sqrt(self.block_dims)) + 1


def cluster_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    block_dims: int = 8,
    tile_rows: int = 4_096,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows by linking those with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of other vectors linked to it), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether ``component_id`` is its own id).

    A vector has no links if it is null, empty or all zeros, contains a null or non-finite value, or has a null label
    or id. Vectors of different lengths are not compared. Rows are deduplicated by id, keeping the greatest vector.
    The threshold is inclusive. Empty input produces empty output, and other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    subspaces = Subspaces(threshold, block_dims)
    deduped_df = deduplicate_by_id(
        vectors_df.select("vec_id", "label", "embedding"),
        "vec_id",
        "embedding",
        "label",
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = deduped_df.dropna().filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    distinct_df = valid_df.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), count("*").alias("n_copies")
    )
    rotated = map_values(partial(_rotate, seed=seed), "array<short>", col("embedding"))
    points_df = store(
        distinct_df.withColumns({"n_dims": size("embedding"), "rotated": rotated})
    )

    cells_df = _place(points_df, subspaces, tile_rows)
    tiled_df = _add_partition_count(cells_df, CELL_KEYS, tile_rows, "n_tiles")
    tile_pairs_df = replicate_to_tile_pairs(
        tiled_df, pmod(xxhash64("node"), "n_tiles"), col("n_tiles")
    )
    join_tiles = partial(_join_tiles, subspaces=subspaces)
    matches_df = store(
        map_groups(
            tile_pairs_df,
            [*CELL_KEYS, *TILE_PAIR_KEYS],
            join_tiles,
            "node long, n_links long, root long",
        )
    )

    roots_df = connected_components(matches_df.filter(col("root") < col("node")))
    degrees_df = matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members_df = salted_join(
        valid_df, points_df, ["label", "embedding"], ["vec_id"]
    ).select("vec_id", "node", "n_copies")
    linked_df = lookup_join(
        members_df, degrees_df.join(roots_df, "node", "left"), ["node"], ["vec_id"]
    )
    component_id = coalesce("root", "node", "vec_id").cast("long")
    all_vectors_df = deduped_df.select("vec_id").join(linked_df, "vec_id", "left")
    return all_vectors_df.select(
        "vec_id",
        (zeroifnull("n_links") + zeroifnull(col("n_copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _add_partition_count(
    df: DataFrame, keys: tuple[str, ...], partition_rows: int, output_col: str
) -> DataFrame:
    """Add a column with the number of partitions of ``partition_rows`` rows needed to hold each row's group."""
    large_groups_df = (
        df.groupBy(*keys)
        .agg(ceil(count("*") / partition_rows).alias(output_col))
        .filter(col(output_col) > 1)
    )
    return lookup_join(df, large_groups_df, keys, ["node"]).fillna(1, [output_col])


def _place(points_df: DataFrame, subspaces: Subspaces, tile_rows: int) -> DataFrame:
    """Explode each point into one row per block and nearby grid cell. Labels with more points use more grid axes."""
    block_range = subspaces.block_range(col("n_dims"))
    cell_side = col("cell_side")

    def expand_cells(cells: Column, coordinate: Column) -> Column:
        cell_index = floor(coordinate / cell_side)
        offset = pmod(coordinate, cell_side)
        neighbor_index = cell_index + when(2 * offset < cell_side, -1).otherwise(1)
        boundary_distance = least(offset, cell_side - offset)

        def append_axis(cell: Column, index: Column, distance: Column) -> Column:
            squared_distance = cell.spent + distance * distance
            return struct(
                array_append(cell.steps, index).alias("steps"),
                squared_distance.alias("spent"),
            )

        candidates = transform(
            cells,
            lambda cell: array(
                append_axis(cell, cell_index, lit(0)),
                append_axis(cell, neighbor_index, boundary_distance),
            ),
        )
        return F.filter(
            flatten(candidates),
            lambda cell: 4 * cell.spent <= block_range * block_range,
        )

    sized_df = _add_partition_count(
        points_df, ("label", "n_dims"), tile_rows, "n_parts"
    )
    blocks_df = sized_df.withColumn(
        "block", explode(sequence(lit(0), col("n_dims") - 1, lit(subspaces.block_dims)))
    )
    # Each grid axis reduces the points per cell by a factor of about sqrt(2), including replicas near cell boundaries.
    n_axes = least(ceil(2 * log2("n_parts")), lit(subspaces.block_dims)).cast("int")
    initial_cells = array(struct(array(), lit(0))).cast(
        "array<struct<steps:array<bigint>,spent:bigint>>"
    )
    cells = aggregate(
        F.slice("rotated", col("block") + 1, n_axes), initial_cells, expand_cells
    )
    return blocks_df.withColumn("cell_side", CELL_RANGES * block_range).withColumn(
        "cell", explode(cells.steps)
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(list_array), -1)
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two so squaring cannot overflow or underflow. Cosines are unaffected."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rotate(embeddings: pa.ListArray, seed: int) -> pa.ListArray:
    lengths = embeddings.value_lengths().to_numpy()
    quantized = np.zeros(lengths.sum(), np.int16)
    for n_dims in np.unique(lengths):
        vectors = _rescale_vectors(_to_matrix(embeddings.filter(lengths == n_dims)))
        rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_dims, n_dims))
        )[0]
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        quantized[np.repeat(lengths == n_dims, lengths)] = np.rint(
            QUANTIZATION_SCALE * unit_vectors @ rotation
        ).ravel()
    return to_list_array(quantized, lengths)


def _within_distance(
    left: np.ndarray, right: np.ndarray, max_squared_distance: float
) -> np.ndarray:
    """Which pairs lie within a squared distance. Doubles hold these whole numbers exactly."""
    augmented_left = np.column_stack(
        [-2 * left, np.square(left).sum(axis=1), np.ones(len(left))]
    )
    augmented_right = np.column_stack(
        [right, np.ones(len(right)), np.square(right).sum(axis=1)]
    )
    return augmented_left @ augmented_right.T <= max_squared_distance


def _range_join(
    block: np.ndarray, left: np.ndarray, right: np.ndarray, max_squared_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sweep along the block's last axis, yielding batches of (left indices, right indices, in-range pair mask)."""
    sweep_coords = block[:, -1]
    radius = math.sqrt(max_squared_distance)
    left = left[np.argsort(sweep_coords[left])]
    right = right[np.argsort(sweep_coords[right])]
    for start in range(0, len(left), SWEEP_ROWS):
        left_batch = left[start : start + SWEEP_ROWS]
        low, high = np.searchsorted(
            sweep_coords[right],
            [
                sweep_coords[left_batch[0]] - radius,
                sweep_coords[left_batch[-1]] + radius + 1,
            ],
        )
        in_range = _within_distance(
            block[left_batch], block[right[low:high]], max_squared_distance
        ) & (left_batch[:, None] != right[low:high])
        row_mask = in_range.any(axis=1)
        column_mask = in_range.any(axis=0)
        if row_mask.any():
            yield left_batch[row_mask], right[low:high][column_mask], in_range[
                row_mask
            ][:, column_mask]


def _join_tiles(group: pa.Table, subspaces: Subspaces) -> Columns:
    """Find the links owned by this tile pair, and return each linked node with its link count and local root."""
    group = group.sort_by("node")
    group_key = group.slice(0, 1).to_pylist()[0]
    nodes, n_copies, tiles = (
        group[name].to_numpy() for name in ("node", "n_copies", "tile")
    )
    vectors = _rescale_vectors(_to_matrix(group["embedding"]))
    rotated = _to_matrix(group["rotated"])
    squared_norms = np.square(vectors).sum(axis=1)
    width = subspaces.block_dims
    *previous_blocks, current_block = (
        rotated[:, start : start + width]
        for start in range(0, group_key["block"] + 1, width)
    )

    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    join_sides = (np.flatnonzero(tiles == group_key[name]) for name in TILE_PAIR_KEYS)
    for left, right, is_linked in _range_join(
        current_block,
        *join_sides,
        subspaces.budget(group_key["n_dims"], current_block.shape[1]),
    ):
        if group_key["first_tile"] == group_key["second_tile"]:
            is_linked &= left[:, None] < right
        cosines = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        )
        is_linked &= cosines >= subspaces.threshold
        if not is_linked.any():
            continue
        for axis, cell_index in enumerate(group_key["cell"]):
            is_linked &= (
                np.add.outer(current_block[left, axis], current_block[right, axis])
                // (2 * group_key["cell_side"])
                == cell_index
            )
        for block in previous_blocks:
            is_linked &= ~_within_distance(
                block[left],
                block[right],
                subspaces.budget(group_key["n_dims"], block.shape[1]),
            )
        n_links[left] += is_linked @ n_copies[right]
        n_links[right] += n_copies[left] @ is_linked
        rows, columns = np.nonzero(is_linked)
        union_pairs(roots, left[rows], right[columns])
    has_links = n_links > 0
    return nodes[has_links], n_links[has_links], nodes[roots[has_links]]
