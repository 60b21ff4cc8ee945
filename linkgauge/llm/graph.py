"""Connected components, and tiling to distribute pairwise comparisons within arbitrarily large groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from linkgauge.llm.tasks import store
from linkgauge.operators.joins import lookup_join

EDGES_PER_FILE = 1_000_000

LINK_SCHEMA = "node long, root long"
TILE_PAIR_KEYS = ("first_tile", "second_tile")


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest ``root`` in its component, given edges ``(node, root)`` with ``root < node``.

    Small-star and large-star steps alternate until every component is a star, which takes a logarithmic number
    of iterations. An iteration needs only min aggregations, which are combined map-side, and joins, which salt
    their hot keys. Each iteration is materialized, so losing an executor requires recomputing at most one.
    """
    edges = store(links.select("node", "root").distinct())
    # The edge count never grows, and the graph is usually far smaller than the corpus that shuffles are sized for.
    n_files = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // EDGES_PER_FILE,
    )

    def get_min_roots(df: DataFrame, join_key: str) -> DataFrame:
        return (
            df.groupBy(col("node").alias(join_key))
            .agg(F.min("root").alias("lowest"))
            .coalesce(n_files)
        )

    while not _is_star_forest(edges):
        small_star_df = lookup_join(
            edges, get_min_roots(edges, "node"), ["node"], ["root"]
        ).select(
            when(col("root") == col("lowest"), col("node"))
            .otherwise(col("root"))
            .alias("node"),
            col("lowest").alias("root"),
        )
        large_star_df = lookup_join(
            small_star_df, get_min_roots(small_star_df, "root"), ["root"], ["node"]
        )
        edges = store(
            large_star_df.select("node", coalesce("lowest", "root").alias("root"))
            .distinct()
            .coalesce(n_files)
        )
    return edges


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the pairs in place in a task-local union-find array.

    ``roots`` must map each element to the smallest element of its component, and this invariant is preserved.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def replicate_to_tile_pairs(
    df: DataFrame, tile: Column, n_partners: Column
) -> DataFrame:
    """Replicate each row, adding ``tile`` and the ``TILE_PAIR_KEYS`` that pair it with the first ``n_partners`` tiles."""
    replicated_df = df.withColumn("tile", tile).withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    pair = least("tile", "partner"), greatest("tile", "partner")
    return replicated_df.withColumns(dict(zip(TILE_PAIR_KEYS, pair, strict=True))).drop(
        "partner"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n_links")
    )
    return degrees.filter((col("has_root") == 1) & (col("n_links") > 1)).count() == 0
