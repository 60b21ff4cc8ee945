"""Group spelling variants under their most frequent form, using k-d trees over letter-count vectors.

A single edit removes at most one letter and adds at most one, so words one edit apart are within an L1 distance of two.
There is one tree per word length. Its upper levels partition the words into *cells* that are distributed across tasks,
and each word is routed as a query to the cells in range, for both its own length and one letter shorter. Each task
builds the lower levels for its cell, prunes by bounding box, and verifies the edit distance of the remaining candidates.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from linkgauge.execution import scratch_scope
from linkgauge.functions.chance import draw
from linkgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    positions_within_segments,
    find_runs,
    mix64,
)
from linkgauge.llm.kd_trees import (
    KDTree,
    select_count_features,
    encode_count_vectors,
    build_kd_tree,
    search,
    expand_bounding_boxes,
)
from linkgauge.llm.tasks import Columns, map_groups, map_partitions, store
from linkgauge.operators.joins import lookup_join

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

# Cell boundaries come from a sample of at most SAMPLES_PER_CELL * MAX_CELLS words. This only affects load balancing.
CELL_WORDS = 20_000
SAMPLES_PER_CELL = 32
MAX_CELLS = 8_192
# A skewed cell with more letters than this (e.g. many anagrams) is split into tiles. The same applies to its queries.
TILE_LETTERS = 2**21
BLOCK_QUERIES = 2_048
BLOCK_LETTERS = 2**22

ROUTED_SCHEMA = "word string, n long, length int, cell long, is_query boolean"
PAIRS_SCHEMA = "word string, other string, other_n long"
TREES_SCHEMA = "length int, tallies array<long>, low array<long>, high array<long>, split array<long>, left array<long>"


def extract_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every run of Latin-1 letters in the full ``text``, lowercasing only A to Z.

    Null and empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are ignored.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(
        "doc_id",
        explode(regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)).alias("word"),
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's row count, including duplicates, and ``n_near`` is the number of qualifying words at edit
    distance 1. ``form`` is the most frequent of those neighbours, with ties broken by code-point order, provided its
    count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the last word in the
    chain of forms. Words may have any length and any characters. Null and empty words are skipped, empty input gives
    empty output, and other columns are ignored.
    """
    if dominance <= 1:
        raise ValueError(
            f"a form must be commoner than its variants, unlike with a dominance of {dominance}"
        )
    eligible = occurrences.select("word").filter(F.length("word") >= max(min_length, 1))
    with scratch_scope(occurrences.sparkSession) as in_outer_scope:
        words = store(
            eligible.groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(col("n") >= min_count)
        )
        most_frequent = F.min(
            struct(
                -col("other_n"),
                col("other").alias("form"),
                col("other_n").alias("form_n"),
            )
        )
        neighbour_stats = (
            find_similar_words(words)
            .groupBy("word")
            .agg(F.count("*").alias("n_near"), most_frequent.alias("commonest"))
        )
        dominant = when(
            col("commonest.form_n") >= dominance * col("n"), col("commonest")
        )
        form_columns = {
            "form": dominant.form,
            "form_n": dominant.form_n,
            "n_near": zeroifnull("n_near"),
        }
        word_forms = store(
            words.join(neighbour_stats, "word", "left")
            .withColumns(form_columns)
            .drop("commonest")
        )
        return in_outer_scope(
            store,
            _resolve_roots(word_forms).select(
                "word", "form", "root", "n", "n_near", "form_n"
            ),
        )


def find_similar_words(words: DataFrame) -> DataFrame:
    """Pair each ``word`` with every ``other`` word at Levenshtein distance 1 (in code points) and its count ``other_n``.

    ``words`` must be a materialized table of distinct, non-empty words with their count ``n``.
    """
    with_length = words.select("word", "n", F.length("word").alias("length"))
    routed = store(
        map_partitions(
            with_length,
            partial(_route_to_cells, trees=_broadcast_partition_trees(with_length)),
            ROUTED_SCHEMA,
        )
    )
    is_query = col("is_query")

    def count_tiles(is_side: Column) -> Column:
        return least(
            ceil(F.sum(when(is_side, col("length"))) / TILE_LETTERS), count_if(is_side)
        )

    def assign_tiles(is_side: Column, count_col: str) -> Column:
        """Hash each row matching ``is_side`` to one tile, and replicate the other side's rows to every tile."""
        all_tiles = sequence(lit(0).cast("long"), col(count_col) - 1)
        return explode(
            when(is_side, array(pmod(xxhash64("word"), count_col))).otherwise(all_tiles)
        )

    tile_counts = routed.groupBy("length", "cell").agg(
        count_tiles(~is_query).alias("tiles"), count_tiles(is_query).alias("parts")
    )
    with_counts = lookup_join(routed, tile_counts, ["length", "cell"], ["word"]).filter(
        col("tiles") > 0
    )
    tiled = with_counts.withColumn("tile", assign_tiles(~is_query, "tiles")).withColumn(
        "part", assign_tiles(is_query, "parts")
    )
    return map_groups(
        tiled, ["length", "cell", "tile", "part"], _find_pairs_in_cell, PAIRS_SCHEMA
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Add ``root`` by pointer jumping. Counts grow geometrically along a chain of forms, so a few passes are enough."""
    links = word_forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = store(
            lookup_join(links, links.toDF("root", "beyond"), ["root"], ["word"])
        )
        if next_hops.filter(col("beyond").isNotNull()).isEmpty():
            return word_forms.join(links, "word", "left").withColumn(
                "root", coalesce("root", "word")
            )
        links = next_hops.select("word", coalesce("beyond", "root").alias("root"))


def _broadcast_partition_trees(words: DataFrame) -> Broadcast:
    """Broadcast the count features and k-d tree of each sampled word length. Any other length is a single cell."""
    n_words = words.count()
    fraction = SAMPLES_PER_CELL * min(1 / CELL_WORDS, MAX_CELLS / max(n_words, 1))
    trees_df = map_groups(
        words.filter(draw(col("word"), "cells") < fraction),
        ["length"],
        _build_partition_tree,
        TREES_SCHEMA,
    )
    trees = {}
    for length, count_features, *bounds, left in trees_df.collect():
        trees[length] = np.array(count_features), (
            *(np.array(bound).view(np.uint64) for bound in bounds),
            np.array(left),
        )
    return words.sparkSession.sparkContext.broadcast(trees)


def _build_partition_tree(sample: pa.Table) -> Columns:
    code_points = _to_code_points(sample["word"])
    count_features = select_count_features(code_points)
    tree = expand_bounding_boxes(
        build_kd_tree(
            encode_count_vectors(code_points, count_features), SAMPLES_PER_CELL
        )[0]
    )
    return (
        [code_points.shape[1]],
        [count_features],
        *([field.view(np.int64)] for field in tree),
    )


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], trees: Broadcast
) -> Iterator[Columns]:
    """Emit each word once as a point in its own cell, and as a query for every cell that may contain a neighbour."""
    for words in (
        block for batch in batches for block in _blocks_by_length(pa.table(batch))
    ):
        code_points = _to_code_points(words["word"])
        word_length = code_points.shape[1]
        for length, n_extra, n_missing in (
            (word_length, 0, 0),
            (word_length, 1, 1),
            (word_length - 1, 1, 0),
        ):
            rows, cells = np.arange(len(words)), np.zeros(len(words), np.int64)
            if length in trees.value:
                count_features, tree = trees.value[length]
                rows, cells = search(
                    KDTree(*tree),
                    encode_count_vectors(code_points, count_features),
                    n_extra,
                    n_missing,
                )
            word_columns = (
                words[name].take(rows).combine_chunks() for name in ("word", "n")
            )
            yield *word_columns, np.full(len(rows), length, np.int32), cells, np.full(
                len(rows), n_extra > 0
            )


def _find_pairs_in_cell(tile: pa.Table) -> Columns:
    """Find a tile's pairs at edit distance 1. Equal-length words query each other; a longer word emits both directions."""
    points = tile.filter(pc.invert(tile["is_query"]))
    point_chars = _to_code_points(points["word"])
    length = point_chars.shape[1]
    count_features = select_count_features(point_chars)
    tree, leaves = build_kd_tree(encode_count_vectors(point_chars, count_features))
    index_keys = (_hash_halves(point_chars, length) + leaves.astype(np.uint64)).ravel()
    order = np.argsort(index_keys)
    index_keys = index_keys[order]
    index_rows = order % len(points)

    results = [
        pa.table(
            [points[name][:0] for name in ("word", "word", "n")],
            ["word", "other", "other_n"],
        )
    ]
    for queries in _blocks_by_length(tile.filter(tile["is_query"])):
        query_chars = _to_code_points(queries["word"])
        is_longer = query_chars.shape[1] > length
        rows, candidate_leaves = search(
            tree,
            encode_count_vectors(query_chars, count_features),
            1,
            0 if is_longer else 1,
        )
        # A leaf may hold thousands of anagrams. One edit leaves half of a word intact, so use the halves as blocking keys.
        probe_keys = (
            _hash_halves(query_chars, length)[:, rows]
            + candidate_leaves.astype(np.uint64)
        ).ravel()
        pairs = [np.empty(0, np.int64)]
        for probe_positions, index_positions in _iter_matching_indices(
            probe_keys, index_keys, math.ceil(BLOCK_LETTERS / length)
        ):
            query_rows = rows[probe_positions % len(rows)]
            point_rows = index_rows[index_positions]
            pairs.append(
                (query_rows * len(points) + point_rows)[
                    _is_one_edit_apart(query_chars[query_rows], point_chars[point_rows])
                ]
            )
        query_rows, point_rows = np.divmod(
            np.unique(np.concatenate(pairs)), len(points)
        )
        sides = queries.take(query_rows), points.take(point_rows)
        for left, right in (sides, sides[::-1]) if is_longer else (sides,):
            results.append(
                pa.table(
                    [left["word"], right["word"], right["n"]], results[0].column_names
                )
            )
    return pa.concat_tables(results).columns


def _blocks_by_length(words: pa.Table) -> Iterator[pa.Table]:
    lengths = pc.utf8_length(words["word"]).to_numpy()
    order = np.argsort(lengths, kind="stable")
    starts, sizes = find_runs(lengths[order], np.arange(len(order)) // BLOCK_QUERIES)
    return (
        words.take(order[start : start + size])
        for start, size in zip(starts, sizes, strict=True)
    )


def _to_code_points(words: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length words to a matrix of code points, one row per word."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").reshape(
        len(words), -1
    )


def _hash_halves(code_points: np.ndarray, length: int) -> np.ndarray:
    """Return two rows of hashes, for each word's prefix and suffix, whose lengths add up to ``length``."""
    weights = mix64(np.arange(1, length + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    half = length // 2
    return np.array(
        [
            code_points[:, :half] @ weights[:half],
            code_points[:, half - length :] @ weights[half:],
        ]
    )


def _iter_matching_indices(
    probe_keys: np.ndarray, sorted_keys: np.ndarray, block: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs at which the two arrays hold equal keys, in chunks of about ``block`` pairs."""
    match_starts = np.searchsorted(sorted_keys, probe_keys)
    matched = np.flatnonzero(
        sorted_keys[np.minimum(match_starts, len(sorted_keys) - 1)] == probe_keys
    )
    match_counts = (
        np.searchsorted(sorted_keys, probe_keys[matched], "right")
        - match_starts[matched]
    )
    for start, count in zip(*find_runs(np.cumsum(match_counts) // block), strict=True):
        probe_indices = np.repeat(
            matched[start : start + count], match_counts[start : start + count]
        )
        yield probe_indices, match_starts[probe_indices] + positions_within_segments(
            match_counts[start : start + count]
        )


def _is_one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Check row by row whether one substitution, or one deletion if lengths differ, turns ``longer`` into ``shorter``."""
    if longer.shape == shorter.shape:
        return (longer != shorter).sum(axis=1) == 1
    in_common_prefix = np.logical_and.accumulate(longer[:, :-1] == shorter, axis=1)
    return (in_common_prefix | (longer[:, 1:] == shorter)).all(axis=1)
