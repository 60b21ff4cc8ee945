"""Document fingerprinting based on locally consistent parsing.

Each text is parsed bottom-up, from code points to a single root. At each level, the symbols are run-length encoded
and split by deterministic coin tossing into phrases of about three symbols, whose hashes become the symbols of the
next level. Phrase boundaries depend only on a few neighbouring symbols, so a passage produces the same interior
phrases regardless of its position.

A fingerprint consists of the root hash, which identifies the whole text, and the smallest phrase hashes, which form
a consistent (bottom-k) sample of its phrases. The sample rarely covers a short passage of a long text; use
:func:`extract_phrase_hashes` for full coverage.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    col,
    lit,
    regexp_extract_all,
    sort_array,
    substring_index,
    try_divide,
    when,
)

from linkgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    find_runs,
    mix64,
)
from linkgauge.llm.expressions import bind_once
from linkgauge.llm.tasks import Columns, map_partitions, map_values

SAMPLE_SIZE = 64
# Phrases below this level are so short that unrelated texts share them. They are only used to pad short texts' samples.
MIN_PHRASE_LEVEL = 3
# Texts are parsed in groups of about this many code points so that the arrays fit in the CPU cache.
GROUP_CHARS = 50_000


def compute_fingerprints(*texts: Column) -> Column:
    """Return an array with one fingerprint per text column. Duplicate texts within a batch are parsed only once."""
    return map_values(_fingerprint_columns, "array<string>", *texts)


def add_fingerprint(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's full ``text``.

    Identical texts have identical fingerprints, and null is treated as an empty string. Duplicate rows are
    preserved, and empty input yields empty output.
    """
    return docs.withColumn("fingerprint", compute_fingerprints(col("text"))[0])


def extract_phrase_hashes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``level`` and the hash ``name`` for each phrase of ``text`` at ``MIN_PHRASE_LEVEL`` or above.

    Texts that share a passage share the hashes of its interior phrases, regardless of text length. Repeated phrases
    and rows are not deduplicated. A text whose root is below that level, such as a null text, produces no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_partitions(texts, _list_phrases, "doc_id long, level int, name long")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Two empty texts have similarity 1. Returns null if either fingerprint is null.
    """

    def parse_hashes(fingerprint: Column) -> Column:
        return regexp_extract_all(substring_index(fingerprint, ":", -1), lit(".{8}"), 0)

    def estimate_jaccard(left_hashes: Column, right_hashes: Column) -> Column:
        sample = F.slice(
            sort_array(array_union(left_hashes, right_hashes)), 1, SAMPLE_SIZE
        )
        intersection = array_intersect(
            sample, array_intersect(left_hashes, right_hashes)
        )
        return try_divide(array_size(intersection), array_size(sample))

    estimate = bind_once(
        parse_hashes(left),
        lambda left_hashes: bind_once(
            parse_hashes(right),
            lambda right_hashes: estimate_jaccard(left_hashes, right_hashes),
        ),
    )
    return when(left == right, 1.0).otherwise(estimate)


def parse_phrase_hierarchy(
    texts: list[str],
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the root hash of each text and, for each level, the phrase hashes and the phrase count per text."""
    counts = np.array([len(text) for text in texts], np.int64)
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    roots = np.zeros(len(texts), np.uint64)
    levels = []
    while len(symbols):
        symbols, counts = _build_next_level(symbols, counts)
        levels.append((symbols, counts))
        done = counts == 1
        if done.any():
            root_indices = lengths_to_offsets(counts)[:-1][done]
            roots[done] = symbols[root_indices]
            symbols = np.delete(symbols, root_indices)
            counts = np.where(done, 0, counts)
    return roots, levels


def _build_next_level(
    symbols: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(counts)
    is_run_start = np.append(True, symbols[1:] != symbols[:-1])
    is_run_start[offsets[:-1][counts > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(symbols)).view(np.uint64)
    symbols = symbols[run_starts]
    offsets = np.searchsorted(run_starts, offsets)

    text_starts = offsets[:-1][counts > 0]
    colours = _deterministic_coin_tossing(symbols, text_starts)
    is_boundary = np.zeros(len(symbols) + 1, bool)
    is_boundary[1:-2] = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    # Never split off a text's first or last symbol, so every level shrinks and adjacent texts stay independent.
    is_boundary[text_starts + 1] = is_boundary[text_starts[1:] - 1] = False
    is_boundary[text_starts] = True

    phrase_starts = np.flatnonzero(is_boundary)
    positions = (
        np.arange(len(symbols))
        - np.repeat(phrase_starts, np.diff(phrase_starts, append=len(symbols)))
    ).view(np.uint64)
    hash_terms = mix64(
        symbols + GOLDEN_RATIO_64 * (positions + (run_lengths << np.uint64(8)))
    )
    prefix_sums = np.cumsum(hash_terms)[np.append(phrase_starts[1:], len(symbols)) - 1]
    return np.diff(prefix_sums, prepend=np.uint64(0)), np.diff(
        np.searchsorted(phrase_starts, offsets)
    )


def _deterministic_coin_tossing(
    symbols: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Assign each symbol a colour from 0 to 5 such that adjacent symbols still differ.

    Each round replaces a symbol with the index and value of its lowest bit that differs from its left neighbour.
    Four rounds reduce 64 bits to six colours.
    """
    colours = symbols
    for _ in range(4):
        diff_bits = colours ^ np.roll(colours, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)
    return colours


def _list_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        texts = batch["text"].fill_null("").to_pylist()
        starts, sizes = find_runs(
            lengths_to_offsets([len(text) for text in texts])[:-1] // GROUP_CHARS
        )
        for start, end in zip(starts, starts + sizes, strict=True):
            for level, (hashes, counts) in enumerate(
                parse_phrase_hierarchy(texts[start:end])[1][MIN_PHRASE_LEVEL - 1 :],
                MIN_PHRASE_LEVEL,
            ):
                row_indices = np.repeat(np.arange(start, end), counts)
                yield batch["doc_id"].take(row_indices), np.full(
                    len(row_indices), level, np.int32
                ), hashes.view(np.int64)


def _fingerprint_group(texts: list[str]) -> list[str]:
    roots, levels = parse_phrase_hierarchy(texts)
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32)
    tiers = [
        levels[MIN_PHRASE_LEVEL - 1 :],
        *(levels[level : level + 1] for level in reversed(range(MIN_PHRASE_LEVEL - 1))),
    ]
    # Each key packs the row index, a 2-bit tier and a 30-bit hash, so one sort ranks the phrases of all texts.
    keys, is_underfilled = row_prefixes[:0], np.ones(len(texts), bool)
    for tier, tier_levels in enumerate(tiers):
        for hashes, counts in tier_levels if is_underfilled.any() else ():
            key_prefixes = np.repeat(
                row_prefixes[:-1] | np.uint64(tier << 30), counts * is_underfilled
            )
            keys = np.append(
                keys,
                key_prefixes
                | (hashes[np.repeat(is_underfilled, counts)] >> np.uint64(34)),
            )
        keys.sort()
        keys = keys[find_runs(keys)[0]]
        offsets = np.searchsorted(keys, row_prefixes)
        is_underfilled = np.diff(offsets) < SAMPLE_SIZE
    samples = (
        keys[start:end][:SAMPLE_SIZE].astype(">u4")
        for start, end in itertools.pairwise(offsets)
    )
    return [
        f"{root:016x}:{sample.tobytes().hex()}"
        for root, sample in zip(roots.tolist(), samples, strict=True)
    ]


def _fingerprint_columns(*columns: pa.Array) -> pa.ListArray:
    texts = pa.concat_arrays(columns).fill_null("").dictionary_encode()
    distinct_texts = texts.dictionary.to_pylist()
    group_starts, group_sizes = find_runs(
        lengths_to_offsets([len(text) for text in distinct_texts])[:-1] // GROUP_CHARS
    )
    groups = (
        distinct_texts[start : start + size]
        for start, size in zip(group_starts, group_sizes, strict=True)
    )
    fingerprints = pa.array(
        itertools.chain.from_iterable(map(_fingerprint_group, groups)), pa.string()
    )
    row_major_indices = texts.indices.to_numpy().reshape(len(columns), -1).T.ravel()
    return to_list_array(
        fingerprints.take(row_major_indices), np.full(len(columns[0]), len(columns))
    )
