"""Score documents with a word-level probabilistic suffix tree.

The root is the add-one smoothed unigram distribution of the training tokens. Contexts are extended one word at a time
from n-grams with at least ``min_count`` occurrences, so the tree grows with the corpus and each level is a distributed
table. A context is retained only if its next-token distribution diverges enough from that of its longest retained
suffix. Each token is scored using the longest retained suffix of the preceding tokens.

Each state smooths the counts of its frequent next tokens towards its suffix's distribution and backs off to that
distribution for the remaining mass. A text's log probability is therefore the root's plus a fixed gain per n-gram.

N-grams are identified by 64-bit keys, and per-occurrence records are packed before shuffling. The most frequent n-grams
are broadcast and the rest are looked up by shard, which avoids skew from hot keys. Bloom filters drop most non-matching
n-grams before the shuffles. Scores do not depend on the size of the filters or of the broadcast.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    pmod,
    when,
    zeroifnull,
)

from linkgauge.execution import scratch_scope
from linkgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    positions_within_segments,
    find_runs,
    mix64,
)
from linkgauge.llm.packs import (
    PACK_SCHEMA,
    Packer,
    shuffle_to_shards,
    make_packer,
    unpack,
)
from linkgauge.llm.tasks import (
    Columns,
    count_shards,
    map_batches,
    map_cogroups,
    map_groups,
    map_partitions,
    store,
)

# End-of-text marker. This byte never occurs in valid UTF-8.
END = b"\xff"
# These limits bound worker memory. Data that does not fit is shuffled instead.
BROADCAST_GRAMS = 500_000
FILTER_CELLS = 2**22
BLOOM_SLICE_WORDS = 2**16
KEYS_PER_SHARD = 2_000_000

# Precomputed masks of up to four bits. Each key sets one mask in its Bloom filter cell.
BLOOM_MASKS = np.bitwise_or.reduce(
    1 << np.random.default_rng(0).integers(64, size=(4, 2**14))
)

SUM_COLUMNS = ("n_known", "log_counts", "gain")
SUMS_SCHEMA = "n_known long, log_counts double, gain double"


class NGrams(NamedTuple):
    """Fixed-length n-grams ending at each token. ``keys`` are derived from the ``contexts`` and ``suffixes`` keys."""

    keys: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray
    is_whole: np.ndarray


class SuffixTreeModel(NamedTuple):
    """A fitted suffix tree, stored as tables indexed by n-gram ``key``.

    ``grams`` holds all unigrams and the longer n-grams that affect a score, with their ``count``, an ``is_word`` flag
    and the ``gain`` in log10 probability per occurrence. ``levels`` holds one table per context length, with a
    ``retained`` flag for each context.
    """

    grams: DataFrame
    n_tokens: int
    n_distinct: int
    levels: tuple[DataFrame, ...]


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 5,
    prior_weight: float = 100.0,
    min_divergence: float = 6.0,
) -> SuffixTreeModel:
    """Fit a model on the full ``text`` of every row, including duplicates, with contexts of up to ``max_depth`` words.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended; null is treated as empty.
    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size. ``prior_weight`` is the
    pseudo-count given to a state's suffix distribution. A context is retained if its count times its Kullback-Leibler
    divergence from its suffix is at least ``min_divergence`` nats per stored probability.
    """
    texts = docs.select("text")
    n_shards = count_shards(docs)

    def build_counts(
        length: int, at_least: int, possible: Broadcast | None
    ) -> DataFrame:
        partial_counts = map_batches(
            texts,
            partial(
                _count_ngrams,
                length=length,
                possible=possible,
                send=_make_hash_packer(n_shards),
            ),
            PACK_SCHEMA,
        )
        merge_counts = partial(_merge_counts, at_least=at_least)
        schema = "key long, context long, suffix long, count long"
        return store(
            map_groups(
                shuffle_to_shards(partial_counts, n_shards),
                ["shard"],
                merge_counts,
                schema,
            )
        )

    with scratch_scope(docs.sparkSession) as in_outer_scope:
        vocabulary = build_counts(1, 1, None).select("key", "count")
        n_tokens, n_distinct = vocabulary.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()

        frequent = vocabulary.where(col("count") >= min_count)
        ngram_probs = frequent.withColumn(
            "probability", (col("count") + 1) / (n_tokens + n_distinct + 1)
        )
        levels = []
        gains = [vocabulary.withColumns({"gain": lit(0.0), "is_word": lit(True)})]
        for depth in range(1, max_depth + 1):
            frequent = build_counts(depth + 1, min_count, _build_bloom_filter(frequent))
            if frequent.isEmpty():
                break
            contexts, ngram_probs = _grow_tree_level(
                ngram_probs, frequent, prior_weight, min_divergence
            )
            levels.append(in_outer_scope(store, contexts.select("key", "retained")))
            for table in (contexts, ngram_probs):
                gains.append(
                    table.where("retained").select("key", "count", "gain", lit(False))
                )
        aggregations = F.sum("gain").alias("gain"), bool_or("is_word").alias("is_word")
        grams = (
            reduce(DataFrame.union, gains).groupBy("key", "count").agg(*aggregations)
        )
        return SuffixTreeModel(
            in_outer_scope(store, grams), n_tokens, n_distinct, tuple(levels)
        )


def score_texts(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and the log10 probabilities for every row, including duplicates.

    ``score`` uses the full tree and ``base_score`` only the root. A token is known if it occurred in training; all
    others share one out-of-vocabulary entry. Null is treated as an empty text, which has only the end token. A model
    fitted on no rows scores everything 0, and empty input gives empty output. Texts may be of any length. Other
    columns are ignored.
    """
    partial_scores = map_partitions(
        docs.select(col("doc_id").cast("long"), "text"),
        partial(
            _score_common_ngrams,
            depth=len(model.levels),
            listed=_build_bloom_filter(model.grams),
            commonest=_broadcast_top_ngrams(model.grams),
        ),
        f"doc_id long, n_tokens long, {SUMS_SCHEMA}, n_rare long, rare array<long>",
    )
    # Materialize the row IDs before anything depends on them, so a task retry cannot change them.
    rows = store(partial_scores.withColumn("row", monotonically_increasing_id()))
    rare_sums = _look_up(rows, model.grams).withColumnsRenamed(
        {name: f"rare_{name}" for name in SUM_COLUMNS}
    )
    joined = rows.join(rare_sums, "row", "left")
    totals = joined.withColumns(
        {name: col(name) + zeroifnull(f"rare_{name}") for name in SUM_COLUMNS}
    )
    base_score = col("log_counts") - col("n_tokens") * math.log10(
        model.n_tokens + model.n_distinct + 1
    )
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        (base_score + col("gain")).alias("score"),
    )


def _grow_tree_level(
    lower_order: DataFrame,
    frequent: DataFrame,
    prior_weight: float,
    min_divergence: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the evaluated contexts of the frequent n-grams, and those n-grams with their last word's ``probability``.

    The prefix and suffix of a frequent n-gram are always in ``lower_order``. A context's ``gain`` is the log backoff
    weight for its infrequent next tokens. It is added on every occurrence, so a frequent token's gain subtracts it.
    """
    suffixes = lower_order.select(
        col("key").alias("suffix"), col("probability").alias("inherited")
    )
    prefixes = lower_order.select(
        col("key").alias("context"), col("count").alias("seen")
    )
    joined = store(
        frequent.join(suffixes, "suffix").join(prefixes, "context").drop("suffix")
    )

    suffix_prob = col("inherited")
    context_count = col("seen")
    smoothed_prob = (col("count") + prior_weight * suffix_prob) / (
        context_count + prior_weight
    )
    suffix_backoff_mass = greatest(1 - F.sum(suffix_prob), lit(sys.float_info.epsilon))
    backoff_mass = (
        context_count - F.sum("count") + prior_weight * suffix_backoff_mass
    ) / (context_count + prior_weight)
    divergence = F.sum(
        smoothed_prob * log(smoothed_prob / suffix_prob)
    ) + backoff_mass * log(backoff_mass / suffix_backoff_mass)
    context_stats = joined.groupBy("context", "seen").agg(
        (context_count * divergence >= min_divergence * count("*")).alias("retained"),
        log10(backoff_mass / suffix_backoff_mass).alias("backoff"),
    )
    contexts = store(context_stats)
    higher_order = joined.join(contexts.drop("seen"), "context").select(
        "key",
        "count",
        "retained",
        when(col("retained"), smoothed_prob)
        .otherwise(suffix_prob)
        .alias("probability"),
        (log10(smoothed_prob / suffix_prob) - col("backoff")).alias("gain"),
    )
    return contexts.toDF("key", "count", "retained", "gain"), store(higher_order)


def _look_up(rows: DataFrame, grams: DataFrame) -> DataFrame:
    """Sum the score terms of each ``row``'s ``rare`` keys. Requests are sharded by key and responses by row."""
    n_requests = rows.agg(zeroifnull(F.sum("n_rare"))).first()[0]
    n_shards = (n_requests + grams.count()) // KEYS_PER_SHARD + 1
    packer = _make_hash_packer(n_shards)
    requests = shuffle_to_shards(
        map_batches(
            rows.select("row", "rare"),
            partial(_build_lookup_requests, send=packer),
            PACK_SCHEMA,
        ),
        n_shards,
    )
    sharded_grams = grams.withColumn("shard", pmod("key", lit(n_shards)))
    responses = shuffle_to_shards(
        map_cogroups(
            requests,
            sharded_grams,
            "shard",
            partial(_serve_lookup_requests, send=packer),
            PACK_SCHEMA,
        ),
        n_shards,
    )
    return store(
        map_groups(
            responses, ["shard"], _merge_lookup_responses, f"row long, {SUMS_SCHEMA}"
        )
    )


def _broadcast_top_ngrams(grams: DataFrame) -> Broadcast:
    """Broadcast a score lookup for the most frequent n-grams, limited to ``BROADCAST_GRAMS`` entries."""
    histogram = (
        grams.groupBy("count")
        .agg(count("*").alias("n_grams"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["n_grams"].to_numpy()) > BROADCAST_GRAMS
    ]
    top_grams = grams.where(col("count") > int(excluded_counts.max(initial=0)))
    return grams.sparkSession.sparkContext.broadcast(
        _build_score_lookup(top_grams.toArrow())
    )


def _build_bloom_filter(grams: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter on ``key`` with 64-bit cells. Per-partition filters are merged by slice."""
    n_cells = min(2 ** (grams.count() // 4).bit_length(), FILTER_CELLS)
    schema = "slice long, cells binary"
    partial_filters = map_partitions(
        grams.select("key"),
        partial(_build_partial_bloom_filter, n_cells=n_cells),
        schema,
    )
    merged = dict(
        map_partitions(
            partial_filters.repartition("slice"), _merge_bloom_slices, schema
        ).collect()
    )
    cells = np.frombuffer(
        b"".join(map(merged.get, sorted(merged))) or bytes(8), np.int64
    )
    return grams.sparkSession.sparkContext.broadcast(cells)


def _bloom_positions(keys: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's cell index and bit mask. ``n_cells`` must be a power of two."""
    return (keys >> 14) & (n_cells - 1), BLOOM_MASKS.take(keys & (len(BLOOM_MASKS) - 1))


def _build_partial_bloom_filter(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[Columns]:
    cells = np.zeros(n_cells, np.int64)
    for batch in batches:
        np.bitwise_or.at(cells, *_bloom_positions(batch["key"].to_numpy(), n_cells))
    yield from (
        ([start], [cells[start : start + BLOOM_SLICE_WORDS].tobytes()])
        for start in range(0, n_cells, BLOOM_SLICE_WORDS)
    )


def _merge_bloom_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    merged: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, cells in zip(*batch.to_pydict().values(), strict=True):
            merged[start] = merged.get(start, 0) | np.frombuffer(cells, np.int64)
    yield from (([start], [cells.tobytes()]) for start, cells in merged.items())


def _might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    indices, masks = _bloom_positions(keys, len(cells))
    return cells.take(indices) & masks == masks


def _make_hash_packer(n_shards: int) -> Packer:
    """Return a packer that assigns each record to a shard by its hash."""
    pack = make_packer(n_shards)
    return lambda hashes, fields: pack(hashes % n_shards, fields)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token, computed in 8-byte chunks, and the token count of each text."""
    content = (
        (b" %b " % END)
        .join([*texts.fill_null("").cast(pa.binary()).to_pylist(), b" " * 8])
        .lower()
    )
    byte_view = np.frombuffer(content, np.uint8)
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=1)
    is_space = (byte_view == ord(" ")) | (
        byte_view - ord("\t") <= ord("\r") - ord("\t")
    )
    starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T

    def hash_chunks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        n_remaining = n_remaining.view(np.uint64)
        return mix64(
            (uint64_view[offsets] << 64 - 8 * np.minimum(n_remaining, 8))
            + n_remaining * GOLDEN_RATIO_64
        )

    sizes = ends - starts
    hashes = hash_chunks(starts, sizes)
    long_tokens = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_tokens] - 1) // 8
    token_indices = np.repeat(long_tokens, n_extra_chunks)
    chunk_offsets = 8 * positions_within_segments(n_extra_chunks) + 8
    hashes[long_tokens] += np.add.reduceat(
        hash_chunks(
            starts[token_indices] + chunk_offsets, sizes[token_indices] - chunk_offsets
        ),
        lengths_to_offsets(n_extra_chunks)[:-1],
    )
    return hashes.view(np.int64), np.diff(
        np.flatnonzero(byte_view[starts] == END[0]), prepend=-1
    )


def _ngram_key(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Combine context and suffix keys into n-gram keys. Both are already hashes, so light mixing is enough."""
    keys = contexts.view(np.uint64) * GOLDEN_RATIO_64
    keys ^= keys >> 32
    keys += suffixes.view(np.uint64)
    return keys.view(np.int64)


def _iter_ngrams(
    hashes: np.ndarray, n_tokens: np.ndarray, max_length: int
) -> Iterator[NGrams]:
    """Yield the n-grams of lengths 1 to ``max_length``. A unigram has its token hash as context, and no suffix."""
    zeros = np.zeros(len(hashes), np.int64)
    has_previous = np.ones(len(hashes), bool)
    grams = NGrams(_ngram_key(hashes, zeros), hashes, zeros, has_previous.copy())
    yield grams
    has_previous[lengths_to_offsets(n_tokens)[:-1]] = False
    for _ in range(1, max_length):
        contexts = np.roll(grams.keys, 1)
        grams = NGrams(
            _ngram_key(contexts, grams.keys),
            contexts,
            grams.keys,
            has_previous & np.roll(grams.is_whole, 1),
        )
        yield grams


def _count_ngrams(
    batch: pa.RecordBatch, length: int, possible: Broadcast | None, send: Packer
) -> Columns:
    """Count the n-grams of the given length whose prefix and suffix both pass the ``possible`` Bloom filter."""
    hashes, n_tokens = _hash_tokens(batch["text"])
    if length == 1:
        words, counts = np.unique(hashes, return_counts=True)
        return send(words, [words, np.zeros_like(words), counts])
    *_, grams = _iter_ngrams(hashes, n_tokens, length)
    has_suffix = _might_contain(possible.value, grams.suffixes)
    candidates = np.flatnonzero(grams.is_whole & has_suffix & np.roll(has_suffix, 1))
    contexts = grams.contexts[candidates]
    suffixes = grams.suffixes[candidates]
    # This sort almost always makes equal n-grams adjacent. It also groups equal contexts, which improves compression.
    order = _argsort_by_high_bits((contexts << 16 | suffixes & 0xFFFF) << 31)
    contexts = contexts[order]
    suffixes = suffixes[order]
    starts, counts = find_runs(contexts, suffixes)
    contexts = contexts[starts]
    suffixes = suffixes[starts]
    return send(_ngram_key(contexts, suffixes), [contexts, suffixes, counts])


def _argsort_by_high_bits(keys: np.ndarray) -> np.ndarray:
    """Argsort by the top 33 bits. Packing the index into the low bits and sorting is faster than ``argsort``."""
    return np.sort(keys & -(2**31) | np.arange(len(keys))) & (2**31 - 1)


def _merge_counts(packs: pa.Table, at_least: int) -> Columns:
    contexts, suffixes, counts = unpack(packs)
    keys = _ngram_key(contexts, suffixes)
    order = _argsort_by_high_bits(keys)
    # Order the few keys that share their high bits with a stable sort, which is fast on nearly sorted input.
    order = order[np.argsort(keys[order], kind="stable")]
    starts, _ = find_runs(keys[order])
    totals = np.add.reduceat(counts[order], starts)
    first_indices = order[starts[totals >= at_least]]
    return (
        keys[first_indices],
        contexts[first_indices],
        suffixes[first_indices],
        totals[totals >= at_least],
    )


def _build_score_lookup(grams: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and each key's ``log_counts`` and ``gain`` terms. Only unigrams contribute to ``log_counts``."""
    keys, counts, gains, is_word = (
        grams[name].to_numpy() for name in ("key", "count", "gain", "is_word")
    )
    return keys, np.stack([np.log10(counts * is_word + 1), gains], axis=1)


def _sum_terms_by_row(rows: np.ndarray, terms: np.ndarray, n_rows: int) -> np.ndarray:
    """Compute the ``SUM_COLUMNS`` for each row. A row's terms must be contiguous."""
    sums, (starts, _) = np.zeros((len(SUM_COLUMNS), n_rows)), find_runs(rows)
    sums[:, rows[starts]] = [
        np.add.reduceat(term, starts, dtype=float)
        for term in (terms[:, 0] > 0, *terms.T)
    ]
    return sums


def _score_common_ngrams(
    batches: Iterator[pa.RecordBatch],
    depth: int,
    listed: Broadcast,
    commonest: Broadcast,
) -> Iterator[Columns]:
    """Yield each text's sums over the broadcast n-grams, and its other keys that pass the ``listed`` Bloom filter."""
    common_index = pd.Index(commonest.value[0])
    terms = commonest.value[1]
    for batch in batches:
        hashes, n_tokens = _hash_tokens(batch["text"])
        token_rows = np.repeat(np.arange(len(batch)), n_tokens)
        sums = 0
        rare = []
        for grams in _iter_ngrams(hashes, n_tokens, depth + 1):
            candidates = np.flatnonzero(
                grams.is_whole & _might_contain(listed.value, grams.keys)
            )
            keys = grams.keys[candidates]
            rows = token_rows[candidates]
            indices = common_index.get_indexer(keys)
            hits = np.flatnonzero(indices >= 0)
            misses = np.flatnonzero(indices < 0)
            sums += _sum_terms_by_row(
                rows[hits], terms.take(indices[hits], axis=0), len(batch)
            )
            rare.append((rows[misses], keys[misses]))
        rows, keys = map(np.concatenate, zip(*rare, strict=True))
        n_rare = np.bincount(rows, minlength=len(batch))
        keys_by_row = keys[np.argsort(rows, kind="stable")]
        yield batch["doc_id"], n_tokens, sums[0].astype(np.int64), *sums[
            1:
        ], n_rare, to_list_array(keys_by_row, n_rare)


def _build_lookup_requests(batch: pa.RecordBatch, send: Packer) -> Columns:
    keys = batch["rare"].flatten().to_numpy()
    return send(
        keys,
        [
            keys,
            np.repeat(
                batch["row"].to_numpy(), batch["rare"].value_lengths().to_numpy()
            ),
        ],
    )


def _serve_lookup_requests(
    requests: pa.Table, grams: pa.Table, send: Packer
) -> Columns:
    """Return each requesting row's sums, bit-cast to int64 for packing. A row's requests are contiguous."""
    requested_keys, rows = (
        unpack(requests) if len(requests) else np.empty((2, 0), np.int64)
    )
    keys, terms = _build_score_lookup(grams)
    indices = pd.Index(keys).get_indexer(requested_keys)
    rows = rows[indices >= 0]
    indices = indices[indices >= 0]
    starts, sizes = find_runs(rows)
    sums = _sum_terms_by_row(
        np.repeat(np.arange(len(starts)), sizes),
        terms.take(indices, axis=0),
        len(starts),
    )
    return send(
        mix64(rows[starts].view(np.uint64)).view(np.int64),
        [rows[starts], *sums.view(np.int64)],
    )


def _merge_lookup_responses(answers: pa.Table) -> Columns:
    rows, *partial_sums = unpack(answers)
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    n_known, *other_sums = (
        np.bincount(inverse, values.view(float)) for values in partial_sums
    )
    return unique_rows, n_known.astype(np.int64), *other_sums
