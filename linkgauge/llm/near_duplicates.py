"""Near-duplicate document detection using weighted MinHash and locality-sensitive hashing (LSH).

Each document is a bag of word shingles weighted by TF-IDF. Improved consistent weighted sampling (ICWS) draws
samples that match between two documents with probability equal to their weighted Jaccard similarity. Documents
that match on a whole band of samples share an LSH bucket, and are linked if their exact similarity meets the threshold.

The inverse document frequency is 1 + log(N / df) in base N, so it ranges from 1 to 2. With the natural logarithm,
text shared by thousands of copies would weigh so little relative to their edits that they would go undetected.
"""

from __future__ import annotations

import hashlib
import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from linkgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    positions_within_segments,
    find_runs,
    mix64,
    hash_word_windows,
)
from linkgauge.llm.graph import (
    LINK_SCHEMA,
    TILE_PAIR_KEYS,
    connected_components,
    replicate_to_tile_pairs,
    union_pairs,
)
from linkgauge.llm.identity import deduplicate_by_id
from linkgauge.llm.packs import (
    PACK_SCHEMA,
    Packer,
    shuffle_to_shards,
    make_packer,
    unpack,
)
from linkgauge.llm.tasks import (
    Columns,
    as_columns,
    count_shards,
    map_batches,
    map_cogroups,
    map_groups,
    store,
)
from linkgauge.operators.joins import lookup_join, salted_join

# Samples are split into the longest bands that keep the false negative rate at the threshold within this limit.
NUM_MINHASH_SAMPLES = 125
MAX_FALSE_NEGATIVE_RATE = 1e-4
TILE_SHINGLES = 500_000
VARIATE_BITS = 12
SAMPLING_BATCH_ROWS = 256
# Floating-point sums depend on the order of addition, which must not affect pairs exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9

# A bag stores only the shingles shared with another document. ``total`` is the weight of all the document's
# shingles, and ``unique`` is the weight of the unshared ones.
BAG_SCHEMA = (
    "doc_id long, digest binary, total double, unique double, shingles array<long>, weights array<double>, "
    "bands array<long>"
)
BAG_COLUMNS = ("total", "shingles", "weights")


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5, seed: int = 0
) -> DataFrame:
    """Return each ``doc_id`` with ``class_id``, the smallest id in its cluster, and ``kept``, true if the two are equal.

    Text is lowercased and split on whitespace. A text shorter than ``shingle_words`` forms a single shingle. Rows
    with a null id, or whose text is null or has no words, are never linked. Rows are deduplicated by id, keeping the
    greatest text. Texts are never truncated, and the threshold is inclusive. Empty input gives empty output, and
    other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    clusters = docs.select("doc_id").join(
        _find_duplicates(docs, threshold, shingle_words, seed), "doc_id", "left"
    )
    return clusters.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        col("class_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5, seed: int = 0
) -> DataFrame:
    """Return the documents that :func:`cluster_near_duplicates` marks as kept, with all their columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = _find_duplicates(docs, threshold, shingle_words, seed).select(
        col("doc_id").alias("copy_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["copy_id"], "left_anti")


def choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return the number of LSH bands and samples per band, e.g. 25 and 5 for a threshold of 0.8."""
    valid_sizes = (
        band_size
        for band_size in range(1, NUM_MINHASH_SAMPLES + 1)
        if (1 - threshold**band_size) ** (NUM_MINHASH_SAMPLES // band_size)
        <= MAX_FALSE_NEGATIVE_RATE
    )
    band_size = max(valid_sizes, default=1)
    return NUM_MINHASH_SAMPLES // band_size, band_size


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, variates: np.ndarray
) -> np.ndarray:
    """Compute the ICWS signature of one bag. Each sample is a hash of the selected shingle and its level.

    With r and c drawn from Gamma(2, 1) and beta uniform, a shingle's level is t = floor(ln(weight) / r + beta). The
    shingle minimizing ln(c) - r * (t - beta + 1) is selected. Three bit fields of its hash index the variate tables.
    """
    sample_idx = np.arange(variates.shape[2])
    min_costs = np.full(len(sample_idx), np.inf, np.float32)
    signature = np.zeros(len(sample_idx), np.uint64)
    for start in range(0, len(shingles), SAMPLING_BATCH_ROWS):
        batch = shingles[start : start + SAMPLING_BATCH_ROWS]
        rate, log_c, beta = (
            table[(batch >> VARIATE_BITS * field) % len(table)]
            for field, table in enumerate(variates)
        )
        levels = np.floor(
            np.log(weights[start : start + SAMPLING_BATCH_ROWS, None]).astype(
                np.float32
            )
            / rate
            + beta
        )
        costs = log_c - rate * (levels - beta + 1)
        min_idx = costs.argmin(axis=0)
        is_lower = costs[min_idx, sample_idx] < min_costs
        min_costs = np.where(is_lower, costs[min_idx, sample_idx], min_costs)
        shingle = batch[min_idx]
        level = levels[min_idx, sample_idx].astype(np.int64)
        signature = np.where(
            is_lower,
            shingle.view(np.uint64) + GOLDEN_RATIO_64 * level.view(np.uint64),
            signature,
        )
    return signature


def draw_variates(n_samples: int, seed: int) -> np.ndarray:
    """Generate the lookup tables of r, ln(c) and beta for :func:`weighted_minhash`."""
    rng = np.random.default_rng(seed)
    shape = (2**VARIATE_BITS, n_samples)
    return np.array(
        [rng.gamma(2, size=shape), np.log(rng.gamma(2, size=shape)), rng.random(shape)],
        np.float32,
    )


def _find_duplicates(
    docs: DataFrame, threshold: float, shingle_words: int, seed: int
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every document except the one with the smallest id in each cluster."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle must have a word"
        )
    threshold -= ROUNDING_TOLERANCE
    bags = store(
        _build_weighted_bags(
            docs.where(col("doc_id").isNotNull()), threshold, shingle_words, seed
        )
    )
    # Collapse identical bags into one node so that a group of exact duplicates is compared only once.
    agg_exprs = (
        first(name).alias(name) for name in ("size", "total", "unique", "bands")
    )
    bags_by_digest = bags.withColumn("size", F.size("shingles")).groupBy("digest")
    nodes = store(bags_by_digest.agg(F.min("doc_id").alias("node"), *agg_exprs))
    roots = _cluster_lsh_buckets(
        nodes, bags.withColumnRenamed("doc_id", "node"), threshold
    )
    clusters = nodes.join(roots, "node", "left").select(
        "digest", coalesce("root", "node").alias("class_id")
    )
    clustered_docs = salted_join(
        bags.select("doc_id", "digest"), store(clusters), ["digest"], ["doc_id"]
    )
    return clustered_docs.where(col("class_id") < col("doc_id")).select(
        "doc_id", "class_id"
    )


def _build_weighted_bags(
    docs: DataFrame, threshold: float, shingle_words: int, seed: int
) -> DataFrame:
    """Build ``BAG_SCHEMA`` rows for the documents that could have a near-duplicate.

    Documents are hash-partitioned into chunks. Each chunk sends its local document frequency for each shingle to
    that shingle's shard, and receives the global frequency if it exceeds one. This pre-aggregation means a shingle
    is sent to its shard at most once per chunk.
    """
    n_docs = docs.count()
    n_shards = count_shards(docs)
    pack = make_packer(n_shards)
    chunk_id = pmod(xxhash64("doc_id"), lit(n_shards))
    chunks = docs.select(chunk_id.alias("shard"), col("doc_id").cast("long"), "text")
    count_fn = partial(
        _count_document_frequencies,
        shingle_words=shingle_words,
        n_shards=n_shards,
        pack=pack,
    )
    local_counts = shuffle_to_shards(
        map_groups(chunks, ["shard"], count_fn, PACK_SCHEMA), n_shards
    )
    global_counts = store(
        shuffle_to_shards(
            map_groups(
                local_counts, ["shard"], partial(_total, pack=pack), PACK_SCHEMA
            ),
            n_shards,
        )
    )
    signature_fn = partial(
        _compute_signatures,
        n_docs=n_docs,
        threshold=threshold,
        shingle_words=shingle_words,
        seed=seed,
    )
    return map_cogroups(chunks, global_counts, "shard", signature_fn, BAG_SCHEMA)


def _chunk_shingles(
    chunk: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk's distinct shingles, then the doc id, shingle index and count of each document-shingle pair."""
    chunk = chunk.sort_by("doc_id")
    windows = hash_word_windows(
        pc.utf8_lower(chunk["text"].combine_chunks()), shingle_words, pad=True
    )
    # Sorting by the leading bits makes each shard's shingles contiguous and cuts their packed size by a third.
    order = np.argsort((windows.hashes >> 48).astype(np.int16), kind="stable")
    shingle_idx, shingles = pd.factorize(windows.hashes[order])
    occurrences = np.sort(windows.rows[order] << 32 | shingle_idx)
    starts, counts = find_runs(occurrences)
    rows, shingle_idx = np.divmod(occurrences[starts], 2**32)
    return shingles, chunk["doc_id"].to_numpy()[rows], shingle_idx, counts


def _count_document_frequencies(
    chunk: pa.Table, shingle_words: int, n_shards: int, pack: Packer
) -> Columns:
    shingles, _, shingle_idx, _ = _chunk_shingles(chunk, shingle_words)
    chunk_ids = np.full(len(shingles), chunk["shard"][0].as_py())
    shards = ((shingles >> 32) + 2**31) * n_shards >> 32
    return pack(
        shards,
        [shingles, np.bincount(shingle_idx), chunk_ids, np.arange(len(shingles))],
    )


def _total(packs: pa.Table, pack: Packer) -> Columns:
    shingles, local_counts, chunk_ids, shingle_idx = unpack(packs)
    codes = pd.factorize(shingles)[0]
    global_counts = np.bincount(codes, local_counts).astype(np.int64)[codes]
    is_shared = global_counts > 1
    return pack(
        chunk_ids[is_shared], [shingle_idx[is_shared], global_counts[is_shared]]
    )


def _compute_signatures(
    chunk: pa.Table,
    answers: pa.Table,
    n_docs: int,
    threshold: float,
    shingle_words: int,
    seed: int,
) -> Columns:
    """Compute each document's weighted bag and LSH band hashes, given the global frequencies in ``answers``.

    Documents whose shared fraction of shingle weight is below the threshold cannot match and are skipped.
    """
    if not answers.num_rows:
        return as_columns([], n_columns=7)
    shingles, doc_ids, shingle_idx, counts = _chunk_shingles(chunk, shingle_words)
    doc_freqs = np.ones(len(shingles), np.int64)
    shared_idx, global_counts = unpack(answers)
    doc_freqs[shared_idx] = global_counts
    weights = counts * (2 - np.log(doc_freqs) / math.log(n_docs))[shingle_idx]
    is_shared = doc_freqs[shingle_idx] > 1
    starts, sizes = find_runs(doc_ids)
    is_candidate = np.add.reduceat(
        weights * is_shared, starts
    ) >= threshold * np.add.reduceat(weights, starts)

    n_bands, band_size = choose_lsh_bands(threshold)
    variates = draw_variates(n_bands * band_size, seed)
    salts = GOLDEN_RATIO_64 * np.arange(n_bands * band_size, dtype=np.uint64)
    rows = []
    for start, size in zip(starts[is_candidate], sizes[is_candidate], strict=True):
        bag_idx = start + np.argsort(shingles[shingle_idx[start : start + size]])
        bag = shingles[shingle_idx[bag_idx]]
        bag_weights = weights[bag_idx]
        shared_mask = is_shared[bag_idx]
        samples = mix64(mix64(weighted_minhash(bag, bag_weights, variates)) + salts)
        bands = samples.reshape(n_bands, -1).sum(axis=1).view(np.int64)
        digest = hashlib.sha256(bag.tobytes() + counts[bag_idx].tobytes()).digest()
        total_weight = bag_weights.sum()
        unique_weight = bag_weights[~shared_mask].sum()
        rows.append(
            (
                doc_ids[start],
                digest,
                total_weight,
                unique_weight,
                bag[shared_mask],
                bag_weights[shared_mask],
                bands,
            )
        )
    return as_columns(rows, n_columns=7)


def _cluster_lsh_buckets(
    nodes: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Find the connected components of verified pairs that share a bucket, without materializing all pairs.

    Each member is first compared with its bucket's leader, the member with the lowest unique weight. This resolves
    a group of duplicates in linear time. Buckets that still contain several components are then split into tiles
    and compared tile by tile, skipping tile pairs within the largest component.
    """
    members = nodes.withColumn("bucket", explode("bands"))
    buckets = members.groupBy("bucket").agg(
        F.min(struct("unique", "node")).alias("leader"), count("*").alias("n")
    )
    # Similarity upper bound: the best match has all the member's shared shingles and only the leader's unique weight.
    can_link = col("total") - col("unique") >= threshold * (
        col("total") + col("leader.unique")
    )
    candidates = lookup_join(
        members, buckets.where(col("n") > 1), ["bucket"], ["node"]
    ).where(can_link)
    members = store(
        candidates.select(
            "bucket", "node", "size", "n", col("leader.node").alias("leader")
        )
    )

    # Salt the join on the leader: a member has at most one leader per band, but a leader can have any number of members.
    leader_edges = (
        members.where(col("leader") != col("node"))
        .select("node", col("leader").alias("root"))
        .distinct()
    )
    bag_structs = bags.select("node", struct(*BAG_COLUMNS).alias("bag"))
    pairs = salted_join(
        leader_edges.join(bag_structs, "node"),
        bag_structs.toDF("root", "root_bag"),
        ["root"],
        ["node"],
    )
    edge_cols = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    roots = connected_components(
        map_batches(
            pairs, partial(_verify_pairs, threshold=threshold), LINK_SCHEMA
        ).select(*edge_cols)
    )

    large_bucket_members = members.where(col("n") > 2).select("bucket", "node", "size")
    tiled_members = store(
        _assign_tiles(
            large_bucket_members.join(roots, "node", "left").withColumn(
                "root", coalesce("root", "node")
            )
        )
    )
    if tiled_members.isEmpty():
        return roots
    tiles = replicate_to_tile_pairs(
        tiled_members.join(bags.select("node", "bands", *BAG_COLUMNS), "node"),
        col("tile"),
        col("n_partners"),
    )
    merged_roots = connected_components(
        map_groups(
            tiles,
            ["bucket", *TILE_PAIR_KEYS],
            partial(_verify_tiles, threshold=threshold),
            LINK_SCHEMA,
        )
    )
    remapped = lookup_join(
        roots, merged_roots.toDF("root", "new_root"), ["root"], ["node"]
    )
    return remapped.select("node", coalesce("new_root", "root").alias("root")).union(
        merged_roots
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each member of a multi-component bucket a ``tile`` and ``n_partners``, the number of tiles to compare with.

    Tiles of the largest component are numbered last and are compared only with the other components' tiles.
    """
    components = members.groupBy("bucket", "root").agg(F.sum("size").alias("size"))
    bucket_stats = components.groupBy("bucket").agg(
        F.max(struct("size", "root")).root.alias("core"),
        ceil(F.max("size") / TILE_SHINGLES).alias("n_core_tiles"),
        ceil((F.sum("size") - F.max("size")) / TILE_SHINGLES).alias("n_loose_tiles"),
    )
    in_core = col("root") == col("core")
    n_core = col("n_core_tiles")
    n_non_core = col("n_loose_tiles")
    node_hash = xxhash64("node")
    unresolved = lookup_join(
        members, bucket_stats.where(n_non_core > 0), ["bucket"], ["node"]
    ).dropna()
    return unresolved.select(
        "bucket",
        "node",
        "root",
        when(in_core, n_non_core + pmod(node_hash, n_core))
        .otherwise(pmod(node_hash, n_non_core))
        .alias("tile"),
        when(in_core, n_non_core).otherwise(n_non_core + n_core).alias("n_partners"),
    )


class _ShingleBags:
    """Shingle bags stored as flat arrays with offsets, each bag sorted by shingle."""

    def __init__(self, total: pa.Array, shingles: pa.ListArray, weights: pa.ListArray):
        self.totals = total.to_numpy()
        self.sizes = shingles.value_lengths().to_numpy()
        self.starts = lengths_to_offsets(self.sizes)[:-1]
        self.shingles = shingles.flatten().to_numpy()
        self.weights = weights.flatten().to_numpy()

    def part(self, row: int) -> slice:
        return slice(self.starts[row], self.starts[row] + self.sizes[row])


def _jaccard(
    intersection: np.ndarray, left_total: np.ndarray, right_total: np.ndarray
) -> np.ndarray:
    return intersection / (left_total + right_total - intersection)


def _verify_pairs(pairs: pa.RecordBatch, threshold: float) -> Columns:
    left = _ShingleBags(*pairs["bag"].flatten())
    right = _ShingleBags(*pairs["root_bag"].flatten())
    intersection = np.zeros(len(pairs))
    for row in range(len(pairs)):
        left_slice = left.part(row)
        right_slice = right.part(row)
        _, left_idx, right_idx = np.intersect1d(
            left.shingles[left_slice],
            right.shingles[right_slice],
            True,
            return_indices=True,
        )
        intersection[row] = np.minimum(
            left.weights[left_slice][left_idx], right.weights[right_slice][right_idx]
        ).sum()
    return (
        pairs.select(["node", "root"])
        .filter(_jaccard(intersection, left.totals, right.totals) >= threshold)
        .columns
    )


def _verify_tiles(group: pa.Table, threshold: float) -> Columns:
    """Find new links between the components of two tiles. Each pair is compared only in the first bucket it shares."""
    group = group.sort_by("root")
    key = group.select(["bucket", *TILE_PAIR_KEYS]).slice(0, 1).to_pylist()[0]
    bags = _ShingleBags(*(group[name].combine_chunks() for name in BAG_COLUMNS))
    tiles = group["tile"].to_numpy()
    bands = group["bands"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
    earlier_bands = bands[:, : np.argmax(bands[0] == key["bucket"])]
    shared_weights = np.add.reduceat(bags.weights, bags.starts)
    shingle_idx, vocabulary = pd.factorize(bags.shingles)
    component_idx, component_ids = pd.factorize(group["root"].to_numpy())
    roots = np.arange(len(component_ids))
    dense_weights = np.zeros(len(vocabulary))

    second_tile_rows = np.flatnonzero(tiles == key["second_tile"])
    for row in np.flatnonzero(tiles == key["first_tile"]):
        candidates = (
            second_tile_rows[second_tile_rows > row]
            if key["first_tile"] == key["second_tile"]
            else second_tile_rows
        )
        upper_bound = _jaccard(
            np.minimum(shared_weights[row], shared_weights[candidates]),
            bags.totals[row],
            bags.totals[candidates],
        )
        candidates = candidates[
            (upper_bound >= threshold)
            & (roots[component_idx[candidates]] != roots[component_idx[row]])
        ]
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[row]).all(axis=1)
        ]
        if not len(candidates):
            continue
        row_slice = bags.part(row)
        sizes = bags.sizes[candidates]
        positions = np.repeat(
            bags.starts[candidates], sizes
        ) + positions_within_segments(sizes)
        dense_weights[shingle_idx[row_slice]] = bags.weights[row_slice]
        intersection = np.add.reduceat(
            np.minimum(dense_weights[shingle_idx[positions]], bags.weights[positions]),
            lengths_to_offsets(sizes)[:-1],
        )
        dense_weights[shingle_idx[row_slice]] = 0
        linked = component_idx[
            candidates[
                _jaccard(intersection, bags.totals[row], bags.totals[candidates])
                >= threshold
            ]
        ]
        union_pairs(roots, np.full(len(linked), component_idx[row]), linked)
    is_merged = roots != np.arange(len(component_ids))
    return component_ids[is_merged], component_ids[roots[is_merged]]
