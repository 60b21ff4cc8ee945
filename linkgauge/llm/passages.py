"""Remove repeated passages by compacting a De Bruijn graph of the corpus.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and each document is a walk. A
repeated passage is a path shared by several walks. Each repeat occurrence of an edge is assigned the position of an
earlier occurrence, its source. Consecutive edges are then merged where their shared node does not branch: both
edges have the same walk count, and the source traverses both. The words of each compacted path are verified
against its source before removal, so hash collisions do not affect the result.

Each task first compacts the graph of its own batch and sends only the first occurrence of each edge to the
corpus-wide graph. This limits skew: even a passage in a third of all documents reaches its shards once per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lead,
    lit,
    sequence,
    shiftleft,
    sort_array,
    struct,
)

from linkgauge.llm.arrays import find_runs, hash_word_windows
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
    map_groups,
    store,
)
from linkgauge.operators.joins import lookup_join

# A repeat of ``n_edges`` consecutive edges. Its source begins at word ``start + shift`` of document ``source_id``.
PATH_SCHEMA = (
    "doc_id long, start int, n_edges int, source_id long, shift int, n_walks long"
)
SPAN_COLUMNS = ("doc_id", "start", "n_edges")


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, hash_bits: int = 64
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start position in the input text. Text is split on ASCII whitespace
    and words are compared exactly. For each ``doc_id`` the result has ``n_words``, ``n_removed``, the ``removed``
    spans as zero-based, end-exclusive word offsets, and ``text``, the remaining words joined by single spaces.

    Null text is treated as empty. Rows with a null id are excluded from comparison. Rows are deduplicated by id,
    keeping the greatest text. Other columns are ignored. Lowering ``hash_bits`` shrinks the largest shuffle and adds
    verification work without changing the result. Texts are never truncated, and empty input gives empty output.
    """
    if window < 1 or not 1 <= hash_bits <= 64:
        raise ValueError("a window must have a word, and a hash 1 to 64 bits")
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    docs_with_id = docs.where(col("doc_id").isNotNull())
    spans = _verify_paths(
        find_repeated_paths(docs_with_id, window, hash_bits), docs_with_id, window
    )
    return map_batches(
        docs.join(_group_spans_by_document(spans), "doc_id", "left"),
        partial(_remove_spans, window=window),
        "doc_id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>, text string",
    )


def find_repeated_paths(docs: DataFrame, window: int, hash_bits: int = 64) -> DataFrame:
    """Return repeats of the graph's non-branching paths as ``PATH_SCHEMA`` rows. Document ids must be unique."""
    n_shards = count_shards(docs)
    # Sorting also keeps the batches deterministic across task retries.
    batch_paths = map_batches(
        docs.sortWithinPartitions("doc_id"),
        partial(
            _find_batch_paths,
            window=window,
            hash_bits=hash_bits,
            n_shards=n_shards,
            pack=make_packer(n_shards),
        ),
        PACK_SCHEMA,
    )
    return store(
        _merge_path_segments(
            store(
                map_groups(
                    shuffle_to_shards(batch_paths, n_shards),
                    ["shard"],
                    _resolve_cross_batch_repeats,
                    PATH_SCHEMA,
                )
            )
        )
    )


def _find_first_occurrences(
    edges: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, n_walks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each record, return the index of its edge's first occurrence and that edge's total walk count."""
    codes = pd.factorize(edges)[0]
    repeated = np.flatnonzero(np.bincount(codes)[codes] > 1)
    repeated = repeated[
        np.lexsort((starts[repeated], doc_ids[repeated], codes[repeated]))
    ]
    run_starts, run_lengths = find_runs(codes[repeated])
    sources = np.arange(len(edges))
    sources[repeated] = np.repeat(repeated[run_starts], run_lengths)
    return sources, np.bincount(codes, n_walks).astype(np.int64)[codes]


def _find_batch_paths(
    batch: pa.RecordBatch, window: int, hash_bits: int, n_shards: int, pack: Packer
) -> Columns:
    """Pack the batch's repeated paths and each edge's first occurrence as records in ``PATH_SCHEMA`` layout.

    A first occurrence has ``n_edges`` set to 0 and stores its edge hash in ``source_id``.
    """
    rows, starts, hashes = hash_word_windows(batch["text"], window)
    edges = hashes >> (64 - hash_bits)
    doc_ids = batch["doc_id"].to_numpy()[rows]
    indices = np.arange(len(rows))
    sources, n_walks = _find_first_occurrences(
        edges, doc_ids, starts, np.ones(len(edges))
    )
    repeat_idx = indices[sources != indices]
    first_idx = indices[sources == indices]
    gaps = repeat_idx - np.arange(len(repeat_idx))
    shifts = sources[repeat_idx] - repeat_idx
    path_starts, lengths = find_runs(
        gaps, shifts, rows[repeat_idx], rows[sources[repeat_idx]], n_walks[repeat_idx]
    )
    path_starts = repeat_idx[path_starts]
    zeros = np.zeros(len(first_idx), np.int64)
    output_idx = np.append(path_starts, first_idx)
    fields = (
        doc_ids[output_idx],
        starts[output_idx],
        np.append(lengths, zeros),
        np.append(doc_ids[sources[path_starts]], edges[first_idx]),
        np.append(starts[sources[path_starts]] - starts[path_starts], zeros),
        n_walks[output_idx],
    )
    return pack(edges[output_idx] % n_shards, fields)


def _resolve_cross_batch_repeats(packs: pa.Table) -> Columns:
    """Pass through within-batch paths, and emit a single-edge path for each repeat of an edge from another batch."""
    records = unpack(packs)
    doc_ids, starts, n_edges, source_ids, shifts, n_walks = records
    pending = np.flatnonzero(n_edges == 0)
    sources, n_walks[pending] = _find_first_occurrences(
        source_ids[pending], doc_ids[pending], starts[pending], n_walks[pending]
    )
    is_repeat = sources != np.arange(len(pending))
    repeat_idx = pending[is_repeat]
    sources = pending[sources[is_repeat]]
    n_edges[repeat_idx], source_ids[repeat_idx], shifts[repeat_idx] = (
        1,
        doc_ids[sources],
        starts[sources] - starts[repeat_idx],
    )
    return [field[n_edges > 0] for field in records]


def _merge_path_segments(segments: DataFrame) -> DataFrame:
    """Merge adjacent segments by joining end nodes to start nodes. Unmatched nodes are the endpoints of full paths."""
    walk_keys = ["doc_id", "source_id", "shift", "n_walks"]

    def select_nodes(position: Column, flag_name: str) -> DataFrame:
        # A nearly unique leading join key lets the join's sort compare rows by key prefix alone.
        sort_prefix = shiftleft("doc_id", 20).bitwiseXOR(position).alias("leading")
        return segments.select(
            sort_prefix, position.alias("node"), *walk_keys, lit(True).alias(flag_name)
        )

    start_nodes = select_nodes(col("start"), "opens")
    end_nodes = select_nodes(col("start") + col("n_edges"), "closes")
    joined = start_nodes.join(end_nodes, ["leading", "node", *walk_keys], "full")
    endpoints = joined.where(col("opens").isNull() | col("closes").isNull())
    next_endpoint = lead("node").over(
        Window.partitionBy("doc_id").orderBy("node", col("opens").asc_nulls_first())
    )
    paths = endpoints.withColumn("n_edges", next_endpoint - col("node")).where("opens")
    return paths.select("doc_id", col("node").alias("start"), "n_edges", *walk_keys[1:])


def _verify_paths(paths: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """Return the ``SPAN_COLUMNS`` of each path whose words match its source.

    A mismatch indicates a hash collision. The first occurrence of any window in a mismatched path also lies in a
    mismatched path or its source, so these few windows only need to be rechecked against each other.
    """
    source_exprs = col("source_id"), col("start") + col("shift"), col("n_edges")
    candidates = paths.select(
        *SPAN_COLUMNS,
        *(
            expr.alias(f"source_{name}")
            for name, expr in zip(SPAN_COLUMNS, source_exprs, strict=True)
        ),
    )
    source_cols = [f"source_{name}" for name in SPAN_COLUMNS]

    def union_with_sources(df: DataFrame) -> DataFrame:
        return df.select(*SPAN_COLUMNS).union(df.select(*source_cols)).distinct()

    digests = store(_hash_spans(union_with_sources(candidates), docs, window))
    with_digests = candidates.join(digests, list(SPAN_COLUMNS)).join(
        digests.toDF(*source_cols, "source_digest"), source_cols
    )
    checked = store(
        with_digests.select(
            *SPAN_COLUMNS,
            *source_cols,
            (col("digest") == col("source_digest")).alias("equal"),
        )
    )
    verified = checked.where("equal").select(*SPAN_COLUMNS)
    mismatched = checked.where(~col("equal"))
    return (
        verified
        if mismatched.isEmpty()
        else verified.union(
            _find_repeated_windows(union_with_sources(mismatched), docs, window)
        )
    )


def _find_repeated_windows(spans: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """Explode the spans into single windows and return those that duplicate an earlier one."""
    starts = sequence("start", col("start") + col("n_edges") - 1)
    position = struct("doc_id", "start")
    window_spans = spans.select(
        "doc_id", explode(starts).alias("start"), lit(1).alias("n_edges")
    ).distinct()
    windows = store(_hash_spans(window_spans, docs, window))
    earliest = windows.groupBy("digest").agg(F.min(position).alias("earliest"))
    return (
        lookup_join(windows, earliest, ["digest"], SPAN_COLUMNS)
        .where(position > col("earliest"))
        .select(*SPAN_COLUMNS)
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list(array("start", "n_edges"))).alias("spans")
    )


def _iter_documents(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, list[bytes], list[list[int]]]]:
    """Iterate over each document's id, words and spans. Text is cast to bytes to split on ASCII whitespace only."""
    words = (
        text.split()
        for text in batch["text"].fill_null("").cast(pa.binary()).to_pylist()
    )
    flat_spans = batch["spans"].values.flatten().to_numpy().reshape(-1, 2)
    spans = (
        flat_spans[start:end].tolist()
        for start, end in pairwise(batch["spans"].offsets.to_pylist())
    )
    return zip(batch["doc_id"].to_pylist(), words, spans, strict=True)


def _hash_spans(spans: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """Return each span with a 128-bit ``digest`` of its words."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        rows = []
        for doc_id, words, doc_spans in _iter_documents(batch):
            for start, n_edges in doc_spans:
                passage = b" ".join(words[start : start + n_edges + window - 1])
                rows.append(
                    (doc_id, start, n_edges, hashlib.sha256(passage).digest()[:16])
                )
        return as_columns(rows)

    with_spans = docs.join(_group_spans_by_document(spans), "doc_id")
    return map_batches(
        with_spans, hash_batch, "doc_id long, start int, n_edges int, digest binary"
    )


def _remove_spans(batch: pa.RecordBatch, window: int) -> Columns:
    rows = []
    for doc_id, words, spans in _iter_documents(batch):
        removed_spans, kept_words, last_end = [], [], 0
        for start, n_edges in spans:
            if not removed_spans or start > last_end:
                kept_words += words[last_end:start]
                removed_spans.append({"start": start})
            last_end = removed_spans[-1]["end"] = max(
                last_end, start + n_edges + window - 1
            )
        kept_words += words[last_end:]
        rows.append(
            (
                doc_id,
                len(words),
                len(words) - len(kept_words),
                removed_spans,
                b" ".join(kept_words),
            )
        )
    return as_columns(rows)
