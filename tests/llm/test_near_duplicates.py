from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from linkgauge.llm import near_duplicates, queries
from linkgauge.llm.near_duplicates import (
    draw_variates,
    drop_near_duplicates,
    cluster_near_duplicates,
    weighted_minhash,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, prose, reference_connected_components


def brute_force_clusters(texts: dict[int, str], threshold: float = 0.8) -> list[tuple]:
    bags = {}
    for doc_id, text in texts.items():
        words = text.lower().encode().split()
        bags[doc_id] = Counter(
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, bool(words)))
        )
    doc_frequencies = Counter(shingle for bag in bags.values() for shingle in bag)

    def total_weight(bag: Counter) -> float:
        return sum(
            count * (2 - math.log(doc_frequencies[shingle], len(bags)))
            for shingle, count in bag.items()
        )

    similar_size_pairs = (
        (a, b)
        for a, b in combinations(bags, 2)
        if len(bags[a]) < 3 * len(bags[b]) < 9 * len(bags[a])
    )
    candidate_pairs = (
        (a, b)
        for a, b in similar_size_pairs
        if 5 * len(bags[a].keys() & bags[b].keys()) > len(bags[a])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if total_weight(bags[a] & bags[b])
        >= threshold * total_weight(bags[a] | bags[b])
    ]
    return [
        (doc_id, root, root == doc_id)
        for doc_id, root in reference_connected_components(bags, edges).items()
    ]


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    shingles = rng.integers(-(2**63), 2**63, 600)
    weights = rng.uniform(0.5, 9, (2, 600))
    left_signature, right_signature = (
        weighted_minhash(shingles, doc_weights, draw_variates(2_000, 0))
        for doc_weights in weights
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_clusters_near_threshold_match_brute_force(spark, tiny_shards, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 600)
    rng, texts = random.Random(5), []
    for seed in (0, 0, 1, 2):
        base_words = prose(seed, 130)
        texts += [
            " ".join(base_words[rng.randint(0, 45) : rng.randint(85, 130)])
            for _ in range(14)
        ]
    texts = dict(zip(rng.sample(range(-50, 500), 60), texts + texts[:4], strict=True))
    expected = brute_force_clusters(texts)
    assert 4 < sum(is_kept for _, _, is_kept in expected) < 30
    assert_same_rows(cluster_near_duplicates(documents(spark, texts.items())), expected)


@pytest.mark.parametrize("threshold", [0.5, 0.9])
def test_detects_pairs_just_above_threshold(spark, threshold):
    texts = {}
    for seed in range(40):
        words = prose(seed, 200)
        texts |= {
            2 * seed: " ".join(words),
            2 * seed + 1: " ".join(words[: int(200 * threshold) + seed % 10]),
        }
    expected = brute_force_clusters(texts, threshold)
    assert 45 < sum(is_kept for _, _, is_kept in expected) < 75
    assert_same_rows(
        cluster_near_duplicates(documents(spark, texts.items()), threshold), expected
    )
    assert near_duplicates.choose_lsh_bands(
        0.8 - near_duplicates.ROUNDING_TOLERANCE
    ) == (25, 5)


def test_similarity_threshold_is_inclusive(spark):
    # Every shingle appears in two documents, so all weights are equal and the pairs have Jaccard similarity 4/5 and 3/4.
    texts = [
        "a b c d e f g h i",
        "a b c d e f g h",
        "e f g h i",
        "k l m n o p q r",
        "k l m n o p q",
        "n o p q r",
    ]
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"), enumerate([0, 0, 2, 3, 4, 5])
    )


def test_report_matches_brute_force(spark, data_dir, database):
    texts = dict(
        database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )
    assert_same_rows(
        queries.near_duplicates(spark, data_dir), brute_force_clusters(texts)
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(prose(9, 150_000))
    blank_rows = [(1, None), (2, None), (3, ""), (4, " \n")]
    rows = [
        *blank_rows,
        (5, "Too short"),
        (5, "Too short"),
        (6, "too\tSHORT"),
        (None, "too short"),
        (7, long_text),
        (8, long_text + " end"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), zip([1, 2, 3, 4, 5, None, 7]))
    assert cluster_near_duplicates(docs_df.limit(0)).collect() == []
