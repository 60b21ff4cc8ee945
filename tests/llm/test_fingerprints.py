from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from linkgauge.llm.fingerprints import (
    MIN_PHRASE_LEVEL,
    add_fingerprint,
    estimate_similarity,
    parse_phrase_hierarchy,
    extract_phrase_hashes,
)
from tests.llm.corpus import documents, prose


@settings(deadline=None)
@given(st.lists(st.text("aab\0é😀", max_size=40), min_size=1, max_size=6))
def test_root_hash_is_unique_per_text_and_independent_of_batch(texts):
    root_hashes = parse_phrase_hierarchy(texts)[0].tolist()
    assert root_hashes == [parse_phrase_hierarchy([text])[0][0] for text in texts]
    assert len(set(root_hashes)) == len(set(texts))


@settings(deadline=None, max_examples=30)
@given(st.text(max_size=50), st.text(max_size=50))
def test_passage_keeps_most_phrase_hashes_per_level_at_any_offset(prefix, suffix):
    passage = " ".join(prose(1, 2_000))
    for (standalone_hashes, _), (embedded_hashes, _) in zip(
        parse_phrase_hierarchy([passage])[1],
        parse_phrase_hierarchy([prefix + passage + suffix])[1],
        strict=False,
    ):
        assert np.isin(standalone_hashes, embedded_hashes, invert=True).sum() <= 8


def test_handles_edge_case_texts(spark):
    long_text = " ".join(prose(2, 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a" * 1_000_000),
        (4, long_text),
        (5, long_text + "!"),
    ]
    fingerprints = {
        row.doc_id: row.fingerprint
        for row in add_fingerprint(documents(spark, rows)).drop("text").collect()
    }
    assert fingerprints[1] == fingerprints[2]
    assert len(set(fingerprints.values())) == 5
    similarity_cols = [
        estimate_similarity(lit(fingerprints[left_id]), lit(fingerprints[right_id]))
        for left_id, right_id in ((1, 2), (2, 3), (4, 5))
    ]
    assert spark.range(1).select(array(*similarity_cols)).first()[0] == [1.0, 0.0, 1.0]
    assert add_fingerprint(documents(spark, [])).collect() == []


def test_extracts_all_phrase_hashes_and_detects_short_shared_passage(spark):
    passage = prose(3, 60)
    texts = [
        " ".join(prose(seed, 5_000) + passage + prose(seed + 1, 5_000))
        for seed in (4, 6)
    ]
    rows = extract_phrase_hashes(
        documents(spark, enumerate([*texts, " ".join(passage), None]))
    ).collect()
    phrases_by_doc = [
        sorted(row[1:] for row in rows if row[0] == doc_id) for doc_id in range(4)
    ]
    for text, doc_phrases in zip(texts, phrases_by_doc, strict=False):
        levels = list(enumerate(parse_phrase_hierarchy([text])[1], 1))[
            MIN_PHRASE_LEVEL - 1 :
        ]
        assert doc_phrases == sorted(
            (level, phrase_hash)
            for level, (hashes, _) in levels
            for phrase_hash in hashes.view(np.int64).tolist()
        )
    assert (
        len(set(phrases_by_doc[0]) & set(phrases_by_doc[1]) & set(phrases_by_doc[2]))
        >= 5
    )
    assert phrases_by_doc[3] == []


def test_estimated_similarity_approximates_exact_phrase_jaccard(spark):
    words = prose(5, 1_500)
    texts = [
        " ".join(words[:n_shared] + prose(6, 1_500 - n_shared))
        for n_shared in range(1_500, -1, -150)
    ]
    levels_by_doc = (
        parse_phrase_hierarchy([text])[1][MIN_PHRASE_LEVEL - 1 :] for text in texts
    )
    phrase_sets = [
        {phrase_hash for hashes, _ in levels for phrase_hash in hashes.tolist()}
        for levels in levels_by_doc
    ]
    fingerprints_df = add_fingerprint(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    estimates = fingerprints_df.select(
        estimate_similarity(
            col("fingerprint"), lit(fingerprints_df.first().fingerprint)
        )
    ).collect()
    exact = [
        len(phrases & phrase_sets[0]) / len(phrases | phrase_sets[0])
        for phrases in phrase_sets
    ]
    assert [row[0] for row in estimates] == pytest.approx(exact, abs=0.2)
