from __future__ import annotations

import random

import pytest

from linkgauge.llm import queries, queries_sql
from linkgauge.llm.passages import remove_repeated_passages, find_repeated_paths
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import documents


def brute_force_passage_dedup(rows: list[tuple[int, str]], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, duplicate_positions = text.encode().split(), set()
        for start in range(len(words) - window + 1):
            passage = b" ".join(words[start : start + window])
            duplicate_positions.update(
                range(start, start + window) if passage in seen else ()
            )
            seen.add(passage)
        deduplicated = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        )
        results.append(
            (doc_id, len(words), len(duplicate_positions), deduplicated.decode())
        )
    return results


@pytest.mark.parametrize("hash_bits", [64, 9])
def test_overlapping_repeats_match_brute_force_despite_hash_collisions(
    spark, tiny_shards, hash_bits
):
    rng = random.Random(2)
    words = ["a ", "A ", "b\n\t", "é\xa0é "]
    rows = [
        (doc_id, "".join(rng.choices(words, k=rng.randint(0, 150))))
        for doc_id in rng.sample(range(-99, 99), 50)
    ]
    rows += [(100 + i, text) for i, (_, text) in enumerate(rows[:10])]
    result_df = remove_repeated_passages(
        documents(spark, rows), window=6, hash_bits=hash_bits
    )
    assert_same_rows(result_df.drop("removed"), brute_force_passage_dedup(rows, 6))


def test_repeated_paths_split_where_documents_merge_or_diverge(spark):
    docs = documents(
        spark, [(1, "a b c d e f g"), (2, "x a b c d e f g"), (3, "y c d e z")]
    ).repartitionByRange(3, "doc_id")
    doc2_paths = [(2, 1, 2, 1, -1, 2), (2, 3, 2, 1, -1, 3), (2, 5, 2, 1, -1, 2)]
    assert_same_rows(
        find_repeated_paths(docs.select("doc_id", "text"), window=2),
        [*doc2_paths, (3, 1, 2, 1, 1, 3)],
    )


def test_repeated_passages_query_matches_sql(spark, data_dir, database):
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir),
        database,
        queries_sql.REPEATED_PASSAGES,
    )


def test_handles_null_blank_duplicate_and_long_documents(spark):
    docs = documents(
        spark,
        [
            (1, None),
            (2, " "),
            (3, "a b c"),
            (3, "a b c"),
            (None, "a  b c"),
            (4, "z a b c y"),
            (5, "w " * 400_000),
        ],
    )
    expected = [
        (1, 0, 0, [], ""),
        (2, 0, 0, [], ""),
        (3, 3, 0, [], "a b c"),
        (None, 3, 0, [], "a b c"),
        (4, 5, 3, [(1, 4)], "z y"),
        (5, 400_000, 399_999, [(1, 400_000)], "w"),
    ]
    assert_same_rows(remove_repeated_passages(docs, window=3), expected)
    assert remove_repeated_passages(docs.limit(0)).collect() == []
