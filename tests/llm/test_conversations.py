"""Tests for the conversation prefix trie. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from linkgauge.execution import create_local_dataframe
from linkgauge.llm import conversations, count_min
from linkgauge.llm.conversations import (
    NODE_COLUMNS,
    build_prefix_trie,
    number_turns,
    add_end_digests,
)
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpus import with_conflicting_columns


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build_reference_trie(paths: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    conv_ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            conv_ids_by_prefix[tuple(path[:depth])].append(conv_id)
            children[tuple(path[:depth])].update(path[depth : depth + 1])

    def build_node_row(node: tuple) -> tuple:
        subtree = [
            prefix for prefix in conv_ids_by_prefix if prefix[: len(node)] == node
        ]
        return (
            conv_ids_by_prefix[node][0],
            len(node),
            conv_ids_by_prefix[node[:-1]][0] if node else None,
            len(conv_ids_by_prefix[node]),
            len(children[node]),
            sum(not children[prefix] for prefix in subtree),
            sum(
                (len(conv_ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
                for prefix in subtree
                if prefix
            ),
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in conv_ids_by_prefix[node]
                    if len(paths[conv_id]) == len(node)
                )
            ),
        )

    return list(map(build_node_row, list(conv_ids_by_prefix)))


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    ).withColumns(dict.fromkeys(("depth", "parent", "n_chars"), lit("extra")))


def summarize_trie(trie):
    return add_end_digests(trie).select(*NODE_COLUMNS, "ends_sha256")


@pytest.mark.parametrize("crowded", [False, True])
def test_trie_matches_brute_force_prefix_enumeration(
    spark, monkeypatch, request, crowded
):
    if crowded:
        for module, name, limit in [
            (count_min, "SLICE_BYTES", 32),
            (count_min, "MAX_SLICES", 3),
            (conversations, "WINDOW_TURNS", 3),
            (conversations, "PAGE_ID_BITS", 2),
        ]:
            monkeypatch.setattr(module, name, limit)
        request.getfixturevalue("no_broadcast")
        request.getfixturevalue("tiny_ranges")
    rng = random.Random(3)
    messages = [
        ("user", "hola"),
        ("assistant", "hola"),
        ("user", "¿qué 😀?"),
        ("use", "rhola"),
    ]
    paths = {
        conv_id: rng.choices(messages, [6, 2, 1, 1], k=rng.randint(0, 8))
        for conv_id in range(-20, 180)
    }
    rows = [
        (conv_id, 7 * position, *turn)
        for conv_id, path in paths.items()
        for position, turn in enumerate(path)
    ]
    rng.shuffle(rows)
    trie = build_prefix_trie(
        make_turns_df(spark, rows),
        create_local_dataframe(spark, zip([*paths, 0, None]), "conv_id long"),
    )
    expected = build_reference_trie(paths)
    assert_same_rows(summarize_trie(trie), expected)
    detected_unique_ratio = trie.tails.count() / sum(
        n_convs == 1 for _, _, _, n_convs, *_ in expected
    )
    assert 0.1 < detected_unique_ratio < 0.9 if crowded else detected_unique_ratio == 1


def test_tails_are_never_shuffled(spark):
    rows = [
        (conv_id, turn, "user", f"{conv_id * turn}")
        for conv_id in range(1, 9)
        for turn in range(5)
    ]
    trie = build_prefix_trie(make_turns_df(spark, rows))
    assert "Exchange hashpartitioning" not in get_query_plan(trie.tails)
    assert (trie.grouped.count(), trie.nodes.count()) == (2, 34)


def test_count_min_sketch_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(count_min, "SLICE_BYTES", 1_024)
    keys_df = spark.range(0, 20_000, numPartitions=7).select(
        (col("id") % 15_000).alias("key")
    )
    flagged_df = keys_df.filter(
        count_min.may_be_duplicate(
            count_min.count_keys(keys_df, col("key")), col("key")
        )
    )
    assert flagged_df.filter("key < 5000").count() == 10_000
    assert flagged_df.filter("key >= 5000").count() < 50


def test_handles_edge_case_turns_and_empty_input(spark):
    long_text = "é" * 2_000_000
    first, second = sorted("xy", key=sha256)
    rows = [
        *[(1, None, None, None), (1, 0, "user", long_text), (1, 0, "user", long_text)],
        *[
            (2, -1, "", ""),
            (2, 5, "user", long_text),
            (2, 6, "user", long_text[1:] + "e"),
        ],
        *[
            (3, 0, "user", "y"),
            (3, 0, "user", "x"),
            (3, 0, "assistant", "z"),
            (None, 0, "user", "lost"),
        ],
    ]
    paths = {
        1: [("", ""), ("user", long_text), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text[1:] + "e")],
        3: [("assistant", "z"), ("user", first), ("user", second)],
    }
    turns_df = make_turns_df(spark, rows)
    assert_same_rows(
        summarize_trie(build_prefix_trie(turns_df)), build_reference_trie(paths)
    )
    expected_turns = [
        (3, 1, "assistant", "z"),
        (3, 2, "user", "x"),
        (3, 3, "user", "y"),
    ]
    assert_same_rows(
        number_turns(turns_df).filter("conv_id IS NULL OR conv_id = 3"), expected_turns
    )
    assert summarize_trie(build_prefix_trie(turns_df.limit(0))).collect() == []
    assert_same_rows(
        summarize_trie(build_prefix_trie(turns_df.limit(0), turns_df)),
        [(1, 0, None, 3, 0, 1, 0, sha256("1,2,3"))],
    )
