from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkgauge.execution import create_local_dataframe
from linkgauge.llm import kd_trees, spelling
from linkgauge.llm.spelling import group_spellings, extract_words, find_similar_words
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, with_conflicting_columns


def is_near(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(first, second, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_spelling_groups(occurrences: list[str]) -> list[tuple]:
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 5 and n >= 3
    }
    neighbours = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def make_occurrences_df(spark, words: list[str | None]):
    return (
        with_conflicting_columns(
            create_local_dataframe(spark, zip(words), "spelt string")
        )
        .drop("word")
        .withColumnRenamed("spelt", "word")
    )


def to_code_points(words: list[str]) -> np.ndarray:
    return np.array([list(map(ord, word)) for word in words], np.uint32)


@settings(deadline=None)
@given(
    st.lists(st.text("abcé😀", min_size=6, max_size=6), min_size=1, max_size=40),
    st.integers(6, 7),
    st.randoms(),
)
def test_kd_tree_range_search_matches_brute_force(words, length, rng):
    query_words = ["".join(rng.choices("abcé😀", k=length)) for _ in range(20)]
    count_features = kd_trees.select_count_features(
        to_code_points([letter * 7 for letter in "abcé😀"])
    )
    tree, leaves = kd_trees.build_kd_tree(
        kd_trees.encode_count_vectors(to_code_points(words), count_features)
    )
    query_vectors = kd_trees.encode_count_vectors(
        to_code_points(query_words), count_features
    )
    expected = {
        (query_index, leaf)
        for (query_index, query), (word, leaf) in itertools.product(
            enumerate(query_words), zip(words, leaves, strict=True)
        )
        if (Counter(query) - Counter(word)).total()
        + (Counter(word) - Counter(query)).total()
        <= 2
    }
    assert (
        set(zip(*kd_trees.search(tree, query_vectors, 1, 7 - length), strict=True))
        == expected
    )
    assert sorted(
        kd_trees.search(kd_trees.expand_bounding_boxes(tree), query_vectors, 0, 0)[0]
    ) == list(range(len(query_words)))


@pytest.mark.parametrize(
    "bounds", [{}, {"CELL_WORDS": 20, "SAMPLES_PER_CELL": 8, "TILE_LETTERS": 400}]
)
def test_groups_match_all_pairs_comparison(spark, monkeypatch, request, bounds):
    for name, bound in (bounds | {"BLOCK_QUERIES": 50, "BLOCK_LETTERS": 100}).items():
        monkeypatch.setattr(spelling, name, bound)
    if bounds:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(5)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 7))) for _ in range(700)]
    # Add words drawn from more distinct letters than the k-d tree has count features.
    large_alphabet = ["a"] * 90 + [chr(0x4E00 + offset) for offset in range(90)]
    words += ["".join(rng.choices(large_alphabet, k=2)) + "😀xyz" for _ in range(200)]
    occurrences = [word for word in words for _ in range(int(2 ** rng.uniform(0, 6)))]
    expected = reference_spelling_groups(occurrences)
    assert any(form and form != root for _, form, root, *_ in expected)
    assert_same_rows(group_spellings(make_occurrences_df(spark, occurrences)), expected)


def test_forms_resolve_to_root_and_ties_break_lexicographically(spark):
    chain_counts = {"s" * (5 + step): 3 * 2**step for step in range(7)}
    tied_counts = {
        "casas": 3,
        "casós": 9,
        "casaé": 6,
        "casaz": 6,
        "casa": 50,
        "cases": 2,
        "saca": 9,
        "acsas": 99,
    }
    occurrences = list(Counter(chain_counts | tied_counts).elements())
    groups_df = group_spellings(make_occurrences_df(spark, occurrences))
    assert_same_rows(groups_df, reference_spelling_groups(occurrences))
    assert_same_rows(
        groups_df.filter("word = 'sssss'"), [("sssss", "ssssss", "s" * 11, 3, 1, 6)]
    )
    del tied_counts["casós"]
    assert (
        group_spellings(make_occurrences_df(spark, [*Counter(tied_counts).elements()]))
        .filter("n = 3")
        .first()
        .form
        == "casaz"
    )
    with pytest.raises(ValueError, match="commoner"):
        group_spellings(groups_df, dominance=1)


def test_similar_word_search_scales_to_many_anagrams(spark):
    words = [
        ("".join(permutation), 1)
        for letters in ("abcdefgh", "abcdefgz")
        for permutation in itertools.permutations(letters)
    ]
    pairs_df = find_similar_words(
        create_local_dataframe(spark, words, "word string, n long")
    )
    assert_same_rows(
        pairs_df,
        [(word, word.translate(str.maketrans("hz", "zh")), 1) for word, _ in words],
    )


def test_handles_edge_case_texts_and_empty_input(spark):
    long_word = "".join(random.Random(1).choices("abcdefgh", k=300_000))
    texts = [
        None,
        "",
        "Álamo ÁLAMO-Álamo3 álamo",
        "a×b÷c " * 3,
        f"{long_word} " * 6,
        f"{long_word[:77]}{long_word[78:]} " * 3,
    ]
    docs = documents(spark, [*enumerate(texts), (None, texts[2]), (2, texts[2])])
    tokens = [
        token
        for row in docs.collect()
        for token in re.findall("[A-Za-zÀ-ÿ]+", row.text or "")
    ]
    assert_same_rows(
        extract_words(docs).select("word"),
        [(token.encode().lower().decode(),) for token in tokens],
    )
    shortened_word = long_word[:77] + long_word[78:]
    expected = [
        ("Álamo", None, "Álamo", 9, 1, None),
        ("álamo", "Álamo", "Álamo", 3, 1, 9),
        ("a×b÷c", None, "a×b÷c", 3, 0, None),
        (long_word, None, long_word, 6, 1, None),
        (shortened_word, long_word, long_word, 3, 1, 6),
    ]
    assert_same_rows(group_spellings(extract_words(docs)), expected)
    assert group_spellings(extract_words(docs.limit(0))).collect() == []
    short_word_groups_df = group_spellings(
        make_occurrences_df(spark, [None, "", "a", "b", "b", "ab"]),
        min_length=0,
        min_count=1,
    )
    assert_same_rows(
        short_word_groups_df,
        [
            ("a", "b", "b", 1, 2, 2),
            ("b", None, "b", 2, 2, None),
            ("ab", "b", "b", 1, 2, 2),
        ],
    )
