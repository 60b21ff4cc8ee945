from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import lit, repeat

from linkgauge.llm import language_model, queries
from linkgauge.llm.language_model import fit_suffix_tree, score_texts
from tests.compare import assert_same_rows
from tests.llm.corpus import documents


def tokens(text: str | None) -> tuple[bytes, ...]:
    return *(text or "").encode().lower().split(), b""


def build_reference_model(texts: list[str]):
    """Return a function mapping a context to its next-token distribution, using the default hyperparameters.

    The distribution covers the vocabulary plus one unknown token.
    """
    ngram_counts = Counter(
        doc_tokens[start:end]
        for doc_tokens in map(tokens, texts)
        for end in range(len(doc_tokens) + 1)
        for start in range(max(end - 4, 0), end)
    )
    vocabulary = [ngram[0] for ngram in ngram_counts if len(ngram) == 1]

    @cache
    def distribution(context: tuple[bytes, ...]) -> dict[bytes | None, float]:
        if not context:
            return {
                token: (ngram_counts[token,] + 1)
                / (
                    sum(ngram_counts[word,] for word in vocabulary)
                    + len(vocabulary)
                    + 1
                )
                for token in (*vocabulary, None)
            }
        backoff_probs = distribution(context[1:])
        context_probs = {
            token: (ngram_counts[*context, token] + 100 * backoff_probs[token])
            / (ngram_counts[context] + 100)
            for token in vocabulary
            if ngram_counts[*context, token] >= 5
        }
        backoff_weight = (1 - sum(context_probs.values())) / (
            1 - sum(backoff_probs[token] for token in context_probs)
        )
        smoothed = {
            token: context_probs.get(token, backoff_weight * prob)
            for token, prob in backoff_probs.items()
        }
        kl_divergence = sum(
            prob * math.log(prob / backoff_probs[token])
            for token, prob in smoothed.items()
        )
        assert sum(smoothed.values()) == pytest.approx(1)
        return (
            smoothed
            if ngram_counts[context] * kl_divergence >= 6 * max(len(context_probs), 1)
            else backoff_probs
        )

    return distribution


@pytest.mark.parametrize("bounds", [{}, {"BROADCAST_GRAMS": 10, "FILTER_CELLS": 1}])
def test_scores_match_reference_suffix_tree(spark, monkeypatch, bounds):
    for name, bound in bounds.items():
        monkeypatch.setattr(language_model, name, bound)
    rng = random.Random(4)
    phrases = ["a b c d", "x b c y", "B e", "f", "g", "h"]
    texts = [
        " ".join(rng.choices(phrases, k=rng.randint(0, 30))) + f" rare{i % 70}"
        for i in range(150)
    ]
    model = fit_suffix_tree(documents(spark, enumerate(texts[:50])))
    distribution = build_reference_model(texts[:50])
    assert [{row.retained for row in level.collect()} for level in model.levels] == [
        {True, False}
    ] * 3

    def reference_score(doc_tokens: tuple[bytes, ...]) -> float:
        steps = (
            (distribution(doc_tokens[max(i - 3, 0) : i]), token)
            for i, token in enumerate(doc_tokens)
        )
        return sum(math.log10(probs.get(token, probs[None])) for probs, token in steps)

    scored_df = score_texts(documents(spark, enumerate(texts)), model)
    assert_same_rows(
        scored_df.select("doc_id", "score"),
        enumerate(reference_score(tokens(text)) for text in texts),
    )


def test_learns_rare_phrase_in_large_corpus(spark):
    filler_df = spark.range(1_300).select(repeat(lit("w "), 10_000).alias("text"))
    phrase_df = documents(spark, [(1, "p q")] * 6)
    model = fit_suffix_tree(
        filler_df.union(phrase_df.select("text")), max_depth=1, prior_weight=1.0
    )
    word_prob, eos_prob = (
        count / (model.n_tokens + model.n_distinct + 1) for count in (7, 1_307)
    )
    expected = math.log10(word_prob * (6 + word_prob) / 7 * (6 + eos_prob) / 7)
    assert score_texts(phrase_df, model).first().score == pytest.approx(expected)


def test_report_has_exact_unigram_baseline_and_outperforms_it_on_held_out_texts(
    spark, data_dir, database
):
    tokens_by_doc = {
        doc_id: tokens(text)
        for doc_id, text in database.sql(
            "SELECT doc_id, text FROM documents"
        ).fetchall()
    }
    held_out = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            doc_id in held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens_by_doc.items()
    ]
    report_rows = queries.suffix_tree_scores(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in report_rows], expected)
    assert sum(
        row.score > row.base_score for row in report_rows if row.held_out
    ) > 0.8 * len(held_out)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = documents(
        spark, [(1, None), (None, " \n"), (2, "É"), (2, "É"), (3, "w " * 300_000)]
    )
    model = fit_suffix_tree(docs_df)
    empty_model = fit_suffix_tree(docs_df.limit(0))
    token_counts = [(1, 1), (None, 1), (2, 2), (2, 2), (3, 300_001)]
    assert_same_rows(
        score_texts(docs_df, model).filter("score < 0").select("doc_id", "n_known"),
        token_counts,
    )
    assert_same_rows(
        score_texts(docs_df, empty_model), [(*row, 0, 0.0, 0.0) for row in token_counts]
    )
    assert score_texts(docs_df.limit(0), model).collect() == []
