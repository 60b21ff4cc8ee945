"""Tests for the text quality classifier. The corrupted texts are synthetic."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkgauge.execution import create_local_dataframe
from linkgauge.llm import quality, queries
from linkgauge.llm.quality import (
    extract_ngram_features,
    margin_column,
    score_quality,
    train_quality_model,
)
from tests import brute_force
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, prose, with_conflicting_columns

TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " | ".join(words).upper(),
    lambda words: " ".join([f"w{len(words)}"] * len(words)),
]


def make_labelled_texts(seeds: range) -> list[tuple[str, int]]:
    words_by_seed = {seed: prose(seed, 10 + seed % 50) for seed in seeds}
    return [
        (" ".join(words), 1) if seed % 4 else (TEXT_CORRUPTIONS[seed % 3](words), 0)
        for seed, words in words_by_seed.items()
    ]


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "text string, label int")
    )


def build_dense_feature_matrix(texts: list[str]) -> np.ndarray:
    row_indices, features = extract_ngram_features(pa.array(texts))
    unique_features, column_indices = np.unique(features, return_inverse=True)
    matrix = np.zeros((len(texts), len(unique_features)))
    matrix[row_indices, column_indices] = 1
    return matrix


@settings(deadline=None, derandomize=True)
@given(st.lists(st.none() | st.text("aabé \n", max_size=25), min_size=1, max_size=5))
def test_feature_overlap_matches_ngram_overlap(texts):
    def reference_ngrams(text: str) -> set:
        text_bytes = text.encode()
        words = [
            repeat_index or word
            for _, run in itertools.groupby(text.split())
            for repeat_index, word in enumerate(run)
        ]
        word_ngrams = {
            tuple(words[start : start + n])
            for n in (1, 2, 3)
            for start in range(len(words) - n + 1)
        }
        return word_ngrams | {
            text_bytes[start : start + 3] for start in range(len(text_bytes) - 2)
        }

    row_indices, features = extract_ngram_features(pa.array(texts, pa.string()))
    actual = [set(features[row_indices == i]) for i in range(len(texts))]
    expected = [reference_ngrams(text or "") for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_margins_match_reference_svm_on_log_count_ratio_features(spark, monkeypatch):
    monkeypatch.setattr(quality, "TOLERANCE", 1e-6)
    rows = make_labelled_texts(range(40))
    rows += [rows[1], rows[1], (rows[2][0], 0), ("", 1)]
    texts = [text for text, _ in rows]
    labels = np.array([label for _, label in rows])
    indicators = build_dense_feature_matrix(texts)
    counts = [indicators[labels == label].sum(axis=0) for label in (0, 1)]
    negative_freq, positive_freq = (
        class_counts / (class_counts.sum() + 1) + 1 / (counts[0].sum() + 1)
        for class_counts in counts
    )
    scaled = indicators * np.log(positive_freq / negative_freq)
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)
    signs = 2 * labels - 1
    gram_matrix = scaled @ scaled.T + 1
    hessian = gram_matrix * np.outer(signs, signs)
    duals = np.zeros(len(rows))
    step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
    for _ in range(50_000):
        duals = np.clip(duals + step_size * (1 - hessian @ duals), 0, 1)

    model = train_quality_model(make_labelled_df(spark, rows), calibration_share=0)
    actual = (
        documents(spark, enumerate(texts))
        .select("doc_id", margin_column(spark, model))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1] for row in actual] == pytest.approx(
        gram_matrix @ (duals * signs), abs=1e-3
    )


def test_multi_block_training_generalizes_regardless_of_partitioning(
    spark, tiny_shards
):
    train_df = make_labelled_df(spark, make_labelled_texts(range(300)))
    test_df = make_labelled_df(spark, make_labelled_texts(range(300, 400)))
    baseline, repartitioned = (
        score_quality(test_df, train_quality_model(df))
        .select("text", "label", "predicted", "score")
        .collect()
        for df in (train_df, train_df.repartition(7))
    )
    assert all(row.predicted == row.label for row in baseline)
    assert [row.score for row in baseline] == pytest.approx(
        [row.score for row in repartitioned], abs=1e-6
    )


def test_report_ranks_held_out_documents_without_label_leakage(
    spark, data_dir, database, tmp_path
):
    labels = dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())
    report = queries.quality_scores(spark, data_dir).collect()
    assert [row.held_out for row in report] == [
        zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in report
    ]
    assert_same_rows(
        [row[:1] for row in report],
        database.sql("SELECT doc_id FROM documents").fetchall(),
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in report
    )
    held_out_rows = [row for row in report if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.95
    )
    assert (
        brute_force.compute_roc_auc(
            [labels[row.doc_id] for row in held_out_rows],
            [row.score for row in held_out_rows],
        )
        >= 0.95
    )

    flipped_labels = labels | {
        row.doc_id: 1 - labels[row.doc_id] for row in held_out_rows
    }
    create_local_dataframe(
        spark, flipped_labels.items(), "doc_id long, quality int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{data_dir}/documents.parquet").drop("lang").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), report)


def test_handles_edge_case_rows_single_class_and_empty_input(spark):
    long_text = " ".join(prose(1, 400_000))
    edge_cases = [
        (None, 1),
        ("", 1),
        ("no label", None),
        ("another label", 7),
        (long_text, 1),
    ]
    model = train_quality_model(
        make_labelled_df(spark, make_labelled_texts(range(40)) + edge_cases)
    )
    text_with_corrupted_tail = " ".join(
        [
            long_text,
            *(text for text, label in make_labelled_texts(range(40)) if not label),
        ]
    )
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "ba"),
            (3, long_text),
            (3, long_text),
            (4, text_with_corrupted_tail),
        ],
    )
    scored_rows = score_quality(docs, model).drop("text").collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == 6
    assert scores[1] == scores[2]
    assert 0 < scores[4] < scores[3] < 1
    assert (
        score_quality(docs, model, threshold=scores[1])
        .filter("doc_id = 1")
        .first()
        .predicted
        == 1
    )
    assert score_quality(docs.limit(0), model).collect() == []

    blank_docs = docs.filter("doc_id < 3")
    untrained_model = train_quality_model(make_labelled_df(spark, edge_cases[2:4]))
    assert_same_rows(
        score_quality(blank_docs, untrained_model).select("score", "predicted"),
        [(0.5, 1)] * 2,
    )
    negative_only_model = train_quality_model(
        make_labelled_df(spark, [("ba ko", 0), ("li", 0)]), calibration_share=0
    )
    assert_same_rows(
        score_quality(blank_docs, negative_only_model).select("predicted"), [(0,)] * 2
    )
