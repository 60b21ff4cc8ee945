"""Classify document quality with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented by its distinct word and byte n-grams, hashed into a fixed number of features. Each binary
feature is scaled by its log-count ratio between the two classes, and a linear model with hinge loss is fitted by dual
coordinate descent (Hsieh et al., 2008). There is no sampling: the examples are hash-partitioned into task-sized blocks,
one model is fitted per block, and the parameters are averaged. A held-out set calibrates margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, pmod, xxhash64

from linkgauge.execution import scratch_scope
from linkgauge.functions.chance import apply_threshold, draw
from linkgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    positions_within_segments,
    find_runs,
    mix64,
    hash_word_windows,
)
from linkgauge.llm.tasks import (
    Columns,
    count_shards,
    map_groups,
    map_partitions,
    map_values,
    store,
)

# The model stores one ratio and one weight per feature: 8 MiB in total, regardless of the training set size.
FEATURE_BITS = 20
N_FEATURES = 2**FEATURE_BITS
MAX_WORD_NGRAM = 3

# Coordinate descent has converged once no dual variable's projected gradient exceeds this.
TOLERANCE = 0.01
MAX_EPOCHS = 1_000
EPOCHS_PER_FULL_PASS = 10
# Prior slope and intercept mapping margins to log-odds; used unchanged when the calibration set is empty.
CALIBRATION_PRIOR = (3.0, 0.0)
CALIBRATION_STEPS = 500
MARGIN_STEPS = 64


class QualityModel(NamedTuple):
    """NBSVM parameters. A text's margin is ``bias`` plus the dot product of ``weights`` and its L2-normalized ``ratios``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    curve: tuple[float, float] = CALIBRATION_PRIOR


def train_quality_model(
    examples: DataFrame,
    smoothing: float = 1.0,
    cost: float = 1.0,
    calibration_share: float = 0.1,
) -> QualityModel:
    """Train on the full ``text`` of every row whose ``label`` is 0 or 1. Other rows and columns are ignored.

    Null text is treated as empty, and duplicate rows all count, even if their labels conflict. ``smoothing`` is added
    to the n-gram counts, and ``cost`` weights the hinge loss. A ``calibration_share`` fraction of the distinct texts is
    held out for calibration. Single-class input gives a model that favours that class, and empty input gives one that
    scores every text 0.5.
    """
    spark = examples.sparkSession
    labelled = examples.select(coalesce("text", lit("")).alias("text"), "label").filter(
        col("label").isin(0, 1)
    )
    with scratch_scope(spark):
        example_counts = store(
            labelled.groupBy("text", col("label").cast("long").alias("label")).count()
        )
        is_held_out = draw(col("text"), "calibration") < calibration_share
        train_df = example_counts.filter(~is_held_out)
        ratios = _log_count_ratios(train_df, smoothing)
        model = QualityModel(
            ratios,
            *_fit_averaged_svm(train_df, spark.sparkContext.broadcast(ratios), cost),
        )
        return model._replace(
            curve=_fit_platt_scaling(example_counts.filter(is_held_out), model)
        )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 at or above ``threshold`` and 0 otherwise.

    The score depends only on the full, untruncated ``text``, so identical texts score the same. Null text is treated as
    empty and scored by the bias alone. All rows are kept, empty input gives empty output, and existing columns with
    either name are replaced. Texts of a few hundred thousand words activate most of the hashed features, which makes
    their scores uninformative; split such texts first.
    """
    slope, intercept = model.curve
    scored = docs.withColumn(
        "score",
        1 / (1 + exp(-slope * margin_column(docs.sparkSession, model) - intercept)),
    )
    return scored.withColumn("predicted", apply_threshold(col("score"), threshold))


def margin_column(spark: SparkSession, model: QualityModel) -> Column:
    """Return the signed distance of ``text`` from the decision boundary, scaled so support vectors lie at 1 and -1."""
    broadcast_params = spark.sparkContext.broadcast((model.ratios, model.weights))
    bias = model.bias

    def compute_margins(texts: pa.Array) -> pa.Array:
        ratios, weights = broadcast_params.value
        rows, features, values = _extract_scaled_features(texts, ratios)
        return pa.array(
            np.bincount(rows, values * weights.take(features), len(texts)) + bias
        )

    return map_values(compute_margins, "double", col("text"))


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row, feature) pairs for byte trigrams and n-grams of up to ``MAX_WORD_NGRAM`` words.

    A consecutively repeated word is replaced by its repeat index, so repetition gives the same features for any word.
    """
    texts = texts.fill_null("")
    # The keys of a typical batch fit in 32 bits, which makes sorting twice as fast.
    row_keys = (np.arange(len(texts)) * N_FEATURES).astype(
        np.min_scalar_type((len(texts) + 1) * N_FEATURES)
    )
    text_bytes = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    keys = [
        _ngram_feature_keys(
            np.repeat(row_keys, pc.binary_length(texts).to_numpy()), text_bytes, 3
        )
    ]

    rows, _, hashes = hash_word_windows(texts, 1)
    repeat_indices = positions_within_segments(find_runs(rows, hashes)[1])
    word_hashes = mix64(
        np.where(repeat_indices > 0, repeat_indices, hashes).view(np.uint64)
    )
    keys = np.concatenate(
        keys
        + [
            _ngram_feature_keys(row_keys[rows], word_hashes, n)
            for n in range(1, MAX_WORD_NGRAM + 1)
        ]
    )
    keys.sort()
    keys = np.append(keys[:1], keys[1:][keys[1:] != keys[:-1]])
    return (keys >> FEATURE_BITS).astype(np.int64), (keys & N_FEATURES - 1).astype(
        np.int64
    )


def fit_linear_svm(
    starts: np.ndarray, features: np.ndarray, values: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the weights that minimize half the squared L2 norm plus the hinge losses weighted by ``costs``.

    The ``features`` and ``values`` of example i begin at ``starts[i]``, with the values already multiplied by the label
    sign. Each step optimizes one example's dual variable between 0 and its cost. Examples that stay at a bound are
    skipped in most epochs (shrinking), and convergence is only accepted after a full pass.
    """
    weights = np.zeros(features.max() + 1)
    duals = np.zeros(len(starts))
    examples = list(
        zip(np.split(features, starts[1:]), np.split(values, starts[1:]), strict=True)
    )
    squared_norms = np.add.reduceat(values**2, starts)
    rng = np.random.default_rng(0)
    all_indices = active = list(range(len(examples)))
    for epoch in range(1, MAX_EPOCHS + 1):
        max_gradient, updated = 0.0, []
        for i in rng.permutation(active).tolist():
            feature_ids, feature_values = examples[i]
            feature_weights = weights.take(feature_ids)
            gradient = np.einsum("i,i", feature_weights, feature_values) - 1
            if (
                step := min(max(duals[i] - gradient / squared_norms[i], 0), costs[i])
                - duals[i]
            ):
                weights[feature_ids] = feature_weights + step * feature_values
                duals[i] += step
                max_gradient = max(max_gradient, abs(gradient))
                updated.append(i)
        if max_gradient <= TOLERANCE and active is all_indices:
            break
        active = (
            updated
            if max_gradient > TOLERANCE and epoch % EPOCHS_PER_FULL_PASS
            else all_indices
        )
    return weights


def _ngram_feature_keys(
    row_keys: np.ndarray, symbols: np.ndarray, n: int
) -> np.ndarray:
    """Return the row key plus the hashed feature index for every ``n`` consecutive symbols within a row."""
    hashes = np.full(max(len(symbols) - n + 1, 0), n, np.uint64)
    for offset in range(n):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    hashes >>= np.uint64(64 - FEATURE_BITS)
    start_keys = row_keys[: len(hashes)]
    return (start_keys + hashes.astype(start_keys.dtype))[
        start_keys == row_keys[n - 1 :]
    ]


def _extract_scaled_features(
    texts: pa.Array, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, features = extract_ngram_features(texts)
    values, (starts, sizes) = ratios.take(features).astype(float), find_runs(rows)
    norms = np.sqrt(np.add.reduceat(values**2, starts))
    values /= np.repeat(np.where(norms > 0, norms, 1), sizes)
    return rows, features, values


def _log_count_ratios(examples: DataFrame, smoothing: float) -> np.ndarray:
    """Compute log-count ratios, smoothing each class in proportion to its size so that unseen n-grams are neutral."""
    counts = _sum_to_dense_vector(
        map_partitions(examples, _count_features, "place long, amount double"),
        2 * N_FEATURES,
    ).reshape(2, -1)
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + smoothing / totals.min()
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(2 * N_FEATURES)
    for batch in batches:
        rows, features = extract_ngram_features(batch["text"])
        indices = batch["label"].to_numpy()[rows] * N_FEATURES + features
        counts += np.bincount(indices, batch["count"].to_numpy()[rows], len(counts))
    yield np.flatnonzero(counts), counts[counts != 0]


def _fit_averaged_svm(
    examples: DataFrame, ratios: Broadcast, cost: float
) -> tuple[np.ndarray, float]:
    """Fit one SVM per block and return the average weights and bias, weighted by block size."""
    partitioned = examples.withColumn(
        "block", pmod(xxhash64("text"), lit(count_shards(examples)))
    )
    block_params = map_groups(
        partitioned,
        ["block"],
        partial(_fit_block, ratios=ratios, cost=cost),
        "place long, amount double",
    )
    sums = _sum_to_dense_vector(block_params, N_FEATURES + 2)
    means = sums[:-1] / max(sums[-1], 1)
    return means[:-1].astype(np.float32), float(means[-1])


def _fit_block(block: pa.Table, ratios: Broadcast, cost: float) -> Columns:
    """Return the sparse vector ``[*weights, bias, 1]`` times the block size. The bias is fitted as a constant feature."""
    block = block.sort_by([("text", "ascending"), ("label", "ascending")])
    rows, features, values = _extract_scaled_features(
        block["text"].combine_chunks(), ratios.value
    )
    row_indices = np.arange(len(block))
    signs = 2 * block["label"].to_numpy() - 1
    starts = np.searchsorted(rows, row_indices)
    features = np.insert(features, starts, N_FEATURES)
    values = np.insert(values * signs[rows], starts, signs)
    solution = np.append(
        fit_linear_svm(
            starts + row_indices, features, values, cost * block["count"].to_numpy()
        ),
        1,
    )
    return np.flatnonzero(solution), len(block) * solution[solution != 0]


def _sum_to_dense_vector(entries: DataFrame, size: int) -> np.ndarray:
    """Sum ``amount`` by ``place`` and collect the result as a dense vector indexed by ``place``."""
    sums = entries.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    vector = np.zeros(size)
    vector[sums["place"].to_numpy()] = sums["amount"].to_numpy()
    return vector


def _fit_platt_scaling(examples: DataFrame, model: QualityModel) -> tuple[float, float]:
    """Fit a logistic regression of the labels on binned margins, with a Gaussian prior at ``CALIBRATION_PRIOR``."""
    binned_margin = (
        F.round(margin_column(examples.sparkSession, model) * MARGIN_STEPS)
        / MARGIN_STEPS
    )
    histogram = (
        examples.select(binned_margin.alias("margin"), "label", "count")
        .groupBy("margin", "label")
        .sum("count")
    )
    margin, label, count = (column.to_numpy() for column in histogram.toArrow().columns)
    inputs = np.array([margin, np.ones_like(margin)])
    coefficients = np.array(CALIBRATION_PRIOR)
    # An upper bound on the Hessian of the loss, which guarantees that every step improves the fit.
    hessian_bound = inputs * count @ inputs.T / 4 + np.eye(2)
    for _ in range(CALIBRATION_STEPS):
        probabilities = (1 + np.tanh(coefficients @ inputs / 2)) / 2
        coefficients += np.linalg.solve(
            hessian_bound,
            inputs @ (count * (label - probabilities))
            + CALIBRATION_PRIOR
            - coefficients,
        )
    return float(coefficients[0]), float(coefficients[1])
