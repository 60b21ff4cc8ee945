"""Isotonic calibration: fit a non-decreasing, least-squares mapping from scores to risks for each model.

Uses a distributed pool adjacent violators algorithm (PAVA). Adjacent scores whose positive rates violate monotonicity
must share a value and can be pooled in any order. Each task therefore pools one page of consecutive scores, and the
few remaining pools of adjacent pages are merged in later rounds.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from linkgauge.execution import materialize
from linkgauge.functions.chance import valid_probability
from linkgauge.operators.columns import numeric_columns
from linkgauge.operators.joins import lookup_join
from linkgauge.operators.metrics import MODEL, filter_valid_predictions
from linkgauge.operators.ordering import ranked
from linkgauge.schema import PREDICTED_PROBABILITY

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALIBRATED_PROBABILITY = "calibrated_probability"
COUNT_COLUMNS = ("positives", "n_rows")
PAGE_SCORES = 100_000
PAGES_PER_MERGE = 64
# Number of equal-width buckets for the range join. A score is joined only to the segments that overlap its bucket.
SCORE_BUCKETS = 1_024


def fit_calibration(
    predictions: DataFrame, group_cols: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Fit each group's calibration curve on rows with a valid score and label. Return knots as ``score`` and ``risk``."""
    count_aggs = count_if("is_positive").alias("positives"), count("*").alias("n_rows")
    score_counts = materialize(
        filter_valid_predictions(predictions, group_cols)
        .groupBy(*group_cols, col("score").alias("low"))
        .agg(*count_aggs)
    )
    n_scores = score_counts.count()
    pools = ranked(score_counts, ["low"], "page", group_cols, n_scores).select(
        *group_cols, "page", "low", col("low").alias("high"), *COUNT_COLUMNS
    )
    n_pages, page_size = n_scores, PAGE_SCORES
    while n_pages > 1:
        paged = pools.withColumn("page", ceil(col("page") / page_size))
        pools = paged.groupBy(*group_cols, "page").applyInArrow(
            _pool_adjacent_violators, paged.schema
        )
        n_pages = math.ceil(n_pages / page_size)
        page_size = PAGES_PER_MERGE
    endpoints = explode(array_distinct(array("low", "high")))
    return pools.select(
        *group_cols,
        endpoints.alias("score"),
        (col("positives") / col("n_rows")).alias("risk"),
    )


def calibrate(
    predictions: DataFrame, knots: DataFrame, group_cols: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Add ``calibrated_probability`` by interpolating linearly between the group's knots, clamping outside their range.

    The result is null if the score is null, NaN or outside [0, 1], or if the group has no knots.
    """
    score = valid_probability(col(PREDICTED_PROBABILITY))
    bucketed = predictions.withColumn("_cell", floor(score * SCORE_BUCKETS))
    joined = lookup_join(
        bucketed,
        _build_segments(knots, group_cols),
        [*group_cols, "_cell"],
        numeric_columns(predictions),
    )
    start, end, low, high = (
        col("_segment")[name] for name in ("start", "end", "low", "high")
    )
    risk = least(low + (high - low) * ((score - start) / (end - start)), high)
    filtered = joined.filter(start.isNull() | ((start <= score) & (score < end)))
    return filtered.withColumn(CALIBRATED_PROBABILITY, risk).drop("_cell", "_segment")


def _build_segments(knots: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each curve's linear segments, covering all scores, with one row per overlapping bucket (``_cell``)."""

    def make_segment(start: Column, end: Column, low: Column, high: Column) -> Column:
        return struct(
            start.alias("start"), end.alias("end"), low.alias("low"), high.alias("high")
        )

    window = Window.partitionBy(*group_cols).orderBy("score")
    score = col("score")
    risk = col("risk")
    initial_segment = when(
        row_number().over(window) == 1, make_segment(lit(0.0), score, risk, risk)
    )
    next_segment = make_segment(
        score,
        lead(score, 1, 2.0).over(window),
        risk,
        coalesce(lead(risk).over(window), risk),
    )
    segment_pairs = knots.select(
        *group_cols, array(initial_segment, next_segment).alias("pair")
    )
    segments = segment_pairs.select(
        *group_cols, explode(array_compact("pair")).alias("_segment")
    )
    first_bucket, last_bucket = (
        floor(least(f"_segment.{name}", lit(1.0)) * SCORE_BUCKETS)
        for name in ("start", "end")
    )
    return segments.withColumn("_cell", explode(sequence(first_bucket, last_bucket)))


def _pool_adjacent_violators(page: pa.Table) -> pa.Table:
    """Merge neighbouring pools until their rates rise. Rates are compared in whole numbers."""
    page, pools = page.sort_by("low"), []
    for last, (positives, n_rows) in enumerate(
        zip(*(page[name].to_pylist() for name in COUNT_COLUMNS), strict=True)
    ):
        first = last
        while pools and pools[-1][2] * n_rows >= positives * pools[-1][3]:
            first, _, prev_positives, prev_rows = pools.pop()
            positives = positives + prev_positives
            n_rows = n_rows + prev_rows
        pools.append((first, last, positives, n_rows))
    first_indices, last_indices, *totals = map(pa.array, zip(*pools, strict=True))
    merged = {
        "high": page["high"].take(last_indices),
        **dict(zip(COUNT_COLUMNS, totals, strict=True)),
    }
    return pa.table(
        {name: page[name].take(first_indices) for name in page.column_names} | merged
    )
