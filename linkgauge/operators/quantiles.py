"""Compute exact quantiles in two scans, without sorting or shuffling the full table.

Spark's ``percentile`` holds all distinct values of a column in one task. Here the first scan uses a sketch to
bracket each quantile. The second counts each distinct value inside a bracket and collapses everything between
two brackets into a single run, leaving under 1% of the values to be ranked.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, posexplode, when

from linkgauge.operators.ordering import running_sums

SKETCH_ERROR = 0.0005
BRACKET_RANK_MARGIN = 2 * SKETCH_ERROR


def exact_quantiles(
    df: DataFrame, values: Mapping[str, Column], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return the exact quantiles of each named expression. Values to ignore must be null rather than NaN.

    Quantile p is linearly interpolated at position ``p * (n - 1)`` of the sorted values. It is
    ``None`` for a column with no non-null values.
    """
    return _compute_quantiles(df, values, probabilities, _interpolate)


def lower_quantiles(
    df: DataFrame, values: Mapping[str, Column], probabilities: Sequence[Fraction]
) -> dict[str, list[float | None]]:
    """Like :func:`exact_quantiles`, but round each position down, using exact arithmetic, instead of interpolating."""

    def get_lower_value(runs: Sequence[Row], probability: Fraction) -> float:
        return _value_at(runs, math.floor((runs[0].end_total - 1) * probability))

    return _compute_quantiles(df, values, probabilities, get_lower_value)


def _compute_quantiles(
    df: DataFrame,
    values: Mapping[str, Column],
    probabilities: Sequence[float | Fraction],
    quantile_fn: Callable[..., float],
) -> dict[str, list[float | None]]:
    if not values:
        return {}
    numeric_df = df.select(
        *(
            value.cast("double").alias(f"v{index}")
            for index, value in enumerate(values.values())
        )
    )
    bracket_probabilities = [
        min(max(p + sign * BRACKET_RANK_MARGIN, 0.0), 1.0)
        for p in probabilities
        for sign in (-1, 1)
    ]
    unbounded_brackets = [-math.inf, math.inf] * len(probabilities)

    def compute_from_brackets(
        brackets: Sequence[Sequence[float]],
    ) -> dict[str, list[float | None]]:
        named_runs = zip(
            values,
            _collect_quantile_runs(
                numeric_df, brackets, list(map(float, probabilities))
            ),
            strict=True,
        )
        return {
            name: [quantile_fn(runs, p) if runs else None for p in probabilities]
            for name, runs in named_runs
        }

    try:
        return compute_from_brackets(
            [
                bounds or unbounded_brackets
                for bounds in numeric_df.approxQuantile(
                    numeric_df.columns, bracket_probabilities, SKETCH_ERROR
                )
            ]
        )
    except _BracketMissError:
        return compute_from_brackets([unbounded_brackets] * len(values))


def exact_medians(
    df: DataFrame, values: Mapping[str, Column]
) -> dict[str, float | None]:
    return {
        name: quantiles[0]
        for name, quantiles in exact_quantiles(df, values, [0.5]).items()
    }


class _BracketMissError(Exception):
    """Raised when the sketch exceeds its error bound and a required value is collapsed into a run."""


def _collect_quantile_runs(
    numeric_df: DataFrame,
    brackets: Sequence[Sequence[float]],
    probabilities: Sequence[float],
) -> list[list[Row]]:
    """Collect, for each column, the runs that are less than two positions away from a requested quantile."""
    runs_df = running_sums(
        _summarize_runs(numeric_df, brackets),
        ["low"],
        {"end": col("size")},
        ["column_no"],
    )
    start = col("end") - col("size")
    end = col("end")
    last_position = col("end_total") - 1
    is_near_quantile = reduce(
        operator.or_,
        (
            (start < last_position * p + 2) & (end > last_position * p - 1)
            for p in probabilities
        ),
    )
    runs_by_column: list[list[Row]] = [[] for _ in brackets]
    # At most four runs per column and quantile are collected to the driver.
    for run in runs_df.filter(is_near_quantile).collect():
        runs_by_column[run.column_no].append(run)
    return runs_by_column


def _summarize_runs(
    numeric_df: DataFrame, brackets: Sequence[Sequence[float]]
) -> DataFrame:
    """Return the count, min and max of each run: a distinct value inside a bracket, or a gap between brackets."""
    unpivoted_df = numeric_df.select(
        posexplode(array(*numeric_df.columns)).alias("column_no", "value")
    ).dropna()
    value = col("value")
    bounds = [
        get(lit(list(bound)), col("column_no")) for bound in zip(*brackets, strict=True)
    ]
    n_lower_reached = sum((value >= low).cast("int") for low in bounds[0::2])
    n_upper_exceeded = sum((value > high).cast("int") for high in bounds[1::2])
    return (
        unpivoted_df.groupBy(
            "column_no",
            n_upper_exceeded.alias("gap_no"),
            when(n_lower_reached > n_upper_exceeded, value).alias("bracketed"),
        )
        .agg(
            count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .drop("gap_no", "bracketed")
    )


def _interpolate(runs: Sequence[Row], probability: float) -> float:
    position = (runs[0].end_total - 1) * probability
    lower = _value_at(runs, math.floor(position))
    upper = _value_at(runs, math.ceil(position))
    weight = position - math.floor(position)
    return lower if lower == upper else lower * (1 - weight) + upper * weight


def _value_at(runs: Sequence[Row], position: int) -> float:
    run = next(run for run in runs if run.end - run.size <= position < run.end)
    if run.low == run.high or position == run.end - run.size:
        return run.low
    if position == run.end - 1:
        return run.high
    raise _BracketMissError
