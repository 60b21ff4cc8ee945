"""Column expressions for deterministic sampling and probability thresholding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from linkgauge.config import check_decision_threshold


def draw(key: Column, seed: int | str) -> Column:
    """Hash the key and seed to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is deterministic regardless of partitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(str(seed)), key), 11) / float(2**53)


def valid_probability(score: Column) -> Column:
    """Return ``score``, or null if it is NaN or outside [0, 1]."""
    return when(score.between(0.0, 1.0), score)


def apply_threshold(probability: Column, threshold: float) -> Column:
    """Return 1 if ``probability`` is at or above ``threshold``, 0 if it is below, and null if it is null."""
    check_decision_threshold(threshold)
    return (probability >= threshold).cast("int")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
