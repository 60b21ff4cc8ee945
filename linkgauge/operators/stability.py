"""Measure feature drift between newly loaded traffic and a model's training data.

The metric is the population stability index (PSI). As a rule of thumb, a PSI above 0.25 calls for retraining.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    greatest,
    lit,
    log,
    when,
    zeroifnull,
)

from linkgauge.config import MIN_CATEGORY_ROWS
from linkgauge.execution import materialize
from linkgauge.functions.missing import usable_text
from linkgauge.functions.names import col
from linkgauge.functions.times import month_start
from linkgauge.operators.quantiles import lower_quantiles
from linkgauge.operators.statistics import (
    COLUMN_NAME,
    finite_values,
    unpivot_values,
    text_values,
)

BINS = 10
# Values within this tolerance above a bin edge count as on the edge, so parsing noise cannot push them into the next bin.
EDGE_TOLERANCE = 1e-7
MIN_SHARE = 1e-4


def population_stability(
    baseline_df: DataFrame,
    incoming_df: DataFrame,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    time_col: str,
    min_category_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Return the row, missing and unseen-category counts and the ``psi`` per feature and month of ``incoming_df``.

    Numeric features are binned by baseline deciles. Each category with at least ``min_category_rows`` baseline rows
    gets its own bin, all other categories share one, and missing values share another. Both tables are
    pre-aggregated by value, so no join has a hot key. An empty baseline yields no rows.
    """
    n_baseline = baseline_df.count()
    value = F.col("value")
    count = F.col("count")
    features = _decile_bins(baseline_df, numeric_cols) | text_values(text_cols)
    has_own_bin = value.isNull() | F.col(COLUMN_NAME).isin(list(numeric_cols))

    def assign_bin(baseline_count: Column) -> Column:
        """Map missing values to an empty string and rare ones to a space. Neither sentinel can be a valid value."""
        return when(
            has_own_bin | (baseline_count >= min_category_rows),
            coalesce(value, lit("")),
        ).otherwise(" ")

    with_month_df = incoming_df.withColumn("month_start", month_start(col(time_col)))
    baseline_counts_df = materialize(_count_values(baseline_df, features, []))
    expected_df = baseline_counts_df.groupBy(
        COLUMN_NAME, assign_bin(count).alias("bin")
    ).agg((F.sum(count) / max(n_baseline, 1)).alias("q"))
    actual_df = (
        _count_values(with_month_df, features, ["month_start"])
        .join(
            baseline_counts_df.withColumnRenamed("count", "n_seen").dropna(),
            [COLUMN_NAME, "value"],
            "left",
        )
        .groupBy(COLUMN_NAME, "month_start", assign_bin(F.col("n_seen")).alias("bin"))
        .agg(
            F.sum(count).alias("count"),
            F.sum(when(~has_own_bin & F.col("n_seen").isNull(), count)).alias(
                "n_unseen"
            ),
        )
    )
    monthly_counts_df = with_month_df.groupBy("month_start").agg(
        F.count("*").alias("n_month")
    )
    # Start each month from the PSI it would have if every bin were empty, then correct the term of each observed bin.
    expected_share, zero = F.col("q"), lit(0.0)
    empty_psi_df = expected_df.groupBy(COLUMN_NAME).agg(
        F.sum(_psi_term(zero, expected_share)).alias("without_rows")
    )
    psi = F.max("without_rows") + F.sum(
        _psi_term(count / F.col("n_month"), expected_share)
        - _psi_term(zero, expected_share)
    )
    # Both broadcast tables are small: one row per month and one row per feature, respectively.
    return (
        actual_df.join(expected_df, [COLUMN_NAME, "bin"], "left")
        .join(broadcast(monthly_counts_df), "month_start")
        .join(broadcast(empty_psi_df), COLUMN_NAME)
        .groupBy(COLUMN_NAME, "month_start")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(F.col("bin") == "", count).otherwise(0)).alias("n_missing"),
            zeroifnull(F.sum("n_unseen")).alias("n_unseen"),
            greatest(psi, zero).alias("psi"),
        )
    )


def _decile_bins(
    baseline_df: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, Column]:
    """Return each numeric feature's bin index as a string: the number of baseline decile edges a finite value exceeds."""
    values = finite_values(numeric_cols)
    edges = lower_quantiles(
        baseline_df, values, [Fraction(step, BINS) for step in range(1, BINS)]
    )

    def get_bin_index(name: str) -> Column:
        exceeds_edge = (
            (values[name] - edge > EDGE_TOLERANCE).cast("int")
            for edge in edges[name]
            if edge is not None
        )
        return when(values[name].isNotNull(), sum(exceeds_edge, lit(0)))

    return {name: get_bin_index(name).cast("string") for name in numeric_cols}


def _count_values(
    df: DataFrame, features: Mapping[str, Column], group_by: Sequence[str]
) -> DataFrame:
    """Return the ``count`` of each feature value. Invalid values become null but keep one row per original value."""
    counts_df = (
        unpivot_values(df, features, group_by)
        .groupBy(*group_by, COLUMN_NAME, "value")
        .count()
    )
    return counts_df.withColumn("value", usable_text(F.col("value")))


def _psi_term(actual: Column, expected: Column) -> Column:
    p, q = (greatest(share, lit(MIN_SHARE)) for share in (actual, expected))
    return (p - q) * log(p / q)
