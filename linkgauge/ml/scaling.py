"""Impute and standardise numeric features using training set statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, count, lit

from linkgauge.execution import run_concurrently
from linkgauge.functions.missing import finite
from linkgauge.operators.quantiles import exact_medians
from linkgauge.operators.statistics import (
    finite_values,
    moment_aggregates,
    aggregate_per_column,
)


class ScalerStats(NamedTuple):
    """A column's exact median, and its mean and population standard deviation after median imputation.

    MLlib's ``Imputer`` only approximates the median, and its ``StandardScaler`` uses the sample standard deviation.
    """

    median: float | None
    mean: float = 0.0
    deviation: float = 1.0

    def apply(self, value: Column) -> Column:
        """Impute and standardise ``value``. The result is always finite, and 0 if no training value was finite."""
        if self.median is None:
            return lit(0.0)
        standardized = (
            coalesce(finite(value), lit(self.median)) - self.mean
        ) / self.deviation
        return coalesce(finite(standardized), lit(0.0))


def fit_scaler_stats(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, ScalerStats]:
    values = finite_values(columns)
    summary_df = aggregate_per_column(
        train_df,
        values,
        lambda value: {**moment_aggregates(value), "n_rows": count("*")},
    )
    medians, rows = run_concurrently(
        train_df.sparkSession,
        [lambda: exact_medians(train_df, values), summary_df.collect],
    )
    return {
        row.column_name: _stats_after_imputation(row, medians[row.column_name])
        for row in rows
    }


def _stats_after_imputation(observed: Row, median: float | None) -> ScalerStats:
    """Combine the moments of the observed and imputed values analytically to avoid another scan."""
    if median is None:
        return ScalerStats(None)
    if observed.min_value == observed.max_value:
        return ScalerStats(median, median)
    imputed_fraction = 1 - observed.n_values / observed.n_rows
    delta = median - observed.mean
    within_variance = (
        observed.std * observed.std * (observed.n_values - 1) / observed.n_rows
    )
    between_variance = imputed_fraction * (1 - imputed_fraction) * delta * delta
    return ScalerStats(
        median,
        observed.mean + imputed_fraction * delta,
        math.sqrt(within_variance + between_variance) or 1.0,
    )
