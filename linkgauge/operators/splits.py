"""Exact-size splits and folds that are deterministic regardless of input order or partitioning."""

from __future__ import annotations

import math
from bisect import bisect_right
from datetime import date, datetime
from fractions import Fraction
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, floor, inline, lit, struct, when

from linkgauge.config import (
    DEFAULT_COLUMN_ROLES,
    CV_FOLDS,
    HOLDOUT_FRACTION,
    SEED,
    TEST_FRACTION,
    ColumnRoles,
)
from linkgauge.execution import materialize
from linkgauge.functions.chance import draw
from linkgauge.functions.names import col
from linkgauge.functions.times import day_interval, timestamp_ntz_literal
from linkgauge.operators.ordering import MIN_RANGE_ROWS, ranked
from linkgauge.schema import LABEL, DERIVED_FROM, SUBSET

SAMPLE_ROWS = 20_000


def train_row_count(n_rows: int, holdout_fraction: float) -> int:
    """Return ``floor((1 - holdout_fraction) * n_rows)`` using exact arithmetic."""
    return math.floor((1 - Fraction(str(holdout_fraction))) * n_rows)


def expanding_window_bounds(
    n_rows: int, n_folds: int = CV_FOLDS
) -> list[tuple[int, int]]:
    """Return each fold's validation ranks as ``[start, end)``. A fold trains on all ranks below ``start``."""
    fold_size = n_rows // (n_folds + 1)
    return [
        (
            n_rows - (n_folds - fold) * fold_size,
            n_rows - (n_folds - fold - 1) * fold_size,
        )
        for fold in range(n_folds)
        if fold_size
    ]


def time_order(roles: ColumnRoles) -> list[Column]:
    """Return sort keys that order by time with nulls last, then by row id."""
    return [col(roles.time).isNull(), col(roles.time), col(roles.row_id)]


class TimeKey(NamedTuple):
    """A row's chronological sort key: its timestamp and tie-breaker values."""

    time: datetime | None
    ties: tuple[Any, ...]


class TimeSplitter:
    """Split a table at exact chronological ranks without ranking or shuffling the full table.

    Daily row counts identify the day that contains a rank. Only that day's keys are ranked, and the resulting
    key becomes a simple filter predicate. Ties are broken by the row id, or by the columns it was derived from.
    """

    def __init__(self, frame: DataFrame, roles: ColumnRoles = DEFAULT_COLUMN_ROLES):
        self._roles = roles
        source_cols = frame.schema[roles.row_id].metadata.get(DERIVED_FROM)
        self._ties = (
            source_cols
            if source_cols and set(source_cols) <= set(frame.columns)
            else [roles.row_id]
        )
        self._keys = frame.select(col(roles.time), *map(col, self._ties))
        daily_counts = (
            self._keys.groupBy(col(roles.time).cast("date")).count().collect()
        )
        self._days = sorted(
            map(tuple, daily_counts),
            key=lambda day: (day[0] is None, day[0] or date.min),
        )
        self._starts = list(accumulate((count for _, count in self._days), initial=0))
        self.n_rows: int = self._starts[-1]

    def key_at(self, rank: int) -> TimeKey:
        """Return the sort key of the row at the given 0-based rank."""
        day_index = bisect_right(self._starts, rank) - 1
        day, n_day_rows = self._days[day_index]
        time = col(self._roles.time)
        day_filter = (
            time.isNull()
            if day is None
            else (time >= timestamp_ntz_literal(day))
            & (time < timestamp_ntz_literal(day) + day_interval(1))
        )
        # Ranking a large day scans it several times, so materialize its keys first.
        keys_df = (
            materialize(self._keys.filter(day_filter))
            if n_day_rows > MIN_RANGE_ROWS
            else self._keys.filter(day_filter)
        )
        ranked_df = ranked(
            keys_df, [self._roles.time, *self._ties], "_place", n_rows=n_day_rows
        )
        [row] = ranked_df.filter(
            F.col("_place") == rank - self._starts[day_index] + 1
        ).collect()
        return TimeKey(row[0], row[1 : len(self._ties) + 1])

    def first(self, count: int) -> Column:
        """Return a predicate that matches exactly the first ``count`` rows."""
        if count >= self.n_rows:
            return lit(True)
        return self.before(self.key_at(count))

    def before(self, key: TimeKey) -> Column:
        """Return a predicate that matches the rows sorting before ``key``."""
        time = col(self._roles.time)
        has_earlier_id = lit(False)
        for name, value in reversed(list(zip(self._ties, key.ties, strict=True))):
            has_earlier_id = (col(name) < lit(value)) | (
                (col(name) == lit(value)) & has_earlier_id
            )
        if key.time is None:
            return time.isNotNull() | has_earlier_id
        cutoff = timestamp_ntz_literal(key.time)
        return time.isNotNull() & (
            (time < cutoff) | ((time == cutoff) & has_earlier_id)
        )


def train_test_split(
    frame: DataFrame,
    test_fraction: float = TEST_FRACTION,
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Add ``subset``: ``test`` for the latest ``test_fraction`` of rows and ``train`` for the rest."""
    splitter = TimeSplitter(frame, roles)
    is_train = splitter.first(train_row_count(splitter.n_rows, test_fraction))
    return frame.withColumn(SUBSET, when(is_train, "train").otherwise("test"))


def rank_in_time(
    frame: DataFrame, n_rows: int, roles: ColumnRoles = DEFAULT_COLUMN_ROLES
) -> DataFrame:
    """Add ``time_rank``, a consecutive 0-based row number in chronological order."""
    ranked_df = ranked(frame, time_order(roles), "time_rank", n_rows=n_rows)
    return ranked_df.withColumn("time_rank", F.col("time_rank") - 1).drop(
        "time_rank_total"
    )


def fit_valid_test_split(
    frame: DataFrame,
    test_fraction: float = TEST_FRACTION,
    holdout_fraction: float = HOLDOUT_FRACTION,
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Add ``time_rank`` and ``subset``, holding out the latest training rows as ``valid``."""
    n_rows = frame.count()
    n_train = train_row_count(n_rows, test_fraction)
    rank = F.col("time_rank")
    subset = (
        when(rank < train_row_count(n_train, holdout_fraction), "fit")
        .when(rank < n_train, "valid")
        .otherwise("test")
    )
    return rank_in_time(frame, n_rows, roles).withColumn(SUBSET, subset)


def expanding_window_folds(
    frame: DataFrame, n_folds: int = CV_FOLDS, roles: ColumnRoles = DEFAULT_COLUMN_ROLES
) -> DataFrame:
    """Return each input row once per ``fold`` that uses it, with ``subset`` set to ``train`` or ``valid``."""
    n_rows = frame.count()
    fold_bounds = [
        struct(*map(lit, (fold, *bounds)))
        for fold, bounds in enumerate(expanding_window_bounds(n_rows, n_folds))
    ]
    rank = F.col("time_rank")
    return (
        rank_in_time(frame, n_rows, roles)
        .select(
            "*",
            inline(
                array(*fold_bounds).cast(
                    "array<struct<fold: int, _start: bigint, _end: bigint>>"
                )
            ),
        )
        .filter(rank < F.col("_end"))
        .withColumn(SUBSET, when(rank < F.col("_start"), "train").otherwise("valid"))
        .drop("time_rank", "_start", "_end")
    )


def stratified_holdout(
    labelled_df: DataFrame,
    holdout_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Add ``subset``: ``valid`` for a random ``holdout_fraction`` of each label, rounded to the nearest row, else ``fit``."""
    is_holdout = F.col("_turn") <= floor(F.col("_turn_total") * holdout_fraction + 0.5)
    shuffled_df = _shuffle_within_labels(labelled_df, f"holdout-{seed}", roles)
    return shuffled_df.withColumn(
        SUBSET, when(is_holdout, "valid").otherwise("fit")
    ).drop("_turn", "_turn_total")


def stratified_folds(
    labelled_df: DataFrame,
    n_folds: int = CV_FOLDS,
    seed: int = SEED,
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Add ``fold``, assigning each label's rows to folds round-robin in random order."""
    shuffled_df = _shuffle_within_labels(labelled_df, f"folds-{seed}", roles)
    return shuffled_df.withColumn(
        "fold", ((F.col("_turn") - 1) % n_folds).cast("int")
    ).drop("_turn", "_turn_total")


def _shuffle_within_labels(
    labelled_df: DataFrame, seed: str, roles: ColumnRoles
) -> DataFrame:
    return ranked(
        labelled_df, [draw(col(roles.row_id), seed), roles.row_id], "_turn", [LABEL]
    )


def bounded_sample(
    frame: DataFrame,
    size: int = SAMPLE_ROWS,
    seed: int = SEED,
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer, numbered in ``sample_no``.

    The sample consists of the rows with the lowest random keys. A threshold on the key filters out nearly all
    other rows during the scan, and is doubled in the rare case that too few rows pass.
    """
    random_key = draw(col(roles.row_id), seed)
    threshold = (size + 6 * math.sqrt(size) + 10) / max(frame.count(), 1)
    while True:
        candidates_df = materialize(frame.filter(random_key < threshold))
        n_candidates = candidates_df.count()
        if n_candidates >= size or threshold >= 1:
            break
        threshold *= 2
    ranked_df = ranked(
        candidates_df, [random_key, roles.row_id], "sample_no", n_rows=n_candidates
    )
    sample_df = ranked_df.filter(F.col("sample_no") <= size).drop("sample_no_total")
    return sample_df.withColumn("sample_no", F.col("sample_no").cast("int"))
