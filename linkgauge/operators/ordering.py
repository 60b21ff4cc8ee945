"""Ranks and running aggregates that scale to groups of any size.

A standard window sends an entire group to one task. This module instead range-partitions rows by group and sort
key into ranges of roughly equal size. Each range is windowed independently, then joined to a small table of
offsets from the other ranges. A row's range depends only on its key, so task retries are deterministic.

``order_by`` sorts ascending with nulls first and should be unique within a group. The input is read three
times, so it is materialized unless the caller passes ``n_rows`` to indicate that it is cheap to rescan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    count,
    explode,
    floor,
    from_json,
    get,
    greatest,
    lead,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from linkgauge.execution import materialize, get_shuffle_partitions
from linkgauge.functions.chance import draw
from linkgauge.functions.names import col
from linkgauge.operators.columns import select_columns
from linkgauge.operators.joins import left_join

MIN_RANGE_ROWS = 2_000
RANGES_PER_PARTITION = 16
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 16

_RANGE_ID = "_range"


def ranked(
    frame: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    group_by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group as ``name`` and the group size as ``<name>_total``."""
    return running_sums(frame, order_by, {name: lit(1)}, group_by, n_rows)


def running_sums(
    frame: DataFrame,
    order_by: Sequence[str | Column],
    amounts: Mapping[str, Column],
    group_by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Add each amount's running sum, including the current row, and its group total as ``<name>_total``."""
    return _running_aggregate(
        frame,
        order_by,
        amounts,
        group_by,
        n_rows,
        F.sum,
        lambda local_sum, offset: local_sum + zeroifnull(offset),
    )


def running_maxima(
    frame: DataFrame,
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
    group_by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Add each value's running maximum, including the current row, and its group maximum as ``<name>_total``."""
    return _running_aggregate(
        frame, order_by, values, group_by, n_rows, F.max, greatest
    )


def keep_last(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``. Each task shuffles only one row per key."""
    non_key_cols = [name for name in frame.columns if name not in keys]
    last_row = max_by(struct(*map(col, non_key_cols)), struct(*map(col, order_by)))
    return select_columns(
        frame.groupBy(*map(col, keys))
        .agg(last_row.alias("_last"))
        .select("*", "_last.*"),
        frame.columns,
    )


def with_lead(
    frame: DataFrame,
    row_number_col: str,
    values: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``values`` from the next row in the group. ``row_number_col`` must hold consecutive row numbers.

    Rows are windowed in fixed-size pages, and the first row of each page is duplicated into the previous page.
    """
    page = floor(col(row_number_col) / MIN_RANGE_ROWS)
    pages = sequence(floor((col(row_number_col) - 1) / MIN_RANGE_ROWS), page)
    window = Window.partitionBy(*map(col, group_by), "_page").orderBy(
        col(row_number_col)
    )
    return (
        frame.withColumn("_page", explode(pages))
        .withColumns({name: lead(value).over(window) for name, value in values.items()})
        .filter(F.col("_page") == page)
        .drop("_page")
    )


def _running_aggregate(
    frame: DataFrame,
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
    group_by: Sequence[str],
    n_rows: int | None,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    if n_rows is None:
        frame = materialize(frame)
        n_rows = frame.count()
    group_cols = [col(name) for name in group_by]
    order_cols = [col(key) if isinstance(key, str) else key for key in order_by]
    target_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(frame.sparkSession)
    n_ranges = min(math.ceil(n_rows / MIN_RANGE_ROWS), target_ranges, MAX_RANGES)
    ranged_df = frame.withColumn(
        _RANGE_ID,
        _range_partition_id(frame, [*group_cols, *order_cols], n_rows, n_ranges),
    )

    range_window = Window.partitionBy(*group_cols, _RANGE_ID).orderBy(*order_cols)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_agg_df = ranged_df.withColumns(
        {name: aggregate(value).over(running_window) for name, value in values.items()}
        | {
            f"{name}_total": aggregate(value).over(full_window)
            for name, value in values.items()
        }
    )
    if n_ranges <= 1:
        return local_agg_df.drop(_RANGE_ID)

    with_offsets_df = left_join(
        local_agg_df,
        broadcast(_compute_range_offsets(ranged_df, group_cols, values, aggregate)),
        [*group_by, _RANGE_ID],
    )
    result_df = with_offsets_df.withColumns(
        {name: combine(col(name), col(f"_before_{name}")) for name in values}
        | {
            f"{name}_total": coalesce(col(f"_group_{name}"), col(f"{name}_total"))
            for name in values
        }
    )
    return select_columns(
        result_df, [name for name in local_agg_df.columns if name != _RANGE_ID]
    )


def _compute_range_offsets(
    ranged_df: DataFrame,
    group_cols: Sequence[Column],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    """Return the aggregate of all preceding ranges and the group total, for groups that span multiple ranges.

    At most one group crosses each boundary, so the result has fewer than ``2 * MAX_RANGES`` rows for any number of groups.
    """
    range_totals_df = ranged_df.groupBy(*group_cols, _RANGE_ID).agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    group_window = Window.partitionBy(*group_cols).orderBy(_RANGE_ID)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = range_totals_df.select(
        *group_cols,
        _RANGE_ID,
        count("*").over(full_window).alias("_n_ranges"),
        *(
            aggregate(col(name)).over(preceding_window).alias(f"_before_{name}")
            for name in values
        ),
        *(
            aggregate(col(name)).over(full_window).alias(f"_group_{name}")
            for name in values
        ),
    )
    return offsets_df.filter(F.col("_n_ranges") > 1).drop("_n_ranges")


def _range_partition_id(
    frame: DataFrame, keys: Sequence[Column], n_rows: int, n_ranges: int
) -> Column:
    """Count the range boundaries at or below the row's key. Boundaries are sampled, which affects only load balance."""
    if n_ranges <= 1:
        return lit(0)
    key = struct(*(part.alias(f"part_{index}") for index, part in enumerate(keys)))
    sample_df = frame.select(key.alias("key")).filter(
        draw(F.col("key"), "ranges") < SAMPLES_PER_RANGE * n_ranges / n_rows
    )
    # The sample holds about SAMPLES_PER_RANGE keys per range, regardless of table size.
    boundary_keys = F.filter(
        sort_array(collect_set("key")),
        lambda _, index: (index + 1) % SAMPLES_PER_RANGE == 0,
    )
    boundaries_json = sample_df.agg(
        to_json(F.slice(boundary_keys, 1, n_ranges - 1))
    ).first()[0]
    # One JSON literal is far cheaper to plan than thousands of literals. Catalyst constant-folds it to an array.
    boundaries = sort_array(
        from_json(lit(boundaries_json), ArrayType(sample_df.schema["key"].dataType))
    )

    def binary_search_step(position: Column, stride: Column) -> Column:
        return when(
            get(boundaries, position + stride - 1) <= key, position + stride
        ).otherwise(position)

    strides = [2**power for power in reversed(range((n_ranges - 1).bit_length()))]
    return F.aggregate(lit(strides), lit(0), binary_search_step)
