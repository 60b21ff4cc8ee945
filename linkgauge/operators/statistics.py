"""Compute statistics for many columns at once. The number of Spark jobs does not grow with the number of columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    stack,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from linkgauge.execution import create_local_dataframe
from linkgauge.functions.missing import finite
from linkgauge.functions.names import col

COLUMN_NAME = "column_name"

# 2^14 HyperLogLog registers give a standard error below 1%, and small counts are nearly exact.
DISTINCT_SKETCH_BITS = 14
# Even with a million scan tasks, no task merges more than about a thousand sketches per column.
MERGE_GROUPS = 1_024
MERGE_GROUP = "_merge_group"

Statistics = Callable[[Column], Mapping[str, Column]]


def finite_values(columns: Iterable[str]) -> dict[str, Column]:
    return {name: finite(col(name)) for name in columns}


def text_values(columns: Iterable[str]) -> dict[str, Column]:
    return {name: col(name).cast("string") for name in columns}


def aggregate_per_column(
    df: DataFrame,
    values: Mapping[str, Column],
    statistics: Statistics,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row of ``statistics`` per named expression and group, using a single aggregation over the wide table."""
    if not values:
        return aggregate_per_column(
            df, {"": lit(None).cast("double")}, statistics, group_by
        ).limit(0)
    stats_structs = [
        struct(
            lit(name).alias(COLUMN_NAME),
            *(
                agg_expr.alias(stat_name)
                for stat_name, agg_expr in statistics(value).items()
            ),
        )
        for name, value in values.items()
    ]
    return (
        df.groupBy(*group_by)
        .agg(array(*stats_structs).alias("_rows"))
        .select(*group_by, inline("_rows"))
    )


def unpivot_values(
    df: DataFrame, values: Mapping[str, Column], id_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot the named expressions into ``column_name`` and ``value`` rows. All expressions must share one type."""
    if not values:
        return unpivot_values(df, {"": lit(None).cast("string")}, id_cols).limit(0)
    stack_args = [arg for name, value in values.items() for arg in (lit(name), value)]
    return df.select(
        *id_cols, stack(lit(len(values)), *stack_args).alias(COLUMN_NAME, "value")
    )


def moment_aggregates(value: Column) -> dict[str, Column]:
    """Return count, mean, sample standard deviation, min and max aggregates. ``std`` is exactly 0 for identical values."""
    count = F.count(value)
    min_value = F.min(value)
    max_value = F.max(value)
    return {
        "n_values": count,
        "mean": when(min_value == max_value, min_value).otherwise(avg(value)),
        "std": when(min_value < max_value, stddev_samp(value)).when(count > 1, 0.0),
        "min_value": min_value,
        "max_value": max_value,
    }


def with_merge_group(df: DataFrame) -> DataFrame:
    """Add the ``MERGE_GROUP`` key, used to merge per-task sketches in two stages instead of in a single task."""
    return df.withColumn(MERGE_GROUP, spark_partition_id() % MERGE_GROUPS)


def estimate_distinct(
    df: DataFrame,
    columns: Sequence[str],
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each column's ``n_rows``, non-null count ``n_values`` and approximate distinct count ``n_distinct``.

    The same scan computes ``n_marked``, the number of rows matching the column's entry in ``conditions``. Columns
    that appear only in ``conditions`` are not sketched.
    """
    conditions = conditions or {}
    names = list(dict.fromkeys([*columns, *conditions]))
    # Pre-hashing runs in generated code and lets the sketch count empty strings.
    hashes = {
        name: when(col(name).isNotNull(), xxhash64(col(name))) for name in columns
    }
    hashed_df = df.select(
        *(
            hashes.get(name, lit(None).cast("long")).alias(f"hash_{index}")
            for index, name in enumerate(names)
        ),
        *(
            conditions.get(name, lit(False)).alias(f"mark_{index}")
            for index, name in enumerate(names)
        ),
    )
    partial_aggs = [
        f"struct({index} AS index, count(*) AS n_rows, count(hash_{index}) AS n_values, "
        f"count_if(mark_{index}) AS n_marked, hll_sketch_agg(hash_{index}, {DISTINCT_SKETCH_BITS}) AS sketch)"
        for index in range(len(names))
    ]
    # Start with a zero-count row per column, so every column is reported even when the table is empty.
    zero_rows = [(index, 0, 0, 0, None) for index in range(len(names))]
    partials_df = create_local_dataframe(
        df.sparkSession,
        zero_rows,
        "index int, n_rows long, n_values long, n_marked long, sketch binary",
    )
    if names:
        merged_df = (
            with_merge_group(hashed_df)
            .groupBy(MERGE_GROUP)
            .agg(expr(f"array({', '.join(partial_aggs)}) AS parts"))
        )
        partials_df = partials_df.union(merged_df.select(inline("parts")))
    named_df = partials_df.withColumn(
        COLUMN_NAME, lit(names).cast("array<string>")[F.col("index")]
    )
    totals_df = named_df.groupBy("index", COLUMN_NAME).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_values", "n_marked")),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
    )
    # The limit lets Spark plan a top-k sort, avoiding another shuffle.
    return totals_df.orderBy("index").limit(len(names)).drop("index")
