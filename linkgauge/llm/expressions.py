"""Building blocks for higher-order column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    try_element_at,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Otherwise Catalyst inlines it into lambdas, once per element."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def empty_array(element_type: str) -> Column:
    return array().cast(f"array<{element_type}>")


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    ``aggregate`` copies its accumulator at every step, so the array is summed in about sqrt(n) blocks of size sqrt(n).
    """

    def prefix_sums_from_zero(values: Column) -> Column:
        return aggregate(
            values, array(lit(0)), lambda acc, x: concat(acc, array(last(acc) + x))
        )

    def add_block_offsets(block_sums: Column) -> Column:
        offsets = F.slice(
            prefix_sums_from_zero(transform(block_sums, last)), 1, size(block_sums)
        )
        return zip_with(
            block_sums,
            offsets,
            lambda sums, offset: transform(
                F.slice(sums, 2, size(sums)), lambda local_sum: local_sum + offset
            ),
        )

    def sum_in_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 16
        starts = sequence(lit(1), greatest(size(values), lit(1)), block_size)
        return flatten(
            bind_once(
                transform(
                    starts,
                    lambda start: prefix_sums_from_zero(
                        F.slice(values, start, block_size)
                    ),
                ),
                add_block_offsets,
            )
        )

    return bind_once(numbers, sum_in_blocks)


def last(values: Column) -> Column:
    return try_element_at(values, lit(-1))
