"""Filter out readings that are unusable for training, and report how many rows each rule drops."""

from __future__ import annotations

import operator
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, inline, lit, struct
from pyspark.sql.types import StructField

from linkgauge.config import DEFAULT_COLUMN_ROLES, ColumnRoles
from linkgauge.functions.chance import safe_divide
from linkgauge.functions.missing import is_missing
from linkgauge.functions.names import col
from linkgauge.operators.columns import (
    NUMERIC,
    TEXT,
    TIMESTAMP,
    get_column_kind,
    require_columns,
)
from linkgauge.schema import INFERRED_TYPE


def is_complete(df: DataFrame, kinds: tuple[str, ...] | None = None) -> Column:
    """Return a predicate for rows with no null or NaN in any column, or in any column of the given ``kinds``.

    Text columns inferred as timestamps still count as text. Otherwise, one more report could change the inferred type
    and therefore which rows are kept.
    """
    fields = [
        field for field in df.schema if kinds is None or _declared_kind(field) in kinds
    ]
    return reduce(operator.and_, (~is_missing(field) for field in fields), lit(True))


def cleaning_rules(
    readings: DataFrame, roles: ColumnRoles = DEFAULT_COLUMN_ROLES
) -> dict[str, Column]:
    """Return the cleaning predicates in order: has a date, has no missing numbers or timestamps, and matches a node.

    Readings with missing text values are kept, since feature preparation imputes them.
    """
    require_columns(readings=(readings, [roles.time, roles.entity]))
    return {
        "dated": col(roles.time).isNotNull(),
        "complete": is_complete(readings, (NUMERIC, TIMESTAMP)),
        "matched": col(roles.entity).isNotNull(),
    }


def clean_readings(
    readings: DataFrame, roles: ColumnRoles = DEFAULT_COLUMN_ROLES
) -> DataFrame:
    """Return the readings that pass all :func:`cleaning_rules`."""
    return readings.filter(
        reduce(operator.and_, cleaning_rules(readings, roles).values())
    )


def funnel(readings: DataFrame, roles: ColumnRoles = DEFAULT_COLUMN_ROLES) -> DataFrame:
    """Count the input, removed and output rows of each cleaning rule in a single scan."""
    rules = cleaning_rules(readings, roles)
    row_counts = [
        count("*"),
        *(
            count_if(predicate)
            for predicate in accumulate(rules.values(), operator.and_)
        ),
    ]
    step_stats = [
        struct(
            lit(step_no).alias("step_no"),
            lit(name).alias("step_name"),
            before.alias("rows_before"),
            (before - after).alias("rows_removed"),
            after.alias("rows_after"),
            safe_divide(100.0 * (before - after), before).alias("pct_lost"),
        )
        for step_no, (name, before, after) in enumerate(
            zip(rules, row_counts, row_counts[1:], strict=False), 1
        )
    ]
    return readings.agg(array(*step_stats).alias("steps")).select(inline("steps"))


def _declared_kind(field: StructField) -> str:
    return TEXT if INFERRED_TYPE in field.metadata else get_column_kind(field)
