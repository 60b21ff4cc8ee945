"""Schema-level DataFrame helpers that do not trigger Spark jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from linkgauge.errors import InputError
from linkgauge.functions.names import col, quoted, snake_case
from linkgauge.schema import REPORT_HEADERS

NUMERIC = "numeric"
TEXT = "text"
TIMESTAMP = "timestamp"


def get_column_kind(field: StructField) -> str:
    """Return ``numeric``, ``text``, ``timestamp`` or ``other``. Booleans are categorical, so they count as text."""
    if isinstance(field.dataType, NumericType):
        return NUMERIC
    if isinstance(field.dataType, (StringType, BooleanType)):
        return TEXT
    if isinstance(field.dataType, (TimestampNTZType, TimestampType, DateType)):
        return TIMESTAMP
    return "other"


def fields_except(df: DataFrame, excluded: Iterable[str] = ()) -> list[StructField]:
    excluded_names = set(excluded)
    return [field for field in df.schema.fields if field.name not in excluded_names]


def numeric_columns(df: DataFrame, excluded: Iterable[str] = ()) -> list[str]:
    return [
        field.name
        for field in fields_except(df, excluded)
        if get_column_kind(field) == NUMERIC
    ]


def text_columns(df: DataFrame, excluded: Iterable[str] = ()) -> list[str]:
    return [
        field.name
        for field in fields_except(df, excluded)
        if get_column_kind(field) == TEXT
    ]


def string_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema.fields
        if isinstance(field.dataType, StringType)
    ]


def find_missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    existing = set(df.columns)
    return [name for name in dict.fromkeys(required) if name not in existing]


def require_columns(**tables: tuple[DataFrame, Iterable[str]]) -> None:
    """Raise ``InputError`` listing all missing columns. Example: ``require_columns(traffic=(df, ["servicio"]))``."""
    missing = [
        f"{table}.{name}"
        for table, (df, names) in tables.items()
        for name in find_missing_columns(df, names)
    ]
    if missing:
        raise InputError(f"missing columns: {', '.join(missing)}")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename headers to their canonical column names, ignoring case, surrounding whitespace and accents."""
    names = [REPORT_HEADERS.get(header) or snake_case(header) for header in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise InputError(f"headers collide once normalised: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def find_column(df: DataFrame, substrings: Sequence[str]) -> str | None:
    """Return the first column whose upper-cased name contains any of the upper-case ``substrings``."""
    for name in df.columns:
        if any(substring in name.upper() for substring in substrings):
            return name
    return None


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by exact name, ignoring duplicates in ``names``."""
    return df.selectExpr(*map(quoted, dict.fromkeys(names)))


def order_columns(df: DataFrame, preferred: Sequence[str]) -> DataFrame:
    """Move the ``preferred`` columns that exist to the front, preserving the order of the rest."""
    existing = df.columns
    return select_columns(
        df, [*(name for name in preferred if name in existing), *existing]
    )


def map_columns(
    df: DataFrame, names: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Replace each of the named columns with the result of applying ``transform`` to it."""
    return df.withColumns({name: transform(col(name)) for name in names})


def get_collision_renames(
    left: Iterable[str], right: Iterable[str]
) -> tuple[Mapping[str, str], Mapping[str, str]]:
    """Return ``_x`` and ``_y`` rename mappings for columns on both sides of a join. Case-insensitive, like Spark."""
    left, right = list(left), list(right)
    collisions = {name.lower() for name in left} & {name.lower() for name in right}
    return (
        {name: f"{name}_x" for name in left if name.lower() in collisions},
        {name: f"{name}_y" for name in right if name.lower() in collisions},
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
