"""Prepare enriched traffic for modeling: normalize nulls, encode the critical flag, infer types and impute numeric columns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count_if,
    explode,
    lit,
    struct,
    transform_values,
    when,
)

from linkgauge.execution import head_as_text
from linkgauge.functions.missing import (
    NULL_TOKENS,
    finite,
    is_floating,
    is_missing,
    nan_to_null,
    nullify_tokens,
    usable_text,
)
from linkgauge.functions.names import col, quoted
from linkgauge.functions.times import parse_time
from linkgauge.operators.columns import (
    map_columns,
    numeric_columns,
    select_columns,
    string_columns,
)
from linkgauge.operators.quantiles import exact_medians
from linkgauge.operators.statistics import (
    COLUMN_NAME,
    estimate_distinct,
    aggregate_per_column,
    unpivot_values,
)
from linkgauge.schema import RAW_TEXT, CRITICAL, EXTRA_COLUMNS, INFERRED_TYPE, IS_EMPTY

# The exact value that flags a critical channel, and the exclusive cardinality limit for categorical columns.
CRITICAL_FLAG_VALUE = "SÍ"
MAX_CATEGORY_CARDINALITY = 5000

# Estimates within this fraction of the limit (about 12 standard errors) fall back to an exact distinct count.
CARDINALITY_TOLERANCE = 0.1
# Rows probed to rule out non-timestamp columns early. Confirming a timestamp column always takes a full scan.
PROBE_ROWS = 200


def make_model_ready(enriched_df: DataFrame) -> DataFrame:
    """Apply row-level cleaning, then table-level type inference and median imputation."""
    return infer_types_and_impute(clean_values(enriched_df))


def clean_values(enriched_df: DataFrame) -> DataFrame:
    """Apply row-level cleaning: replace null tokens with nulls and encode the critical flag as 0 or 1."""
    string_cols = string_columns(enriched_df)
    cleaned_df = map_columns(enriched_df, string_cols, nullify_tokens)
    if EXTRA_COLUMNS in enriched_df.columns:
        cleaned_extras = transform_values(
            EXTRA_COLUMNS, lambda _, value: nullify_tokens(value)
        )
        cleaned_df = cleaned_df.withColumn(EXTRA_COLUMNS, cleaned_extras)
    if CRITICAL not in string_cols:
        return cleaned_df
    return cleaned_df.withColumn(
        CRITICAL, F.col(CRITICAL).eqNullSafe(CRITICAL_FLAG_VALUE).cast("int")
    )


def infer_types_and_impute(cleaned_df: DataFrame) -> DataFrame:
    """Infer string column types and impute missing numeric values. No-op if types were already inferred.

    A single scan finds the columns that change. Their original values are preserved in the ``as_written`` struct.
    """
    if has_inferred_types(cleaned_df):
        return cleaned_df
    numeric_cols = numeric_columns(cleaned_df)
    counts = _count_values(cleaned_df, numeric_cols)
    types = _resolve_types(cleaned_df, counts)
    cols_to_impute = [name for name in numeric_cols if counts[name].n_marked]
    changed_cols = [
        *(
            name
            for name, inferred_type in types.items()
            if inferred_type == "timestamp"
        ),
        *cols_to_impute,
    ]
    with_raw_df = (
        cleaned_df.withColumn(RAW_TEXT, struct(*map(col, changed_cols)))
        if changed_cols
        else cleaned_df
    )
    return _impute_columns(
        apply_types(
            with_raw_df,
            types,
            empty=[name for name in types if not counts[name].n_values],
        ),
        cols_to_impute,
    )


def has_inferred_types(df: DataFrame) -> bool:
    return any(INFERRED_TYPE in field.metadata for field in df.schema)


def as_written(df: DataFrame) -> DataFrame:
    """Restore the values changed by :func:`infer_types_and_impute`, so that no row depends on other rows."""
    if RAW_TEXT not in df.columns:
        return df
    originals = {
        name: F.col(RAW_TEXT)[name] for name in df.schema[RAW_TEXT].dataType.names
    }
    return df.withColumns(originals).drop(RAW_TEXT)


def reset_inferred_types(df: DataFrame) -> DataFrame:
    """Apply :func:`as_written` and clear the inferred type metadata, so inference can be rerun with more columns."""
    typed_cols = [field.name for field in df.schema if INFERRED_TYPE in field.metadata]
    return reduce(
        lambda acc, name: acc.withMetadata(quoted(name), {}), typed_cols, as_written(df)
    )


def nullify_invalid(df: DataFrame) -> DataFrame:
    """Replace blank strings, padded null tokens, NaN and infinities with null, leaving other values unchanged."""
    float_cols = [field.name for field in df.schema.fields if is_floating(field)]
    return map_columns(
        map_columns(df, string_columns(df), usable_text), float_cols, finite
    )


def impute_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and NaN with the exact median of the column's remaining values, including infinities.

    Imputed columns are returned as doubles. Complete columns only incur the missing-value check.
    """
    missing_flags_df = aggregate_per_column(
        df, {name: is_missing(df.schema[name]) for name in columns}, _any_aggregate
    )
    return _impute_columns(
        df, [row.column_name for row in missing_flags_df.collect() if row.found]
    )


def _impute_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    medians = exact_medians(df, {name: nan_to_null(col(name)) for name in columns})
    fill_values = {
        name: None if median is None or math.isnan(median) else median
        for name, median in medians.items()
    }
    return df.withColumns(
        {
            name: coalesce(nan_to_null(col(name)), lit(fill_values[name]))
            for name in columns
        }
    )


def type_inference_stats(
    df: DataFrame, missing_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return each string column's inferred type and the exact counts used to infer it.

    A column is a ``timestamp`` if it has values and all of them parse, a ``category`` if it has fewer than 5000
    distinct values (counting missing as one), and ``text`` otherwise. Each distinct value is parsed once.
    """
    string_cols = string_columns(df)
    value, count = F.col("value"), F.col("count")
    counts_df = (
        unpivot_values(
            df,
            {name: nullify_tokens(col(name), missing_tokens) for name in string_cols},
        )
        .groupBy(COLUMN_NAME, "value")
        .count()
        .unionByName(_zero_counts(df, string_cols))
        .groupBy(COLUMN_NAME)
        .agg(
            F.sum(when(value.isNotNull(), count).otherwise(0)).alias("n_values"),
            F.sum(when(_is_unparseable_time(value), count).otherwise(0)).alias(
                "n_unparsed"
            ),
            count_if(count > 0).alias("n_distinct"),
        )
    )
    return counts_df.withColumn(
        "inferred_type",
        when((F.col("n_values") > 0) & (F.col("n_unparsed") == 0), "timestamp")
        .when(F.col("n_distinct") < MAX_CATEGORY_CARDINALITY, "category")
        .otherwise("text"),
    )


def infer_types(cleaned_df: DataFrame) -> dict[str, str]:
    """Infer the same types as :func:`type_inference_stats` without shuffling values. The input must have no null tokens."""
    return _resolve_types(cleaned_df, _count_values(cleaned_df))


def apply_types(
    df: DataFrame, types: Mapping[str, str], empty: Sequence[str] = ()
) -> DataFrame:
    """Parse the timestamp columns and record ``inferred_type`` and ``is_empty`` in the column metadata."""

    def apply_type(name: str) -> Column:
        metadata = {INFERRED_TYPE: types[name]} | (
            {IS_EMPTY: True} if name in empty else {}
        )
        return (
            parse_time(col(name)) if types[name] == "timestamp" else col(name)
        ).alias(name, metadata=metadata)

    return df.select(
        [apply_type(name) if name in types else col(name) for name in df.columns]
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return each string column's non-null count, approximate distinct count and whether it is categorical."""
    n_levels = F.col("n_distinct") + (F.col("n_values") < F.col("n_rows")).cast("int")
    estimates_df = estimate_distinct(df, string_columns(df))
    return estimates_df.withColumn(
        "is_category", n_levels < MAX_CATEGORY_CARDINALITY
    ).drop("n_rows", "n_marked")


def _count_values(
    cleaned_df: DataFrame, numeric_cols: Sequence[str] = ()
) -> dict[str, Row]:
    """Collect per-column counts in one scan. ``n_marked`` is positive if a string is not a timestamp or a number is missing."""
    values = {name: col(name) for name in string_columns(cleaned_df)}
    unparseable_df = unpivot_values(
        head_as_text(select_columns(cleaned_df, values), PROBE_ROWS), values
    ).filter(_is_unparseable_time(F.col("value")))
    non_timestamp_cols = {
        row.column_name for row in unparseable_df.select(COLUMN_NAME).collect()
    }
    conditions = {
        name: lit(True) if name in non_timestamp_cols else _is_unparseable_time(value)
        for name, value in values.items()
    }
    conditions |= {name: is_missing(cleaned_df.schema[name]) for name in numeric_cols}
    return {
        row.column_name: row
        for row in estimate_distinct(cleaned_df, list(values), conditions).collect()
    }


def _resolve_types(cleaned_df: DataFrame, counts: Mapping[str, Row]) -> dict[str, str]:
    types, borderline_cols = {}, []
    for name in string_columns(cleaned_df):
        row = counts[name]
        if row.n_values and not row.n_marked:
            types[name] = "timestamp"
        elif (
            abs(row.n_distinct - MAX_CATEGORY_CARDINALITY)
            <= CARDINALITY_TOLERANCE * MAX_CATEGORY_CARDINALITY
        ):
            borderline_cols.append(col(name))
        else:
            types[name] = (
                "category" if row.n_distinct < MAX_CATEGORY_CARDINALITY else "text"
            )
    if borderline_cols:
        types.update(
            {
                row.column_name: row.inferred_type
                for row in type_inference_stats(
                    cleaned_df.select(borderline_cols)
                ).collect()
            }
        )
    return types


def _is_unparseable_time(text: Column) -> Column:
    return text.isNotNull() & parse_time(text).isNull()


def _any_aggregate(condition: Column) -> dict[str, Column]:
    return {"found": bool_or(condition.cast("boolean"))}


def _zero_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a zero-count row per column, so every column is reported even when the table is empty."""
    column_name = explode(lit(list(columns)).cast("array<string>")).alias(COLUMN_NAME)
    single_row_df = df.sparkSession.range(0, 1, numPartitions=1)
    return single_row_df.select(
        column_name, lit(None).cast("string").alias("value"), lit(0).alias("count")
    )
