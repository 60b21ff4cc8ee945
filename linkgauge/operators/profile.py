"""Column-level data profiling. Null and NaN count as missing; blanks, null tokens and infinities count as values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    concat,
    count,
    count_if,
    desc,
    extract,
    isnotnull,
    length,
    lit,
    min_by,
    replace,
    row_number,
    stack,
    struct,
    try_divide,
    when,
)

from linkgauge.execution import create_local_dataframe
from linkgauge.functions.chance import safe_divide
from linkgauge.functions.missing import (
    is_floating,
    is_infinite,
    is_missing,
    nan_to_null,
)
from linkgauge.functions.names import col
from linkgauge.operators.columns import NUMERIC, TEXT, get_column_kind
from linkgauge.operators.quality import count_cells
from linkgauge.operators.statistics import COLUMN_NAME, aggregate_per_column
from linkgauge.schema import LABEL

HIGH_CARDINALITY = 100


def profile_columns(
    df: DataFrame, columns: Sequence[str], row_id_col: str = "row_id"
) -> DataFrame:
    """Return each column's kind, missing count, exact distinct count, first value by ``row_id_col`` and cardinality flags."""
    fields = [df.schema[name] for name in columns]
    # Unpivot into one slot column per data type, so values are grouped natively without casting to string.
    data_types = list(dict.fromkeys(field.dataType for field in fields))
    slot_cols = [f"slot_{index}" for index in range(len(data_types))]
    typed_nulls = [lit(None).cast(data_type) for data_type in data_types]
    stack_args = []
    for column_index, field in enumerate(fields):
        row = list(typed_nulls)
        row[data_types.index(field.dataType)] = (
            nan_to_null(col(field.name)) if is_floating(field) else col(field.name)
        )
        stack_args += [lit(column_index), *row]

    has_value = array_contains(array(*map(isnotnull, slot_cols)), True)
    first_row_id = when(has_value, F.col("first_row"))
    counts_df = (
        df.select(
            col(row_id_col),
            stack(lit(len(fields)), *stack_args).alias("column_no", *slot_cols),
        )
        .groupBy("column_no", *slot_cols)
        .agg(count("*").alias("n"), F.min(col(row_id_col)).alias("first_row"))
        .groupBy("column_no")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(~has_value, F.col("n"))).alias("n_missing"),
            count_if(has_value).alias("n_unique"),
            count("*").alias("n_levels"),
            F.min(first_row_id).alias("sample_row_id"),
            min_by(struct(*slot_cols), first_row_id).alias("sample"),
        )
    )
    column_info = [
        (column_index, field.name, get_column_kind(field))
        for column_index, field in enumerate(fields)
    ]
    return (
        create_local_dataframe(
            df.sparkSession,
            column_info,
            f"column_no int, {COLUMN_NAME} string, kind string",
        )
        .join(counts_df, "column_no", "left")
        .fillna(0, ["n_rows", "n_missing", "n_unique", "n_levels"])
        .select(
            COLUMN_NAME,
            "kind",
            "n_rows",
            "n_missing",
            safe_divide(100.0 * F.col("n_missing"), F.col("n_rows")).alias(
                "missing_pct"
            ),
            "n_unique",
            "n_levels",
            "sample_row_id",
            coalesce(
                *(F.col(f"sample.{slot}").cast("string") for slot in slot_cols), lit("")
            ).alias("sample_value"),
            (F.col("n_unique") <= 1).alias("is_constant"),
            ((F.col("kind") == TEXT) & (F.col("n_unique") > HIGH_CARDINALITY)).alias(
                "is_high_cardinality"
            ),
        )
    )


def rank_incomplete_columns(df: DataFrame) -> DataFrame:
    """Return the columns with missing or infinite values, ranked in ``rank_no`` by descending missing count."""

    def count_invalid(flags: Column) -> dict[str, Column]:
        n_missing = count_if(flags.missing)
        return {
            "n_missing": n_missing,
            "n_infinite": count_if(flags.infinite),
            "missing_fraction": try_divide(n_missing, count("*")),
        }

    flags_by_column = {
        field.name: struct(
            is_missing(field).alias("missing"), is_infinite(field).alias("infinite")
        )
        for field in df.schema.fields
    }
    incomplete_df = aggregate_per_column(df, flags_by_column, count_invalid).filter(
        "n_missing + n_infinite > 0"
    )
    return incomplete_df.withColumn(
        "rank_no", row_number().over(Window.orderBy(desc("n_missing"), COLUMN_NAME))
    )


def mask_missing(
    df: DataFrame, columns: Sequence[str], row_id_col: str = "row_id"
) -> DataFrame:
    """Return each row's ``mask`` string (1 for a missing value, 0 otherwise) and its ``n_missing`` count."""
    mask = concat(
        *(when(is_missing(df.schema[name]), "1").otherwise("0") for name in columns)
    )
    n_missing = length(replace("mask", lit("0")))
    return df.select(col(row_id_col), mask.alias("mask")).withColumn(
        "n_missing", n_missing
    )


def coverage_aggregates(time_col: str) -> list[Column]:
    """Return aggregates for the earliest and latest timestamps and the number of whole days between them."""
    min_time = F.min(col(time_col))
    max_time = F.max(col(time_col))
    return [
        min_time.alias("first_date"),
        max_time.alias("last_date"),
        extract(lit("DAY"), max_time - min_time).alias("n_days"),
    ]


def time_coverage(df: DataFrame, time_col: str) -> DataFrame:
    return df.agg(*coverage_aggregates(time_col), count("*").alias("n_rows"))


def summarize_table(
    labelled_df: DataFrame, columns: Sequence[str], time_col: str
) -> DataFrame:
    """Return a one-row summary of the size and completeness of ``columns``, the positive rate and the time coverage."""
    fields = [labelled_df.schema[name] for name in columns]
    kinds = [get_column_kind(field) for field in fields]
    missing_cells = count_cells(map(is_missing, fields))
    return labelled_df.agg(
        count("*").alias("n_rows"),
        lit(len(fields)).alias("n_columns"),
        lit(kinds.count(NUMERIC)).alias("n_numeric_columns"),
        lit(kinds.count(TEXT)).alias("n_text_columns"),
        missing_cells.alias("missing_cells"),
        try_divide(missing_cells, count("*") * len(fields)).alias("missing_fraction"),
        avg(LABEL).alias("positive_rate"),
        *coverage_aggregates(time_col),
    )


def class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return each label's row count, share and two class weights that correct for imbalance.

    ``balanced_weight`` gives each class half of the total weight. ``boosting_weight`` keeps negatives at 1
    and scales the positives to the same total weight.
    """
    n_rows = F.col("n_rows")
    global_window = Window.partitionBy()
    total = F.sum(n_rows).over(global_window)
    weights = {
        "share": n_rows / total,
        "balanced_weight": total / (2 * n_rows),
        "boosting_weight": when(F.col(LABEL) == 1, (total - n_rows) / n_rows).otherwise(
            1.0
        ),
    }
    return (
        labelled_df.groupBy(LABEL).agg(count("*").alias("n_rows")).withColumns(weights)
    )
