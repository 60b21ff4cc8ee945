"""Deduplication by id, for operators that compare documents by their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkgauge.operators.ordering import keep_last


def deduplicate_by_id(df: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Keep the row with the greatest ``order_cols`` values for each id. All rows with a null id are kept.

    Ids are counted first to avoid shuffling the full table when there are no duplicates.
    """
    non_null_df = df.filter(col(id_col).isNotNull())
    if (
        non_null_df.groupBy(col(id_col).alias("id"))
        .count()
        .filter(col("count") > 1)
        .count()
        == 0
    ):
        return df
    return keep_last(non_null_df, [id_col], order_cols).unionByName(
        df.filter(col(id_col).isNull())
    )
