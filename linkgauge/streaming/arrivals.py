"""Streaming file sources that pick up files arriving in a folder, regardless of file age."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_inbox_stream(
    spark: SparkSession,
    inbox_path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the rows of each Parquet file that lands in ``inbox_path``."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(inbox_path)


def replay_as_stream(
    history_df: DataFrame, inbox_path: str, n_batches: int = 3
) -> DataFrame:
    """Copy a table to a new inbox and stream it in about ``n_batches`` micro-batches, to backfill a streaming job."""
    spark = history_df.sparkSession
    history_df.write.option(
        "maxRecordsPerFile", math.ceil(history_df.count() / n_batches)
    ).parquet(inbox_path)
    n_files = len(spark.read.schema(history_df.schema).parquet(inbox_path).inputFiles())
    return read_inbox_stream(
        spark, inbox_path, history_df.schema, math.ceil(n_files / n_batches)
    )
