"""Read large CSV files in parallel splits, even when quoted fields contain line breaks.

A line starts inside a quoted field if and only if an odd number of quotes precede it. Quotes are counted per split,
and a running total over the splits gives the count at the start of each. Every line can then be validated
independently. Multiline records are assembled only for valid files, so an unbalanced quote never pulls the rest of a
file into a single task.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    is_valid_utf8,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from linkgauge.execution import materialize
from linkgauge.operators.joins import lookup_join
from linkgauge.sources import filesystem
from linkgauge.sources.csv_scans import (
    QUOTED_FIELD_PATTERN,
    CsvFile,
    CsvScan,
    uri_to_path,
)

# Hadoop skips longer lines instead of buffering them. The file then fails the size check and falls back to the decoder.
MAX_LINE_BYTES = 64 * 1024**2
MAX_LINE_LENGTH_KEY = "mapreduce.input.linerecordreader.line.maxlength"

FIELD_AFTER_COMMA_PATTERN = ',("(?:[^"]++|"")*+"|[^,]*+)'
SPLIT_KEY = ["uri", "start"]


def scan_records(spark: SparkSession, group: Sequence[CsvFile]) -> CsvScan:
    """Return the well-formed files in ``group`` and their records, excluding the header.

    A well-formed file is valid UTF-8, with a single-line header and balanced quotes. Quotes may only enclose whole
    fields, and carriage returns may only appear in quoted fields or at the end of a record.
    """
    lines = _classify_lines(_materialize_lines(spark, [file.path for file in group]))
    split_stats = materialize(
        lines.groupBy(*SPLIT_KEY, "file_size").agg(
            F.max("head").alias("last_head"),
            bool_and("is_sound").alias("is_sound"),
            *(F.sum(name).alias(name) for name in ("n_quotes", "n_bytes")),
        )
    )
    is_complete = (F.sum("n_quotes") % 2 == 0) & (
        F.sum("n_bytes") + len(codecs.BOM_UTF8) >= F.max("file_size")
    )
    file_checks = split_stats.groupBy("uri").agg(
        (bool_and("is_sound") & is_complete).alias("passed")
    )
    valid_uris = dict(
        file_checks.filter("passed").select(uri_to_path(col("uri")), "uri").collect()
    )

    records = _assemble_records(
        lines.filter(col("uri").isin(list(valid_uris.values())) & ~col("is_header")),
        split_stats,
    )
    sorted_records = (
        records.select("uri", "head.*", "text")
        .repartition(*SPLIT_KEY)
        .sortWithinPartitions(*SPLIT_KEY, "place")
    )
    parsed_records = sorted_records.select(
        *SPLIT_KEY, split_fields(col("text")).alias("cells")
    )
    return CsvScan([file for file in group if file.path in valid_uris], parsed_records)


def split_fields(record: Column) -> Column:
    """Split a well-formed record into unquoted fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(FIELD_AFTER_COMMA_PATTERN)),
        unquote,
    )


def _materialize_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read LF-delimited lines and materialize them, so the ordering ID ``place`` is stable across task retries."""
    reader = (
        spark.read.format("text")
        .option("lineSep", "\n")
        .option(MAX_LINE_LENGTH_KEY, MAX_LINE_BYTES)
    )
    n_bytes = octet_length("value")
    return materialize(
        filesystem.scan_files(reader, paths).select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("start"),
            col("_metadata.file_size").alias("file_size"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("text"),
            (n_bytes + 1).alias("n_bytes"),
            (n_bytes - octet_length(replace("value", lit('"')))).alias("n_quotes"),
        )
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Flag lines that are valid (``is_sound``) or belong to a multiline record (``is_part``).

    Also strips the carriage return that ends a record. ``head`` is the position of the record's first line, or null if
    the record starts in an earlier split.
    """
    quote_counts = lines.groupBy(*SPLIT_KEY).agg(F.sum("n_quotes").alias("n_quotes"))
    preceding_counts = quote_counts.select(
        *SPLIT_KEY,
        zeroifnull(_over_preceding_splits(F.sum("n_quotes"))).alias("n_carried"),
    )
    running_window = (
        Window.partitionBy(*SPLIT_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lines_with_counts = lookup_join(
        lines, preceding_counts, SPLIT_KEY, ["place"]
    ).withColumns(
        {
            "n_so_far": col("n_carried") + F.sum("n_quotes").over(running_window),
            "is_header": (col("start") == 0) & (row_number().over(running_window) == 1),
        }
    )
    starts_in_quotes = (col("n_so_far") - col("n_quotes")) % 2 == 1
    ends_in_quotes = col("n_so_far") % 2 == 1
    text = col("text")
    stripped_text = when(
        ~ends_in_quotes & text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    balanced_text = concat_ws(
        "", when(starts_in_quotes, '"'), stripped_text, when(ends_in_quotes, '"')
    )
    has_invalid_chars = regexp_replace(balanced_text, QUOTED_FIELD_PATTERN, "").rlike(
        '["\r]'
    )
    is_multiline_header = col("is_header") & (
        ends_in_quotes | stripped_text.contains("\r")
    )
    return materialize(
        lines_with_counts.withColumns(
            {
                "text": stripped_text,
                "is_sound": is_valid_utf8(text)
                & ~has_invalid_chars
                & ~is_multiline_header,
                "is_part": starts_in_quotes | ends_in_quotes,
                "head": F.max(when(~starts_in_quotes, struct("start", "place"))).over(
                    running_window
                ),
            }
        )
    )


def _assemble_records(lines: DataFrame, split_stats: DataFrame) -> DataFrame:
    """Return the ``uri``, ``head`` and ``text`` of each record. Only multiline records are aggregated."""
    preceding_heads = split_stats.select(
        *SPLIT_KEY, _over_preceding_splits(F.max("last_head")).alias("open_head")
    )
    fragments = lookup_join(
        lines.filter("is_part"), preceding_heads, SPLIT_KEY, ["place"]
    )
    text = array_join(
        sort_array(collect_list(struct("start", "place", "text")))["text"], "\n"
    )
    multiline_records = fragments.groupBy(
        "uri", coalesce("head", "open_head").alias("head")
    ).agg(text.alias("text"))
    return multiline_records.union(
        lines.filter(~col("is_part")).select(multiline_records.columns)
    )


def _over_preceding_splits(aggregate: Column) -> Column:
    return aggregate.over(
        Window.partitionBy("uri")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
