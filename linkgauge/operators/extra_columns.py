"""Handle any number of report columns beyond the fourteen standard ones.

Staging stores them in the ``extra_columns`` map. From the enriched table onward they are promoted to top-level
columns, up to a limit so that wide reports do not add overhead for all the others. The rest stay in the map, where
the model jobs can still read them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    count_distinct,
    count_if,
    crc32,
    desc,
    explode,
    length,
    lit,
    map_filter,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from linkgauge.functions.names import col, extra_name, is_extra, quoted
from linkgauge.operators.columns import order_columns
from linkgauge.operators.statistics import COLUMN_NAME, unpivot_values
from linkgauge.schema import EXTRA_COLUMNS, REPORT_DATE, REPORT_HEADERS, SOURCE_FILE

# Maximum number of promoted extra columns per stored table. Values beyond the limit stay in the map and are not lost.
STORED_EXTRA_COLUMNS = 256


def get_extra_headers(df: DataFrame) -> list[str]:
    """Return the sorted distinct keys of the ``extra_columns`` map, or an empty list if the column is absent."""
    if EXTRA_COLUMNS not in df.columns:
        return []
    return sorted(
        header
        for (header,) in df.select(explode(map_keys(EXTRA_COLUMNS)))
        .distinct()
        .collect()
    )


def promote_extra_columns(
    staged_df: DataFrame, target_columns: Sequence[str] = ()
) -> DataFrame:
    """Promote map entries to top-level columns named by :func:`extra_name`, dropping the map if it ends up empty.

    Headers already in ``target_columns``, the columns of the table being appended to, take priority, followed by those
    found in the most reports. No new column is created for a header that only appears in reports with more than
    ``STORED_EXTRA_COLUMNS`` extra columns.
    """
    if EXTRA_COLUMNS not in staged_df.columns:
        return staged_df
    existing_columns = set(filter(is_extra, target_columns))
    map_keys_df = staged_df.select(
        SOURCE_FILE,
        size(EXTRA_COLUMNS).alias("width"),
        explode(map_keys(EXTRA_COLUMNS)),
    )
    file_headers_df = map_keys_df.groupBy(F.col("col").alias("title"), SOURCE_FILE).agg(
        F.max("width").alias("width")
    )
    header_counts_df = file_headers_df.groupBy("title").agg(
        count_if(F.col("width") <= STORED_EXTRA_COLUMNS).alias("n_reports")
    )
    is_existing = crc32("title").isin(
        [_parse_header_checksum(name) for name in existing_columns]
    )
    top_headers = header_counts_df.orderBy(
        ~is_existing, desc("n_reports"), "title"
    ).take(len(existing_columns) + STORED_EXTRA_COLUMNS + 1)

    new_headers = [
        header
        for header, n_reports in top_headers
        if n_reports and extra_name(header) not in existing_columns
    ]
    max_new_columns = max(STORED_EXTRA_COLUMNS - len(existing_columns), 0)
    promoted_headers = sorted(
        [header for header, _ in top_headers if extra_name(header) in existing_columns]
        + new_headers[:max_new_columns]
    )
    remaining_map = map_filter(
        EXTRA_COLUMNS, lambda header, _: ~header.isin(promoted_headers)
    )
    columns = {
        extra_name(header): try_element_at(EXTRA_COLUMNS, lit(header))
        for header in promoted_headers
    }
    promoted_df = staged_df.withColumns(columns | {EXTRA_COLUMNS: remaining_map})
    return (
        promoted_df
        if len(promoted_headers) < len(top_headers)
        else promoted_df.drop(EXTRA_COLUMNS)
    )


def with_extra_columns(readings_df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add the named extra columns, coalescing the promoted column and the map entry. Unknown columns are null."""
    existing_columns = set(readings_df.columns)

    def resolve_column(name: str) -> Column:
        map_lookup_sql = f"get(map_values(map_filter({EXTRA_COLUMNS}, (title, _) -> crc32(title) = {_parse_header_checksum(name)})), 0)"
        source_exprs = [
            expr
            for column, expr in ((name, quoted(name)), (EXTRA_COLUMNS, map_lookup_sql))
            if column in existing_columns
        ]
        return F.expr(f"coalesce({', '.join([*source_exprs, 'string(NULL)'])})")

    return readings_df.withColumns(
        {
            name: resolve_column(name)
            for name in names
            if name not in existing_columns or EXTRA_COLUMNS in existing_columns
        }
    )


def expand_extra_columns(readings_df: DataFrame) -> DataFrame:
    """Replace the ``extra_columns`` map with one column per header."""
    return with_extra_columns(
        readings_df, map(extra_name, get_extra_headers(readings_df))
    ).drop(EXTRA_COLUMNS)


def extra_cells(df: DataFrame) -> Column:
    """Return a row's non-null extra values as a sorted array of (header checksum, value) structs.

    The result is the same whether a value is stored in a promoted column or in the map.
    """

    def build_entry(checksum: Column, value: Column) -> Column:
        return struct(checksum.cast("long").alias("header"), value.alias("cell"))

    promoted_entries = (
        build_entry(lit(_parse_header_checksum(name)), col(name))
        for name in filter(is_extra, df.columns)
    )
    entries = array(*promoted_entries).cast(
        "array<struct<header: bigint, cell: string>>"
    )
    if EXTRA_COLUMNS in df.columns:
        map_entries = transform(
            F.map_entries(EXTRA_COLUMNS),
            lambda pair: build_entry(crc32(pair["key"]), pair["value"]),
        )
        entries = concat(entries, coalesce(map_entries, array()))
    return sort_array(F.filter(entries, lambda entry: entry["cell"].isNotNull()))


def data_dictionary(staged_df: DataFrame) -> DataFrame:
    """Profile each populated header in the staged data: value counts, file count and report date range.

    Only non-empty strings count as values. ``is_known`` flags standard headers, and ``max_length`` is in code points.
    """
    id_cols = [SOURCE_FILE, REPORT_DATE]
    standard_columns = {
        header: col(name)
        for header, name in REPORT_HEADERS.items()
        if name in staged_df.columns
    }
    unpivoted_df = unpivot_values(staged_df, standard_columns, id_cols)
    if EXTRA_COLUMNS in staged_df.columns:
        unpivoted_df = unpivoted_df.union(
            staged_df.select(*id_cols, explode(EXTRA_COLUMNS))
        )
    # Run the two distinct counts separately: in one aggregation, Spark would expand every row into three.
    by_column = unpivoted_df.filter(F.col("value") != "").groupBy(COLUMN_NAME)
    stats_df = by_column.agg(
        F.col(COLUMN_NAME).isin(*REPORT_HEADERS).alias("is_known"),
        count_distinct(SOURCE_FILE).alias("n_files"),
        count("*").alias("n_values"),
        F.max(length("value")).alias("max_length"),
        F.min(REPORT_DATE).alias("first_report"),
        F.max(REPORT_DATE).alias("last_report"),
    )
    profile_df = stats_df.join(
        by_column.agg(count_distinct("value").alias("n_distinct")), COLUMN_NAME
    )
    return order_columns(
        profile_df, [COLUMN_NAME, "is_known", "n_files", "n_values", "n_distinct"]
    )


def _parse_header_checksum(name: str) -> int:
    """Parse the header checksum from the hex suffix of an extra column's name."""
    return int(name[-8:], 16)
