"""Enrich traffic lines with site attributes and the critical flag."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    least,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from linkgauge.execution import SizedTable, run_concurrently, materialize, measure
from linkgauge.functions.names import col
from linkgauge.functions.text import canonical
from linkgauge.operators.columns import (
    get_collision_renames,
    get_column_kind,
    require_columns,
)
from linkgauge.operators.joins import fits_broadcast, lookup_join
from linkgauge.operators.measures import parse_measures, with_report_date
from linkgauge.operators.model_ready import CRITICAL_FLAG_VALUE
from linkgauge.operators.ordering import ranked
from linkgauge.schema import (
    CRITICAL,
    LINE_NUMBER_COLUMNS,
    MATCH_NO,
    NODE,
    SERVICE,
    SHEET_ROW,
    SOURCE_FILE,
)

MIN_MATCH_RATE = 0.7

_JOIN_KEY = "_node_key"
_LINE_HASH = "_line_hash"
# Metadata key that marks a column as coming from a site list.
_SITE_LIST_MARKER = "from_site_list"


@dataclass(frozen=True)
class SiteLookup:
    """The master and critical lists as sized lookup tables keyed by node name, reusable across joins.

    Keys must match exactly, empty keys never match, and duplicate keys in a list fan out the matching lines.
    """

    lookups: list[SizedTable]
    traffic_key: str

    @classmethod
    def build(
        cls,
        master: DataFrame,
        critical: DataFrame | None = None,
        traffic_key: str = SERVICE,
        master_key: str = NODE,
    ) -> SiteLookup:
        """Build the lookup tables. The critical list is skipped if it is ``None`` or lacks ``traffic_key``."""
        require_columns(master=(master, [master_key]))
        sources = [(master, master_key)]
        if critical is not None and traffic_key in critical.columns:
            sources.append((critical.drop(SHEET_ROW), traffic_key))

        def build_lookup(df: DataFrame, key: str) -> SizedTable:
            tagged_df = df.select(
                [
                    col(name).alias(name, metadata={_SITE_LIST_MARKER: True})
                    for name in df.columns
                ]
            )
            keyed_df = tagged_df.withColumn(_JOIN_KEY, col(key).cast("string")).filter(
                F.col(_JOIN_KEY) != ""
            )
            return measure(keyed_df.drop(key) if key == traffic_key else keyed_df)

        return cls(
            run_concurrently(
                master.sparkSession,
                [partial(build_lookup, *source) for source in sources],
            ),
            traffic_key,
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether all lookup tables can be broadcast, so the lines are joined without a shuffle."""
        return all(map(fits_broadcast, self.lookups))

    def numbered(self) -> SiteLookup:
        """Return a copy with the lookup rows ranked and materialized, so later joins do not recompute the ranks."""

        def materialize_ranked(lookup_no: int, lookup: SizedTable) -> SizedTable:
            ranked_df = _number_lookup_entries(lookup, _place(lookup_no))
            is_materialized = ranked_df is lookup.frame or not fits_broadcast(lookup)
            return lookup._replace(
                frame=ranked_df if is_materialized else materialize(ranked_df)
            )

        tasks = [
            partial(materialize_ranked, *indexed_lookup)
            for indexed_lookup in enumerate(self.lookups)
        ]
        return replace(
            self, lookups=run_concurrently(self.lookups[0].frame.sparkSession, tasks)
        )

    def attach(self, lines: DataFrame, numbered: bool = False) -> DataFrame:
        """Left join the lookups, giving one row per line and combination of matches.

        Colliding column names are suffixed with ``_x`` and ``_y``. If ``numbered``, ``match_no`` numbers each line's
        rows from 1, ordered by the master's ``sheet_row`` and then with non-critical matches first.
        """
        require_columns(traffic=(lines, [self.traffic_key]))
        id_cols = [
            name
            for name in (*LINE_NUMBER_COLUMNS, SOURCE_FILE)
            if name in lines.columns
        ]
        hash_cols = (
            id_cols
            if len(id_cols) > 1
            else [
                field.name
                for field in lines.schema
                if get_column_kind(field) != "other"
            ]
        )
        joined_df = lines.withColumns(
            {
                _JOIN_KEY: col(self.traffic_key).cast("string"),
                _LINE_HASH: xxhash64(*map(col, hash_cols)),
            }
        )
        temp_cols, match_index = [], lit(0)
        for lookup_no, lookup in enumerate(self.lookups):
            rank_col = _place(lookup_no)
            total_col = f"{_place(lookup_no)}_total"
            lookup_df = (
                _number_lookup_entries(lookup, rank_col) if numbered else lookup.frame
            ).drop(SHEET_ROW)
            left_renames, right_renames = get_collision_renames(
                joined_df.columns, lookup_df.drop(_JOIN_KEY).columns
            )
            renamed_lookup = lookup._replace(
                frame=lookup_df.withColumnsRenamed(right_renames)
            )
            joined_df = lookup_join(
                joined_df.withColumnsRenamed(left_renames),
                renamed_lookup,
                [_JOIN_KEY],
                [_LINE_HASH],
            )
            temp_cols += [rank_col, total_col]
            match_index = (
                match_index * coalesce(total_col, lit(1))
                + coalesce(rank_col, lit(1))
                - 1
            )
        if numbered:
            joined_df = joined_df.withColumn(MATCH_NO, (match_index + 1).cast("int"))
        return joined_df.drop(_JOIN_KEY, _LINE_HASH, *temp_cols)

    def enrich(self, lines: DataFrame, numbered: bool = False) -> DataFrame:
        """Add the report date, parse the measures and join the site attributes."""
        return self.attach(
            parse_measures(
                with_report_date(lines) if SOURCE_FILE in lines.columns else lines
            ),
            numbered,
        )


def _place(lookup_no: int) -> str:
    return f"_place_{lookup_no}"


def _number_lookup_entries(lookup: SizedTable, rank_col: str) -> DataFrame:
    """Add each row's rank within its join key and the key's row count. Ranking the lookup avoids sorting the lines."""
    lookup_df = lookup.frame
    if rank_col in lookup_df.columns:
        return lookup_df
    order_by = [
        *([F.col(SHEET_ROW)] if SHEET_ROW in lookup_df.columns else []),
        *(
            [F.col(CRITICAL).cast("string").eqNullSafe(CRITICAL_FLAG_VALUE)]
            if CRITICAL in lookup_df.columns
            else []
        ),
        xxhash64(to_json(struct(*map(col, lookup_df.columns)))),
    ]
    if not fits_broadcast(lookup):
        # Precompute the sort keys, since ranking compares each one with several range boundaries.
        sort_keys = {f"_order_{idx}": key for idx, key in enumerate(order_by)}
        return materialize(
            ranked(
                lookup_df.withColumns(sort_keys), list(sort_keys), rank_col, [_JOIN_KEY]
            ).drop(*sort_keys)
        )
    key_window = Window.partitionBy(_JOIN_KEY)
    return lookup_df.withColumns(
        {
            rank_col: row_number().over(key_window.orderBy(order_by)),
            f"{rank_col}_total": count("*").over(key_window),
        }
    )


def get_site_columns(enriched_df: DataFrame) -> list[str]:
    """Return the names of the columns that came from the site lists."""
    return [
        field.name
        for field in enriched_df.schema
        if _SITE_LIST_MARKER in field.metadata
    ]


def find_differing_reports(
    first: DataFrame, second: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each ``source_file`` whose numbered rows differ in ``columns`` between the two DataFrames.

    Compares per-report checksums, so no data rows are shuffled.
    """
    hash_cols = [
        col(name)
        for name in (*LINE_NUMBER_COLUMNS, MATCH_NO, *columns)
        if name in first.columns
    ]
    row_hash = xxhash64(
        *(expr for column in hash_cols for expr in (column.isNull(), column))
    ).alias("row")
    hashes_df = first.select(SOURCE_FILE, row_hash).union(
        second.select(SOURCE_FILE, row_hash)
    )
    return (
        hashes_df.groupBy(SOURCE_FILE)
        .agg(bit_xor("row").alias("unpaired"))
        .filter("unpaired != 0")
        .select(SOURCE_FILE)
    )


def any_report_differs(
    first: DataFrame, second: DataFrame, columns: Sequence[str]
) -> bool:
    """Return whether :func:`find_differing_reports` finds any. Checks a single report first to allow an early exit."""
    sample_filters = [
        F.col(SOURCE_FILE).eqNullSafe(name)
        for (name,) in first.select(SOURCE_FILE).take(1)
    ]
    diffs = (
        find_differing_reports(first.filter(cond), second.filter(cond), columns)
        for cond in (*sample_filters, lit(True))
    )
    return any(not diff_df.isEmpty() for diff_df in diffs)


def strip_site_enrichment(enriched_df: DataFrame) -> DataFrame:
    """Recover the parsed lines from a numbered enriched DataFrame: one row per line, without the site columns."""
    site_cols = get_site_columns(enriched_df)
    suffixed_cols = {
        f"{name.removesuffix('_y')}_x".lower()
        for name in site_cols
        if name.endswith("_y")
    }
    lines = enriched_df.filter(F.col(MATCH_NO) == 1).drop(MATCH_NO, *site_cols)
    return lines.withColumnsRenamed(
        {
            name: name.removesuffix("_x")
            for name in lines.columns
            if name.lower() in suffixed_cols
        }
    )


def find_changed_matches(old_master: DataFrame, new_master: DataFrame) -> DataFrame:
    """Return each ``servicio`` whose sheet rows differ between two masters, with ``old_matches`` and ``new_matches``."""
    old_df, new_df = (
        master.filter(F.col(NODE) != "").select(NODE, SHEET_ROW)
        for master in (old_master, new_master)
    )
    joined_df = old_df.withColumn("old", lit(1)).join(
        new_df.withColumn("new", lit(1)), [NODE, SHEET_ROW], "full"
    )
    count_exprs = (
        count(side).cast("int").alias(f"{side}_matches") for side in ("old", "new")
    )
    counts_df = joined_df.groupBy(F.col(NODE).alias(SERVICE)).agg(
        *count_exprs, count("*").alias("n_either")
    )
    return counts_df.filter(
        least("old_matches", "new_matches") < F.col("n_either")
    ).drop("n_either")


def enrich_lines(
    lines: DataFrame,
    master: DataFrame,
    critical: DataFrame | None = None,
    traffic_key: str = SERVICE,
    master_key: str = NODE,
) -> DataFrame:
    """Enrich a single DataFrame of lines. Build a :class:`SiteLookup` to enrich several against the same lists."""
    require_columns(traffic=(lines, [traffic_key]), master=(master, [master_key]))
    return SiteLookup.build(master, critical, traffic_key, master_key).enrich(lines)


def compute_match_rates(
    lines: DataFrame, master: DataFrame, min_rate: float = MIN_MATCH_RATE
) -> DataFrame:
    """Count each report's lines that match the master, match several rows, or match only ignoring case and padding."""
    require_columns(traffic=(lines, [SOURCE_FILE, SERVICE]), master=(master, [NODE]))
    normalized_name = canonical(F.col(SERVICE)).alias("_loose_name")
    node_counts = measure(
        master.filter(F.col(NODE) != "").groupBy(F.col(NODE).alias(SERVICE)).count()
    )
    normalized_df = (
        node_counts.frame.select(normalized_name, lit(True).alias("is_near"))
        .filter("_loose_name != ''")
        .distinct()
    )

    services_df = materialize(
        lines.groupBy(SOURCE_FILE, SERVICE).agg(count("*").alias("n"), normalized_name)
    )
    joined_df = lookup_join(services_df, node_counts, [SERVICE], [SOURCE_FILE])
    joined_df = lookup_join(joined_df, normalized_df, ["_loose_name"], [SOURCE_FILE])
    n_sites = zeroifnull(F.col("count"))
    conditions = {
        "n_matched": n_sites > 0,
        "n_multiplied": n_sites > 1,
        "n_near": (n_sites == 0) & F.col("is_near"),
    }
    return (
        joined_df.groupBy(SOURCE_FILE)
        .agg(
            F.sum("n").alias("n_lines"),
            *(
                F.sum(when(condition, F.col("n")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .withColumn("match_rate", F.col("n_matched") / F.col("n_lines"))
        .withColumn("passed", F.col("match_rate") >= min_rate)
    )
