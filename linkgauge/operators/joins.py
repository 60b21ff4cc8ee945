"""Skew-tolerant left joins between a large fact table and a lookup table."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from linkgauge.execution import SizedTable, materialize, measure, get_shuffle_partitions
from linkgauge.functions.names import col
from linkgauge.operators.columns import select_columns

BROADCAST_LIMIT_SETTING = "spark.linkgauge.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024**2

# Skewed keys are salted so that each bucket holds at most 1/N of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4
# Each sort-merge join task sorts its rows in memory. This many cells (rows x columns) take a few hundred megabytes.
MAX_PARTITION_CELLS = 6_000_000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a lookup table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(table: SizedTable) -> bool:
    return table.n_bytes <= get_broadcast_limit(table.frame.sparkSession)


def left_join(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on same-named keys using null-safe equality. Each key column appears once in the result."""
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return facts.join(lookup.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | SizedTable,
    keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Run :func:`left_join`, choosing the join strategy from the measured size of the lookup table.

    A lookup within the broadcast limit is broadcast to avoid shuffling the facts; a larger one uses
    :func:`salted_join`. Pass a :class:`SizedTable` to reuse a lookup across joins.
    """
    sized_lookup = lookup if isinstance(lookup, SizedTable) else measure(lookup)
    if fits_broadcast(sized_lookup):
        return left_join(facts, broadcast(sized_lookup.frame), keys)
    # Salt by row index, since duplicate lookup rows differ only in their position in the stored file.
    indexed_lookup_df = sized_lookup.frame.withColumn(
        "_entry_no", F.col("_metadata.row_index")
    )
    return salted_join(facts, indexed_lookup_df, keys, spread_by, ["_entry_no"]).drop(
        "_entry_no"
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    spread_lookup_by: Sequence[str] = (),
) -> DataFrame:
    """Run :func:`left_join` as a shuffle join, salting each skewed key on whichever side it is skewed.

    A row's salt is a hash of columns that vary within a key, which keeps it deterministic across task retries.
    The row is then replicated to every salt bucket that its key has on the other side.

    Inputs too large for the session's shuffle partition count get more partitions, keeping task size bounded.
    """
    key_counts_df = _count_rows_per_key(facts, lookup, keys)
    totals = key_counts_df.agg(
        *(
            zeroifnull(F.sum(side)).alias(side)
            for side in key_counts_df.columns[len(keys) :]
        )
    ).first()
    n_cells = sum(
        n_rows * len(df.columns)
        for n_rows, df in zip(totals, (facts, lookup), strict=True)
    )
    default_partitions = get_shuffle_partitions(facts.sparkSession)
    n_partitions = max(math.ceil(n_cells / MAX_PARTITION_CELLS), default_partitions)
    join_fn = (
        left_join
        if n_partitions == default_partitions
        else partial(_partitioned_join, n_partitions=n_partitions)
    )
    skewed_keys_df = broadcast(
        _find_skewed_keys(
            key_counts_df, totals.asDict(), SALT_BUCKETS_PER_PARTITION * n_partitions
        )
    )

    def add_salt(
        df: DataFrame, salt_col: str, other_salt_col: str, hash_cols: Sequence[str]
    ) -> DataFrame:
        with_bucket_counts_df = left_join(df, skewed_keys_df, keys).fillna(
            1, [f"{salt_col}s", f"{other_salt_col}s"]
        )
        salt = pmod(xxhash64(lit(salt_col), *map(col, hash_cols)), f"{salt_col}s")
        other_salts = explode(
            sequence(lit(0).cast("long"), F.col(f"{other_salt_col}s") - 1)
        )
        return with_bucket_counts_df.withColumn(salt_col, salt).withColumn(
            other_salt_col, other_salts
        )

    salted_lookup_df = add_salt(
        lookup, "_entry_slice", "_fact_slice", spread_lookup_by
    ).drop("_fact_slices", "_entry_slices")
    # The merge hint stops Spark from broadcasting a lookup table that is only small when compressed.
    joined_df = join_fn(
        add_salt(facts, "_fact_slice", "_entry_slice", spread_by),
        salted_lookup_df.withColumn("_matched", lit(True)).hint("merge"),
        [*keys, "_fact_slice", "_entry_slice"],
    )
    # A replicated fact row always matches in some bucket, so drop the replicas that landed in an empty one.
    result_df = joined_df.filter(
        F.col("_matched").isNotNull() | (F.col("_entry_slices") == 1)
    )
    return result_df.drop(
        "_fact_slice", "_fact_slices", "_entry_slice", "_entry_slices", "_matched"
    )


def _partitioned_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Run :func:`left_join` with ``n_partitions`` partitions.

    Null-safe equality would make Spark reshuffle both sides to the session's partition count. To avoid that, the key
    hash is the only equi-join condition, and a range predicate on the keys themselves keeps the match exact.
    """
    key_schema = select_columns(facts, keys).union(select_columns(lookup, keys)).schema
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    fact_key, lookup_key = (
        struct(
            *(
                col(name).cast(field.dataType).alias(field.name)
                for name, field in zip(names, key_schema, strict=True)
            )
        )
        for names in (keys, aliases.values())
    )
    partitioned_lookup_df = lookup.withColumnsRenamed(aliases).repartition(
        n_partitions, xxhash64(lookup_key)
    )
    join_condition = (xxhash64(fact_key) == xxhash64(lookup_key)) & lookup_key.between(
        fact_key, fact_key
    )
    return (
        facts.repartition(n_partitions, xxhash64(fact_key))
        .join(partitioned_lookup_df, join_condition, "left")
        .drop(*aliases.values())
    )


def _count_rows_per_key(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count each key's fact rows as ``_fact_slices`` and its lookup rows as ``_entry_slices``."""
    keys_df = select_columns(facts, keys).withColumn("_is_fact", lit(True))
    keys_df = keys_df.unionByName(
        select_columns(lookup, keys).withColumn("_is_fact", lit(False))
    )
    side_conditions = {
        "_fact_slices": F.col("_is_fact"),
        "_entry_slices": ~F.col("_is_fact"),
    }
    return materialize(
        keys_df.groupBy(*map(col, keys)).agg(
            *(
                count_if(condition).alias(side)
                for side, condition in side_conditions.items()
            )
        )
    )


def _find_skewed_keys(
    key_counts_df: DataFrame, totals: Mapping[str, int], n_slices: int
) -> DataFrame:
    """Return the keys that need more than one salt bucket.

    ``_fact_slices`` and ``_entry_slices`` hold each side's bucket count, proportional to the key's row count. Fewer
    than n keys can each hold more than 1/n of a side, so the result has fewer than ``2 * n_slices`` rows.
    """
    rows_per_bucket = {side: max(total / n_slices, 1) for side, total in totals.items()}
    bucket_counts = {
        side: greatest(ceil(F.col(side) / rows_per_bucket[side]), lit(1))
        for side in totals
    }
    return key_counts_df.withColumns(bucket_counts).filter(greatest(*totals) > 1)


def semi_join(
    facts: DataFrame, keys_df: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Return the fact rows that match a row of ``keys_df`` on all of its columns, using :func:`lookup_join`."""
    joined_df = lookup_join(
        facts,
        keys_df.distinct().withColumn("_wanted", lit(True)),
        keys_df.columns,
        spread_by,
    )
    return joined_df.filter("_wanted").drop("_wanted")
