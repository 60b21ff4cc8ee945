"""Tests for the core join, ranking and quantile operators against brute-force results on skewed input."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    repeat,
    spark_partition_id,
    when,
)

from linkgauge import execution
from linkgauge.execution import run_concurrently, measure, create_local_dataframe
from linkgauge.operators import joins, ordering
from linkgauge.operators.joins import lookup_join, semi_join
from linkgauge.operators.quantiles import exact_medians, exact_quantiles
from linkgauge.sources.tables import BatchTable
from tests.compare import assert_same_rows, get_query_plan


@pytest.fixture
def skewed_rows() -> list[tuple]:
    rng = random.Random(3)
    groups = ["hub"] * 200 + [None] * 60 + [f"g{i % 70}" for i in range(140)]
    rng.shuffle(groups)
    steps = [None, *range(6)]
    return [
        (row_id, group, rng.choice(steps), rng.randint(-5, 9))
        for row_id, group in enumerate(groups)
    ]


@pytest.fixture
def skewed(spark, skewed_rows) -> DataFrame:
    return create_local_dataframe(
        spark, skewed_rows, "id long, site string, step int, amount long"
    )


def test_lookup_join_keeps_every_row_once_per_match(
    spark, skewed, skewed_rows, either_join
):
    lookup_rows = [
        ("hub", "a"),
        ("hub", "b"),
        ("hub", "b"),
        (None, "nobody"),
        ("g1", "c"),
        ("unused", "d"),
    ]
    joined_df = lookup_join(
        skewed,
        create_local_dataframe(spark, lookup_rows, "site string, note string"),
        ["site"],
        ["id"],
    )
    expected = [
        (*row, note)
        for row in skewed_rows
        for note in [n for site, n in lookup_rows if site == row[1]] or [None]
    ]
    assert_same_rows(joined_df, expected)


def test_joins_with_empty_sides(spark, skewed, either_join):
    empty_df = create_local_dataframe(spark, [], "site string")
    assert semi_join(skewed, empty_df, ["id"]).isEmpty()
    assert semi_join(skewed.limit(0), skewed.select("site"), ["id"]).isEmpty()
    assert lookup_join(skewed, empty_df, ["site"], ["id"]).count() == 400


@pytest.mark.parametrize("hot_side", ["facts", "lookup"])
def test_salting_spreads_hot_key_across_partitions(spark, hot_side, no_broadcast):
    uniform_df = spark.range(40_000).withColumn("key", col("id"))
    skewed_df = uniform_df.withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    facts_df, lookup_df = (
        (skewed_df, uniform_df) if hot_side == "facts" else (uniform_df, skewed_df)
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = lookup_join(
            facts_df, lookup_df.selectExpr("key", "key AS note"), ["key"], ["id"]
        )
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(spark_partition_id())
            .agg(count("note"))
            .collect()
        ]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 40_000 / 4


@pytest.mark.parametrize("n_rows", [20_000, 60_000])
def test_shuffle_join_bounds_partition_size(spark, n_rows, no_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "MAX_PARTITION_CELLS", 4_000)
    facts_df = spark.range(n_rows).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined_df = lookup_join(
        facts_df,
        spark.range(n_rows).selectExpr("id AS key", "id AS note"),
        ["key"],
        ["id"],
    )
    partition_sizes = [
        row[1]
        for row in joined_df.groupBy(spark_partition_id()).agg(count("note")).collect()
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) * len(facts_df.columns) < 4_000
    assert get_query_plan(joined_df).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_repartitioned_join_preserves_key_matching(
    spark, hashes_collide, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_PARTITION_CELLS", 5)
    if hashes_collide:
        monkeypatch.setattr(
            F, "xxhash64", lambda *cols: pmod(F.hash(*cols), lit(2)).cast("long")
        )
    keys = [
        (1, None),
        (None, 1.0),
        (None, None),
        (2, math.nan),
        (3, -0.0),
        (3, 0.0),
        (4, 4.0),
    ]
    facts_df = create_local_dataframe(
        spark,
        [(n, *key) for n, key in enumerate(keys)],
        "id long, zone int, rate double",
    )
    lookup_rows = [
        (1, None, "a"),
        (1, None, "a"),
        (None, None, "b"),
        (2, math.nan, "c"),
        (3, 0.0, "d"),
        (5, 4.0, "e"),
    ]
    lookup_df = create_local_dataframe(
        spark, lookup_rows, "zone long, rate double, note string"
    )
    expected = [
        (0, "a"),
        (0, "a"),
        (1, None),
        (2, "b"),
        (3, "c"),
        (4, "d"),
        (5, "d"),
        (6, None),
    ]
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["zone", "rate"], ["id"]).select("id", "note"),
        expected,
    )


def test_task_retries_do_not_change_results(
    spark, skewed, tmp_path, no_broadcast, tiny_ranges
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this executor is lost")

    def run_job(df: DataFrame, table_name: str) -> DataFrame:
        site_counts = measure(df.groupBy("site").count())
        joined_df = lookup_join(df, site_counts, ["site"], ["id"])
        ranked_df = ordering.ranked(joined_df, ["id"], "place", ["site"], n_rows=400)
        return BatchTable(spark, f"{tmp_path}/{table_name}").replace(ranked_df).read()

    flaky_df = skewed.mapInArrow(fail_on_first_attempt, skewed.schema)
    assert measure(flaky_df).n_bytes == measure(skewed).n_bytes
    assert_same_rows(run_job(flaky_df, "retried"), run_job(skewed, "smooth"))


def test_running_aggregates_cross_range_boundaries(skewed, skewed_rows, tiny_ranges):
    sums, maxima = [], []
    for site in {row[1] for row in skewed_rows}:
        rows = sorted(
            (r for r in skewed_rows if r[1] == site),
            key=lambda r: (r[2] is not None, r[2] or 0, r[0]),
        )
        amounts = [row[3] for row in rows]
        sums += [
            (*row, acc, sum(amounts))
            for row, acc in zip(rows, accumulate(amounts), strict=True)
        ]
        maxima += [
            (*row, acc, max(amounts))
            for row, acc in zip(rows, accumulate(amounts, max), strict=True)
        ]
    assert_same_rows(
        ordering.running_sums(skewed, ["step", "id"], {"run": col("amount")}, ["site"]),
        sums,
    )
    assert_same_rows(
        ordering.running_maxima(
            skewed, ["step", "id"], {"run": col("amount")}, ["site"]
        ),
        maxima,
    )


def test_range_partitioning_splits_hot_group_evenly(spark):
    site = when(col("id") % 3 == 0, "hub").otherwise(col("id").cast("string"))
    df = spark.range(64_000).withColumn("site", site)
    partition_id = ordering._range_partition_id(
        df, [col("site"), col("id")], 64_000, 32
    )
    partition_sizes = [
        row["count"] for row in df.groupBy(partition_id).count().collect()
    ]
    assert max(partition_sizes) < 3 * 64_000 / 32


def test_with_lead_crosses_partition_boundaries(spark, tiny_ranges):
    rows = [
        (site, n, n * 10)
        for site, size in (("a", 23), ("b", 5), (None, 1))
        for n in range(1, size + 1)
    ]
    group_sizes = Counter(row[0] for row in rows)
    df = create_local_dataframe(spark, rows, "site string, place long, amount long")
    expected = [
        (*row, row[2] + 10 if row[1] < group_sizes[row[0]] else None) for row in rows
    ]
    assert_same_rows(
        ordering.with_lead(df, "place", {"next": col("amount")}, ["site"]), expected
    )


def test_keep_last(skewed, skewed_rows):
    assert_same_rows(
        ordering.keep_last(skewed, ["site"], ["id"]),
        {row[1]: row for row in skewed_rows}.values(),
    )


@pytest.mark.parametrize("size", [1, 2, 4, 30_001])
def test_quantiles_are_exact(spark, size):
    rng = np.random.default_rng(size)
    columns = {
        "heavy_tail": rng.pareto(0.5, size),
        "mostly_zero": np.where(rng.random(size) < 0.6, 0.0, rng.normal(size=size)),
        "two_values": np.arange(size) % 2 * 1.0,
    }
    rows = [
        (*values, None)
        for values in zip(
            *(column.tolist() for column in columns.values()), strict=True
        )
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "heavy_tail double, mostly_zero double, two_values double, empty double",
    )
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0]
    actual = exact_quantiles(
        df, {name: col(name) for name in df.columns}, probabilities
    )
    assert actual.pop("empty") == [None] * 5
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-12
        )


def test_quantiles_stay_exact_when_approx_quantile_is_wrong(spark, monkeypatch):
    df = spark.range(1001)
    monkeypatch.setattr(type(df), "approxQuantile", lambda *_: [[3.0, 4.0]])
    assert exact_medians(df, {"id": col("id")}) == {"id": 500.0}


def test_medians_handle_infinite_values(spark):
    rows = [(1.0, -math.inf), (math.inf, 2.0), (math.inf, 4.0), (None, math.inf)]
    df = create_local_dataframe(spark, rows, "a double, b double")
    assert exact_medians(df, {"a": col("a"), "b": col("b")}) == {
        "a": math.inf,
        "b": 3.0,
    }


def test_measured_size_is_uncompressed(spark):
    measured = measure(spark.range(100).withColumn("note", repeat(lit("x"), 10_000)))
    assert measured.frame.count() == 100
    assert measured.n_bytes > 1_000_000
    assert spark.conf.get("spark.checkpoint.dir") in measured.frame.inputFiles()[0]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def materialize_file() -> Path:
        return Path(
            urlparse(execution.materialize(spark.range(1)).inputFiles()[0]).path
        )

    unscoped_path = materialize_file()
    with execution.scratch_scope(spark):
        scoped_paths = [
            materialize_file(),
            *run_concurrently(spark, [materialize_file]),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert [
        path.exists() for path in (unscoped_path, *scoped_paths, materialize_file())
    ] == [True, False, False, True]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        execution.ensure_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, [lambda size=size: spark.range(size).count() for size in (5, 1, 3)]
    ) == [5, 1, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
