from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from fractions import Fraction
from unittest import mock

import pytest

from linkgauge.execution import create_local_dataframe
from linkgauge.llm import mixing, queries
from linkgauge.llm.mixing import mix_sources
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpus import with_conflicting_columns


def make_source_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return with_conflicting_columns(
        create_local_dataframe(spark, enumerate(sources), "doc_id long, source string")
    )


@pytest.mark.parametrize("block_size", [1, 4])
def test_every_prefix_stays_within_one_block_of_target_weights(
    spark, tiny_ranges, block_size
):
    # Ordering by deadline alone would put the highest-weight source three blocks ahead of its target here.
    weights = {"web": 8, None: 1, "a": 1, "b": 1, "c": 1, "d": 1}
    docs_df = make_source_df(
        spark, {"web": 200, None: 3, "a": 30, "b": 7, "c": 10, "d": 10, "unwanted": 5}
    )
    mixed_rows = mix_sources(docs_df, weights, block_size=block_size).collect()
    selected_rows = sorted(
        (row for row in mixed_rows if row.in_mix), key=lambda row: row.position
    )
    assert [row.position for row in selected_rows] == list(range(265))
    assert all(
        row.release <= row.slot < row.deadline
        and row.slot == row.position // block_size
        for row in selected_rows
    )

    slot_counts = Counter()
    for slot, row in enumerate(selected_rows[::block_size], 1):
        slot_counts[row.source] += 1
        assert all(
            abs(slot_counts[source] - Fraction(weight, 13) * slot) < 1
            for source, weight in weights.items()
        )
    assert sorted(row.doc_id for row in mixed_rows if row.epoch == 0) == list(
        range(265)
    )
    assert {
        (row.position, row.in_mix) for row in mixed_rows if row.source == "unwanted"
    } == {(None, False)}
    repeat_counts = Counter(
        row.doc_id for row in selected_rows if row.source is None
    ).values()
    assert len(repeat_counts) == 3
    assert max(repeat_counts) - min(repeat_counts) <= 1


def test_default_weights_downsample_dominant_source_regardless_of_partitioning(spark):
    docs_df = make_source_df(spark, {"web": 90, "books": 10})
    mixed_df = mix_sources(docs_df, exponent=0.5, resolution=4)
    assert_same_rows(
        mixed_df.filter("in_mix").groupBy("source", "target_share").agg({"*": "count"}),
        [("web", 0.75, 75), ("books", 0.25, 25)],
    )
    assert_same_rows(
        mix_sources(docs_df.repartition(3), exponent=0.5, resolution=4), mixed_df
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_query_plan(mixed_df))


def test_many_small_sources_get_target_shares_in_earliest_deadline_first_order(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "TASK_BITS", 13)
    sizes = {"web": 100} | {f"site{i}": 1 + i % 2 for i in range(5_001)}
    total_weight = sum(size**0.7 for size in sizes.values())
    mixed_rows = mix_sources(
        make_source_df(spark, sizes).select("doc_id", "source")
    ).collect()
    assert all(
        row.target_share == pytest.approx(sizes[row.source] ** 0.7 / total_weight)
        for row in mixed_rows
    )
    assert all(
        row.release <= row.slot < row.deadline if row.in_mix else row.slot is None
        for row in mixed_rows
    )

    free_slots = list(range(sum(sizes.values())))
    for row in sorted(
        (row for row in mixed_rows if row.in_mix),
        key=lambda row: (row.deadline, row.source),
    ):
        assert row.slot == free_slots.pop(bisect_left(free_slots, row.release))
    assert free_slots == []


def reference_source_order(weights: dict[str, float], n_slots: int) -> list[str]:
    shares = {
        source: Fraction(weight) / sum(map(Fraction, weights.values()))
        for source, weight in weights.items()
    }
    order, slot_counts = [], Counter()
    for slot in range(n_slots):
        eligible_sources = (
            source
            for source, share in shares.items()
            if slot_counts[source] // share <= slot
        )
        order.append(
            min(
                eligible_sources,
                key=lambda source: (
                    math.ceil((slot_counts[source] + 1) / shares[source]),
                    source,
                ),
            )
        )
        slot_counts[order[-1]] += 1
    return order


def test_skewed_weights_do_not_allocate_extra_slots(spark):
    weights = {"books": 1_000, "web": 999_000}
    with mock.patch.object(
        mixing, "_fill_slots", wraps=mixing._fill_slots
    ) as fill_slots_spy:
        mixed_df = mix_sources(
            make_source_df(spark, dict.fromkeys(weights, 1_000)), weights
        )
    assert fill_slots_spy.call_args.args[1:] == (2_000, 2_000)
    assert [
        row.source for row in mixed_df.filter("in_mix").orderBy("position").collect()
    ] == reference_source_order(weights, 2_000)


def test_report_matches_reference_earliest_deadline_first_order(
    spark, data_dir, database
):
    sizes = dict(
        database.sql(
            "SELECT source, count(*) FROM documents GROUP BY source"
        ).fetchall()
    )
    selected_rows = (
        queries.source_mix(spark, data_dir)
        .filter("in_mix")
        .orderBy("position")
        .collect()
    )
    assert [row.source for row in selected_rows] == reference_source_order(
        {s: n**0.7 for s, n in sizes.items()}, sum(sizes.values())
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_local_dataframe(
        spark,
        [(None, None), (None, None), (1, "a"), (1, "a")],
        "doc_id long, source string",
    )
    assert_same_rows(
        mix_sources(docs_df).select("doc_id", "position"),
        [(None, 0), (1, 1), (None, 2), (1, 3)],
    )
    assert mix_sources(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(docs_df, {"a": 0.5})
