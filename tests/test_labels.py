"""Test labelling, cleaning and splits against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from linkgauge.config import RiskConfig
from linkgauge.errors import InputError
from linkgauge.execution import create_local_dataframe
from linkgauge.operators import splits
from linkgauge.operators.labels import label_readings
from linkgauge.plans.features import normalize_readings, build_feature_table
from linkgauge.plans.label_tables import ReadingLabels, flag_late
from linkgauge.queries import labels as queries
from linkgauge.schema import EVENT, LABEL
from tests import brute_force
from tests.builders import HISTORY_SCHEMA, READING_SCHEMA, day, make_history_rows
from tests.compare import assert_same_rows

LOAD_VALUES = [None, math.nan, 0.1, 0.1, 0.1, 0.69, 0.7, math.inf]
readings = st.lists(
    st.tuples(
        st.sampled_from(["hub", "hub", "Hub", "", None]),
        st.none() | st.integers(-60, 60).map(lambda half_days: day(half_days / 2)),
        st.sampled_from(LOAD_VALUES),
        st.sampled_from(LOAD_VALUES[:5]),
    ),
    min_size=20,
    max_size=80,
)


def make_random_readings(size: int) -> list[tuple]:
    rng = random.Random(size)
    times = [None, day(0), day(0), *(day(rng.randrange(600) / 2) for _ in range(60))]
    nodes = ["hub", "hub", "a", "b", "c", None]
    loads = LOAD_VALUES + [0.1] * 9
    return [
        (3 * n, rng.choice(nodes), rng.choice(times), rng.choice(loads), 0.1)
        for n in range(size)
    ]


def sort_ids_by_time(rows: list[tuple]) -> list[int]:
    return [
        row[0]
        for row in sorted(
            rows, key=lambda row: (row[2] is None, row[2] or day(0), row[0])
        )
    ]


def test_label_window_boundaries(spark, either_join):
    cases = [
        (("A", day(-1), 0.1, 0.1), 0, 0),
        (("A", day(0), 0.1, 0.1), 0, 1),
        (("A", day(30), 0.7, 0.1), 1, 0),
        (("A", day(30), 0.1, 0.1), 0, 0),
        (("A", None, 0.9, 0.9), 1, 0),
        (("B", day(15), math.nan, 0.2), 0, 0),
        ((None, day(-30_000), None, 0.8), 1, 1),
        ((None, day(-29_999.5), 0.9, None), 1, 0),
    ]
    df = create_local_dataframe(
        spark, [(n, *case[0]) for n, case in enumerate(cases)], READING_SCHEMA
    )
    assert_same_rows(
        label_readings(df).select("row_id", EVENT, LABEL),
        [(n, *c[1:]) for n, c in enumerate(cases)],
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(readings, st.sampled_from([0, 1, 7, 30]))
def test_labels_match_brute_force(spark, generated_rows, horizon):
    rows = [(row_id, *row) for row_id, row in enumerate(generated_rows)]
    labelled_df = label_readings(
        create_local_dataframe(spark, rows, READING_SCHEMA), horizon_days=horizon
    )
    assert_same_rows(
        labelled_df.select("row_id", LABEL),
        brute_force.compute_risk_labels(rows, horizon).items(),
    )


def test_labelling_rejects_invalid_arguments(spark):
    df = create_local_dataframe(spark, [], READING_SCHEMA)
    for threshold, horizon in (
        (0, 30),
        (101, 30),
        (math.nan, 30),
        (0.7, -1),
        (0.7, 1.5),
    ):
        with pytest.raises(ValueError, match="must"):
            label_readings(df, threshold, horizon)
    with pytest.raises(InputError, match="node_name"):
        label_readings(df.drop("node_name"))


def test_merging_late_readings_matches_full_recompute(spark, tmp_path, tiny_ranges):
    rows = make_random_readings(200)
    df = create_local_dataframe(spark, rows, READING_SCHEMA)
    late_ids = {
        row[0]
        for n, row in enumerate(rows)
        if row[2] and any(r[2] and r[2] > row[2] for r in rows[:n])
    }
    assert {row.row_id for row in flag_late(df).filter("is_late").collect()} == late_ids

    before = brute_force.compute_risk_labels(rows[:170])
    after = brute_force.compute_risk_labels(rows)
    label_store = ReadingLabels(spark, str(tmp_path))
    label_store.rebuild(df.filter(col("row_id") < rows[170][0]))
    incoming_df = df.filter(col("row_id") >= rows[160][0])
    changes = [
        (n, "updated" if n in before else "inserted", before.get(n), after[n])
        for n in after
    ]
    assert_same_rows(
        label_store.merge(incoming_df),
        [change for change in changes if change[2] != change[3]],
    )
    assert label_store.merge(incoming_df).isEmpty()
    assert_same_rows(label_store.table.read().select("row_id", LABEL), after.items())


def test_zero_horizon_excludes_event_from_features(spark):
    df = create_local_dataframe(spark, make_history_rows(2, 5), HISTORY_SCHEMA)
    features = build_feature_table(df, RiskConfig(horizon_days=0))
    assert features.numeric == [
        "average_receive_bps",
        "canal_critico",
        "hour",
        "day_of_week",
        "month",
    ]
    assert features.text == ["servicio", "medio"]
    assert build_feature_table(df.limit(0)).matrix.isEmpty()


def test_normalizes_spreadsheet_headers_and_adds_row_id(spark):
    rows = [("B", "2025-09-08"), ("A", "2025-09-07T00:30:00.000"), ("A", "soon")]
    normalized_df = normalize_readings(
        create_local_dataframe(spark, rows, "`NODE NAME` string, FECHA_ARCHIVO string")
    )
    assert normalized_df.columns == ["node_name", "fecha_archivo", "row_id"]
    assert_same_rows(
        normalized_df, [("A", None, 1), ("A", day(6 + 1 / 48), 2), ("B", day(7), 3)]
    )


@pytest.mark.parametrize("size", [0, 3, 203])
def test_time_splits_have_exact_sizes(spark, size, tiny_ranges):
    rows = make_random_readings(size)
    df = create_local_dataframe(spark, rows, READING_SCHEMA)
    sorted_ids = sort_ids_by_time(rows)
    n_train = size * 4 // 5
    n_fit, fold_size = n_train * 85 // 100, size // 4
    subsets = (
        ["fit"] * n_fit + ["valid"] * (n_train - n_fit) + ["test"] * (size - n_train)
    )
    ranked_df = splits.fit_valid_test_split(df).select("row_id", "time_rank", "subset")
    assert_same_rows(ranked_df, zip(sorted_ids, range(size), subsets, strict=True))
    expected_folds = [
        (fold, row_id, "train" if rank < size - (3 - fold) * fold_size else "valid")
        for fold in range(3 if fold_size else 0)
        for rank, row_id in enumerate(sorted_ids[: size - (2 - fold) * fold_size])
    ]
    assert_same_rows(
        splits.expanding_window_folds(df).select("fold", "row_id", "subset"),
        expected_folds,
    )


def test_split_boundary_handles_tied_and_null_timestamps(spark, tiny_ranges):
    rows = [
        (n, "hub", [day(6), day(6.5), day(n), None][n % 4], 0.1, 0.1)
        for n in range(120)
    ]
    df = create_local_dataframe(spark, rows, READING_SCHEMA)
    splitter = splits.TimeSplitter(df)
    for count in (0, 20, 50, 90, 110, 120):
        assert {
            row.row_id for row in df.filter(splitter.first(count)).collect()
        } == set(sort_ids_by_time(rows)[:count])
        assert df.filter(~splitter.first(count)).count() == 120 - count


def test_random_splits_are_stratified_and_independent_of_row_order(
    spark, tmp_path, tiny_ranges
):
    rows = make_history_rows()
    for name, input_rows in (("a", rows), ("b", rows[::-1])):
        create_local_dataframe(spark, input_rows, HISTORY_SCHEMA).write.parquet(
            f"{tmp_path}/{name}/link_history.parquet"
        )
    labels = brute_force.compute_risk_labels(rows[:-4] + rows[-1:])
    class_counts = Counter(labels.values())

    holdout_rows = queries.stratified_holdout(spark, f"{tmp_path}/a").collect()
    fold_rows = queries.stratified_folds(spark, f"{tmp_path}/a").collect()
    assert (
        {row[0]: row[1] for row in holdout_rows}
        == {row[0]: row[1] for row in fold_rows}
        == labels
    )
    for label, size in class_counts.items():
        assert (
            abs(sum(row[1:] == (label, "valid") for row in holdout_rows) - 0.15 * size)
            <= 0.5
        )
        assert (
            np.ptp(
                list(Counter(row.fold for row in fold_rows if row[1] == label).values())
            )
            <= 1
        )
    assert (
        abs(
            np.corrcoef(
                [(row.row_id, row.subset == "valid") for row in holdout_rows],
                rowvar=False,
            )[0, 1]
        )
        < 0.1
    )
    assert_same_rows(queries.stratified_holdout(spark, f"{tmp_path}/b"), holdout_rows)
    assert_same_rows(queries.stratified_folds(spark, f"{tmp_path}/b"), fold_rows)


def test_bounded_sample_has_exact_size_and_is_uniform_and_deterministic(
    spark, small_data_dir
):
    population_df = spark.range(50_000).toDF("row_id")
    sample = splits.bounded_sample(population_df, 3_000).collect()
    assert sorted(row.sample_no for row in sample) == list(range(1, 3_001))
    assert len({row.row_id for row in sample}) == 3_000
    assert all(
        230 < count < 370
        for count in Counter(row.row_id // 5_000 for row in sample).values()
    )
    assert_same_rows(splits.bounded_sample(population_df.repartition(7), 3_000), sample)

    full_sample_df = queries.bounded_sample(spark, small_data_dir).drop("sample_no")
    history_df = spark.read.parquet(f"{small_data_dir}/link_history.parquet")
    assert_same_rows(full_sample_df, history_df.select(full_sample_df.columns))
