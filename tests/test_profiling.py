"""Test profiling on edge-case tables and compare approximate statistics with exact values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from linkgauge.execution import create_local_dataframe
from linkgauge.operators import profile
from linkgauge.queries import parsing, profiling
from tests.builders import day
from tests.compare import assert_same_rows

EDGE_CASE_SCHEMA = (
    "row_id long, `a.b` double, big long, note string, flag boolean, seen timestamp_ntz"
)


@pytest.fixture
def odd(spark):
    rows = [
        (1, math.nan, 2**60, None, True, day(0.9)),
        (2, -0.0, 2**60 + 1, None, True, day(2.1)),
        (3, 0.0, None, None, True, None),
        (4, math.inf, 2**60, None, None, None),
    ]
    return create_local_dataframe(spark, rows, EDGE_CASE_SCHEMA)


def test_profiles_edge_case_columns(odd):
    columns = (
        "column_name",
        "kind",
        "n_missing",
        "n_unique",
        "n_levels",
        "sample_row_id",
        "sample_value",
        "is_constant",
    )
    expected = [
        ("a.b", "numeric", 1, 2, 3, 2, "0.0", False),
        ("big", "numeric", 1, 2, 3, 1, str(2**60), False),
        ("note", "text", 4, 0, 1, None, "", True),
        ("flag", "text", 1, 1, 2, 1, "true", True),
    ]
    assert_same_rows(
        profile.profile_columns(odd, odd.columns[1:5]).select(*columns), expected
    )
    expected_masks = [(1, "10", 1), (2, "00", 0), (3, "01", 1), (4, "00", 0)]
    assert_same_rows(profile.mask_missing(odd, ["a.b", "big"]), expected_masks)
    assert_same_rows(
        profile.rank_incomplete_columns(odd).where("n_infinite > 0"),
        [("a.b", 1, 1, 0.25, 3)],
    )


def test_time_coverage_counts_elapsed_days_not_calendar_dates(odd):
    assert_same_rows(profile.time_coverage(odd, "seen"), [(day(0.9), day(2.1), 1, 4)])


def assert_close_to_exact_density(curves: pd.DataFrame, values_by_column: dict) -> None:
    for name, curve in curves.sort_values("point_no").groupby("column_name"):
        values = np.asarray(values_by_column[name], dtype=float)
        values = values[np.isfinite(values)]
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        exact = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(
            axis=1
        ) / (bandwidth * math.tau**0.5)
        assert curve.x.to_numpy() == pytest.approx(grid)
        assert np.abs(curve.density.to_numpy() - exact).max() <= 0.003 * exact.max()


def test_density_curves_match_exact_kde(spark, data_dir):
    curves = profiling.density_curves(spark, data_dir).toPandas()
    assert len(curves) == 6 * 200
    assert_close_to_exact_density(
        curves, pd.read_parquet(f"{data_dir}/link_history.parquet")
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    history_pdf = pd.read_parquet(f"{data_dir}/link_history.parquet")
    groups = {
        "all": history_pdf,
        **dict(
            list(history_pdf.groupby(history_pdf.fecha_archivo.dt.strftime("%Y-%m")))
        ),
    }
    estimates = profiling.approx_numeric_summary(spark, data_dir).collect()
    assert len(estimates) == 11 * len(groups)
    for row in estimates:
        values = groups[row.report_month][row.column_name].to_numpy(float)
        values = np.sort(values[np.isfinite(values)])
        n = len(values)
        assert (row.n_values, row.min_value, row.max_value) == (
            n,
            values[0],
            values[-1],
        )
        for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            min_rank = max(math.floor((p - 0.001) * n), 1)
            max_rank = min(math.ceil((p + 0.001) * n) + 1, n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_cardinalities_are_within_five_percent(spark, data_dir):
    lines_pdf = pd.read_parquet(f"{data_dir}/traffic_lines.parquet").drop(
        columns="line_id"
    )
    estimates = parsing.approx_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == list(lines_pdf)
    for row in estimates:
        values = lines_pdf[row.column_name]
        assert row.n_values == values.count()
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        assert row.is_category == (row.n_distinct + values.hasnans < 5000)
