"""Queries against values worked out by hand, on tables small enough to check by eye, with cases on every edge."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from linkgauge.execution import create_local_dataframe
from linkgauge.queries import evaluation, labels, parsing, profiling
from linkgauge.schema import EVENT, RECEIVED_UTILIZATION, TRANSMIT_UTILIZATION
from tests.builders import READING_SCHEMA, day
from tests.compare import assert_same_rows

SCORES_SCHEMA = (
    "row_id long, model string, subset string, actual int, predicted_probability double"
)


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on tables given as ``name=(rows, schema)``."""

    def run(query, **tables):
        folder = f"{tmp_path}/{query.__name__}"
        for name, (rows, schema) in tables.items():
            create_local_dataframe(spark, rows, schema).coalesce(1).write.parquet(
                f"{folder}/{name}.parquet"
            )
        return query(spark, folder)

    return run


def scores(*pairs):
    """Outcomes and scores of one model, and two rows that must not count."""
    return [
        (number, "m", "test", *pair)
        for number, pair in enumerate([*pairs, (None, 0.9), (1, 1.5)])
    ], SCORES_SCHEMA


def readings(*rows, more: str = ""):
    """Each row is a node, a time, a received utilisation and the values of the ``more`` columns."""
    return [
        (number, *row[:3], 0.0, *row[3:]) for number, row in enumerate(rows)
    ], READING_SCHEMA + more


def make_column_data(*values, kind: str = "double"):
    return list(enumerate(values)), f"row_id long, x {kind}"


def test_per_class_report_counts_a_score_on_the_threshold_as_an_alert(ask):
    found = ask(
        evaluation.per_class_report,
        model_scores=scores(
            (1, 0.7), (1, 0.69), (0, 0.8), (0, 0.1), (0, 0.2), (0, 0.3)
        ),
    )
    expected = [
        ("0", 3 / 4, 3 / 4, 3 / 4, 4),
        ("1", 1 / 2, 1 / 2, 1 / 2, 2),
        ("macro", 5 / 8, 5 / 8, 5 / 8, 6),
        ("weighted", 2 / 3, 2 / 3, 2 / 3, 6),
        ("accuracy", None, None, 4 / 6, 6),
    ]
    assert_same_rows(found.drop("model", "subset"), expected)


def test_a_week_runs_across_the_year_end_but_a_month_does_not(ask):
    times = [
        datetime(2025, 12, 31),
        datetime(2026, 1, 4, 23, 59),
        datetime(2026, 1, 5),
        None,
    ]
    history = readings(*(("a", time, 0.0) for time in times))
    found = ask(
        evaluation.metrics_by_period,
        model_scores=scores((1, 0.8), (0, 0.9), (1, 0.1), (1, 0.9)),
        link_history=history,
    )
    expected = [
        ("week", date(2025, 12, 29), 2, 1, 0.5, 1.0, 2 / 3, 0.5),
        ("week", date(2026, 1, 5), 1, 1, 0.0, 0.0, 0.0, 1.0),
        ("month", date(2025, 12, 1), 1, 1, 1.0, 1.0, 1.0, 1.0),
        ("month", date(2026, 1, 1), 2, 1, 0.0, 0.0, 0.0, 0.5),
    ]
    assert_same_rows(found.drop("model"), expected)


def test_threshold_policies_accept_a_floor_met_exactly_and_take_the_highest_of_ties(
    ask,
):
    pairs = [
        (1, 0.9),
        (1, 0.9),
        (1, 0.5),
        (0, 0.5),
        (1, 0.2),
        *[(0, 0.2)] * 5,
        (0, 0.1),
    ]
    expected = [
        ("recall_floor", 0.5, 0.75, 0.75, 6.0),
        ("precision_floor", 0.2, 0.4, 1.0, 6.0),
        ("least_cost", 0.5, 0.75, 0.75, 6.0),
    ]
    assert_same_rows(
        ask(evaluation.threshold_policy, model_scores=scores(*pairs)).drop(
            "model", "subset"
        ),
        expected,
    )


def test_the_roc_curve_drops_only_points_between_equal_steps(ask):
    pairs = [
        (1, 0.9),
        (1, 0.8),
        (1, 0.7),
        (0, 0.6),
        (0, 0.5),
        (0, 0.5),
        (1, 0.4),
        (0, 0.4),
    ]
    points = [
        (0, None, 0, 0),
        (1, 0.9, 0, 1),
        (2, 0.7, 0, 3),
        (3, 0.6, 1, 3),
        (4, 0.5, 3, 3),
        (5, 0.4, 4, 4),
    ]
    found = ask(evaluation.roc_curve, model_scores=scores(*pairs))
    assert_same_rows(
        found.drop("model", "subset"),
        [(*point, point[2] / 4, point[3] / 4) for point in points],
    )


def test_calibration_never_splits_tied_scores(ask):
    # The nine edges are the second to tenth score: 0.1 three times, 0.5 five times, and 0.8.
    pairs = [
        *[(0, 0.1)] * 3,
        (1, 0.1),
        *[(1, 0.5)] * 2,
        *[(0, 0.5)] * 3,
        (1, 0.8),
        (0, 0.9),
    ]
    expected = [(0, 4, 0.1, 0.25), (3, 5, 0.5, 0.4), (8, 1, 0.8, 1.0), (9, 1, 0.9, 0.0)]
    assert_same_rows(
        ask(evaluation.calibration_table, model_scores=scores(*pairs)).drop(
            "model", "subset"
        ),
        expected,
    )


def test_label_sensitivity_includes_both_the_threshold_and_the_last_day(ask):
    history = readings(
        ("a", day(0), 0.1), ("a", day(7), 0.8), ("a", day(30), 0.9), ("b", day(1), 0.7)
    )
    positives = {70: (3, [3, 1, 1, 2]), 80: (2, [2, 1, 1, 2]), 90: (1, [1, 0, 0, 2])}
    expected = [
        (percent, horizon, 4, n_events, n_positive, n_positive / 4)
        for percent, (n_events, counts) in positives.items()
        for horizon, n_positive in zip((0, 7, 14, 30), counts, strict=True)
    ]
    assert_same_rows(ask(labels.label_sensitivity, link_history=history), expected)


def test_a_window_that_just_touches_the_test_period_is_embargoed(ask):
    history = readings(
        ("a", day(9), 0.1),
        ("a", day(10), 0.1),
        ("b", day(10), 0.1),
        ("b", day(11), 0.1),
        ("a", day(40), 0.9),
    )
    expected = [
        ("train", 1, 0, 0, day(9), day(9)),
        ("embargoed", 3, 1, 1, day(10), day(11)),
        ("test", 1, 0, 1, day(40), day(40)),
    ]
    assert_same_rows(ask(labels.label_reliability, link_history=history), expected)
    assert_same_rows(
        ask(labels.class_weights, link_history=history),
        [(0, 3, 0.75, 2 / 3, 1.0), (1, 1, 0.25, 2.0, 3.0)],
    )


def test_monthly_risk_looks_across_month_ends_and_summary_days_round_down(ask):
    history = readings(
        ("a", day(29.75), 0.1),
        ("a", day(30), 0.9),
        ("b", day(29.75), 0.1),
        ("b", day(91.5), 0.1),
        ("b", None, math.nan),
    )
    months = [("2025-09", 2, 1, 0.5), ("2025-10", 1, 0, 0.0), ("2025-12", 1, 0, 0.0)]
    assert_same_rows(
        ask(profiling.monthly_volume_and_risk, link_history=history), months
    )
    assert_same_rows(
        ask(profiling.dataset_summary, link_history=history),
        [(5, 4, 2, 1, 2, 0.1, 0.2, day(29.75), day(91.5), 61)],
    )


def test_drift_needs_ten_finite_values_in_each_end_month(ask):
    rows = [
        (
            "a",
            day(35 * step),
            0.1,
            float(step),
            math.inf if step == n == 0 else float(step),
        )
        for step in range(3)
        for n in range(10)
    ]
    found = ask(
        profiling.feature_drift,
        link_history=readings(*rows, more=", rising double, one_short double"),
    )
    score = 2 / math.sqrt(20 / 29)
    assert_same_rows(
        found,
        [
            ("rising", "2025-09", "2025-11", 0.0, 2.0, score),
            ("month", "2025-09", "2025-11", 9.0, 11.0, score),
        ],
    )


def test_a_value_on_a_bin_edge_goes_up_but_the_maximum_stays_in_the_last_bin(ask):
    found = ask(
        profiling.spread_histograms,
        link_history=make_column_data(
            *[0.0] * 96, 1.99, 2.0, 58.0, 60.0, math.inf, None
        ),
    )
    counts = {0: 97, 1: 1, 29: 2}
    assert_same_rows(
        found,
        [
            ("x", number, 2.0 * number, 2.0 * number + 2, counts.get(number, 0))
            for number in range(30)
        ],
    )


def test_a_value_on_a_fence_is_no_outlier(ask):
    # The quartiles of the 21 values are 10, 15 and 20, which puts the fences at -5 and 35.
    values = [-5.5, -5.0, *[10.0] * 8, 15.0, *[20.0] * 8, 35.0, 35.5, math.nan]
    assert_same_rows(
        ask(profiling.outlier_box_stats, link_history=make_column_data(*values)),
        [("x", 21, 10.0, 15.0, 20.0, -5.0, 35.0, 2, 200 / 21)],
    )


def test_tied_categories_go_by_code_point_with_null_last(ask):
    history = make_column_data("z", "z", None, "a", "B", "á", " a", kind="string")
    ranking = [
        ("x", 1, "z", 2),
        ("x", 2, " a", 1),
        ("x", 3, "B", 1),
        ("x", 4, "a", 1),
        ("x", 5, "á", 1),
        ("x", 6, None, 1),
    ]
    assert_same_rows(
        ask(profiling.top_categories, link_history=history),
        [(*row, 6) for row in ranking],
    )
    assert_same_rows(ask(profiling.frequent_values, link_history=history), ranking[:5])


def test_shares_correlations_and_leaks_against_the_label(ask):
    # The labels are 1, 1, 0, 0 and the events 0, 0, 1, 0.
    rows = [
        ("a", day(0), 0.1, "x", 9.0, 1.0),
        ("a", day(7), 0.1, None, 9.0, 2.0),
        ("a", day(14), 0.9, "x", 5.0, 3.0),
        ("b", day(0), 0.1, "x", 5.0, math.inf),
    ]
    history = readings(*rows, more=", medio string, twin double, slope double")
    shares = [("medio", 1, "x", 3, 2 / 3, 1 / 3), ("medio", 2, None, 1, 0.0, 1.0)]
    assert_same_rows(
        ask(profiling.category_target_shares, link_history=history), shares
    )
    ranked = [
        ("twin", 4, 1.0, 1),
        ("slope", 3, -math.sqrt(3) / 2, 2),
        (EVENT, 4, -1 / math.sqrt(3), 3),
    ]
    assert_same_rows(ask(profiling.target_correlations, link_history=history), ranked)
    named = [
        (horizon, f"{side}_percent_utilization", "name_pattern", None)
        for horizon in (0, 30)
        for side in ("received", "transmit")
    ]
    leaks = [
        *named,
        (30, "twin", "high_target_corr", 1.0),
        (0, EVENT, "high_target_corr", 1.0),
    ]
    assert_same_rows(ask(profiling.leakage_candidates, link_history=history), leaks)


def test_the_parse_audit_tells_three_kinds_of_zero_apart(ask):
    lines = [
        (text,) for text in (None, "0 Kbps", "0,0", "n/a", "", "2 Gbps")
    ], "velocidad string"
    assert_same_rows(
        ask(parsing.measure_parse_audit, traffic_lines=lines),
        [("velocidad", 1, 2, 2, 1)],
    )


def test_only_a_calm_date_ends_an_episode_and_a_warning_may_come_thirty_days_ahead(ask):
    history = readings(
        *[
            ("a", day(-31), 0.1),
            ("a", day(-30), 0.1),
            ("a", day(-0.5), 0.1),
            ("a", day(0), 0.7),
            ("a", day(0), 0.1),
        ],
        *[
            ("a", day(90), 1.4),
            ("a", day(90), 0.8),
            ("a", day(91.25), math.nan),
            ("a", day(95), 0.9),
            ("a", None, 0.9),
        ],
    )
    episodes = [
        ("a", day(0), day(90), day(91.25), 2, 3, 1.4),
        ("a", day(95), day(95), None, 1, 1, 0.9),
    ]
    assert_same_rows(ask(labels.saturation_episodes, link_history=history), episodes)
    scored = scores(
        *(
            (0, score)
            for score in (0.9, 0.7, 0.1, 0.9, 0.9, 0.2, math.nan, 0.8, 0.9, 0.9)
        )
    )
    warnings = [
        ("m", "a", day(0), 2, 1, day(-30), 30),
        ("m", "a", day(95), 2, 1, day(91.25), 3),
    ]
    assert_same_rows(
        ask(evaluation.alert_lead_time, link_history=history, model_scores=scored),
        warnings,
    )
