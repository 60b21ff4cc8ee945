"""Test capacity forecasts, feature skew and calibration against hand-computed or brute-force results."""

from __future__ import annotations

import math
import random
from datetime import date

import numpy as np
import pytest
import yaml

from linkgauge import cli
from linkgauge.execution import create_local_dataframe
from linkgauge.ml import calibration
from linkgauge.ml.calibration import calibrate, fit_calibration
from linkgauge.operators.capacity import forecast_capacity
from linkgauge.operators.stability import population_stability
from linkgauge.sources.exports import read_csv
from linkgauge.sources.tables import BatchTable
from tests.builders import HISTORY_SCHEMA, READING_SCHEMA, day, make_history_rows
from tests.compare import assert_same_rows

PREDICTIONS_SCHEMA = (
    "model string, subset string, actual int, predicted_probability double"
)


def test_capacity_forecast_for_rising_falling_flat_and_new_links(spark):
    loads = {
        "rising": [
            (0, 0.1),
            (0.5, 0.2),
            (10, 0.3),
            (10, 0.3),
            (20, 0.4),
            (30, math.inf),
            (None, 0.9),
        ],
        "falling": [(0, 0.9), (1, 0.6), (2, 0.3)],
        "flat": [(0, 0.7), (1, 0.7), (2, 0.7)],
        "slow": [(0, 0.1), (100, 0.11), (200, 0.12)],
        "young": [(0, 0.8), (1, 1.8), (2, math.nan)],
        None: [(0, 0.5)],
    }
    rows = [
        (0, link, None if t is None else day(t), None, load)
        for link, series in loads.items()
        for t, load in series
    ]
    expected = [
        ("rising", 3, day(20).date(), 0.39, 0.01, 0.7, 30.0),
        ("falling", 3, day(2).date(), 0.87, -0.3, -8.7, None),
        ("flat", 3, day(2).date(), 0.7, 0.0, 0.7, 0.0),
        ("slow", 3, day(200).date(), 0.119, 0.0001, 0.123, None),
        ("young", 2, day(1).date(), 1.75, None, None, None),
    ]
    assert_same_rows(
        forecast_capacity(
            create_local_dataframe(spark, rows, READING_SCHEMA), link=["node_name"]
        ),
        expected,
    )


def test_psi_includes_bins_from_both_distributions(spark):
    def psi(*proportions: tuple[float, float]) -> float:
        return sum((p - q) * math.log(p / q) for p, q in np.maximum(proportions, 1e-4))

    schema = "seen timestamp_ntz, x double, never double, medio string"
    texts = ["FIBRA"] * 20 + ["RADIO"] * 18 + [" nan ", None]
    baseline_df = create_local_dataframe(
        spark,
        [(day(0), float(n // 20), None, text) for n, text in enumerate(texts)],
        schema,
    )
    rows = [
        (1e-8, 1.0, "FIBRA"),
        (0.5, 2.0, "fibra"),
        (5.0, 3.0, "RADIO"),
        (math.inf, None, "RADIO"),
    ]
    incoming_df = create_local_dataframe(
        spark, [(day(40), *row) for row in rows], schema
    ).union(baseline_df)
    expected = [
        (name, date(2025, 9, 1), 40, n, 0, 0.0)
        for name, n in (("x", 0), ("never", 40), ("medio", 2))
    ]
    expected += [
        (
            "x",
            date(2025, 10, 1),
            4,
            1,
            0,
            psi((0.25, 0.5), (0.25, 0.5), (0.25, 0), (0.25, 0)),
        ),
        ("never", date(2025, 10, 1), 4, 1, 0, psi((0.75, 0), (0.25, 1))),
        (
            "medio",
            date(2025, 10, 1),
            4,
            0,
            1,
            psi((0.25, 0.5), (0.75, 0.45), (0, 0.05)),
        ),
    ]
    assert_same_rows(
        population_stability(
            baseline_df, incoming_df, ["x", "never"], ["medio"], "seen"
        ),
        expected,
    )
    assert population_stability(
        baseline_df.limit(0), incoming_df, ["x"], ["medio"], "seen"
    ).isEmpty()


def reference_isotonic_regression(
    rows: list[tuple[int, float]], scores: list[float]
) -> list[float]:
    knots = sorted({score for _, score in rows})
    cum_positives, cum_counts = (
        np.cumsum(
            [
                0,
                *(
                    sum(actual or count_all for actual, score in rows if score == knot)
                    for knot in knots
                ),
            ]
        )
        for count_all in (0, 1)
    )

    def positive_rate(start: int, end: int) -> float:
        return (cum_positives[end] - cum_positives[start]) / (
            cum_counts[end] - cum_counts[start]
        )

    ends = range(1, len(knots) + 1)
    risks = [
        max(
            min(positive_rate(start, end) for end in ends[i:]) for start in range(i + 1)
        )
        for i in range(len(knots))
    ]
    return np.interp(scores, knots, risks).tolist()


def test_paged_calibration_matches_isotonic_regression(
    spark, monkeypatch, tiny_ranges, either_join
):
    monkeypatch.setattr(calibration, "PAGE_SCORES", 4)
    monkeypatch.setattr(calibration, "PAGES_PER_MERGE", 4)
    rng = random.Random(2)
    scores = [round(rng.uniform(0.1, 0.9), 2) for _ in range(150)]
    samples_by_model = {
        "sound": [(int(rng.random() < score), score) for score in scores],
        "backwards": [(int(score < 0.5), score) for score in scores],
        None: [(0, 0.0), (1, 1e-9), (1, 1.0)],
    }
    invalid_rows = [
        ("sound", "valid", *row)
        for row in ((None, 0.5), (2, 0.5), (1, math.nan), (1, -0.1))
    ]
    rows = [
        (model, "valid", *row)
        for model, samples in samples_by_model.items()
        for row in samples
    ]
    knots = fit_calibration(
        create_local_dataframe(spark, rows + invalid_rows, PREDICTIONS_SCHEMA)
    )

    test_scores = [0.0, 5e-10, 1.0, *scores[:20], *(rng.random() for _ in range(40))]
    expected = [
        (m, *row)
        for m, samples in samples_by_model.items()
        for row in zip(
            test_scores,
            reference_isotonic_regression(samples, test_scores),
            strict=True,
        )
    ]
    expected += [("unknown", 0.5, None), ("sound", 1.5, None), ("sound", None, None)]
    predictions_df = create_local_dataframe(
        spark,
        [row[:2] for row in expected],
        "model string, predicted_probability double",
    )
    assert_same_rows(calibrate(predictions_df, knots), expected)


def test_monitoring_commands_write_reports(spark, tmp_path):
    history_df = create_local_dataframe(
        spark, make_history_rows(), HISTORY_SCHEMA
    ).selectExpr("*", "'Gi0' AS nombre_de_interface")
    history_df.coalesce(1).write.parquet(f"{tmp_path}/history")
    rows = [
        ("a", "valid", 0, 0.6),
        ("a", "valid", 1, 0.6),
        ("a", "test", 1, 0.9),
        ("a", "test", 1, math.nan),
    ]
    create_local_dataframe(spark, rows, PREDICTIONS_SCHEMA).write.parquet(
        f"{tmp_path}/scores"
    )
    settings = {"input_path": f"{tmp_path}/history", "output_dir": str(tmp_path)}
    (tmp_path / "run.yaml").write_text(yaml.safe_dump(settings))
    commands = [
        ["forecast", f"--config={tmp_path}/run.yaml"],
        ["skew", f"--config={tmp_path}/run.yaml", f"--input={tmp_path}/history"],
        ["calibrate", f"--input={tmp_path}/scores", f"--output={tmp_path}"],
    ]
    assert [cli.main(command, spark) for command in commands] == [0, 0, 0]
    assert read_csv(spark, f"{tmp_path}/capacity_plan").count() == 40
    march_df = read_csv(spark, f"{tmp_path}/feature_skew").filter(
        "month_start = '2026-03-01'"
    )
    psi_by_column = {row.column_name: float(row.psi) for row in march_df.collect()}
    assert psi_by_column["servicio"] == pytest.approx(0, abs=0.01)
    assert psi_by_column["month"] > 1
    calibrated_df = BatchTable(spark, f"{tmp_path}/calibrated_scores").read()
    assert_same_rows(calibrated_df, [(*row, 0.5) for row in rows[:3]])
