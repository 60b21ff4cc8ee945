"""End-to-end warehouse tests: report ingestion, stable row IDs, extra features and row-independent scoring."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
import yaml

from linkgauge import cli
from linkgauge.config import RiskConfig
from linkgauge.execution import create_local_dataframe
from linkgauge.functions.names import extra_name
from linkgauge.ml.model import ModelStore
from linkgauge.plans.features import derive_features, load_readings
from linkgauge.plans.training import build_risk_model
from linkgauge.queries import files, preparation
from linkgauge.sources.exports import read_csv
from tests.builders import REPORT_HEADER, make_landing_df
from tests.compare import assert_same_rows, connect


def make_daily_report(day: int) -> bytes:
    """Build a CSV report with ten readings each for a low- and a high-utilisation node, and colliding extra headers."""
    header = ",".join([*REPORT_HEADER, "Estado", "estado ", "DS", "Visto", "Vacío"])
    return "\n".join(
        [
            header,
            *["CALM,10,1,ok,NULL,x,2026-03-01,", f"BUSY,90,1,alto,d{day},x,,"] * 10,
        ]
    ).encode()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("extras")
    reports = {
        f"{day} de marzo de 2026.csv": make_daily_report(day) for day in (2, 3, 4, 5)
    }
    reports["6 de marzo de 2026.csv"] = "\n".join(
        [",".join(REPORT_HEADER), *["BUSY,90,1"] * 20]
    ).encode()
    (data_dir / "drop").mkdir()
    for name, content in reports.items():
        (data_dir / "drop" / name).write_bytes(content)
    tables = {
        "landing_files": make_landing_df(
            spark, {f"traffic/{name}": content for name, content in reports.items()}
        ),
        "site_master": create_local_dataframe(
            spark,
            [(1, "D1", "CALM"), (2, "D2", "BUSY")],
            "sheet_row long, ds string, node_name string",
        ),
        "critical_channels": create_local_dataframe(
            spark, [], "servicio string, canal_critico string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


def test_extra_features_exclude_empty_and_timestamp_columns(spark, folder):
    features_df = preparation.extra_report_features(spark, str(folder))
    assert_same_rows(
        features_df.groupBy("column_name").count(),
        [("Estado", 100), ("estado ", 100), ("DS", 100)],
    )
    test_df = features_df.filter("column_name = 'DS' AND subset = 'test'").select(
        "source_file", "line_no", "match_no"
    )
    assert_same_rows(
        test_df, [("6 de marzo de 2026.csv", line_no, 1) for line_no in range(1, 21)]
    )
    # Both categories have 40 training rows, so target encoding weights their mean by 1 / (1 + e^-2) against a 0.5 prior.
    high, low = 0.940398538988941, 0.0596014610110589
    status_df = (
        features_df.filter("column_name = 'Estado'")
        .select("subset", "cell_value", "feature_value")
        .distinct()
    )
    assert_same_rows(
        status_df, [("train", "alto", high), ("train", "ok", low), ("test", None, high)]
    )


def test_prediction_row_ids_are_stable_after_rerun_with_late_report(
    spark, folder, tmp_path
):
    lookup_paths = {
        "master": f"{folder}/site_master.parquet",
        "critical": f"{folder}/critical_channels.parquet",
    }
    sources = {
        "warehouse": f"{tmp_path}/warehouse",
        "reports": f"{folder}/drop",
        **lookup_paths,
    }
    config = {
        "sources": sources,
        "output_dir": f"{tmp_path}/run",
        "only_model": "logistic_regression",
    }
    (tmp_path / "run.yaml").write_text(yaml.safe_dump(config))

    def run_pipeline() -> dict[str, tuple]:
        assert (
            cli.main(["load-and-train", "--config", f"{tmp_path}/run.yaml"], spark) == 0
        )
        predictions_df = read_csv(spark, f"{tmp_path}/run/training/predictions")
        return {
            row.row_id: (row.source_file, row.line_no, row.node_name)
            for row in predictions_df.collect()
        }

    before = run_pipeline()
    (folder / "drop/1 de marzo de 2026.csv").write_bytes(make_daily_report(1))
    after = run_pipeline()
    assert (len(before), len(after)) == (20, 24)
    assert before.items() <= after.items()
    assert json.loads(
        (tmp_path / "run/training/predictions/_current.json").read_text()
    ) == {
        "version": "table_version=000000002_csv",
        "folders": ["table_version=000000002_csv"],
    }

    readings_df = load_readings(spark, f"{tmp_path}/warehouse/model_ready")
    assert {"ds", extra_name("DS"), extra_name("Visto")} <= set(readings_df.columns)
    model = ModelStore(spark, f"{tmp_path}/run/models").load()
    assert extra_name("Estado") in model.preparation.feature_names
    assert (
        model.score(readings_df.drop(extra_name("Estado")))
        .filter("risk_probability >= 0")
        .count()
        == 120
    )
    assert (
        extra_name("Estado")
        not in derive_features(readings_df, RiskConfig(extra_features=False)).text
    )
