"""End-to-end CLI tests that chain the ingestion jobs from spreadsheets to a model-ready table."""

from __future__ import annotations

from datetime import datetime

import pytest

from linkgauge import cli
from linkgauge.plans.features import build_feature_table, load_readings
from linkgauge.schema import LABEL
from linkgauge.sources.lookups import pivot_lookup_records
from linkgauge.sources.tables import BatchTable
from tests.builders import REPORT_HEADER, make_csv_report, workbook
from tests.compare import assert_same_rows

INPUT_FILES = {
    "lists/sites.xlsx": workbook(
        [["DS", "NODE NAME", "FECHA REVISIÓN"], ["D1", "OLD", "2025-01-31"]]
    ),
    "lists/names.xlsx": workbook([["DS", "NODE NAME"], ["d1", "N1"]]),
    "lists/critical.xlsx": workbook([["Servicio", "CANAL_CRITICO"], ["N1", "SÍ"]]),
    "monthly/march.xlsx": workbook([["NODE NAME", "DS_INSTALACION"], ["N1", "D1"]]),
    "drop/1 de marzo de 2026.csv": make_csv_report("N1,10 %,5 %", "N7,10 %,5 %"),
    "drop/archive/2 de enero de 2026.csv": make_csv_report("N1,99 %,5 %"),
    "drop/8 de marzo de 2026.xlsx": workbook(
        [REPORT_HEADER, ["N1", "91,5 %", "5 %"]], first_row=3
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    for name, content in INPUT_FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)

    def run_command(command: str, **paths: str) -> int:
        return cli.main(
            [
                command,
                *(f"--{option}={tmp_path}/{path}" for option, path in paths.items()),
            ],
            spark,
        )

    return run_command


def test_batch_jobs_build_features_from_spreadsheets(spark, tmp_path, run):
    lookup_paths = {"master": "out/master", "critical": "lists/critical.xlsx"}
    site_lookup_paths = {"master": "lists/sites.xlsx", "recovered": "lists/names.xlsx"}
    assert run("load", input="drop", output="warehouse", **lookup_paths) == 1
    assert (
        run("refresh-master", sheets="monthly", output="out", **site_lookup_paths) == 0
    )
    assert run("convert-lookups", input="lists", output="out") == 0
    assert run("check-headers", input="lists", output="out") == 1
    assert run("check-headers", input="drop", output="out") == 0
    assert run("stage", input="drop", output="out") == 0
    assert (
        run(
            "transform",
            input="out",
            output="out",
            traffic="out/staging",
            **lookup_paths,
        )
        == 0
    )
    assert run("load", input="drop", output="warehouse", **lookup_paths) == 0
    assert run("update-sites", output="warehouse", **lookup_paths) == 0
    assert run("compact", output="warehouse") == 0

    names_df = pivot_lookup_records(
        BatchTable(spark, f"{tmp_path}/out/lookups").read(), "names.xlsx"
    )
    assert [row.asDict() for row in names_df.collect()] == [
        {"sheet_row": 1, "DS": "d1", "NODE NAME": "N1"}
    ]
    full_load_df, incremental_df = (
        load_readings(spark, f"{tmp_path}/{name}/model_ready")
        for name in ("out", "warehouse")
    )
    assert_same_rows(full_load_df, incremental_df)
    features_df = build_feature_table(full_load_df).rows.select(
        "fecha_archivo", "fecha_revision", "canal_critico", LABEL
    )
    review_date = datetime(2025, 1, 31)
    assert_same_rows(
        features_df,
        [
            (datetime(2026, 3, 1), review_date, 1, 1),
            (datetime(2026, 3, 8), review_date, 1, 0),
        ],
    )
    assert sorted(path.name for path in (tmp_path / "out/previews").iterdir()) == [
        "critical",
        "master",
        "traffic",
    ]


def test_streaming_jobs_build_labels_from_spreadsheets(spark, tmp_path, run):
    def export_as_stream_input(table_name: str) -> str:
        BatchTable(spark, f"{tmp_path}/out/{table_name}").read().write.parquet(
            f"{tmp_path}/{table_name}_inbox"
        )
        return f"{table_name}_inbox"

    assert run("stream-stage", input="drop", output="out") == 0
    staging_dir = export_as_stream_input("staging")
    lookup_paths = {
        "master": "lists/sites.xlsx",
        "recovered": "lists/names.xlsx",
        "critical": "lists/critical.xlsx",
    }
    assert (
        run(
            "stream-enrich",
            input=staging_dir,
            like=staging_dir,
            output="out",
            **lookup_paths,
        )
        == 0
    )
    enriched_dir = export_as_stream_input("enriched")
    assert (
        run("stream-labels", input=enriched_dir, like=enriched_dir, output="out") == 0
    )
    expected = [
        ("N1", datetime(2026, 3, 1), 1, 0, 1),
        ("N1", datetime(2026, 3, 8), 1, 1, 0),
    ]
    assert_same_rows(BatchTable(spark, f"{tmp_path}/out/labels").read(), expected)
