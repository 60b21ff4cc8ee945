"""Tests for staging report lines and converting lookup files from drop folders."""

from __future__ import annotations

import csv
import io
import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkgauge.errors import InputError
from linkgauge.functions.names import extra_name
from linkgauge.operators.extra_columns import promote_extra_columns
from linkgauge.plans.staging import StagingArea, stage_input_folder
from linkgauge.queries import files as queries
from linkgauge.queries.streams import stream_stage_files
from linkgauge.schema import REPORT_HEADERS
from linkgauge.sources import landing as landing_module
from linkgauge.sources.landing import SIGNATURE_COLUMNS, manifest, scan_folder
from linkgauge.streaming.jobs import stage_drop_folder
from tests import brute_force
from tests.builders import REPORT_HEADER, make_csv_report, workbook
from tests.compare import assert_same_rows

WORKBOOK_NAME = "Utilización 100% A+B [2] 7 de septiembre de 2025.xlsx"
SELECTED_COLUMNS = (
    "source_file",
    "line_no",
    "servicio",
    "received_percent_utilization",
)

# The corrupt and misplaced reports are synthetic test data.
REPORT_FILES = {
    WORKBOOK_NAME: workbook(
        [
            ["Title"],
            [],
            [*REPORT_HEADER, "Latencia"],
            ["N1", "5 %", "6 %", "3 ms"],
            [None],
            ["N1", "5 %"],
        ]
    ),
    "reordered.csv": (
        b'\xef\xbb\xbfReceived Percent Utilization,Servicio,Servicio\r\n"7,5"," a\r\n""b""\\",x\r\n,,\r\n,,,y\r\n'
    ),
    "_zona [1].csv": make_csv_report("N8,2 %,1"),
    "header_only.csv": make_csv_report(),
    "empty.csv": b"",
    "bad_end.csv": make_csv_report(*["N1,1,1"] * 20_000) + b"\xff",
    "old.xls": b"\xd0\xcf\x11\xe0",
    "upper.XLSX": workbook([REPORT_HEADER, ["N9"]], first_row=3),
    ".hidden.csv": make_csv_report("N9,1,1"),
    "notes.txt": b"x",
    "year=2025/inner.csv": make_csv_report("N9,1,1"),
}
LISTED_FILE_NAMES = [
    WORKBOOK_NAME,
    "reordered.csv",
    "_zona [1].csv",
    "header_only.csv",
    "empty.csv",
    "bad_end.csv",
    "old.xls",
]
EXPECTED_WORKBOOK_ROWS = [
    (WORKBOOK_NAME, 1, "N1", "5 %"),
    (WORKBOOK_NAME, 2, "N1", "5 %"),
]
EXPECTED_CSV_ROWS = [
    ("reordered.csv", 1, ' a\r\n"b"\\', "7,5"),
    ("reordered.csv", 2, None, None),
    ("_zona [1].csv", 1, "N8", "2 %"),
]


@pytest.fixture(scope="module")
def drop_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("drop") / "tráfico nuevo"
    for name, content in REPORT_FILES.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (1_000.75, 1_000.75))
    return folder


def test_manifest_includes_files_that_spark_scans_skip(spark, drop_folder):
    expected = [
        (name, 1_000, (drop_folder / name).stat().st_size) for name in LISTED_FILE_NAMES
    ]
    assert_same_rows(
        manifest(scan_folder(spark, str(drop_folder))).select(*SIGNATURE_COLUMNS),
        expected,
    )


def test_staging_overwrites_table_and_reports_rejected_files(
    spark, drop_folder, tmp_path, caplog
):
    stage_input_folder(spark, str(drop_folder / "year=2025"), str(tmp_path))
    staging_area = stage_input_folder(spark, str(drop_folder), str(tmp_path))
    staged_df = promote_extra_columns(staging_area.lines.read())
    assert_same_rows(
        staged_df.select(*SELECTED_COLUMNS), EXPECTED_WORKBOOK_ROWS + EXPECTED_CSV_ROWS
    )
    assert_same_rows(
        staged_df.select("fecha_archivo", extra_name("Latencia")).dropna(),
        [(datetime(2025, 9, 7), "3 ms")],
    )
    rejected_files = {row.file_name for row in staging_area.rejected.read().collect()}
    assert rejected_files == {"empty.csv", "bad_end.csv", "old.xls"}
    assert "3 files were rejected" in caplog.text


def test_files_over_row_size_limit_are_streamed_by_path(
    spark, drop_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing_module, "MAX_ROW_BYTES", 0)
    assert_same_rows(
        stage_input_folder(spark, str(drop_folder), str(tmp_path))
        .lines.read()
        .select(*SELECTED_COLUMNS),
        EXPECTED_WORKBOOK_ROWS + EXPECTED_CSV_ROWS,
    )


def test_stages_all_reports_from_hadoop_only_filesystem(spark, drop_folder, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.drop.link./in", drop_folder.parent.as_uri()
    )
    staging_area = stage_input_folder(
        spark, f"viewfs://drop/in/{drop_folder.name}", str(tmp_path)
    )
    assert_same_rows(
        staging_area.lines.read().select(*SELECTED_COLUMNS),
        EXPECTED_WORKBOOK_ROWS + EXPECTED_CSV_ROWS,
    )


def test_folder_stream_stages_all_reports_and_reloads_modified_files(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    staging_area = StagingArea(spark, f"{tmp_path}/out")
    drop_dir.mkdir()
    batches = [
        {"a.csv": make_csv_report("N1,1,1"), "empty.csv": b""},
        {"_b.csv": make_csv_report("N2,2,1")},
        {},
        {"a.csv": make_csv_report("N33,3,1")},
    ]
    for batch in batches:
        for name, content in batch.items():
            (drop_dir / name).write_bytes(content)
        stage_drop_folder(spark, str(drop_dir), staging_area).awaitTermination()
    assert_same_rows(
        staging_area.lines.read().select(*SELECTED_COLUMNS),
        [("a.csv", 1, "N33", "3"), ("_b.csv", 1, "N2", "2")],
    )
    assert_same_rows(
        staging_area.rejected.read().select("file_name", "problem"),
        [("empty.csv", "the file is empty")],
    )


def test_staging_fails_when_reports_or_folder_are_missing(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("x")
    with pytest.raises(InputError, match="no report files"):
        stage_input_folder(spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(InputError, match="no folder"):
        stage_input_folder(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_csv_reports_match_stdlib_csv_reader(spark, data_dir, database):
    expected = []
    files_sql = r"SELECT file_path[9:], content FROM landing_files WHERE file_path SIMILAR TO 'traffic/[^/]*\.csv'"
    for name, content in database.sql(files_sql).fetchall():
        text = content.decode("utf-8-sig", errors="replace")
        records = (
            []
            if "\ufffd" in text
            else [r for r in csv.DictReader(io.StringIO(text, "")) if any(r.values())]
        )
        expected += [
            (name, n, *(r.get(header) or None for header in REPORT_HEADERS))
            for n, r in enumerate(records, 1)
        ]
    assert_same_rows(queries.read_csv_reports(spark, data_dir), expected)


def test_workbook_reports_match_regex_reference_parser(spark, data_dir, database):
    expected = []
    files_sql = r"SELECT file_path[9:], content FROM landing_files WHERE file_path SIMILAR TO 'traffic/[^/]*\.xlsx'"
    for name, content in database.sql(files_sql).fetchall():
        rows = brute_force.parse_first_sheet(content)
        column_letters = {
            header: letter for letter, header in reversed(rows.get(3, {}).items())
        }
        data_rows = [cells for row_no, cells in sorted(rows.items()) if row_no > 3]
        expected += [
            (name, n, *(row.get(column_letters.get(h)) for h in REPORT_HEADERS))
            for n, row in enumerate(data_rows, 1)
        ]
    assert_same_rows(queries.read_workbook_reports(spark, data_dir), expected)
