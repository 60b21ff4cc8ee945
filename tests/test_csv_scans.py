"""Check that Spark's native CSV reader and the decoder return the same rows from disk. Malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from linkgauge.schema import REPORT_HEADERS
from linkgauge.sources import csv_records, csv_scans, reports
from linkgauge.sources.decoding import rejected_files
from linkgauge.sources.landing import scan_folder
from linkgauge.sources.reports import decode_reports, read_reports, to_staged_lines
from tests.builders import make_csv_report
from tests.compare import assert_same_rows, get_query_plan

HEADERS = [
    "Servicio,Velocidad,Nota",
    'Velocidad,"Servicio"',
    "Nota,,Servicio,Servicio,Nota",
]
SELECTED_COLUMNS = (
    "source_file",
    "line_no",
    "servicio",
    "velocidad",
    "extra_columns.Nota",
)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def survey_csv_files(spark, folder) -> dict[str, csv_scans.CsvFile]:
    paths = [row.file_path for row in scan_folder(spark, str(folder)).collect()]
    return {
        file.path.rpartition("/")[2]: file
        for file in csv_scans.inspect_csv_files(spark, paths)
    }


def make_random_csv(rng: random.Random) -> str:
    fragments = [
        "a",
        "ñ",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "#",
        "NULL",
        "'",
        "\x85",
        "\u2028",
    ]
    fragments += rng.choice([[], [], [], ["\n", "\r"], ["\0", "\ufeff"]])

    def make_field() -> str:
        text = "".join(rng.choices(fragments, k=rng.randint(0, 3)))
        is_quoted = rng.random() < (0.99 if set(text) & set(',"\r\n') else 0.3)
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    records = [
        ",".join(make_field() for _ in range(rng.randint(0, 6)))
        for _ in range(rng.randint(0, 12))
    ]
    return (
        "".join(
            record + rng.choice(["\n", "\r\n"])
            for record in [rng.choice(HEADERS), *records]
        )
        + make_field()
    )


def reference_csv_rows(file_name: str, text: str) -> list[tuple]:
    header, *records = csv.reader(io.StringIO(text, newline=""))
    row_dicts = (
        dict(reversed(list(zip(header, record, strict=False))))
        for record in records
        if any(record)
    )
    columns = ("Servicio", "Velocidad", "Nota")
    return [
        (file_name, line_no, *(row.get(column) or None for column in columns))
        for line_no, row in enumerate(row_dicts, 1)
    ]


def test_random_reports_match_reference_csv_reader(spark, tmp_path):
    rng = random.Random(11)
    texts = {f"zona {i} 5%+[ñ].csv": make_random_csv(rng) for i in range(300)}
    texts["late_header.csv"] = "\nServicio\nN1"
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode(rng.choice(["utf-8", "utf-8-sig"])))
    plain_files = [
        file for file in survey_csv_files(spark, tmp_path).values() if file.is_plain
    ]
    assert 120 < len(plain_files) < 280
    assert len(csv_scans.group_by_header(plain_files)) == len(HEADERS)
    expected = [
        row for name, text in texts.items() for row in reference_csv_rows(name, text)
    ]
    for reader in (read_reports, decode_reports):
        assert_same_rows(
            to_staged_lines(reader(scan_folder(spark, str(tmp_path)))).select(
                *SELECTED_COLUMNS
            ),
            expected,
        )


def test_large_report_is_split_preserves_order_and_loads_atomically(
    spark, tmp_path, small_splits
):
    lines = [f"N{i}" + ("", ",1", ",1,2,", ",,\n,")[i % 4] for i in range(1, 20_001)]
    (tmp_path / "whole.csv").write_bytes(make_csv_report(*lines))
    (tmp_path / "bad_end.csv").write_bytes(make_csv_report(*lines) + b"\xff")
    scan_df = csv_scans.scan_group(
        spark, [survey_csv_files(spark, tmp_path)["whole.csv"]]
    )
    assert scan_df.rdd.getNumPartitions() > 5
    assert "FileScan csv" in get_query_plan(scan_df)

    decoded_df = read_reports(scan_folder(spark, str(tmp_path)))
    assert_same_rows(
        to_staged_lines(decoded_df).select(*SELECTED_COLUMNS[:3]),
        [("whole.csv", n, f"N{n}") for n in range(1, 20_001)],
    )
    assert_same_rows(rejected_files(decoded_df).select("file_name"), [("bad_end.csv",)])


def test_loads_oversized_records_and_reports_beyond_scan_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "MAX_CSV_SCANS", 1)
    field_size = 34 * 1024**2
    (tmp_path / "long.csv").write_bytes(
        make_csv_report("N1", '"' + "x," * (field_size // 2) + '"', "N333")
    )
    (tmp_path / "broken_up.csv").write_bytes(
        make_csv_report('"' + "x" * field_size + '\n"')
    )
    (tmp_path / "rare.csv").write_bytes(b"Velocidad,Servicio\n1,N22")
    staged_df = to_staged_lines(read_reports(scan_folder(spark, str(tmp_path))))
    lengths_by_file = {
        "long.csv": [2, field_size, 4],
        "broken_up.csv": [field_size + 1],
        "rare.csv": [3],
    }
    expected = [
        (name, line_no, length)
        for name, lengths in lengths_by_file.items()
        for line_no, length in enumerate(lengths, 1)
    ]
    assert_same_rows(
        staged_df.select(*SELECTED_COLUMNS[:2], F.length("servicio")), expected
    )


def test_multiline_records_match_reference_csv_reader(spark, tmp_path):
    rng = random.Random(5)
    texts = {f"zona {i} 5%+ñ.csv": make_random_csv(rng) for i in range(200)}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode(rng.choice(["utf-8", "utf-8-sig"])))
    groups = csv_scans.group_by_header(survey_csv_files(spark, tmp_path).values())
    scans = [csv_records.scan_records(spark, group) for group in groups]
    scanned_files = {
        file.path.rpartition("/")[2]: file for scan in scans for file in scan.files
    }
    assert sum(not file.is_plain for file in scanned_files.values()) > 40
    expected = [
        row for name in scanned_files for row in reference_csv_rows(name, texts[name])
    ]
    assert_same_rows(
        to_staged_lines(
            csv_scans.read_lines(spark, scans, list(REPORT_HEADERS))
        ).select(*SELECTED_COLUMNS),
        expected,
    )


def test_large_multiline_report_is_split_unless_malformed(
    spark, tmp_path, small_splits, either_join, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_LINE_BYTES", 30_000)
    notes = ['"a\nb"', '"\r\n""\n,"', "", '"c\rd"', '"\n\n"']
    lines = [f"N{i},{i},{notes[i % 5]}" for i in range(5_000)]
    lines[2_000] = 'across several splits,1,"' + 'x,""y""\n' * 9_000 + '"'
    body = "\r\n".join([HEADERS[0], *lines])
    endings = {
        "sound": "\r\n",
        "stray": '\nN,5" disk\nN,3" disk',
        "open": '\nN,"cut\noff',
        "long": "\n" + "z" * 40_000,
    }
    texts = {f"{name}.csv": body + ending for name, ending in endings.items()}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
    (tmp_path / "latin.csv").write_bytes(f"{body}\nñ".encode("latin-1"))

    scan = csv_records.scan_records(
        spark, list(survey_csv_files(spark, tmp_path).values())
    )
    assert [file.path.rpartition("/")[2] for file in scan.files] == ["sound.csv"]
    assert scan.records.select("start").distinct().count() > 3
    with mock.patch.object(
        reports, "decode_reports", wraps=decode_reports
    ) as decode_spy:
        decoded_df = read_reports(scan_folder(spark, str(tmp_path)))
    assert decode_spy.call_args.args[0].count() == 4
    expected = [
        row for name, text in texts.items() for row in reference_csv_rows(name, text)
    ]
    assert_same_rows(to_staged_lines(decoded_df).select(*SELECTED_COLUMNS), expected)
    assert_same_rows(rejected_files(decoded_df).select("file_name"), [("latin.csv",)])
