"""Tests for the site master, the identifier map and the monthly job."""

from __future__ import annotations

import pytest

from linkgauge.errors import InputError
from linkgauge.execution import create_local_dataframe
from linkgauge.operators.columns import normalize_headers, order_columns, union_by_name
from linkgauge.operators.identifiers import build_identifier_map, describe_sheets
from linkgauge.operators.master import build_master
from tests.compare import assert_same_rows

SITE_ROWS = [
    (" d1 ", "OLD"),
    ("D1", "MID"),
    ("D2", "KEEP"),
    ("D3", None),
    (None, "A"),
    (None, "B"),
    ("\xa0", "<NA>"),
]
RECOVERED_ROWS = [
    ("d2", "EARLIER"),
    ("d1\t", " NEW"),
    ("D2", None),
    ("D9", "X"),
    (None, "Y"),
    ("", "Z"),
]
EXPECTED_MASTER_ROWS = [
    ("D1", " NEW"),
    ("D2", "KEEP"),
    ("D3", ""),
    ("", "A"),
    ("", "B"),
    ("\xa0", ""),
]
SHEETS_SCHEMA = "file_name string, row_no int, cells array<string>"


def sheet(spark, rows, *headers):
    columns_ddl = ", ".join(f"`{header}` string" for header in headers)
    return create_local_dataframe(
        spark,
        [(row_no, *row) for row_no, row in enumerate(rows)],
        f"sheet_row long, {columns_ddl}",
    )


@pytest.mark.parametrize("name_header", ["NODE NAME", " new name"])
def test_recovered_names_override_last_row_per_site(spark, name_header):
    recovered_df = sheet(spark, RECOVERED_ROWS, "DS_INSTALACION", name_header)
    master_df = build_master(sheet(spark, SITE_ROWS, " DS", "Node Name "), recovered_df)
    assert master_df.columns == ["sheet_row", "ds", "node_name"]
    assert_same_rows(master_df.drop("sheet_row"), EXPECTED_MASTER_ROWS)


def test_recovered_names_add_missing_node_name_column(spark):
    master_df = build_master(
        sheet(spark, [("D1",), ("D3",), (None,)], "DS"),
        sheet(spark, RECOVERED_ROWS, "ds", "name"),
    )
    assert_same_rows(
        master_df.select("ds", "node_name"), [("D1", " NEW"), ("D3", ""), ("", "")]
    )


def test_build_master_skips_steps_with_missing_columns(spark):
    sites_df = sheet(spark, SITE_ROWS[:2], "DS", "NODE NAME")
    assert_same_rows(
        build_master(sites_df, sheet(spark, RECOVERED_ROWS, "ds", "remark")),
        [(1, "D1", "MID")],
    )
    assert build_master(sheet(spark, SITE_ROWS, "code", "NODE NAME")).count() == len(
        SITE_ROWS
    )


def test_schema_operators(spark):
    with pytest.raises(InputError, match="node_name"):
        normalize_headers(sheet(spark, [], "NODE NAME", " node name"))
    union_df = union_by_name(
        [sheet(spark, [("1", "2")], "a", "b"), sheet(spark, [("3", "4")], "c", "a")]
    )
    assert_same_rows(
        order_columns(union_df, ["c", "absent", "a"]),
        [(None, "1", 0, "2"), ("3", "4", 0, None)],
    )


def test_identifier_map_detects_headers_and_keeps_last_mapping(spark):
    rows = [
        ("a.xlsx", 1, ["Title"]),
        ("a.xlsx", 3, [None, " ds_instalación", "Servicio"]),
        ("a.xlsx", 4, ["x", "d1", " n1"]),
        ("a.xlsx", 5, ["x", "d2", "N2"]),
        ("a.xlsx", 6, ["x", " ", "N2"]),
        ("a.xlsx", 7, ["x", "d3"]),
        ("a.xlsx", 8, ["x", "d4", " "]),
        ("a.xlsx", 9, []),
        ("b.xlsx", 12, ["node", "DS de instalación"]),
        ("b.xlsx", 13, ["n1", "d5"]),
        ("c.xlsx", 1, ["NODE", "NAME"]),
        ("d.xls", 1, ["NODE NAME", "DS_INSTALACION"]),
        ("d.xls", 2, ["N1", "D6"]),
    ]
    sheets_df = create_local_dataframe(spark, rows, SHEETS_SCHEMA)
    assert_same_rows(
        build_identifier_map(sheets_df), [("N1", "D5"), ("N2", "D2"), ("", "D4")]
    )
    expected = [
        ("a.xlsx", 3, True, 3, 2, "SERVICIO", "DS_INSTALACIÓN", 6),
        ("b.xlsx", 12, False, 1, 2, "NODE", "DS DE INSTALACIÓN", 1),
        ("c.xlsx", 1, True, 1, None, "NODE", None, 0),
        ("d.xls", 1, True, 1, 2, "NODE NAME", "DS_INSTALACION", 1),
    ]
    assert_same_rows(describe_sheets(sheets_df), expected)
