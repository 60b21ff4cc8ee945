"""Builders for small test inputs. All nodes, sites and readings are synthetic."""

from __future__ import annotations

import io
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession

from linkgauge.execution import create_local_dataframe
from linkgauge.sources.landing import LANDING_SCHEMA

SHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

READING_SCHEMA = (
    "row_id long, node_name string, fecha_archivo timestamp_ntz, "
    "received_percent_utilization double, transmit_percent_utilization double"
)
HISTORY_SCHEMA = f"{READING_SCHEMA}, servicio string, medio string, average_receive_bps double, canal_critico int"
REPORT_HEADER = [
    "Servicio",
    "Received Percent Utilization",
    "Transmit Percent Utilization",
]


def day(offset: float) -> datetime:
    """Return the time ``offset`` days after a Monday shortly before a DST transition in the test session's time zone."""
    return datetime(2025, 9, 1) + timedelta(days=offset)


def make_raw_workbook(
    rows_xml: str, strings_xml: str = "", styles_xml: str = "", options_xml: str = ""
) -> bytes:
    """Build a workbook whose first sheet is stored as ``sheet2.xml``, with a dummy sheet as ``sheet1.xml``."""
    targets = {"first": "worksheets/sheet2.xml", "decoy": "worksheets/sheet1.xml"}
    relationships_xml = "".join(
        f'<Relationship Id="{name}" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="{target}"/>'
        for name, target in targets.items()
    )
    relationships_xml += f'<Relationship Id="s" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    relationships_xml += f'<Relationship Id="t" Type="{RELATIONSHIPS_NAMESPACE}/styles" Target="styles.xml"/>'
    sheets_xml = '<sheets><sheet name="Datos" r:id="first"/><sheet name="Notas" r:id="decoy"/></sheets>'
    dummy_row_xml = '<row r="9"><c><v>0</v></c></row>'
    parts = {
        "xl/workbook.xml": f'<workbook {SHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{options_xml}{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {SHEET_XMLNS}><sheetData>{dummy_row_xml}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {SHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {SHEET_XMLNS}>{strings_xml}</sst>",
        "xl/styles.xml": f"<styleSheet {SHEET_XMLNS}>{styles_xml}</styleSheet>",
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return content.getvalue()


def workbook(rows: Sequence[Sequence[str | None]], first_row: int = 1) -> bytes:
    def render_cell(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    numbered_rows = enumerate(rows, first_row)
    return make_raw_workbook(
        "".join(
            f'<row r="{number}">{"".join(map(render_cell, row))}</row>'
            for number, row in numbered_rows
        )
    )


def make_csv_report(*lines: str) -> bytes:
    return "\n".join([",".join(REPORT_HEADER), *lines]).encode()


def make_landing_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    rows = [
        (path, day(index), content)
        for index, (path, content) in enumerate(files.items())
    ]
    return create_local_dataframe(spark, rows, LANDING_SCHEMA)


def make_history_rows(n_nodes: int = 40, n_weeks: int = 30) -> list[tuple]:
    """Generate weekly readings in which each node's baseline load drives both its receive rate and its risk."""
    rng = random.Random(7)
    baseline_loads = [rng.uniform(0.1, 0.85) for _ in range(n_nodes)]
    rows = []
    for week in range(n_weeks):
        for node, load in enumerate(baseline_loads):
            utilization = load + rng.uniform(-0.1, 0.1)
            medium = rng.choice(["FIBRA", "RADIO", " nan ", None])
            name = f"N{node}"
            rows.append(
                (
                    len(rows),
                    name,
                    day(7 * week),
                    utilization,
                    utilization / 2,
                    name,
                    medium,
                    utilization * 100,
                    node % 2,
                )
            )
    edge_cases = [
        ("N0", None, 0.9, 0.9, "N0", "RADIO", 1.0, 0),
        (None, day(3), 0.9, 0.1, None, None, 5.0, None),
        ("N1", day(4), float("nan"), 0.1, "N1", "SATÉLITE", None, 1),
        ("N2", day(5), 0.2, 0.1, "N2", "", float("inf"), 1),
    ]
    return rows + [(len(rows) + index, *row) for index, row in enumerate(edge_cases)]
