"""Tests for previewing, quarantining, reconciling, repairing and retracting reports. Corrupt reports are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from linkgauge.execution import materialize
from linkgauge.operators.enrichment import SiteLookup
from linkgauge.operators.model_ready import clean_values
from linkgauge.queries import files
from linkgauge.queries.tables import read_landed_files
from linkgauge.schema import REPORT_COLUMNS
from linkgauge.sources.exports import read_csv
from linkgauge.sources.reports import (
    read_reports,
    select_readable_reports,
    to_staged_lines,
)
from tests.compare import assert_same_rows

SITES_SCHEMA = "sheet_row long, ds string, node_name string"
TWO_SITE_ROWS = [(1, "D1", "N1"), (2, "D2", "N1")]


@pytest.fixture
def drop(tmp_path_factory):
    def make_drop_folder(reports: dict[str, bytes]) -> str:
        folder = tmp_path_factory.mktemp("drop")
        for name, content in reports.items():
            (folder / f"{name}.csv").write_bytes(content)
        return str(folder)

    return make_drop_folder


def test_load_preview_matches_multiset_difference(spark, data_dir, database):
    stored_counts = defaultdict(Counter)
    incoming_counts = defaultdict(Counter)
    for name, *values in database.sql(
        f"SELECT source_file, {', '.join(REPORT_COLUMNS)} FROM traffic_lines"
    ).fetchall():
        stored_counts[name][tuple(values)] += 1
    decoded_df = read_reports(read_landed_files(spark, data_dir))
    for name, extra, *values in (
        to_staged_lines(decoded_df)
        .select("source_file", "extra_columns", *REPORT_COLUMNS)
        .collect()
    ):
        incoming_counts[name][
            *values,
            *sorted(pair for pair in (extra or {}).items() if pair[1] is not None),
        ] += 1
    readable_files = {name for (name,) in select_readable_reports(decoded_df).collect()}
    expected = []
    for (name,) in files.pending_files(spark, data_dir).select("file_name").collect():
        old = stored_counts[name]
        new = incoming_counts[name]
        expected.append(
            (
                name,
                old.total(),
                new.total(),
                (old - new).total() * (name in readable_files),
                (new - old).total(),
            )
        )
    preview_df = files.load_preview(spark, data_dir)
    assert_same_rows(preview_df.drop("effect"), expected)
    assert {"new", "corrected"} <= {row.effect for row in preview_df.collect()}
