"""Tests that the cost of loading many small reports scales with line count, not file count. Reports are synthetic."""

from __future__ import annotations

from unittest import mock

import pytest
from linkgauge.operators.enrichment import SiteLookup
from linkgauge.plans import staging
from linkgauge.sources.reports import decode_reports, to_staged_lines
from linkgauge.streaming.jobs import stage_arriving_files
from tests.builders import make_csv_report, make_landing_df
from tests.compare import assert_same_rows

FILE_NAMES = [f"{i}.csv" for i in range(50)]
LINES_SCHEMA = "source_file string, line_no long, servicio string, velocidad string"


def test_small_reports_are_decoded_into_one_arrow_batch(spark):
    contents = {name: make_csv_report(f"{name},10,1") for name in FILE_NAMES} | {
        "empty.csv": b""
    }
    files_df = make_landing_df(spark, contents).selectExpr(
        "file_path", "file_path AS file_name", "content"
    )
    with mock.patch.object(
        type(files_df),
        "mapInArrow",
        autospec=True,
        side_effect=type(files_df).mapInArrow,
    ) as map_spy:
        lines_df = to_staged_lines(decode_reports(files_df))
    decode = map_spy.call_args.args[1]
    assert [len(batch) for batch in decode(files_df.toArrow().to_batches())] == [
        2 * len(FILE_NAMES) + 1
    ]
    assert_same_rows(
        lines_df.select("source_file", "line_no", "servicio"),
        [(name, 1, name) for name in FILE_NAMES],
    )
