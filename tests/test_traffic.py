"""Tests for enrichment, type inference, and the batch and incremental jobs that use them."""

from __future__ import annotations

import math
import os
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, when

from linkgauge.errors import InputError
from linkgauge.execution import create_local_dataframe
from linkgauge.operators import model_ready
from linkgauge.operators.enrichment import (
    SiteLookup,
    strip_site_enrichment,
    enrich_lines,
    compute_match_rates,
)
from linkgauge.operators.measures import parse_measures
from linkgauge.queries import files
from tests.compare import assert_same_rows, connect


@pytest.fixture
def lines(spark):
    rows = [
        (line_id, "a.csv", name, "50 %")
        for line_id, name in enumerate(["N1", "n1 ", "N2", "N3", "", " ", None])
    ]
    schema = "line_id long, source_file string, servicio string, received_percent_utilization string"
    return create_local_dataframe(spark, rows, schema)


@pytest.fixture
def master(spark):
    sites = [("N1", "X"), ("N1", "Y"), ("N2", "nan"), ("", "Z"), (None, "Z")]
    return create_local_dataframe(spark, sites, "node_name string, ds string")


@pytest.fixture
def critical(spark):
    flags = [("N1", "SÍ"), ("N1", "SÍ"), ("N3", "SI"), ("", "SÍ"), (None, "SÍ")]
    return create_local_dataframe(spark, flags, "servicio string, canal_critico string")


def test_enrichment_fans_out_matches_and_keeps_unmatched_rows(
    lines, master, critical, either_join
):
    enriched_df = enrich_lines(lines, master, critical)
    fanned_out_rows = [(0, "N1", site, "SÍ") for site in "XXYY"]
    unmatched_rows = [(line_id, None, None, None) for line_id in (1, 4, 5, 6)]
    expected = [
        *fanned_out_rows,
        (2, "N2", "nan", None),
        (3, None, None, "SI"),
        *unmatched_rows,
    ]
    assert_same_rows(
        enriched_df.select("line_id", "node_name", "ds", "canal_critico"), expected
    )


def test_matches_are_numbered_by_sheet_row_then_non_critical_first(
    spark, lines, either_join
):
    master_df = create_local_dataframe(
        spark,
        [(9, "N1", "X"), (4, "N1", "Y")],
        "sheet_row long, node_name string, ds string",
    )
    critical_df = create_local_dataframe(
        spark,
        [("N1", "SÍ"), ("N1", "no"), ("N1", "SÍ")],
        "servicio string, canal_critico string",
    )
    input_df = lines.withColumn("DS", lit("own"))
    numbered_df = SiteLookup.build(master_df, critical_df).attach(
        input_df, numbered=True
    )
    matches = [
        (0, match_no, *match)
        for match_no, match in enumerate(product("YX", ["no", "SÍ", "SÍ"]), 1)
    ]
    expected = matches + [(line_id, 1, None, None) for line_id in range(1, 7)]
    assert_same_rows(
        numbered_df.select("line_id", "match_no", "ds_y", "canal_critico"), expected
    )
    assert strip_site_enrichment(numbered_df).columns == input_df.columns
    assert_same_rows(strip_site_enrichment(numbered_df), input_df)


def test_enrichment_suffixes_colliding_columns_and_checks_join_keys(
    lines, master, critical
):
    enriched_df = enrich_lines(
        lines.withColumn("DS", lit("own")),
        master,
        critical.withColumn("line_id", lit(-1)),
    )
    assert_same_rows(
        enriched_df.filter("servicio = 'N2'").select("DS_x", "ds_y", "line_id_x"),
        [("own", "nan", 2)],
    )
    assert "line_id_y" in enriched_df.columns
    assert (
        enrich_lines(lines, master, critical.drop("servicio")).columns
        == enrich_lines(lines, master).columns
    )
    with pytest.raises(InputError, match=r"traffic\.servicio, master\.node_name"):
        enrich_lines(lines.drop("servicio"), master.drop("node_name"))


def test_blank_names_do_not_count_as_near_matches(lines, master):
    assert_same_rows(
        compute_match_rates(lines, master), [("a.csv", 7, 2, 1, 1, 2 / 7, False)]
    )


def test_parse_measures_accepts_numeric_columns(spark):
    numeric_df = create_local_dataframe(
        spark,
        [(50, 1e-7), (None, math.nan)],
        "porcentaje_de_utilizacion int, velocidad double",
    )
    parsed_df = parse_measures(numeric_df).withColumn(
        "velocidad", col("velocidad") * 1e7
    )
    assert_same_rows(parsed_df, [(0.5, 1.0), (0.0, 0.0)])


def test_fast_and_exact_type_inference_agree_on_edge_cases(spark):
    id_col = col("id")
    df = spark.range(8_000).select(
        when(id_col > 0, "2025-01-01").alias("times"),
        when(id_col == 7_999, "soon").otherwise("2025-01-01").alias("one_bad_time"),
        lit(None).cast("string").alias("nothing"),
        (id_col % 4_999).cast("string").alias("just_under"),
        when(id_col < 7_999, (id_col % 4_999).cast("string")).alias("null_tips_it"),
        id_col.cast("string").alias("ids"),
    )
    expected = dict(
        zip(
            df.columns,
            ["timestamp", "category", "category", "category", "text", "text"],
            strict=True,
        )
    )
    assert model_ready.infer_types(df) == expected
    assert_same_rows(
        model_ready.type_inference_stats(df).select("column_name", "inferred_type"),
        expected.items(),
    )


def test_model_ready_rows(spark):
    rows = [
        ("SÍ", "2025-09-07", 1.0, 1),
        ("SI\u0301", "NULL", math.nan, None),
        (None, "03/02/2026 07:05", 4.0, 2),
    ]
    enriched_df = create_local_dataframe(
        spark, rows, "canal_critico string, `a.b` string, x double, n int"
    )
    model_ready_df = model_ready.make_model_ready(enriched_df)
    expected = [
        (1, datetime(2025, 9, 7), 1.0, 1.0),
        (0, None, 2.5, 1.5),
        (0, datetime(2026, 2, 3, 7, 5), 4.0, 2.0),
    ]
    assert_same_rows(model_ready_df.drop("as_written"), expected)
    assert_same_rows(
        model_ready.as_written(model_ready_df), model_ready.clean_values(enriched_df)
    )
    assert model_ready_df.schema["a.b"].metadata == {"inferred_type": "timestamp"}
