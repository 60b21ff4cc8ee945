"""Guard against scalability regressions in the physical plans."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from linkgauge.execution import create_local_dataframe
from linkgauge.ml.classifiers import (
    Classifier,
    TrainingSet,
    random_forest,
    choose_tree_partitions,
)
from linkgauge.ml.preparation import FEATURES_COLUMN, Preparation
from linkgauge.operators import enrichment
from linkgauge.operators.enrichment import enrich_lines
from linkgauge.queries import evaluation, labels, parsing, profiling
from linkgauge.queries.tables import build_current_master, history, table
from linkgauge.schema import LABEL
from linkgauge.sources.landing import scan_folder
from linkgauge.sources.reports import decode_reports
from tests.compare import get_query_plan

SHUFFLE_PATTERN = re.compile(r"(?<!Broadcast)(?<!Reused)Exchange ")


def test_enrichment_has_no_shuffle_or_python_udf(spark, small_data_dir):
    lines_df, critical_df = (
        table(spark, small_data_dir, name)
        for name in ("traffic_lines", "critical_channels")
    )
    plan = get_query_plan(
        enrich_lines(lines_df, build_current_master(spark, small_data_dir), critical_df)
    )
    assert plan.count("Join ") == plan.count("BroadcastHashJoin ") == 2
    assert not SHUFFLE_PATTERN.search(plan)
    assert "Python" not in plan


def test_feature_table_has_no_shuffle_or_sort(spark, small_data_dir):
    plan = get_query_plan(labels.feature_table(spark, small_data_dir))
    assert not SHUFFLE_PATTERN.search(plan)
    assert "Sort" not in plan


def test_labelling_prunes_scan_to_five_columns(spark, small_data_dir):
    plan = get_query_plan(labels.future_event_label(spark, small_data_dir), "formatted")
    schema_match = re.search(r"ReadSchema: struct<(row_id.*)>", plan)
    assert len(schema_match[1].split(",")) == 5


def test_lookup_over_size_limit_is_not_broadcast(spark, small_data_dir, no_broadcast):
    plan = get_query_plan(labels.future_event_label(spark, small_data_dir))
    assert "SortMergeJoin" in plan
    broadcast_scans = re.findall(
        r"BroadcastExchange .*?FileScan parquet (\S+)", plan, re.DOTALL
    )
    assert broadcast_scans
    assert all("_fact_slices" in columns for columns in broadcast_scans)


@pytest.mark.parametrize(
    "query", [labels.temporal_split, labels.stratified_folds, evaluation.pr_curve]
)
def test_row_level_windows_are_partitioned_by_range_bucket(spark, data_dir, query):
    plan = get_query_plan(query(spark, data_dir))
    row_level_plan = plan.partition("BroadcastExchange")[0]
    assert re.search(r"Exchange hashpartitioning\(.*_range#", row_level_plan)
    assert "SinglePartition" not in row_level_plan
    assert not re.search("Cartesian|NestedLoop", plan)


def test_text_features_reuse_one_broadcast(spark, small_data_dir):
    readings_df = history(spark, small_data_dir)
    encoded_df = (
        Preparation([], ["medio", "ciudad", "proveedor"], "canal_critico")
        .fit(readings_df)
        .transform(readings_df)
    )
    encoded_df.collect()
    assert get_query_plan(encoded_df).count("ReusedExchange") == 2


def test_folder_scan_makes_no_per_file_jvm_calls(spark, tmp_path, count_jvm_calls):
    def count_scan_calls(n_files: int) -> int:
        for i in range(n_files):
            (tmp_path / f"{i}.csv").write_text("Servicio\n")
        return count_jvm_calls(
            lambda: decode_reports(scan_folder(spark, str(tmp_path)))
        )

    baseline_calls = count_scan_calls(3)
    assert count_scan_calls(300) <= 1.1 * baseline_calls


@pytest.mark.parametrize(
    "query", [parsing.approx_cardinality, profiling.approx_numeric_summary]
)
def test_sketches_are_merged_in_two_levels(spark, small_data_dir, query):
    plan = get_query_plan(query(spark, small_data_dir))
    assert re.search(r"Exchange hashpartitioning\(.*_merge_group#", plan)
    assert not re.search("SinglePartition|Coalesce", plan)


def test_correlation_matrix_uses_single_scan_without_explode(spark, small_data_dir):
    plan = get_query_plan(profiling.correlation_matrix(spark, small_data_dir))
    assert plan.count("FileScan") == 1
    assert "Generate" not in plan


def test_linear_model_is_fitted_without_repartitioning(spark):
    prepared_df = create_local_dataframe(
        spark,
        [(1, 0, [0.0]), (2, 1, [1.0])],
        f"row_id long, {LABEL} int, {FEATURES_COLUMN} array<double>",
    )
    training_set = TrainingSet(prepared_df, "row_id")
    with mock.patch.object(training_set, "laid_out") as mock_laid_out:
        Classifier.fit("logistic_regression", training_set)
    assert not mock_laid_out.called
    assert not SHUFFLE_PATTERN.search(get_query_plan(training_set.as_stored()))


def test_concurrent_fits_are_partitioned_for_their_share_of_cores(spark):
    columns = (
        "id AS row_id",
        f"int(id % 2) AS {LABEL}",
        f"array(double(id)) AS {FEATURES_COLUMN}",
    )
    prepared_df = spark.range(40_000).selectExpr(*columns)
    partitioned_dfs = [
        TrainingSet(prepared_df, "row_id", concurrency).laid_out()
        for concurrency in (1, 4)
    ]
    assert [(df.rdd.getNumPartitions(), df.count()) for df in partitioned_dfs] == [
        (4, 40_000),
        (2, 40_000),
    ]
    assert choose_tree_partitions(
        30_000_000, 12, fits_at_once=12
    ) == choose_tree_partitions(30_000_000, 12)


@pytest.mark.parametrize("n_rows", [500_000, 5_000_000, 31_000_000])
def test_tree_partitions_have_bounded_size_and_count_is_multiple_of_cores(n_rows):
    n_partitions = choose_tree_partitions(n_rows, 12)
    assert n_rows / n_partitions <= 250_000
    assert n_partitions % 12 == 0


def test_forest_caches_node_ids_only_for_small_inputs_without_changing_predictions(
    spark,
):
    features = "array(double(id % 7), double(id % 11), double(id % 13))"
    columns = (
        "id AS row_id",
        f"int(id % 7 + id % 11 > id % 17) AS {LABEL}",
        f"{features} AS {FEATURES_COLUMN}",
    )
    df = TrainingSet(spark.range(2_000).selectExpr(*columns), "row_id").laid_out()
    forests = [random_forest(n_rows, 42, trees=8) for n_rows in (2_000, 10**9)]
    assert [forest.getCacheNodeIds() for forest in forests] == [True, False]
    # copy() drops the training summary, whose session cannot be serialized to tasks once it has observed a write.
    cached, uncached = (
        forest.fit(df).copy().transform(df).select("probability").collect()
        for forest in forests
    )
    assert cached == uncached


def test_large_lookup_is_ranked_by_materialized_key_columns(spark, no_broadcast):
    master_df = create_local_dataframe(
        spark,
        [(2, "D2", "N1"), (1, "D1", "N1")],
        "sheet_row long, ds string, node_name string",
    )
    lines_df = create_local_dataframe(spark, [("N1",)], "servicio string")
    with mock.patch.object(
        enrichment, "ranked", wraps=enrichment.ranked
    ) as mock_ranked:
        enriched_df = enrichment.SiteLookup.build(master_df).attach(
            lines_df, numbered=True
        )
    assert all(isinstance(key, str) for key in mock_ranked.call_args.args[1])
    assert sorted(enriched_df.collect()) == [
        ("N1", "D1", "N1", 1),
        ("N1", "D2", "N1", 2),
    ]
