from __future__ import annotations

import math
import random

import numpy as np
import pytest

from linkgauge.execution import create_local_dataframe
from linkgauge.llm import queries, queries_sql
from linkgauge.llm.embeddings import cluster_embeddings
from linkgauge.llm.graph import connected_components
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize(("n_dims", "tile_rows"), [(64, 4_096), (20, 40), (3, 25)])
def test_neighbor_counts_and_components_match_brute_force(spark, n_dims, tile_rows):
    rng = np.random.default_rng(n_dims)
    # A third of the vectors cluster around one centroid, and the noise puts many pairs close to the threshold.
    centroids = rng.standard_normal((30, n_dims))[
        np.maximum(rng.integers(-14, 30, 400), 0)
    ]
    vectors = centroids + 0.28 * rng.standard_normal((400, n_dims))
    vectors[380:], labels = vectors[:20], rng.integers(0, 2, 400)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    roots = reference_connected_components(range(400), np.argwhere(adjacency).tolist())
    embeddings_df = create_local_dataframe(
        spark, zip(range(400), vectors.tolist(), labels.tolist(), strict=True), SCHEMA
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in range(400)
    ]
    assert_same_rows(cluster_embeddings(embeddings_df, tile_rows=tile_rows), expected)


def test_report_matches_reference_sql_with_injected_near_duplicates(
    spark, data_dir, tmp_path
):
    original_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    perturbed_df = original_df.selectExpr(
        "-1 - vec_id", "transform(embedding, (x, i) -> if(i < 9, 0F, x))", "label"
    )
    original_df.union(perturbed_df).write.parquet(f"{tmp_path}/embeddings.parquet")
    report_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(
        report_df, connect(str(tmp_path)), queries_sql.EMBEDDING_DUPLICATES
    )
    assert 0 < report_df.filter("NOT kept").count() < original_df.count()


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    scaled_rows = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (32, [1.0, 1.0], 1),
        (32, [1.0, 1.0], 1),
    ]
    embeddings_df = with_conflicting_columns(
        create_local_dataframe(spark, rows + scaled_rows, SCHEMA)
    )
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (vec_id, 2, 30, vec_id == 30) for vec_id in (30, 31, 32)
    ]
    assert_same_rows(cluster_embeddings(embeddings_df), expected)
    assert cluster_embeddings(embeddings_df.limit(0)).collect() == []


def test_vector_at_threshold_matches_every_duplicate_of_frequent_vector(spark):
    # The cosine similarity of (3, 4) and (1, 0) is exactly 0.6. Vectors differing only in 0.0 vs -0.0 are duplicates.
    duplicate_rows = [
        (vec_id, [1.0, (-1) ** vec_id * 0.0], 1) for vec_id in range(2, 102)
    ]
    embeddings_df = create_local_dataframe(
        spark, [(0, [3.0, -4.000001], 1), (1, [3.0, 4.0], 1), *duplicate_rows], SCHEMA
    )
    expected = [
        (0, 0, 0, True),
        *((vec_id, 100, 1, vec_id == 1) for vec_id in range(1, 102)),
    ]
    assert_same_rows(cluster_embeddings(embeddings_df, threshold=0.6), expected)


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(3).sample(range(200), 200)
    edges_df = create_local_dataframe(
        spark,
        [sorted(pair) for pair in zip(nodes, nodes[1:], strict=False)],
        "root long, node long",
    )
    assert_same_rows(
        connected_components(edges_df), [(node, 0) for node in range(1, 200)]
    )
