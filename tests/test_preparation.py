from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, stddev_pop

from linkgauge.errors import InputError, NotFittedError
from linkgauge.execution import create_local_dataframe
from linkgauge.ml import vocabulary as vocabularies
from linkgauge.ml.preparation import Preparation, PreparationModel
from linkgauge.ml.scaling import fit_scaler_stats
from linkgauge.ml.vocabulary import Vocabulary
from linkgauge.operators.joins import BROADCAST_LIMIT_SETTING
from tests.compare import assert_same_rows, get_query_plan

SCHEMA = "id long, label int, kind string, site string, blank string"


@pytest.fixture(scope="module")
def train(spark):
    """Return training data with categories a (30 rows, 24 positive), b (20, 4) and the rare c (10, 2)."""
    category_counts = (("a", 30, 24), ("b", 20, 4), ("c", 10, 2))
    samples = [
        (kind, int(n < n_positive))
        for kind, size, n_positive in category_counts
        for n in range(size)
    ]
    return create_local_dataframe(
        spark,
        [(n, label, kind, "hub", " null") for n, (kind, label) in enumerate(samples)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def fitted(train) -> PreparationModel:
    return Preparation([], ["kind", "site", "blank"], "label").fit(train)


@pytest.fixture
def unseen(spark):
    kinds = ["a", "b", "c", "z", None, " NaN"]
    return create_local_dataframe(
        spark, [(n, 0, kind, kind, kind) for n, kind in enumerate(kinds)], SCHEMA
    )


def expected_encodings() -> list[tuple]:
    a = 0.5 + 0.3 / (1 + math.exp(-1))
    b = 0.35
    other = 0.5 - 0.3 / (1 + math.exp(1))
    return [
        (n, 0, encoding, 0.5, 0.5)
        for n, encoding in enumerate([a, b, other, other, a, a])
    ]


def test_scaler_imputes_median_and_uses_population_stddev(spark):
    rows = [
        (1.0, 0.1, None),
        (2.0, 0.1, math.nan),
        (3.0, None, math.inf),
        (4.0, 0.1, None),
        (-math.inf, 0.1, None),
    ]
    train = create_local_dataframe(
        spark, rows, "x double, constant double, hollow double"
    )
    scalers = fit_scaler_stats(train, train.columns)
    scoring_df = train.union(
        create_local_dataframe(spark, [(12.5, 2.1, 9.0)], train.schema.toDDL())
    )
    expected = [(x, 0.0, 0.0) for x in (-1.5, -0.5, 0.5, 1.5, 0.0)] + [(10.0, 2.0, 0.0)]
    assert_same_rows(
        scoring_df.select(
            [scaler.apply(col(name)) for name, scaler in scalers.items()]
        ),
        expected,
    )


def test_encodes_rare_unseen_and_missing_categories(fitted, unseen, either_join):
    assert_same_rows(fitted.transform(unseen), expected_encodings())


def test_small_vocabularies_are_still_broadcast_alongside_large_vocabulary(
    spark, fitted, unseen
):
    spark.conf.set(
        BROADCAST_LIMIT_SETTING, str(fitted.vocabulary.features["kind"].n_bytes)
    )
    try:
        assert_same_rows(fitted.transform(unseen), expected_encodings())
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)


def test_large_vocabulary_uses_dedicated_broadcast(fitted, unseen, monkeypatch):
    monkeypatch.setattr(vocabularies, "SHARED_BROADCAST_BYTES", 0)
    encoded_df = fitted.transform(unseen)
    assert_same_rows(encoded_df.collect(), expected_encodings())
    plan = get_query_plan(encoded_df)
    assert "ReusedExchange" not in plan
    assert set(
        re.findall(r"HashedRelationBroadcastMode\(List\(input\[0, (\w+)", plan)
    ) == {"bigint"}


def test_encoding_handles_hash_collisions(fitted, unseen, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda text: length(text).cast("long"))
    assert_same_rows(fitted.transform(unseen), expected_encodings())


def test_mode_breaks_ties_by_smallest_value_and_counts_imputed_rows(spark):
    values = ["é", "é", "Z", "Z", None, "", "OTHER", "x"]
    rows = [(n, value, str(n) if n else None) for n, value in enumerate(values)]
    df = create_local_dataframe(spark, rows, "id int, a string, b string")
    vocabulary = Vocabulary.learn(df, ["a", "b"], lit(0), min_rows=3)
    expected_categories = ["OTHER", "OTHER", "Z", "Z", "Z", "Z", "OTHER", "OTHER"]
    assert_same_rows(
        vocabulary.collapse(df, ["id"]),
        [(n, value, "OTHER") for n, value in enumerate(expected_categories)],
    )
    expected_counts = [("a", "Z", 4), ("a", "OTHER", 4), ("b", "OTHER", 8)]
    assert_same_rows(
        vocabulary.table.select("column_name", "category", "n_rows"), expected_counts
    )


def test_empty_training_set_maps_all_values_to_other(train, unseen):
    vocabulary = Vocabulary.learn(train.limit(0), ["kind"], col("label"), min_rows=20)
    assert_same_rows(
        vocabulary.collapse(unseen, ["id"]).select("kind").distinct(), [("OTHER",)]
    )


def test_preparation_save_load_round_trip_preserves_encodings(fitted, unseen, tmp_path):
    fitted.save(f"{tmp_path}/preparation")
    assert_same_rows(
        PreparationModel.load(f"{tmp_path}/preparation").transform(unseen),
        expected_encodings(),
    )


def test_preparation_without_text_features(train):
    scaled_df = Preparation(["id"], [], "label").fit(train).transform(train)
    assert scaled_df.agg(stddev_pop("id")).first()[0] == pytest.approx(1)


def test_raises_on_empty_input_unfitted_transform_and_missing_column(train, fitted):
    unfitted = Preparation(["id"], ["kind"], "label")
    with pytest.raises(InputError, match="no rows"):
        unfitted.fit(train.limit(0))
    with pytest.raises(NotFittedError):
        unfitted.transform(train)
    with pytest.raises(InputError, match="site"):
        fitted.transform(train.drop("site"))
