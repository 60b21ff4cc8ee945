"""Run the model queries on the supplied history and check their ROC AUC on the test set."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from linkgauge.queries import labels_sql, streams
from linkgauge.schema import LABEL
from tests import brute_force

QUERIES = (streams.stream_score_readings,)


@pytest.fixture(scope="module")
def results(run_together):
    return run_together(QUERIES)


def query_to_pandas(database, sql: str) -> pd.DataFrame:
    relation = database.sql(sql)
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


@pytest.fixture(scope="module")
def held_out_labels(database) -> pd.Series:
    return (
        query_to_pandas(database, labels_sql.FEATURE_TABLE)
        .query("subset == 'test'")
        .set_index("row_id")[LABEL]
    )


@pytest.mark.parametrize(
    ("query", "scores_every_row"),
    [
        (streams.stream_score_readings, True),
    ],
)
def test_held_out_roc_auc(results, database, held_out_labels, query, scores_every_row):
    scored_pdf = results[query].result().toPandas().set_index("row_id")
    probability = scored_pdf.iloc[:, -2]
    prediction = scored_pdf.iloc[:, -1]
    all_row_ids = query_to_pandas(database, "SELECT row_id FROM link_history").row_id
    assert sorted(scored_pdf.index) == sorted(
        all_row_ids if scores_every_row else held_out_labels.index
    )
    assert probability.between(0, 1).all()
    assert (prediction == (probability >= 0.7)).all()
    assert (
        brute_force.compute_roc_auc(held_out_labels, probability[held_out_labels.index])
        >= 0.75
    )
