from __future__ import annotations

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

import corpus_pipeline
from linkgauge.execution import create_local_dataframe
from linkgauge.llm.tokenization import decode, load_default_model
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows: list[tuple]):
        with_conflicting_columns(
            create_local_dataframe(spark, rows, SCHEMA)
        ).write.parquet(f"{tmp_path}/documents.parquet")
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_pipeline_applies_every_stage(spark, run):
    clean_rows = [
        (doc_id, generate_text("aa", doc_id), "aa", "web", None) for doc_id in range(40)
    ]
    clean_rows += [
        (doc_id, generate_text("bb", doc_id), "bb", None, None)
        for doc_id in range(40, 44)
    ]
    # The email address is synthetic.
    pii_row = (50, generate_text("bb", 50) + " me@mail.example", None, None, 0)
    duplicate_rows = [
        clean_rows[41],
        (60, clean_rows[40][1], "bb", None, 0),
        (61, clean_rows[40][1] + " ach", "bb", None, 0),
    ]
    undetermined_lang_rows = [
        (70, None, "aa", None, None),
        (71, "", None, None, 0),
        (None, "1234", "aa", None, 4),
    ]
    result_df = run([*clean_rows, pii_row, *duplicate_rows, *undetermined_lang_rows])
    rows = result_df.withColumn(
        "text", decode(col("ids"), load_default_model(spark))
    ).collect()

    assert Counter(row.source for row in rows) == {"web": 37, None: 8}
    assert {(row.doc_id, row.lang) for row in rows if row.source is None} == {
        (doc_id, "bb") for doc_id in (40, 41, 42, 43, 50)
    }
    expected_texts = {row[0]: row[1] for row in clean_rows} | {
        50: generate_text("bb", 50) + " <EMAIL>"
    }
    assert all(
        row.round_trip
        and row.text == expected_texts[row.doc_id]
        and row.n_chars == len(row.text)
        for row in rows
    )


def test_stages_are_correct_after_task_retries(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this executor is lost")

    docs = create_local_dataframe(
        spark,
        [
            (doc_id, generate_text("aa", doc_id % 7), "aa", "web", 0)
            for doc_id in range(12)
        ],
        SCHEMA,
    )
    flaky_df = docs.mapInArrow(fail_on_first_attempt, docs.schema)
    assert sorted(
        row.doc_id for row in corpus_pipeline.drop_copies(spark, flaky_df, "").collect()
    ) == list(range(7))
    assert [
        row.round_trip
        for row in corpus_pipeline.tokenize(spark, flaky_df, "").collect()
    ] == [True] * 12


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_null_empty_and_long_texts(spark, stage):
    texts = [None, "", generate_text("aa", 1, 60_000), generate_text("bb", 2)]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    result = (
        stage(
            spark,
            with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA)),
            "",
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in result] == [0, 1, 2, 3]
    if stage is corpus_pipeline.tokenize:
        assert [row.ids for row in result[:2]] == [None, []]
        assert all(row.round_trip for row in result[1:])
    else:
        assert [tuple(row.asDict()) for row in result] == [
            corpus_pipeline.DOCUMENT_COLUMNS
        ] * 4
        assert [row.text for row in result] == texts


def test_empty_input_returns_no_rows(run):
    assert run([]).collect() == []
