from __future__ import annotations

import pytest
import zstandard

from linkgauge.execution import create_local_dataframe
from linkgauge.llm import language, queries
from linkgauge.llm.language import identify_language, train_dictionaries
from tests.compare import assert_same_rows
from tests.llm.corpus import SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(lang, seed), lang) for lang in SYLLABLES for seed in range(20)
    ]
    return create_local_dataframe(
        spark,
        [*rows, (None, "cc"), ("123", "dd"), ("no label", None)],
        "text string, lang string",
    )


def test_sample_is_bounded_and_independent_of_duplicates_and_partitioning(labelled):
    dictionaries = train_dictionaries(labelled, sample_docs=3, excerpt_chars=100)
    assert list(dictionaries) == ["aa", "bb"]
    assert all(290 < len(content.decode()) <= 302 for content in dictionaries.values())
    assert (
        train_dictionaries(
            labelled.union(labelled).repartition(5), sample_docs=3, excerpt_chars=100
        )
        == dictionaries
    )


def test_size_capped_dictionary_covers_every_sampled_text_including_its_tail(spark):
    rows = [("head " * 500 + f"tail{letter} " * 4_000, "aa") for letter in "abcdefgh"]
    short_text = generate_text("bb", 1, 600)
    docs_df = create_local_dataframe(
        spark, [*rows, (short_text, "bb")], "text string, lang string"
    )
    dictionaries = train_dictionaries(docs_df, sample_docs=8, dictionary_bytes=8_192)
    assert all(f"tail{letter}".encode() in dictionaries["aa"] for letter in "abcdefgh")
    assert 7_900 < len(dictionaries["aa"]) <= 8_192
    assert dictionaries["bb"] == short_text.encode()


def test_handles_edge_case_texts_and_scores_full_text(spark, labelled):
    mostly_bb_text = (
        generate_text("aa", 50, 2_000) + " " + generate_text("bb", 50, 100_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !?"),
        *[(4, generate_text("aa", 51).upper())] * 2,
        (None, mostly_bb_text),
    ]
    predictions_df = identify_language(
        documents(spark, rows), train_dictionaries(labelled)
    )
    expected = [
        *((doc_id, "und", True) for doc_id in (1, 2, 3)),
        *[(4, "aa", False)] * 2,
        (None, "bb", False),
    ]
    assert_same_rows(predictions_df.select("doc_id", "lang_pred", "rejected"), expected)
    assert all(0 <= row.score <= 1 for row in predictions_df.select("score").collect())


@pytest.mark.parametrize(
    ("languages", "expected"),
    [("", ("und", True)), ("z", ("z", False)), ("zy", ("y", True))],
)
def test_handles_zero_one_and_tied_languages(spark, languages, expected):
    dictionaries = dict.fromkeys(languages, generate_text("aa", 1, 2_000).encode())
    docs_df = documents(spark, [(1, generate_text("aa", 2))])
    assert_same_rows(
        identify_language(docs_df, dictionaries).select("lang_pred", "rejected"),
        [expected],
    )
    assert identify_language(docs_df.limit(0), dictionaries).collect() == []


def test_three_hundred_languages_fit_within_model_size_limit(spark):
    rows = [(" ".join([chr(0x4E00 + i) * 3] * 100), f"l{i}") for i in range(300)]
    docs_df = create_local_dataframe(spark, rows, "text string, lang string")
    dictionaries = train_dictionaries(docs_df, sample_docs=2, model_bytes=60_000)
    assert len(dictionaries) == 300
    assert sum(map(len, dictionaries.values())) <= 60_000
    assert (
        identify_language(docs_df, dictionaries).filter("lang = lang_pred").count()
        == 300
    )


def test_report_predicts_language_with_smallest_reference_compressed_size(
    spark, small_data_dir
):
    docs_df = spark.read.parquet(f"{small_data_dir}/documents.parquet")
    dictionaries = train_dictionaries(docs_df.filter("crc32(string(doc_id)) % 5 != 0"))
    zstd_params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=2_048,
        dict_size=256 * 1024,
        min_match=4,
        write_content_size=False,
    )
    texts = {
        row.doc_id: language._normalize_text(row.text) for row in docs_df.collect()
    }
    sizes = {}
    padding = bytes(64)
    for lang, content in dictionaries.items():
        zstd_dict = zstandard.ZstdCompressionDict(
            padding + content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=zstd_params)
        compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=zstd_params
        ).compress
        for doc_id, text in texts.items():
            chunks = (
                text[start : start + 2_048] for start in range(0, len(text), 2_048)
            )
            size = sum(
                len(compress(chunk + padding)) - len(compress(padding))
                for chunk in chunks
            )
            sizes.setdefault(doc_id, []).append((max(size, 1), lang))
    ranked = {doc_id: sorted(doc_sizes) for doc_id, doc_sizes in sizes.items()}
    expected = [
        (doc_id, best[1], 1 - best[0] / second[0])
        for doc_id, (best, second, *_) in ranked.items()
    ]
    assert_same_rows(
        queries.document_languages(spark, small_data_dir).select(
            "doc_id", "lang_pred", "score"
        ),
        expected,
    )


def test_held_out_accuracy(spark, data_dir, database):
    true_labels = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out = queries.document_languages(spark, data_dir).filter("held_out").collect()
    assert 0.15 < len(held_out) / len(true_labels) < 0.25
    assert sum(
        row.lang_pred == true_labels[row.doc_id] and not row.rejected
        for row in held_out
    ) >= 0.97 * len(held_out)
