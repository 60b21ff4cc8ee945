"""Predefined corpus queries over a directory containing ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from linkgauge.llm.embeddings import cluster_embeddings
from linkgauge.llm.extraction import extract_main_text
from linkgauge.llm.language import identify_language, train_dictionaries
from linkgauge.llm.language_model import fit_suffix_tree, score_texts
from linkgauge.llm.mixing import mix_sources
from linkgauge.llm.near_duplicates import cluster_near_duplicates
from linkgauge.llm.passages import remove_repeated_passages
from linkgauge.llm.personal_data import HIGH_CONFIDENCE_RECOGNIZERS, detect_pii
from linkgauge.llm.quality import score_quality, train_quality_model
from linkgauge.llm.tokenization import load_default_model, encode_with_round_trip
from linkgauge.operators.joins import lookup_join


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    return extract_main_text(_read_table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the PII that needs no context, plus all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    high_confidence_kinds = [
        recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return detect_pii(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's block, time window and position in a temperature-scaled mix of the sources."""
    return mix_sources(
        _read_table(spark, data_dir, "documents").select("doc_id", "source", "n_chars")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label link count (cosine >= 0.93), its connected component, and whether it is kept."""
    return cluster_embeddings(_read_table(spark, data_dir, "embeddings"))


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on six of seven folds."""
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(7, 2)
    model = fit_suffix_tree(docs.filter(~is_held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, model)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_with_round_trip(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"),
        load_default_model(spark),
    )
    return encoded.select("doc_id", "n_tokens", "ids", "round_trip")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a weighted Jaccard similarity threshold of 0.8 over five-word shingles."""
    return cluster_near_duplicates(_read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(5, 0).alias("held_out")
    )
    predictions = identify_language(
        docs, train_dictionaries(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage of 20 or more words, and hash the remaining text."""
    cleaned = remove_repeated_passages(_read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on the labels of four of five folds."""
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(5, 0).alias("held_out")
    )
    labels = (
        _read_table(spark, data_dir, "labels")
        .filter(~_in_fold(5, 0))
        .select("doc_id", col("quality").alias("label"))
    )
    model = train_quality_model(
        lookup_join(docs, labels.dropna(), ["doc_id"], ["text"])
    )
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
