"""Five-stage pipeline that turns raw documents into a tokenised training mix. Each stage consumes the previous output.

Every stage processes texts without truncation, drops all input columns except ``DOCUMENT_COLUMNS``, and returns an
empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linkgauge.llm.language import drop_rejected, train_dictionaries
from linkgauge.llm.mixing import mix_sources
from linkgauge.llm.near_duplicates import drop_near_duplicates
from linkgauge.llm.personal_data import redact_pii
from linkgauge.llm.tasks import store
from linkgauge.llm.tokenization import load_default_model, encode_with_round_trip

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop unclassified documents, including null and empty texts.

    The classifier is trained on the documents' own labels, so the result is empty if none are labelled. A tie between
    two languages leaves a document unclassified. Duplicate rows are preserved.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_rejected(docs, train_dictionaries(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact and near duplicates.

    Null and empty texts have no shingles, so they never match another document and are kept. Nulls in other columns
    pass through.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``.

    All rows are preserved, including duplicates. A null text stays null and gets a null ``n_chars``. Nulls in other
    columns pass through.
    """
    redacted_df = redact_pii(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with temperature-scaled source weights and return them in training order.

    The row count is unchanged: dominant sources are downsampled and small sources are upsampled. A null source is
    treated as its own source, and scheduling ties are broken by source name. Duplicate rows and null texts count as
    regular documents.
    """
    return (
        mix_sources(docs.select(*DOCUMENT_COLUMNS))
        .filter("in_mix")
        .orderBy("position")
        .select(*DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and whether the ids decode back to its text.

    A null text produces null ids.
    """
    encoded_df = encode_with_round_trip(
        docs.select(*DOCUMENT_COLUMNS), load_default_model(spark)
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "n_chars", "n_tokens", "ids", "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_copies),
    ("pii_redaction", redact),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
