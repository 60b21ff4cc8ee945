"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary, which is simply sample text in that language. A text is
compressed with every dictionary and assigned the language with the smallest output. Prediction is a row-wise map
with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    left,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    xxhash64,
    zeroifnull,
)

from linkgauge.execution import measure
from linkgauge.llm.tasks import map_values
from linkgauge.operators.joins import fits_broadcast

UNDETERMINED = "und"
SAMPLING_GROUPS = 16
MIN_MARGIN = 0.005
LETTER_PATTERN = r"\p{L}"

# A long text would soon act as its own dictionary, so it is compressed in independent chunks.
CHUNK_BYTES = 2_048
# Zstandard stores a short chunk uncompressed unless the saving is large. Padding forces it to compress the chunk.
PADDING = bytes(64)
COMPRESSION_LEVEL = 5
NON_LETTERS = (string.digits + string.punctuation).encode()
NON_LETTERS_TO_SPACES = bytes.maketrans(NON_LETTERS, b" " * len(NON_LETTERS))

# Maximum length of a snippet sampled for a dictionary.
SNIPPET_CHARS = 250

PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


def train_dictionaries(
    docs: DataFrame,
    sample_docs: int = 256,
    excerpt_chars: int | None = None,
    dictionary_bytes: int = 256 * 1024,
    model_bytes: int = 64 * 1024**2,
) -> dict[str, bytes]:
    """Train a dictionary for each non-null ``lang`` from a sample of at most ``sample_docs`` distinct texts.

    Sampling is by text hash, so it is independent of ids, duplicates and partitioning. Texts without letters are
    skipped. Snippets are taken round-robin from the sampled texts, in hash order within each text, until the texts
    are exhausted or ``dictionary_bytes`` is reached. If set, ``excerpt_chars`` caps the characters taken per text.
    Any number of languages is supported; ``model_bytes`` is split evenly if their dictionaries would exceed it.
    """
    valid_df = docs.filter(col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN))
    hashed_df = valid_df.select(
        col("lang").cast("string"), xxhash64("text").alias("draw"), "text"
    )
    # Select the smallest hashes in two stages so that no single task receives all hashes of a common language.
    sample_keys = hashed_df.select(
        "lang", "draw", pmod("draw", lit(SAMPLING_GROUPS)).alias("group")
    ).distinct()
    for partition_cols in (("lang", "group"), ("lang",)):
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy("draw"))
        sample_keys = sample_keys.withColumn("place", rank).filter(
            col("place") <= sample_docs
        )
    sample_keys = measure(sample_keys.drop("group"))
    n_languages = sample_keys.frame.filter(col("place") == 1).count()
    dictionary_bytes = min(dictionary_bytes, model_bytes // max(n_languages, 1))
    texts_df, keys_df = (
        (hashed_df, broadcast(sample_keys.frame))
        if fits_broadcast(sample_keys)
        else (hashed_df.distinct(), sample_keys.frame)
    )
    grouped_sample = texts_df.join(keys_df, ["lang", "draw"]).groupBy("lang", "place")
    # Size snippets so that every text's first one fits, even at four bytes per character plus a separator.
    snippet_chars = max(
        min(
            excerpt_chars or SNIPPET_CHARS,
            SNIPPET_CHARS,
            (dictionary_bytes // sample_docs - 1) // 4,
        ),
        1,
    )
    snippets = _extract_snippets(
        grouped_sample.agg(F.min("text").alias("text")), snippet_chars
    )
    if excerpt_chars is not None:
        preceding_window = (
            Window.partitionBy("lang", "place")
            .orderBy("turn")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        remaining_chars = excerpt_chars - zeroifnull(
            F.sum(length("snippet") + 1).over(preceding_window)
        )
        snippets = snippets.withColumn(
            "snippet", left("snippet", remaining_chars.cast("int"))
        ).filter(col("snippet") != "")
    cumulative_bytes = F.sum(octet_length("snippet") + 1).over(
        Window.partitionBy("lang").orderBy("turn", "place")
    )
    within_budget_df = snippets.withColumn("filled", cumulative_bytes).filter(
        col("filled") <= dictionary_bytes
    )
    snippet_rows = sorted(
        within_budget_df.select("lang", "place", "number", "snippet").collect()
    )
    return {
        lang: _normalize_text(_join_snippets(rows))
        for lang, rows in groupby(snippet_rows, lambda row: row.lang)
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``rejected``, computed solely from each row's full ``text``.

    ``score`` is the margin: the fraction of bytes the best dictionary saves over the second best, or over no
    dictionary if there is only one. A row is ``rejected`` if its margin is below ``min_margin``, but still gets the
    best prediction; ties go to the first language by name. Null texts, texts without letters, and all texts when
    ``dictionaries`` is empty are labelled ``und`` with score 0 and rejected. Duplicate rows are preserved, and empty
    input yields empty output.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )
    prediction = map_values(
        lambda texts: _predict(texts, broadcast_dicts.value, min_margin),
        PREDICTION_SCHEMA,
        col("text"),
    )
    # Catalyst does not push filters through a generator, so filtering on the prediction does not compute it twice.
    return docs.drop("lang_pred", "score", "rejected").select(
        "*", inline(array(prediction))
    )


def drop_rejected(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows rejected by :func:`identify_language` and set ``lang`` to the predicted language."""
    accepted_df = identify_language(docs, dictionaries, min_margin).filter(
        ~col("rejected")
    )
    return accepted_df.withColumn("lang", col("lang_pred")).drop(
        "lang_pred", "score", "rejected"
    )


def _extract_snippets(sample_df: DataFrame, snippet_chars: int) -> DataFrame:
    """Return each lowercased ``snippet`` containing a letter, with its position (``number``) and hash rank (``turn``)."""
    snippet_array = regexp_extract_all(
        lower("text"), lit(f"(?s).{{1,{snippet_chars}}}"), 0
    )
    snippets = sample_df.select(
        "lang", "place", posexplode(snippet_array).alias("number", "snippet")
    )
    hash_window = Window.partitionBy("lang", "place").orderBy(
        xxhash64("snippet", "number"), "number"
    )
    return snippets.filter(col("snippet").rlike(LETTER_PATTERN)).withColumn(
        "turn", row_number().over(hash_window)
    )


def _join_snippets(snippets: Iterable[Row]) -> str:
    """Concatenate sorted snippets, inserting a space only between those that were not adjacent in the source text."""
    runs = groupby(
        enumerate(snippets), lambda entry: (entry[1].place, entry[1].number - entry[0])
    )
    return " ".join("".join(row.snippet for _, row in run) for _, run in runs)


def _predict(
    texts: pa.Array, dictionaries: Mapping[str, bytes], min_margin: float
) -> pa.StructArray:
    has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(False)
    is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(dictionaries)
    label_indices = np.full(len(texts), len(dictionaries))
    margin = np.zeros(len(texts))
    if is_scorable.any():
        chunked_texts = [
            _split_padded_chunks(_normalize_text(text))
            for text in texts.filter(is_scorable).to_pylist()
        ]
        candidates = [*dictionaries.values(), PADDING][: max(len(dictionaries), 2)]
        sizes = np.array(
            [_compressed_sizes(chunked_texts, content) for content in candidates]
        )
        label_indices[is_scorable] = best_indices = sizes[: len(dictionaries)].argmin(
            axis=0
        )
        second_best_sizes = np.partition(sizes, 1, axis=0)[1]
        margin[is_scorable] = (
            1 - sizes[best_indices, np.arange(len(chunked_texts))] / second_best_sizes
        )
    labels = pa.array([*dictionaries, UNDETERMINED]).take(label_indices)
    rejected = ~is_scorable | (margin < min_margin)
    return pa.StructArray.from_arrays(
        [labels, margin, rejected], ["lang_pred", "score", "rejected"]
    )


def _normalize_text(text: str) -> bytes:
    """Normalize away case, digits, punctuation and layout, which carry little language signal and break matches."""
    return b" ".join(text.lower().encode().translate(NON_LETTERS_TO_SPACES).split())


def _split_padded_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] + PADDING
        for start in range(0, len(text), CHUNK_BYTES)
    ]


def _compressed_sizes(
    chunked_texts: list[list[bytes]], dictionary_content: bytes
) -> list[int]:
    """Return each text's compressed size in bytes with one dictionary, excluding frame and padding overhead."""
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=256 * 1024,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        PADDING + dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    overhead = len(compress(PADDING))
    return [
        max(sum(len(compress(chunk)) - overhead for chunk in chunks), 1)
        for chunks in chunked_texts
    ]
