"""SentencePiece encoding and decoding of a corpus.

Texts are pre-tokenized into words at boundaries that no piece can span, and each distinct word is segmented once on
the lattice. Token ids for a bounded number of frequent words are broadcast; the rest are looked up with a join.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    collect_set,
    count,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from linkgauge.execution import scratch_scope, get_shuffle_partitions
from linkgauge.functions.names import col
from linkgauge.llm.arrays import to_list_array, lengths_to_offsets
from linkgauge.llm.lattice import segment_words
from linkgauge.llm.pieces import SPACE_MARKER, UNKNOWN_TEXT, PieceModel, load_model
from linkgauge.llm.tasks import (
    Columns,
    arrow_schema,
    map_batches,
    map_values,
    store,
    sum_counts,
)
from linkgauge.operators.joins import left_join

MODEL_FILE = "piece_bpe_32k.model"
FREQUENT_WORDS = 2**18
MAX_FREQUENT_BYTES = 64

CUT, DOUBTFUL, JOINED = range(3)
TEXT_KEY = ("doc_id", "text_hash")


def load_default_model(spark: SparkSession, model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``model_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return load_model(spark, f"{model_dir or os.environ['TOKENIZER_DIR']}/{MODEL_FILE}")


def encode(
    docs: DataFrame, model: PieceModel, max_frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Add or replace ``ids``, the piece ids of each row's full ``text``. All rows are kept, including duplicates.

    The ids match the SentencePiece library's output, without BOS and EOS tokens. Empty text gives an empty array, and
    null text gives null. As in the library, a literal ``▁`` is read as a space. Texts and words of any length are
    segmented without truncation. Other columns pass through, including nulls, and empty input gives empty output.
    """
    return _with_encoding(
        docs, model, max_frequent_words, "ids array<int>", lambda texts, ids: [ids]
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. A null array gives null.

    Control ids produce no output, null or out-of-range ids decode to ``⁇``, and invalid UTF-8 bytes decode to
    the replacement character.
    """
    return make_valid_utf8(
        map_values(_PieceDecoder(model), "binary", ids).cast("string")
    )


def encode_with_round_trip(
    docs: DataFrame, model: PieceModel, max_frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Like :func:`encode`, but also add ``round_trip`` (whether the ids decode back to the text) and ``n_tokens``."""
    decoder = _PieceDecoder(model)

    def check_round_trip(texts: pa.Array, ids: pa.ListArray) -> Columns:
        return (
            ids,
            pc.equal(decoder(ids), texts.cast(pa.binary())).fill_null(True),
            ids.value_lengths().cast(pa.int64()),
        )

    return _with_encoding(
        docs,
        model,
        max_frequent_words,
        "ids array<int>, round_trip boolean, n_tokens long",
        check_round_trip,
    )


def _with_encoding(
    docs: DataFrame,
    model: PieceModel,
    max_frequent_words: int,
    ddl: str,
    derive_columns: Callable[[pa.Array, pa.ListArray], Columns],
) -> DataFrame:
    """Encode ``docs`` and add the columns that ``derive_columns`` computes from each batch's texts and ids."""
    splitter = _PreTokenizer(model)
    output_cols = arrow_schema(ddl).names
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in output_cols
    ]
    keyed = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        struct(*map(col, passthrough_cols)).alias("doc"),
    )
    with scratch_scope(docs.sparkSession) as in_outer_scope:
        lexicon = _build_lexicon(docs, model, splitter)
        frequent = docs.sparkSession.sparkContext.broadcast(
            _collect_frequent_words(lexicon, max_frequent_words)
        )
        rare_words = map_batches(
            keyed.select(F.col("doc_id").cast("long"), "text_hash", "doc.text"),
            partial(_extract_rare_words, splitter=splitter, frequent=frequent),
            "doc_id long, text_hash long, place int, word string",
        )
        ordered_ids = sort_array(collect_set(struct("place", "ids"))).ids
        rare_ids_df = in_outer_scope(
            store,
            _join_token_ids(rare_words, lexicon)
            .groupBy(*TEXT_KEY)
            .agg(ordered_ids.alias("rare")),
        )

    def encode_batch(texts: pa.Array, rare_ids: pa.ListArray) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            derive_columns(
                texts, _assemble_token_ids(texts, rare_ids, splitter, frequent)
            ),
            output_cols,
        )

    encoded = map_values(encode_batch, ddl, F.col("doc.text"), F.col("rare"))
    return left_join(keyed, rare_ids_df, TEXT_KEY).select(
        "doc.*", *(encoded[name].alias(name) for name in output_cols)
    )


class _PieceDecoder:
    """Decodes piece ids by concatenating the bytes of each text's pieces."""

    def __init__(self, model: PieceModel):
        self.surfaces = pa.array([*model.surfaces, UNKNOWN_TEXT.encode()], pa.binary())
        self.dummy_prefix = model.dummy_prefix

    def __call__(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        piece_bytes = self.surfaces.take(
            np.minimum(flat_ids.astype(np.uint64), len(self.surfaces) - 1)
        )
        texts = pc.binary_join(
            to_list_array(piece_bytes, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        if self.dummy_prefix:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(ids.is_valid(), texts, None)


class _PreTokenizer:
    """Splits texts at character boundaries that no piece can span, based on the two bytes on either side.

    A spanning piece would have to equal the inner two bytes, end with the first three, start with the last three, or
    contain all four.
    """

    def __init__(self, model: PieceModel):
        self.prefix = " " if model.dummy_prefix else ""
        # 0xFF never occurs in UTF-8, so it delimits pieces and acts as a wildcard for any byte beyond a piece's ends.
        piece_bytes = np.frombuffer(
            b"\xff".join([b"", *(piece.piece.encode() for piece in model.pieces), b""]),
            np.uint8,
        )
        inner_positions = 1 + np.flatnonzero(
            (piece_bytes[:-1] != 0xFF) & (piece_bytes[1:] != 0xFF)
        )
        self.crossings = pd.Index(np.unique(self._around(piece_bytes, inner_positions)))
        byte_pairs = self.crossings.to_numpy() >> 8 & 0xFFFF
        self.by_pair = np.full(2**16, CUT, np.uint8)
        self.by_pair[byte_pairs] = DOUBTFUL
        self.by_pair[
            byte_pairs[self.crossings.to_numpy() & 0xFF0000FF == 0xFF0000FF]
        ] = JOINED
        self.by_pair.reshape(256, 256)[:, 0x80:0xC0] = JOINED

    @staticmethod
    def _around(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Pack the two bytes before and the two bytes after each position into one integer."""
        padded = np.pad(data, 2, constant_values=0xFF)
        return np.ndarray(len(data) + 1, ">u4", padded, strides=1)[positions].astype(
            np.int64
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened words of all texts and each text's offset into them, ending with the total word count."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE_MARKER, " ")
        texts = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_join_element_wise(self.prefix, texts, ""),
        )
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data_buffer = texts.buffers()[2]
        data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
        boundary_types = np.empty(len(data) + 1, np.uint8)
        boundary_types[1:-1] = self.by_pair[data[:-1].astype(np.uint16) << 8 | data[1:]]
        boundary_types[text_offsets] = CUT
        ambiguous = np.flatnonzero(boundary_types == DOUBTFUL)
        codes, contexts = pd.factorize(self._around(data, ambiguous))
        is_spanned = np.any(
            [
                self.crossings.get_indexer(contexts | wildcard) >= 0
                for wildcard in (0, 0xFF, 0xFF << 24)
            ],
            axis=0,
        )
        boundary_types[ambiguous[~is_spanned[codes]]] = CUT
        word_offsets = np.flatnonzero(boundary_types == CUT).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
        )
        return words, np.searchsorted(word_offsets, text_offsets)


def _build_lexicon(
    docs: DataFrame, model: PieceModel, splitter: _PreTokenizer
) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and token ``ids``."""
    counts = map_batches(
        docs.select("text"),
        lambda batch: splitter(batch[0])[0].value_counts().flatten(),
        "word string, count long",
    )
    # Materialize the generated ids before anything depends on them, so task retries cannot change them.
    words = store(
        sum_counts(counts, "word").withColumn("word_id", monotonically_increasing_id())
    )
    return store(segment_words(words, model).join(words, "word_id").drop("word_id"))


def _join_token_ids(rare_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Join words to their ``ids``. Frequent words that are too long to broadcast are salted to avoid skew."""
    long_words = lexicon.where(octet_length("word") > MAX_FREQUENT_BYTES)
    n_occurrences = long_words.agg(zeroifnull(F.sum("count"))).first()[0]
    rows_per_salt = max(n_occurrences / get_shuffle_partitions(lexicon.sparkSession), 1)
    # Safe to broadcast: fewer than n words can each account for more than 1/n of the occurrences.
    hot_keys = long_words.where(F.col("count") > rows_per_salt).groupBy(
        xxhash64("word").alias("word_hash")
    )
    hot_keys = broadcast(
        hot_keys.agg(ceil(F.sum("count") / rows_per_salt).cast("int").alias("n_slices"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("word_hash", xxhash64("word")).join(
            hot_keys, "word_hash", "left"
        )
        return with_salt_counts.fillna(1, ["n_slices"]).select(
            *df.columns, salt.alias("slice")
        )

    salted_words = add_salt(rare_words, pmod(F.hash("doc_id", "place"), "n_slices"))
    return salted_words.join(
        add_salt(lexicon, explode(sequence(lit(0), F.col("n_slices") - 1))),
        ["word", "slice"],
    )


def _collect_frequent_words(lexicon: DataFrame, max_words: int) -> pa.Table:
    """Collect the most frequent short words, using the lowest count threshold that keeps at most ``max_words``."""
    short_words = lexicon.where(octet_length("word") <= MAX_FREQUENT_BYTES)
    # Safe to collect: the distinct counts sum to at most the corpus word count, so there are few of them.
    histogram = (
        short_words.groupBy("count")
        .agg(count("*").alias("n_words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    eligible_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["n_words"].to_numpy()) <= max_words
    ]
    frequent = short_words.where(
        F.col("count") >= min(eligible_counts.tolist(), default=math.inf)
    )
    return frequent.select("word", "ids").toArrow().combine_chunks()


def _look_up(words: pa.Array, frequent: Broadcast) -> np.ndarray:
    """Return each word's index in ``frequent``, or -1. The hash table is built on the batch, which is the smaller side."""
    dict_encoded = words.dictionary_encode()
    matches = (
        pc.index_in(frequent.value["word"], dict_encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    frequent_indices = np.full(len(dict_encoded.dictionary), -1)
    frequent_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return frequent_indices[dict_encoded.indices.to_numpy()]


def _extract_rare_words(
    batch: pa.RecordBatch, splitter: _PreTokenizer, frequent: Broadcast
) -> Columns:
    words, offsets = splitter(batch["text"])
    rare_indices = np.flatnonzero(_look_up(words, frequent) < 0)
    rows = np.searchsorted(offsets, rare_indices, side="right") - 1
    return (
        batch["doc_id"].take(rows),
        batch["text_hash"].take(rows),
        rare_indices - offsets[rows],
        words.take(rare_indices),
    )


def _assemble_token_ids(
    texts: pa.Array,
    rare_ids: pa.ListArray,
    splitter: _PreTokenizer,
    frequent: Broadcast,
) -> pa.ListArray:
    """Concatenate each text's token ids, taking frequent words from the broadcast and rare words from ``rare_ids``."""
    words, offsets = splitter(texts)
    frequent_ids = frequent.value["ids"].combine_chunks()
    indices = _look_up(words, frequent)
    indices = np.where(
        indices < 0, len(frequent_ids) + np.cumsum(indices < 0) - 1, indices
    )
    ids_by_word = pa.concat_arrays(
        [frequent_ids, rare_ids.flatten().cast(frequent_ids.type)]
    ).take(indices)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(offsets), ids_by_word.values, mask=texts.is_null()
    )
