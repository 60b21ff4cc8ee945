"""NumPy helpers for batches of text: tokenization, word n-gram hashing and run-length encoding."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordWindows(NamedTuple):
    """Word windows (n-grams) in text order, as parallel arrays of row index, starting word index and hash."""

    rows: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def hash_word_windows(texts: pa.Array, width: int, pad: bool = False) -> WordWindows:
    """Hash every window of ``width`` consecutive words. Texts are split on ASCII whitespace; nulls have no words.

    With ``pad``, a text with at least one but fewer than ``width`` words produces a single window of all its words.
    """
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    n_words = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
    encoded_words = tokens.flatten().dictionary_encode()
    vocabulary = encoded_words.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that no window overlaps the next text.
    text_starts = lengths_to_offsets(n_words + width)
    padded_hashes = np.zeros(text_starts[-1] + width, np.uint64)
    word_positions = np.repeat(text_starts[:-1], n_words) + positions_within_segments(
        n_words
    )
    padded_hashes[word_positions] = word_hashes[
        encoded_words.indices.to_numpy()[is_word]
    ]
    window_hashes = np.zeros(text_starts[-1], np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded_hashes[offset : offset + len(window_hashes)]

    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, int(pad)))
    rows = np.repeat(np.arange(len(texts)), n_windows)
    starts = positions_within_segments(n_windows)
    return WordWindows(
        rows, starts, mix64(window_hashes[text_starts[rows] + starts]).view(np.int64)
    )
