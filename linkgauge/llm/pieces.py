"""Convert a SentencePiece model into a piece table for Viterbi search over a lattice.

In a unigram model, any piece may follow any other and scores determine the segmentation. A BPE model has merge
ranks instead, which cannot be meaningfully summed, so they are converted into transition constraints: the piece
merging ``left`` and ``right`` can end a text only if the text without ``right`` ends in ``left``, or in a piece that
merges ``left`` later than this merge would. The longest piece that can end a text is the one BPE produces. Pieces
are numbered so that the constraint reduces to a range check.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import sentencepiece
from pyspark.sql import SparkSession

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "

# Field numbers and model types from the SentencePiece protobuf schema.
TRAINER, MODEL_TYPE, SPACE_AS_SUFFIX, USER_SYMBOLS, BYTE_FALLBACK = 2, 3, 24, 31, 35
NORMALIZER, CHARACTER_MAP, DUMMY_PREFIX, SQUEEZE_SPACES = 3, 2, 3, 4
UNIGRAM, BPE = 1, 2

PIECE_SCHEMA = (
    "piece string, id long, score float, state int, back int, low int, high int"
)


class Piece(NamedTuple):
    """A row of the piece table, matching ``PIECE_SCHEMA``.

    The piece selected ``back`` characters before this piece's last character must have a ``state`` in ``[low, high]``.
    """

    piece: str
    id: int | None
    score: float = 0.0
    state: int = -1
    back: int = 0
    low: int = -1
    high: int = 2**31 - 1


class PieceModel(NamedTuple):
    """A parsed model: its pieces with literal spaces, the fallback for unknown characters, and each id's bytes."""

    is_bpe: bool
    pieces: list[Piece]
    unknown: Piece
    surfaces: list[bytes]
    first_byte_id: int
    dummy_prefix: bool

    @property
    def longest(self) -> int:
        """The number of characters in the longest piece."""
        return max(len(piece.piece) for piece in self.pieces)


def load_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a model file from any filesystem that Spark supports."""
    return parse_model(
        bytes(spark.read.format("binaryFile").load(path).first().content)
    )


def parse_model(content: bytes) -> PieceModel:
    """Parse a lossless unigram or BPE model, which must have byte fallback, no normalization and no user symbols."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    model_fields = _parse_protobuf_fields(content)
    trainer = _parse_protobuf_fields(model_fields.get(TRAINER, b""))
    normalizer = _parse_protobuf_fields(model_fields.get(NORMALIZER, b""))
    model_type = trainer.get(MODEL_TYPE, UNIGRAM)
    is_lossy = (
        normalizer.get(CHARACTER_MAP)
        or normalizer.get(SQUEEZE_SPACES, True)
        or not trainer.get(BYTE_FALLBACK)
    )
    if (
        model_type not in (UNIGRAM, BPE)
        or is_lossy
        or trainer.get(USER_SYMBOLS)
        or trainer.get(SPACE_AS_SUFFIX)
    ):
        raise ValueError(
            "the model must be unigram or BPE, with byte fallback and no normalisation or user symbols"
        )

    surfaces, ids, scores = [], {}, {}
    for piece_id in range(processor.vocab_size()):
        piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
        if processor.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(
                UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
            )
        else:
            surfaces.append(piece.encode())
            if not processor.is_unused(piece_id):
                ids[piece], scores[piece] = piece_id, processor.get_score(piece_id)
    return PieceModel(
        is_bpe=model_type == BPE,
        pieces=(
            _build_merge_rules(ids, scores)
            if model_type == BPE
            else [Piece(piece, ids[piece], scores[piece]) for piece in ids]
        ),
        unknown=Piece("", None, min(scores.values()) - UNKNOWN_PENALTY),
        surfaces=surfaces,
        first_byte_id=processor.piece_to_id("<0x00>"),
        dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, True)),
    )


def _build_merge_rules(
    ids: Mapping[str, int], scores: Mapping[str, float]
) -> list[Piece]:
    """Convert BPE merges into pieces with transition constraints.

    Each piece is a child of its right part, with later merges first, and states are numbered in depth-first preorder.
    """
    merges = {
        piece: merge
        for piece in scores
        if len(piece) > 1 and (merge := _find_last_merge(piece, scores))
    }
    children = defaultdict(list)
    for piece in sorted(merges, key=lambda piece: merges[piece].score):
        children[merges[piece].right].append(piece)
    states, subtree_end = {}, {}

    def assign_states(piece: str) -> None:
        states[piece] = len(states)
        for child in children[piece]:
            assign_states(child)
        subtree_end[piece] = len(states) - 1

    characters = [piece for piece in scores if len(piece) == 1]
    for character in characters:
        assign_states(character)
    rules = [
        Piece(character, ids[character], 0.0, states[character])
        for character in characters
    ]
    for piece, (left, right, score) in merges.items():
        high = max(
            (
                subtree_end[child]
                for child in children[left]
                if merges[child].score < score
            ),
            default=states[left],
        )
        rules.append(
            Piece(
                piece,
                ids[piece],
                0.0,
                states[piece],
                len(right) - 1,
                states[left],
                high,
            )
        )
    return rules


class _Merge(NamedTuple):
    left: str
    right: str
    score: float


def _find_last_merge(piece: str, scores: Mapping[str, float]) -> _Merge | None:
    """Run BPE on a piece's characters and return the final merge with the lowest score seen, or None if unreachable."""
    parts, min_score = list(piece), math.inf
    while len(parts) > 1:
        pair_scores = [
            scores.get(left + right, -math.inf)
            for left, right in zip(parts, parts[1:], strict=False)
        ]
        best_idx = pair_scores.index(max(pair_scores))
        min_score = min(min_score, max(pair_scores))
        merge = _Merge(parts[best_idx], parts[best_idx + 1], min_score)
        parts[best_idx : best_idx + 2] = [merge.left + merge.right]
    return merge if min_score > -math.inf else None


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Return the last value of each protobuf field. Needed because SentencePiece does not expose model settings."""
    fields, offset = {}, 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            fields[field_number], offset = (
                message[offset : offset + size],
                offset + size,
            )
    return fields
