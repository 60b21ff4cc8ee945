from __future__ import annotations

import os
import random
import struct
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql.functions import col, lit

from linkgauge.llm import lattice, queries
from linkgauge.llm.pieces import parse_model
from linkgauge.llm.tokenization import MODEL_FILE, decode, encode
from tests.compare import assert_same_rows
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def published() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()


def build_unigram_model(
    scores: dict[str, float], squeeze_spaces: bool = False
) -> bytes:
    """Serialize a SentencePiece unigram model protobuf: the unknown piece, byte pieces, given pieces and settings."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([8 * field_number + 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, 2),
        *((f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
        *((*item, 1) for item in scores.items()),
    ]
    encoded_pieces = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    return (
        b"".join(encoded_pieces)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, encode_field(1, b"identity") + bytes([0x20, squeeze_spaces]))
    )


def assert_encoding_matches_sentencepiece(
    spark, model_proto: bytes, rows: list[tuple[int | None, str | None]]
) -> None:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    model = parse_model(model_proto)
    encoded_df = encode(documents(spark, rows), model, max_frequent_words=50)
    expected_ids = [
        None if text is None else processor.encode(text) for _, text in rows
    ]
    expected = [
        (doc_id, token_ids, text and processor.decode(token_ids))
        for (doc_id, text), token_ids in zip(rows, expected_ids, strict=True)
    ]
    assert_same_rows(
        encoded_df.select("doc_id", "ids", decode(col("ids"), model)), expected
    )


def test_bpe_merges_match_sentencepiece_on_shuffled_vocabulary(spark, published):
    rng = random.Random(6)
    pieces = [piece.piece for piece in parse_model(published).pieces]
    rng.shuffle(pieces)
    texts = ["".join(pieces[start : start + 40]) for start in range(0, len(pieces), 40)]
    texts += [
        "".join(
            rng.choices(
                ["a", "n", "in", " ", "   ", "=", "==", "-", "\n", "\0", "▁", "𓀀", "ñ"],
                k=60,
            )
        )
        for _ in range(300)
    ]
    texts += [char * length + "x" for char in " =-." for length in range(1, 70)]
    assert_encoding_matches_sentencepiece(spark, published, list(enumerate(texts)))


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = random.Random(7)
    vocabulary = {
        "".join(rng.choices("ab▁", k=rng.randint(2, 5))) for _ in range(150)
    } | {"a", "b", "▁"}
    model_proto = build_unigram_model(
        {piece: -rng.randint(8, 40) / 4 for piece in sorted(vocabulary)}
    )
    assert_encoding_matches_sentencepiece(
        spark,
        model_proto,
        list(enumerate("".join(rng.choices("aaabbb é", k=50)) for _ in range(200))),
    )
    with pytest.raises(ValueError, match="normalisation"):
        parse_model(build_unigram_model({"a": -1.0}, squeeze_spaces=True))


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_long_words_carry_state_across_chunks_and_passes(
    spark, published, monkeypatch, kind
):
    monkeypatch.setattr(lattice, "STRETCHES_PER_PASS", 2)
    rng = random.Random(8)
    vocabulary = {
        "".join(rng.choices("ab▁=о", k=rng.randint(1, 4))) for _ in range(900)
    }
    scores = {piece: -rng.randint(8, 40) / 4 for piece in sorted(vocabulary)}
    lengths = [*range(61, 68), 79, 80, 127, 128, 129, 257, 350]
    texts = [
        char * length + suffix
        for char in " =-a"
        for length in lengths
        for suffix in ("", "x")
    ]
    texts += [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("ab", "=-", "он")
        for length in lengths
    ]
    texts += ["=" * 300] * 200
    assert_encoding_matches_sentencepiece(
        spark,
        published if kind == "bpe" else build_unigram_model(scores),
        list(enumerate(texts)),
    )


def test_handles_edge_case_rows_and_token_ids(spark, published):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (3, "other <s>"),
        (None, " x "),
        (4, "a" * 256 + "," + "a" * 1_000_000),
        (5, "a b " * 200_000),
    ]
    assert_encoding_matches_sentencepiece(spark, published, rows)
    model = parse_model(published)
    assert encode(documents(spark, []), model).collect() == []
    edge_case_ids = lit([1, model.first_byte_id + 0xC3, 2, -1, 99_999, None])
    assert (
        spark.range(1).select(decode(edge_case_ids, model)).first()[0] == "� ⁇  ⁇  ⁇ "
    )


def test_corpus_documents_round_trip_and_match_sentencepiece_ids(
    spark, data_dir, database, published
):
    processor = sentencepiece.SentencePieceProcessor(model_proto=published)
    expected_ids = {
        doc_id: processor.encode(text)
        for doc_id, text in database.sql(
            "SELECT doc_id, text FROM documents"
        ).fetchall()
    }
    assert_same_rows(
        queries.document_pieces(spark, data_dir),
        [
            (doc_id, len(token_ids), token_ids, True)
            for doc_id, token_ids in expected_ids.items()
        ],
    )
