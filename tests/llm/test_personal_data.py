"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic or published examples."""

from __future__ import annotations

import hashlib
import random
import re

from linkgauge.llm import queries
from linkgauge.llm.personal_data import detect_pii, redact_pii
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpus import documents


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    luhn_terms = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        14 <= len(luhn_terms) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_regexes(spark):
    fragments = [
        "a",
        "_",
        "@",
        "x.y",
        "a@b.c",
        ".",
        " ",
        "-",
        "+",
        "1",
        "0255",
        "256",
        "1.2.3",
        "😀",
        "\n",
        "4111111111111111",
        "+1 (555) 010",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(600)]
    rows = detect_pii(documents(spark, enumerate(texts))).collect()
    assert {span.kind for row in rows for span in row.spans} >= set(REFERENCE_PII_RULES)
    for row in rows:
        assert [
            span[:3] for span in row.spans if span.kind in REFERENCE_PII_RULES
        ] == reference_pii_spans(row.text), row.text


def test_report_counts_and_digests_match_reference_without_python_udfs_or_shuffles(
    spark, data_dir, database
):
    expected = []
    for doc_id, text in database.sql("SELECT doc_id, text FROM documents").fetchall():
        spans = reference_pii_spans(text or "")
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_PII_RULES
                ),
                digest,
            )
        )
    report_df = queries.personal_data(spark, data_dir)
    assert_same_rows(report_df.drop("spans"), expected)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(report_df))


def test_detection_uses_checksums_and_context_words(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 today": [("iban", 0.65)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE89370400440532013001": [],
        "serial DE89370400440532013000": [],
        "my SSN is 123-45-6789": [("ssn", 0.75)],
        "123-45-6789": [],
        "SSN 666-45-6789": [],
        "(212) 555-0123, call any time": [("local_phone", 0.75)],
        "call +1 (212) 555-0123": [("phone", 1.0)],
        "from 2001:db8::8a2e:370 at 12:30:45": [("ipv6", 0.6)],
        "version 10.0.0.1": [("ip", 0.55)],
    }
    rows = detect_pii(documents(spark, enumerate(cases))).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.spans] for row in rows
    } == cases


def test_redaction_masks_overlapping_spans_and_preserves_other_text(spark):
    cases = [
        (None, None),
        ("", ""),
        *[("\ufeff😀 a@b.example\ufeff é 10.0.0.1", "\ufeff😀 <EMAIL>\ufeff é <IP>")]
        * 2,
        ("x me@10.0.0.1.example y", "x <EMAIL><IP> y"),
        ("nothing 4111111111111112", "nothing 4111111111111112"),
    ]
    docs = documents(spark, [(None, text) for text, _ in cases])
    redacted_df = redact_pii(docs)
    assert redacted_df.columns == docs.columns
    assert_same_rows(redacted_df.select("text"), [(text,) for _, text in cases])
    assert redact_pii(docs.limit(0)).isEmpty()


def test_redaction_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 1_000_000,
        "1" * 500_000,
        "1 " * 250_000,
        "a@" + "b." * 200_000 + "c",
        "é a@b.c " * 20_000,
    ]
    redacted_rows = (
        redact_pii(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.text for row in redacted_rows] == [
        *texts[:3],
        "<EMAIL>",
        "é <EMAIL> " * 20_000,
    ]
