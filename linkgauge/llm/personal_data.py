"""Detect and redact personally identifiable information (PII) using only column expressions.

A regex finds candidate spans, a checksum or range check validates them, and context keywords just before or after
a span raise or lower its score. All processing is row-local, so there is no shuffle or skew.

The patterns use possessive quantifiers and lookbehinds. They match the same text as their plain equivalents, but
run in linear time and avoid stack overflows on runs of a million letters or digits.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    exists,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
)

from linkgauge.llm.expressions import bind_once, empty_array, running_totals

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
# Keywords suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_PATTERN = (
    "version|order|invoice|serial|isbn|sku|tracking|build|part|ticket"
)

SPAN_TYPE = "struct<start:int,rank:int,end:int,kind:string,score:double>"


class PiiRecognizer(NamedTuple):
    """The regex, validator, base score and score-boosting context keywords for one kind of PII."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    cues: str


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum: with every second digit from the right doubled, the digit sum must end in 0."""
    terms = transform(
        split(reverse(digits), ""),
        lambda digit, index: when(
            index % 2 == 1, translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    return (
        aggregate(terms, lit(0), lambda acc, term: acc + term.try_cast("int")) % 10 == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and expect 1 mod 97."""
    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    values = transform(
        split(rotated, ""), lambda char: conv(char, 36, 10).try_cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(values, lit(0), update_remainder) == 1


def _is_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("long") <= 255)


def _is_card(value: Column) -> Column:
    return bind_once(
        _extract_digits(value),
        lambda digits: when(length(digits).between(14, 19), passes_luhn(digits)),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    account = replace(value, lit(" "))
    return length(account).between(15, 34) & passes_mod_97(account)


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


def _is_ipv6(value: Column) -> Column:
    n_groups = regexp_count(value, lit("[^:]+"))
    n_double_colons = regexp_count(value, lit("::"))
    return ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


_PHONE_CONTEXT_PATTERN = "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
_IP_CONTEXT_PATTERN = "ip|ipv4|ipv6|host|client|login|address"

# Validated matches from these recognizers score high enough to be reported in any context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
        0.85,
        "mail|email|contact|courriel|correo|kontakt",
    ),
    PiiRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4,
        0.75,
        _IP_CONTEXT_PATTERN,
    ),
    PiiRecognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.8,
        "card|credit|debit|visa|amex|karte|carte|tarjeta",
    ),
    PiiRecognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.75, _PHONE_CONTEXT_PATTERN
    ),
)
# These depend on context: the first two are reported unless it is negative, and the others need a positive keyword.
CONTEXTUAL_RECOGNIZERS = (
    PiiRecognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        _is_iban,
        0.65,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    PiiRecognizer(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!:?\w)",
        _is_ipv6,
        0.6,
        _IP_CONTEXT_PATTERN,
    ),
    PiiRecognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?\w)",
        _is_social_security_number,
        0.4,
        "ssn|social security|taxpayer",
    ),
    PiiRecognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        0.4,
        _PHONE_CONTEXT_PATTERN,
    ),
)
RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + CONTEXTUAL_RECOGNIZERS


def find_pii_spans(
    text: Column,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in ``text`` as an array of structs with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start, then by recognizer
    order. Each kind uses the leftmost non-overlapping matches, and substrings of a match that fails validation are
    not retried. Spans of different kinds may overlap. Null or empty text gives an empty array.
    """
    text = coalesce(text, lit(""))
    spans = concat(
        *(
            _find_validated_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    return transform(
        sort_array(F.filter(spans, lambda span: span.score >= min_score)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        ),
    )


def detect_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add or replace the ``spans`` column with the result of :func:`find_pii_spans` on ``text``.

    Duplicate rows are preserved and texts are never truncated. Null or empty text has no spans, and empty input
    gives empty output.
    """
    return docs.withColumn("spans", find_pii_spans(col("text"), min_score=min_score))


def redact_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, leaving everything else unchanged.

    Overlapping spans are fully redacted, with one placeholder each. Null text stays null. Texts are never truncated,
    duplicate rows are preserved, and empty input gives empty output.
    """
    text = col("text")
    spans = find_pii_spans(text, min_score=min_score)
    redacted = bind_once(
        spans,
        lambda bound_spans: when(
            size(bound_spans) > 0, _redact_spans(text, bound_spans)
        ).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def _find_validated_spans(text: Column, recognizer: PiiRecognizer, rank: int) -> Column:
    """Return the scored spans of one recognizer's valid matches.

    Spark does not return match offsets, so they are derived from the lengths of the matches and the gaps between them.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            fields = end - length(matches[index]), lit(rank), end, lit(recognizer.kind)
            score = _score_with_context(recognizer, gaps[index], gaps[index + 1])
            return when(
                recognizer.confirms(matches[index]),
                struct(*fields, score).cast(SPAN_TYPE),
            )

        ends = running_totals(
            transform(matches, lambda value, index: length(gaps[index]) + length(value))
        )
        return F.filter(transform(ends, build_span), lambda span: span.isNotNull())

    def locate_if_any_valid(matches: Column) -> Column:
        spans = bind_once(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(exists(matches, recognizer.confirms), spans).otherwise(
            empty_array(SPAN_TYPE)
        )

    return bind_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), locate_if_any_valid
    )


def _score_with_context(
    recognizer: PiiRecognizer, before: Column, after: Column
) -> Column:
    context = concat_ws(
        " ", right(before, lit(CONTEXT_CHARS)), left(after, lit(CONTEXT_CHARS))
    )
    has_positive, has_negative = (
        context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")
        for keywords in (recognizer.cues, NEGATIVE_CONTEXT_PATTERN)
    )
    return F.round(
        least(
            recognizer.score
            + CONTEXT_BONUS * has_positive
            - NEGATIVE_CONTEXT_PENALTY * has_negative,
            lit(1.0),
        ),
        2,
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace the spans with placeholders.

    With starts and ends sorted independently, the text to keep lies between the nth end and the next start.
    """

    def build_redacted_text(utf32: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
            segment = substr(utf32, 4 * start + 1, 4 * greatest(end - start, lit(0)))
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def redact_span(span: Column, index: Column) -> Column:
            next_start = coalesce(get(spans, index + 1).start, length(text))
            return concat(
                lit("<"),
                upper(span.kind),
                lit(">"),
                slice_text(ends[index], next_start),
            )

        return concat(
            slice_text(lit(0), spans[0].start),
            array_join(transform(spans, redact_span), ""),
        )

    # UTF-32 uses a fixed four bytes per code point, so slicing does not need to scan from the start of the text.
    return bind_once(
        encode(text, "UTF-32"),
        lambda utf32: bind_once(
            sort_array(spans.end), lambda ends: build_redacted_text(utf32, ends)
        ),
    )
