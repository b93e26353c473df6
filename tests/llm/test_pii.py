"""Tests for PII detection and redaction. All addresses, numbers and tokens are synthetic or published test values."""

import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.pii import detect_pii, find_spans, redact_pii
from tests.llm.samples import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def is_card(found: str) -> bool:
    luhn_digits = "".join(
        str(digit * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(found)))
    )
    return (
        16 <= len(extract_digits(found)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 8 <= len(extract_digits(found)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a_é🙂@@..-+() 09",
    "b.c",
    "x@y.z",
    "1.2",
    "255.",
    "256.",
    "0001",
    "4111 1111",
    "11111111",
    "+1",
    " order ",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_common_pii_types_match_reference_patterns(text):
    assert [
        span[:3] for span in find_spans(text) if span.kind in REFERENCE_PATTERNS
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("pay to GB82 WEST 1234 5698 7654 32 today", ["iban"]),
        ("pay to GB83 WEST 1234 5698 7654 32 today", []),
        ("DE89370400440532013000", ["iban"]),
        ("order 4111-1111-1111-1111", ["card"]),
        ("card 4111-1111-1111-1112", []),
        ("amex 378282246310005", ["short_card"]),
        ("parcel 378282246310005", []),
        ("call (212) 555-0142", ["local_phone"]),
        ("call +1 (212) 555-0142", ["phone"]),
        ("SSN 123-45-6789", ["ssn"]),
        ("SSN 666-45-6789, part 123-45-678", []),
        ("routing 123456780", ["routing_number"]),
        ("from 2001:db8::8a2e:370:7334 at 12:30:45", ["ipv6"]),
        ('api_token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"', ["secret"]),
        ("commit: 0a1b2c3d4e5f60718293a4b5c6d7e8f9", []),
        (generate_text(1, 500), []),
    ],
    ids=lambda value: str(value)[:30],
)
def test_validates_matches_by_checksum_and_context(text, kinds):
    assert [span.kind for span in find_spans(text)] == kinds


def test_context_keywords_adjust_score():
    scores = [
        find_spans(f"{word} 192.0.2.1")[0].score
        for word in ("version", "see", "server")
    ]
    assert scores[0] < scores[1] < scores[2]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a.", "a@", "+1 ", "1 ", "a:", "=a"])
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 300_000 + " 1 @")
    assert time.process_time() - start_time < 10


def test_detection_and_redaction_handle_edge_cases(spark):
    long_text = generate_text(2, 100_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "🙂 jo@192.0.2.1.example.org!"),
        (2, f"{long_text} +44 20 7946 0000"),
    ]
    results = detect_pii(documents(spark, rows, "pii", "start")).collect()
    assert {
        row.doc_id: [tuple(span)[:3] for span in row.pii] for row in results if row.pii
    } == {
        1: [("email", 2, 26), ("ip", 5, 14)],
        2: [("phone", len(long_text) + 1, len(long_text) + 17)],
    }
    assert len(results) == len(rows)
    expected = [
        *((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS),
        (1, "🙂 <email>!"),
        (2, f"{long_text} <phone>"),
    ]
    assert to_multiset(redact_pii(documents(spark, rows))) == Counter(expected)
    assert detect_pii(documents(spark, [])).collect() == []
