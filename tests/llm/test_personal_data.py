"""Personal data against plain patterns and held-out lines; every address and number is made up for the test."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revisit.llm.personal_data import all_spans, masked_texts, pattern_spans, personal_data
from revisit.llm.span_model import KINDS, candidates, fitted_model, passes_luhn, training_lines

SCHEMA = "doc_id long, text string, spans string, kind string"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            fits = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((kind, *match.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


PARTS = ["a@b.c", "x.y-", "@", ".", "1.2.3.4", "256.1.1.1", "00012", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0199", "+", " ", "-", "é", "9", "(", ")", "37"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_patterns_match_their_plain_form(text):
    assert pattern_spans(text) == plain_spans(text)


def test_check_digit():
    assert passes_luhn("4111111111111111") and passes_luhn("378282246310005")
    assert not passes_luhn("4111111111111112") and not passes_luhn("378282246310050")


def test_model_finds_held_out_spellings_and_leaves_other_numbers():
    model = fitted_model()
    right = wrong = wanted = 0
    for text, entities in training_lines(1500, seed=123):
        borders, spans = candidates(text)
        assert set(entities) <= {(kind, borders[a], borders[b]) for a, b, kind in spans}
        known = pattern_spans(text)
        found = set(all_spans(text, known, model, 1.5)) - set(known)
        wanted += len(entities)
        right += len(found & set(entities))
        wrong += len(found - set(entities))
    assert right > 0.9 * wanted
    assert wrong < 0.01 * wanted


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("write to jo.li (at) example (dot) org today", ["jo.li (at) example (dot) org"]),
        ("call (212) 555-0123 or 212-555-0199.", ["(212) 555-0123", "212-555-0199"]),
        ("host 2001:db8:85a3:1:2:8a2e:370:7334 is up", ["2001:db8:85a3:1:2:8a2e:370:7334"]),
        ("paid with 4111.1111.1111.1111, thanks", ["4111.1111.1111.1111"]),
        ("on 2024-01-15 at 12:30:45 for 1,299.99, ISBN 978-3-16-148410-0", []),
    ],
)
def test_spellings_without_a_pattern(text, expected):
    assert [text[start:end] for _, start, end in all_spans(text, [], fitted_model(), 1.5)] == expected


def test_documents_of_every_kind(spark):
    long_text = "word " * 20_000 + "😀 jo@example.org " + "7" * 5_000 + " " + "a" * 3_000
    texts = [None, "", long_text, "jo@example.org", "jo@example.org", "ring (212) 555-0123 or jo@example.org"]
    docs = spark.createDataFrame([(i or None, text, "x", "y") for i, text in enumerate(texts)], SCHEMA)
    rows = {(r.doc_id or 0): r for r in personal_data(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i].patterns] == plain_spans(re.sub("7{99,}", lambda m: "x" * len(m[0]), text or ""))
        assert set(rows[i].patterns) <= set(rows[i].spans)
    masked = {(r.doc_id or 0): r.text for r in masked_texts(docs).collect()}
    assert (masked[0], masked[3], masked[5]) == ("", "<email>", "ring <phone> or <email>")
    assert personal_data(docs.limit(0)).count() == 0
