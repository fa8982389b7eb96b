"""Personal data in plain and disguised form; all names and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from strata.llm.personal_data import KINDS, find_identifiers, find_personal_data, passes_luhn, personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def accepted(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 16 <= len(digits) <= 19 and passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def by_pattern(text):
    return [(kind, *m.span()) for kind in KINDS for m in re.finditer(PATTERNS[kind], text) if accepted(kind, m[0])]


def test_plain_identifiers_equal_the_patterns_on_random_texts():
    chance = random.Random(4)
    pieces = ["a", "b.c", "@", ".", "-", " ", "+", "1", "25", "256", "0", "(", ")", "%", "é", "4111 1111 1111 1111",
              "4000000000000002", "10.0.0.1", "+1 555 010 99 88", "x@y.z", "\n"]
    for _ in range(20_000):
        text = "".join(chance.choices(pieces, k=chance.randint(1, 14)))
        assert find_identifiers(text) == by_pattern(text), text


@pytest.mark.parametrize("disguised, kind, value", [
    ("jane.doe [at] example [dot] com", "email", "jane.doe@example.com"),
    ("jane.doe(at)example.com", "email", "jane.doe@example.com"),
    ("jane at example dot com", "email", "jane@example.com"),
    ("j\u0430ne@ex\u0430mple.com", "email", "jane@example.com"),  # Cyrillic letters
    ("j\u0430ne@example.c\u043em", "email", "jane@example.com"),  # a part of it is an address as it stands
    ("jane_at_example_dot_com", "email", "jane@example.com"),
    ("jane -at- example -dot- com", "email", "jane@example.com"),
    ("jane @ example . com", "email", "jane@example.com"),
    ("jane.doe at example.com", "email", "jane.doe@example.com"),
    ("+1-555-O1O-9988", "phone", "+1-555-010-9988"),
    ("jane\u200b@example.com", "email", "jane@example.com"),
    ("１０.0.0.１", "ip", "10.0.0.1"),
    ("one zero dot zero dot zero dot one", "ip", "10.0.0.1"),
    ("plus one five five five zero one zero nine nine eight eight", "phone", "+15550109988"),
    ("four one one one one one one one one one one one one one one one", "card", "4111111111111111"),
])
def test_disguises_lead_back_to_their_place_in_the_text(disguised, kind, value):
    text = f"\U0001f600 Write to {disguised}, please."
    found, = (f for f in personal_data(text) if f["disguised"])
    start = text.index(disguised)
    assert (found["kind"], found["value"]) == (kind, value)
    assert (found["start"], found["end"]) == (start, start + len(disguised))


@pytest.mark.parametrize("text", [
    "We met at noon and saw one dot on the map.", "Look at the point of it all.", "one two three four",
    "He arrived at work. Dot came later.", "seven plus eight is fifteen", "Ein Punkt, zwei Punkte.",
    "I work at example.com now.", "Read stay-at-home.html", "Sold 10 @ 2.50 each", "Come at 10.30 or at one. Dot knows."])
def test_ordinary_sentences_hold_nothing(text):
    assert personal_data(text) == []


def test_rows_of_every_kind_have_a_result(spark):
    long = "word at some point " * 50_000 + "jane@example.com"
    rows = [(1, None, "x"), (2, "", "x"), (3, "jane@example.com", "x"), (3, "jane@example.com", "x"), (None, "+", "x"), (4, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    found = sorted((r["doc_id"] or 0, [(f["kind"], f["start"], f["end"]) for f in r["found"]])
                   for r in find_personal_data(docs).collect())
    mail = [("email", 0, 16)]
    assert found == [(0, []), (1, []), (2, []), (3, mail), (3, mail), (4, [("email", len(long) - 16, len(long))])]
    assert find_personal_data(docs.limit(0)).collect() == []
