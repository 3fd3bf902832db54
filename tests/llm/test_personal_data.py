"""Personal data: exact patterns against plain expressions, and what the classifier adds.

All addresses, numbers and credentials here are made up for the tests.
"""

import random
import re

import numpy as np

from tracklake.llm import personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(text):
    total = 0
    for i, digit in enumerate(re.sub("[^0-9]", "", text)[::-1]):
        digit = int(digit) * (1 + i % 2)
        total += digit - 9 * (digit > 9)
    return total % 10 == 0


def _plain(text):
    count = lambda part: len(re.sub("[^0-9]", "", part))
    tests = [
        ("email", EMAIL, lambda part: True),
        ("ip", IP, lambda part: all(int(x) <= 255 for x in part.split("."))),
        ("card", CARD, lambda part: 13 <= count(part) <= 19 and _luhn(part)),
        ("phone", PHONE, lambda part: 9 <= count(part) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, holds in tests for m in pattern.finditer(text) if holds(m[0])]


def test_exact_patterns_equal_plain_expressions():
    pick = random.Random(2)
    pieces = ["4111 1111 1111 1111", "4111111111111111", "+1 (743) 555-3824", "10.0.0.1", "300.1.1.1", "a.b@c.d", "@", "x@y", ".", "-", " ", "+", "7", "é", "0", "a", "_", "1.2.3.4.5"]
    for _ in range(4000):
        text = "".join(pick.choices(pieces, k=pick.randrange(12)))
        assert personal_data.base_spans(text) == _plain(text), text
    for text in ("a" * 300_000, "a@" * 50_000, "1" * 300_000, "1.2." * 50_000, "+1" + " " * 100_000, ("b" * 700 + "@c.d ") * 3):
        personal_data.base_spans(text)
    assert personal_data.base_spans("b" * 700 + "@c.d") == [("email", 0, 704)]


def test_reliable_labelers_are_told_from_random_ones():
    random = np.random.default_rng(1)
    truth = random.random(5000) < 0.4
    rates = [0.95, 0.9, 0.8, 0.5]
    cast = np.stack([np.where(random.random(5000) < rate, truth, ~truth) * 2 - 1 for rate in rates], 1)
    right = personal_data.reliabilities(cast, np.ones(5000))
    personal = personal_data.likely_personal(cast, right)
    assert abs(right - rates).max() < 0.05 and ((personal > 0.5) == truth).mean() > 0.94


def test_spans_are_added_and_other_numbers_left_alone(spark):
    personal = ["mail anna [at] example dot com", "card 4111 1111 1111 1112 now", "call (0171) 555 1234 today", 'token = "9f8e7d6c5b4a39281706"']
    other = ["born 2024-01-15 10:30", "ISBN 978-3-16-148410-0", "total 1,234,567.00 euros", "License, version 3.", "order 100200300400", "1 2 3 4 5 6 7 8 9 10"]
    exact = ["write to 12@mail5.example.com", "from 10.20.30.40 on", "é +1 (743) 555-3824", None, "", "x" * 200_000 + " 10.1.1.1"]
    texts = personal + other + exact * 20
    docs = spark.createDataFrame([(i if i else None, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, spans int")
    got = {row.doc_id or 0: row.spans for row in personal_data.fitted(docs).found(docs).collect()}
    assert len(got) == len(texts)
    assert [[(s.kind, texts[i][s.start : s.end], s.base) for s in got[i]] for i in range(4)] == [
        [("email", "anna [at] example dot com", False)], [("card", "4111 1111 1111 1112", False)],
        [("phone", "(0171) 555 1234", False)], [("credential", "9f8e7d6c5b4a39281706", False)],
    ]
    assert [texts[i] for i in range(4, 10) if got[i]] == []
    assert [len(got[i]) for i in range(10, 16)] == [1, 1, 1, 0, 0, 1] and got[12][0].start == 2 and got[12][0].base
    none = docs.limit(0)
    assert personal_data.fitted(none).found(none).count() == 0
