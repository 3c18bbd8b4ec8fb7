"""All addresses and numbers in these tests are made up."""

import hashlib
import random
import re

import pytest

from clicktrail.llm.private_data import find_spans
from clicktrail.llm.queries import documents_private_data


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}


def expected(text):
    found = [
        (m.start(), list(PATTERNS).index(kind), m.end())
        for kind, (pattern, valid) in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
        if valid(m[0])
    ]
    return [(start, list(PATTERNS)[kind], end) for start, kind, end in sorted(found)]


def base(text):
    return [s for s in find_spans(text) if s[1] in PATTERNS]


def test_whole_table_equals_patterns(spark, sf001, sample_rows):
    wanted = {}
    for r in sample_rows("documents"):
        spans = expected(r.text)
        listed = ",".join(f"{k}:{s}:{e}" for s, k, e in spans)
        counts = tuple(sum(k == kind for _, k, _ in spans) for kind in PATTERNS)
        wanted[r.doc_id] = (*counts, hashlib.sha256(listed.encode()).hexdigest())
    rows = documents_private_data(spark, sf001).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == wanted
    assert all(any(w[i] for w in wanted.values()) for i in range(4))


@pytest.mark.parametrize("seed", range(4))
def test_random_text_equals_patterns(seed):
    draw = random.Random(seed)
    parts = [*"@@..+--  ()%ax_1234567890", "é", "255", "+4", "a@b.c", "1.2.3.4", "4111 1111 1111 1111", "://"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 40)))
        assert base(text) == expected(text), text


def test_more_kinds_and_odd_texts():
    assert find_spans(None) == find_spans("") == []
    text = "see ftp://me:secret@host.example/x or IBAN: DE44 5001 0517 5407 3249 31, account number 12345678."
    kinds = {kind: text[start:end] for start, kind, end in find_spans(text)}
    assert kinds["url_login"] == "ftp://me:secret@host.example"
    assert kinds["account"] == "12345678"
    assert len(find_spans("a@b.cc " * 50_000)) == 50_000
    assert base("1" * 200_000) == []


def test_account_numbers_are_checked():
    sound = "DE44 5001 0517 5407 3249 31"
    assert find_spans(f"IBAN {sound}") == find_spans(f"IBAN {sound} AND MORE") == [(5, "account", 32)]
    assert find_spans(f"IBAN {sound[:-1]}2") == []
    assert [k for _, k, _ in find_spans("passport AB1234567")] == ["account"]
