"""Personal data: patterns against plain regular expressions, and what the field adds. All data here is made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from statlake.llm.pii_spans import KINDS, SpanField, find_spans, fit_spans, luhn, pattern_spans, personal_data, redacted

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text):
    found = [(*m.span(), "email") for m in EMAIL.finditer(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if max(map(int, m.group().split("."))) <= 255]
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found += [(*m.span(), "card") for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def test_patterns_equal_regular_expressions():
    rng = random.Random(6)
    parts = ["a", "b.c", "@", "@@", "-", ".", "+", "1", "23", "192.168.0.1", "300", "4111 1111 1111 1111", "4111111111111111", "+1 (499) 555-6503", " ", "  ", "é", "%", "(", ")", "\n", "x@y.z"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert pattern_spans(text) == plain(text), text


def test_long_runs_take_linear_time():
    start = time.time()
    for c in ("a", "7", "7.", "@", "+", " ", "7 "):
        pattern_spans(c * 200_000)
    assert time.time() - start < 20


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        phone = f"+1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
        mail = f"the.{i}@mail{i % 9}.example.com"
        ip = ".".join(str(rng.randint(1, 255)) for _ in range(4))
        other = rng.choice(["CC BY-NC 4.0.", 'token = "2abc3ff2ca8fb1e4c565a0eb63815530"', "in 1998, 20000 of", f"{rng.randint(10**11, 10**12)}"])
        rows.append((i, f"of the {rng.choice([phone, mail, ip])} and then {other} was", "x"))
    return spark.createDataFrame([*rows, (900, None, "y"), (901, "", "y")], "doc_id long, text string, spans string")


def test_field_adds_variants_and_leaves_other_numbers(spark, documents):
    field = fit_spans(documents)
    for text in ("call (499) 555-6503 now", "write to jo.b @ mail.example.com soon"):
        base, spans = find_spans(text, field)
        assert base == [] and len(spans) == 1, (text, spans)
    for text in ("version 4.0.1 of 2024", 'token = "2abc3ff2ca8fb1e4c565a0eb"', "123456789012 pieces", "in 1998-2004", "a @ b"):
        assert find_spans(text, field) == ([], []), (text, find_spans(text, field))
    rows = {r.doc_id: r for r in personal_data(documents, field).collect()}
    assert len(rows) == 302 and rows[900].spans == rows[901].spans == []
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert all([(s.start, s.end, s.kind) for s in rows[i].base] == plain(texts[i]) for i in range(300))
    assert sum(len(r.spans) - len(r.base) for r in rows.values()) == 0
    clean = documents.select("doc_id", redacted(field).alias("t")).collect()
    assert all(plain(r.t or "") == [] for r in clean) and {r.t for r in clean if r.doc_id >= 900} == {None, ""}


def test_field_learns_from_every_sampled_document(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(SpanField, "learn", lambda self, texts: seen.extend(t for t, _ in texts))
    # Made-up addresses, twenty lines of them in each text.
    rows = [(i, "\n".join(f"write to person{i} at p{k}@example.org" for k in range(20))) for i in range(6)]
    fit_spans(spark.createDataFrame(rows, "doc_id long, text string"), rows=6)
    assert all(any(f"person{i} " in t for t in seen) for i in range(6))


def test_empty_table(spark, documents):
    field = fit_spans(documents.limit(0))
    assert personal_data(documents.limit(0), field).count() == 0
    assert find_spans("a@b.c", field)[1] == [(0, 5, "email")]
