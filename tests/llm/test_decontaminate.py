"""Leaked passages against comparing windows of words."""

from __future__ import annotations

import random
import re

import pytest

from statlake.llm import decontaminate
from statlake.llm.decontaminate import find_leaks, item_blocks, without_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return [m for m in WORD.finditer(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))]


def plain(text, items):
    doc = [m.group() for m in words(text)]
    hit, found = set(), set()
    for item, t in items:
        w = [m.group() for m in words(t)]
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(doc) - n + 1):
                if doc[j : j + n] == w[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("block", [32 << 20, 40])
def test_hits_equal_window_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    rng = random.Random(8)
    vocabulary = ["a", "B", "ab", "é", "x-y", "7", "ça", "|"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 25)))) for i in range(12)]
    items += [(3, "zz"), (20, None), (21, ""), (22, "a b a b a b a b a b a b")]
    docs = []
    for i in range(200):
        parts = rng.choices(vocabulary, k=rng.randint(0, 30))
        parts[len(parts) // 2 : len(parts) // 2] = [rng.choice(items)[1] or ""]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(parts), "x"))
    docs += [(900, None, ""), (901, "ZZ", ""), (902, "zzz", ""), (901, "ZZ", "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_hit string").coalesce(2)
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in find_leaks(frame, tests).collect()}
    for i, text, _ in docs:
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == plain(text, items), text
        inside = [m for m in words(text) if any(s.start <= m.start() and m.end() <= s.end for s in got[i].spans)]
        assert len(inside) == got[i].n_hit
    kept = {r.doc_id for r in without_leaks(frame, tests).collect()}
    assert kept == {i for i in got if got[i].n_hit == 0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_leaks(docs, none).collect()] == [(1, 2, 0, [], [])]
    assert find_leaks(docs.limit(0), none).count() == 0


def test_blocks_are_small_and_cut_no_passage(spark):
    long = [f"w{i}" for i in range(400_000)]
    tests = spark.createDataFrame([(1, " ".join(long)), (2, None), (3, "one two")], "item_id long, text string").coalesce(1)
    blocks = [b.value for b in item_blocks(tests)]
    assert len(blocks) > 2 and all(sum(len(t) for _, t in b) <= 1 << 20 for b in blocks)
    parts = [t.split() for b in blocks for i, t in b if i == "1"]
    assert [w for k, p in enumerate(parts) for w in p[9 if k else 0 :]] == long
    assert all(a[-9:] == b[:9] for a, b in zip(parts, parts[1:]))
