"""Vector codes against a plain loop over parts and entries."""

from __future__ import annotations

import hashlib
import math
import random

from statlake.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def plain(rows, parts, entries, rounds):
    kept = [(i, [math.floor(256 * x) for x in v], k) for i, v, k, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[1]))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    apart = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y, strict=True))
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    for turn in range(rounds + 1):
        codes = [[min(range(len(books[p])), key=lambda e: (apart(cut(v, p), books[p][e]), e)) for p in range(parts)] for _, v, _ in kept]
        for p in range(parts if turn < rounds else 0):
            for e in range(len(books[p])):
                own = [cut(v, p) for (_, v, _), c in zip(kept, codes, strict=True) if c[p] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    errors = [sum(apart(cut(v, p), books[p][c[p]]) for p in range(parts)) for (_, v, _), c in zip(kept, codes, strict=True)]
    by_label = {}
    for (_, _, k), e in zip(kept, errors, strict=True):
        by_label[k] = by_label.get(k, 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, bytes(c).hex(), e, by_label[k], digest) for (i, _, k), c, e in zip(kept, codes, errors, strict=True)]


def test_codes_equal_a_plain_loop(spark):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)], rng.choice([1, 2, None]), "") for i in rng.sample(range(1000), 120)]
    rows = [(i, [float(f"{x:.3f}") if i % 3 else round(x) / 2 for x in v], k, e) for i, v, k, e in rows]
    rows += [rows[0], rows[0], (5000, None, 1, ""), (5001, [], 1, ""), (5002, [0.0] * 7 + [None], 1, ""), (5003, [0.0] * 7 + [math.nan], 1, ""), (5004, [math.inf] * 8, 1, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    exact = [(r.vec_id, r.embedding, r.label, "") for r in docs.collect()]
    for entries in (5, 400):
        got = compress_vectors(docs.repartition(4), parts=4, entries=min(entries, 250)).collect()
        assert sorted(map(tuple, got)) == sorted(plain(exact, 4, min(entries, 250), 2))


def test_odd_tables(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [0.5] * 16, None, ""), (2, [0.5] * 15, None, ""), (None, [0.5] * 16, 1, ""), (3, [3.0e38] * 16, None, "")]
    assert sorted(r.vec_id for r in compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()) == [1, 3]
