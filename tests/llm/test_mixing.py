"""Source mixes keep their quotas, targets and bounds."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from statlake.llm.mixing import apportion, mix_sources

SCHEMA = "doc_id long, text string, source string, size string"


def targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    """Share the words by weight, cut full sources, and share what is over again, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, over = dict.fromkeys(order, 0.0), share * sum(sizes.values())
    while over > 1e-9:
        free = [s for s in order if target[s] < most * sizes[s]]
        each = over / sum(weight[s] for s in free)
        over = 0.0
        for s in free:
            target[s] += each * weight[s]
            over += max(0.0, target[s] - most * sizes[s])
            target[s] = min(target[s], most * sizes[s])
    return target


@pytest.mark.parametrize("shard_docs", [4096, 7])
def test_sources_come_near_their_targets(spark, monkeypatch, shard_docs):
    monkeypatch.setattr("statlake.llm.mixing.SHARD_DOCS", shard_docs)
    rng = random.Random(2)
    rows = [(i, " ".join("ab\t c" for _ in range(rng.randint(0, 400))), rng.choice(["hot"] * 6 + ["b", "É", "z", "", None]), "x") for i in range(300)]
    rows += [(None, "no id here", "b", ""), (7, None, None, ""), (7, " \n ", "b", ""), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    words = lambda t: len((t or "").encode().split())
    assert sorted((str(r.doc_id), r.size) for r in got) == sorted((str(i), words(t)) for i, t, _, _ in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    sizes = defaultdict(int)
    for _, t, s, _ in rows:
        sizes[s] += words(t)
    want, taken = targets(sizes), defaultdict(int)
    for r in got:
        taken[r.source_size, round(r.target, 6)] += r.taken
    assert set(taken) == {(sizes[s], round(want[s], 6)) for s in sizes}
    shards = -(-len(rows) // shard_docs)
    assert all(abs(n - target) <= 32 * shards for (_, target), n in taken.items())


def test_quotas_equal_the_highest_quotients(spark):
    rng = random.Random(4)
    for rows in (1, 5, 40):
        claims = [(i, i % 3, rng.choice([0.1, 2.5, 40.0, 300.0]) * rng.random()) for i in range(rows)]
        seats = round(sum(c for *_, c in claims))
        quotients = sorted(((-c / (k + 0.5), i, s) for i, s, c in claims for k in range(int(c) + rows + 2)))[:seats]
        want = {i: sum(q[1] == i for q in quotients) for i, *_ in claims}
        got = apportion(spark.createDataFrame(claims, "place long, shard long, claim double")).collect()
        assert {r.place: r.quota for r in got} == want


def test_empty_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = mix_sources(spark.createDataFrame([(1, None, "a", ""), (2, "", None, "")], SCHEMA)).collect()
    assert sorted(map(tuple, blank)) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
