"""Near-duplicate groups against comparing every two documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from statlake.llm import near_dedup, storage
from statlake.llm.components import connected_components
from statlake.llm.near_dedup import limits, long_signatures, near_duplicates, signatures
from statlake.llm.selection import rows_numbered

SCHEMA = "doc_id long, text string, component_id string"


def groups(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
        if not changed:
            return least
    return least


def plain(rows, percent):
    sets = {}
    for i, text, _ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    least = groups(ids, links)
    return {i: (len(sets[i]), least[i], least[i] == i) for i in ids}


@pytest.mark.parametrize("percent", [85, 80])
def test_groups_equal_brute_force(spark, percent):
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(30):
        base = rng.choices(vocabulary, k=rng.randint(20, 400))
        for _ in range(rng.choice([1, 4, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 45))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 2, " ".join(copy), "x"))
    rows += [(9000 + i, t, "y") for i, t in enumerate([None, "", " \n", "One two", "one  TWO", "two one", "one", "É a", "é a", "a\xa0b c"])]
    rows += [(9020, "z " * 30000, ""), (9021, "z " * 20000, ""), rows[0], rows[0]]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain(rows, percent)


def test_texts_almost_similar_enough_are_not_paired_with_each_other(spark, monkeypatch):
    paired = []

    def counted(rows, purpose):
        out = storage.stored(rows, purpose)
        paired.append(out.count() if purpose == "pairs" else 0)
        return out

    monkeypatch.setattr(near_dedup, "stored", counted)
    rng = random.Random(5)
    rows = []
    for i in range(300):  # most two of them share about 75 percent, some more than 80
        words = [f"w{k}" for k in range(144)]
        for k in rng.sample(range(7, 137, 5), 2):
            words[k] = f"own{i}x{k}"
        rows.append((i, " ".join(words), ""))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), 80).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain(rows, 80)
    assert sum(paired) < 10 * len(rows)


@pytest.mark.parametrize("percent", [80, 85])
def test_signatures_miss_few_pairs_just_similar_enough(percent):
    rng = np.random.default_rng(4)
    common, own = 2 * percent, 100 - percent  # percent = common / (common + 2 * own)
    most, missed = limits(percent), 0
    for _ in range(2000):
        x = rng.integers(0, 1 << 52, common + 2 * own, dtype=np.uint64)
        pair = np.concatenate([x[: common + own], x[:common], x[common + own :]])
        starts = np.array([0, common + own])
        a, b = signatures(pair, starts)
        x, y = long_signatures(pair, starts)
        missed += (a != b).sum() > most.distance or np.bitwise_count(x ^ y).sum() > most.long_distance
    assert missed <= 3


def test_limits_of_the_default_similarity():
    assert limits(85)[:3] == (85, 21, 111)


def test_corpus_drops_copies_that_share_80_percent(spark):
    words = [f"w{k}" for k in range(94)]
    rows = [(1, " ".join(words), ""), (2, " ".join([*words[:84], *"abcdefghij"]), ""), (3, " ".join([*words[:83], *"abcdefghijk"]), "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows[:2], SCHEMA), "")
    assert [r.doc_id for r in kept.collect()] == [1]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows[::2], SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_corpus_keeps_texts_without_an_id_of_their_own(spark):
    rows = [(None, "only here", ""), (None, "a b c", ""), (4, "a b c", ""), (4, "x y", ""), (4, "x y", ""), (2, "A b c", ""), (None, "only here", "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, "only here"), (4, "x y"), (2, "A b c")}
    assert kept.count() == 3


def test_corpus_groups_are_found_without_shuffling_texts(spark, monkeypatch, capsys):
    def plan_checked(rows, purpose):
        rows.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.findall(r"\) Exchange\s+Input \[\d+\]: \[[^\]]*\b(?:text|doc)#", plan), purpose
        return storage.stored(rows, purpose)

    monkeypatch.setattr(near_dedup, "stored", plan_checked)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        docs = spark.createDataFrame([(1, "a b c d e f", ""), (2, "A b c d e f", ""), (3, "g", "")], SCHEMA)
        kept = plan_checked(corpus_pipeline.keep_one_of_each_group(spark, docs, ""), "kept")
        assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_rows_are_picked_by_number(spark):
    chosen = [-40000, -1, 0, 1, 7, 8, 9, 32768, 32769, 65536, 1 << 33, (1 << 33) + 5, None]
    near = {n + d for n in chosen if n is not None for d in (-1, 0, 1)}
    rows = spark.createDataFrame([(n, str(n)) for n in [*near, 7, None]], "n long, name string")
    got = rows_numbered(rows, rows.n, spark.createDataFrame([(n,) for n in [*chosen, 9]], "m long")).collect()
    assert sorted(map(tuple, got)) == sorted((n, str(n)) for n in [*chosen[:-1], 7])


def test_ids_may_be_null_or_repeated(spark):
    rows = [(None, "a b c d e f", ""), (5, "a b c d e f", ""), (5, "q r", ""), (7, "q r", ""), (None, "only here", ""), (None, None, "")]
    got = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert [r for r in got if r[0] is not None] == [(5, 1, 5, True), (5, 2, 5, True), (7, 1, 5, False)]
    assert sorted((r[2], r[3]) for r in got if r[0] is None and r[2]) == [(5, False)]


def test_long_words_of_two_letters_in_regular_order_are_different_words(spark):
    word = "".join("ab"[k.bit_count() % 2] for k in range(4096))
    rows = [(1, word, ""), (2, word.translate({97: 98, 98: 97}), "")]
    assert all(r.kept for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())


def test_tasks_give_their_workers_free_memory_back(monkeypatch):
    given_back = []
    monkeypatch.setattr(storage, "return_memory", lambda: given_back.append(True))
    docs = pa.record_batch({"doc_id": [1, 2], "text": ["a b c d e f", "g"]})
    for task in (near_dedup._sketch, near_dedup._sets):
        batches = task(iter([docs, docs]))
        assert next(batches).num_rows == 2
        assert not given_back
        assert next(batches).num_rows == 2
        assert list(batches) == []
        assert given_back.pop()


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("kind", ["path", "random"])
def test_components(spark, kind):
    rng = random.Random(3)
    order = rng.sample(range(60), 60)
    links = list(zip(order, order[1:])) if kind == "path" else [(rng.randrange(90), rng.randrange(90)) for _ in range(60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups({x for p in links for x in p}, links)
    assert got == {n: c for n, c in want.items() if n != c}
