"""Archived ids come back exactly, whole and by document."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from statlake.llm import token_archive
from statlake.llm.token_archive import compress, expand, read_digests, read_documents, write_archive
from statlake.session import scratch_path


@pytest.mark.parametrize("kind", ["empty", "one", "run", "words", "random"])
def test_grammar_round_trip(kind):
    rng = np.random.default_rng(2)
    words = [rng.integers(0, 500, rng.integers(1, 6)) for _ in range(50)]
    ids = {
        "empty": np.zeros(0, int),
        "one": np.array([7]),
        "run": np.full(5000, 3),
        "words": np.concatenate([words[i] for i in rng.integers(0, 50, 20000)]),
        "random": rng.integers(0, 60000, 20000),
    }[kind].astype(np.uint32)
    g = compress(ids)
    assert (expand(g) == ids).all() and len(expand(g)) == len(ids)
    if kind == "words":
        assert len(g.symbols) < 0.6 * len(ids)
        for a, b in rng.integers(0, len(ids), (50, 2)):
            assert (expand(g, min(a, b), max(a, b)) == ids[min(a, b) : max(a, b)]).all()


def pair_counts(symbols):
    """How often each pair can be replaced, read from the left."""
    found, last = Counter(), {}
    for i, pair in enumerate(zip(symbols, symbols[1:])):
        if last.get(pair) != i - 1 or pair[0] != pair[1]:
            found[pair] += 1
            last[pair] = i
    return found


def test_no_frequent_pair_is_left():
    rng = np.random.default_rng(4)
    ids = np.minimum(rng.geometric(0.08, 30000), 60)
    ids[5000:5400] = 7
    for least in (2, 4, 30):
        g = compress(ids, least)
        assert (expand(g) == ids).all()
        assert max(pair_counts(g.symbols.tolist()).values()) < least
        assert [len(expand(g._replace(symbols=np.array([g.first_rule + i])))) for i in range(len(g.rules))] == g.lengths.tolist()


def test_passes_sort_only_pairs_that_may_be_frequent(monkeypatch):
    ids = np.minimum(np.random.default_rng(6).geometric(0.01, 50000), 900)
    plain, sorted_pairs = np.unique, []
    monkeypatch.setattr(np, "unique", lambda x, **how: sorted_pairs.append(len(x)) or plain(x, **how))
    g = compress(ids)
    assert max(pair_counts(g.symbols.tolist()).values()) < 4
    assert sum(sorted_pairs) < 2 * len(ids)


@pytest.mark.parametrize("n", [2, 7, 8, 500_000])
def test_runs_of_one_id_shrink(n):
    g = compress(np.full(n, 3, np.uint32))
    assert len(g.symbols) < 8 + n.bit_length()  # each halving of the run may leave one symbol over
    assert (expand(g) == np.full(n, 3)).all()


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(token_archive, "BLOCK_IDS", 500)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(i * 7 % 307, f"the {'cat sat ' * (i % 9)} mat {i}", "a") for i in range(300)] + [(900, None, "b"), (901, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    path = scratch_path(spark, "test-archive")
    write_archive(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    got = {r.doc_id: r for r in read_digests(spark, path).collect()}
    start = 0
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    for i in sorted(want):
        assert (got[i].start, got[i].n_tokens) == (start, len(want[i]))
        assert got[i].ids_crc32 == zlib.crc32(np.array(want[i], "<u4"))
        start += len(want[i])
    assert {r.doc_id: r.ids for r in read_documents(spark, path, [5, 900, 12345]).collect()} == {5: want[5], 900: [1]}


def test_empty_table(spark):
    path = scratch_path(spark, "test-archive")
    write_archive(spark.createDataFrame([], "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    assert read_digests(spark, path).count() == 0
