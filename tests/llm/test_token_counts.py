"""Counts after edits equal those of the edited text encoded anew."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statlake.llm.token_counts import LEAF_CHUNKS, CountTree, apply_edits, count_edited, edited_tree, leaves_of, token_tree, total

PARTS = ["the ", "The", "'s", " ", "  ", "\n", "é", "12", ".", "!!", "<|endoftext|>", "中", "ing", " a", "b "]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edits(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(9)
    rows, want = [], {}
    for i in range(400):
        text = "".join(rng.choices(PARTS, k=rng.choice([0, 3, 40, 400])))
        edits, new = [], text
        for _ in range(rng.randint(0, 8)):
            start, removed = rng.randint(0, len(new) + 3), rng.choice([0, 1, 5, 60, 1000])
            inserted = "".join(rng.choices(PARTS, k=rng.choice([0, 1, 20])))
            edits.append((start, removed, inserted))
            new = new[:start] + inserted + new[start + removed :]
        rows.append((i, text, edits))
        want[i] = (len(tokenizer.encode(new, add_special_tokens=False).ids), new)
    rows += [(900, None, None), (901, "a b", [None, (None, None, None)])]
    want |= {900: (0, ""), 901: (len(tokenizer.encode("a b").ids), "a b")}
    schema = "doc_id long, text string, edits array<struct<start:long,removed:long,inserted:string>>"
    docs = spark.createDataFrame(rows, schema)
    tree = edited_tree(token_tree("text", path), "edits", path)
    got = docs.select("doc_id", tree.alias("t")).select("doc_id", total(F.col("t")).alias("n"), F.concat_ws("", "t.leaves").alias("x"))
    assert {r.doc_id: (r.n, r.x) for r in got.collect()} == want
    assert docs.limit(0).select(total(tree)).count() == 0
    counted = count_edited(docs.withColumn("n_tokens", F.lit("x")), path)
    assert {r.doc_id: r.n_tokens_edited for r in counted.collect()} == {i: n for i, (n, _) in want.items()}
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows}
    assert count_edited(docs.limit(0), path).count() == 0


def test_leaves_that_grow_are_split():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tree, text = CountTree([], []), ""
    for k in range(300):
        apply_edits([tree], [[{"start": 3 * k, "removed": 0, "inserted": " some more words" * (1 + k % 7)}]], path)
        text = text[: 3 * k] + " some more words" * (1 + k % 7) + text[3 * k :]
    assert "".join(tree.leaves) == text
    sizes = [len(leaves_of(pa.array([x]))[0]) for x in tree.leaves if x]
    assert max(sizes) <= 2 and len(sizes) > len(text.split()) / (2 * LEAF_CHUNKS)
    assert tree.tokens[1] == len(Tokenizer.from_file(path).encode(text).ids)
