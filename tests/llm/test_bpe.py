"""BPE encoding equals the tokenizers library on every text, and decoding returns the text."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statlake.llm import bpe
from statlake.llm.bpe import decoder, encode_texts, encoder, token_digests

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
# Made-up texts: letters, marks, blanks and special tokens in odd places.
PARTS = ["the", "The", "'s", "'re", "'", " ", "  ", "\n", "\t", " ", " ", " ", "é", "É", "́", "ß", "Σ", "ς", "İ", "12", "7", ".", "!!", "***", "$$$", "<|endoftext|>", "<|", "|>", "中文", "😀", "ing", "\x00", "_", "“", "”"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(name: str, texts: list) -> list[list[int]]:
    ids, bounds = encoder(path(name)).encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@pytest.mark.parametrize("name", FILES)
def test_odd_texts_encode_as_the_library_does(name):
    rng = random.Random(5)
    texts = ["", None, "a"] + ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(path(name))
    assert encoded(name, texts) == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_any_text_encodes_and_decodes(text):
    for name in FILES:
        assert encoded(name, [text]) == [encoder(path(name)).tokenizer.encode(text, add_special_tokens=False).ids]
    ids, bounds = encoder(path(FILES[0])).encode(pa.array([text]))
    assert decoder(path(FILES[0])).decode(ids, bounds) == [text]


def test_tree_of_halves_equals_direct_encoding():
    e = encoder(path(FILES[0]))
    rng = random.Random(3)
    for _ in range(400):
        k = rng.randint(1, 400)
        parts = rng.choice([["a"], ["ab", "a", "aa"], list("abcdefghij'sret"), PARTS[:19], ["中", "文", "é", "x"], [" ", "  ", "a"]])
        text = "".join(rng.choices(parts, k=k))
        assert e.encode_tree(text, leaf=rng.choice([1, 3, 16])) == e.tokenizer.encode(text, add_special_tokens=False).ids


def test_columns_of_documents(spark):
    rows = [(1, "The the.", "x"), (2, None, "y"), (2, None, "y"), (None, "z" * 20000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: r.ids for r in encode_texts(docs, path(FILES[0])).collect()}
    tokenizer = Tokenizer.from_file(path(FILES[0]))
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, _ in rows}
    digests = token_digests(docs, path(FILES[0])).collect()
    assert sorted(r.n_tokens for r in digests) == sorted(len(got[i]) for i, _, _ in rows)
    assert token_digests(docs.limit(0), path(FILES[0])).count() == 0


@pytest.mark.parametrize("name", FILES)
def test_one_text_may_have_more_chunks_than_the_memory(monkeypatch, name):
    monkeypatch.setattr(bpe, "SLOTS", 1 << 8)
    small = bpe.Encoder(path(name))
    texts = ["a few words", " ".join(map(str, range(3000))), None, "", "7 8 9 " * 200, "the end"]
    for _ in range(2):
        ids, bounds = small.encode(pa.array(texts))
        got = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert got == [small.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", FILES)
def test_case_of_special_tokens_counts(name):
    fresh = bpe.Encoder(path(name))
    for text in ["<|endoftext|>", "<|EndOfText|>", "a <|ENDOFTEXT|>b", "a <|endoftext|>b", "A <|endoftext|>B"]:
        assert fresh.encode(pa.array([text]))[0].tolist() == fresh.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("letters", [1024, 4096])
def test_long_words_of_two_letters_in_regular_order_keep_their_own_ids(name, letters):
    word = "".join("ab"[k.bit_count() % 2] for k in range(letters))  # each half is the half before with its letters swapped
    texts = [word, word.translate({97: 98, 98: 97})]
    tokenizer = Tokenizer.from_file(path(name))
    assert encoded(name, texts) == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_ids_are_unsigned_32_bit():
    ids, _ = encoder(path(FILES[0])).encode(pa.array(["one two"]))
    assert ids.dtype == np.uint32
