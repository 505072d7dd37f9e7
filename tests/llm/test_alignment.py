"""Tokenizer alignment against comparing every two tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from statlake.llm.alignment import align_tokenizers
from statlake.llm.bpe import token_bytes

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up texts with letters, blanks and special tokens in odd places.
PARTS = ["the", " The", "'s", " ", "  ", "\n", "\t", "é", "ß", "中文", "😀", "<|endoftext|>", "<s>", "</s>", "<0x41>", "12", "...", "ing", " words", "\x00"]


def spans(ids, spelled):
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(spelled(i)), i))
        at += len(spelled(i))
    return out


def plain(rows):
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    table = token_bytes(a)

    def piece(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    found = []
    for i, text, _ in rows:
        whole = f" {text}".encode() if text else b""
        ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if b"".join(table[x] for x in ids_a) != whole or b"".join(map(piece, ids_b)) != whole:
            ids_a, ids_b = [], []
        x, y = spans(ids_a, lambda k: table[k]), spans(ids_b, piece)
        cuts = sorted({e for _, e, _ in x} & {e for _, e, _ in y})
        groups = [tuple([k for s, e, k in z if low <= s and e <= high] for z in (x, y)) for low, high in zip([0, *cuts], cuts)]
        links = [(p, q) for s, e, p in x for t, f, q in y if max(s, t) < min(e, f)]
        found.append((i, len(x), len(y), groups, links))
    count = Counter(link for *_, links in found for link in links)
    best = {}
    for (_, q), n in count.items():
        best[q] = max(best.get(q, 0), n)
    out = []
    for i, n_a, n_b, groups, links in found:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        out.append((i, n_a, n_b, len(groups), len(links), sum(count[k] == best[k[1]] for k in links), sum(count[k] for k in links), digest))
    return out


def test_every_overlap_is_found(spark, monkeypatch):
    monkeypatch.setattr("statlake.llm.alignment.BLOCK_BYTES", 500)
    monkeypatch.setattr("statlake.llm.alignment.PART_BYTES", 100)
    rng = random.Random(8)
    rows = [(k, "".join(rng.choices(PARTS, k=rng.randint(1, 40))), 0) for k in range(150)]
    rows += [(900, None, 1), (901, "", 1), (902, "▁ changed by the second tokenizer", 1), (None, "no id", 1), (3, "repeated", 1), (3, "repeated", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long")
    for table in (docs, docs.repartition(3)):
        assert sorted(map(tuple, align_tokenizers(table, *FILES).collect()), key=str) == sorted(plain(rows), key=str)


def test_tables_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, align_tokenizers(docs, *FILES).collect())) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]
    assert align_tokenizers(docs.limit(0), *FILES).count() == 0
