"""Align the tokens of two tokenizers on the same text, and count which ids meet.

Both tokenizers encode a text behind one space. Their tokens are intervals of the same bytes. All
tokens are sorted by start, and the running maximum of their ends is kept: a group of tokens that
cover the same bytes ends where a start reaches that maximum. Within a group, every start opens a new
pair of an A and a B token that overlap.

How often two ids meet in the whole corpus is counted from blocks of two megabytes: each block
gives its distinct pairs once, with their number, and gets their totals back. Blocks are joined with
their totals one at a time, so no task holds more than one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from statlake.llm.bpe import Encoder, token_bytes
from statlake.llm.storage import return_memory, stored
from statlake.llm.words import pieces

BLOCK_BYTES = 2 << 20
PART_BYTES = 1 << 18  # of text encoded together
BLOCKS_PER_TASK = 8


class Tokens(NamedTuple):
    """Ids of several texts, the texts' bounds in them, and the end of each token on the texts' joined bytes."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


class Vocabulary:
    """The bytes that the ids of a tokenizer stand for."""

    def __init__(self, table: list[bytes]):
        self.sizes = np.array([len(t) for t in table], np.int64)
        self.at = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(table), np.uint8)

    def spelled(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids, joined."""
        sizes = self.sizes[ids]
        before = np.cumsum(sizes) - sizes
        return self.data[np.repeat(self.at[ids] - before, sizes) + np.arange(sizes.sum())].tobytes()


class Pair:
    """Tokenizer A, a byte-level tokenizers file, and B, a sentencepiece model."""

    def __init__(self, file_a: str, file_b: str):
        self.a = Encoder(file_a)
        self.a.tokenizer.encode_special_tokens = True
        self.a.special = []  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_file=file_b)
        self.bytes_a = Vocabulary(token_bytes(self.a.tokenizer))
        self.bytes_b = Vocabulary([_piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())])
        size = len(self.bytes_a.sizes), len(self.bytes_b.sizes)
        #: An id's text when another token of its side follows in the group, and when none does.
        self.texts = [np.array([f"{i}{m}" for i in range(n) for m in marks], object) for n, marks in zip(size, (",|", ",;"), strict=True)]

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Both tokenizers' tokens; a text that either does not spell exactly has none."""
        ids_a, bounds_a = self.a.encode(pa.array([f" {t}" if t else "" for t in texts], pa.large_string()))
        lists_b = self.b.encode(texts, num_threads=1)
        kept_a, kept_b = [], []
        for text, low, high, b in zip(texts, bounds_a[:-1].tolist(), bounds_a[1:].tolist(), lists_b, strict=True):
            a, b = ids_a[low:high].astype(np.int64), np.array(b, np.int64)
            whole = f" {text}".encode() if text else b""
            same = bool(text) and self.bytes_a.spelled(a) == whole == self.bytes_b.spelled(b)
            kept_a.append(a if same else a[:0])
            kept_b.append(b if same else b[:0])
        return _joined(kept_a, self.bytes_a), _joined(kept_b, self.bytes_b)


def _piece_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def _joined(rows: list[np.ndarray], vocabulary: Vocabulary) -> Tokens:
    ids = np.concatenate([np.zeros(0, np.int64), *rows])
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
    return Tokens(ids, bounds, np.cumsum(vocabulary.sizes[ids]))


@lru_cache(maxsize=1)
def tokenizer_pair(file_a: str, file_b: str) -> Pair:
    """One pair of tokenizers for each Python worker."""
    return Pair(file_a, file_b)


def align(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The group number of each A token and each B token, and the A and B token of each overlap, in order.

    Texts lie behind each other on one line of bytes, so each begins a group of its own.
    """
    of_b = np.repeat([False, True], [len(a.ids), len(b.ids)])
    ends = np.concatenate([a.ends, b.ends])
    starts = np.concatenate([[0][: len(a.ids)], a.ends[:-1], [0][: len(b.ids)], b.ends[:-1]]).astype(np.int64)
    order = np.lexsort((of_b, starts))
    starts, of_b = starts[order], of_b[order]
    reached = np.maximum.accumulate(ends[order])
    new = np.ones(len(order), bool)
    # Two tokens that start together belong together, also at a start that the ones before reach.
    new[1:] = (starts[1:] >= reached[:-1]) & (starts[1:] != starts[:-1])
    group = np.cumsum(new) - 1
    last = np.ones(len(order), bool)
    last[:-1] = starts[1:] != starts[:-1]  # both tokens of a common start are open by then
    return group[~of_b], group[of_b], (np.cumsum(~of_b) - 1)[last], (np.cumsum(of_b) - 1)[last]


def _groups_text(pair: Pair, a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
    """For each text its groups: A ids, a bar, B ids, and a semicolon between groups."""
    out = np.empty(len(a.ids) + len(b.ids), object)
    for side, (own, group, others, texts) in enumerate(((a, group_a, group_b, pair.texts[0]), (b, group_b, group_a, pair.texts[1]))):
        ends = np.ones(len(group), np.int64)
        ends[:-1] = group[1:] != group[:-1]
        # B tokens come after all A tokens of their group, A tokens before its B tokens.
        place = np.arange(len(group)) + np.searchsorted(others, group, "right" if side else "left")
        out[place] = texts[own.ids * 2 + ends]
    bounds = (a.bounds + b.bounds).tolist()
    return ["".join(out[low:high].tolist())[:-1] for low, high in zip(bounds[:-1], bounds[1:], strict=True)]


def _aligned(pair: Pair, column: pa.Array) -> dict:
    """Counts and digest of each text, and the ids of every link, A's above B's 32 bits."""
    a, b = pair.encode([t or "" for t in column.to_pylist()])
    group_a, group_b, link_a, link_b = align(a, b)
    groups = np.concatenate([group_a, [group_a[-1] + 1 if len(group_a) else 0]])[a.bounds]
    return {
        "n_a": np.diff(a.bounds),
        "n_b": np.diff(b.bounds),
        "n_groups": np.diff(groups),
        "n_links": np.diff(np.searchsorted(link_a, a.bounds)),  # links come in the order of their A tokens
        "digests": [sha256(t.encode()).hexdigest() if t else "" for t in _groups_text(pair, a, b, group_a, group_b)],
        "links": (a.ids[link_a] << 32) | b.ids[link_b],
    }


def _code_type(n_pairs: int) -> type:
    """The width of a link's place among the distinct pairs of its block."""
    return np.uint16 if n_pairs <= 1 << 16 else np.uint32


def align_tokenizers(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Align two tokenizers on every whole text (doc_id, text), and count the id pairs that overlap.

    Returns a row per input row: doc_id, n_a, n_b, n_groups, n_links (pairs of overlapping tokens),
    n_best (links whose pair of ids is the most frequent in the corpus for its B id, ties included),
    count_sum (how often each link's pair occurs in the corpus, added up) and groups_sha256 (of the
    groups' ids in lowercase hex). Texts that are NULL or empty, or that a tokenizer changes, have no
    tokens: zeros and an empty string. Repeated rows count each time; other columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = tokenizer_pair(file_a, file_b), TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch, most=BLOCK_BYTES):
                parts = [_aligned(pair, part.column("text")) for part in pieces(piece, most=PART_BYTES)]
                columns = {"doc_ids": piece.column("doc_id")}
                columns |= {k: np.concatenate([p[k] for p in parts]) for k in ("n_a", "n_b", "n_groups", "n_links")}
                pairs, code, times = np.unique(np.concatenate([p["links"] for p in parts]), return_inverse=True, return_counts=True)
                columns |= {"digests": pa.array([d for p in parts for d in p["digests"]], pa.string())}
                columns |= {"pairs": pairs, "times": times}
                row = {k: pa.array([v], pa.list_(pa.array(v).type)) for k, v in columns.items()}
                row["codes"] = pa.array([code.astype(_code_type(len(pairs))).tobytes()], pa.binary())
                yield pa.record_batch({"block": pa.array([number], pa.int64())} | {k: row[k] for k in stored_columns})
                number += 1
        del pair
        tokenizer_pair.cache_clear()  # a waiting worker holds no tokenizers while Spark joins the blocks
        return_memory()

    def add_up(totals: pa.Table, texts: pa.Table) -> pa.Table:
        row = {c: texts.column(c)[0] for c in texts.column_names}
        bounds = np.concatenate([[0], np.cumsum(row["n_links"].values.to_numpy())])
        codes = np.frombuffer(row["codes"].as_py(), _code_type(len(totals)))
        order = np.argsort(totals.column("pair").to_numpy())
        sums = []
        for name in ("best", "count"):
            known = totals.column(name).to_numpy().astype(np.int64)[order]
            sums.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(known[codes])])[bounds])))
        before = [row[c].values for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")]
        return pa.table([*before, *sums, row["digests"].values], names)

    lists = ", ".join(f"{c} array<long>" for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links"))
    stored_columns = ("doc_ids", "n_a", "n_b", "n_groups", "n_links", "digests", "codes", "pairs", "times")
    schema = f"block long, {lists}, digests array<string>, codes binary, pairs array<long>, times array<long>"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = stored(texts.mapInArrow(read, schema), "aligned")

    met = blocks.select("block", F.inline(F.arrays_zip("pairs", "times")))
    counts = met.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.expr("pair & 4294967295")))
    counts = counts.select("pair", "count", (F.col("count") == most).alias("best"))
    totals = met.join(counts, F.col("pairs") == F.col("pair")).select("block", "pair", "count", "best")
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    tasks = max(1, -(-blocks.count() // BLOCKS_PER_TASK))  # whole blocks are large rows
    texts = blocks.drop("pairs", "times").withColumnRenamed("block", "number").repartition(tasks, "number").groupBy("number")
    rows = totals.repartition(tasks, "block").groupBy("block").cogroup(texts)
    return rows.applyInArrow(add_up, ", ".join(f"{n} long" for n in names[:-1]) + ", groups_sha256 string")
