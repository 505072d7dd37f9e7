"""Token counts that follow edits without encoding a document again.

A document is kept as a segment tree. Its leaves are short stretches of text between places where
the tokenizer certainly ends a piece; inner nodes hold the sums of characters and tokens below
them. An edit finds its leaves by the character sums. Only their text is encoded again, with a
neighbour where the edit touches a leaf's edge, and the sums above are brought up to date.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.llm.bpe import chunks_of, encoder
from statlake.llm.words import pieces, text_bytes

LEAF_CHUNKS = 32
TREE = "struct<leaves:array<string>,tokens:array<int>>"
_TREE = pa.struct({"leaves": pa.list_(pa.string()), "tokens": pa.list_(pa.int32())})


def leaves_of(texts: pa.Array) -> list[list[str]]:
    """Cut each text after every 32nd chunk; the leaves of a text together are the text."""
    data, offsets = text_bytes(texts)
    starts, _ = chunks_of(data, offsets)
    first = np.searchsorted(starts, offsets)
    out = []
    for low, high, end in zip(first[:-1].tolist(), first[1:].tolist(), offsets[1:].tolist(), strict=True):
        edges = [*starts[low:high:LEAF_CHUNKS].tolist(), end]
        out.append([data[a:b].tobytes().decode() for a, b in zip(edges[:-1], edges[1:], strict=True)])
    return out


def count_tokens(texts: list[str], tokenizer_file: str) -> list[int]:
    """Ids of each text, encoded together."""
    counts: list[int] = []
    for piece in pieces(pa.record_batch({"text": pa.array(texts, pa.large_string())})):
        counts += np.diff(encoder(tokenizer_file).encode(piece.column(0))[1]).tolist()
    return counts


class CountTree:
    """Leaves of a document with the sums of their characters and tokens."""

    def __init__(self, leaves: list[str], tokens: list[int]):
        self.leaves = leaves or [""]
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        pad = [0] * (self.size - len(self.leaves))
        self.chars = [0] * self.size + [len(x) for x in self.leaves] + pad
        self.tokens = [0] * self.size + (tokens or [0]) + pad
        for i in range(self.size - 1, 0, -1):
            self._add_up(i)

    @property
    def leaf_tokens(self) -> list[int]:
        return self.tokens[self.size : self.size + len(self.leaves)]

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at `place`, or the last one with text, and the place in it."""
        place = min(place, self.chars[1])
        i = 1
        while i < self.size:
            i *= 2
            if place >= self.chars[i] and self.chars[i + 1]:
                place -= self.chars[i]
                i += 1
        return i - self.size, place

    def edit(self, start: int, removed: int, inserted: str) -> tuple[int, int, str]:
        """The leaves from first to last that an edit touches, and their new text."""
        start = min(max(start, 0), self.chars[1])
        stop = min(start + max(removed, 0), self.chars[1])
        first, low = self.find(start)
        last, high = self.find(stop - 1) if stop > start else (first, low - 1)
        high += 1
        text = "".join(self.leaves[first : last + 1])
        new = text[:low] + inserted + text[len(text) - len(self.leaves[last]) + high :]
        # A leaf's edge holds as long as the characters on both sides of it stay.
        if low == 0:
            first = self._next(first, -1)
            new = self.leaves[first] + new if first >= 0 else new
        if high >= len(self.leaves[last]):
            last = self._next(last, 1)
            new = new + self.leaves[last] if last < len(self.leaves) else new
        return max(first, 0), min(last, len(self.leaves) - 1), new

    def _next(self, leaf: int, step: int) -> int:
        leaf += step
        while 0 <= leaf < len(self.leaves) and not self.leaves[leaf]:
            leaf += step
        return leaf

    def replace(self, first: int, last: int, leaves: list[str], tokens: list[int]) -> None:
        """Put new leaves in the place of those from first to last, and update the sums above them.

        Up to two new leaves share a place; if there are more, the tree is laid out again, so a leaf
        never grows beyond twice its first size.
        """
        places = last - first + 1
        if len(leaves) > 2 * places:
            tokens = [*self.leaf_tokens[:first], *tokens, *self.leaf_tokens[last + 1 :]]
            self.__init__([*self.leaves[:first], *leaves, *self.leaves[last + 1 :]], tokens)
            return
        step = 1 if len(leaves) <= places else 2
        nodes = set()
        for k in range(places):
            part = slice(k * step, (k + 1) * step)
            i = first + k + self.size
            self.leaves[first + k] = "".join(leaves[part])
            self.chars[i], self.tokens[i] = len(self.leaves[first + k]), sum(tokens[part])
            nodes.add(i // 2)
        while nodes and max(nodes):
            for i in nodes:
                self._add_up(i)
            nodes = {i // 2 for i in nodes}


def count_leaves(texts: pa.Array, tokenizer_file: str) -> list[tuple[list[str], list[int]]]:
    """The leaves of each text and their token counts, all encoded together."""
    leaves = leaves_of(texts)
    counts = iter(count_tokens([x for row in leaves for x in row], tokenizer_file))
    return [(row, [next(counts) for _ in row]) for row in leaves]


def apply_edits(trees: list[CountTree], edits: list[list[dict | None] | None], tokenizer_file: str) -> list[int]:
    """Apply each tree's edits in order and return the characters that were encoded again."""
    todo = [[_parts(e) for e in row or [] if e] for row in edits]
    read = [0] * len(trees)
    for k in range(max(map(len, todo), default=0)):  # the k-th edits of all documents are encoded together
        rows = [i for i, row in enumerate(todo) if k < len(row)]
        places = [trees[i].edit(*todo[i][k]) for i in rows]
        counted = count_leaves(pa.array([text for _, _, text in places], pa.large_string()), tokenizer_file)
        for i, (first, last, text), new in zip(rows, places, counted, strict=True):
            trees[i].replace(first, last, *new)
            read[i] += len(text)
    return read


def token_tree(text: str | Column, tokenizer_file: str) -> Column:
    """Encode a text once and return its tree's leaves and their tokens. NULL counts as empty."""

    @F.arrow_udf(TREE)
    def build(texts: pa.Array) -> pa.Array:
        out = []
        for piece in pieces(pa.record_batch({"text": texts})):
            out += [{"leaves": x, "tokens": n} for x, n in count_leaves(piece.column(0), tokenizer_file)]
        return pa.array(out, _TREE)

    return build((F.col(text) if isinstance(text, str) else text).cast("string"))


def edited_tree(tree: Column, edits: str | Column, tokenizer_file: str) -> Column:
    """Apply a document's edits in order: its new tree, and `reencoded`, the characters encoded again.

    `edits` is an array of (start long, removed long, inserted string). Places refer to the text as
    the edits before left it; those beyond its end mean its end. A NULL array is no edit, a NULL
    edit changes nothing, and a NULL part of one counts as 0 or empty.
    """
    schema = pa.struct([*_TREE, pa.field("reencoded", pa.int64())])

    @F.arrow_udf(TREE[:-1] + ",reencoded:long>")
    def apply(trees: pa.Array, changes: pa.Array) -> pa.Array:
        out = []
        for low in range(0, len(trees), 512):  # bounds what is held as Python objects
            kept = [CountTree(t["leaves"], t["tokens"]) for t in trees[low : low + 512].to_pylist()]
            read = apply_edits(kept, changes[low : low + 512].to_pylist(), tokenizer_file)
            out += [{"leaves": t.leaves, "tokens": t.leaf_tokens, "reencoded": n} for t, n in zip(kept, read, strict=True)]
        return pa.array(out, schema)

    return apply(tree, F.col(edits) if isinstance(edits, str) else edits)


def _parts(edit: dict) -> tuple[int, int, str]:
    return edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or ""


def total(tree: Column) -> Column:
    """A tree's token count."""
    return F.aggregate(tree["tokens"], F.lit(0).cast("long"), lambda a, b: a + b)


def count_edited(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count the tokens of documents (doc_id, text, edits) before and after their edits, in one pass.

    Returns doc_id, n_chars, n_tokens, n_tokens_edited and n_chars_reencoded, a row per input row.
    Trees live only as long as the megabyte of text they belong to. NULL texts are empty; `edits`
    are as for `edited_tree`. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                trees = [CountTree(*x) for x in count_leaves(piece.column("text"), tokenizer_file)]
                chars, before = [t.chars[1] for t in trees], [t.tokens[1] for t in trees]
                read = apply_edits(trees, piece.column("edits").to_pylist(), tokenizer_file)
                counts = [chars, before, [t.tokens[1] for t in trees], read]
                yield pa.record_batch([piece.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts)], names)

    names = ["doc_id", "n_chars", "n_tokens", "n_tokens_edited", "n_chars_reencoded"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "edits")
    return rows.mapInArrow(run, ", ".join(f"{n} long" for n in names))
