"""Find passages of test questions and answers in documents with one Aho-Corasick automaton.

Texts are compared by words: longest runs of digits, letters and characters beyond ASCII, with A-Z
in lower case. Every ten consecutive words of an item are a pattern (a shorter item is one pattern).
Documents are normalised to words with single blanks, the automaton reads them once, and hits are
mapped back to words and to characters of the original text.

An automaton takes some 400 bytes of memory for each byte of its items. A large test set is
therefore cut into blocks, and all documents are searched once for each block, so that a worker
never holds more than one block's automaton.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.llm.storage import stored
from statlake.llm.words import ALPHANUMERIC, LOWER, Words, pieces, text_bytes, words_of
from statlake.session import scratch_path

WINDOW = 10
BLOCK_CHARS = 1 << 20  # bytes of UTF-8: the automaton reads each as a character


def normalised(w: Words) -> tuple[str, np.ndarray]:
    """All rows as one string, a character for each byte, and each word's place in it.

    Words stand between single blanks, rows apart from each other by a line feed, so that no
    pattern reaches from one row into the next.
    """
    size = w.ends - w.starts
    row = np.repeat(np.arange(len(w.first) - 1), np.diff(w.first))
    place = np.cumsum(size + 1) - size + 2 * row
    out = np.full(int(place[-1] + size[-1]) + 1 if len(size) else 1, ord(" "), np.uint8)
    out[place[w.first[1:-1][(w.first[1:-1] > 0) & (w.first[1:-1] < len(size))]] - 2] = ord("\n")
    number = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(place, size) + number] = LOWER[w.data[np.repeat(w.starts, size) + number]]
    return out.tobytes().decode("latin-1"), place


class Items:
    """Patterns of a block of items, and the automaton that finds them."""

    def __init__(self, rows: list[tuple[str | None, str | None]]):
        w = words_of(pa.array([t for _, t in rows], pa.large_string()), ALPHANUMERIC, LOWER)
        text, place = normalised(w)
        ends = place + w.ends - w.starts
        self.items: list[set[str]] = []
        self.words: list[int] = []
        self.automaton = ahocorasick.Automaton()
        for (item, _), low, high in zip(rows, w.first[:-1].tolist(), w.first[1:].tolist(), strict=True):
            width = min(WINDOW, high - low)
            for i in range(low, high - width + 1 if width else low):
                pattern = text[place[i] - 1 : ends[i + width - 1] + 1]
                number = self.automaton.get(pattern, len(self.items))
                if number == len(self.items):
                    self.automaton.add_word(pattern, number)
                    self.items.append(set())
                    self.words.append(width)
                if item is not None:
                    self.items[number].add(item)
        if self.items:
            self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """End and number of each pattern's occurrences."""
        return self.automaton.iter(text) if self.items else iter(())


@lru_cache(maxsize=1)
def _items(block: Broadcast) -> Items:
    _items.cache_clear()  # the last block's automaton goes before this one is built
    return Items(block.value)


def item_blocks(items: DataFrame) -> Iterator[Broadcast]:
    """The items (item_id, text) in blocks of about BLOCK_CHARS, one at a time; at least one block.

    The driver holds no more than the block that it is filling and one partition of the items.
    """
    context = items.sparkSession.sparkContext
    rows, size, made = [], 0, False
    for r in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        for part in _parts(r[1] or ""):
            if rows and size + len(part.encode()) > BLOCK_CHARS:
                yield context.broadcast(rows)
                rows, size, made = [], 0, True
            rows.append((r[0], part))
            size += len(part.encode()) + 2  # a pattern has a blank at either end
    if rows or not made:
        yield context.broadcast(rows)


def _parts(text: str) -> Iterator[str]:
    """A text without words not at all, a long one in parts that share words so that each passage lies in one."""
    w = words_of(pa.array([text], pa.large_string()), ALPHANUMERIC, LOWER)
    low = high = 0
    while high < len(w.ends):
        high = max(low + WINDOW, int(np.searchsorted(w.ends, w.starts[low] + BLOCK_CHARS, "right")))
        high = min(high, len(w.ends))
        yield w.data[w.starts[low] : w.ends[high - 1]].tobytes().decode()
        low = high - WINDOW + 1


def _hits(text: pa.Array, block: Broadcast) -> tuple[Words, np.ndarray, dict[int, set[str]]]:
    """The words of each row, whether each is hit, and the items found in rows with hits."""
    w = words_of(text, ALPHANUMERIC, LOWER)
    line, place = normalised(w)
    edges = np.zeros(len(place) + 1, np.int64)
    found: dict[int, set[str]] = {}
    items = _items(block)
    hits = np.array(list(items.find(line)), np.int64).reshape(-1, 2)
    last = np.searchsorted(place, hits[:, 0], "left") - 1
    np.add.at(edges, last - np.array(items.words, np.int64)[hits[:, 1]] + 1, 1)
    np.add.at(edges, last + 1, -1)
    for row, number in zip(np.searchsorted(w.first, last, "right") - 1, hits[:, 1].tolist(), strict=True):
        found.setdefault(int(row), set()).update(items.items[number])
    return w, np.cumsum(edges)[:-1] > 0, found


def _runs(w: Words, hit: np.ndarray, offsets_from: int, low: int, high: int) -> list[dict[str, int]]:
    """A row's runs of hit words: their range of words and of characters."""
    mask = np.concatenate([[False], hit[low:high], [False]])
    edges = np.flatnonzero(mask[1:] != mask[:-1]).reshape(-1, 2)
    data = w.data[offsets_from : w.ends[high - 1]]
    chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    return [
        {
            "low": a,
            "high": b,
            "start": int(chars[w.starts[low + a] - offsets_from]),
            "end": int(chars[w.ends[low + b - 1] - offsets_from]),
        }
        for a, b in edges.tolist()
    ]


_RUN = pa.struct({"low": pa.int64(), "high": pa.int64(), "start": pa.int64(), "end": pa.int64()})
_FOUND = (
    "row long, doc_id long, n_words long, item_ids array<string>, "
    "runs array<struct<low:long,high:long,start:long,end:long>>"
)


def _search(block: Broadcast, every: bool):
    """Search documents (row, doc_id, text) for one block; rows without a hit are given only with `every`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                w, hit, found = _hits(piece.column("text"), block)
                offsets = text_bytes(piece.column("text"))[1] if found else None
                rows = range(piece.num_rows) if every else sorted(found)
                runs = [
                    _runs(w, hit, int(offsets[i]), int(w.first[i]), int(w.first[i + 1])) if i in found else [] for i in rows
                ]
                at = pa.array(rows, pa.int64())
                yield pa.record_batch(
                    {
                        "row": piece.column("row").take(at),
                        "doc_id": piece.column("doc_id").take(at),
                        "n_words": pa.array(np.diff(w.first)).take(at),
                        "item_ids": pa.array([sorted(found.get(i, ())) for i in rows], pa.list_(pa.string())),
                        "runs": pa.array(runs, pa.list_(_RUN)),
                    }
                )

    return run


def _join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make one run of those that overlap or touch; they come sorted."""
    for batch in batches:
        joined = []
        for runs in batch.column("runs").to_pylist():
            joined.append([])
            for run in runs:
                if joined[-1] and run["low"] <= joined[-1][-1]["high"]:
                    last = joined[-1][-1]
                    last["high"], last["end"] = max(last["high"], run["high"]), max(last["end"], run["end"])
                else:
                    joined[-1].append(run)
        yield batch.set_column(batch.schema.get_field_index("runs"), "runs", pa.array(joined, pa.list_(_RUN)))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Search whole documents (doc_id long, text) for passages of items (item_id, text).

    Returns a row per input row: doc_id, n_words, n_hit (words inside a passage), item_ids (items
    with a passage in the text, sorted as strings) and spans (character ranges of the passages, end
    exclusive). NULL texts and items have no words. Items with one id count as one; those without
    an id are found but not listed. Other columns are ignored.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
    blocks = item_blocks(items)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        found = texts.mapInArrow(_search(first, True), _FOUND)
    else:
        texts = stored(texts, "documents")
        passes = _each_block(
            chain([first, second], blocks), lambda block: texts.mapInArrow(_search(block, block is first), _FOUND)
        )
        found = (
            passes.groupBy("row")
            .agg(
                F.first("doc_id").alias("doc_id"),
                F.first("n_words").alias("n_words"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
                F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"),
            )
            .mapInArrow(_join_runs, _FOUND)
        )
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["high"] - r["low"]).alias("n_hit"),
        "item_ids",
        F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))).alias("spans"),
    )


def _each_block(blocks: Iterable[Broadcast], search: Callable[[Broadcast], DataFrame]) -> DataFrame:
    """Search for one block after the other, each in a job of its own, and return all that is found."""
    path = None
    for number, block in enumerate(blocks):
        found = search(block)
        path = path or scratch_path(found.sparkSession, "leaks")
        found.write.parquet(f"{path}/block={number}")
        block.destroy()
    return found.sparkSession.read.schema(found.schema).parquet(path).select(found.columns)


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents (text and any other columns) that hold no passage of any item. A NULL text holds none."""
    blocks = item_blocks(items)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return docs.where(~_has_leak(first))
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents")
    leaks = _each_block(
        chain([first, second], blocks), lambda block: numbered.where(_has_leak(block, "doc.text")).select("row")
    )
    return numbered.join(leaks, "row", "left_anti").select("doc.*")


def _has_leak(block: Broadcast, text: str = "text") -> Column:
    @F.pandas_udf("boolean")
    def leaks(column: pd.Series) -> pd.Series:
        batch = pa.record_batch({"text": pa.array(column, pa.large_string(), from_pandas=True)})
        out = np.zeros(len(column), bool)
        low = 0
        for piece in pieces(batch):
            w, hit, _ = _hits(piece.column(0), block)
            out[low : low + piece.num_rows] = np.diff(np.concatenate([[0], np.cumsum(hit)])[w.first]) > 0
            low += piece.num_rows
        return pd.Series(out)

    return leaks(F.col(text).cast("string"))
