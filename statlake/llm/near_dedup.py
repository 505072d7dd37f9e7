"""Near-duplicate documents: b-bit MinHash signatures joined by a multi-index Hamming search.

A document's set holds its distinct shingles of five words. Each set gets a signature of 64
MinHash values, cut to 8 bits each. Two sets of similarity 0.85 differ in about 10 of the 64
values and in more than 21 only once in some ten thousand pairs. The signature is split into 11
chunks; if two signatures differ in at most 21 places, some chunk differs in at most one
(pigeonhole). Each signature is therefore filed once for every single place of every chunk, with
that place left out: two signatures meet under a key exactly when that chunk allows at most this
one error. All pairs within the distance meet, and each link is confirmed on the full sets. For
other similarities, the distance and the number of chunks are chosen to miss no more pairs.

Groups are never expanded into all pairs. Equal sets are one class. Each member is first compared
with the smallest member that it shares a key with, and two members alone under a key with each
other, on full sets unless their signatures are far apart; what that connects needs no more
comparison. Members of a key that are still in different components are then compared in blocks
spread over many tasks, by a longer signature and by two bytes of every shingle. Those never count
too few common shingles, so hardly a pair but the links leaves its block, even where very many
texts are almost similar enough. First each member gives only its nearest, which joins most of what
belongs together, and at last every such pair of different components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.llm.blocks import cells, deal_pairs
from statlake.llm.components import connected_components
from statlake.llm.selection import rows_numbered
from statlake.llm.storage import returning_memory, stored
from statlake.llm.words import LOWER, NOT_SPACE, mix, pieces, words_of

SHINGLE = 5
PLACES = 64
LONG_PLACES = 1024  # of one bit each, which tells more about the similarity than as many bits in fewer places
#: Shares of the pairs just similar enough that the short and the long signature may miss.
MISSED = 1e-4
LONG_MISSED = 5e-5
#: The share that the short signature may miss of pairs that already share a key.
FAR_MISSED = 1e-10
MOST_ROWS = 4096  # rows hashed together: twelve bits of a sort key
MOST_SHINGLES = 1 << 20  # shingles that get their long signatures together
_SEED = np.random.default_rng(20240501)
_TURN = _SEED.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASH = _SEED.integers(1, 1 << 63, LONG_PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Limits(NamedTuple):
    """How far signatures of sets that share `percent` may differ, and the bounds of the short one's chunks."""

    percent: int
    distance: int
    long_distance: int
    edges: np.ndarray


def limits(percent: int) -> Limits:
    """The least distances that sets of this similarity exceed in no more than the missed shares of pairs."""
    chunks = next(c for c in range(1, PLACES) if _exceeding(percent, PLACES, 8, 2 * c - 1) <= MISSED)
    long_distance = next(d for d in range(LONG_PLACES + 1) if _exceeding(percent, LONG_PLACES, 1, d) <= LONG_MISSED)
    return Limits(percent, 2 * chunks - 1, long_distance, np.linspace(0, PLACES, chunks + 1).round().astype(int))


def _exceeding(percent: int, places: int, bits: int, distance: int) -> float:
    """The share of pairs of this similarity whose signatures differ in more than `distance` places."""
    differs = (1 - percent / 100) * (1 - 2**-bits)  # different values agree in all bits once in 2 ** bits
    return sum(
        math.comb(places, k) * differs**k * (1 - differs) ** (places - k) for k in range(distance + 1, places + 1)
    )


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles (52-bit hashes) of at most MOST_ROWS texts, and each text's bounds."""
    w = words_of(texts, NOT_SPACE, LOWER)
    count = np.diff(w.first)
    size = np.where(count > 0, np.maximum(count - (SHINGLE - 1), 1), 0)
    padded = np.concatenate([w.hashes, np.zeros(SHINGLE, np.uint64)])
    n = len(w.hashes)
    shingles = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        shingles += padded[k : n + k] * _TURN[k]
    for row in np.flatnonzero((count > 0) & (count < SHINGLE)).tolist():
        low, high = w.first[row], w.first[row + 1]
        shingles[low] = (w.hashes[low:high] * _TURN[: high - low]).sum(dtype=np.uint64) + np.uint64(high - low)
    row_of = np.repeat(np.arange(len(count)), count)
    inside = np.arange(n) - w.first[row_of] < size[row_of]
    keys = (mix(shingles[inside]) >> np.uint64(12)) | (row_of[inside].astype(np.uint64) << np.uint64(52))
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(len(count) + 1, dtype=np.uint64) << np.uint64(52))
    return keys & np.uint64((1 << 52) - 1), bounds


def signatures(sets: np.ndarray, starts: np.ndarray, places: int = PLACES) -> np.ndarray:
    """One row of bytes for each set, none of them empty, that begins at `starts`."""
    out = np.empty((len(starts), places), np.uint8)
    for k, turn in enumerate(_HASH[:places]):
        out[:, k] = (mix(np.minimum.reduceat(sets * turn, starts)) >> np.uint64(56)).astype(np.uint8)
    return out


def long_signatures(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One bit for each of LONG_PLACES places, packed into 64-bit integers."""
    return np.packbits(signatures(sets, starts, LONG_PLACES) & 1, axis=1).view(np.uint64)


@returning_memory
def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in _small(batch):
            sets, bounds = shingle_sets(piece.column("text"))
            size = np.diff(bounds)
            full = np.flatnonzero(size)
            set_a, set_b = np.zeros(len(size), np.uint64), np.zeros(len(size), np.uint64)
            places = np.zeros((len(size), PLACES), np.uint8)
            if len(full):
                set_a[full] = np.add.reduceat(mix(sets), bounds[full])
                set_b[full] = np.add.reduceat(mix(~sets), bounds[full])
                places[full] = signatures(sets, bounds[full])
            yield pa.record_batch(
                {
                    "doc_id": piece.column("doc_id"),
                    "n_shingles": pa.array(size.astype(np.int64)),
                    "set_a": pa.array(set_a.view(np.int64)),
                    "set_b": pa.array(set_b.view(np.int64)),
                    "places": pa.array([x.tobytes() for x in places], pa.binary()),
                }
            )


def _small(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batch):
        for low in range(0, piece.num_rows, MOST_ROWS):
            yield piece.slice(low, MOST_ROWS)


def _keys(edges: np.ndarray):
    """File each signature under every place: its chunk without that place. A key's last six bits are the place."""

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = _HASH[:PLACES][::-1]
        for batch in batches:
            if not batch.num_rows:
                continue
            places = _matrix(batch.column("places"))
            terms = mix(places.astype(np.uint64) + np.uint64(1)) * turn
            keys = np.empty(places.shape, np.uint64)
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                keys[:, low:high] = terms[:, low:high].sum(axis=1, dtype=np.uint64, keepdims=True) - terms[:, low:high]
            left_out = np.arange(PLACES, dtype=np.uint64)
            keys = (mix(keys + left_out * turn) & ~np.uint64(PLACES - 1)) | left_out
            member = np.repeat(batch.column("member").to_numpy(), PLACES)
            yield pa.record_batch({"key": pa.array(keys.ravel().view(np.int64)), "member": pa.array(member)})

    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _not_far(percent: int):
    """Leave out pairs whose signatures differ in more places than those of similar sets ever do."""
    far = next(d for d in range(PLACES + 1) if _exceeding(percent, PLACES, 8, d) <= FAR_MISSED)

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                differs = _matrix(batch.column("places_of_a")) != _matrix(batch.column("places_of_b"))
                yield batch.select(["a", "b"]).filter(pa.array(np.count_nonzero(differs, axis=1) <= far))

    return run


def _close_pairs(nearest: bool, most: Limits):
    """Pairs of a cell in different components whose signatures, sizes and short shingles allow a link.

    A pair is given under the first key that it shares, and no other. With `nearest`, each member
    gives only its nearest of the members after it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches, ["key", "block_a", "block_b"]):
            member, component, size, own = (
                cell.column(c).to_numpy() for c in ("member", "component", "n_shingles", "own_block")
            )
            short = _matrix(cell.column("places"))
            bits = _matrix(cell.column("bits")).view(np.uint64)
            shingles = [np.frombuffer(x.as_buffer(), np.uint16) for x in cell.column("short_shingles")]
            left_out = cell.column("key")[0].as_py() & (PLACES - 1)
            within = cell.column("block_a")[0] == cell.column("block_b")[0]
            for i in range(len(member) - 1):
                ok = component[i + 1 :] != component[i]
                if not within:
                    ok &= own[i + 1 :] != own[i]
                ok &= 100 * np.minimum(size[i + 1 :], size[i]) >= most.percent * np.maximum(size[i + 1 :], size[i])
                at = np.flatnonzero(ok) + i + 1
                at = at[np.count_nonzero(short[at] != short[i], axis=1) <= most.distance]
                apart = np.bitwise_count(bits[at] ^ bits[i]).sum(axis=1, dtype=np.int64)
                at, apart = at[apart <= most.long_distance], apart[apart <= most.long_distance]
                if len(at):
                    new = _first_shared(short[at] != short[i], most.edges) == left_out
                    at, apart = at[new], apart[new]
                if len(at):
                    enough = _most_shared(shingles[i], [shingles[j] for j in at]) * (100 + most.percent) >= most.percent * (size[at] + size[i])
                    at, apart = at[enough], apart[enough]
                if nearest and len(at):
                    at = at[[apart.argmin()]]
                if len(at):
                    a, b = np.minimum(member[at], member[i]), np.maximum(member[at], member[i])
                    yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})

    return run


def _most_shared(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of the other sets shares with this one, or a few more: equal shingles are equal when cut short."""
    inside = np.zeros(1 << 16, bool)
    inside[own] = True
    return np.array([np.count_nonzero(inside[x]) for x in others])


def _first_shared(differs: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The first place under which each pair meets, from the places where their signatures differ."""
    errors = np.add.reduceat(differs, edges[:-1], axis=1, dtype=np.int64)
    return (np.repeat(errors, np.diff(edges), axis=1) == differs).argmax(axis=1)


@returning_memory
def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in _small(batch):
            sets, bounds = shingle_sets(piece.column("text"))
            full = np.flatnonzero(np.diff(bounds))
            if not len(full):
                continue
            rows = [sets[bounds[i] : bounds[i + 1]].tobytes() for i in full]
            yield pa.record_batch(
                {
                    "member": piece.column("doc_id").take(pa.array(full)),
                    "n_shingles": pa.array(np.diff(bounds)[full]),
                    "shingles": pa.array(rows, pa.binary()),
                }
            )


@returning_memory
def _long_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(batch.column("n_shingles").to_numpy())
        low = 0
        while low < batch.num_rows:
            before = int(ends[low - 1]) if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + MOST_SHINGLES, "right")))
            part = batch.slice(low, high - low)
            sets = np.frombuffer(b"".join(part.column("shingles").to_pylist()), np.uint64)
            starts = np.concatenate([[0], ends[low : high - 1] - before])
            columns = {c: part.column(c) for c in ("member", "n_shingles")}
            columns["places"] = pa.array([x.tobytes() for x in signatures(sets, starts)], pa.binary())
            columns["bits"] = pa.array([x.tobytes() for x in long_signatures(sets, starts)], pa.binary())
            columns["short_shingles"] = pa.array([x.tobytes() for x in np.split(sets.astype(np.uint16), starts[1:])], pa.binary())
            yield pa.record_batch(columns)
            low = high


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures and short shingles of texts. Two functions given to mapInArrow in a row would hold two Python workers for each task."""
    return _long_signatures(_sets(batches))


def _confirm(percent: int):
    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("set_of_a"), batch.column("set_of_b"), strict=True):
                x, y = (np.frombuffer(z.as_buffer(), np.uint64) for z in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                kept.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return run


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents (doc_id long, text) whose shingle sets have 100 * common >= percent * union.

    Returns a row per input row: doc_id, n_shingles, component_id (smallest doc_id reachable by
    links, itself included) and kept (doc_id = component_id). NULL, empty and blank texts have no
    shingles and link with nothing, not even each other. Texts under five words are one shingle.
    Repeated rows are copies of each other: each gets the same result. A doc_id that occurs with
    different texts stands for all of them and joins their groups. A NULL doc_id gets its group's component_id, or NULL, and is
    never kept. Other columns of `docs` are ignored.
    """
    most = limits(percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(
        texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_a long, set_b long, places binary"), "sketches"
    )
    same = ["set_a", "set_b", "n_shingles"]
    classes = stored(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("member"), F.first("places").alias("places")),
        "classes",
    )
    keys = classes.select("member", "places").mapInArrow(_keys(most.edges), "key long, member long").repartition("key")
    hubs = (
        keys.groupBy("key")
        .agg(F.min("member").alias("low"), F.max("member").alias("high"), F.count("*").alias("group_rows"))
        .where("low < high")
    )
    filed = stored(keys.join(hubs, "key"), "filed")
    stars = filed.groupBy("member").agg(F.min("low").alias("a")).where("a < member").select("a", F.col("member").alias("b"))
    pairs = stars.union(filed.where("group_rows = 2").select("low", "high")).distinct()
    for side in ("a", "b"):
        own = [F.col("member").alias(side), F.col("n_shingles").alias(f"size_of_{side}"), F.col("places").alias(f"places_of_{side}")]
        pairs = pairs.join(classes.select(*own), side)
    alike = F.least("size_of_a", "size_of_b") * 100 >= F.greatest("size_of_a", "size_of_b") * percent
    pairs = pairs.where(alike).select("a", "b", "places_of_a", "places_of_b").mapInArrow(_not_far(percent), "a long, b long")

    slots = F.lit(8 * max(1, classes.count()))
    confirm = _confirm(percent)

    def texts_of(members: DataFrame) -> DataFrame:
        """Texts of these members, and of few others whose ids hash alike."""
        chosen = members.select(F.pmod(F.xxhash64("member"), slots))
        return rows_numbered(texts.where("doc_id IS NOT NULL"), F.pmod(F.xxhash64("doc_id"), slots), chosen)

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs.distinct(), "pairs")
        involved = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("member")))
        sets = involved.mapInArrow(_sets, "member long, n_shingles long, shingles binary").select("member", "shingles").repartition("member")
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("member").alias(side), F.col("shingles").alias(f"set_of_{side}")), side)
        return pairs.mapInArrow(confirm, "a long, b long")

    links = stored(confirmed(pairs), "star-links")
    found = connected_components(links)
    described = None
    for nearest in (True, False):
        placed = (
            filed.where("group_rows > 2")
            .join(found.withColumnRenamed("node", "member"), "member", "left")
            .select("key", "member", F.coalesce("component", "member").alias("component"))
        )
        split = (
            placed.groupBy("key")
            .agg(F.count("*").alias("group_rows"), F.min("component").alias("x"), F.max("component").alias("y"))
            .where("x < y")
            .select("key", "group_rows")
        )
        placed = placed.join(split, "key", "left_semi")
        if described is None:  # later on, no other keys are split
            schema = "member long, n_shingles long, places binary, bits binary, short_shingles binary"
            described = stored(texts_of(placed.select("member")).mapInArrow(_described, schema), "described")
        rest = deal_pairs(placed.join(described, "member"), ["key"], split, "member", 1024)
        more = stored(confirmed(rest.mapInArrow(_close_pairs(nearest, most), "a long, b long")), "more-links")
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    by_class = classes.join(found.withColumnRenamed("node", "member"), "member", "left").select(
        *same, F.coalesce("component", "member").alias("component_id")
    )
    return sketches.join(by_class, same, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(False)).alias("kept"),
    )
