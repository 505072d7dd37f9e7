"""A compressed archive of token ids: Re-Pair grammars over blocks of documents, stored as Parquet.

Documents lie in ascending doc_id order, each closed by an end id. A block holds the ids of many
documents as a short sequence of symbols. A symbol is an id or a rule for two symbols. Re-Pair
finds the rules: again and again, the most frequent neighbours become a new rule, until none is
frequent. Each pass here replaces all pairs at least a tenth as frequent as the first, chosen so
that no symbol ends one chosen pair and begins another; their occurrences then never overlap. Each
rule's length in ids is stored too. Adding the lengths up finds any document's part of the sequence,
so a single document decodes alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.llm.bpe import encoder
from statlake.llm.words import ODD, pieces

BLOCK_IDS = 1 << 19
LEAST_COUNT = 4  # rules for rarer pairs take more room than they save
BUCKET_BITS = 17  # pairs are first counted in this many bits of their hashes, which fit into a processor's cache

BLOCKS = "shard int, block int, n_ids long, first_doc long, last_doc long, first_rule long, rules binary, lengths binary, symbols binary, docs binary, sizes binary"


class Grammar(NamedTuple):
    """symbols spell the ids; symbol first_rule + i stands for the two symbols rules[i], lengths[i] ids in all."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray, least_count: int = LEAST_COUNT) -> Grammar:
    """Replace frequent pairs by rules, pass by pass, until no pair occurs least_count times."""
    symbols = ids.astype(np.int64)
    first_rule = int(symbols.max(initial=0)) + 1
    lengths = np.ones(first_rule, np.uint32)
    rules = [np.zeros((0, 2), np.int64)]
    hopeful = np.ones(len(symbols), bool)  # whether the pair that begins here may still become a rule
    while True:
        at, pairs, known, count = _frequent(symbols, hopeful, least_count)
        if not len(known):
            break
        new = _compatible(known[np.argsort(-count, kind="stable")])
        rules.append(np.stack([new >> 32, new & 0xFFFFFFFF], axis=1))
        symbols, hopeful = _replace(symbols, hopeful, at, pairs, new, len(lengths))
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1, dtype=np.uint32)])
    return Grammar(first_rule, np.concatenate(rules).astype(np.uint32), lengths[first_rule:], symbols.astype(np.uint32))


def _frequent(symbols: np.ndarray, hopeful: np.ndarray, least_count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs at least a tenth as frequent as the first, with their counts; before them, places and pairs that include all of theirs.

    A pair is at most as frequent as its bucket, so only pairs in full buckets are sorted. It never
    becomes more frequent either: places of pairs rarer than least_count are struck off `hopeful`.
    """
    at = np.flatnonzero(hopeful[:-1] & _apart(symbols))
    pairs = (symbols[at] << 32) | symbols[at + 1]
    if not len(pairs):
        return at, pairs, pairs, pairs
    bucket = _bucket(pairs)
    size = np.bincount(bucket)
    hopeful[at[(size < least_count)[bucket]]] = False
    one = pairs[(bucket == size.argmax()).argmax()]
    near = np.flatnonzero((size >= max(least_count, np.count_nonzero(pairs == one) / 10))[bucket])
    at, pairs = at[near], pairs[near]
    known, count = np.unique(pairs, return_counts=True)
    often = count >= max(least_count, count.max(initial=0) / 10)
    return at, pairs, known[often], count[often]


def _bucket(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.view(np.uint64) * ODD) >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def _compatible(pairs: np.ndarray) -> np.ndarray:
    """The pairs to replace in one pass, sorted: no symbol ends one of them and begins another. Earlier pairs come first."""
    begins, ends, chosen = set(), set(), []
    for pair, a, b in zip(pairs.tolist(), (pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), strict=True):
        if a not in ends and b not in begins:
            begins.add(a)
            ends.add(b)
            chosen.append(pair)
    return np.sort(np.array(chosen, np.int64))


def _replace(
    symbols: np.ndarray, hopeful: np.ndarray, at: np.ndarray, pairs: np.ndarray, rules: np.ndarray, number: int
) -> tuple[np.ndarray, np.ndarray]:
    """Put symbol number + i in place of pair rules[i]; pairs with a new symbol are hopeful."""
    meant = np.zeros(1 << BUCKET_BITS, bool)
    meant[_bucket(rules)] = True
    near = meant[_bucket(pairs)]
    at, pairs = at[near], pairs[near]
    rule = np.searchsorted(rules, pairs)
    found = rules[np.minimum(rule, len(rules) - 1)] == pairs
    at, rule = at[found], rule[found]
    symbols[at] = number + rule
    kept = np.ones(len(symbols), bool)
    kept[at + 1] = False
    hopeful[at] = True
    hopeful[at - (at > 0)] = True
    hopeful[at - 2 * (at > 1)] = True  # the symbol before may have been taken into the one before it
    return symbols[kept], hopeful[kept]


def _apart(symbols: np.ndarray) -> np.ndarray:
    """Whether a pair begins at each place; in a run of equal symbols, every other place from the left."""
    apart = np.ones(max(0, len(symbols) - 1), bool)
    equal = np.flatnonzero(symbols[1:] == symbols[:-1])
    opens = np.ones(len(equal), bool)
    opens[1:] = equal[1:] != equal[:-1] + 1
    run = np.maximum.accumulate(np.where(opens, equal, 0))
    apart[equal[(equal - run) % 2 == 1]] = False
    return apart


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from start up to stop, without expanding the others."""
    g = grammar
    is_rule = g.symbols >= g.first_rule
    size = np.ones(len(g.symbols), np.int64)
    size[is_rule] = g.lengths[g.symbols[is_rule] - g.first_rule]
    before = np.concatenate([[0], np.cumsum(size)])
    stop = int(before[-1]) if stop is None else stop
    if start >= stop:
        return np.zeros(0, np.uint32)
    low = int(np.searchsorted(before, start, "right")) - 1
    high = int(np.searchsorted(before, stop, "left"))
    ids = _spell(g, g.symbols[low:high])
    return ids[start - before[low] : stop - before[low]]


def _spell(g: Grammar, symbols: np.ndarray) -> np.ndarray:
    plain = np.arange(g.first_rule, dtype="<u4").tobytes()
    spelled = [plain[i : i + 4] for i in range(0, len(plain), 4)]
    for a, b in g.rules[: max(0, int(symbols.max()) + 1 - g.first_rule)].tolist():  # rules only refer to earlier ones
        spelled.append(spelled[a] + spelled[b])
    return np.frombuffer(b"".join([spelled[s] for s in symbols.tolist()]), "<u4")


def write_archive(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1) -> None:
    """Encode every text whole, append end_id, and write the archive to a new folder `path`.

    Documents (doc_id long, text) are ordered by doc_id over all files; a NULL doc_id comes first.
    A NULL or empty text is its end id alone. Rows with the same doc_id are all kept, in any order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, held, n = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for piece in pieces(batch):
                ids, bounds = encoder(tokenizer_file).encode(piece.column("text"))
                sizes = np.diff(bounds) + 1
                held.append((piece.column("doc_id"), sizes, np.insert(ids, bounds[1:], end_id)))
                n += int(sizes.sum())
                if n >= BLOCK_IDS:
                    yield _pack(shard, block, held)
                    block, held, n = block + 1, [], 0
        if held:
            yield _pack(shard, block, held)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, BLOCKS).write.parquet(path)


def _pack(shard: int, block: int, held: list) -> pa.RecordBatch:
    ids = np.concatenate([x for _, _, x in held])
    g = compress(ids)
    wide = np.uint16 if g.first_rule + len(g.rules) <= 1 << 16 else np.uint32
    doc_ids = pa.chunked_array([d for d, _, _ in held]).combine_chunks()
    lists = {
        "rules": g.rules.astype("<u4"),
        "lengths": g.lengths.astype("<u4"),
        "symbols": g.symbols.astype(wide),
        "docs": np.concatenate([doc_ids.is_null().to_numpy(zero_copy_only=False), doc_ids.fill_null(0).to_numpy()]).astype("<i8"),
        "sizes": np.concatenate([s for _, s, _ in held]).astype("<i8"),
    }
    row = {"shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32())}
    ends = pc.min_max(doc_ids).as_py()
    numbers = {"n_ids": len(ids), "first_doc": ends["min"], "last_doc": ends["max"], "first_rule": g.first_rule}
    row |= {k: pa.array([v], pa.int64()) for k, v in numbers.items()}
    return pa.record_batch(row | {k: pa.array([v.tobytes()], pa.binary()) for k, v in lists.items()})


def _unpack(row: dict) -> tuple[Grammar, list, np.ndarray]:
    first_rule = row["first_rule"]
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    wide = np.uint16 if first_rule + len(rules) <= 1 << 16 else np.uint32
    symbols = np.frombuffer(row["symbols"], wide).astype(np.uint32)
    absent, doc_ids = np.frombuffer(row["docs"], "<i8").reshape(2, -1)
    docs = [None if a else d for a, d in zip(absent.tolist(), doc_ids.tolist(), strict=True)]
    return Grammar(first_rule, rules, np.frombuffer(row["lengths"], "<u4"), symbols), docs, np.frombuffer(row["sizes"], "<i8")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """Decode single documents: doc_id, ids. Only blocks that may hold them are unpacked."""
    wanted = set(doc_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if not any(row["first_doc"] <= d <= row["last_doc"] for d in wanted):
                    continue
                g, docs, sizes = _unpack(row)
                ends = np.cumsum(sizes)
                for i in [i for i, d in enumerate(docs) if d in wanted]:
                    ids = expand(g, int(ends[i] - sizes[i]), int(ends[i])).astype(np.int32)
                    yield pa.record_batch({"doc_id": pa.array([docs[i]], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int32()))})

    near = F.lit(bool(wanted))
    if wanted:
        near = (F.col("last_doc") >= min(wanted)) & (F.col("first_doc") <= max(wanted))
    return _blocks(spark, path).where(near).mapInArrow(run, "doc_id long, ids array<int>")


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode the whole archive: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                g, docs, sizes = _unpack(row)
                ids = expand(g).astype("<u4", copy=False)
                ends = np.cumsum(sizes)
                yield pa.record_batch(
                    {
                        "shard": pa.array([row["shard"]] * len(docs), pa.int32()),
                        "block": pa.array([row["block"]] * len(docs), pa.int32()),
                        "doc_id": pa.array(docs, pa.int64()),
                        "within": pa.array(ends - sizes),
                        "n_tokens": pa.array(sizes),
                        "ids_crc32": pa.array([zlib.crc32(ids[b - a : b]) for a, b in zip(sizes, ends, strict=True)], pa.int64()),
                    }
                )

    blocks = _blocks(spark, path)
    docs = blocks.mapInArrow(run, "shard int, block int, doc_id long, within long, n_tokens long, ids_crc32 long")
    # Sums over the blocks of a shard, and over the shards: one row per write task.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    earlier = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    starts = blocks.select("shard", "block", earlier.alias("block_start")).join(before, "shard")
    return docs.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("shard_start") + F.col("block_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCKS).parquet(path)
