"""Exact BPE encoding and decoding of text columns with a public tokenizer file.

Text is cut only where the tokenizer certainly ends a piece too: before white space that follows
a visible character, and between ASCII letters and ASCII symbols. Each distinct chunk is encoded
once by the tokenizers library and looked up by hash afterwards. A long stretch without such a cut
(encoded data, text in scripts without spaces) is encoded as a tree: its halves are encoded in
parallel down to short leaves, and at each join a growing window around the seam is encoded again
until its ends agree with the halves on both sides. Within a piece, a token sequence is the BPE
encoding exactly if every two neighbours are, so agreement at both ends makes the whole exact.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statlake.llm.storage import returning_memory
from statlake.llm.words import LOWER, SAME, byte_class, hash_ranges, pieces, text_bytes

LEAF_CHARS = 4096
SLOTS = 1 << 22
_BLANK = byte_class((0x20, 0x20), (0x09, 0x0D))
#: 1: ASCII letters. 2: ASCII symbols that never join letters; the apostrophe may, and < | > make up special tokens.
_SIDE = byte_class((0x41, 0x5A), (0x61, 0x7A)).astype(np.uint8) + 2 * (
    byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
    & ~byte_class((0x27, 0x27), (0x3C, 0x3C), (0x3E, 0x3E), (0x7C, 0x7C))
).astype(np.uint8)

#: A word of Latin letters that no Unicode normal form changes, maybe after a blank.
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


def chunks_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each chunk; together the chunks are the rows' whole text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    blank, side = _BLANK[data], _SIDE[data]
    seen = (data < 0x80) & ~blank & (data > 0x20)  # visible ASCII
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    # Letters from U+00C0 to U+00FF have the lead byte C3; other wide characters may be blanks.
    seen[1:] |= data[:-1] == 0xC3
    cut[1:-1] |= (blank[1:] & seen[:-1]) | (side[1:] + side[:-1] == 3)
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:]


class Encoder:
    """A tokenizer file with a bounded memory of chunks it has encoded."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.fold = LOWER if _lower_cases(path) else SAME
        self.drops_blank = len(self.tokenizer.encode(" ", add_special_tokens=False).ids) == 0
        self.normalize = self.tokenizer.normalizer and self.tokenizer.normalizer.normalize_str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = self.tokenizer.model.tokenize
        self.word_starts = {blank: self._plain_start(blank) for blank in ("", " ")}
        self._forget()

    def _plain_start(self, blank: str) -> str | None:
        """What `blank` becomes before a word, or None if the tokenizer does more to words than spell their bytes."""
        word = f"{blank}plainÀéÿ"
        made = self.split(self.normalize(word) if self.normalize else word)
        spelled = (word.strip().lower() if self.fold is LOWER else word.strip()).encode().decode("latin-1").translate(_spelling())
        return made[0][0].removesuffix(spelled) if len(made) == 1 and made[0][0].endswith(spelled) else None

    def _forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.at = np.zeros(SLOTS, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.bounds = np.zeros(1 << 20, np.int64)
        self.known = 0

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column in order, and each row's bounds in them. NULL is empty."""
        data, offsets = text_bytes(column)
        starts, ends = chunks_of(data, offsets)
        if self.drops_blank and len(starts):
            starts = starts + _BLANK[data[starts]]
            full = starts < ends
            starts, ends = starts[full], ends[full]
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        portion = SLOTS // 4  # what is new in a portion fits into a memory that is half full
        for i in range(0, len(starts), portion):
            number = self._look_up(data, starts[i : i + portion], ends[i : i + portion])
            low = self.bounds[number]
            size = self.bounds[number + 1] - low
            before = np.cumsum(size) - size
            ids.append(self.ids[np.repeat(low - before, size) + np.arange(size.sum())])
            sizes.append(size)
        return np.concatenate(ids), np.cumsum(np.concatenate(sizes))[np.searchsorted(starts, offsets)]

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each chunk in the memory, which may be cleared first. At most SLOTS // 4 chunks at once."""
        if self.known > SLOTS // 2:
            self._forget()
        hashes = self._hashes(data, starts, ends) | np.uint64(1)
        slot = self._find(hashes)
        new = np.flatnonzero(self.keys[slot] != hashes)
        if len(new):
            unique, first = np.unique(hashes[new], return_index=True)
            first = new[first]
            self._learn(unique, [bytes(data[a:b]).decode() for a, b in zip(starts[first], ends[first], strict=True)])
            slot[new] = self._find(hashes[new])
        return self.at[slot].astype(np.int64)

    def _hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for chunks with equal ids: case only counts in chunks with a special token if the tokenizer drops it."""
        hashes = hash_ranges(data, starts, ends, self.fold)
        if self.fold is LOWER:
            text, found = data[starts[0] : ends[-1]].tobytes().lower(), set()
            for token in {s.encode().lower() for s in self.special}:
                at = text.find(token)
                while at >= 0:
                    found.add(int(np.searchsorted(starts, starts[0] + at, "right")) - 1)
                    at = text.find(token, at + 1)
            if found:
                exact = np.array(sorted(found))
                hashes[exact] = hash_ranges(data, starts[exact], ends[exact], SAME)
        return hashes

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash its slot, or the free one where it would go."""
        slot = (hashes >> np.uint64(40)).astype(np.int64) & (SLOTS - 1)
        open_ = np.flatnonzero((self.keys[slot] != hashes) & (self.keys[slot] != 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (SLOTS - 1)
            held = self.keys[slot[open_]]
            open_ = open_[(held != hashes[open_]) & (held != 0)]
        return slot

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        encoded = [self.encode_chunk(c) for c in chunks]
        ends = self.bounds[self.known] + np.cumsum([len(x) for x in encoded])
        flat = np.fromiter((i for x in encoded for i in x), np.uint32, int(ends[-1] - self.bounds[self.known]))
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.known + len(chunks) + 1 > len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        self.ids[ends[-1] - len(flat) : ends[-1]] = flat
        self.bounds[self.known + 1 : self.known + 1 + len(chunks)] = ends
        left, number = hashes, np.arange(self.known, self.known + len(chunks), dtype=np.int32)
        while len(left):  # two new hashes may want one slot; the later write wins, the other looks on
            slot = self._find(left)
            self.keys[slot] = left
            self.at[slot] = number
            lost = self.keys[slot] != left
            left, number = left[lost], number[lost]
        self.known += len(chunks)

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a chunk; a long one goes through the tree of halves."""
        if len(chunk) > LEAF_CHARS:
            return self.encode_tree(chunk)
        if _WORD(chunk):  # one piece as it stands, as most chunks are
            word = chunk.removeprefix(" ")
            start = self.word_starts[chunk[: len(chunk) - len(word)]]
            if start is not None:
                word = word.lower() if self.fold is LOWER else word
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(_spelling())
                return [t.id for t in self.merge(start + word)]
        if any(s in chunk for s in self.special):
            return self.tokenizer.encode(chunk, add_special_tokens=False).ids
        if self.normalize:
            chunk = self.normalize(chunk)
        return [t.id for piece, _ in self.split(chunk) for t in self.merge(piece)]

    def encode_tree(self, text: str, leaf: int = LEAF_CHARS) -> list[int]:
        """Encode text as leaves of at most `leaf` characters, joined pairwise."""
        if len(text) <= leaf or not self.joins or any(s in text for s in self.special):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        count = 1 << (-(-len(text) // leaf) - 1).bit_length()
        edges = [len(text) * i // count for i in range(count + 1)]
        leaves = [text[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        parts = [e.ids for e in self.tokenizer.encode_batch(leaves, add_special_tokens=False)]
        while len(parts) > 1:
            parts = [self._join(a, b) for a, b in zip(parts[::2], parts[1::2], strict=True)]
        return parts[0]

    @property
    def joins(self) -> bool:
        """Whether ids stand for the text's own bytes, so that a window can be cut out of them."""
        return not self.tokenizer.normalizer and not self.drops_blank

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        table = token_bytes(self.tokenizer)
        width = 8
        while True:
            low, high = max(0, len(left) - width), min(len(right), width)
            while low and table[left[low]][0] & 0xC0 == 0x80:  # within a character
                low -= 1
            while high < len(right) and table[right[high]][0] & 0xC0 == 0x80:
                high += 1
            window = b"".join(table[i] for i in [*left[low:], *right[:high]]).decode()
            ids = self.tokenizer.encode(window, add_special_tokens=False).ids
            same = width // 4
            head = low == 0 or ids[:same] == left[low : low + same]
            tail = high == len(right) or ids[-same:] == right[high - same : high]
            if head and tail:
                return left[:low] + ids + right[high:]
            width *= 2


def _lower_cases(path: str) -> bool:
    with open(path) as f:
        steps = (json.load(f).get("normalizer") or {}).get("normalizers", [])
    return any(s["type"] == "Lowercase" for s in steps)


@lru_cache(maxsize=4)
def _letters() -> dict[str, int]:
    """Byte-level vocabularies spell bytes as characters: visible ones as themselves, the rest from U+0100."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def _spelling() -> dict[int, str]:
    """The character that spells each byte."""
    return {b: c for c, b in _letters().items()}


_TABLES: dict[int, list[bytes]] = {}


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes each id of a byte-level vocabulary stands for."""
    key = id(tokenizer)
    if key not in _TABLES:
        letters = _letters()
        names = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
        _TABLES[key] = [bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode() for t in names]
    return _TABLES[key]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python worker."""
    return Encoder(path)


class Decoder:
    """Turns ids of a byte-level vocabulary back into text."""

    def __init__(self, path: str):
        table = token_bytes(encoder(path).tokenizer)
        self.data = np.frombuffer(b"".join(table), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in table])])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each row of ids; bytes that are no valid UTF-8 become U+FFFD."""
        low = self.bounds[ids]
        size = self.bounds[ids.astype(np.int64) + 1] - low
        before = np.concatenate([[0], np.cumsum(size)])
        data = self.data[np.repeat(low - before[:-1], size) + np.arange(before[-1])]
        at = before[bounds]
        return [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    """One decoder for each file and Python worker."""
    return Decoder(path)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text whole: doc_id and ids (array<int>), one row per input row.

    A NULL or empty text has no ids. No ids are added at either end. Repeated rows are encoded
    alike; other columns of `docs` are ignored.
    """

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                ids, bounds = encoder(tokenizer_file).encode(piece.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.record_batch({"doc_id": piece.column("doc_id"), "ids": lists})

    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every text and return digests of both instead of the ids.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (of the decoded text in UTF-8), in lowercase hex. NULL counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                ids, bounds = encoder(tokenizer_file).encode(piece.column("text"))
                ids = ids.astype("<u4", copy=False)
                texts = decoder(tokenizer_file).decode(ids, bounds)
                rows = zip(bounds[:-1], bounds[1:], strict=True)
                yield pa.record_batch(
                    {
                        "doc_id": piece.column("doc_id"),
                        "n_tokens": pa.array(np.diff(bounds)),
                        "ids_sha256": pa.array([hashlib.sha256(ids[a:b]).hexdigest() for a, b in rows], pa.string()),
                        "decoded_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
                    }
                )

    return _texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
