"""Words of Arrow text columns, found and hashed without making a Python object for each word.

A word is a longest run of word bytes in a text's UTF-8. Hashes are 64 bits wide and depend only
on the word's bytes (after folding), never on its place, so equal words hash alike everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ODD = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 1 << 19
#: Longer ranges get a cryptographic hash: sums of powers can be equal for long words of a regular pattern.
LONG_BYTES = 128


class Words(NamedTuple):
    """Words of a column: byte ranges, hashes, and for row i the words first[i]:first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is True for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but blank and the controls from tab to carriage return.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Digits, letters, and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Folds A-Z to a-z and leaves other bytes.
LOWER = np.arange(256, dtype=np.uint8) + np.where(byte_class((0x41, 0x5A)), 32, 0).astype(np.uint8)
SAME = np.arange(256, dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; NULL rows are empty."""
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    low = int(offsets[0])
    size = int(offsets[-1]) - low
    return np.frombuffer(data, np.uint8, size, low) if size else np.zeros(0, np.uint8), offsets - low


def pieces(batch: pa.RecordBatch, column: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that a piece holds about `most` bytes of text, or one row."""
    values = batch.column(column)
    _, offsets = text_bytes(values)
    low = 0
    while low < len(values):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high


@lru_cache(maxsize=8)
def _letters(fold: bytes) -> np.ndarray:
    return mix(np.frombuffer(fold, np.uint8).astype(np.uint64) * ODD + np.uint64(77))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(19, int(size).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        inverse = np.uint64(pow(int(ODD), -1, 1 << 64))
        _POWERS[size] = tuple(
            np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, x, np.uint64)))) for x in (ODD, inverse)
        )
    return _POWERS[size]


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = SAME) -> np.ndarray:
    """64-bit hashes of byte ranges that are not empty and come in order without overlap."""
    out = np.empty(len(starts), np.uint64)
    letters = _letters(fold.tobytes())
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, "right")))
        high = int(ends[j - 1])
        power, inverse = _powers(high - low)
        terms = letters[data[low:high]]
        terms *= power[: high - low]
        sums = np.cumsum(terms)
        at, to = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[to - 1] - sums[at] + terms[at]) * inverse[at] + (to - at).astype(np.uint64) * ODD
        i = j
    out = mix(out)
    for k in np.flatnonzero(ends - starts > LONG_BYTES).tolist():
        digest = blake2b(fold[data[starts[k] : ends[k]]].tobytes(), digest_size=8).digest()
        out[k] = int.from_bytes(digest, "little")
    return out


def words_of(column: pa.Array, kept: np.ndarray, fold: np.ndarray = SAME) -> Words:
    """The words of each row: longest runs of `kept` bytes, hashed after `fold`."""
    data, offsets = text_bytes(column)
    inside = kept[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, starts, ends, hash_ranges(data, starts, ends, fold), np.searchsorted(starts, offsets))
