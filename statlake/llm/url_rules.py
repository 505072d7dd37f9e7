"""Judge URLs by glob rules, all matched at once by a bit-parallel automaton.

A rule names a host (with all its subdomains) and the start of a path. It becomes the pattern
`*.host/path**` over a URL's canonical form, a dot, the host in lower case and the path. Patterns
are packed one after another into 64-bit words, a bit for each character: a bit is set while the
text read so far ends with the pattern up to there (Shift-And). After `*` a bit stays set until a slash is read, after `**` for good. Each
step reads one character of every URL in the batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.llm.words import text_bytes


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and paths that start with `path`."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


class Globs:
    """Patterns of literal bytes, `*` (any bytes but a slash) and `**` (any bytes), matched against whole texts."""

    def __init__(self, patterns: Sequence[str]):
        bits: list[tuple[int | None, str]] = []  # the byte to read (None: none), and the star behind it
        first, self.last = [], []
        for p in patterns:
            first.append(len(bits))
            bits.append((None, ""))
            for part in re.findall(rb"\*\*?|[^*]", p.encode()):
                if part.startswith(b"*"):
                    bits[-1] = (bits[-1][0], max(bits[-1][1], part.decode()))
                else:
                    bits.append((part[0], ""))
            self.last.append(len(bits) - 1)
        self.words = max(1, -(-len(bits) // 64))
        self.start = self._pack([i in set(first) for i in range(len(bits))])
        self.stay = np.tile(self._pack([s != "" for _, s in bits]), (256, 1))
        self.stay[ord("/")] = self._pack([s == "**" for _, s in bits])
        self.read = np.stack([self._pack([c == b for c, _ in bits]) for b in range(256)])

    def _pack(self, bits: list[bool]) -> np.ndarray:
        full = np.zeros(64 * self.words, np.uint8)
        full[: len(bits)] = bits
        return np.packbits(full, bitorder="little").view("<u8")

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each row of text and each pattern, whether it fits the whole row."""
        size = np.diff(offsets)
        order = np.argsort(-size, kind="stable")
        low, left = offsets[:-1][order], -size[order]
        state = np.tile(self.start, (len(size), 1))
        for step in range(int(size.max(initial=0))):
            live = int(np.searchsorted(left, -step, "left"))  # rows longer than step
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            byte = data[low[:live] + step]
            state[:live] = (moved & self.read[byte]) | (now & self.stay[byte])
        last = np.array(self.last, np.int64)
        out = np.empty((len(size), len(last)), bool)
        out[order] = (state[:, last // 64] >> (last % 64).astype(np.uint64)) & np.uint64(1) == 1
        return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Apply the rules to pages (page_id long, url): page_id, host, path, rule, verdict.

    The host is what follows the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower
    case; the path is what then follows up to `?`, `#` or the end. A NULL url or one without `://`
    has neither (both are empty). Of the rules that fit, the longest wins, the earlier on a tie; if
    none fits, rule is NULL and the verdict is `default`. Rows may repeat; other columns are ignored.
    """
    for r in rules:
        if "*" in str(r) or not r.path.startswith("/"):
            raise ValueError(f"{r}: a path starts with a slash, and neither part holds a *")
    ranked = sorted(rules, key=lambda r: -len(str(r)))
    globs = Globs([f"*.{r.host}{r.path}**" for r in ranked])
    names = [*map(str, ranked), None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("canonical"))
            fits = np.column_stack([globs.match(data, offsets), np.ones(batch.num_rows, bool)])
            best = fits.argmax(axis=1).tolist()
            verdicts = [r.verdict for r in ranked] + [default]
            columns = {c: batch.column(c) for c in ("page_id", "host", "path")}
            columns["rule"] = pa.array([names[i] for i in best], pa.string())
            columns["verdict"] = pa.array([verdicts[i] for i in best], pa.string())
            yield pa.record_batch(columns)

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract("rest", r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("url")).select(
        "page_id", rest.alias("rest")
    )
    parts = parts.select("page_id", lower.alias("host"), F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    schema = "page_id long, host string, path string, rule string, verdict string"
    return parts.withColumn("canonical", F.concat(F.lit("."), "host", "path")).mapInArrow(run, schema)
