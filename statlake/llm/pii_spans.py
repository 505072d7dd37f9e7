"""Personal data in text: fixed patterns, and a semi-Markov conditional random field for variants.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their plain forms.
The field reads the places with digits or an at sign again. It scores whole candidate spans by
features of the span (length, digits, separators, neighbours) and chooses boundaries and kinds
together by dynamic programming over segments of bounded length. It learns from the patterns' own
finds in a bounded sample, some of them rewritten to variants that the patterns miss, such as a
phone number without country code. What it finds outside the patterns' spans is added to them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LONGEST = 24  # atoms of a candidate span
REACH = 48  # characters around a digit or at sign
ATOM = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.S)
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
# A number run never starts inside another one, so a failed run is not tried again digit by digit.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and then kind: leftmost, not overlapping within a kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        low = at
        while low > end and LOCAL.match(text[low - 1]):
            low -= 1
        match = DOMAIN.match(text, at + 1) if low < at else None
        if match:
            end = match.end()
            found.append((low, end, "email"))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text) if text.count(".") > 2 else ():
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m.group())
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches around at signs and around four or more digits: nothing else can be a span."""
    out: list[list[int]] = []
    for m in re.finditer(r"@|[0-9](?:[ ().-]{0,3}[0-9]){3,}", text):
        low, high = max(0, m.start() - REACH), min(len(text), m.end() + REACH)
        low = m.start() - len(text[low : m.start()].split("\n")[-1])
        high = m.end() + len(text[m.end() : high].split("\n")[0])
        if out and low <= out[-1][1]:
            out[-1][1] = max(out[-1][1], high)
        else:
            out.append([low, high])
    return [(a, b) for a, b in out]


def features(text: str, low: int, high: int) -> list[int]:
    """Numbers of the features that hold for a whole span and its neighbours."""
    span = text[low:high]
    groups = re.findall("[0-9]+", span)
    digits = sum(map(len, groups))
    letters = any(c.isalpha() for c in span)
    number = not letters and re.fullmatch(r"\+?[ ().0-9-]+", span) is not None
    before, after = text[low - 1 : low], text[high : high + 1]
    size = sum(digits >= n for n in (1, 4, 7, 10, 14, 16, 20))
    dotted = len(groups) == 4 and span == ".".join(groups)
    values = [
        number,
        letters,
        dotted and all(len(g) <= 3 and int(g) <= 255 for g in groups),
        dotted,
        span.count("@") == 1 and re.fullmatch(r"[\w.%+-]+ ?@ ?[\w-]+(?:\.[\w-]+)+", span) is not None,
        "@" in span,
        number and 14 <= digits <= 19 and luhn("".join(groups)),
        number and span[0] == "+" and 10 <= digits <= 15,
        number and span[0] == "(" and ")" in span and digits == 10 and len(groups) == 3,
        number and len(groups) >= 3 and digits == 10 and "." not in span,
        number and span.count("(") != span.count(")"),
        before.isalnum() or before in ("+", "@", "_", '"', "(") and before != "",
        after.isalnum() or after in ("@", "_", '"') and after != "",
        before in (".", "-") and before != "",
        re.match(r"[.-]?[0-9]", text[high : high + 2]) is not None,
        len(groups) == 1,
        len(groups) > 5,
        "  " in span or "\n" in span,
    ]
    return [i for i, v in enumerate(values) if v] + [len(values) + (8 if number else 0) + size, len(values) + 16]


N_FEATURES = 18 + 17


class SpanField:
    """A semi-Markov conditional random field with weights for each kind and span feature."""

    def __init__(self) -> None:
        self.weights = np.zeros((N_FEATURES, len(KINDS)))

    def candidates(self, text: str, low: int, high: int) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
        """Atom edges of a region, its candidate spans as atom ranges, and their features."""
        edges = [low, *(low + m.end() for m in ATOM.finditer(text[low:high]))]
        useful = [text[e] in "+(" or text[e].isalnum() for e in edges[:-1]]
        closing = [text[e - 1].isalnum() for e in edges[1:]]
        spans, rows = [], []
        for i in (i for i, ok in enumerate(useful) if ok):
            digits = at = 0
            for j in range(i, min(len(closing), i + LONGEST)):
                atom = text[edges[j] : edges[j + 1]]
                if "\n" in atom or len(atom) > 64:
                    break
                digits += len(atom) if atom[0] in "0123456789" else 0
                at += atom == "@"
                if closing[j] and (digits >= 4 or at):
                    spans.append((i, j + 1))
                    rows.append(features(text, edges[i], edges[j + 1]))
        table = np.zeros((len(rows), N_FEATURES))
        for r, on in enumerate(rows):
            table[r, on] = 1
        return edges, spans, table

    def best(self, text: str, low: int, high: int) -> list[Span]:
        """The spans of the likeliest reading of a region."""
        edges, spans, table = self.candidates(text, low, high)
        if not spans:
            return []
        scores = table @ self.weights
        kind, top = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        ending: dict[int, list[int]] = {}
        for n, (_, j) in enumerate(spans):
            if top[n] > 0:
                ending.setdefault(j, []).append(n)
        total, chosen = [0.0] * len(edges), [-1] * len(edges)
        for j in range(1, len(edges)):
            total[j] = total[j - 1]
            for n in ending.get(j, ()):
                if total[spans[n][0]] + top[n] > total[j]:
                    total[j], chosen[j] = total[spans[n][0]] + top[n], n
        out, j = [], len(edges) - 1
        while j > 0:
            n = chosen[j]
            if n < 0:
                j -= 1
            else:
                out.append((edges[spans[n][0]], edges[j], KINDS[kind[n]]))
                j = spans[n][0]
        return out[::-1]

    def learn(self, texts: list[tuple[str, list[Span]]], passes: int = 12, rate: float = 0.5) -> None:
        """Raise the likelihood of the given spans among all readings of each text."""
        known = []
        for text, marked in texts:
            edges, spans, table = self.candidates(text, 0, len(text))
            true = {(a, b): KINDS.index(k) for a, b, k in marked}
            wanted = np.zeros((len(spans), len(KINDS)))
            for n, (i, j) in enumerate(spans):
                if (edges[i], edges[j]) in true:
                    wanted[n, true[edges[i], edges[j]]] = 1
            if spans:
                known.append((len(edges), spans, table, wanted))
        squares = np.full_like(self.weights, 1e-3)
        for _ in range(passes):
            for size, spans, table, wanted in known:
                gradient = table.T @ (wanted - _marginals(size, spans, table @ self.weights)) - 1e-3 * self.weights
                squares += gradient * gradient
                self.weights += rate * gradient / np.sqrt(squares)


def _marginals(size: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of each candidate span and kind, summed over all readings."""
    each = np.logaddexp.reduce(scores, axis=1)
    ahead, back = np.full(size, -np.inf), np.full(size, -np.inf)
    ahead[0] = back[-1] = 0
    ends: list[list[int]] = [[] for _ in range(size)]
    starts: list[list[int]] = [[] for _ in range(size)]
    for n, (i, j) in enumerate(spans):
        ends[j].append(n)
        starts[i].append(n)
    for j in range(1, size):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[spans[n][0]] + each[n] for n in ends[j])])
    for i in range(size - 2, -1, -1):
        back[i] = np.logaddexp.reduce([back[i + 1], *(back[spans[n][1]] + each[n] for n in starts[i])])
    i, j = np.array(spans).T
    return np.exp(scores + (ahead[i] + back[j] - ahead[-1])[:, None])


def fit_spans(docs: DataFrame, rows: int = 400) -> SpanField:
    """Learn from at most `rows` documents with an at sign or a long number, those with the smallest id hashes.

    Only the stretches around these characters are collected, at most 20 of 200 characters for each.
    The field learns from 2 * rows of them: every document's first, then every document's second, and so on.
    """
    near = F.expr(r"slice(regexp_extract_all(text, '.{0,40}(@|[0-9][0-9 ().-]{5})[^\n]{0,60}', 0), 1, 20)")
    sample = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .where(F.col("text").rlike(r"@|[0-9][0-9 ().-]{5}"))
        .select("doc_id", near.alias("near"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "near")
        .limit(rows)
    )
    texts = [t for turn in zip_longest(*(r.near for r in sample.collect())) for t in turn if t is not None]
    field = SpanField()
    field.learn([x for i, t in enumerate(texts[: 2 * rows]) for x in _examples(t, i)])
    return field


def _examples(text: str, i: int) -> Iterator[tuple[str, list[Span]]]:
    """A text with the patterns' spans, and a variant that they miss."""
    spans = pattern_spans(text)
    apart = [s for n, s in enumerate(spans) if n == 0 or s[0] >= spans[n - 1][1]]
    yield text, apart
    for low, high, kind in apart[:1]:
        span = text[low:high]
        if kind == "phone" and " (" in span:
            new = span[span.index("(") :]
        elif kind == "email":
            new = span.replace("@", " @ ")
        else:
            continue
        yield text[max(0, low - 30) : low] + new + text[high : high + 30], [
            (min(30, low), min(30, low) + len(new), kind)
        ]


def find_spans(text: str | None, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The patterns' spans of a text, and all spans, both by start and then kind."""
    if not text:
        return [], []
    base = pattern_spans(text)
    added = [
        s
        for low, high in regions(text)
        for s in field.best(text, low, high)
        if not any(s[0] < b[1] and b[0] < s[1] for b in base)
    ]
    return base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))


def personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """Find personal data in every whole text (doc_id long, text).

    Returns a row per input row: doc_id, and base and spans, both arrays of (kind, start, end) in
    characters with the end exclusive: what the patterns find, and that with the field's additions.
    NULL and empty texts have none. Other columns are ignored.
    """
    span = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(t.as_py(), field) for t in batch.column("text")]
            columns = [[[{"kind": k, "start": a, "end": b} for a, b, k in f[i]] for f in found] for i in (0, 1)]
            lists = {n: pa.array(c, span) for n, c in zip(("base", "spans"), columns, strict=True)}
            yield pa.record_batch({"doc_id": batch.column("doc_id")} | lists)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = "array<struct<kind:string,start:long,end:long>>"
    return texts.mapInArrow(run, f"doc_id long, base {kind}, spans {kind}")


def redacted(field: SpanField, text: str = "text") -> Column:
    """The text with each span replaced by its kind in brackets, such as `[email]`. NULL stays NULL."""

    def clean(value: str | None) -> str | None:
        if value is None:
            return None
        out, end = [], 0
        for low, high, kind in find_spans(value, field)[1]:
            if low >= end:
                out += [value[end:low], f"[{kind}]"]
            end = max(end, high)
        return "".join(out) + value[end:]

    @F.pandas_udf("string")
    def replace(column: pd.Series) -> pd.Series:
        return column.map(clean)

    return replace(F.col(text).cast("string"))
