"""Language of texts: first the language family, then pairwise votes among its languages.

A text is described by how often each hashed run of three bytes occurs. A linear support vector
machine for each family tells it from all others. Within the family with the largest margin,
one machine for every two languages votes; ties go to the larger sum of margins. All machines read
the text in one pass, as the mean of their weights over the runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.llm.samples import held_out, labelled_slices
from statlake.llm.words import LOWER, pieces, text_bytes

#: Families by ISO 639-1 code. A code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
}
BINS = 4096
UNKNOWN = "und"


def family_of(language: str) -> str:
    """The family of a language code such as `pt` or `pt-BR`."""
    code = language.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), language)


def runs(data: np.ndarray) -> np.ndarray:
    """Bin of the three-byte run that ends at each byte. Runs may begin in the previous row's last two bytes."""
    x = LOWER[data].astype(np.uint32)
    out = x * np.uint32(0x9E3779B1)
    out[1:] += x[:-1] * np.uint32(0x85EBCA6B)
    out[2:] += x[:-2] * np.uint32(0xC2B2AE35)
    return ((out ^ (out >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(20)


class LanguageModel:
    """Weights of all machines: one per family, then one per pair of languages in a family."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray):
        self.languages, self.weights, self.bias = languages, weights, bias
        self.families, self.pairs = machines(languages)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and certainty (0 to 1) of each row of text."""
        size = np.diff(offsets)
        margins = np.tile(self.bias, (len(size), 1))
        full = np.flatnonzero(size)
        if len(full):
            sums = np.add.reduceat(self.weights[runs(data)], offsets[full], axis=0, dtype=np.float64)
            margins[full] += sums / size[full, None]
        names = list(self.families)
        family = margins[:, : len(names)].argmax(axis=1)
        score = 1 / (1 + np.exp(-2 * np.clip(margins[np.arange(len(size)), family], -30, 30)))
        out = np.empty(len(size), object)
        for i, name in enumerate(names):
            rows = np.flatnonzero(family == i)
            members = self.families[name]
            votes = np.zeros((len(rows), len(members)))
            for j, (a, b) in enumerate(self.pairs):
                if a in members and b in members:
                    m = margins[rows, len(names) + j]
                    vote = np.sign(m) + np.tanh(m) / len(members) ** 2
                    votes[:, members.index(a)] += vote
                    votes[:, members.index(b)] -= vote
            if len(members) > 1:
                score[rows] *= 1 / (1 + np.exp(-2 * votes.max(axis=1, initial=0) / (len(members) - 1)))
            out[rows] = np.array(members, object)[votes.argmax(axis=1)]
        return out.tolist(), score


def machines(languages: list[str]) -> tuple[dict[str, list[str]], list[tuple[str, str]]]:
    """The languages of each family, and every two languages of one family."""
    families = defaultdict(list)
    for language in sorted(languages):
        families[family_of(language)].append(language)
    return dict(families), [p for members in families.values() for p in combinations(members, 2)]


def train(samples: list[tuple[list[str], str]], rounds: int = 150, decay: float = 1e-5) -> LanguageModel:
    """Fit all machines to texts, given as slices, with their languages. Short snippets are learned too."""
    texts, labels = [], []
    for slices, language in samples:
        whole = "".join(slices).encode()
        middle = len(whole) // 2
        texts += [whole, whole[middle : middle + 60], whole[:25]]
        labels += [language] * 3
    languages = sorted(set(labels))
    x = np.stack([np.bincount(runs(np.frombuffer(t, np.uint8)), minlength=BINS) / max(1, len(t)) for t in texts] or [np.zeros(BINS)])
    x = x.astype(np.float32) * 30
    labels = np.array(labels or [""])
    families, pairs = machines(languages)
    weights, bias = np.zeros((BINS, len(families) + len(pairs)), np.float32), np.zeros(len(families) + len(pairs))
    for i, members in enumerate(families.values()):
        weights[:, i], bias[i] = _separate(x, np.where(np.isin(labels, members), 1, -1), rounds, decay)
    for i, pair in enumerate(pairs, len(families)):
        of = np.isin(labels, pair)
        weights[:, i], bias[i] = _separate(x[of], np.where(labels[of] == pair[0], 1, -1), rounds, decay)
    return LanguageModel(languages, weights * 30, bias)


def _separate(x: np.ndarray, y: np.ndarray, rounds: int, decay: float) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, both sides weighing the same."""
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    if (y == y[0]).all():
        return w, float(y[0])
    weight = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
    rate = 0.5 / float((weight * ((x * x).sum(axis=1) + 1)).sum() + decay)
    ahead_w, ahead_b, before_w, before_b = w, b, w, b
    for k in range(rounds):
        gap = np.maximum(0, 1 - y * (x @ ahead_w + ahead_b)) * y * weight
        w = ahead_w + rate * (2 * (gap.astype(np.float32) @ x) - decay * ahead_w)
        b = ahead_b + rate * 2 * gap.sum()
        ahead_w, ahead_b = w + k / (k + 3) * (w - before_w), b + k / (k + 3) * (b - before_b)
        before_w, before_b = w, b
    return w, float(b)


def fit_languages(docs: DataFrame, rows_per_language: int = 400) -> LanguageModel:
    """Train on at most rows_per_language documents (doc_id, text, lang) of each language.

    Held-out documents (see `samples.held_out`), NULL languages and empty texts are left out.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    return train(labelled_slices(docs, labels, rows_per_language))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict every text's language: doc_id, held_out, lang_pred, score (0 to 1).

    lang_pred is `und` with score 0 for a NULL text, one without any letter, and all texts if the
    model has seen no language. Every input row gives one row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                text = piece.column("text")
                lettered = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False).to_numpy(zero_copy_only=False)
                if model.languages:
                    names, scores = model.predict(*text_bytes(text))
                else:
                    names, scores, lettered = [UNKNOWN] * len(text), np.zeros(len(text)), np.zeros(len(text), bool)
                names = [n if ok else UNKNOWN for n, ok in zip(names, lettered, strict=True)]
                columns = {"lang_pred": pa.array(names, pa.string()), "score": pa.array(np.where(lettered, scores, 0.0))}
                yield pa.record_batch({"doc_id": piece.column("doc_id")} | columns)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
