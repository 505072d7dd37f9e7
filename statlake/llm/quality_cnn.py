"""Quality of texts from a small convolutional network over their bytes, in numpy.

A text's UTF-8 is cut into overlapping chunks that cover all of it. Learned filters slide over the
byte embeddings of a chunk; the largest response of each filter describes the chunk, and a hidden
layer turns that into a score. The mean score of the chunks gives the text's probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.llm.samples import held_out, labelled_slices
from statlake.llm.storage import return_memory
from statlake.llm.words import pieces, text_bytes

CHUNK = 512
STEP = 448
WIDTH = 6
EMBEDDED = 8
FILTERS = 32
HIDDEN = 16


class ByteCnn:
    """Weights of the network, and its scores for chunks and texts."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        shapes = [(256, EMBEDDED), (WIDTH * EMBEDDED, FILTERS), (FILTERS + 1, HIDDEN), (HIDDEN,), (HIDDEN,), ()]
        scale = [0.5, 0.2, 0.25, 0.0, 0.3, 0.0]
        self.weights = [np.asarray(rng.standard_normal(s) * k, np.float32) for s, k in zip(shapes, scale, strict=True)]

    def respond(self, chunks: np.ndarray) -> np.ndarray:
        """Response of each filter at each place: chunks x places x filters."""
        bytes_, filters = self.weights[:2]
        flat = bytes_[chunks].reshape(len(chunks), -1)
        windows = np.lib.stride_tricks.sliding_window_view(flat, WIDTH * EMBEDDED, axis=1)[:, ::EMBEDDED]
        return (windows.reshape(-1, WIDTH * EMBEDDED) @ filters).reshape(len(chunks), -1, FILTERS)

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        """A score for each chunk from its largest filter responses and its length."""
        _, _, mixed, bias, out, offset = self.weights
        pooled = np.column_stack([self.respond(chunks).max(axis=1), _filled(chunks)])
        return np.maximum(pooled @ mixed + bias, 0) @ out + offset

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of text."""
        chunks, row = cut(data, offsets)
        logits = np.concatenate([self.logits(chunks[i : i + 32]) for i in range(0, len(chunks), 32)] or [[]])
        mean = np.bincount(row, logits, len(offsets) - 1) / np.maximum(np.bincount(row, minlength=len(offsets) - 1), 1)
        return 1 / (1 + np.exp(-np.clip(mean, -30, 30)))


def _filled(chunks: np.ndarray) -> np.ndarray:
    """1 for an empty chunk, falling with its length: short texts cannot rouse every filter."""
    return np.exp(-np.count_nonzero(chunks, axis=1) / 64).astype(np.float32)


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks over each whole row, and each chunk's row. Short rows end in zeros."""
    size = np.diff(offsets)
    count = np.maximum(1, -(-(size - CHUNK) // STEP) + 1)
    row = np.repeat(np.arange(len(size)), count)
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(place * STEP, np.maximum(size[row] - CHUNK, 0))
    at = start[:, None] + np.arange(CHUNK)
    inside = at < size[row][:, None]
    padded = data if len(data) else np.zeros(1, np.uint8)
    return np.where(inside, padded[np.where(inside, at + offsets[:-1][row][:, None], 0)], 0).astype(np.uint8), row


def train(samples: list[tuple[list[str], int]], passes: int = 6, batch: int = 32, rate: float = 0.004) -> ByteCnn:
    """Fit the network to texts, given as slices, with label 0 or 1. Both labels weigh the same.

    Every other text also gives a snippet of 10 to 120 characters, as most labelled texts are long.
    """
    net = ByteCnn()
    samples = samples + [([s[-1][-(10 + 7 * i % 111) :]], y) for i, (s, y) in enumerate(samples[::2])]
    ones = sum(y for _, y in samples)
    if not 0 < ones < len(samples):  # nothing to tell apart: every text gets the one label, or 0.5
        net.weights = [np.zeros_like(w) for w in net.weights]
        net.weights[5] += 6 * ((ones > 0) - (ones < len(samples)))
        return net
    texts = [cut(*text_bytes(pa.array(s, pa.string())))[0] for s, _ in samples]
    labels = np.array([y for _, y in samples], np.float32)
    weight = np.where(labels == 1, len(samples) / ones, len(samples) / (len(samples) - ones)) / 2
    first, second = ([np.zeros_like(w) for w in net.weights] for _ in range(2))
    rng = np.random.default_rng(3)
    steps = passes * -(-len(samples) // batch)
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(samples))
        for low in range(0, len(order), batch):
            rows = order[low : low + batch]
            grads = _gradients(net, [texts[i] for i in rows], labels[rows], weight[rows])
            step += 1
            now = rate * (1 - step / (steps + 1))
            for w, g, m, v in zip(net.weights, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def _gradients(net: ByteCnn, texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    bytes_, filters, mixed, bias, out, _ = net.weights
    chunks = np.concatenate(texts)
    count = np.array([len(t) for t in texts])
    row = np.repeat(np.arange(len(texts)), count)
    responses = net.respond(chunks)
    best = responses.argmax(axis=1)
    pooled = np.column_stack([np.take_along_axis(responses, best[:, None], axis=1)[:, 0], _filled(chunks)])
    hidden = np.maximum(pooled @ mixed + bias, 0)
    mean = np.bincount(row, hidden @ out + net.weights[5]) / count
    error = (1 / (1 + np.exp(-np.clip(mean, -30, 30))) - labels) * weight / len(texts)
    up = (error / count)[row].astype(np.float32)
    to_hidden = up[:, None] * out * (hidden > 0)
    to_pooled = to_hidden @ mixed[:FILTERS].T
    # Only the window with the largest response of a filter has a gradient.
    read = chunks[np.arange(len(chunks))[:, None, None], best[:, :, None] + np.arange(WIDTH)]
    windows = bytes_[read].reshape(len(chunks), FILTERS, -1)
    to_filters = np.einsum("cfw,cf->wf", windows, to_pooled)
    to_windows = to_pooled[:, :, None] * filters.T
    to_bytes = np.zeros_like(bytes_)
    np.add.at(to_bytes, read.ravel(), to_windows.reshape(-1, EMBEDDED))
    return [to_bytes, to_filters, pooled.T @ to_hidden, to_hidden.sum(axis=0), up @ hidden, np.float32(up.sum())]


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = 1500) -> ByteCnn:
    """Train on at most rows_per_label documents of either quality; `labels` has doc_id and quality (0 or 1).

    Held-out documents (see `samples.held_out`), NULL labels and empty texts are left out.
    """
    marks = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label IN (0, 1)")
    return train(labelled_slices(docs, marks, rows_per_label))


def quality(net: ByteCnn, text: str | Column = "text") -> Column:
    """The probability that a text has label 1, as a column. NULL counts as empty."""

    @F.pandas_udf("double")
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            batch = pa.record_batch({"text": pa.array(column, pa.large_string(), from_pandas=True)})
            yield pd.Series(np.concatenate([net.score(*text_bytes(p.column(0))) for p in pieces(batch)] or [np.zeros(0)]))
        return_memory()

    return score(F.col(text).cast("string") if isinstance(text, str) else text)


def score_documents(docs: DataFrame, net: ByteCnn) -> DataFrame:
    """Score every text whole: doc_id, held_out, score (0 to 1), predicted (1 if score >= 0.5, else 0).

    Every input row gives one row, repeated or not. NULL and empty texts get the score of an empty
    text. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                scores = net.score(*text_bytes(piece.column("text")))
                yield pa.record_batch({"doc_id": piece.column("doc_id"), "score": pa.array(scores, pa.float64())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
