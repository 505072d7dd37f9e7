"""Compress vectors to one code per part, by codebooks fitted in whole numbers.

Components become whole numbers. Each vector is cut into parts, and every part is replaced by the
number of its codebook's nearest entry. Components take few distinct values, so a batch keeps a
dictionary of values for each dimension and tabulates their squared differences to all entries
once; the distances of a part are then looked up by dictionary code and added.

All sums are exact, so the result does not depend on how rows are dealt to tasks. Each round sends
only sums per part and entry to the driver, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger components count as this much, which keeps sums of squares within 64 bits.
LARGEST = float(1 << 18)


def whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    """One row of floor(scale * x) per vector; all have the same length."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(np.clip(values, -LARGEST, LARGEST) * scale).astype(np.int64).reshape(len(column), -1)


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; `books` is part x entry x position."""
    parts, entries, width = books.shape
    codes = np.empty((len(vectors), parts), np.int64)
    errors = np.empty_like(codes)
    for part in range(parts):
        apart = np.zeros((len(vectors), entries), np.int64)
        for k in range(width):
            values, code = np.unique(vectors[:, part * width + k], return_inverse=True)
            apart += ((values[:, None] - books[part, :, k]) ** 2)[code]
        codes[:, part] = apart.argmin(axis=1)
        errors[:, part] = apart[np.arange(len(vectors)), codes[:, part]]
    return codes, errors


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> DataFrame:
    """Codes of vectors (vec_id long, embedding array, label), with the errors they make.

    Codebooks start as the parts of the vectors with the smallest ids, and each round replaces an
    entry by the mean of the parts nearest to it, rounded down. Ties go to the lower entry; entries
    without parts stay.

    Returns vec_id, code (two hex digits a part), error (squared distance to the entries), label_error
    (error of all vectors with the label; NULL is one label) and codebooks_sha256. Vectors that are
    NULL or hold a NULL, NaN or infinite component are left out, as are those without an id and those
    that have another length than the first or cannot be cut into equal parts. Repeated rows count
    each time. Components beyond 2 ** 18 count as that.
    """
    usable = F.expr("vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label"
    ).where(F.coalesce(usable, F.lit(False)) & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    shape = rows.orderBy("vec_id", "embedding").select(F.size("embedding")).first()
    rows = rows.where(F.size("embedding") == (shape[0] if shape else 0))
    first = [r.embedding for r in rows.orderBy("vec_id", "embedding").limit(entries).collect()]
    start = whole_numbers(pa.array(first, pa.list_(pa.float64())), scale) if first else np.zeros((1, parts), np.int64)
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = _moved(rows, books, scale)
    fitted, digest = books, sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = nearest(whole_numbers(batch.column("embedding"), scale), fitted)
            texts = [bytes(c).hex() for c in codes.astype(np.uint8)]
            own = {c: batch.column(c) for c in ("vec_id", "label")}
            yield pa.record_batch(own | {"code": pa.array(texts, pa.string()), "error": pa.array(errors.sum(axis=1))})

    kind = vectors.schema["label"].dataType.simpleString()
    coded = rows.mapInArrow(encode, f"vec_id long, label {kind}, code string, error long")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def _moved(rows: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks after one round: every entry in the middle of the parts nearest to it."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            values = whole_numbers(batch.column("embedding"), scale)
            at = nearest(values, books)[0] + np.arange(parts) * entries
            np.add.at(sums[:, :width], at.ravel(), values.reshape(-1, width))
            sums[:, width] += np.bincount(at.ravel(), minlength=len(sums))
        used = np.flatnonzero(sums[:, width])
        yield pa.record_batch({"entry": pa.array(used), "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    total = [F.sum(F.col("sums")[k]).alias(str(k)) for k in range(width + 1)]
    found = rows.select("embedding").mapInArrow(add_up, "entry long, sums array<long>").groupBy("entry").agg(*total).collect()
    moved = books.reshape(-1, width).copy()
    for entry, *sums, count in found:
        moved[entry] = [s // count for s in sums]
    return moved.reshape(books.shape)
