"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = 512
SLICES = 8


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_slices(docs: DataFrame, labels: DataFrame, rows_per_label: int) -> list[tuple[list[str], object]]:
    """Text slices and label of at most rows_per_label documents for each label that are not held out.

    `labels` has doc_id and label. The documents are those with the smallest id hashes, so the
    sample spreads over all sources and stays the same from run to run. A document gives up to 8
    slices of 512 characters spread evenly over its whole text; that bounds what is collected.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), "label")
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out())
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= rows_per_label)
        .drop("place")
    )
    slices = F.expr(
        f"transform(sequence(0, count - 1), i -> substring(text,"
        f" cast(1 + i * greatest(0, length(text) - {SLICE}) / greatest(1, count - 1) AS int), {SLICE}))"
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        "length(text) > 0"
    )
    count = F.expr(f"cast(least({SLICES}, ceil(length(text) / {SLICE})) AS int)")
    # At most rows_per_label rows for each label are broadcast.
    rows = texts.join(F.broadcast(chosen), "doc_id").withColumn("count", count).select("doc_id", slices.alias("s"), "label")
    return [(r.s, r.label) for r in sorted(rows.collect(), key=lambda r: (r.doc_id, str(r.label), r.s))]
