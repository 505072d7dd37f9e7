"""Near-duplicate embeddings: random-hyperplane hashing, exact cosine checks and components.

Each vector gets several hashes of `bits` signs, one per table, from random hyperplanes. Vectors at
the threshold share a given table's hash with probability (1 - angle / pi) ** bits; the number of
tables follows from that, so that such a pair is missed by all tables once in `1 / miss` cases, and
closer pairs more rarely still. Vectors with the same label and hash are compared by exact cosine
in double precision. A pair counts in the first table where the two meet, so the link counts add
up without a list of pairs. For the components, each cell passes on only a star per connected part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.llm.blocks import cells, deal_pairs
from statlake.llm.components import connected_components
from statlake.llm.storage import stored

BLOCK_ROWS = 512


def tables_needed(threshold: float, bits: int, miss: float) -> int:
    """How many tables miss a pair at the threshold with a probability of at most `miss`."""
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(miss) / math.log(1 - meet))


def _unit(column: pa.Array) -> np.ndarray:
    """The unit vectors of rows of equal length."""
    vectors = np.array(column.to_pylist(), np.float64).reshape(len(column), -1)
    largest = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    vectors = vectors / np.where(largest > 0, largest, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, bits: int = 8, miss: float = 1e-4, seed: int = 7
) -> DataFrame:
    """Link vectors (vec_id long, embedding array, label int) of one label with cosine >= threshold.

    Returns a row per input row: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable by links, itself included) and kept (vec_id = component_id).
    Vectors with a NULL label or id, and those that are NULL, empty, zero or hold a NULL, NaN or
    infinite component, link with nothing. So do vectors of different lengths with each other.
    Repeated rows are vectors of their own that link with each other, and rows with one vec_id get
    the sum of their links. Other columns are ignored.
    """
    tables = tables_needed(threshold, bits, miss)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column("embedding")], np.int64)
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                planes = np.random.default_rng(seed).standard_normal((size, tables * bits))
                signs = (_unit(part.column("embedding")) @ planes > 0).reshape(-1, tables, bits)
                hashes = (signs @ (1 << np.arange(bits))).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(hashes) + 1, dtype=np.int32) * tables), pa.array(hashes.ravel())
                )
                columns = {c: part.column(c) for c in ("vec_id", "row", "embedding", "label")}
                yield pa.record_batch(columns | {"size": pa.array([size] * len(hashes), pa.int32()), "hashes": lists})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches, ["label", "size", "table", "hash", "block_a", "block_b"]):
            if cell.num_rows < 2:
                continue
            unit = _unit(cell.column("embedding"))
            hashes = np.array(cell.column("hashes").to_pylist(), np.int32)
            linked = unit @ unit.T >= threshold
            np.fill_diagonal(linked, False)
            if cell.column("block_a")[0] != cell.column("block_b")[0]:
                own = cell.column("own_block").to_numpy()
                linked &= own[:, None] != own
            for table in range(cell.column("table")[0].as_py()):  # linked there already
                linked &= hashes[:, table, None] != hashes[:, table]
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            linked, ids = linked[np.ix_(some, some)], cell.column("vec_id").to_numpy()[some]
            yield pa.record_batch(
                {
                    "vec_id": pa.array(ids),
                    "links": pa.array(linked.sum(axis=1)),
                    "centre": pa.array(_centres(linked, ids)),
                }
            )

    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        F.col("label").cast("long").alias("label"),
    )
    usable = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    signed = rows.where(F.coalesce(usable, F.lit(False))).withColumn("row", F.monotonically_increasing_id())
    stored_type = "array<float>" if "float" in dict(vectors.dtypes)["embedding"] else "array<double>"
    signed = signed.withColumn("embedding", F.col("embedding").cast(stored_type))
    schema = f"vec_id long, row long, embedding {stored_type}, label long, size int, hashes array<int>"
    filed = stored(signed.mapInArrow(sign, schema), "signed").select("*", F.posexplode("hashes").alias("table", "hash"))
    keys = ["label", "size", "table", "hash"]
    groups = filed.groupBy(*keys).agg(F.count("*").alias("group_rows")).where("group_rows > 1")
    links = stored(
        deal_pairs(filed, keys, groups, "row", BLOCK_ROWS).mapInArrow(compare, "vec_id long, links long, centre long"),
        "vector-links",
    )
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    found = connected_components(links.select(F.col("vec_id").alias("a"), F.col("centre").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(found.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
        )
    )


def _centres(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id that it reaches within the cell."""
    least = ids.copy()
    while True:
        lower = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
        if (lower == least).all():
            return least
        least = lower
