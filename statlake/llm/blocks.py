"""Compare the rows of a group with each other, with large groups dealt over many tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_pairs(rows: DataFrame, keys: Sequence[str], sizes: DataFrame, member: str, block_rows: int) -> DataFrame:
    """Bring every two rows of a group together in one cell of at most about 2 * block_rows rows.

    `sizes` has the keys and `group_rows`, for the groups to compare; other groups are left out. A
    group of n rows is cut into n / block_rows blocks and gets a cell for each two blocks, so each
    row is sent once for a small group and n / block_rows times for a large one. Adds `own_block`,
    `block_a` and `block_b`; rows come partitioned and sorted by keys and cell. In a cell with
    block_a < block_b only pairs of rows from different blocks are new.
    """
    blocks = F.ceil(F.col("group_rows") / F.lit(block_rows)).cast("int")
    cells = (
        rows.join(sizes, list(keys))
        .withColumn("blocks", blocks)
        .withColumn("own_block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("block_a", F.least("own_block", "other"))
        .withColumn("block_b", F.greatest("own_block", "other"))
        .drop("other", "blocks", "group_rows")
    )
    cell = [*keys, "block_a", "block_b"]
    return cells.repartition(*cell).sortWithinPartitions(*cell)


def cells(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal keys in sorted batches, each as one table. Keys are integers."""
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        new[0] = last is not None and tuple(int(c[0]) for c in columns) != last
        last = tuple(int(c[-1]) for c in columns)
        low = 0
        for high in np.flatnonzero(new).tolist():
            held.append(batch.slice(low, high - low))
            yield pa.Table.from_batches(held)
            held, low = [], high
        held.append(batch.slice(low))
    if held:
        yield pa.Table.from_batches(held)
