"""Cut a job into steps whose results lie in the shared work folder, so no lost executor undoes them."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame

from statlake.session import scratch_path


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a new folder under the shared work folder and read them back."""
    spark = rows.sparkSession
    path = scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def return_memory() -> None:
    """Give a Python worker's free memory back to the system: Spark keeps workers while later stages run."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):  # glibc only
        libc.malloc_trim(0)


def returning_memory(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Let a function for mapInArrow give its worker's free memory back after its last batch."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        return_memory()

    return run
