"""Writing tables: whole-table overwrite, partitioned layout, format fallback, catalog publish.

Every write replaces the target's rows and schema, so a rerun or a retry after a failure
rebuilds the same table. Partitioned writes first rebalance on the partition columns: each
output partition gets few files, while adaptive execution still splits a heavy partition
across several tasks instead of sending a whole season to one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statlake.session import join_path, path_exists

DELTA = "delta"
PARQUET = "parquet"


# Errors of a format that is not installed, and of Delta in a session without its settings.
_UNUSABLE = (
    "DATA_SOURCE_NOT_FOUND",
    "Failed to find the data source",
    "DELTA_CONFIGURE_SPARK_SESSION_WITH_EXTENSION_AND_CATALOG",
)


def _unusable_format(err: Exception) -> bool:
    return any(text in str(err) for text in _UNUSABLE)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = PARQUET,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
) -> str:
    """Overwrite ``path`` with ``df`` and return the format written.

    ``fmt="auto"`` writes Delta when that format is usable, else Parquet, to the same
    path. Only an unusable format triggers the fallback; any other error propagates.
    """
    if fmt == "auto":
        try:
            return write_table(df, path, DELTA, partition_by, rebalance)
        except Exception as err:
            if not _unusable_format(err):
                raise
            return write_table(df, path, PARQUET, partition_by, rebalance)
    out = df
    if partition_by and rebalance:
        out = df.hint("rebalance", *partition_by)
    writer = (
        out.write.format(fmt)
        .mode("overwrite")
        .option("overwriteSchema", "true")
        .option("partitionOverwriteMode", "static")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return fmt


def table_format(spark: SparkSession, path: str) -> str:
    """The format of a written table: Delta if the folder holds a Delta log, else Parquet."""
    return DELTA if path_exists(spark, join_path(path, "_delta_log")) else PARQUET


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], rebalance: bool = True, fmt: str = "auto") -> str:
    """Replace only the partitions present in ``df``; other partitions stay untouched.

    ``fmt="auto"`` merges in the format the table already has and returns it. Parquet files are never
    put into a Delta table, whose log would not know them.
    """
    found = table_format(df.sparkSession, path)
    if fmt == "auto":
        fmt = found
    elif fmt == PARQUET and found == DELTA:
        raise ValueError(f"{path} is a Delta table; merging {fmt} files into it would damage it")
    out = df.hint("rebalance", *partition_by) if rebalance else df
    (
        out.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )
    return fmt


def read_back(spark: SparkSession, path: str, schema: StructType, fmt: str = PARQUET) -> DataFrame:
    """Read a written table with its declared schema and original column order.

    A partitioned layout moves partition columns last and loses their types; the explicit
    schema restores both, and also reads an empty table that has no files to infer from.
    """
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())


def publish(spark: SparkSession, df: DataFrame, name: str, fmt: str = PARQUET, partition_by: Sequence[str] = ()) -> None:
    """Create or replace catalog table ``name`` (``db.table``) from ``df``, schema included.

    Rows go to a new folder in the warehouse, and the table then points there. Readers of the
    earlier version keep its files, and files left by an older catalog are never in the way.
    """
    db, table = name.split(".")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    folder = join_path(spark.conf.get("spark.sql.warehouse.dir"), f"{db}-{table}-{uuid.uuid4().hex[:12]}")
    writer = df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true").option("path", folder)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
