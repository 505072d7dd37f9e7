"""Reading stored tables: Parquet folders by name, and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statlake.session import join_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(join_path(root, f"{name}.parquet"))


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog or as a temporary view."""
    return spark.table(name)
