"""Numbering the rows of a whole table in order, without bringing them to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.session import scratch_path


def number_rows(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add `name`, each row's place (from 1) in the given order over the whole table.

    Rows are dealt to tasks by ranges of the order and written to the shared work folder with the
    range they are in. A row's place is its place in its range plus the rows of the ranges before;
    only one count per range is brought together. Equal rows stay in one range, so the order
    should end with a key that differs.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "ranges")
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    counts = ranged.groupBy("_range").agg(F.count("*").alias("_rows"))
    counts = counts.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    return ranged.join(counts, "_range").select(*rows.columns, place.alias(name))
