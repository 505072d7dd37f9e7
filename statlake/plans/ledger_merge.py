"""Maintain the curated current ledger by merging each day's export.

The ledger is stored as one segment per export day (UTC), which holds the latest version of every
line exported that day. Merging a day adds its segment and touches nothing else, so its cost
follows the day's export and not the ledger. Readers take each line's version with the greatest
exported_at over all segments: new lines are inserted, restated ones replaced, and re-deliveries
change nothing.

A log has one marker file per merged day. All days not yet in it are merged by one job; a segment
written by a run that stopped before logging it is replaced by an identical one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from statlake.functions.columns import utc_date, utc_day_start
from statlake.operators.ledger import current_ledger
from statlake.session import child_names, join_path, path_exists, scratch_path, touch
from statlake.sources.sinks import replace_partitions
from statlake.sources.tables import read_table
from statlake.specs import LEDGER_COLUMNS, LEDGER_SCHEMA

SEGMENT = "export_day"
STORED_SCHEMA = StructType([*LEDGER_SCHEMA.fields, StructField(SEGMENT, DateType())])


def read_current_ledger(spark: SparkSession, table_path: str) -> DataFrame:
    """The curated ledger: one row per line_id, landed columns in order."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return current_ledger(spark.read.schema(STORED_SCHEMA).parquet(table_path).select(*LEDGER_COLUMNS))


def merge_days(exports: DataFrame, table_path: str) -> None:
    """Write the segment of every export day in `exports`, which must hold those days whole."""
    latest = Window.partitionBy(SEGMENT, "line_id").orderBy(F.col("exported_at").desc())
    rows = exports.select(*LEDGER_COLUMNS).withColumn(SEGMENT, utc_date("exported_at"))
    rows = rows.withColumn("_place", F.row_number().over(latest)).where("_place = 1").drop("_place")
    replace_partitions(rows, table_path, [SEGMENT])


def upsert_ledger(spark: SparkSession, exports: DataFrame, table_path: str, log_path: str) -> DataFrame:
    """Merge every export day that is not yet in the log; return the curated ledger.

    Only the distinct export days are collected.
    """
    day = utc_date("exported_at")
    done = set(child_names(spark, log_path))
    days: list[dt.date] = sorted(r.d for r in exports.select(day.alias("d")).distinct().collect() if r.d)
    days = [d for d in days if d.isoformat() not in done]
    if days:
        # The first bound reaches the Parquet scan.
        merge_days(exports.where((F.col("exported_at") >= utc_day_start(F.lit(days[0]))) & day.isin(days)), table_path)
        for d in days:
            touch(spark, join_path(log_path, d.isoformat()))
    return read_current_ledger(spark, table_path)


def ledger_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The curated ledger after merging cost_lines day by day, written as a table keyed by line_id."""
    work = scratch_path(spark, "ledger_upsert")
    lines = read_table(spark, root, "cost_lines")
    current = upsert_ledger(spark, lines, join_path(work, "segments"), join_path(work, "merged_days"))
    current.write.parquet(join_path(work, "ledger"))
    return spark.read.schema(LEDGER_SCHEMA).parquet(join_path(work, "ledger"))


LEDGER_CURRENT_UPSERT_SQL = """
SELECT line_id, date, service, usage_type, amount, App, Env, Owner, CostCenter, exported_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY exported_at DESC) AS rn FROM cost_lines)
WHERE rn = 1
"""
