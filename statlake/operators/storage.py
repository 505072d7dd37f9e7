"""Object-store inventory reports: lifecycle tiers and storage footprint.

The lifecycle rule is reported, not applied: nothing is moved or deleted. Inventory rows
listed twice are exact copies of one object, so each path counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.functions.columns import month_start, utc_date
from statlake.specs import RAW_LANDING_BUCKET

COOL_DAYS = 30
EXPIRE_DAYS = 90


def objects(inventory: DataFrame) -> DataFrame:
    """One row per path (repeated listings of a path are copies)."""
    return inventory.dropDuplicates(["path"])


def retention_tier(
    inventory: DataFrame,
    as_of: dt.date,
    bucket: str = RAW_LANDING_BUCKET,
    cool: int = COOL_DAYS,
    expire: int = EXPIRE_DAYS,
) -> DataFrame:
    """Label each object of ``bucket`` by whole days of age: standard, infrequent or expired."""
    age = F.datediff(F.lit(as_of), F.col("created"))
    tier = (
        F.when(age < cool, "standard").when(age < expire, "infrequent").otherwise("expired")
    )
    return objects(inventory.where(F.col("bucket") == bucket)).select(
        "path", "size_bytes", "created", age.cast("int").alias("age_days"), tier.alias("tier")
    )


def retention_summary(tiers: DataFrame) -> DataFrame:
    """Objects and bytes per retention tier."""
    return tiers.groupBy("tier").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").cast("long").alias("bytes")
    )


def storage_footprint(inventory: DataFrame) -> DataFrame:
    """Objects, bytes and age range per (bucket, top-level prefix, storage class)."""
    prefix = F.substring_index(F.col("path"), "/", 1)
    return (
        objects(inventory)
        .groupBy("bucket", prefix.alias("prefix"), "storage_class")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("size_bytes").cast("long").alias("bytes"),
            F.min("created").alias("oldest"),
            F.max("created").alias("newest"),
        )
    )


def last_access(inventory: DataFrame, reads: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per object with `last_access`, the later of its creation and its latest read up to `as_of`.

    Reads are cut to the latest per path before they meet the objects, so a path that is read very
    often costs one partial row per task.
    """
    day = utc_date("read_at")
    latest = reads.where(day <= F.lit(as_of)).groupBy("path").agg(F.max(day).alias("read"))
    return objects(inventory).join(latest, "path", "left").withColumn("last_access", F.greatest("created", "read")).drop("read")


def cold_storage_savings(
    inventory: DataFrame, reads: DataFrame, ledger: DataFrame, as_of: dt.date, cold_days: int = COOL_DAYS, rate: float = 0.40
) -> DataFrame:
    """Per bucket: its standard objects, those not accessed for `cold_days`, and what moving them would save.

    Savings are a share of what the ledger pays for standard storage in a month, in proportion to
    bytes, at the given rate. They are NULL when no object has bytes or the ledger has no months.
    """
    standard = last_access(inventory.where(F.col("storage_class") == "STANDARD"), reads, as_of)
    cold = F.datediff(F.lit(as_of), "last_access") >= cold_days
    buckets = standard.groupBy("bucket").agg(
        F.count("*").alias("objects"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.count_if(cold).alias("cold_objects"),
        F.coalesce(F.sum(F.when(cold, F.col("size_bytes"))), F.lit(0)).cast("long").alias("cold_bytes"),
    )
    stored = (F.col("service") == "object-storage") & F.col("usage_type").startswith("stored-bytes:standard")
    # Months are few, and so are their sums.
    months = ledger.groupBy(month_start("date").alias("month")).agg(F.sum(F.when(stored, F.col("amount"))).alias("spend"))
    monthly = months.agg(F.try_divide(F.coalesce(F.sum("spend"), F.lit(0)).cast("double"), F.count("month"))).scalar()
    all_bytes = standard.agg(F.sum("size_bytes")).scalar()
    saved = F.try_divide(monthly * F.lit(rate) * F.col("cold_bytes"), all_bytes)
    return buckets.select("*", saved.alias("monthly_savings"), (saved * 12).alias("annual_savings"))


def landed_files(inventory: DataFrame, bucket: str = RAW_LANDING_BUCKET) -> DataFrame:
    """The bucket's files, each path once; paths that end in a slash only mark folders."""
    return objects(inventory.where((F.col("bucket") == bucket) & ~F.col("path").endswith("/")))


def retention_rule_impact(inventory: DataFrame, reads: DataFrame, cool: int = COOL_DAYS, expire: int = EXPIRE_DAYS) -> DataFrame:
    """Per reader: its reads of raw landed files, and those at an age of slower storage or deletion.

    Reads before a file's creation were of an older object at its path and don't count. Repeated
    rows are one read. Reads are added up per path, reader and day before they meet the files, so a
    path that is read very often costs few rows. NULL is a reader of its own.
    """
    days = reads.select("path", "read_at", "reader").distinct().groupBy("path", "reader", utc_date("read_at").alias("day")).count()
    age = F.datediff("day", "created")
    found = days.join(landed_files(inventory).select("path", "created"), "path").where(age >= 0)
    lost = F.when(age >= expire, F.col("count")).otherwise(0)
    files = found.groupBy("reader", "path").agg(
        F.sum("count").alias("reads"),
        F.sum(F.when((age >= cool) & (age < expire), F.col("count")).otherwise(0)).alias("cool_reads"),
        F.sum(lost).alias("lost_reads"),
    )
    return files.groupBy("reader").agg(
        *[F.sum(c).alias(c) for c in ("reads", "cool_reads", "lost_reads")], F.count_if(F.col("lost_reads") > 0).alias("lost_files")
    )


def unread_landing_files(
    inventory: DataFrame, reads: DataFrame, as_of: dt.date, reader: str = "etl-ingest", expire: int = EXPIRE_DAYS
) -> DataFrame:
    """Raw landed files that `reader` has not read since their creation, with the days until they are deleted."""
    day = utc_date("read_at")
    latest = reads.where((F.col("reader") == reader) & (day <= F.lit(as_of))).groupBy("path").agg(F.max(day).alias("read"))
    files = landed_files(inventory).where(F.col("created") <= F.lit(as_of)).join(latest, "path", "left")
    delete_on = F.date_add("created", expire)
    return files.where(F.col("read").isNull() | (F.col("read") < F.col("created"))).select(
        "path", "size_bytes", "created", delete_on.alias("delete_on"), F.datediff(delete_on, F.lit(as_of)).alias("days_left")
    )
