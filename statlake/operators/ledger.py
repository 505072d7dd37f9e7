"""The cost ledger as exported: restatements, re-deliveries and late lines.

An export line is identified by ``line_id``. The same line can arrive again with a later
``exported_at`` and a corrected amount (a restatement), or again unchanged (a re-delivery:
rows equal in ``line_id`` and ``exported_at`` are copies). The *current ledger* keeps, per
line, the row with the greatest ``exported_at``.

Both operators here shuffle once, on ``line_id``. Line ids are fine-grained keys (a line has a
handful of versions at most), so no partition becomes hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.columns import month_start, utc_date, utc_day_start


def current_ledger(lines: DataFrame) -> DataFrame:
    """Per line_id, the row with the greatest exported_at, all columns as landed.

    Planned as a top-1-per-group window: Spark applies a partial group limit before the
    shuffle, so superseded versions are mostly dropped on the map side.
    """
    w = Window.partitionBy("line_id").orderBy(F.col("exported_at").desc())
    return lines.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def known_at(lines: DataFrame, before: Column) -> DataFrame:
    """The current ledger as it was known before an instant: later exports are ignored."""
    return current_ledger(lines.where(F.col("exported_at") < before))


def line_history(lines: DataFrame) -> DataFrame:
    """One row per distinct (line_id, exported_at) version, with its place in the line's history.

    Adds ``next_at`` (the next version's export instant, NULL for the latest), ``first_at``
    (the line's first export), ``versions`` and ``is_current``. Copies are removed after a single
    hash exchange on line_id, which the window then reuses.
    """
    versions = lines.repartition("line_id").dropDuplicates(["line_id", "exported_at"])
    by_line = Window.partitionBy("line_id")
    ordered = by_line.orderBy("exported_at")
    return (
        versions.withColumn("next_at", F.lead("exported_at").over(ordered))
        .withColumn("first_at", F.min("exported_at").over(by_line))
        .withColumn("versions", F.count(F.lit(1)).over(by_line))
        .withColumn("is_current", F.col("next_at").isNull())
    )


def arrived_after(first_at: str | Column, usage_date: str | Column, lag_days: int) -> Column:
    """True when an export instant is after the end (UTC) of ``usage_date + lag_days`` days."""
    first = F.col(first_at) if isinstance(first_at, str) else first_at
    day = F.col(usage_date) if isinstance(usage_date, str) else usage_date
    return first >= utc_day_start(F.date_add(day, lag_days + 1))


def late_lines(lines: DataFrame, lag_days: int = 30) -> DataFrame:
    """Lines first exported more than ``lag_days`` after their usage date.

    Columns come from the line's latest version; ``days_late`` counts whole days from the usage
    date to the UTC date of the first export.
    """
    hist = line_history(lines)
    return hist.where(F.col("is_current") & arrived_after("first_at", "date", lag_days)).select(
        "line_id",
        "date",
        "service",
        "usage_type",
        "App",
        "amount",
        F.col("first_at").alias("first_exported_at"),
        F.datediff(utc_date("first_at"), F.col("date")).cast("int").alias("days_late"),
    )


def month_close(month: str | Column, close_day: int = 6) -> Column:
    """The instant books close for a usage month: the start (UTC) of day ``close_day`` of the next month."""
    m = F.col(month) if isinstance(month, str) else month
    return utc_day_start(F.date_add(F.add_months(m, 1), close_day - 1))


def month_close_restatements(lines: DataFrame, close_day: int = 6) -> DataFrame:
    """Per usage month: spend known at month close, spend now, late and restated lines.

    A version counts at close when it was exported before the close and no later version was;
    the window's ``next_at`` makes that a row-wise test, so no per-month re-scan is needed.
    """
    hist = line_history(lines).withColumn("month", month_start("date"))
    close = month_close("month", close_day)
    known_at_close = (F.col("exported_at") < close) & (
        F.col("next_at").isNull() | (F.col("next_at") >= close)
    )
    cur = F.col("is_current")
    zero = F.lit(0).cast("decimal(18,2)")
    agg = hist.groupBy("month").agg(
        F.sum(F.when(known_at_close, F.col("amount")).otherwise(zero)).alias("closed_spend"),
        F.sum(F.when(cur, F.col("amount")).otherwise(zero)).alias("final_spend"),
        F.count_if(cur & (F.col("first_at") >= close)).alias("late_lines"),
        F.count_if(cur & (F.col("versions") >= 2)).alias("restated_lines"),
    )
    return agg.select(
        "month",
        "closed_spend",
        "final_spend",
        (F.col("final_spend") - F.col("closed_spend")).cast("decimal(28,2)").alias("delta"),
        "late_lines",
        "restated_lines",
    )
