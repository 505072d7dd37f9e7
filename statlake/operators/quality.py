"""Data-quality gate and reports for landed tables.

The gate only drops rows with a NULL required column: an empty or blank string is not NULL,
duplicates are kept, and out-of-range years are counted but kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.columns import all_present, out_of_range
from statlake.specs import YEAR_HIGH, YEAR_LOW, TableSpec

DQ_COLUMNS = ["table_name", "total", "dropped", "out_of_range", "passed"]


def required_present(df: DataFrame, keys: Sequence[str]) -> Column:
    """True when every required column the frame has is non-NULL; absent columns are skipped."""
    return all_present([k for k in keys if k in df.columns])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose required columns are all non-NULL (NaN is a value, not NULL)."""
    return df.where(required_present(df, keys))


def year_flag(df: DataFrame) -> Column:
    """Out-of-range season flag, NULL for tables without a yearID column."""
    if "yearID" not in df.columns:
        return F.lit(None).cast("boolean")
    return out_of_range("yearID", YEAR_LOW, YEAR_HIGH)


def dq_counts(df: DataFrame, spec: TableSpec) -> list[Column]:
    """Aggregate expressions for total, dropped and out-of-range-among-kept rows."""
    keep = required_present(df, spec.required)
    if spec.has_year and "yearID" in df.columns:
        oor = F.count_if(keep & year_flag(df))
    else:
        oor = F.lit(None).cast("long")
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(~keep).alias("dropped"),
        oor.alias("out_of_range"),
    ]


def dq_report(df: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """One row of gate counts for a table, from a single aggregation pass."""
    return df.agg(*dq_counts(df, spec)).select(
        F.lit(table_name or spec.name).alias("table_name"),
        "total",
        "dropped",
        "out_of_range",
        (F.col("total") - F.col("dropped")).alias("passed"),
    )


def missing_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Comma-joined names of the required columns that are NULL, in declared order."""
    return F.concat_ws(",", *[F.when(F.col(k).isNull(), F.lit(k)) for k in keys if k in df.columns])


def quarantine(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows the gate drops, in full, with the table name and which required columns were NULL."""
    return (
        df.where(~required_present(df, spec.required))
        .withColumn("missing", missing_keys(df, spec.required))
        .withColumn("table_name", F.lit(spec.name))
    )


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per (table_name, missing)."""
    return quarantined.groupBy("table_name", "missing").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_rows(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """One row: rows, distinct rows (NULL equals NULL), repeated rows, and keys held by 2+ rows.

    Whole rows are grouped first, then their keys. Repeats collapse in the map-side partial
    aggregation, so a heavily repeated row or key is not a hot reducer.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    by_key = distinct_rows.groupBy(*key).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_k"))
    zero = F.lit(0).cast("long")
    return by_key.agg(
        F.coalesce(F.sum("_n"), zero).alias("rows"),
        F.coalesce(F.sum("_k"), zero).alias("distinct_rows"),
        F.count_if(all_present(key) & (F.col("_k") > 1)).alias("dup_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "dup_keys",
    )


def orphan_keys(
    referencing: DataFrame, ref_col: str, target: DataFrame, target_col: str, name: str
) -> DataFrame:
    """One row: referencing rows whose value is absent from the target, and their distinct values.

    References are pre-aggregated to (value, rows) before the anti-join, so the join shuffles
    one row per distinct value instead of every referencing row.
    """
    refs = (
        referencing.where(F.col(ref_col).isNotNull())
        .groupBy(F.col(ref_col).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    targets = target.where(F.col(target_col).isNotNull()).select(F.col(target_col).alias("_v")).distinct()
    orphans = refs.join(targets, "_v", "left_anti")
    return orphans.agg(
        F.lit(name).alias("reference"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"),
    )


def out_of_range_years(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Flagged seasons among kept rows: one row per (table_name, yearID) with its row count."""
    kept = drop_null_keys(df, spec.required)
    return (
        kept.where(year_flag(kept))
        .groupBy("yearID")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.name).alias("table_name"), "yearID", "rows")
    )


def efficiency_checks(result: DataFrame, batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Three checks of an ungated efficiency table against its inputs.

    row_count: result rows minus distinct batting team-years (NULL equal to NULL).
    unpaid_kept: batting team-years without any non-NULL matching salary that are missing from
    the result or carry a payroll. ba_range: rows with BA outside [0, 1].

    The three tables are stacked and grouped once by team-year.
    """
    keys = ["teamID", "yearID"]
    played = batting.select(*keys, F.lit(True).alias("played"))
    paid = salaries.where(all_present([*keys, "salary"])).select(*keys, F.lit(True).alias("paid"))
    found = result.select(*keys, F.lit(True).alias("found"), "total_payroll", "BA")
    team_years = (
        played.unionByName(paid, allowMissingColumns=True)
        .unionByName(found, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            (F.count("played") > 0).alias("played"),
            (F.count("paid") > 0).alias("paid"),
            F.count("found").alias("found"),
            F.count("total_payroll").alias("payrolls"),
            F.count_if(~F.col("BA").between(0.0, 1.0)).alias("bad_ba"),
        )
    )
    unpaid = F.col("played") & ~F.col("paid")
    details = {
        "row_count": F.sum("found") - F.count_if("played"),
        "unpaid_kept": F.sum(F.when(unpaid, F.when(F.col("found") == 0, 1).otherwise(F.col("payrolls")))),
        "ba_range": F.sum("bad_ba"),
    }
    checks = [
        F.struct(F.lit(name).alias("check"), F.coalesce(detail, F.lit(0)).cast("long").alias("detail"))
        for name, detail in details.items()
    ]
    return (
        team_years.agg(F.array(*checks).alias("c"))
        .select(F.explode("c").alias("c"))
        .select("c.check", (F.col("c.detail") == 0).alias("passed"), "c.detail")
    )


def delivery_gaps(lines: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Unbroken runs of days on which a table's daily landing brought no data.

    ``lines`` are landed text lines (file_name, line_no, line). Files lie under
    ``landing/baseball/dt=<day>/`` and are named after their table. A table is delivered on a day if
    one of its files has a line after the header that is not empty. The period runs from the
    first to the last day that any file names.
    """
    name = rf"^landing/baseball/dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/(?:.*/)?({'|'.join(tables)})\.csv$"
    days = (
        lines.where(F.col("file_name").rlike(name))
        .groupBy(
            F.regexp_extract("file_name", name, 2).alias("table_name"),
            F.regexp_extract("file_name", name, 1).try_cast("date").alias("day"),
        )
        .agg(F.max(F.coalesce((F.col("line_no") > 1) & (F.col("line") != ""), F.lit(False))).alias("delivered"))
        .where("day IS NOT NULL")
    )
    # The days before and after the period close the runs at its ends, for every table.
    ends = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    ends = ends.select(
        F.explode(F.array(*map(F.lit, tables))).alias("table_name"), F.date_sub("first", 1).alias("a"), F.date_add("last", 1).alias("b")
    ).select("table_name", F.explode(F.array("a", "b")).alias("day"))
    known = days.where("delivered").select("table_name", "day").unionByName(ends)
    before = F.lag("day").over(Window.partitionBy("table_name").orderBy("day"))
    return (
        known.withColumn("before", before)
        .where(F.datediff("day", "before") > 1)
        .select(
            "table_name",
            F.date_add("before", 1).alias("first_day"),
            F.date_sub("day", 1).alias("last_day"),
            (F.datediff("day", "before") - 1).alias("days"),
        )
    )
