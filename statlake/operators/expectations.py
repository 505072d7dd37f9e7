"""Declared data-quality checks.

A check is a line of data: the tables it covers and a condition that failing rows meet. All checks of
a table are evaluated together in one pass, which writes the failing rows; the report counts them
from what was written. A NULL in a column that a condition names does not fail the check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAILURES_SCHEMA = "table_name string, check string, row string"


@dataclass(frozen=True)
class Expectation:
    """A named check of one or more tables.

    `fails` is a SQL condition on a row. With `known`, a pair (table, column), a row fails if the
    column's value is in no row of that other table's column of the same name.
    """

    check: str
    tables: tuple[str, ...]
    fails: str | None = None
    known: tuple[str, str] | None = None


def failing_rows(tables: Mapping[str, DataFrame], checks: Sequence[Expectation]) -> DataFrame:
    """One row per failing row and check: table_name, check and the row as JSON."""
    parts = []
    for name, rows in tables.items():
        own = [c for c in checks if name in c.tables]
        if not own:
            continue
        columns, failed = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}), []
        for i, c in enumerate(own):
            condition = F.expr(c.fails) if c.fails else F.lit(False)
            if c.known:
                table, column = c.known
                values = tables[table].select(F.col(column).alias(f"_known{i}")).where(f"_known{i} IS NOT NULL").distinct()
                rows = rows.join(values, F.col(column) == F.col(f"_known{i}"), "left")
                condition = condition | (F.col(column).isNotNull() & F.col(f"_known{i}").isNull())
            failed.append(F.when(condition, F.lit(c.check)))
        found = rows.select(F.explode(F.array_compact(F.array(*failed))).alias("check"), columns.alias("row"))
        parts.append(found.select(F.lit(name).alias("table_name"), "check", "row"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def expectation_report(tables: Mapping[str, DataFrame], checks: Sequence[Expectation], failures: DataFrame) -> DataFrame:
    """Per table and check: its rows, how many failed, and whether none did."""
    sizes = None
    for name, rows in tables.items():
        own = [F.lit(c.check) for c in checks if name in c.tables]
        if own:
            size = rows.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), F.explode(F.array(*own)).alias("check"), "rows")
            sizes = size if sizes is None else sizes.unionByName(size)
    failed = failures.groupBy("table_name", "check").agg(F.count("*").alias("failed"))
    return sizes.join(failed, ["table_name", "check"], "left").select(
        "table_name", "check", "rows", F.coalesce("failed", F.lit(0)).alias("failed"), F.col("failed").isNull().alias("passed")
    )
