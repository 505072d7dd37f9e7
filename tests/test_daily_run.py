"""One scan of landed lines, the daily run, declared checks, rankings and savings on small built rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from statlake.operators import costs, storage
from statlake.operators.expectations import Expectation, expectation_report, failing_rows
from statlake.operators.ranking import number_rows
from statlake.plans import ingest
from statlake.sources.sinks import replace_partitions
from statlake.specs import BATTING, SALARIES

LINES = "file_name string, line_no int, line string"


def landed(spark, batting=(), salaries=None):
    rows = [("landing/a/Batting.csv", 1, BATTING.header), *(("landing/a/Batting.csv", i + 2, x) for i, x in enumerate(batting))]
    if salaries is not None:
        rows += [("landing/b/Salaries.csv", 1, SALARIES.header), *(("landing/b/Salaries.csv", i + 2, x) for i, x in enumerate(salaries))]
    return spark.createDataFrame([*rows, ("landing/costs/x.csv", 1, "date,amount")], LINES)


def test_landed_lines_are_scanned_once_for_all_tables(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    lines = landed(spark, ["p,2000,1,A,AL,1,4,1,2", ",2000,1,A", "q,2000,1,A"], ["2000,A,AL,p,100"])
    found = ingest.split_tables(spark, lines.mapInArrow(count, LINES))
    assert {spec.name: rows.count() for spec, rows in found} == {"Batting": 3, "Salaries": 1}
    assert seen.value == lines.count()


def test_daily_run_reports_what_it_wrote(spark, tmp_path):
    lines = landed(spark, ["p,2000,1,A,AL,1,4,1,2,0,0,1", ",2000,1,A", "q,2001,1,B,AL,1,0,0,0"], ["2000,A,AL,p,2000000", "2000,,AL,p,5"])
    for _ in range(2):
        got = ingest.run_daily(spark, lines, str(tmp_path / "curated")).collect()
        assert sorted(map(tuple, got)) == [
            ("Batting", "curated", "parquet", 3, 2),
            ("Salaries", "curated", "parquet", 2, 1),
            ("team_efficiency", "analytics", "parquet", None, 2),
        ]
        table = {r.teamID: r for r in spark.table("analytics.team_efficiency").collect()}
        assert (table["A"].total_payroll, table["A"].BA, table["A"].HR_per_Million) == (2000000.0, 0.5, 0.5)
        assert table["B"].total_payroll is None and table["B"].yearID == 2001


def test_daily_run_without_salaries_or_batting(spark, tmp_path):
    got = ingest.run_daily(spark, landed(spark), str(tmp_path / "a")).collect()
    assert sorted((r.table_name, r.landed, r.rows) for r in got) == [("Batting", 0, 0), ("team_efficiency", None, 0)]
    lines = landed(spark, (), ["2000,A,AL,p,1"]).where("file_name NOT LIKE '%Batting.csv'")
    assert [r.table_name for r in ingest.run_daily(spark, lines, str(tmp_path / "b")).collect()] == ["Salaries"]


def test_partitions_are_never_merged_into_a_delta_folder_as_parquet(spark, tmp_path):
    (tmp_path / "t" / "_delta_log").mkdir(parents=True)
    rows = spark.createDataFrame([(1, 2000)], "a int, yearID int")
    with pytest.raises(ValueError, match="Delta"):
        replace_partitions(rows, str(tmp_path / "t"), ["yearID"], fmt="parquet")
    with pytest.raises(Exception, match="(?i)delta"):  # the format is not installed here
        replace_partitions(rows, str(tmp_path / "t"), ["yearID"])
    assert os.listdir(tmp_path / "t") == ["_delta_log"]


def test_declared_checks_keep_failing_rows(spark):
    tables = {
        "a": spark.createDataFrame([(1, 5), (2, None), (3, -1), (None, -2), (3, -1)], "k int, v int"),
        "b": spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int"),
    }
    checks = [Expectation("positive", ("a",), "v < 0"), Expectation("known", ("a", "b"), known=("b", "k")), Expectation("filled", ("b",), "k IS NULL")]
    failures = failing_rows(tables, checks)
    got = {(r.table_name, r.check): (r.rows, r.failed, r.passed) for r in expectation_report(tables, checks, failures).collect()}
    assert got == {("a", "positive"): (5, 3, False), ("a", "known"): (5, 2, False), ("b", "known"): (4, 0, True), ("b", "filled"): (4, 1, False)}
    kept = [json.loads(r.row) for r in failures.where("table_name = 'a' AND check = 'positive'").collect()]
    assert sorted(kept, key=str) == sorted([{"k": 3, "v": -1}, {"k": None, "v": -2}, {"k": 3, "v": -1}], key=str)


def test_many_drivers_are_ranked_over_several_tasks(spark):
    drivers = spark.range(200_000).select(
        F.lit("s").alias("service"), F.format_string("u%06d", "id").alias("usage_type"), (F.col("id") % 1000).cast("decimal(28,2)").alias("spend")
    )
    ranked = costs.rank_drivers(drivers)
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (200_000, 1, 200_000)
    first = ranked.orderBy("rank").limit(201).collect()
    assert [r.usage_type for r in first[:2]] == ["u000999", "u001999"] and first[200].spend == 998
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # else so few rows end in one task anyway
    spark.conf.set(setting, "false")
    try:
        numbered = number_rows(drivers, "n", F.col("spend").desc(), F.col("usage_type").asc())
        per_task = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset(setting)
    assert max(per_task) < 100_000


def test_commitments_count_empty_days_and_ties(spark):
    day = dt.date(2025, 1, 1)
    rows = [(day, "compute", "ondemand:x", Decimal(10), "PROD\u00a0"), (day + dt.timedelta(3), "compute", "ondemand:x", Decimal(10), "prod")]
    rows += [(day + dt.timedelta(1), "compute", "ondemand:y", Decimal(4), "prod"), (day + dt.timedelta(2), "compute", "spot:y", Decimal(9), "prod")]
    ledger = spark.createDataFrame(rows, "date date, service string, usage_type string, amount decimal(18,2), Env string")
    got = {r.level: tuple(r)[1:] for r in costs.commitment_plan(ledger, (50, 75, 100)).collect()}
    assert got == {50: (10, 24, 100.0, 60.0), 75: (4, 12, 50.0, 75.0), 100: (0, 0, 0.0, None)}
    assert costs.commitment_plan(ledger.limit(0)).count() == 0


def test_objects_are_cold_by_last_access(spark):
    made = dt.date(2025, 10, 1)
    inventory = [(p, "b", size, made, c) for p, size, c in (("read", 10, "STANDARD"), ("old", 30, "STANDARD"), ("old", 30, "STANDARD"), ("later", 20, "STANDARD"), ("x", 5, None))]
    reads = [("read", dt.datetime(2025, 12, 2, 1)), ("read", dt.datetime(2025, 1, 1)), ("later", dt.datetime(2026, 1, 2)), ("gone", dt.datetime(2025, 12, 3))]
    ledger = spark.createDataFrame([(made, "object-storage", "stored-bytes:standard", Decimal(60)), (dt.date(2025, 11, 1), "x", "y", Decimal(1))], "date date, service string, usage_type string, amount decimal(18,2)")
    got = storage.cold_storage_savings(
        spark.createDataFrame(inventory, "path string, bucket string, size_bytes long, created date, storage_class string"),
        spark.createDataFrame(reads, "path string, read_at timestamp"),
        ledger,
        dt.date(2025, 12, 31),
    ).collect()
    assert [tuple(r) for r in got] == [("b", 3, 60, 2, 50, pytest.approx(10.0), pytest.approx(120.0))]
