"""Reads of raw landed files at the borders of the retention rule."""

from __future__ import annotations

import datetime as dt

from statlake.operators.storage import retention_rule_impact, unread_landing_files
from statlake.specs import RAW_LANDING_BUCKET

DAY = dt.date(2025, 6, 1)


def tables(spark, reads):
    files = [(RAW_LANDING_BUCKET, p, 10, DAY) for p in ("a", "a", "b", "folder/")] + [("other", "c", 10, DAY)]
    rows = [(p, dt.datetime(2025, 6, 1, 12, tzinfo=dt.UTC) + dt.timedelta(days=age), who) for p, age, who in reads]
    return (
        spark.createDataFrame(files, "bucket string, path string, size_bytes long, created date"),
        spark.createDataFrame(rows, "path string, read_at timestamp, reader string"),
    )


def test_ages_at_the_borders(spark):
    reads = [("a", age, "x") for age in (-1, 0, 29, 30, 89, 90, 90, 91)] + [("b", 200, None), ("folder/", 5, "y"), ("c", 5, "y")]
    found = retention_rule_impact(*tables(spark, reads)).collect()
    assert {tuple(r) for r in found} == {("x", 6, 2, 2, 1), (None, 1, 0, 1, 1)}


def test_only_reads_of_the_present_file_by_the_reader_count(spark):
    reads = [("a", -3, "etl-ingest"), ("a", 2, None), ("a", 2, "x"), ("a", 40, "etl-ingest"), ("b", 0, "etl-ingest")]
    found = unread_landing_files(*tables(spark, reads), DAY + dt.timedelta(days=30)).collect()
    assert [tuple(r) for r in found] == [("a", 10, DAY, dt.date(2025, 8, 30), 60)]
