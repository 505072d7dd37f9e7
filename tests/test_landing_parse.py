"""Parsing landed CSV lines: quoting, blanks, bad values, short and long rows, headers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pyspark.sql.types import IntegerType, StringType

from statlake.plans import landing as landing_jobs
from statlake.specs import BATTING, TableSpec

SPEC = TableSpec(name="T", columns=(("k", StringType()), ("y", IntegerType()), ("v", IntegerType())), required=("k", "y"))

# (line, parsed values, corrupt)
CASES = [
    ("a,2000,1", ("a", 2000, 1), False),
    ("b,xx,2", ("b", None, 2), True),
    ("c,2001", ("c", 2001, None), True),
    ("d,2002,4,9", ("d", 2002, 4), True),
    (",2003,5", (None, 2003, 5), False),
    ('" ",2004,6', (" ", 2004, 6), False),
    ('"",2005,7', (None, 2005, 7), False),
    ("e,2006,1.5", ("e", 2006, None), True),
    ('"f, g",2007,"8"', ("f, g", 2007, 8), False),
    ('"say ""hi""",2008,+9', ('say "hi"', 2008, 9), False),
    ("h,2009,2147483648", ("h", 2009, None), True),
    ("i, 2010,1", ("i", None, 1), True),
    ('j,2011," "', ("j", 2011, None), False),
]


def lines_of(spark, file_name, lines):
    return spark.createDataFrame(
        [(file_name, i + 1, text) for i, text in enumerate(lines)], "file_name string, line_no int, line string"
    )


def test_ledger_exports_bind_by_name_and_reject_bad_amounts(spark):
    # Made-up export lines for the test.
    lines = lines_of(
        spark,
        "landing/costs/2025-01/export-1.csv",
        [
            "Service,date,amount,usage_type,App,Env,Owner,CostCenter",
            "compute,2025-01-02,10.50,ondemand:a,shop,prod, ,cc",
            "compute,2025-01-03,,ondemand:a,shop,prod,o,cc",
            "compute,2025-13-40,abc,ondemand:a,shop,prod,o,cc",
            'storage,2025-01-04,"1,5",bytes,shop',
        ],
    )
    rows, rejects = landing_jobs.scan_ledger_exports(lines)
    got = [tuple(r) for r in rows.collect()]
    assert len(got) == 1
    r = got[0]
    assert r[2:] == (dt.date(2025, 1, 2), "compute", "ondemand:a", Decimal("10.50"), "shop", "prod", " ", "cc")
    assert sorted(x.line_no for x in rejects.collect()) == [3, 4, 5]


def test_inferred_scan_types_columns_from_data(spark):
    lines = lines_of(spark, "landing/i/Batting.csv", ["playerID,yearID,AB,avg", "p,2000,3,0.5", "q,xx,4,1"])
    df = landing_jobs.scan_inferred(lines, "Batting")
    types = dict(df.dtypes)
    assert types["playerID"] == "string" and types["yearID"] == "string"
    assert types["AB"] == "int" and types["avg"] == "double"
    assert df.count() == 2


def test_strict_ingestion_refuses_files_with_unexpected_headers(spark, tmp_path):
    from statlake.plans.ingest import curated_path, ingest_strict
    from statlake.sources.sinks import read_back

    good = lines_of(spark, "landing/b/1/Batting.csv", [BATTING.header, "p1,2000,1,AAA"])
    bad = lines_of(spark, "landing/b/2/Batting.csv", [BATTING.header.lower(), "p2,2001,1,BBB"])
    curated = str(tmp_path / "curated")
    report = {r.table_name: r.total for r in ingest_strict(spark, good.unionByName(bad), curated).collect()}
    assert report == {"Batting": 1}
    assert [r.playerID for r in read_back(spark, curated_path(curated, BATTING), BATTING.schema).collect()] == ["p1"]
