"""Jobs as a user runs them: checks that catch damage, landed files, rejects and the command line."""

from __future__ import annotations

import os

from statlake import cli
from statlake.operators.quality import efficiency_checks
from statlake.plans import efficiency, ingest, landing
from statlake.sources.tables import read_table
from tests.conftest import canon


def _checked(result, batting, salaries):
    return {r.check: r.detail for r in efficiency_checks(result, batting, salaries).collect()}


def test_efficiency_checks_find_a_damaged_result(spark):
    batting = spark.createDataFrame([("A", 2000), ("A", 2000), ("B", 2000), (None, 2000)], "teamID string, yearID int")
    salaries = spark.createDataFrame(
        [("A", 2000, 5.0), ("B", 2000, None), (None, 2000, 9.0)], "teamID string, yearID int, salary double"
    )
    schema = "teamID string, yearID int, total_payroll double, BA double"
    good = [("A", 2000, 5.0, 0.3), ("B", 2000, None, None), (None, 2000, None, 1.0)]
    assert _checked(spark.createDataFrame(good, schema), batting, salaries) == {
        "row_count": 0, "unpaid_kept": 0, "ba_range": 0,
    }
    lost = spark.createDataFrame([good[0], good[2]], schema)
    assert _checked(lost, batting, salaries) == {"row_count": -1, "unpaid_kept": 1, "ba_range": 0}
    paid = spark.createDataFrame([good[0], ("B", 2000, 1.0, 1.2), good[2]], schema)
    assert _checked(paid, batting, salaries) == {"row_count": 0, "unpaid_kept": 1, "ba_range": 1}
    twice = spark.createDataFrame([*good, good[0]], schema)
    assert _checked(twice, batting, salaries)["row_count"] == 1
    nothing = _checked(spark.createDataFrame([], schema), batting.limit(0), salaries.limit(0))
    assert nothing == {"row_count": 0, "unpaid_kept": 0, "ba_range": 0}


def test_efficiency_of_landed_files_with_stints_and_no_at_bats(spark):
    batting = ["playerID,yearID,stint,teamID,lgID,G,AB,R,H,2B,3B,HR",
               "p,2000,1,A,L,1,10,0,3,1,0,1", "p,2000,2,A,L,1,10,0,2,0,0,0", "q,2000,1,B,L,1,0,0,0,0,0,0"]
    salaries = ["yearID,teamID,lgID,playerID,salary", "2000,A,L,p,2000000"]
    rows = [(f"landing/{name}.csv", i, line) for name, lines in (("Batting", batting), ("Salaries", salaries))
            for i, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r.teamID: r for r in landing.efficiency_from_lines(lines).collect()}
    assert (got["A"].AB, got["A"].H, got["A"].BA, got["A"].SLG, got["A"].HR_per_Million) == (20, 5, 0.25, 0.45, 0.5)
    assert (got["B"].AB, got["B"].BA, got["B"].SLG, got["B"].total_payroll) == (0, None, None, None)


def test_published_format_and_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    row = efficiency.write_with_format_fallback(spark, root).first()
    assert row.format in ("delta", "parquet") and row.rows == efficiency.team_efficiency_frame(spark, root).count()


def test_sql_job_publishes_again_and_keeps_the_callers_views(spark, data_dir):
    spark.range(3).createOrReplaceTempView("batting")
    for name in ("sf0.001", "odd", "odd"):
        root = os.path.join(data_dir, name)
        published = efficiency.team_efficiency_sql(spark, root).collect()
        assert canon(published) == canon(efficiency.team_efficiency_frame(spark, root).collect())
    assert spark.table("batting").count() == 3
    spark.catalog.dropTempView("batting")


def test_incremental_merge_replaces_only_the_batch_years(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    merged = ingest.incremental_year_merge(spark, root)
    batch = ingest.parsed_landed(ingest.landing_lines(spark, root), ingest.BATTING).drop("file_name", "line_no")
    kept = "playerID IS NOT NULL AND yearID IS NOT NULL AND teamID IS NOT NULL"
    old = ingest.declared(read_table(spark, root, "batting"), ingest.BATTING).where(kept)
    batch = batch.where(kept)
    expected = old.join(batch.select("yearID").distinct(), "yearID", "left_anti").unionByName(batch)
    assert canon(merged.collect()) == canon(expected.select(merged.columns).collect())


def test_all_landed_files_are_typed_by_their_data(spark):
    # Made-up files for the test: one name has numbers in one file and text in another.
    rows = [("l/A.csv", 1, "k,n"), ("l/A.csv", 2, "x,1"), ("l/B.csv", 1, "N,m"), ("l/B.csv", 2, "2.5,7")]
    df = landing.scan_inferred(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    assert {k.lower(): v for k, v in df.dtypes[2:]} == {"k": "string", "n": "double", "m": "int"}
    assert {tuple(r) for r in df.select("k", "n", "m").collect()} == {("x", 1.0, None), (None, 2.5, 7)}


def test_ledger_scan_writes_its_rejects(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    landing.ledger_scan(spark, root, str(tmp_path / "rejects"))
    written = spark.read.parquet(str(tmp_path / "rejects"))
    assert canon(written.collect()) == canon(landing.ledger_scan_rejects(spark, root).collect())


def test_cost_report_of_plain_export_files(spark, tmp_path, capsys):
    # Made-up exports for the test: the second has its columns in another order.
    exports = tmp_path / "exports"
    exports.mkdir()
    (exports / "a.csv").write_text(
        "date,service,usage_type,amount,App,Env,Owner,CostCenter\n2025-01-02,logs,scan,12.50,shop,prod,,c\n"
    )
    (exports / "b.csv").write_text(
        'usage_type,service,date,amount,app,env,owner,costcenter\nscan,logs,2025-01-03,7.50,shop,prod,,c\n"a,b",x,2025-01-03,much,,,,\n'
    )
    cli.main(["cost-report-csv", str(exports), "--rejects", str(tmp_path / "rejects")])
    out = capsys.readouterr().out
    assert [line.split() for line in out.splitlines() if "logs" in line] == [["logs", "scan", "$", "20.00", "(100.0%)"]]
    assert [r.line for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == ['"a,b",x,2025-01-03,much,,,,']


def test_efficiency_command_shows_rows_and_format(spark, data_dir, tmp_path, capsys):
    cli.main(["efficiency", os.path.join(data_dir, "sf0.001"), str(tmp_path / "out")])
    out = capsys.readouterr().out
    assert "team-years written as" in out and "HR_per_Million" in out
