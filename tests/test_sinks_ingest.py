"""Sinks and ingestion: overwrite semantics, partition layout, fallback, gate counts, round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from statlake.plans import ingest
from statlake.sources.sinks import read_back, replace_partitions, write_table
from statlake.specs import BATTING, BASEBALL_TABLES, SALARIES
from tests.conftest import canon


def _batting(spark, rows):
    return spark.createDataFrame(rows, BATTING.schema)


def _row(player, year, team, ab=1):
    return (player, year, 1, team, "L", 1, ab) + (None,) * 15


def test_overwrite_replaces_rows_and_drops_stale_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(_batting(spark, [_row("a", 1999, "T"), _row("b", 2000, "T")]), path, partition_by=["yearID"])
    write_table(_batting(spark, [_row("c", 2001, "T")]), path, partition_by=["yearID"])
    assert sorted(d for d in os.listdir(path) if d.startswith("yearID=")) == ["yearID=2001"]
    back = read_back(spark, path, BATTING.schema)
    assert back.columns == BATTING.column_names
    assert [r.playerID for r in back.collect()] == ["c"]


def test_rerun_gives_the_same_table(spark, tmp_path):
    path = str(tmp_path / "t")
    df = _batting(spark, [_row("a", 1999, "T"), _row("b", None, "T"), _row("c", 2000, None)])
    write_table(df, path, partition_by=["yearID"])
    first = canon(read_back(spark, path, BATTING.schema).collect())
    write_table(df, path, partition_by=["yearID"])
    assert canon(read_back(spark, path, BATTING.schema).collect()) == first == canon(df.collect())


def test_replace_partitions_touches_only_batch_years(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(_batting(spark, [_row("a", 1999, "T"), _row("b", 2000, "T")]), path, partition_by=["yearID"])
    batch = _batting(spark, [_row("x", 2000, "T"), _row("x", 2000, "T")])
    replace_partitions(batch, path, ["yearID"])
    replace_partitions(batch, path, ["yearID"])
    got = sorted((r.playerID, r.yearID) for r in read_back(spark, path, BATTING.schema).collect())
    assert got == [("a", 1999), ("x", 2000), ("x", 2000)]


def test_format_fallback_writes_parquet_to_the_requested_path(spark, tmp_path):
    path = str(tmp_path / "out")
    fmt = write_table(_batting(spark, [_row("a", 1999, "T")]), path, fmt="auto", partition_by=["yearID"])
    assert fmt in ("delta", "parquet")
    assert os.path.isdir(os.path.join(path, "yearID=1999"))
    assert not os.path.exists(path + "_parquet")


def test_other_write_errors_propagate(spark, tmp_path):
    with pytest.raises(Exception):
        write_table(_batting(spark, [_row("a", 1999, "T")]), str(tmp_path / "o"), fmt="auto", partition_by=["nope"])


def test_ingest_counts_and_curated_contents(spark, tmp_path):
    batting = _batting(
        spark,
        [_row("a", 1849, "T"), _row("a", 1850, "T"), _row("a", 2030, "T"), _row("a", 2031, "T"),
         _row("a", 2031, "T"), _row(None, 2000, "T"), _row("b", None, "T"), _row("c", 2000, None),
         _row("", 2000, " ")],
    )
    salaries = spark.createDataFrame([(2000, None, None, None, None)], SALARIES.schema)
    curated = str(tmp_path / "curated/")
    report = ingest.ingest(spark, [(BATTING, batting), (SALARIES, salaries)], curated)
    got = {r.table_name: tuple(r)[1:5] for r in report.collect()}
    assert got == {"Batting": (9, 3, 3, 6), "Salaries": (1, 1, 0, 0)}
    kept = read_back(spark, ingest.curated_path(curated, BATTING), BATTING.schema)
    assert canon(kept.collect()) == canon(batting.where("playerID IS NOT NULL AND yearID IS NOT NULL AND teamID IS NOT NULL").collect())
    empty = read_back(spark, ingest.curated_path(curated, SALARIES), SALARIES.schema)
    assert empty.count() == 0 and empty.columns == SALARIES.column_names


def test_ingest_reads_each_csv_once_and_handles_header_only_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for spec in BASEBALL_TABLES:
        lines = [spec.header]
        if spec.name == "Batting":
            lines += ["p1,2000,1,AAA,AL,1,100,1,30,5,1,4", ",2000,1,AAA", "p2,xx,1,AAA", "p3,2031,1,BBB"]
        (landing / f"{spec.name}.csv").write_text("\n".join(lines) + "\n")
    report = ingest.ingest(spark, ingest.landed_csv_tables(spark, str(landing)), str(tmp_path / "curated"))
    got = {r.table_name: tuple(r)[1:5] for r in report.collect()}
    assert got["Batting"] == (4, 2, 1, 2)
    assert got["People"] == (0, 0, None, 0)


def test_quarantine_rows_sum_to_dropped(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    dropped = {r.table_name: r.dropped for r in ingest.ingest_curated_tables(spark, root).collect()}
    per = ingest.dq_quarantine(spark, root).groupBy("table_name").agg(F.sum("rows").alias("n")).collect()
    assert {r.table_name: r.n for r in per} == {k: v for k, v in dropped.items() if v}


def test_landed_csv_counts_per_file_sum_to_per_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    per_table = {r.table_name: (r.total, r.dropped, r.passed) for r in ingest.ingest_landed_csv(spark, root).collect()}
    by_file = ingest.dq_report_by_file(spark, root).groupBy("table_name").agg(
        F.sum("total").alias("t"), F.sum("dropped").alias("d"), F.sum("passed").alias("p")
    )
    assert {r.table_name: (r.t, r.d, r.p) for r in by_file.collect() if r.t} == per_table


def test_work_folder_comes_from_the_session_setting(spark):
    from statlake.session import CHECKPOINT_CONF, scratch_path, work_dir

    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    assert work_dir(spark) == configured.rstrip("/")
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(work_dir(spark) + "/job-")


class _Context:
    def __init__(self, master):
        self.master, self.dir = master, None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path + "/ctx"


class _Session:
    """A stand-in session with no work folder configured."""

    def __init__(self, master):
        self.sparkContext = _Context(master)
        self.conf = self

    def get(self, key, default=None):
        return default


def test_work_folder_falls_back_only_in_local_mode():
    from statlake.session import work_dir

    local = _Session("local[4]")
    path = work_dir(local)
    assert path.endswith("/ctx") and os.path.isdir(path[: -len("/ctx")])
    assert work_dir(local) == path
    with pytest.raises(RuntimeError):
        work_dir(_Session("spark://cluster:7077"))
