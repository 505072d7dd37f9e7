"""Small hand-built batting and salary rows with worked-out efficiency results.

Covers several stints, NULL counts, zero at-bats, zero and missing payroll, a payroll-only
team, a rounding tie, a flagged year, and NULL keys with and without the gate.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statlake.operators import efficiency
from statlake.operators.quality import dq_report, drop_null_keys
from statlake.plans.efficiency import TEAM_EFFICIENCY_SPARK_SQL
from statlake.specs import BATTING, SALARIES

BAT_COLS = ["playerID", "yearID", "stint", "teamID", "AB", "H", "doubles", "triples", "HR"]
BAT_ROWS = [
    ("p1", 2000, 1, "AAA", 100, 30, 5, 1, 4),
    ("p1", 2000, 2, "BBB", 50, 10, 2, 0, 1),
    ("p1", 2000, 3, "AAA", 20, 6, 1, 0, 1),
    ("p2", 2000, 1, "AAA", None, None, None, None, None),
    ("p3", 2000, 1, "CCC", 0, 0, 0, 0, 0),
    ("p4", 1984, 1, "AAA", 800, 57, 0, 0, 0),
    ("p5", 2000, 1, "DDD", 10, 3, None, None, 2),
    ("p7", 2031, 1, "AAA", 4, 1, 0, 0, 1),
    (None, 2000, 1, "AAA", 30, 9, 0, 0, 0),
    ("p8", 2000, 1, None, 5, 1, 0, 0, 0),
]
SAL_ROWS = [
    (2000, "AAA", "p1", 1500000.0),
    (2000, "AAA", "p2", 500000.0),
    (2000, "BBB", "p1", 0.0),
    (2000, "CCC", "p3", 250000.0),
    (2000, "DDD", "p5", None),
    (2000, "ZZZ", "p9", 900000.0),
    (2000, None, "p8", 100000.0),
]

GATED = [
    ("AAA", 1984, None, 800, 57, 0, 0.0713, 0.0713, None),
    ("AAA", 2000, 2000000.0, 120, 36, 5, 0.3, 0.4917, 2.5),
    ("BBB", 2000, 0.0, 50, 10, 1, 0.2, 0.3, None),
    ("CCC", 2000, 250000.0, 0, 0, 0, None, None, 0.0),
    ("DDD", 2000, None, 10, 3, 2, 0.3, 0.9, None),
    ("AAA", 2031, None, 4, 1, 1, 0.25, 1.0, None),
]


@pytest.fixture
def inputs(spark):
    bat_schema = ", ".join(
        f"{c} {'string' if c in ('playerID', 'teamID') else 'int'}" for c in BAT_COLS
    )
    batting = spark.createDataFrame(BAT_ROWS, bat_schema)
    for name, dtype in BATTING.columns:
        if name not in batting.columns:
            batting = batting.withColumn(name, F.lit(None).cast(dtype))
    batting = batting.select(*BATTING.column_names)
    salaries = spark.createDataFrame(
        SAL_ROWS, "yearID int, teamID string, playerID string, salary double"
    ).withColumn("lgID", F.lit(None).cast("string")).select(*SALARIES.column_names)
    return batting, salaries


def test_gated_efficiency_matches_worked_rows_in_order(inputs):
    batting, salaries = inputs
    got = efficiency.team_efficiency(
        drop_null_keys(batting, BATTING.required), drop_null_keys(salaries, SALARIES.required)
    )
    assert [tuple(r) for r in got.collect()] == GATED


def test_ungated_efficiency_keeps_null_keys_as_groups(inputs):
    batting, salaries = inputs
    rows = {(r.teamID, r.yearID): r for r in efficiency.team_efficiency(batting, salaries).collect()}
    aaa = rows[("AAA", 2000)]
    assert (aaa.AB, aaa.H, aaa.SLG) == (150, 45, 0.4533)
    assert tuple(rows[(None, 2000)]) == (None, 2000, None, 5, 1, 0, 0.2, 0.2, None)
    assert ("ZZZ", 2000) not in rows


def test_order_puts_null_keys_first(inputs):
    batting, salaries = inputs
    keys = [(r.yearID, r.teamID) for r in efficiency.team_efficiency(batting, salaries).collect()]
    assert keys[0] == (1984, "AAA")
    assert keys.index((2000, None)) < keys.index((2000, "AAA"))


def test_dq_counts(inputs):
    batting, salaries = inputs
    assert tuple(dq_report(batting, BATTING).first()) == ("Batting", 10, 2, 1, 8)
    assert tuple(dq_report(salaries, SALARIES).first()) == ("Salaries", 7, 1, 0, 6)


def test_sql_version_agrees_with_dataframe_version(spark, inputs):
    batting, salaries = inputs
    batting.createOrReplaceTempView("batting")
    salaries.createOrReplaceTempView("salaries")
    via_sql = [tuple(r) for r in spark.sql(TEAM_EFFICIENCY_SPARK_SQL).collect()]
    via_df = [tuple(r) for r in efficiency.team_efficiency(batting, salaries).collect()]
    assert via_sql == via_df


def test_result_ignores_input_partitioning(inputs):
    batting, salaries = inputs
    a = sorted(map(tuple, efficiency.efficiency(batting, salaries).collect()), key=str)
    b = sorted(
        map(tuple, efficiency.efficiency(batting.repartition(7), salaries.repartition(3)).collect()), key=str
    )
    assert a == b


def test_plan_prunes_columns_and_uses_no_python(spark, data_dir):
    from statlake.plans.efficiency import team_efficiency_frame

    plan = team_efficiency_frame(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<yearID:int,teamID:string,AB:int,H:int,doubles:int,triples:int,HR:int>" in plan
