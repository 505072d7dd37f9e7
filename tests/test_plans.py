"""Physical plans: batch jobs stay in the JVM, scans are pruned, and the ledger dedupe limits early."""

from __future__ import annotations

import os

import pytest

from statlake.plans import costs, efficiency, ingest, landing, storage

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    efficiency.team_efficiency_frame, efficiency.team_efficiency_gated, efficiency.league_year_efficiency,
    efficiency.player_season_rates, efficiency.player_career_totals, efficiency.player_hr_per_million,
    efficiency.team_payroll_rank, efficiency.approx_players_per_team_year, efficiency.approx_salary_percentiles,
    efficiency.school_alumni_counts, efficiency.batting_team_year_totals, efficiency.payroll_by_team_year,
    ingest.dq_report_by_file, ingest.duplicate_rows_report, ingest.orphan_keys_report, ingest.out_of_range_years,
    ingest.csv_scan_typed, ingest.csv_scan_corrupt_lines, ingest.strict_header_check,
    landing.ledger_scan, landing.cost_report_from_exports, landing.csv_scan_inferred,
    costs.cost_report, costs.cost_report_text, costs.tag_gaps, costs.savings_estimate, costs.budget_forecast,
    costs.app_month_over_month, costs.owner_spend_attribution, costs.late_cost_lines, costs.ledger_quality_report,
    costs.month_close_restatements, costs.spend_forecast_model, storage.storage_footprint, storage.retention_summary,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_jobs_run_without_python(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_current_ledger_limits_versions_before_the_shuffle(spark, data_dir):
    df = costs.current(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "WindowGroupLimit" in text


def test_ledger_reports_read_only_needed_columns(spark, data_dir):
    plan = _plan(costs.cost_by_driver(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<line_id:bigint,service:string,usage_type:string,amount:decimal(18,2),exported_at:timestamp>" in plan


def test_efficiency_join_reuses_the_aggregates_partitioning(spark, data_dir):
    """With broadcast off, as for large tables, the join adds no shuffle of its own."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    adaptive = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    before = spark.conf.get(key), spark.conf.get(adaptive, None)
    spark.conf.set(key, "-1")
    spark.conf.set(adaptive, "-1")
    try:
        df = efficiency.team_efficiency_gated(spark, os.path.join(data_dir, "sf0.001"))
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before[0])
        if before[1] is None:
            spark.conf.unset(adaptive)
        else:
            spark.conf.set(adaptive, before[1])
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 2, plan


@pytest.mark.parametrize(
    "report",
    [costs.cost_by_category, costs.cost_drivers_ranked, costs.monthly_run_rate, costs.cost_report, costs.cost_report_text],
    ids=lambda f: f.__name__,
)
def test_reports_read_the_ledger_once(spark, data_dir, report, monkeypatch):
    """Counts the rows that all jobs of a report read, those that write a step of it included."""
    root, read = os.path.join(data_dir, "sf0.001"), spark.sparkContext.accumulator(0)
    lines = costs.lines_of(spark, root)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(costs, "lines_of", lambda *_: lines.mapInArrow(count, lines.schema))
    assert report(spark, root).collect()
    assert read.value == lines.count()
