"""Every query with expected-result SQL agrees with it (run in DuckDB), on clean and odd tables."""

from __future__ import annotations

import os

import pytest

from statlake.plans import costs, efficiency, ingest, ledger_merge, storage
from tests.conftest import canon, duck

CASES = [
    (efficiency.team_efficiency, efficiency.TEAM_EFFICIENCY_SQL),
    (efficiency.team_efficiency_sql, efficiency.TEAM_EFFICIENCY_SQL),
    (efficiency.team_efficiency_gated, efficiency.TEAM_EFFICIENCY_GATED_SQL),
    (efficiency.team_efficiency_preview, efficiency.TEAM_EFFICIENCY_PREVIEW_SQL),
    (efficiency.league_year_efficiency, efficiency.LEAGUE_YEAR_EFFICIENCY_SQL),
    (efficiency.batting_team_year_totals, efficiency.BATTING_TEAM_YEAR_TOTALS_SQL),
    (efficiency.payroll_by_team_year, efficiency.PAYROLL_BY_TEAM_YEAR_SQL),
    (efficiency.player_season_rates, efficiency.PLAYER_SEASON_RATES_SQL),
    (efficiency.player_career_totals, efficiency.PLAYER_CAREER_TOTALS_SQL),
    (efficiency.player_hr_per_million, efficiency.PLAYER_HR_PER_MILLION_SQL),
    (efficiency.team_payroll_rank, efficiency.TEAM_PAYROLL_RANK_SQL),
    (efficiency.school_alumni_counts, efficiency.SCHOOL_ALUMNI_COUNTS_SQL),
    (ingest.ingest_curated_tables, ingest.INGEST_CURATED_TABLES_SQL),
    (ingest.dq_report, ingest.INGEST_CURATED_TABLES_SQL),
    (ingest.dq_quarantine, ingest.DQ_QUARANTINE_SQL),
    (ingest.duplicate_rows_report, ingest.DUPLICATE_ROWS_REPORT_SQL),
    (ingest.orphan_keys_report, ingest.ORPHAN_KEYS_REPORT_SQL),
    (ingest.out_of_range_years, ingest.OUT_OF_RANGE_YEARS_SQL),
    (ingest.expectation_suite, ingest.EXPECTATION_SUITE_SQL),
    (ingest.player_profiles, ingest.PLAYER_PROFILES_SQL),
    (ingest.curated_batting_by_year, ingest.CURATED_BATTING_BY_YEAR_SQL),
    (costs.cost_by_driver, costs.COST_BY_DRIVER_SQL),
    (costs.cost_drivers_ranked, costs.COST_DRIVERS_RANKED_SQL),
    (costs.cost_total, costs.COST_TOTAL_SQL),
    (costs.cost_report, costs.COST_REPORT_SQL),
    (costs.tag_coverage, costs.TAG_COVERAGE_SQL),
    (costs.tag_coverage_by_spend, costs.TAG_COVERAGE_BY_SPEND_SQL),
    (costs.tag_gaps, costs.TAG_GAPS_SQL),
    (costs.cost_by_category, costs.COST_BY_CATEGORY_SQL),
    (costs.monthly_run_rate, costs.MONTHLY_RUN_RATE_SQL),
    (costs.category_monthly_spend, costs.CATEGORY_MONTHLY_SPEND_SQL),
    (costs.compute_spot_share, costs.COMPUTE_SPOT_SHARE_SQL),
    (costs.savings_estimate, costs.SAVINGS_ESTIMATE_SQL),
    (costs.budget_actual, costs.BUDGET_ACTUAL_SQL),
    (costs.budget_forecast, costs.BUDGET_FORECAST_SQL),
    (costs.app_scoped_lines, costs.APP_SCOPED_LINES_SQL),
    (costs.app_month_over_month, costs.APP_MONTH_OVER_MONTH_SQL),
    (costs.cost_center_chargeback, costs.COST_CENTER_CHARGEBACK_SQL),
    (costs.owner_spend_attribution, costs.OWNER_SPEND_ATTRIBUTION_SQL),
    (costs.late_cost_lines, costs.LATE_COST_LINES_SQL),
    (costs.ledger_quality_report, costs.LEDGER_QUALITY_REPORT_SQL),
    (costs.month_close_restatements, costs.MONTH_CLOSE_RESTATEMENTS_SQL),
    (costs.commitment_plan, costs.COMMITMENT_PLAN_SQL),
    (ledger_merge.ledger_current_upsert, ledger_merge.LEDGER_CURRENT_UPSERT_SQL),
    (storage.retention_tier, storage.RETENTION_TIER_SQL),
    (storage.retention_summary, storage.RETENTION_SUMMARY_SQL),
    (storage.storage_footprint, storage.STORAGE_FOOTPRINT_SQL),
    (storage.cold_storage_savings, storage.COLD_STORAGE_SAVINGS_SQL),
    (storage.retention_rule_impact, storage.RETENTION_RULE_IMPACT_SQL),
    (storage.unread_landing_files, storage.UNREAD_LANDING_FILES_SQL),
    (costs.untagged_cost_allocation, costs.UNTAGGED_COST_ALLOCATION_SQL),
]

@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_expected_result_sql(spark, data_dir, dataset, job, sql):
    root = os.path.join(data_dir, dataset)
    got = job(spark, root)
    expected = duck(root).sql(sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in expected.columns]
    assert canon(got.collect()) == canon(expected.fetchall())
