"""A small made-up ledger with worked-out spend, share, tag, budget and retention results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from statlake.operators import costs, ledger, storage
from statlake.plans.costs import report_text
from statlake.specs import LEDGER_SCHEMA

D = Decimal
T0 = dt.datetime(2025, 3, 1, 12, 0, 0)

# (line_id, date, service, usage_type, amount, App, Env, Owner, CostCenter, exported_at)
LINES = [
    (1, dt.date(2025, 1, 5), "compute", "ondemand:small", D("300.00"), "shop", "prod", "ops", "10", T0),
    (2, dt.date(2025, 1, 20), "storage", "bytes", D("100.00"), "shop", "prod", "", "10", T0),
    (3, dt.date(2025, 2, 7), "compute", "ondemand:small", D("100.00"), "shop", "prod", "ops", "10", T0),
    (4, dt.date(2025, 2, 7), "compute", "spot:small", D("50.00"), "shop", "dev", "ops", None, T0),
    (5, dt.date(2025, 2, 18), "storage", "bytes", D("100.00"), "shop", "prod", " ", "10", T0),
    (6, dt.date(2025, 2, 18), "logs", "a|b", D("160.01"), "shop", "dev", "ops", "10", T0),
    (7, dt.date(2025, 2, 20), "logs", "metrics", D("50.00"), "lab", "dev", None, "10", T0),
    (8, dt.date(2025, 2, 21), "credit", "promo", D("-60.01"), "lab", "dev", "ops", "10", T0),
    # An earlier version of line 1, replaced by the restatement above.
    (1, dt.date(2025, 1, 5), "compute", "ondemand:small", D("999.00"), "shop", "prod", "ops", "10", T0 - dt.timedelta(days=30)),
    # An exact re-delivery of line 8.
    (8, dt.date(2025, 2, 21), "credit", "promo", D("-60.01"), "lab", "dev", "ops", "10", T0),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(LINES, LEDGER_SCHEMA)


@pytest.fixture
def cur(raw):
    return ledger.current_ledger(raw)


def test_current_ledger_keeps_latest_version_once(cur):
    rows = {r.line_id: r.amount for r in cur.collect()}
    assert len(rows) == 8 and rows[1] == D("300.00") and rows[8] == D("-60.01")


def test_total_and_ranked_drivers_with_half_even_shares(cur):
    assert costs.cost_total(cur).first().spend == D("800.00")
    got = [(r.rank, r.usage_type, r.spend, r.share_pct) for r in costs.cost_drivers_ranked(cur).orderBy("rank").collect()]
    assert got == [
        (1, "ondemand:small", D("400.00"), 50.0),
        (2, "bytes", D("200.00"), 25.0),
        (3, "a|b", D("160.01"), 20.0),
        (4, "spot:small", D("50.00"), 6.2),
        (5, "metrics", D("50.00"), 6.2),
        (6, "promo", D("-60.01"), -7.5),
    ]


def test_tag_coverage_counts_blank_as_missing(cur):
    got = {r.tag: (r.populated, r.rows) for r in costs.tag_coverage(cur).collect()}
    assert got == {"App": (8, 8), "Env": (8, 8), "Owner": (5, 8), "CostCenter": (7, 8)}


def test_whitespace_variants_are_not_present(spark):
    from statlake.functions.columns import is_present, tag_or_untagged

    df = spark.createDataFrame([(v,) for v in [None, "", " ", "\t", " ", " x ", " y\t"]], "v string")
    got = [(r.p, r.t) for r in df.select(is_present("v").alias("p"), tag_or_untagged("v").alias("t")).collect()]
    assert got == [(False, "UNTAGGED")] * 5 + [(True, "x"), (True, "y")]
    assert df.where(F.col("v").isNull()).count() == 1


def test_run_rate_and_savings(cur):
    od = {r.category: r for r in costs.monthly_run_rate(cur).collect()}["ondemand_compute"]
    assert (od.spend, od.months, od.run_rate) == (D("400.00"), 2, 200.0)
    spot = {r.lever: r for r in costs.savings_estimate(cur).collect()}["spot_instances"]
    assert (spot.monthly_savings, spot.annual_savings) == pytest.approx((120.0, 1440.0))


def test_budget_alert_is_strictly_above_threshold(cur):
    got = {(r.App, r.month.month): (r.spend, r.alert) for r in costs.budget_actual(cur, D("500")).collect()}
    assert got[("shop", 1)] == (D("400.00"), False)
    assert got[("shop", 2)] == (D("410.01"), True)


def test_forecast_from_month_to_date(raw):
    got = {r.App: r for r in costs.budget_forecast(raw, dt.date(2025, 3, 7), D("500")).collect()}
    assert got == {}
    later = raw.withColumn("exported_at", raw["exported_at"] - F.expr("INTERVAL 40 DAYS"))
    shop = {r.App: r for r in costs.budget_forecast(later, dt.date(2025, 2, 7), D("500")).collect()}["shop"]
    assert shop.mtd_spend == D("150.00") and shop.forecast == pytest.approx(600.0) and shop.alert


def test_month_over_month_uses_calendar_months(cur):
    got = {(r.App, r.month.month): (r.prev_spend, r.change) for r in costs.app_month_over_month(cur).collect()}
    assert got[("shop", 1)] == (None, None)
    assert got[("shop", 2)] == (D("400.00"), D("10.01"))
    assert got[("lab", 2)] == (None, None)


def test_report_text_lines(spark, cur):
    lines = [r.line for r in report_text(spark, cur).collect()]
    assert lines[0] == "=" * 60 and lines[1] == "COST DRIVERS (sorted by spend)"
    assert lines[3] == "  compute              ondemand:small                 $    400.00  (50.0%)"
    assert lines[8] == "  credit               promo                          $    -60.01  (-7.5%)"
    assert lines[9] == "" and lines[10] == "  TOTAL" + " " * 15 + " " * 31 + " $    800.00"
    assert lines[-2] == "  Owner           5/8 (62%)"
    assert lines[-1] == "  CostCenter      7/8 (88%)"


def test_retention_boundaries(spark):
    inv = spark.createDataFrame(
        [(f"raw/{d}", "raw-landing-7f3a", 1, dt.date(2025, 12, 31) - dt.timedelta(days=d), "STANDARD") for d in (29, 30, 89, 90)]
        + [("raw/29", "raw-landing-7f3a", 1, dt.date(2025, 12, 2), "STANDARD")],
        "path string, bucket string, size_bytes long, created date, storage_class string",
    )
    got = {r.age_days: r.tier for r in storage.retention_tier(inv, dt.date(2025, 12, 31)).collect()}
    assert got == {29: "standard", 30: "infrequent", 89: "infrequent", 90: "expired"}
    assert storage.retention_tier(inv, dt.date(2025, 12, 31)).count() == 4


def test_forecast_equal_to_the_limit_does_not_alert(spark):
    # Made-up lines: 250.00 by day 15 of a month of 30 days forecasts exactly 500.00.
    day, at = dt.date(2025, 6, 3), dt.datetime(2025, 6, 4)
    rows = [(1, day, "s", "u", Decimal("250.00"), "even", None, None, None, at), (2, day, "s", "u", Decimal("250.01"), "over", None, None, None, at)]
    got = costs.budget_forecast(spark.createDataFrame(rows, LEDGER_SCHEMA), dt.date(2025, 6, 15), Decimal("500.00"))
    assert {r.App: r.alert for r in got.collect()} == {"even": False, "over": True}
