"""Budget reviews, spend anomalies and delivery gaps on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from statlake.operators.costs import app_budget_review
from statlake.operators.forecast import spend_anomalies
from statlake.operators.quality import delivery_gaps
from statlake.specs import LEDGER_SCHEMA

D = dt.date
AT = dt.datetime(2025, 6, 10)


def line(i, day, amount, app, at=AT):
    return (i, day, "s", "u", Decimal(amount), app, None, None, None, at)


def test_budget_review_uses_the_limit_of_each_month(spark):
    rows = [line(1, D(2025, 4, 2), "80.00", "a"), line(2, D(2025, 5, 2), "80.01", "a"), line(3, D(2025, 6, 2), "50.00", "a")]
    rows += [line(4, D(2025, 6, 2), "50.01", "b"), line(5, D(2025, 6, 20), "9.00", "a"), line(6, D(2025, 6, 1), "1.00", "c"), line(7, D(2025, 6, 1), "1.00", None)]
    limits = [("a", Decimal("100.00"), D(2025, 4, 1)), ("a", Decimal("100.00"), D(2025, 4, 1)), ("a", Decimal("90.00"), D(2025, 6, 1))]
    limits += [("b", Decimal("100.00"), D(2025, 1, 1)), ("C", Decimal("1.00"), D(2025, 1, 1))]
    budgets = spark.createDataFrame(limits, "App string, monthly_limit decimal(18,2), from_month date")
    got = app_budget_review(spark.createDataFrame(rows, LEDGER_SCHEMA), budgets, D(2025, 6, 15)).collect()
    assert {(r.App, r.month.month): (r.monthly_limit and int(r.monthly_limit), r.forecast, r.actual_alert, r.forecast_alert) for r in got} == {
        ("a", 4): (100, 80.0, False, False),
        ("a", 5): (100, 80.01, True, False),
        ("a", 6): (90, 100.0, False, True),
        ("b", 6): (100, 100.02, False, True),
        ("c", 6): (None, 2.0, None, None),
    }


def test_anomalies_leave_the_trend(spark):
    spend = [100.0 + 10 * i for i in range(12)]
    spend[7] += 500
    rows = [line(i, D(2024, i + 1, 5), f"{v:.2f}", "a") for i, v in enumerate(spend)]
    rows += [line(50 + i, D(2024, i + 1, 5), "5.00", "even") for i in range(12)] + [line(90, D(2024, 1, 5), "5.00", "short")]
    (row,) = spend_anomalies(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()
    x = np.arange(12)
    off = np.array(spend) - np.polyval(np.polyfit(x, spend, 1), x)
    assert (row.App, row.month) == ("a", D(2024, 8, 1))
    assert np.isclose(row.deviation, off[7]) and np.isclose(row.sds, off[7] / np.sqrt((off**2).sum() / 10))


def test_gaps_cover_the_days_without_data(spark):
    files = [("2025-01-01", "x/Batting", ["h", "1"]), ("2025-01-02", "Batting", ["h"]), ("2025-01-03", "Batting", ["h", ""])]
    files += [("2025-01-05", "Batting", ["h", "", "2"]), ("2025-01-06", "People", ["h"]), ("2025-01-09", "Other", ["h", "1"])]
    rows = [(f"landing/baseball/dt={d}/{n}.csv", i + 1, t) for d, n, lines in files for i, t in enumerate(lines)]
    got = delivery_gaps(spark.createDataFrame(rows, "file_name string, line_no int, line string"), ["Batting", "People"])
    assert sorted(map(tuple, got.collect())) == [
        ("Batting", D(2025, 1, 2), D(2025, 1, 4), 3),
        ("Batting", D(2025, 1, 6), D(2025, 1, 6), 1),
        ("People", D(2025, 1, 1), D(2025, 1, 6), 6),
    ]
    assert delivery_gaps(spark.createDataFrame([], "file_name string, line_no int, line string"), ["Batting"]).count() == 0
