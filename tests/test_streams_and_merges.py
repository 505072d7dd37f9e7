"""Streams and incremental merges: restarts, exactly-once, and agreement with batch results."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from statlake.operators import costs, ledger
from statlake.operators.forecast import fit_trend, forecast, monthly_app_spend
from statlake.plans.ledger_merge import merge_days, upsert_ledger
from statlake.specs import BATTING, LEDGER_SCHEMA
from statlake.streaming import landing as landing_stream
from statlake.streaming import spend
from tests.conftest import canon

D = Decimal


def ts(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


# Made-up ledger deliveries over three export days: new lines, a re-delivery, a restatement that
# moves a line to another App and month, a credit, and a line without an App.
DELIVERIES = {
    1: [
        (1, dt.date(2025, 1, 1), "compute", "ondemand:a", D("300.00"), "shop", "prod", "o", "c", ts(1, 1)),
        (2, dt.date(2025, 1, 1), "compute", "ondemand:a", D("150.00"), "shop", "prod", "o", "c", ts(1, 2)),
        (3, dt.date(2024, 12, 30), "storage", "bytes", D("20.00"), None, "prod", "o", "c", ts(1, 2)),
    ],
    2: [
        (2, dt.date(2025, 1, 1), "compute", "ondemand:a", D("150.00"), "shop", "prod", "o", "c", ts(1, 2)),
        (1, dt.date(2024, 12, 31), "compute", "ondemand:a", D("310.00"), "lab", "prod", "o", "c", ts(2, 5)),
        (4, dt.date(2025, 1, 2), "compute", "spot:a", D("500.00"), "lab", "dev", "o", "c", ts(2, 5)),
    ],
    3: [
        (5, dt.date(2025, 1, 3), "credit", "promo", D("-100.00"), "lab", "dev", "o", "c", ts(3, 0)),
        (6, dt.date(2025, 1, 3), "compute", "ondemand:a", D("300.00"), "shop", "prod", "o", "c", ts(3, 1)),
        (1, dt.date(2024, 12, 31), "compute", "ondemand:a", D("90.00"), "lab", "prod", "o", "c", ts(3, 1)),
    ],
}


def _land(spark, folder, day):
    df = spark.createDataFrame(DELIVERIES[day], LEDGER_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"day={day}"))
    stamp = 1_700_000_000 + day
    for d, _, files in os.walk(os.path.join(folder, f"day={day}")):
        for f in files:
            os.utime(os.path.join(d, f), (stamp, stamp))


def _brute_alerts(rows, limit_cents):
    """Running current-ledger spend per (App, month) after each export instant."""
    latest = {}
    alerts = {}
    for t in sorted({r[9] for r in rows}):
        for r in rows:
            if r[9] == t and (r[0] not in latest or latest[r[0]][9] < t):
                latest[r[0]] = r
        totals = defaultdict(int)
        for r in latest.values():
            if r[5] is not None:
                totals[(r[5], r[1].replace(day=1))] += int(r[4] * 100)
        for k, cents in totals.items():
            if cents > limit_cents and k not in alerts:
                alerts[k] = (t, D(cents) / 100)
    return alerts


def test_spend_stream_with_restart_equals_batch_and_alerts_once(spark, tmp_path):
    source, work = str(tmp_path / "exports"), str(tmp_path / "work")
    _land(spark, source, 1)
    spend.run_spend_stream(spark, source, work, limit=D("500.00"), files_per_trigger=1)
    _land(spark, source, 2)
    _land(spark, source, 3)
    table = spend.run_spend_stream(spark, source, work, limit=D("500.00"), files_per_trigger=1)
    # A further restart with nothing new changes nothing.
    table = spend.run_spend_stream(spark, source, work, limit=D("500.00"), files_per_trigger=1)

    rows = [r for d in DELIVERIES.values() for r in d]
    cur = ledger.current_ledger(spark.createDataFrame(rows, LEDGER_SCHEMA))
    expected = costs.spend_by(cur, ["App", F.trunc("date", "month").alias("month")])
    assert canon(spend.monthly_spend(table.current()).collect()) == canon(expected.collect())

    alerts = {(r.App, r.month): (r.alerted_at, r.spend_at_alert) for r in spend.budget_alerts(table.current()).collect()}
    assert alerts == _brute_alerts(rows, 40000)
    assert ("lab", dt.date(2025, 1, 1)) in alerts


def test_landing_stream_reads_files_from_folders_named_after_them(spark, tmp_path):
    name = "landing/b+c/50% off/Batting.csv"
    lines = [(name, line) for line in (BATTING.header, "p1,2000,1,AAA,AL,1")]
    source, table, ck = (str(tmp_path / p) for p in ("landing", "curated", "ck"))
    spark.createDataFrame(lines, "file_name string, line string").coalesce(1).write.partitionBy("file_name").text(source)
    landing_stream.start_landing_ingest(spark, source, table, ck).awaitTermination()
    assert [(r.file_name, r.line_no, r.playerID) for r in landing_stream.read_curated(spark, table).collect()] == [(name, 2, "p1")]


def test_landing_stream_takes_many_small_files_in_one_batch(spark, tmp_path):
    """The number of batches, and of files in the table, follows the landed bytes, not the landed files."""
    source, table, ck = (str(tmp_path / p) for p in ("landing", "curated", "ck"))
    for i in range(100):
        os.makedirs(os.path.join(source, f"run-{i}"))
        with open(os.path.join(source, f"run-{i}", "Batting.csv"), "w") as fh:
            fh.write(f"{BATTING.header}\np{i},2000,1,AAA,AL,1\np{i},2001,1,AAA,AL,1\n")
    q = landing_stream.start_landing_ingest(spark, source, table, ck, files_per_trigger=None)
    q.awaitTermination()
    assert sum(p.numInputRows > 0 for p in q.recentProgress) == 1
    written = [f for _, _, files in os.walk(table) for f in files if f.endswith(".parquet")]
    assert len(written) == 2
    assert landing_stream.read_curated(spark, table).count() == 200


def test_ledger_upsert_resumes_and_ignores_remerges(spark, tmp_path):
    rows = [r for d in DELIVERIES.values() for r in d]
    exports = spark.createDataFrame(rows, LEDGER_SCHEMA)
    table, log = str(tmp_path / "ledger"), str(tmp_path / "log")
    first_day = exports.where(F.col("exported_at") < F.lit(ts(2)))
    upsert_ledger(spark, first_day, table, log)
    got = upsert_ledger(spark, exports, table, log)
    again = upsert_ledger(spark, exports, table, log)
    expected = ledger.current_ledger(exports)
    assert canon(got.collect()) == canon(expected.collect()) == canon(again.collect())
    assert got.count() == 6


def test_ledger_upsert_repeats_a_day_that_was_not_logged(spark, tmp_path):
    rows = [r for d in DELIVERIES.values() for r in d]
    exports = spark.createDataFrame(rows, LEDGER_SCHEMA)
    table, log = str(tmp_path / "ledger"), str(tmp_path / "log")
    upsert_ledger(spark, exports.where(F.col("exported_at") < F.lit(ts(2))), table, log)
    # A stop after writing day 2, before it was logged.
    merge_days(exports.where((F.col("exported_at") >= F.lit(ts(2))) & (F.col("exported_at") < F.lit(ts(3)))), table)
    got = upsert_ledger(spark, exports, table, log)
    assert canon(got.collect()) == canon(ledger.current_ledger(exports).collect())


def test_forecast_recovers_a_linear_trend_and_predicts_held_out_months(spark):
    # Made-up monthly spend: 100 + 10 per month for 12 months, then 3 held-out months.
    rows = []
    for i in range(15):
        month = dt.date(2024 + i // 12, i % 12 + 1, 1)
        rows.append((i, month, "compute", "ondemand:a", D(100 + 10 * i), "shop", "prod", "o", "c", dt.datetime(2026, 1, 1)))
    full = spark.createDataFrame(rows, LEDGER_SCHEMA)
    train = full.where(F.col("date") < F.lit(dt.date(2025, 1, 1)))
    model = fit_trend(monthly_app_spend(train)).first()
    assert np.isclose(model.slope, 10.0) and np.isclose(model.intercept, 100.0)
    pred = {r.month: r.forecast_spend for r in forecast(fit_trend(monthly_app_spend(train)), 3).collect()}
    actual = {r.date: float(r.amount) for r in full.where(F.col("date") >= F.lit(dt.date(2025, 1, 1))).collect()}
    assert set(pred) == set(actual)
    assert all(np.isclose(pred[m], actual[m]) for m in actual)
