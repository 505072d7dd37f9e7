"""Spend analytics over a ledger: drivers, shares, tags, categories, run rates, savings, budgets.

Money stays DECIMAL end to end, so totals are exact to the cent and independent of row order.
Each report reads the ledger once: totals, shares and ranks come from its small rollup per driver,
category or month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.functions.columns import (
    category,
    is_present,
    money_percent,
    month_start,
    percent_of,
    strip_blanks,
    tag_or_untagged,
    utc_day_start,
)
from statlake.operators.ledger import arrived_after, known_at
from statlake.operators.ranking import number_rows
from statlake.specs import TAGS

MONEY = "decimal(28,2)"


def _zero():
    """0.00 as a ledger amount (built per call: a Column needs an active session)."""
    return F.lit(0).cast("decimal(18,2)")


def spend_by(ledger: DataFrame, dims: Sequence[str | object]) -> DataFrame:
    """Summed amount and line count per group (a grand total when ``dims`` is empty)."""
    return ledger.groupBy(*dims).agg(
        F.sum("amount").cast(MONEY).alias("spend"), F.count(F.lit(1)).alias("lines")
    )


def rollup_total(col: str = "spend"):
    """The sum of a column over a rollup that is small because few groups exist."""
    return F.sum(col).over(Window.partitionBy()).cast(MONEY)


def with_share(df: DataFrame, total, col: str = "spend") -> DataFrame:
    """Add ``share_pct``: 100 * spend / total, half-even to 1 decimal, NULL when total is 0."""
    return df.withColumn("share_pct", percent_of(F.col(col), total))


def rank_drivers(drivers: DataFrame) -> DataFrame:
    """Rank drivers by spend descending, ties by service then usage_type, ranks distinct.

    Any number of drivers is ranked over range partitions, never in one task.
    """
    ranked = number_rows(drivers, "rank", F.col("spend").desc(), F.col("service").asc(), F.col("usage_type").asc())
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def cost_by_driver(ledger: DataFrame) -> DataFrame:
    return spend_by(ledger, ["service", "usage_type"])


def cost_drivers_ranked(ledger: DataFrame) -> DataFrame:
    ranked = rank_drivers(cost_by_driver(ledger))
    total = ranked.agg(F.sum("spend").cast(MONEY)).scalar()
    return with_share(ranked, total).select("rank", "service", "usage_type", "spend", "share_pct")


def cost_total(ledger: DataFrame) -> DataFrame:
    return ledger.agg(
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY).alias("spend"),
        F.count(F.lit(1)).alias("lines"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _tag_rows(one_row: DataFrame, per_tag: dict[str, list[tuple[str, object]]]) -> DataFrame:
    """Turn one wide row into one row per tag (an unpivot of aggregate columns)."""
    structs = [
        F.struct(F.lit(tag).alias("tag"), *[F.col(c).alias(name) for name, c in cols])
        for tag, cols in per_tag.items()
    ]
    return one_row.select(F.explode(F.array(*structs)).alias("t")).select("t.*")


def tag_coverage(ledger: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Per tag: rows carrying it, all rows, and the percent (row-weighted), in one pass."""
    wide = ledger.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_present(t)).alias(f"_p_{t}") for t in tags],
    )
    rows = _tag_rows(wide, {t: [("populated", f"_p_{t}"), ("rows", "_rows")] for t in tags})
    return rows.withColumn(
        "pct", F.when(F.col("rows") != 0, F.lit(100.0) * F.col("populated") / F.col("rows"))
    )


def tag_coverage_by_spend(ledger: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Per tag: spend on lines carrying it, all spend, and the percent of spend."""
    wide = ledger.agg(
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY).alias("_total"),
        *[
            F.coalesce(F.sum(F.when(is_present(t), F.col("amount"))), _zero()).cast(MONEY).alias(f"_s_{t}")
            for t in tags
        ],
    )
    rows = _tag_rows(wide, {t: [("tagged_spend", f"_s_{t}"), ("total_spend", "_total")] for t in tags})
    return rows.withColumn("pct", money_percent("tagged_spend", "total_spend"))


def tag_gaps(ledger: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Rows missing each tag and their spend, per (tag, service, Env as landed)."""
    flags = F.array(*[F.struct(F.lit(t).alias("tag"), is_present(t).alias("present")) for t in tags])
    exploded = ledger.select("service", "Env", "amount", F.explode(flags).alias("f"))
    return (
        exploded.where(~F.col("f.present"))
        .groupBy(F.col("f.tag").alias("tag"), "service", "Env")
        .agg(F.count(F.lit(1)).alias("missing"), F.sum("amount").cast(MONEY).alias("spend"))
    )


def report_sections(ledger: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """The rows of `cost_report`, and `drivers`, the number of driver rows.

    The ledger is read once, into a rollup per driver that also counts lines and tags. The rollup is
    ranked over range partitions; only its totals meet in one row.
    """
    per = ledger.groupBy("service", "usage_type").agg(
        F.sum("amount").cast(MONEY).alias("spend"),
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_present(t)).alias(f"_p_{t}") for t in tags],
    )
    ranked = rank_drivers(per)
    one = ranked.agg(
        F.coalesce(F.sum("spend"), _zero()).cast(MONEY).alias("total"),
        F.count("*").cast("int").alias("drivers"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("_rows"),
        *[F.coalesce(F.sum(f"_p_{t}"), F.lit(0)).alias(f"_p_{t}") for t in tags],
    )

    def row(section: str, **given):
        kinds = {"rank": "int", "service": "string", "usage_type": "string", "tag": "string", "spend": MONEY}
        kinds |= {"populated": "long", "rows": "long"}
        values = [given.get(k, F.lit(None)).cast(t).alias(k) for k, t in kinds.items()]
        return F.struct(F.lit(section).alias("section"), *values)

    driver = row("driver", **{c: F.col(c) for c in ("rank", "service", "usage_type", "spend")})
    rest = [row("total", spend=F.col("total"))]
    rest += [row("tag", tag=F.lit(t), populated=F.col(f"_p_{t}"), rows=F.col("_rows")) for t in tags]
    totals = one.select(F.struct("drivers", "total")).scalar()
    sections = ranked.select(totals.alias("of"), driver.alias("r")).select("of.*", "r")
    sections = sections.unionByName(one.select("drivers", "total", F.explode(F.array(*rest)).alias("r")))
    return sections.select("drivers", "total", "r.*").select(
        "section", "rank", "service", "usage_type", "tag", "spend",
        F.when(F.col("section") == "driver", percent_of(F.col("spend"), F.col("total"))).alias("share_pct"),
        "populated", "rows",
        F.when(F.col("rows") != 0, F.lit(100.0) * F.col("populated") / F.col("rows")).alias("pct"),
        "drivers",
    )


def cost_report(ledger: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Drivers ranked with shares, the grand total and tag coverage, stacked in one result.

    Columns not meaningful for a section are NULL.
    """
    return report_sections(ledger, tags).drop("drivers")


def with_category(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("category", category())


def cost_by_category(ledger: DataFrame) -> DataFrame:
    """Spend, lines and half-even share per spend category (first matching rule wins)."""
    per = spend_by(with_category(ledger), ["category"])
    return with_share(per, rollup_total()).select("category", "spend", "lines", "share_pct")


def monthly_run_rate(ledger: DataFrame) -> DataFrame:
    """Per category: spend, the ledger's month count, and spend per month.

    Months are those of usage dates over the whole ledger, counted in the rollup per category and month.
    """
    per = spend_by(with_category(ledger), ["category", month_start("date").alias("month")])
    per = per.withColumn("months", F.size(F.collect_set("month").over(Window.partitionBy())).cast("long"))
    per = per.groupBy("category", "months").agg(F.sum("spend").cast(MONEY).alias("spend"))
    rate = F.when(F.col("months") != 0, F.col("spend").cast("double") / F.col("months"))
    return per.select("category", "spend", "months", rate.alias("run_rate"))


def category_monthly_spend(ledger: DataFrame) -> DataFrame:
    return spend_by(with_category(ledger), ["category", month_start("date").alias("month")])


def compute_spot_share(ledger: DataFrame) -> DataFrame:
    """Per month: on-demand and spot compute spend and the spot percent of both."""
    compute = ledger.where(F.col("service") == "compute")
    od = F.col("usage_type").startswith("ondemand:")
    spot = F.col("usage_type").startswith("spot:")
    per = (
        compute.where(od | spot)
        .groupBy(month_start("date").alias("month"))
        .agg(
            F.coalesce(F.sum(F.when(od, F.col("amount"))), _zero()).cast(MONEY).alias("ondemand_spend"),
            F.coalesce(F.sum(F.when(spot, F.col("amount"))), _zero()).cast(MONEY).alias("spot_spend"),
        )
    )
    both = (F.col("ondemand_spend") + F.col("spot_spend")).cast(MONEY)
    return per.withColumn("spot_pct", money_percent("spot_spend", both))


# Savings levers: name, monthly saving rate, and the monthly flat amount for the policy lever.
SPOT_RATE = 0.60
STORAGE_LIFECYCLE_RATE = 0.40
CLUSTER_POLICY_MONTHLY = 100.00
STORED_BYTES_PREFIX = "stored-bytes:"


def savings_estimate(ledger: DataFrame) -> DataFrame:
    """Monthly and annual savings per lever, plus their total, from one aggregation pass."""
    cat = category()
    stored = (F.col("service") == "object-storage") & F.col("usage_type").startswith(STORED_BYTES_PREFIX)
    base = ledger.agg(
        F.count_distinct(month_start("date")).alias("months"),
        F.coalesce(F.sum(F.when(cat == "ondemand_compute", F.col("amount"))), _zero()).alias("od"),
        F.coalesce(F.sum(F.when(stored, F.col("amount"))), _zero()).alias("stored"),
    )
    months = F.col("months")
    od_base = F.when(months != 0, F.col("od").cast("double") / months)
    st_base = F.when(months != 0, F.col("stored").cast("double") / months)
    od_month = od_base * F.lit(SPOT_RATE)
    st_month = st_base * F.lit(STORAGE_LIFECYCLE_RATE)
    flat = F.lit(CLUSTER_POLICY_MONTHLY)
    null = F.lit(None).cast("double")

    def lever(name, b, r, m, a):
        return F.struct(
            F.lit(name).alias("lever"), b.alias("monthly_base"), r.alias("rate"),
            m.alias("monthly_savings"), a.alias("annual_savings"),
        )

    rows = F.array(
        lever("spot_instances", od_base, F.lit(SPOT_RATE), od_month, od_month * 12),
        lever("storage_lifecycle", st_base, F.lit(STORAGE_LIFECYCLE_RATE), st_month, st_month * 12),
        lever("cluster_policy", null, null, flat, flat * 12),
        lever(
            "total", null, null, od_month + st_month + flat,
            od_month * 12 + st_month * 12 + flat * 12,
        ),
    )
    return base.select(F.explode(rows).alias("l")).select("l.*")


def _limit(limit) -> F.Column:
    return F.lit(Decimal(str(limit))).cast("decimal(18,2)")


def budget_actual(ledger: DataFrame, limit=Decimal("500.00"), threshold_pct: int = 80) -> DataFrame:
    """Per (App, month): spend, percent of the monthly limit, and an alert strictly above threshold."""
    lim = _limit(limit)
    per = spend_by(ledger.where(F.col("App").isNotNull()), ["App", month_start("date").alias("month")])
    return per.select(
        "App",
        "month",
        "spend",
        money_percent("spend", lim).alias("pct_of_limit"),
        (F.col("spend") > lim * F.lit(threshold_pct) / F.lit(100)).alias("alert"),
    )


def budget_forecast(
    lines: DataFrame, as_of: dt.date = dt.date(2025, 12, 15), limit=Decimal("500.00"), threshold_pct: int = 100
) -> DataFrame:
    """Per App: month-to-date spend as known on ``as_of``, a linear month-end forecast, and an alert.

    Known ledger: exports before the start (UTC) of the day after ``as_of``. Forecast =
    month-to-date spend / day of month * days in month.
    """
    day = F.lit(as_of)
    ledger = known_at(lines, utc_day_start(F.date_add(day, 1)))
    scope = ledger.where(
        F.col("App").isNotNull() & (F.col("date") >= F.trunc(day, "month")) & (F.col("date") <= day)
    )
    dom = as_of.day
    dim = (dt.date(as_of.year + as_of.month // 12, as_of.month % 12 + 1, 1) - dt.timedelta(days=1)).day
    lim = _limit(limit)
    per = scope.groupBy("App").agg(F.sum("amount").cast(MONEY).alias("mtd_spend"))
    forecast = F.col("mtd_spend").cast("double") / F.lit(float(dom)) * F.lit(float(dim))
    return per.select(
        "App",
        "mtd_spend",
        forecast.alias("forecast"),
        # Compared in exact decimals: a forecast equal to the limit never alerts.
        (F.col("mtd_spend") * F.lit(100 * dim) > lim * F.lit(threshold_pct * dom)).alias("alert"),
    )


def app_month_over_month(ledger: DataFrame) -> DataFrame:
    """Per (App, month): spend, the App's spend in the previous calendar month, and the change.

    The previous month is matched by calendar (a gap month gives NULL), via an equi-join on
    (App, month) against the same monthly table shifted by one month.
    """
    monthly = spend_by(ledger.where(F.col("App").isNotNull()), ["App", month_start("date").alias("month")])
    prev = monthly.select(
        "App", F.add_months("month", 1).alias("month"), F.col("spend").alias("prev_spend")
    )
    joined = monthly.join(prev, ["App", "month"], "left")
    change = (F.col("spend") - F.col("prev_spend")).cast(MONEY)
    return joined.select(
        "App", "month", "spend", "prev_spend", change.alias("change"),
        money_percent(change, "prev_spend").alias("pct_change"),
    )


def cost_center_chargeback(ledger: DataFrame) -> DataFrame:
    """Per (cost_center, month): spend and lines; untagged spend is its own UNTAGGED line."""
    return spend_by(
        ledger,
        [tag_or_untagged("CostCenter").alias("cost_center"), month_start("date").alias("month")],
    )


def untagged_cost_allocation(ledger: DataFrame) -> DataFrame:
    """Per (cost_center, month): its own spend, its share of the month's untagged spend, and their sum.

    Cost centers with spend above zero share the untagged spend in proportion. Shares are cut to
    whole cents toward zero; the cents left over go one each to those that lost most, ties to the
    lower name. Each month's charges add up to its spend. A month in which nobody can take untagged
    spend keeps it in a row without a cost center. The window holds a month's cost centers, not its lines.
    """
    center = F.when(is_present("CostCenter"), strip_blanks("CostCenter"))
    rows = spend_by(ledger, [center.alias("cost_center"), month_start("date").alias("month")])
    rows = rows.withColumn("cents", (F.col("spend") * 100).cast("decimal(18,0)"))
    month = Window.partitionBy("month")
    untagged, takes = F.col("cost_center").isNull(), F.expr("cost_center IS NOT NULL AND cents > 0")
    rows = rows.select(
        "*",
        takes.alias("takes"),
        F.sum(F.when(untagged, F.col("cents")).otherwise(0)).over(month).cast("decimal(18,0)").alias("pool"),
        F.sum(F.when(takes, F.col("cents"))).over(month).cast("decimal(18,0)").alias("taken"),
    ).where(~untagged | F.col("taken").isNull())
    rows = rows.select(
        "*",
        F.expr("CASE WHEN takes THEN (pool * cents) DIV taken ELSE 0 END").alias("share"),
        F.expr("CASE WHEN takes THEN abs((pool * cents) % taken) END").alias("lost"),
    )
    place = F.row_number().over(month.orderBy(F.col("lost").desc_nulls_last(), "cost_center"))
    left = F.col("pool") - F.sum("share").over(month)
    extra = F.when(F.col("takes") & (place <= F.abs(left)), F.signum(left).cast("int")).otherwise(0)
    money = ((F.col("share") + extra).cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast("decimal(28,2)")
    return rows.select("cost_center", "month", F.col("spend").alias("direct"), money.alias("allocated")).withColumn(
        "charged", (F.col("direct") + F.col("allocated")).cast("decimal(28,2)")
    )


def owner_spend_attribution(ledger: DataFrame) -> DataFrame:
    """Per (owner, month): spend, lines and share of the month's spend; untagged is UNTAGGED.

    The month total comes from a window partitioned by month over the (owner, month) rollup,
    so each task holds one month's owners.
    """
    per = spend_by(ledger, [tag_or_untagged("Owner").alias("owner"), month_start("date").alias("month")])
    month_total = F.sum("spend").over(Window.partitionBy("month"))
    return per.withColumn("share_pct", money_percent("spend", month_total))


def app_scoped_lines(ledger: DataFrame, app: str) -> DataFrame:
    """Ledger lines whose App equals ``app`` exactly (NULL never matches)."""
    return ledger.where(F.col("App") == F.lit(app))


def ledger_quality_report(spark: SparkSession, lines: DataFrame, hist: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """One row: rows, line ids, re-delivered rows, restated and late line ids, untagged current rows.

    ``hist`` is the line history of ``lines``; its latest versions form the current ledger.
    """
    rows = lines.agg(F.count(F.lit(1))).scalar()
    lacking = F.lit(False)
    for t in tags:
        lacking = lacking | ~is_present(t)
    cur = hist.where("is_current").agg(
        F.count(F.lit(1)).alias("line_ids"),
        # Rows equal in (line_id, exported_at) are copies, so distinct rows are the lines' versions.
        F.coalesce(F.sum("versions"), F.lit(0)).alias("distinct_rows"),
        F.count_if(F.col("versions") >= 2).alias("restated_line_ids"),
        F.count_if(arrived_after("first_at", "date", 30)).alias("late_line_ids"),
        F.count_if(lacking).alias("untagged_rows"),
    )
    return cur.select(
        rows.alias("rows"),
        "line_ids",
        (rows - F.col("distinct_rows")).alias("redelivered_rows"),
        "restated_line_ids",
        "late_line_ids",
        "untagged_rows",
    )


def app_budget_review(lines: DataFrame, budgets: DataFrame, as_of: dt.date = dt.date(2025, 12, 15)) -> DataFrame:
    """Per App and month: spend as known on ``as_of`` against the limit that held in that month.

    ``budgets`` has App, monthly_limit and from_month; a limit holds until the App's next one. The
    month of ``as_of`` is forecast in proportion to its days. Alerts compare exact decimals, so a
    value equal to its bound never alerts; without a limit they are NULL.
    """
    day = F.lit(as_of)
    known = known_at(lines, utc_day_start(F.date_add(day, 1))).where(F.col("App").isNotNull() & (F.col("date") <= day))
    spend = known.groupBy("App", month_start("date").alias("month")).agg(F.sum("amount").cast(MONEY).alias("spend"))
    held = budgets.select("App", "monthly_limit", "from_month").distinct()
    following = F.lead("from_month").over(Window.partitionBy("App").orderBy("from_month"))
    held = held.withColumn("until", following).withColumnRenamed("App", "of")
    rows = spend.join(
        held,
        (F.col("App") == F.col("of"))
        & (F.col("month") >= F.col("from_month"))
        & (F.col("until").isNull() | (F.col("month") < F.col("until"))),
        "left",
    )
    days = (dt.date(as_of.year + as_of.month // 12, as_of.month % 12 + 1, 1) - dt.timedelta(days=1)).day
    current = F.col("month") == F.trunc(day, "month")
    full = F.when(current, F.lit(days)).otherwise(1)
    passed = F.when(current, F.lit(as_of.day)).otherwise(1)
    return rows.select(
        "App", "month", "spend", "monthly_limit",
        (F.col("spend").cast("double") / passed * full).alias("forecast"),
        (F.col("spend") * 100 > F.col("monthly_limit") * 80).alias("actual_alert"),
        (F.col("spend") * full > F.col("monthly_limit") * passed).alias("forecast_alert"),
    )


def steady_compute_spend(ledger: DataFrame) -> DataFrame:
    """Spend on on-demand production compute for every calendar day of the ledger, 0.00 on days without any."""
    steady = (
        (F.col("service") == "compute")
        & F.col("usage_type").startswith("ondemand:")
        & (F.lower(strip_blanks("Env")) == "prod")
    )
    spent = ledger.groupBy("date").agg(F.sum(F.when(steady, F.col("amount"))).alias("spend"))
    days = spent.agg(F.min("date").alias("a"), F.max("date").alias("b")).where("a IS NOT NULL")
    days = days.select(F.explode(F.sequence("a", "b")).alias("date"))
    return days.join(spent, "date", "left").select("date", F.coalesce("spend", _zero()).cast(MONEY).alias("spend"))


def commitment_plan(ledger: DataFrame, levels: Sequence[int] = (50, 75, 90, 95, 100)) -> DataFrame:
    """Per level: the daily commitment that spend reaches on that percent of days, and how it would be used.

    covered is the spend that the commitment pays for, covered_pct its percent of all steady spend, and
    used_pct the percent of the commitment that is used. Levels lie between 1 and 100. A ledger
    without days gives no rows.
    """
    ranked = number_rows(steady_compute_spend(ledger), "place", F.col("spend").desc(), F.col("date").asc())
    days = ranked.count()
    places = {level: -(-level * days // 100) for level in levels}
    spend = {r["place"]: r["spend"] for r in ranked.where(F.col("place").isin(list(places.values()))).collect()}
    chosen = {level: F.lit(spend[place]).cast(MONEY) for level, place in places.items() if place in spend}
    covered = [F.sum(F.least("spend", c)).cast(MONEY).alias(f"_{level}") for level, c in chosen.items()]
    sums = ranked.agg(F.sum("spend").cast(MONEY).alias("total"), *covered)
    rows = [F.struct(F.lit(n).alias("level"), c.alias("commitment"), F.col(f"_{n}").alias("covered")) for n, c in chosen.items()]
    plan = sums.select("total", F.inline(F.array(*rows))) if rows else ranked.sparkSession.createDataFrame(
        [], f"total {MONEY}, level int, commitment {MONEY}, covered {MONEY}"
    )
    return plan.select(
        "level", "commitment", "covered",
        money_percent("covered", "total").alias("covered_pct"),
        money_percent("covered", F.col("commitment") * days).alias("used_pct"),
    )
