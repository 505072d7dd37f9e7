"""Cost ledger jobs over ``cost_lines``: each takes (spark, root) and returns a DataFrame.

Unless stated otherwise a job works on the current ledger: per line_id, the row with the
greatest exported_at, so restatements replace earlier versions and re-deliveries count once.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions.columns import rounded_ratio
from statlake.operators import costs, forecast, ledger
from statlake.sources.tables import read_table
from statlake.specs import TAGS

DEFAULT_APP = "ledgerline"
DEFAULT_AS_OF = dt.date(2025, 12, 15)
DEFAULT_LIMIT = Decimal("500.00")
RULE = "=" * 60


def lines_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cost_lines")


def current(spark: SparkSession, root: str) -> DataFrame:
    return ledger.current_ledger(lines_of(spark, root))


def cost_by_driver(spark: SparkSession, root: str) -> DataFrame:
    return costs.cost_by_driver(current(spark, root))


def cost_drivers_ranked(spark: SparkSession, root: str) -> DataFrame:
    return costs.cost_drivers_ranked(current(spark, root))


def cost_total(spark: SparkSession, root: str) -> DataFrame:
    return costs.cost_total(current(spark, root))


def tag_coverage(spark: SparkSession, root: str) -> DataFrame:
    return costs.tag_coverage(current(spark, root))


def tag_coverage_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return costs.tag_coverage_by_spend(current(spark, root))


def tag_gaps(spark: SparkSession, root: str) -> DataFrame:
    return costs.tag_gaps(current(spark, root))


def cost_report(spark: SparkSession, root: str) -> DataFrame:
    return costs.cost_report(current(spark, root))


def cost_by_category(spark: SparkSession, root: str) -> DataFrame:
    return costs.cost_by_category(current(spark, root))


def monthly_run_rate(spark: SparkSession, root: str) -> DataFrame:
    return costs.monthly_run_rate(current(spark, root))


def category_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    return costs.category_monthly_spend(current(spark, root))


def compute_spot_share(spark: SparkSession, root: str) -> DataFrame:
    return costs.compute_spot_share(current(spark, root))


def savings_estimate(spark: SparkSession, root: str) -> DataFrame:
    return costs.savings_estimate(current(spark, root))


def budget_actual(spark: SparkSession, root: str, limit: Decimal = DEFAULT_LIMIT) -> DataFrame:
    return costs.budget_actual(current(spark, root), limit)


def budget_forecast(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, limit: Decimal = DEFAULT_LIMIT
) -> DataFrame:
    return costs.budget_forecast(lines_of(spark, root), as_of, limit)


def app_scoped_lines(spark: SparkSession, root: str, app: str = DEFAULT_APP) -> DataFrame:
    return costs.app_scoped_lines(current(spark, root), app)


def app_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return costs.app_month_over_month(current(spark, root))


def cost_center_chargeback(spark: SparkSession, root: str) -> DataFrame:
    return costs.cost_center_chargeback(current(spark, root))


def untagged_cost_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Charge every cent to a cost center: untagged spend is spread over those of its month."""
    return costs.untagged_cost_allocation(current(spark, root))


def owner_spend_attribution(spark: SparkSession, root: str) -> DataFrame:
    return costs.owner_spend_attribution(current(spark, root))


def late_cost_lines(spark: SparkSession, root: str, lag_days: int = 30) -> DataFrame:
    return ledger.late_lines(lines_of(spark, root), lag_days)


def month_close_restatements(spark: SparkSession, root: str) -> DataFrame:
    return ledger.month_close_restatements(lines_of(spark, root))


def ledger_quality_report(spark: SparkSession, root: str) -> DataFrame:
    lines = lines_of(spark, root)
    return costs.ledger_quality_report(spark, lines, ledger.line_history(lines))


def app_budget_review(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each App's months against the limits in the app_budgets table."""
    return costs.app_budget_review(lines_of(spark, root), read_table(spark, root, "app_budgets"), as_of)


def spend_anomalies(spark: SparkSession, root: str, k: float = 2.0) -> DataFrame:
    """Months in which an App's spend left its own trend."""
    return forecast.spend_anomalies(current(spark, root), k)


def commitment_plan(spark: SparkSession, root: str) -> DataFrame:
    """How much steady production compute to commit to, and how well each commitment would be used."""
    return costs.commitment_plan(current(spark, root))


def report_text(spark: SparkSession, cur: DataFrame, tags=TAGS) -> DataFrame:
    """Render the cost report as fixed-width text lines, numbered from 1.

    Each section row knows its line number; the total's row also brings the headings.
    """
    r = costs.report_sections(cur, tags)
    n, money = F.col("drivers"), F.format_string("%10s", F.col("spend").cast("string"))
    share = F.when(F.col("share_pct").isNull(), F.lit("NULL")).otherwise(F.format_string("%.1f", F.col("share_pct")))
    pct = rounded_ratio(F.col("populated") * 100, F.col("rows"), 0, half_even=True)
    order = F.create_map(*[x for i, t in enumerate(tags) for x in (F.lit(t), F.lit(i))])

    def line(number, *parts):
        return F.struct(number.cast("int").alias("line_no"), F.concat(*parts).alias("line"))

    driver = line(
        F.col("rank") + 3,
        F.lit("  "), F.format_string("%-20s", "service"), F.lit(" "), F.format_string("%-30s", "usage_type"),
        F.lit(" $"), money, F.lit("  ("), share, F.lit("%)"),
    )
    tag = line(
        n + 10 + order[F.col("tag")],
        F.lit("  "), F.format_string("%-15s", "tag"), F.lit(" "),
        F.col("populated").cast("string"), F.lit("/"), F.col("rows").cast("string"), F.lit(" ("),
        F.when(pct.isNull(), F.lit("NULL")).otherwise(F.format_string("%.0f", pct)), F.lit("%)"),
    )
    total = line(n + 5, F.lit("  "), F.format_string("%-20s", F.lit("TOTAL")), F.lit(" " * 31), F.lit(" $"), money)
    top = [line(F.lit(i), F.lit(x)) for i, x in ((1, RULE), (2, "COST DRIVERS (sorted by spend)"), (3, RULE))]
    below = [line(n + i, F.lit(x)) for i, x in ((4, ""), (6, ""), (7, RULE), (8, "TAG COVERAGE"), (9, RULE))]
    lines = (
        F.when(F.col("section") == "driver", F.array(driver))
        .when(F.col("section") == "tag", F.array(tag))
        .otherwise(F.array(*top, total, *below))
    )
    return r.select(F.explode(lines).alias("l")).select("l.line_no", "l.line").orderBy("line_no")


def cost_report_text(spark: SparkSession, root: str) -> DataFrame:
    return report_text(spark, current(spark, root))


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the cost queries return, for tests.

# A tag is present when it holds a character outside Unicode white space.
_PRESENT = r"regexp_matches({c}, '[^\t\n\x0B\f\r\x{{85}}\pZ]')"
_STRIP = r"regexp_replace({c}, '^[\t\n\x0B\f\r\x{{85}}\pZ]+|[\t\n\x0B\f\r\x{{85}}\pZ]+$', '', 'g')"


def present_sql(c: str) -> str:
    return f"COALESCE({_PRESENT.format(c=c)}, FALSE)"


def half_even_sql(n: str, d: str, digits: int) -> str:
    """Exact half-to-even rounding of integer n / d to ``digits`` decimals, as DuckDB SQL."""
    s = 10**digits
    an, ad = f"(ABS({n})::HUGEINT * {s})", f"ABS({d})::HUGEINT"
    q0 = f"({an} // NULLIF({ad}, 0))"
    r2 = f"(2 * ({an} - {q0} * {ad}))"
    bump = f"(CASE WHEN {r2} > {ad} OR ({r2} = {ad} AND {q0} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(SIGN({n}) * SIGN({d}) * CAST({q0} + {bump} AS DOUBLE) / {s})"


def _cents(c: str) -> str:
    return f"CAST(({c}) * 100 AS HUGEINT)"


def share_sql(part: str, whole: str) -> str:
    return half_even_sql(f"{_cents(part)} * 100", _cents(whole), 1)


def pct_sql(part: str, whole: str) -> str:
    return f"(CASE WHEN CAST({whole} AS DOUBLE) <> 0 THEN 100.0::DOUBLE * CAST({part} AS DOUBLE) / CAST({whole} AS DOUBLE) END)"


CURRENT_LEDGER_SQL = """ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY exported_at DESC) AS rn FROM cost_lines)
  WHERE rn = 1)"""

_CATEGORY_SQL = """CASE
    WHEN service = 'compute' AND starts_with(usage_type, 'ondemand:') THEN 'ondemand_compute'
    WHEN service = 'compute' AND starts_with(usage_type, 'spot:') THEN 'spot_compute'
    WHEN service = 'block-storage' THEN 'block_volumes'
    WHEN service = 'object-storage' THEN 'object_storage'
    WHEN service = 'monitoring' THEN 'monitoring'
    WHEN service IN ('functions', 'key-service') THEN 'functions_and_keys'
    ELSE 'other' END"""

COST_BY_DRIVER_SQL = f"""WITH {CURRENT_LEDGER_SQL}
SELECT service, usage_type, CAST(SUM(amount) AS DECIMAL(28, 2)) AS spend, COUNT(*)::BIGINT AS lines
FROM ledger GROUP BY service, usage_type"""

COST_TOTAL_SQL = f"""WITH {CURRENT_LEDGER_SQL}
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28, 2)) AS spend, COUNT(*)::BIGINT AS lines,
       MIN(date) AS first_date, MAX(date) AS last_date FROM ledger"""

COST_DRIVERS_RANKED_SQL = f"""WITH {CURRENT_LEDGER_SQL},
d AS (SELECT service, usage_type, CAST(SUM(amount) AS DECIMAL(28, 2)) AS spend FROM ledger GROUP BY service, usage_type),
t AS (SELECT COALESCE(SUM(amount), 0) AS total FROM ledger)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY spend DESC, service, usage_type) AS INTEGER) AS rank,
       service, usage_type, spend, {share_sql("spend", "total")} AS share_pct
FROM d, t"""

TAG_COVERAGE_SQL = f"""WITH {CURRENT_LEDGER_SQL},
u AS ({" UNION ALL ".join(f"SELECT '{t}' AS tag, {present_sql(t)} AS p FROM ledger" for t in TAGS)})
SELECT tag, COUNT(*) FILTER (WHERE p)::BIGINT AS populated, COUNT(*)::BIGINT AS rows,
       CASE WHEN COUNT(*) > 0 THEN 100.0::DOUBLE * COUNT(*) FILTER (WHERE p) / COUNT(*) END AS pct
FROM u GROUP BY tag"""

TAG_COVERAGE_BY_SPEND_SQL = f"""WITH {CURRENT_LEDGER_SQL},
u AS ({" UNION ALL ".join(f"SELECT '{t}' AS tag, {present_sql(t)} AS p, amount FROM ledger" for t in TAGS)}),
g AS (SELECT tag, CAST(COALESCE(SUM(amount) FILTER (WHERE p), 0) AS DECIMAL(28, 2)) AS tagged_spend,
             CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28, 2)) AS total_spend FROM u GROUP BY tag)
SELECT tag, tagged_spend, total_spend, {pct_sql("tagged_spend", "total_spend")} AS pct FROM g"""

TAG_GAPS_SQL = f"""WITH {CURRENT_LEDGER_SQL},
u AS ({" UNION ALL ".join(f"SELECT '{t}' AS tag, {present_sql(t)} AS p, service, Env, amount FROM ledger" for t in TAGS)})
SELECT tag, service, Env, COUNT(*)::BIGINT AS missing, CAST(SUM(amount) AS DECIMAL(28, 2)) AS spend
FROM u WHERE NOT p GROUP BY tag, service, Env"""

COST_REPORT_SQL = f"""WITH {CURRENT_LEDGER_SQL},
d AS (SELECT service, usage_type, CAST(SUM(amount) AS DECIMAL(28, 2)) AS spend FROM ledger GROUP BY service, usage_type),
t AS (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28, 2)) AS total FROM ledger),
u AS ({" UNION ALL ".join(f"SELECT '{t}' AS tag, {present_sql(t)} AS p FROM ledger" for t in TAGS)})
SELECT 'driver' AS section, CAST(ROW_NUMBER() OVER (ORDER BY spend DESC, service, usage_type) AS INTEGER) AS rank,
       service, usage_type, NULL::VARCHAR AS tag, spend, {share_sql("spend", "total")} AS share_pct,
       NULL::BIGINT AS populated, NULL::BIGINT AS rows, NULL::DOUBLE AS pct
FROM d, t
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, total, NULL, NULL, NULL, NULL FROM t
UNION ALL
SELECT 'tag', NULL, NULL, NULL, tag, NULL, NULL, COUNT(*) FILTER (WHERE p)::BIGINT, COUNT(*)::BIGINT,
       CASE WHEN COUNT(*) > 0 THEN 100.0::DOUBLE * COUNT(*) FILTER (WHERE p) / COUNT(*) END
FROM u GROUP BY tag"""

COST_BY_CATEGORY_SQL = f"""WITH {CURRENT_LEDGER_SQL},
c AS (SELECT {_CATEGORY_SQL} AS category, amount FROM ledger),
t AS (SELECT COALESCE(SUM(amount), 0) AS total FROM ledger),
g AS (SELECT category, CAST(SUM(amount) AS DECIMAL(28, 2)) AS spend, COUNT(*)::BIGINT AS lines FROM c GROUP BY category)
SELECT category, spend, lines, {share_sql("spend", "total")} AS share_pct FROM g, t"""

MONTHLY_RUN_RATE_SQL = f"""WITH {CURRENT_LEDGER_SQL},
m AS (SELECT COUNT(DISTINCT date_trunc('month', date))::BIGINT AS months FROM ledger),
g AS (SELECT {_CATEGORY_SQL} AS category, CAST(SUM(amount) AS DECIMAL(28, 2)) AS spend FROM ledger GROUP BY 1)
SELECT category, spend, months, CAST(spend AS DOUBLE) / months AS run_rate FROM g, m"""

CATEGORY_MONTHLY_SPEND_SQL = f"""WITH {CURRENT_LEDGER_SQL}
SELECT {_CATEGORY_SQL} AS category, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(SUM(amount) AS DECIMAL(28, 2)) AS spend, COUNT(*)::BIGINT AS lines
FROM ledger GROUP BY 1, 2"""

COMPUTE_SPOT_SHARE_SQL = f"""WITH {CURRENT_LEDGER_SQL},
g AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month,
    CAST(COALESCE(SUM(amount) FILTER (WHERE starts_with(usage_type, 'ondemand:')), 0) AS DECIMAL(28, 2)) AS ondemand_spend,
    CAST(COALESCE(SUM(amount) FILTER (WHERE starts_with(usage_type, 'spot:')), 0) AS DECIMAL(28, 2)) AS spot_spend
  FROM ledger
  WHERE service = 'compute' AND (starts_with(usage_type, 'ondemand:') OR starts_with(usage_type, 'spot:'))
  GROUP BY 1)
SELECT month, ondemand_spend, spot_spend, {pct_sql("spot_spend", "CAST(ondemand_spend + spot_spend AS DECIMAL(28, 2))")} AS spot_pct FROM g"""

SAVINGS_ESTIMATE_SQL = f"""WITH {CURRENT_LEDGER_SQL},
b AS (
  SELECT COUNT(DISTINCT date_trunc('month', date)) AS months,
    COALESCE(SUM(amount) FILTER (WHERE service = 'compute' AND starts_with(usage_type, 'ondemand:')), 0) AS od,
    COALESCE(SUM(amount) FILTER (WHERE service = 'object-storage' AND starts_with(usage_type, 'stored-bytes:')), 0) AS st
  FROM ledger),
r AS (SELECT CAST(od AS DOUBLE) / months AS ob, CAST(st AS DOUBLE) / months AS sb FROM b)
SELECT 'spot_instances' AS lever, ob AS monthly_base, 0.6::DOUBLE AS rate, ob * 0.6::DOUBLE AS monthly_savings,
       ob * 0.6::DOUBLE * 12 AS annual_savings FROM r
UNION ALL SELECT 'storage_lifecycle', sb, 0.4::DOUBLE, sb * 0.4::DOUBLE, sb * 0.4::DOUBLE * 12 FROM r
UNION ALL SELECT 'cluster_policy', NULL, NULL, 100.0::DOUBLE, 1200.0::DOUBLE FROM r
UNION ALL SELECT 'total', NULL, NULL, ob * 0.6::DOUBLE + sb * 0.4::DOUBLE + 100.0::DOUBLE,
       ob * 0.6::DOUBLE * 12 + sb * 0.4::DOUBLE * 12 + 1200.0::DOUBLE FROM r"""

BUDGET_ACTUAL_SQL = f"""WITH {CURRENT_LEDGER_SQL},
g AS (SELECT App, CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(amount) AS DECIMAL(28, 2)) AS spend
      FROM ledger WHERE App IS NOT NULL GROUP BY 1, 2)
SELECT App, month, spend, 100.0::DOUBLE * CAST(spend AS DOUBLE) / 500.0::DOUBLE AS pct_of_limit,
       spend > 400.00 AS alert FROM g"""

BUDGET_FORECAST_SQL = """WITH known AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY exported_at DESC) AS rn FROM cost_lines
    WHERE exported_at < TIMESTAMPTZ '2025-12-16 00:00:00+00') WHERE rn = 1),
g AS (SELECT App, CAST(SUM(amount) AS DECIMAL(28, 2)) AS mtd_spend FROM known
      WHERE App IS NOT NULL AND date BETWEEN DATE '2025-12-01' AND DATE '2025-12-15' GROUP BY App)
SELECT App, mtd_spend, CAST(mtd_spend AS DOUBLE) / 15.0 * 31.0 AS forecast,
       CAST(mtd_spend AS DOUBLE) / 15.0 * 31.0 > 500.0 AS alert FROM g"""

APP_SCOPED_LINES_SQL = f"""WITH {CURRENT_LEDGER_SQL}
SELECT line_id, date, service, usage_type, amount, App, Env, Owner, CostCenter, exported_at
FROM ledger WHERE App = '{DEFAULT_APP}'"""

APP_MONTH_OVER_MONTH_SQL = f"""WITH {CURRENT_LEDGER_SQL},
g AS (SELECT App, CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(amount) AS DECIMAL(28, 2)) AS spend
      FROM ledger WHERE App IS NOT NULL GROUP BY 1, 2)
SELECT a.App, a.month, a.spend, p.spend AS prev_spend, CAST(a.spend - p.spend AS DECIMAL(28, 2)) AS change,
       {pct_sql("(a.spend - p.spend)", "p.spend")} AS pct_change
FROM g a LEFT JOIN g p ON a.App = p.App AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

COST_CENTER_CHARGEBACK_SQL = f"""WITH {CURRENT_LEDGER_SQL}
SELECT CASE WHEN {present_sql("CostCenter")} THEN {_STRIP.format(c="CostCenter")} ELSE 'UNTAGGED' END AS cost_center,
       CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(amount) AS DECIMAL(28, 2)) AS spend,
       COUNT(*)::BIGINT AS lines
FROM ledger GROUP BY 1, 2"""

UNTAGGED_COST_ALLOCATION_SQL = f"""WITH {CURRENT_LEDGER_SQL},
g AS (SELECT CASE WHEN {present_sql("CostCenter")} THEN {_STRIP.format(c="CostCenter")} END AS cost_center,
             CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(amount) * 100 AS HUGEINT) AS direct
      FROM ledger GROUP BY 1, 2),
m AS (SELECT month, COALESCE(SUM(direct) FILTER (WHERE cost_center IS NULL), 0) AS pool,
             SUM(direct) FILTER (WHERE cost_center IS NOT NULL AND direct > 0) AS taken FROM g GROUP BY month),
t AS (SELECT cost_center, month, pool * direct // taken AS share, pool,
             ROW_NUMBER() OVER (PARTITION BY month ORDER BY abs(pool * direct % taken) DESC, cost_center) AS place
      FROM g JOIN m USING (month) WHERE cost_center IS NOT NULL AND direct > 0),
a AS (SELECT cost_center, month, share + CASE WHEN place <= abs(pool - SUM(share) OVER w) THEN sign(pool) ELSE 0 END AS share
      FROM t WINDOW w AS (PARTITION BY month)),
r AS (SELECT g.cost_center, month, direct, COALESCE(share, 0) AS share
      FROM g JOIN m USING (month) LEFT JOIN a USING (cost_center, month) WHERE g.cost_center IS NOT NULL OR taken IS NULL)
SELECT cost_center, month, {", ".join(f"CAST(CAST({v} AS DECIMAL(28, 0)) * 0.01 AS DECIMAL(28, 2)) AS {n}"
                                      for v, n in (("direct", "direct"), ("share", "allocated"), ("direct + share", "charged")))}
FROM r"""

OWNER_SPEND_ATTRIBUTION_SQL = f"""WITH {CURRENT_LEDGER_SQL},
g AS (
  SELECT CASE WHEN {present_sql("Owner")} THEN {_STRIP.format(c="Owner")} ELSE 'UNTAGGED' END AS owner,
         CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(amount) AS DECIMAL(28, 2)) AS spend,
         COUNT(*)::BIGINT AS lines
  FROM ledger GROUP BY 1, 2)
SELECT owner, month, spend, lines, {pct_sql("spend", "SUM(spend) OVER (PARTITION BY month)")} AS share_pct FROM g"""

LATE_COST_LINES_SQL = """WITH f AS (SELECT line_id, MIN(exported_at) AS first_at FROM cost_lines GROUP BY line_id),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY exported_at DESC) AS rn FROM cost_lines)
  WHERE rn = 1)
SELECT c.line_id, c.date, c.service, c.usage_type, c.App, c.amount, f.first_at AS first_exported_at,
       CAST(CAST(timezone('UTC', f.first_at) AS DATE) - c.date AS INTEGER) AS days_late
FROM cur c JOIN f USING (line_id)
WHERE timezone('UTC', f.first_at) >= CAST(c.date + INTERVAL 31 DAY AS TIMESTAMP)"""

LEDGER_QUALITY_REPORT_SQL = f"""WITH {CURRENT_LEDGER_SQL},
s AS (SELECT line_id, MIN(exported_at) AS first_at, COUNT(DISTINCT exported_at) AS versions FROM cost_lines GROUP BY line_id)
SELECT (SELECT COUNT(*) FROM cost_lines)::BIGINT AS rows,
       COUNT(*)::BIGINT AS line_ids,
       ((SELECT COUNT(*) FROM cost_lines) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cost_lines)))::BIGINT AS redelivered_rows,
       COUNT(*) FILTER (WHERE versions >= 2)::BIGINT AS restated_line_ids,
       COUNT(*) FILTER (WHERE timezone('UTC', first_at) >= CAST(l.date + INTERVAL 31 DAY AS TIMESTAMP))::BIGINT AS late_line_ids,
       COUNT(*) FILTER (WHERE NOT ({" AND ".join(present_sql(t) for t in TAGS)}))::BIGINT AS untagged_rows
FROM ledger l JOIN s USING (line_id)"""

MONTH_CLOSE_RESTATEMENTS_SQL = """WITH v AS (SELECT DISTINCT ON (line_id, exported_at) * FROM cost_lines),
h AS (
  SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
         LEAD(exported_at) OVER (PARTITION BY line_id ORDER BY exported_at) AS next_at,
         MIN(exported_at) OVER (PARTITION BY line_id) AS first_at,
         COUNT(*) OVER (PARTITION BY line_id) AS versions
  FROM v),
c AS (SELECT *, CAST(month + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AS close_ts,
             timezone('UTC', exported_at) AS ex, timezone('UTC', next_at) AS nx, timezone('UTC', first_at) AS fx FROM h),
g AS (
  SELECT month,
    CAST(COALESCE(SUM(amount) FILTER (WHERE ex < close_ts AND (nx IS NULL OR nx >= close_ts)), 0) AS DECIMAL(28, 2)) AS closed_spend,
    CAST(COALESCE(SUM(amount) FILTER (WHERE next_at IS NULL), 0) AS DECIMAL(28, 2)) AS final_spend,
    COUNT(*) FILTER (WHERE next_at IS NULL AND fx >= close_ts)::BIGINT AS late_lines,
    COUNT(*) FILTER (WHERE next_at IS NULL AND versions >= 2)::BIGINT AS restated_lines
  FROM c GROUP BY month)
SELECT month, closed_spend, final_spend, CAST(final_spend - closed_spend AS DECIMAL(28, 2)) AS delta,
       late_lines, restated_lines FROM g"""


def spend_forecast_model(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Per App, a linear trend of monthly spend and a forecast of the next ``horizon`` months."""
    from statlake.operators.forecast import spend_forecast

    return spend_forecast(current(spark, root), horizon)


COMMITMENT_PLAN_SQL = r"""
WITH cur AS (
  SELECT * FROM cost_lines QUALIFY ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY exported_at DESC) = 1
), days AS (
  SELECT unnest(generate_series((SELECT MIN(date) FROM cur), (SELECT MAX(date) FROM cur), INTERVAL 1 DAY))::DATE AS date
), daily AS (
  SELECT date, COALESCE(SUM(amount), 0)::DECIMAL(28,2) AS spend
  FROM days LEFT JOIN (
    SELECT date, amount FROM cur WHERE service = 'compute' AND usage_type LIKE 'ondemand:%'
      AND lower(regexp_replace(Env, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) = 'prod'
  ) USING (date) GROUP BY date
), plan AS (
  SELECT level, (SELECT MAX(c.spend) FROM daily c
                 WHERE (SELECT COUNT(*) FROM daily d WHERE d.spend >= c.spend) * 100 >= level * (SELECT COUNT(*) FROM daily)) AS commitment
  FROM (VALUES (50), (75), (90), (95), (100)) v(level)
), sums AS (
  SELECT level, commitment, SUM(LEAST(spend, commitment))::DECIMAL(28,2) AS covered, SUM(spend) AS total, COUNT(*) AS days
  FROM plan, daily GROUP BY ALL
)
SELECT level, commitment, covered, 100.0 * covered::DOUBLE / NULLIF(total::DOUBLE, 0) AS covered_pct,
       100.0 * covered::DOUBLE / NULLIF((commitment * days)::DOUBLE, 0) AS used_pct
FROM sums
"""
