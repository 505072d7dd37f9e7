"""Monthly spend forecast per application: a least-squares linear trend per App.

The fit uses only sums (n, Σx, Σy, Σxy, Σx²) per App, so it is one grouped aggregation with
map-side partial aggregation; no App's history is ever collected into one place. Months with
no lines count as zero spend between an App's first and last month, so gaps pull the trend
down instead of being skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.columns import month_start


def monthly_app_spend(ledger: DataFrame) -> DataFrame:
    """Spend per (App, month) for lines with an App, months as a running month index."""
    per = ledger.where(F.col("App").isNotNull()).groupBy("App", month_start("date").alias("month")).agg(
        F.sum("amount").cast("double").alias("spend")
    )
    return per.withColumn(
        "m", (F.year("month") * 12 + F.month("month") - 1).cast("long")
    )


def fit_trend(monthly: DataFrame) -> DataFrame:
    """Per App: slope and intercept of spend against month index, plus the fitted span.

    Missing months inside an App's span are zeros: they add to n and Σx and Σx² but not to
    the spend sums, which the closed-form sums below account for.
    """
    sums = monthly.groupBy("App").agg(
        F.min("m").alias("m0"),
        F.max("m").alias("m1"),
        F.sum("spend").alias("sy"),
        F.sum(F.col("spend") * F.col("m")).alias("sxy_raw"),
    )
    n = F.col("m1") - F.col("m0") + 1
    # Centre x on m0 so the sums stay small: x = m - m0 in 0..n-1.
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    sxy = F.col("sxy_raw") - F.col("m0") * F.col("sy")
    denom = n * sxx - sx * sx
    slope = F.when(denom != 0, (n * sxy - sx * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * sx) / n
    return sums.select(
        "App", "m0", "m1", n.cast("long").alias("months"), slope.alias("slope"), intercept.alias("intercept")
    )


def forecast(model: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast spend for the ``horizon`` months after each App's last month (never below 0)."""
    ahead = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    m = F.col("m1") + F.col("h")
    x = m - F.col("m0")
    month = F.make_date((m / 12).cast("int"), (m % 12 + 1).cast("int"), F.lit(1))
    return ahead.select(
        "App",
        month.alias("month"),
        F.col("h").cast("int").alias("months_ahead"),
        F.greatest(F.col("intercept") + F.col("slope") * x, F.lit(0.0)).alias("forecast_spend"),
        "slope",
        "intercept",
        "months",
    )


def spend_forecast(ledger: DataFrame, horizon: int = 3) -> DataFrame:
    return forecast(fit_trend(monthly_app_spend(ledger)), horizon)


def spend_anomalies(ledger: DataFrame, k: float = 2.0) -> DataFrame:
    """Months whose spend is more than ``k`` standard deviations off the App's own straight trend.

    The trend is the least-squares line over all of the App's months with lines. Apps with fewer
    than three such months, or that follow their trend to half a cent, have none.
    """
    month = month_start("date")
    spend = (
        ledger.where(F.col("App").isNotNull() & F.col("date").isNotNull())
        .groupBy("App", month.alias("month"))
        .agg(F.sum("amount").cast("decimal(28,2)").alias("spend"))
        .withColumn("x", ((F.year("month") - 2020) * 12 + F.month("month")).cast("double"))
        .withColumn("y", F.col("spend").cast("double"))
    )
    app = Window.partitionBy("App")
    trend = spend.select(
        "*",
        F.count("*").over(app).alias("n"),
        (F.regr_intercept("y", "x").over(app) + F.regr_slope("y", "x").over(app) * F.col("x")).alias("expected"),
    ).where("n >= 3")
    off = trend.withColumn("deviation", F.col("y") - F.col("expected"))
    sd = F.sqrt(F.sum(F.col("deviation") * F.col("deviation")).over(app) / (F.col("n") - 2))
    return (
        off.withColumn("sd", sd)
        .where((F.col("sd") >= 0.005) & (F.abs("deviation") > F.col("sd") * k))
        .select("App", "month", "spend", "expected", "deviation", (F.col("deviation") / F.col("sd")).alias("sds"))
    )
