"""Activity-versus-spend efficiency per entity and period.

Shape of the plan: aggregate each input first (partial aggregation on the map side, one hash
exchange per input on the group keys), then a left equi-join on those same keys, which reuses
the existing hash partitioning, then row-wise ratios. Joining before aggregating would multiply
rows, so the order is part of the meaning, not only an optimisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from statlake.functions.columns import null_to_zero, rounded_ratio

COUNT_COLUMNS = ("AB", "H", "doubles", "triples", "HR")

# Salary is summed exactly at micro-dollar precision, then reported as a double.
PAY = DecimalType(38, 6)
PAY_UNITS_PER_DOLLAR = 10**6
DOLLARS_PER_MILLION = 10**6


def sum_counts(batting: DataFrame, keys: Sequence[str], cols: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Per group, each counting column summed with NULL as 0 (so never NULL); repeats count."""
    return batting.groupBy(*keys).agg(
        *[F.sum(null_to_zero(c).cast("long")).alias(c) for c in cols]
    )


def sum_spend(salaries: DataFrame, keys: Sequence[str], col: str = "salary") -> DataFrame:
    """Per group, the exact sum of non-NULL pay; a group whose pay is all NULL stays NULL."""
    return salaries.groupBy(*keys).agg(F.sum(F.col(col).cast(PAY)).alias("payroll_exact"))


def attach_spend(activity: DataFrame, spend: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left equi-join: every activity group is kept; NULL keys never match; spend-only keys vanish."""
    return activity.join(spend, list(keys), "left")


def batting_average(h: str | Column = "H", ab: str | Column = "AB") -> Column:
    """BA = H / AB, rounded half away from zero to 4 decimals; NULL when AB is 0."""
    return rounded_ratio(h, ab, 4)


def total_bases(h="H", doubles="doubles", triples="triples", hr="HR") -> Column:
    """H already includes extra-base hits, so the weights are 1, 1, 2, 3."""
    return F.col(h) + F.col(doubles) + F.col(triples) * 2 + F.col(hr) * 3


def slugging(ab: str = "AB") -> Column:
    """SLG = (H + doubles + 2 triples + 3 HR) / AB, rounded to 4 decimals; NULL when AB is 0."""
    return rounded_ratio(total_bases(), ab, 4)


def output_per_million(output: str | Column, pay_exact: str | Column) -> Column:
    """output / (pay / 1,000,000), rounded to 4 decimals; NULL when pay is NULL or 0."""
    out = F.col(output) if isinstance(output, str) else output
    pay = F.col(pay_exact) if isinstance(pay_exact, str) else pay_exact
    pay_units = (pay * F.lit(PAY_UNITS_PER_DOLLAR)).cast(DecimalType(38, 0))
    num = out.cast(DecimalType(38, 0)) * F.lit(DOLLARS_PER_MILLION * PAY_UNITS_PER_DOLLAR).cast(
        DecimalType(38, 0)
    )
    return rounded_ratio(num, pay_units, 4)


def efficiency(
    batting: DataFrame, salaries: DataFrame, keys: Sequence[str] = ("teamID", "yearID")
) -> DataFrame:
    """Per group: payroll, AB, H, HR, BA, SLG and HR per million dollars of payroll.

    Unsorted; ``team_efficiency`` adds the output order.
    """
    activity = sum_counts(batting, keys)
    spend = sum_spend(salaries, keys)
    joined = attach_spend(activity, spend, keys)
    return joined.select(
        *[F.col(k) for k in keys],
        F.col("payroll_exact").cast("double").alias("total_payroll"),
        "AB",
        "H",
        "HR",
        batting_average().alias("BA"),
        slugging().alias("SLG"),
        output_per_million("HR", "payroll_exact").alias("HR_per_Million"),
    )


def team_efficiency(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """One row per batting (teamID, yearID), ordered by yearID then teamID, NULLs first."""
    return efficiency(batting, salaries, ("teamID", "yearID")).orderBy(
        F.col("yearID").asc_nulls_first(), F.col("teamID").asc_nulls_first()
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of an ordered frame (planned as a top-k, not a full sort)."""
    return df.limit(n)
