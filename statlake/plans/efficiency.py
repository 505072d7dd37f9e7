"""Efficiency jobs over the batting and salaries tables.

Each ``*_job`` function takes a session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns a DataFrame. Jobs that publish a table also take an
output path; their ``(spark, root)`` forms write under the session's work folder and return
what was written, read back.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from statlake.operators import baseball, efficiency
from statlake.operators.quality import drop_null_keys, efficiency_checks
from statlake.session import scratch_path
from statlake.sources.sinks import publish, read_back, write_table
from statlake.sources.tables import read_named, read_table
from statlake.specs import BATTING, SALARIES

TEAM_EFFICIENCY_SCHEMA = StructType(
    [
        StructField("teamID", StringType()),
        StructField("yearID", IntegerType()),
        StructField("total_payroll", DoubleType()),
        StructField("AB", LongType()),
        StructField("H", LongType()),
        StructField("HR", LongType()),
        StructField("BA", DoubleType()),
        StructField("SLG", DoubleType()),
        StructField("HR_per_Million", DoubleType()),
    ]
)

TEAM_EFFICIENCY_SPARK_SQL = (Path(__file__).with_name("team_efficiency.sql")).read_text()

PUBLISHED_TABLE = "analytics.team_efficiency"


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "batting"), read_table(spark, root, "salaries")


def _ordered(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("yearID").asc_nulls_first(), F.col("teamID").asc_nulls_first())


def run_team_efficiency(spark: SparkSession, data_root: str, out_path: str, fmt: str = "auto") -> str:
    """Build team efficiency from ungated inputs and overwrite ``out_path``, laid out by yearID.

    Writes Delta when installed, else Parquet, and returns the format used. A rerun replaces
    the output with an identical table.
    """
    batting, salaries = _inputs(spark, data_root)
    result = efficiency.efficiency(batting, salaries)
    return write_table(result, out_path, fmt, partition_by=["yearID"])


def written_efficiency(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """A written efficiency table in output order."""
    return _ordered(read_back(spark, path, TEAM_EFFICIENCY_SCHEMA, fmt))


def team_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Team-year efficiency, written laid out by season and read back in output order."""
    out = scratch_path(spark, "team_efficiency")
    return written_efficiency(spark, out, run_team_efficiency(spark, root, out))


def team_efficiency_frame(spark: SparkSession, root: str) -> DataFrame:
    """Team-year efficiency computed without writing, in output order."""
    batting, salaries = _inputs(spark, root)
    return efficiency.team_efficiency(batting, salaries)


def team_efficiency_sql(spark: SparkSession, root: str) -> DataFrame:
    """The same aggregate through SQL over named tables, published as a catalog table.

    The names live in a session of their own, so they never replace views of the caller.
    """
    own = spark.newSession()
    batting, salaries = _inputs(own, root)
    batting.createOrReplaceTempView("batting")
    salaries.createOrReplaceTempView("salaries")
    publish(own, own.sql(TEAM_EFFICIENCY_SPARK_SQL), PUBLISHED_TABLE)
    spark.catalog.refreshTable(PUBLISHED_TABLE)  # the caller's session may remember an earlier version
    return _ordered(read_named(spark, PUBLISHED_TABLE))


def team_efficiency_gated(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency from curated inputs: rows with NULL playerID, yearID or teamID dropped first."""
    batting, salaries = _inputs(spark, root)
    return efficiency.team_efficiency(
        drop_null_keys(batting, BATTING.required), drop_null_keys(salaries, SALARIES.required)
    )


def team_efficiency_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten rows of the ungated efficiency table in its output order."""
    return efficiency.preview(team_efficiency_frame(spark, root), 10)


def efficiency_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """Row-count, unpaid-team and batting-average checks of the ungated efficiency table."""
    batting, salaries = _inputs(spark, root)
    result = efficiency.efficiency(batting, salaries)
    return efficiency_checks(result, batting, salaries)


def write_with_format_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Publish efficiency as Delta when available, else Parquet; report the format and rows."""
    out = scratch_path(spark, "team_efficiency_published")
    fmt = run_team_efficiency(spark, root, out, fmt="auto")
    written = read_back(spark, out, TEAM_EFFICIENCY_SCHEMA, fmt)
    return written.agg(F.lit(fmt).alias("format"), F.count(F.lit(1)).alias("rows"))


def batting_team_year_totals(spark: SparkSession, root: str) -> DataFrame:
    return baseball.batting_team_year_totals(read_table(spark, root, "batting"))


def payroll_by_team_year(spark: SparkSession, root: str) -> DataFrame:
    return baseball.payroll_by_team_year(read_table(spark, root, "salaries"))


def league_year_efficiency(spark: SparkSession, root: str) -> DataFrame:
    batting, salaries = _inputs(spark, root)
    return baseball.league_year_efficiency(batting, salaries)


def player_season_rates(spark: SparkSession, root: str) -> DataFrame:
    return baseball.player_season_rates(read_table(spark, root, "batting"))


def player_career_totals(spark: SparkSession, root: str) -> DataFrame:
    return baseball.player_career_totals(read_table(spark, root, "batting"))


def player_hr_per_million(spark: SparkSession, root: str) -> DataFrame:
    batting, salaries = _inputs(spark, root)
    return baseball.player_hr_per_million(batting, salaries)


def team_payroll_rank(spark: SparkSession, root: str) -> DataFrame:
    batting, salaries = _inputs(spark, root)
    return baseball.team_payroll_rank(efficiency.efficiency(batting, salaries))


def approx_players_per_team_year(spark: SparkSession, root: str) -> DataFrame:
    return baseball.approx_players_per_team_year(read_table(spark, root, "batting"))


def approx_salary_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return baseball.approx_salary_percentiles(read_table(spark, root, "salaries"))


def school_alumni_counts(spark: SparkSession, root: str) -> DataFrame:
    return baseball.school_alumni_counts(
        read_table(spark, root, "collegeplaying"),
        read_table(spark, root, "schools"),
        read_table(spark, root, "batting"),
    )


# Expected-result SQL (DuckDB dialect) stating what the efficiency queries return, for tests.
# Exact half-away-from-zero rounding of n / d to 4 decimals: (20000 n + d) // (2 d) / 10000.

TEAM_EFFICIENCY_SQL = """
WITH b AS (
  SELECT teamID, yearID,
         SUM(COALESCE(AB, 0))::BIGINT AS AB, SUM(COALESCE(H, 0))::BIGINT AS H,
         SUM(COALESCE(doubles, 0))::BIGINT AS d2, SUM(COALESCE(triples, 0))::BIGINT AS d3,
         SUM(COALESCE(HR, 0))::BIGINT AS HR
  FROM batting GROUP BY teamID, yearID),
s AS (
  SELECT teamID, yearID, SUM(CAST(salary AS DECIMAL(38, 6))) AS pay
  FROM salaries GROUP BY teamID, yearID),
j AS (
  SELECT b.*, s.pay, CAST(s.pay * 1000000 AS HUGEINT) AS pu
  FROM b LEFT JOIN s ON b.teamID = s.teamID AND b.yearID = s.yearID)
SELECT teamID, yearID, CAST(pay AS DOUBLE) AS total_payroll, AB, H, HR,
  CAST((20000 * H::HUGEINT + AB) // NULLIF(2 * AB::HUGEINT, 0) AS DOUBLE) / 10000 AS BA,
  CAST((20000 * (H + d2 + 2 * d3 + 3 * HR)::HUGEINT + AB) // NULLIF(2 * AB::HUGEINT, 0) AS DOUBLE) / 10000 AS SLG,
  CAST((20000 * HR::HUGEINT * 1000000000000 + pu) // NULLIF(2 * pu, 0) AS DOUBLE) / 10000 AS HR_per_Million
FROM j
ORDER BY yearID NULLS FIRST, teamID NULLS FIRST
"""

TEAM_EFFICIENCY_PREVIEW_SQL = TEAM_EFFICIENCY_SQL + "LIMIT 10\n"

TEAM_EFFICIENCY_GATED_SQL = TEAM_EFFICIENCY_SQL.replace(
    "FROM batting GROUP BY",
    "FROM batting WHERE playerID IS NOT NULL AND yearID IS NOT NULL AND teamID IS NOT NULL GROUP BY",
).replace(
    "FROM salaries GROUP BY",
    "FROM salaries WHERE playerID IS NOT NULL AND yearID IS NOT NULL AND teamID IS NOT NULL GROUP BY",
)

LEAGUE_YEAR_EFFICIENCY_SQL = (
    TEAM_EFFICIENCY_SQL.replace("teamID", "lgID")
    .replace("ORDER BY yearID NULLS FIRST, lgID NULLS FIRST", "")
)

BATTING_TEAM_YEAR_TOTALS_SQL = """
SELECT teamID, yearID, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT playerID)::BIGINT AS players,
       SUM(COALESCE(AB, 0))::BIGINT AS AB, SUM(COALESCE(H, 0))::BIGINT AS H,
       SUM(COALESCE(doubles, 0))::BIGINT AS doubles, SUM(COALESCE(triples, 0))::BIGINT AS triples,
       SUM(COALESCE(HR, 0))::BIGINT AS HR
FROM batting GROUP BY teamID, yearID
"""

PAYROLL_BY_TEAM_YEAR_SQL = """
SELECT teamID, yearID, CAST(SUM(CAST(salary AS DECIMAL(38, 6))) AS DOUBLE) AS total_payroll,
       COUNT(*)::BIGINT AS entries,
       COUNT(*) FILTER (WHERE salary IS NULL)::BIGINT AS null_salaries,
       COUNT(*) FILTER (WHERE salary = 0)::BIGINT AS zero_salaries
FROM salaries GROUP BY teamID, yearID
"""

PLAYER_SEASON_RATES_SQL = """
WITH p AS (
  SELECT playerID, yearID, COUNT(*)::BIGINT AS stints, COUNT(DISTINCT teamID)::BIGINT AS teams,
         SUM(COALESCE(AB, 0))::BIGINT AS AB, SUM(COALESCE(H, 0))::BIGINT AS H,
         SUM(COALESCE(doubles, 0))::BIGINT AS d2, SUM(COALESCE(triples, 0))::BIGINT AS d3,
         SUM(COALESCE(HR, 0))::BIGINT AS HR
  FROM batting WHERE playerID IS NOT NULL AND yearID IS NOT NULL GROUP BY playerID, yearID)
SELECT playerID, yearID, stints, teams, AB, H, HR,
  CAST((20000 * H::HUGEINT + AB) // NULLIF(2 * AB::HUGEINT, 0) AS DOUBLE) / 10000 AS BA,
  CAST((20000 * (H + d2 + 2 * d3 + 3 * HR)::HUGEINT + AB) // NULLIF(2 * AB::HUGEINT, 0) AS DOUBLE) / 10000 AS SLG
FROM p
"""

PLAYER_CAREER_TOTALS_SQL = """
WITH p AS (
  SELECT playerID, MIN(yearID) AS first_year, MAX(yearID) AS last_year,
         COUNT(DISTINCT yearID)::BIGINT AS seasons,
         SUM(COALESCE(AB, 0))::BIGINT AS AB, SUM(COALESCE(H, 0))::BIGINT AS H,
         SUM(COALESCE(doubles, 0))::BIGINT AS d2, SUM(COALESCE(triples, 0))::BIGINT AS d3,
         SUM(COALESCE(HR, 0))::BIGINT AS HR
  FROM batting WHERE playerID IS NOT NULL GROUP BY playerID)
SELECT playerID, first_year, last_year, seasons, AB, H, HR,
  CAST((20000 * H::HUGEINT + AB) // NULLIF(2 * AB::HUGEINT, 0) AS DOUBLE) / 10000 AS BA,
  CAST((20000 * (H + d2 + 2 * d3 + 3 * HR)::HUGEINT + AB) // NULLIF(2 * AB::HUGEINT, 0) AS DOUBLE) / 10000 AS SLG
FROM p
"""

PLAYER_HR_PER_MILLION_SQL = """
WITH h AS (
  SELECT playerID, yearID, SUM(COALESCE(HR, 0))::BIGINT AS HR FROM batting
  WHERE playerID IS NOT NULL AND yearID IS NOT NULL GROUP BY playerID, yearID),
s AS (
  SELECT playerID, yearID, SUM(CAST(salary AS DECIMAL(38, 6))) AS pay FROM salaries
  WHERE playerID IS NOT NULL AND yearID IS NOT NULL GROUP BY playerID, yearID),
j AS (
  SELECT h.playerID, h.yearID, h.HR, s.pay, CAST(s.pay * 1000000 AS HUGEINT) AS pu
  FROM h LEFT JOIN s ON h.playerID = s.playerID AND h.yearID = s.yearID)
SELECT playerID, yearID, CAST(pay AS DOUBLE) AS salary, HR,
  CAST((20000 * HR::HUGEINT * 1000000000000 + pu) // NULLIF(2 * pu, 0) AS DOUBLE) / 10000 AS HR_per_Million
FROM j
"""

TEAM_PAYROLL_RANK_SQL = f"""
WITH t AS ({TEAM_EFFICIENCY_SQL.replace("ORDER BY yearID NULLS FIRST, teamID NULLS FIRST", "")})
SELECT yearID, teamID, total_payroll, HR_per_Million,
       CAST(ROW_NUMBER() OVER (PARTITION BY yearID ORDER BY HR_per_Million DESC, teamID ASC NULLS FIRST) AS INTEGER) AS rank
FROM t WHERE yearID IS NOT NULL AND HR_per_Million IS NOT NULL
"""

SCHOOL_ALUMNI_COUNTS_SQL = """
WITH pairs AS (
  SELECT schoolID, playerID, MIN(yearID) AS y0, MAX(yearID) AS y1 FROM collegeplaying
  WHERE schoolID IS NOT NULL AND playerID IS NOT NULL GROUP BY schoolID, playerID),
bat AS (SELECT DISTINCT playerID FROM batting WHERE playerID IS NOT NULL),
per AS (
  SELECT p.schoolID, COUNT(*)::BIGINT AS players, MIN(y0) AS first_year, MAX(y1) AS last_year,
         COUNT(b.playerID)::BIGINT AS major_leaguers
  FROM pairs p LEFT JOIN bat b ON p.playerID = b.playerID GROUP BY p.schoolID),
names AS (SELECT schoolID, MIN(name_full) AS name_full FROM schools WHERE schoolID IS NOT NULL GROUP BY schoolID)
SELECT per.schoolID, names.name_full, players, first_year, last_year, major_leaguers
FROM per LEFT JOIN names ON per.schoolID = names.schoolID
"""
