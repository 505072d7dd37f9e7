"""Jobs that read landed CSV text directly: ledger exports, header-bound efficiency, inference.

Input is the landing zone as ``(file_name, line_no, line)`` rows, either stored as a table
or read from CSV files with :func:`statlake.sources.landing.lines_from_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from statlake.operators import costs, efficiency, quality
from statlake.plans.costs import report_text
from statlake.plans.efficiency import TEAM_EFFICIENCY_SCHEMA
from statlake.session import scratch_path
from statlake.sources import landing
from statlake.sources.sinks import read_back, write_table
from statlake.sources.tables import read_table
from statlake.specs import BASEBALL_TABLES, BATTING, LEDGER_EXPORT, SALARIES, TableSpec


def delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a baseball table was not delivered."""
    return quality.delivery_gaps(read_table(spark, root, "landing_lines"), [t.name for t in BASEBALL_TABLES])


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")


def parse_exports(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ledger rows from lines of cost exports, and the lines set aside for bad amounts.

    Columns bind by each file's header, case-insensitively and in any order; tag text is kept as
    landed. A line whose amount is missing or not a number is a reject, not a row.
    """
    parsed = landing.parse_by_header(exports, LEDGER_EXPORT, keep_line=True)
    rejects = parsed.where(F.col("amount").isNull()).select("file_name", "line_no", "line")
    return parsed.where(F.col("amount").isNotNull()).drop("line"), rejects


def scan_ledger_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows and rejects of the cost exports in a landing zone."""
    return parse_exports(landing.cost_export_lines(lines))


def ledger_scan(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Ledger rows of the landed exports; rejected lines are written to ``rejects_path``.

    By default that is a new folder under the session's work folder.
    """
    rows, rejects = scan_ledger_exports(landing_lines(spark, root))
    write_table(rejects, rejects_path or scratch_path(spark, "ledger_rejects"))
    return rows


def ledger_scan_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the landed exports whose amount is unusable."""
    _, rejects = scan_ledger_exports(landing_lines(spark, root))
    return rejects


def cost_report_from_exports(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """The cost report over landed export lines; every parsed line counts (no line ids)."""
    return costs.cost_report(ledger_scan(spark, root, rejects_path))


def cost_report_of_files(spark: SparkSession, path: str, rejects_path: str | None = None) -> DataFrame:
    """The cost report, as text lines, over plain export CSV files; rejects are written if a path is given."""
    rows, rejects = parse_exports(landing.lines_from_files(spark, path))
    if rejects_path:
        write_table(rejects, rejects_path)
    return report_text(spark, rows)


def efficiency_from_lines(lines: DataFrame) -> DataFrame:
    """Team efficiency from landed Batting and Salaries files bound by header name, no gate."""
    batting = landing.parse_by_header(landing.table_lines(lines, BATTING), BATTING)
    salaries = landing.parse_by_header(landing.table_lines(lines, SALARIES), SALARIES)
    return efficiency.efficiency(batting, salaries)


def run_team_efficiency_from_csv(spark: SparkSession, landing_path: str, out_path: str) -> str:
    """The end-to-end efficiency job over a folder of landed CSV files; returns the format."""
    lines = landing.lines_from_files(spark, landing_path)
    return write_table(efficiency_from_lines(lines), out_path, "parquet", partition_by=["yearID"])


def team_efficiency_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency from the landed lines table, written by season and read back in order."""
    out = scratch_path(spark, "team_efficiency_from_csv")
    write_table(efficiency_from_lines(landing_lines(spark, root)), out, "parquet", partition_by=["yearID"])
    return read_back(spark, out, TEAM_EFFICIENCY_SCHEMA).orderBy(
        F.col("yearID").asc_nulls_first(), F.col("teamID").asc_nulls_first()
    )


def infer_column_types(lines: DataFrame) -> list[tuple[str, str]]:
    """Header names in first-seen order, each with the narrowest type all its values fit.

    Every data field is checked against integer and decimal patterns. Fields are counted per file
    and position, and only these counts meet the headers. One row per column name comes to the
    driver, which needs it for the schema. Names match case-insensitively and keep the
    spelling of their first appearance.
    """
    spelled = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.posexplode(F.transform(landing.tokens(), lambda t: F.coalesce(landing.field_value(t), F.lit("")))).alias(
            "pos", "spelling"
        ),
    )
    headers = spelled.withColumn("name", F.lower("spelling"))
    first_seen = headers.groupBy("name").agg(
        F.min("pos").alias("pos"), F.min_by("spelling", F.struct("pos", "file_name")).alias("spelling")
    )
    fields = landing.data_lines(lines).select(
        "file_name", F.posexplode(F.transform(landing.tokens(), landing.field_value)).alias("pos", "v")
    )
    counts = fields.groupBy("file_name", "pos").agg(
        F.count("v").alias("n"),
        F.count_if(landing.typed(F.col("v"), IntegerType()).isNotNull()).alias("ints"),
        F.count_if(landing.typed(F.col("v"), DoubleType()).isNotNull()).alias("doubles"),
    )
    verdict = (
        counts.join(headers, ["file_name", "pos"])
        .groupBy("name")
        .agg(*[F.sum(c).alias(c) for c in ("n", "ints", "doubles")])
    )
    rows = first_seen.join(verdict, "name", "left").orderBy("pos", "name").collect()
    out = []
    for r in rows:
        n = r["n"] or 0
        if n and r["ints"] == n:
            t = "int"
        elif n and r["doubles"] == n:
            t = "double"
        else:
            t = "string"
        out.append((r["spelling"], t))
    return out


def scan_inferred(lines: DataFrame, table: str = "") -> DataFrame:
    """Landed CSV files with columns named by each file's header and types inferred from the data.

    Without ``table`` all files are read. A name has one type in all of them; a file's rows hold NULL
    in columns that it lacks.
    """
    t_lines = lines.where(F.col("file_name").endswith(f"/{table}.csv" if table else ".csv"))
    types = infer_column_types(t_lines)
    spec = TableSpec(
        name=table,
        columns=tuple(
            (name, {"int": IntegerType(), "double": DoubleType()}.get(t, StringType())) for name, t in types
        ),
        required=(),
    )
    return landing.parse_by_header(t_lines, spec)


def csv_scan_inferred(spark: SparkSession, root: str) -> DataFrame:
    """All landed CSV files read by header name with types inferred from the data."""
    return scan_inferred(landing_lines(spark, root))
