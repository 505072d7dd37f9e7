"""Ingestion jobs: gate landed baseball tables on required keys and write curated tables.

The gate's counts come from an aggregate over the key columns alone, so they stay exact when a
lost executor makes Spark run part of a write again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from statlake.functions.columns import out_of_range
from statlake.operators import baseball, quality
from statlake.operators.efficiency import efficiency as build_efficiency
from statlake.operators.efficiency import preview
from statlake.operators.expectations import FAILURES_SCHEMA, Expectation, expectation_report, failing_rows
from statlake.plans.efficiency import PUBLISHED_TABLE, TEAM_EFFICIENCY_SCHEMA, written_efficiency
from statlake.session import child_names, join_path, scratch_path
from statlake.sources import landing
from statlake.sources.sinks import publish, read_back, replace_partitions, write_table
from statlake.sources.tables import read_named, read_table
from statlake.specs import (
    BASEBALL_TABLES,
    BATTING,
    COLLEGE_PLAYING,
    LEDGER_EXPORT,
    PEOPLE,
    SALARIES,
    SCHOOLS,
    YEAR_HIGH,
    YEAR_LOW,
    TableSpec,
)

INGEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("total", LongType()),
        StructField("dropped", LongType()),
        StructField("out_of_range", LongType()),
        StructField("passed", LongType()),
        StructField("format", StringType()),
    ]
)


PROFILES_TABLE = "analytics.player_profiles"


def declared(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The spec's columns in declared order and types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in spec.columns])


def curated_path(curated_root: str, spec: TableSpec) -> str:
    return join_path(curated_root, spec.curated_name)


def gate_and_write(df: DataFrame, spec: TableSpec, path: str, fmt: str = "auto") -> tuple:
    """Drop rows with NULL required keys, overwrite ``path`` with the rest, return counts and format."""
    written = write_table(quality.drop_null_keys(df, spec.required), path, fmt, partition_by=spec.partition_by)
    return (*quality.dq_report(df, spec).first(), written)


def ingest(
    spark: SparkSession, sources: Iterable[tuple[TableSpec, DataFrame]], curated_root: str, fmt: str = "auto"
) -> DataFrame:
    """Gate and write each table, in order; return its gate counts and the format written.

    Tables become Delta where the session can write it, else Parquet. Each is replaced whole
    (rows and schema), so a rerun or a retry after a failure rebuilds every table identically;
    stale year partitions vanish with the overwrite.
    """
    rows = [
        gate_and_write(declared(df, spec), spec, curated_path(curated_root, spec), fmt) for spec, df in sources
    ]
    return spark.createDataFrame(rows, INGEST_SCHEMA)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames with the same columns, matched by name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def landed_tables(spark: SparkSession, root: str) -> list[tuple[TableSpec, DataFrame]]:
    """The five landed tables stored as Parquet under ``root``, by declared schema."""
    return [(spec, read_table(spark, root, spec.curated_name)) for spec in BASEBALL_TABLES]


def landed_csv_tables(spark: SparkSession, landing_root: str) -> list[tuple[TableSpec, DataFrame]]:
    """The five landed tables as ``<landing>/<Table>.csv`` files, read by fixed schema."""
    from statlake.sources.csv import read_typed

    return [
        (spec, read_typed(spark, join_path(landing_root, f"{spec.name}.csv"), spec.schema))
        for spec in BASEBALL_TABLES
    ]


def ingest_curated_tables(spark: SparkSession, root: str) -> DataFrame:
    """Daily ingestion of the five landed tables into a fresh curated root."""
    return ingest(spark, landed_tables(spark, root), scratch_path(spark, "curated")).select(*quality.DQ_COLUMNS)


def dq_report(spark: SparkSession, root: str) -> DataFrame:
    """Gate counts per landed table without writing anything: a dry run of the daily ingestion.

    One aggregation pass per table; the counts equal those the ingestion reports.
    """
    parts = [quality.dq_report(declared(df, spec), spec) for spec, df in landed_tables(spark, root)]
    return union_all(parts)


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")


def parsed_landed(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """A table's landed files parsed by position with its fixed schema."""
    return landing.parse_by_position(landing.table_lines(lines, spec), spec)


def split_tables(spark: SparkSession, lines: DataFrame) -> list[tuple[TableSpec, DataFrame]]:
    """The tables that have a landed file, header-only ones included, each with its parsed rows.

    All files are read and split into fields in one scan, which writes the fields laid out by table.
    Each table then reads only its own part.
    """
    path = scratch_path(spark, "fields")
    fields = landing.lines_of_tables(lines, BASEBALL_TABLES).select("table_name", landing.is_data().alias("data"), F.col("_v").alias("values"))
    fields.write.partitionBy("table_name").parquet(path)
    present = set(child_names(spark, path))
    found = []
    for spec in BASEBALL_TABLES:
        if f"table_name={spec.name}" in present:
            part = spark.read.schema("data boolean, values array<string>").parquet(join_path(path, f"table_name={spec.name}"))
            columns = [landing.column_value(spec, n, "values").alias(n) for n in spec.column_names]
            found.append((spec, part.where("data").select(*columns)))
    return found


def ingest_landed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parse every landed baseball file by position, gate it, and write curated tables."""
    sources = split_tables(spark, landing_lines(spark, root))
    return ingest(spark, sources, scratch_path(spark, "curated_from_csv")).select(*quality.DQ_COLUMNS)


def landing_to_analytics(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily run over the landed files; returns what was written."""
    return run_daily(spark, landing_lines(spark, root), scratch_path(spark, "curated_daily"))


def run_daily(spark: SparkSession, lines: DataFrame, curated_root: str, fmt: str = "auto") -> DataFrame:
    """Write curated tables from landed lines, build team efficiency from them, check it and publish it.

    Efficiency is built only if a Batting file landed; without a Salaries file, payroll is NULL. A
    failed check ends the run before anything is published. The first team-years are printed.

    Returns a row per written table: table_name, zone, format, landed (parsed rows) and rows (written).
    """
    gates = ingest(spark, split_tables(spark, lines), curated_root, fmt).collect()
    formats = {g["table_name"]: g["format"] for g in gates}
    report = [(g["table_name"], "curated", g["format"], g["total"], g["passed"]) for g in gates]
    if BATTING.name in formats:
        batting, salaries = (
            read_back(spark, curated_path(curated_root, s), s.schema, formats[s.name])
            if s.name in formats
            else spark.createDataFrame([], s.schema)
            for s in (BATTING, SALARIES)
        )
        path = join_path(curated_root, "team_efficiency")
        written = write_table(build_efficiency(batting, salaries), path, formats[BATTING.name], partition_by=["yearID"])
        result = read_back(spark, path, TEAM_EFFICIENCY_SCHEMA, written)
        failed = quality.efficiency_checks(result, batting, salaries).where("NOT passed").collect()
        if failed:
            raise ValueError(f"team efficiency was not published; failed checks: {', '.join(r['check'] for r in failed)}")
        publish(spark, result, PUBLISHED_TABLE, written, partition_by=["yearID"])
        rows = result.count()
        print(f"{rows} team-years")
        preview(written_efficiency(spark, path, written), 10).show()
        report.append(("team_efficiency", "analytics", written, None, rows))
    return spark.createDataFrame(report, "table_name string, zone string, format string, landed long, rows long")


#: Checks of the landed tables. A new one is a new line here.
BASEBALL_CHECKS = (
    *(Expectation("required_present", (s.name,), " OR ".join(f"{k} IS NULL" for k in s.required)) for s in BASEBALL_TABLES),
    Expectation("year_in_range", ("Batting", "Salaries", "CollegePlaying"), "yearID < 1850 OR yearID > 2030"),
    Expectation("player_known", ("Batting", "Salaries", "CollegePlaying"), known=("People", "playerID")),
    Expectation("hits_within_at_bats", ("Batting",), "H > AB"),
    Expectation("extra_bases_within_hits", ("Batting",), "doubles + triples + HR > H"),
    Expectation("salary_not_negative", ("Salaries",), "salary < 0"),
    Expectation(
        "career_in_order",
        ("People",),
        "debut RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND finalGame RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"
        " AND try_cast(finalGame AS DATE) < try_cast(debut AS DATE)",
    ),
)


def expectation_suite(spark: SparkSession, root: str, failures_path: str | None = None) -> DataFrame:
    """Run the declared checks over the landed tables, keep the failing rows, and report their number."""
    tables = {spec.name: declared(df, spec) for spec, df in landed_tables(spark, root)}
    path = failures_path or scratch_path(spark, "failed-checks")
    write_table(failing_rows(tables, BASEBALL_CHECKS), path)
    return expectation_report(tables, BASEBALL_CHECKS, spark.read.schema(FAILURES_SCHEMA).parquet(path))


def player_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Publish one row per player from all five gated tables, for users of the analytics layer alone."""
    gated = {s.name: quality.drop_null_keys(declared(df, s), s.required) for s, df in landed_tables(spark, root)}
    order = (PEOPLE, COLLEGE_PLAYING, SCHOOLS, BATTING, SALARIES)
    publish(spark, baseball.player_profiles(*[gated[s.name] for s in order]), PROFILES_TABLE)
    return read_named(spark, PROFILES_TABLE)


def dq_report_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Gate counts and corrupt lines per landed baseball file, header-only files included."""
    rows = landing.lines_of_tables(landing_lines(spark, root), BASEBALL_TABLES)

    def complete(spec: TableSpec) -> Column:
        return reduce(and_, [landing.column_value(spec, k).isNotNull() for k in spec.required])

    def odd_year(spec: TableSpec) -> Column:
        year = landing.column_value(spec, "yearID") if spec.has_year else F.lit(None).cast("int")
        return out_of_range(year, YEAR_LOW, YEAR_HIGH)

    rows = rows.select(
        "file_name",
        "table_name",
        landing.is_data().alias("data"),
        landing.by_table(BASEBALL_TABLES, complete).alias("keep"),
        landing.by_table(BASEBALL_TABLES, odd_year).alias("odd_year"),
        landing.by_table(BASEBALL_TABLES, landing.misfits).alias("corrupt"),
    )
    dated = F.col("table_name").isin([s.name for s in BASEBALL_TABLES if s.has_year])
    return rows.groupBy("file_name", "table_name").agg(
        F.count_if("data").alias("total"),
        F.count_if(F.expr("data AND NOT keep")).alias("dropped"),
        F.count_if(F.expr("data AND keep AND odd_year")).alias("out_of_range"),
        F.count_if(F.expr("data AND keep")).alias("passed"),
        F.count_if(F.expr("data AND corrupt")).alias("corrupt"),
    ).withColumn("out_of_range", F.when(dated, F.col("out_of_range")))


def csv_scan_typed(spark: SparkSession, root: str) -> DataFrame:
    """Landed Batting files as typed rows bound by position, with file name and line number."""
    return parsed_landed(landing_lines(spark, root), BATTING)


def csv_scan_corrupt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed baseball data lines that do not fit their table's fixed schema, with raw text."""
    rows = landing.lines_of_tables(landing.data_lines(landing_lines(spark, root)), BASEBALL_TABLES)
    return rows.where(landing.by_table(BASEBALL_TABLES, landing.misfits)).select("file_name", "line_no", "table_name", "line")


def strict_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the baseball files whose header matches the declared column list; refuse the others.

    Returns, per landed file, whether its header matches and its number of data lines.
    """
    lines = landing_lines(spark, root)
    ingest_strict(spark, lines, scratch_path(spark, "curated_strict"))
    return landing.header_check(lines, (*BASEBALL_TABLES, LEDGER_EXPORT))


def accepted_lines(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Lines of files whose header matches exactly; other files are refused."""
    ok = landing.header_check(lines, specs).where("header_ok").select("file_name")
    return lines.join(ok, "file_name", "left_semi")


def ingest_strict(spark: SparkSession, lines: DataFrame, curated_root: str) -> DataFrame:
    """Like the landed-CSV ingestion, but files with an unexpected header are not ingested."""
    return ingest(spark, split_tables(spark, accepted_lines(lines, BASEBALL_TABLES)), curated_root)


def dq_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write every row the gate drops to a quarantine table per landed table; summarise them."""
    qroot = scratch_path(spark, "quarantine")
    summaries = []
    for spec, df in landed_tables(spark, root):
        path = join_path(qroot, spec.curated_name)
        write_table(quality.quarantine(declared(df, spec), spec), path, "parquet")
        schema = StructType(
            [*spec.schema.fields, StructField("missing", StringType()), StructField("table_name", StringType())]
        )
        summaries.append(quality.quarantine_summary(read_back(spark, path, schema)))
    return union_all(summaries)


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and repeated natural keys per landed baseball table."""
    parts = [quality.duplicate_rows(declared(df, s), s.natural_key, s.name) for s, df in landed_tables(spark, root)]
    return union_all(parts)


def orphan_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Player and school references that match no person or school."""
    t = {s.name: df for s, df in landed_tables(spark, root)}
    refs = [
        (t["Batting"], "playerID", t["People"], "playerID", "batting.playerID"),
        (t["Salaries"], "playerID", t["People"], "playerID", "salaries.playerID"),
        (t["CollegePlaying"], "playerID", t["People"], "playerID", "collegeplaying.playerID"),
        (t["CollegePlaying"], "schoolID", t["Schools"], "schoolID", "collegeplaying.schoolID"),
    ]
    parts = [quality.orphan_keys(*r) for r in refs]
    return union_all(parts)


def out_of_range_years(spark: SparkSession, root: str) -> DataFrame:
    """Flagged seasons per kept table (Batting, Salaries, CollegePlaying)."""
    t = {s.name: (s, df) for s, df in landed_tables(spark, root)}
    parts = [quality.out_of_range_years(declared(df, s), s) for s, df in (t["Batting"], t["Salaries"], t["CollegePlaying"])]
    return union_all(parts)


def curated_batting_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Write gated batting laid out by season, read it back, and count rows per season."""
    path = scratch_path(spark, "curated_batting")
    batting = declared(read_table(spark, root, "batting"), BATTING)
    write_table(quality.drop_null_keys(batting, BATTING.required), path, "parquet", partition_by=["yearID"])
    back = read_back(spark, path, BATTING.schema)
    return back.groupBy("yearID").agg(F.count(F.lit(1)).alias("rows"))


def merge_year_batch(spark: SparkSession, batch: DataFrame, table_path: str, spec: TableSpec = BATTING) -> None:
    """Replace only the season partitions present in ``batch``; other seasons stay untouched.

    Rerunning the same batch rewrites the same partitions with the same rows.
    """
    kept = quality.drop_null_keys(declared(batch, spec), spec.required)
    replace_partitions(kept, table_path, spec.partition_by)


def incremental_year_merge(spark: SparkSession, root: str) -> DataFrame:
    """Curated batting with the seasons of the landed Batting batch replaced by that batch."""
    path = scratch_path(spark, "curated_batting_merge")
    existing = quality.drop_null_keys(declared(read_table(spark, root, "batting"), BATTING), BATTING.required)
    write_table(existing, path, "parquet", partition_by=["yearID"])
    merge_year_batch(spark, parsed_landed(landing_lines(spark, root), BATTING), path)
    return read_back(spark, path, BATTING.schema)


# Expected-result SQL (DuckDB dialect) stating what the table-level quality reports return, for tests.

_GATES = {
    "Batting": "playerID IS NOT NULL AND yearID IS NOT NULL AND teamID IS NOT NULL",
    "People": "playerID IS NOT NULL",
    "Salaries": "playerID IS NOT NULL AND yearID IS NOT NULL AND teamID IS NOT NULL",
    "Schools": "schoolID IS NOT NULL",
    "CollegePlaying": "playerID IS NOT NULL AND schoolID IS NOT NULL",
}
_OOR = "yearID IS NOT NULL AND (yearID < 1850 OR yearID > 2030)"

INGEST_CURATED_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, COUNT(*)::BIGINT AS total,
       COUNT(*) FILTER (WHERE NOT ({gate}))::BIGINT AS dropped,
       {f"COUNT(*) FILTER (WHERE ({gate}) AND {_OOR})::BIGINT" if name in ("Batting", "Salaries", "CollegePlaying") else "NULL::BIGINT"} AS out_of_range,
       COUNT(*) FILTER (WHERE {gate})::BIGINT AS passed
FROM {name.lower()}"""
    for name, gate in _GATES.items()
)

DQ_QUARANTINE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name,
       concat_ws(',', {", ".join(f"CASE WHEN {k} IS NULL THEN '{k}' END" for k in keys)}) AS missing,
       COUNT(*)::BIGINT AS rows
FROM {name.lower()} WHERE NOT ({_GATES[name]}) GROUP BY 2"""
    for name, keys in (
        ("Batting", ("playerID", "yearID", "teamID")),
        ("People", ("playerID",)),
        ("Salaries", ("playerID", "yearID", "teamID")),
        ("Schools", ("schoolID",)),
        ("CollegePlaying", ("playerID", "schoolID")),
    )
)

DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name.lower()})::BIGINT AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name.lower()}))::BIGINT AS distinct_rows,
       ((SELECT COUNT(*) FROM {name.lower()}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name.lower()})))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM (SELECT {", ".join(key)} FROM (SELECT DISTINCT * FROM {name.lower()})
          WHERE {" AND ".join(f"{k} IS NOT NULL" for k in key)} GROUP BY ALL HAVING COUNT(*) > 1))::BIGINT AS dup_keys"""
    for name, key in (
        ("Batting", BATTING.natural_key),
        ("Salaries", SALARIES.natural_key),
        ("People", PEOPLE.natural_key),
        ("Schools", SCHOOLS.natural_key),
        ("CollegePlaying", COLLEGE_PLAYING.natural_key),
    )
)

ORPHAN_KEYS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{ref}' AS reference, COUNT(*)::BIGINT AS orphan_rows, COUNT(DISTINCT r.{col})::BIGINT AS orphan_keys
FROM {src} r WHERE r.{col} IS NOT NULL AND r.{col} NOT IN (SELECT {tcol} FROM {tgt} WHERE {tcol} IS NOT NULL)"""
    for ref, src, col, tgt, tcol in (
        ("batting.playerID", "batting", "playerID", "people", "playerID"),
        ("salaries.playerID", "salaries", "playerID", "people", "playerID"),
        ("collegeplaying.playerID", "collegeplaying", "playerID", "people", "playerID"),
        ("collegeplaying.schoolID", "collegeplaying", "schoolID", "schools", "schoolID"),
    )
)

OUT_OF_RANGE_YEARS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, yearID, COUNT(*)::BIGINT AS rows FROM {name.lower()}
WHERE ({_GATES[name]}) AND {_OOR} GROUP BY yearID"""
    for name in ("Batting", "Salaries", "CollegePlaying")
)

CURATED_BATTING_BY_YEAR_SQL = f"""SELECT yearID, COUNT(*)::BIGINT AS rows FROM batting
WHERE {_GATES["Batting"]} GROUP BY yearID"""

EXPECTATION_SUITE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check, COUNT(*)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE {fails})::BIGINT AS failed, COUNT(*) FILTER (WHERE {fails}) = 0 AS passed
FROM {table.lower()}"""
    for table, check, fails in (
        *((name, "required_present", f"NOT ({gate})") for name, gate in _GATES.items()),
        *((name, "year_in_range", _OOR) for name in ("Batting", "Salaries", "CollegePlaying")),
        *(
            (name, "player_known", "playerID NOT IN (SELECT playerID FROM people WHERE playerID IS NOT NULL)")
            for name in ("Batting", "Salaries", "CollegePlaying")
        ),
        ("Batting", "hits_within_at_bats", "H > AB"),
        ("Batting", "extra_bases_within_hits", "doubles + triples + HR > H"),
        ("Salaries", "salary_not_negative", "salary < 0"),
        ("People", "career_in_order", "length(debut) = 10 AND length(finalGame) = 10 AND TRY_CAST(finalGame AS DATE) < TRY_CAST(debut AS DATE)"),
    )
)

PLAYER_PROFILES_SQL = f"""
WITH b AS (SELECT * FROM batting WHERE {_GATES["Batting"]}),
s AS (SELECT playerID, yearID, CAST(salary AS DECIMAL(38, 6)) AS pay FROM salaries WHERE {_GATES["Salaries"]} AND salary IS NOT NULL),
n AS (SELECT DISTINCT ON (playerID) playerID, nameFirst, nameLast FROM people WHERE playerID IS NOT NULL
      ORDER BY playerID, nameFirst DESC NULLS LAST, nameLast DESC NULLS LAST),
c AS (SELECT playerID, list_sort(list(DISTINCT name_full)) AS school_names
      FROM collegeplaying JOIN schools USING (schoolID) WHERE playerID IS NOT NULL AND name_full IS NOT NULL GROUP BY 1),
t AS (SELECT playerID, MIN(yearID) AS first_year, MAX(yearID) AS last_year, SUM(COALESCE(AB, 0))::HUGEINT AS AB,
             SUM(COALESCE(H, 0))::HUGEINT AS H, SUM(COALESCE(HR, 0))::HUGEINT AS HR,
             SUM(COALESCE(H, 0) + COALESCE(doubles, 0) + 2 * COALESCE(triples, 0) + 3 * COALESCE(HR, 0))::HUGEINT AS bases
      FROM b GROUP BY 1),
p AS (SELECT playerID, SUM(pay) AS pay, CAST(SUM(pay) * 1000000 AS HUGEINT) AS pu FROM s GROUP BY 1),
h AS (SELECT playerID, SUM(COALESCE(HR, 0))::HUGEINT AS hit FROM b SEMI JOIN s USING (playerID, yearID) GROUP BY 1)
SELECT playerID, nameFirst, nameLast, COALESCE(school_names, []) AS school_names, first_year, last_year,
       COALESCE(AB, 0)::BIGINT AS AB, COALESCE(H, 0)::BIGINT AS H, COALESCE(HR, 0)::BIGINT AS HR,
       CAST((20000 * H + AB) // NULLIF(2 * AB, 0) AS DOUBLE) / 10000 AS BA,
       CAST((20000 * bases + AB) // NULLIF(2 * AB, 0) AS DOUBLE) / 10000 AS SLG, CAST(pay AS DOUBLE) AS total_pay,
       CAST((20000 * COALESCE(hit, 0) * 1000000000000 + pu) // NULLIF(2 * pu, 0) AS DOUBLE) / 10000 AS HR_per_Million
FROM n LEFT JOIN c USING (playerID) LEFT JOIN t USING (playerID) LEFT JOIN p USING (playerID) LEFT JOIN h USING (playerID)
"""
