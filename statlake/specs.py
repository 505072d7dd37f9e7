"""Declared table layouts: column order, types, required keys, natural keys and partitioning.

Landed CSV files bind columns by position in the order declared here. The Batting file header
spells the doubles and triples columns ``2B`` and ``3B``; the curated tables name them
``doubles`` and ``triples`` so that every column is a plain identifier.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, I, D = StringType(), IntegerType(), DoubleType()

# The first valid and last valid season of the year sanity flag.
YEAR_LOW, YEAR_HIGH = 1850, 2030


@dataclass(frozen=True)
class TableSpec:
    """One landed table: its name, columns in landed order, and data-quality rules."""

    name: str
    columns: tuple[tuple[str, DataType], ...]
    required: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    header_names: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def header(self) -> str:
        """The header line a landed file of this table is expected to carry."""
        return ",".join(self.header_names.get(n, n) for n in self.column_names)

    @property
    def curated_name(self) -> str:
        return self.name.lower()

    @property
    def has_year(self) -> bool:
        return "yearID" in self.column_names


BATTING = TableSpec(
    name="Batting",
    columns=(
        ("playerID", S), ("yearID", I), ("stint", I), ("teamID", S), ("lgID", S), ("G", I),
        ("AB", I), ("R", I), ("H", I), ("doubles", I), ("triples", I), ("HR", I), ("RBI", I),
        ("SB", I), ("CS", I), ("BB", I), ("SO", I), ("IBB", I), ("HBP", I), ("SH", I), ("SF", I),
        ("GIDP", I),
    ),
    required=("playerID", "yearID", "teamID"),
    partition_by=("yearID",),
    natural_key=("playerID", "yearID", "stint"),
    header_names={"doubles": "2B", "triples": "3B"},
)

SALARIES = TableSpec(
    name="Salaries",
    columns=(("yearID", I), ("teamID", S), ("lgID", S), ("playerID", S), ("salary", D)),
    required=("playerID", "yearID", "teamID"),
    partition_by=("yearID",),
    natural_key=("playerID", "teamID", "yearID"),
)

PEOPLE = TableSpec(
    name="People",
    columns=(
        ("playerID", S), ("birthYear", I), ("birthMonth", I), ("birthDay", I),
        ("birthCountry", S), ("birthState", S), ("birthCity", S), ("deathYear", I),
        ("deathMonth", I), ("deathDay", I), ("deathCountry", S), ("deathState", S),
        ("deathCity", S), ("nameFirst", S), ("nameLast", S), ("nameGiven", S), ("weight", I),
        ("height", I), ("bats", S), ("throws", S), ("debut", S), ("finalGame", S),
        ("retroID", S), ("bbrefID", S),
    ),
    required=("playerID",),
    natural_key=("playerID",),
)

SCHOOLS = TableSpec(
    name="Schools",
    columns=(("schoolID", S), ("name_full", S), ("city", S), ("state", S), ("country", S)),
    required=("schoolID",),
    natural_key=("schoolID",),
)

COLLEGE_PLAYING = TableSpec(
    name="CollegePlaying",
    columns=(("playerID", S), ("schoolID", S), ("yearID", I)),
    required=("playerID", "schoolID"),
    natural_key=("playerID", "schoolID", "yearID"),
)

# Processing order of the daily ingestion job.
BASEBALL_TABLES: tuple[TableSpec, ...] = (BATTING, PEOPLE, SALARIES, SCHOOLS, COLLEGE_PLAYING)

SPECS_BY_NAME = {s.name: s for s in BASEBALL_TABLES}

# Cost ledger export: the landed columns and the typed ledger.
LEDGER_EXPORT = TableSpec(
    name="costs",
    columns=(
        ("date", DateType()), ("service", S), ("usage_type", S), ("amount", DecimalType(18, 2)),
        ("App", S), ("Env", S), ("Owner", S), ("CostCenter", S),
    ),
    required=(),
)

LEDGER_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("date", DateType(), True),
        StructField("service", S, True),
        StructField("usage_type", S, True),
        StructField("amount", DecimalType(18, 2), True),
        StructField("App", S, True),
        StructField("Env", S, True),
        StructField("Owner", S, True),
        StructField("CostCenter", S, True),
        StructField("exported_at", TimestampType(), True),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# Cost-allocation tags, in report order.
TAGS = ("App", "Env", "Owner", "CostCenter")

# Spend categories, first match wins: (category, service values, usage_type prefix or None).
CATEGORY_RULES: tuple[tuple[str, tuple[str, ...], str | None], ...] = (
    ("ondemand_compute", ("compute",), "ondemand:"),
    ("spot_compute", ("compute",), "spot:"),
    ("block_volumes", ("block-storage",), None),
    ("object_storage", ("object-storage",), None),
    ("monitoring", ("monitoring",), None),
    ("functions_and_keys", ("functions", "key-service"), None),
)
OTHER_CATEGORY = "other"

# Landing zone layout: raw bucket for the lifecycle rule and the cost export folder marker.
RAW_LANDING_BUCKET = "raw-landing-7f3a"
COST_EXPORT_MARKER = "landing/costs/"
