"""Streaming spend per application and usage month, with first-crossing budget alerts.

Ledger export files arrive in a folder. Each micro-batch is compared with the versions of its lines
that earlier batches stored, which gives signed deltas: a restated line retracts its previous amount
and adds the new one, and a re-delivery changes nothing. The deltas are folded into a small table of
running spend per (App, month), one version per batch id. A batch reads only what batches before it
wrote, so replaying it after a failure writes the same again: nothing is lost or counted twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from statlake.functions.columns import month_start
from statlake.session import child_names, join_path
from statlake.specs import LEDGER_SCHEMA

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("t", LongType()),
        StructField("App", StringType()),
        StructField("month_day", LongType()),
        StructField("cents", LongType()),
    ]
)
SPEND_STATE_SCHEMA = StructType(
    [
        StructField("App", StringType()),
        StructField("month_day", LongType()),
        StructField("cents", LongType()),
        StructField("lines", LongType()),
        StructField("alerted_t", LongType()),
        StructField("alert_cents", LongType()),
        StructField("v", LongType()),
    ]
)


def line_versions(exports: DataFrame) -> DataFrame:
    """What the running spend needs of each exported line version (LINE_SCHEMA)."""
    return exports.select(
        "line_id",
        F.unix_micros("exported_at").alias("t"),
        "App",
        F.unix_date(month_start("date")).cast("long").alias("month_day"),
        (F.col("amount") * 100).cast("long").alias("cents"),
    )


def ledger_deltas(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Signed spend deltas per (App, month_day, t), t being the export instant that caused them.

    A version counts if it is later than all stored versions of its line and than those before it
    in the same batch. It then replaces the version before it, which is retracted.
    """
    known = stored.join(arrived.select("line_id"), "line_id", "left_semi").withColumn("known", F.lit(1))
    rows = known.unionByName(arrived.withColumn("known", F.lit(0)))
    line = Window.partitionBy("line_id")
    before = F.lag(F.struct("t", "App", "month_day", "cents")).over(line.orderBy("t", F.col("known").desc()))
    rows = rows.withColumn("before", before).withColumn("known_t", F.max(F.when(F.col("known") == 1, F.col("t"))).over(line))
    later = (F.col("t") > F.coalesce("known_t", F.lit(-(2**63)))) & (F.col("before").isNull() | (F.col("t") > F.col("before.t")))

    def delta(app, month, cents, lines):
        return F.struct(app.alias("App"), month.alias("month_day"), cents.alias("d_cents"), F.lit(lines).cast("long").alias("d_lines"))

    added = delta(F.col("App"), F.col("month_day"), F.col("cents"), 1)
    retracted = delta(F.col("before.App"), F.col("before.month_day"), -F.col("before.cents"), -1)
    changes = F.when(F.col("before").isNull(), F.array(added)).otherwise(F.array(added, retracted))
    return (
        rows.where((F.col("known") == 0) & later)
        .select("t", F.inline(changes))
        .groupBy("App", "month_day", "t")
        .agg(F.sum("d_cents").alias("d_cents"), F.sum("d_lines").alias("d_lines"))
    )


class LineStore:
    """The latest version that each batch brought of its lines, under ``root``, one folder per batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def before(self, batch_id: int) -> DataFrame:
        """Line versions stored by earlier batches."""
        ids = [int(n[2:]) for n in child_names(self.spark, self.root) if n.startswith("b=") and n[2:].isdigit()]
        paths = [f"{self.root}/b={i}" for i in sorted(ids) if i < batch_id]
        if not paths:
            return self.spark.createDataFrame([], LINE_SCHEMA)
        return self.spark.read.schema(LINE_SCHEMA).parquet(*paths)

    def add(self, arrived: DataFrame, batch_id: int) -> None:
        """Store a batch's lines; a replay writes the same folder again."""
        latest = arrived.groupBy("line_id").agg(F.max(F.struct("t", "App", "month_day", "cents")).alias("v"))
        latest.select("line_id", "v.*").write.mode("overwrite").parquet(f"{self.root}/b={batch_id}")


class SpendTable:
    """Versioned running spend per (App, month) under ``root``, one version per batch id."""

    def __init__(self, spark: SparkSession, root: str, alert_cents: int):
        self.spark = spark
        self.root = root.rstrip("/")
        self.alert_cents = alert_cents

    def latest_before(self, batch_id: int) -> DataFrame:
        """The newest complete version older than ``batch_id`` (empty before the first).

        A version counts once its write committed (it holds ``_SUCCESS``), so a version left
        half-written by a failed attempt is never read; the replay of that batch rewrites it.
        """
        versions = sorted(
            (int(n[2:]) for n in child_names(self.spark, self.root) if n.startswith("v=") and n[2:].isdigit()),
            reverse=True,
        )
        for v in versions:
            if v < batch_id and "_SUCCESS" in child_names(self.spark, f"{self.root}/v={v}"):
                return (
                    self.spark.read.schema(StructType(SPEND_STATE_SCHEMA.fields[:-1]))
                    .parquet(f"{self.root}/v={v}")
                    .withColumn("v", F.lit(v).cast("long"))
                )
        return self.spark.createDataFrame([], SPEND_STATE_SCHEMA)

    def current(self) -> DataFrame:
        """The newest version of the table."""
        return self.latest_before(2**62)

    def apply(self, deltas: DataFrame, batch_id: int) -> None:
        """Fold one batch of deltas into a new version; a replay rewrites the same version.

        Previous totals and the deltas form one frame, with one window and one aggregate.
        The previous version enters as a row ordered before every instant; the running sum
        over a range frame applies all deltas of an instant together, so a crossing is seen
        exactly at the instant it happens. Window and aggregate share one hash exchange on
        (App, month_day).
        """
        keys = ["App", "month_day"]
        prev = self.latest_before(batch_id).select(
            *keys,
            F.lit(-1).cast("long").alias("t"),
            F.col("cents").alias("dc"),
            F.col("lines").alias("dl"),
            "alerted_t",
            "alert_cents",
        )
        new = deltas.select(
            *keys,
            "t",
            F.col("d_cents").alias("dc"),
            F.col("d_lines").alias("dl"),
            F.lit(None).cast("long").alias("alerted_t"),
            F.lit(None).cast("long").alias("alert_cents"),
        )
        w = Window.partitionBy(*keys).orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        rows = prev.unionByName(new).withColumn("running", F.sum("dc").over(w))
        crosses = (F.col("t") >= 0) & F.col("App").isNotNull() & (F.col("running") > self.alert_cents)
        folded = rows.groupBy(*keys).agg(
            F.sum("dc").alias("cents"),
            F.sum("dl").alias("lines"),
            F.max("alerted_t").alias("prior_t"),
            F.max("alert_cents").alias("prior_cents"),
            F.min(F.when(crosses, F.struct("t", "running"))).alias("first"),
        )
        final = folded.select(
            *keys,
            "cents",
            "lines",
            F.coalesce("prior_t", F.col("first.t")).alias("alerted_t"),
            F.when(F.col("prior_t").isNotNull(), F.col("prior_cents"))
            .otherwise(F.col("first.running"))
            .alias("alert_cents"),
        ).where((F.col("lines") != 0) | F.col("alerted_t").isNotNull())
        final.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")


def monthly_spend(table: DataFrame) -> DataFrame:
    """Spend and lines per (App, month) from a spend table version."""
    return table.where(F.col("lines") != 0).select(
        "App",
        F.date_from_unix_date(F.col("month_day").cast("int")).alias("month"),
        (F.col("cents").cast("decimal(28,0)") / 100).cast("decimal(28,2)").alias("spend"),
        F.col("lines").cast("long").alias("lines"),
    )


def budget_alerts(table: DataFrame) -> DataFrame:
    """First crossing per (App, month): when, and the running spend at that moment."""
    return table.where(F.col("alerted_t").isNotNull()).select(
        "App",
        F.date_from_unix_date(F.col("month_day").cast("int")).alias("month"),
        F.timestamp_micros("alerted_t").alias("alerted_at"),
        (F.col("alert_cents").cast("decimal(28,0)") / 100).cast("decimal(28,2)").alias("spend_at_alert"),
    )


def start_spend_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    limit: Decimal = Decimal("500.00"),
    threshold_pct: int = 80,
    files_per_trigger: int = 6,
    available_now: bool = True,
):
    """Start the spend stream over ledger export files under ``source``.

    ``checkpoint`` holds the source offsets; ``table_root`` holds the versioned spend table and,
    in its folder ``lines``, the line versions seen so far. Restarting with the same folders
    resumes where the stream stopped.
    """
    alert_cents = int(limit * 100 * threshold_pct / 100)
    table = SpendTable(spark, table_root, alert_cents)
    exports = (
        spark.readStream.schema(LEDGER_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )
    lines = LineStore(spark, join_path(table_root, "lines"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        arrived = line_versions(batch)
        lines.add(arrived, batch_id)
        table.apply(ledger_deltas(arrived, lines.before(batch_id)), batch_id)

    writer = exports.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_spend_stream(spark: SparkSession, source: str, work: str, **kwargs) -> SpendTable:
    """Run the stream until every file present is consumed; return its spend table."""
    table_root = join_path(work, "spend")
    query = start_spend_stream(spark, source, table_root, join_path(work, "checkpoint"), **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    limit = kwargs.get("limit", Decimal("500.00"))
    pct = kwargs.get("threshold_pct", 80)
    return SpendTable(spark, table_root, int(limit * 100 * pct / 100))
