"""Continuous ingestion of landed Batting CSV files into the curated table.

New files under the landing folder are picked up by Spark's file stream source, which records
every processed file in the checkpoint: each file is read exactly once, also across restarts.
Each file is read whole (a landed file must fit in one task), split into numbered lines,
parsed by position like the batch reader, gated on required keys, and appended to a Parquet
table laid out by yearID. The file sink's own log makes the append exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from statlake.operators.quality import drop_null_keys
from statlake.session import listing_many_folders
from statlake.sources import landing
from statlake.specs import BATTING, TableSpec

BATCH_BYTES = 64 << 20  # of landed text that a batch takes where no number of files is set


def _landed_name(path_col, source: str):
    """The landed name in a folder ``file_name=<name>``, else the path relative to the landing folder."""
    folder = source.rstrip("/").replace("file:", "")
    relative = F.regexp_replace(path_col, r"^.*?\Q" + folder + r"\E/", "")
    named = F.regexp_extract(relative, "^file_name=([^/]*)/[^/]*$", 1)
    # Spark escapes the value in the folder's name, and that name again in the path.
    for _ in range(2):
        named = F.url_decode(F.replace(named, F.lit("+"), F.lit("%2B")))
    return F.when(relative.startswith("file_name="), named).otherwise(relative)


def landed_line_stream(spark: SparkSession, source: str, files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of ``(file_name, line_no, line)`` rows from whole CSV files arriving in ``source``.

    Files lie there under their own names, or as text files in folders ``file_name=<name>``, as Spark
    writes them. Without ``files_per_trigger`` a batch takes files up to BATCH_BYTES, however many.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option(*limit)
        .option("pathGlobFilter", "*.{csv,txt}")
        .option("recursiveFileLookup", "true")
        .load(source)
    )
    return files.select(
        _landed_name(F.col("_metadata.file_path"), source).alias("file_name"),
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("_i", "line"),
    ).select("file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def curated_stream_schema(spec: TableSpec = BATTING) -> StructType:
    return StructType(
        [StructField("file_name", StringType()), StructField("line_no", IntegerType()), *spec.schema.fields]
    )


def start_landing_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    spec: TableSpec = BATTING,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
):
    """Start ingesting ``spec``'s landed files from ``source`` into ``table_path``.

    Each batch writes a partition of the table in one task, so it adds one file to it at most.
    """
    with listing_many_folders(spark):
        lines = landed_line_stream(spark, source, files_per_trigger)
        lines = lines.where(F.col("file_name").endswith(f"/{spec.name}.csv") | (F.col("file_name") == f"{spec.name}.csv"))
        rows = drop_null_keys(landing.parse_by_position(lines, spec), spec.required)
        rows = rows.repartition(*spec.partition_by) if spec.partition_by else rows
        writer = (
            rows.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .option("path", table_path)
            .partitionBy(*spec.partition_by)
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


def read_curated(spark: SparkSession, table_path: str, spec: TableSpec = BATTING) -> DataFrame:
    """The streamed table as committed by the sink, in declared column order."""
    schema = curated_stream_schema(spec)
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames())

