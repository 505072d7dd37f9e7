"""Turn raw documents into token ids for training: filter, deduplicate, clean and encode.

Each stage takes the documents that the one before it kept, and returns documents with the same
columns; the last returns their ids. Between stages the documents are written to the shared work
folder, so a lost executor never undoes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm import bpe, decontaminate, near_dedup, pii_spans, quality_cnn
from statlake.llm.jobs import tokenizer_file
from statlake.llm.selection import rows_numbered
from statlake.llm.storage import stored
from statlake.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.5."""
    net = quality_cnn.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_cnn.quality(net) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once if it is repeated.

    Documents that share at least 80 percent of their five-word shingles are near-duplicates. Those
    without an id come after all others, and different texts with one id are different documents.
    NULL, empty and blank texts are in no group; for each id, one of them stays.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    found = near_dedup.near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"), percent=80)
    blank = F.col("n_shingles") == 0
    groups = found.select(F.col("doc_id").alias("row"), blank.alias("blank"), F.when(~blank, F.col("component_id")).alias("component"))
    groups = groups.join(numbered.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row"))["row"]
    kept = groups.groupBy("component", F.when(F.col("blank"), F.col("doc_id"))).agg(first.alias("row")).select("row")
    return rows_numbered(numbered, F.col("row"), kept).select("doc.*")


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a test question or answer."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring n_chars up to date."""
    clean = docs.withColumn("text", pii_spans.redacted(pii_spans.fit_spans(docs)))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts: doc_id, ids."""
    return bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_tests),
    ("personal data", redact_personal_data),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
