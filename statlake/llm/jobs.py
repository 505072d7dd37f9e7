"""Jobs over a folder of tables (`<name>.parquet`), each a function of (spark, root).

They run an operator over its whole table and return compact results: counts, digests and decisions
in place of texts and ids. Tokenizer files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm import (
    alignment,
    bpe,
    decontaminate,
    language_id,
    mixing,
    near_dedup,
    pii_spans,
    quality_cnn,
    token_archive,
    url_rules,
    vector_codes,
    vector_dedup,
)
from statlake.session import scratch_path
from statlake.sources.tables import read_table

#: Hosts and paths that a crawl takes or leaves; the longest rule that fits a URL decides.
CRAWL_RULES = [
    url_rules.Rule("block", "net", "/"),
    url_rules.Rule("allow", "example.net", "/en/"),
    url_rules.Rule("block", "example.com", "/de/"),
    url_rules.Rule("allow", "org", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label with a cosine of at least 0.93: their links and groups."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def archived_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token archive and return what reading it back gives for each."""
    path = scratch_path(spark, "token-archive")
    token_archive.write_archive(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return token_archive.read_digests(spark, path)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    return bpe.token_digests(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how many of its words come from test questions, and from which."""
    found = decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents")
    return quality_cnn.score_documents(docs, quality_cnn.fit_quality(docs, read_table(spark, root, "labels")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether a crawl may keep each page."""
    return url_rules.judge_urls(read_table(spark, root, "pages"), CRAWL_RULES)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = read_table(spark, root, "documents")
    found = pii_spans.personal_data(docs, pii_spans.fit_spans(docs))

    def listed(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(number, pii_spans.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those with a known language that are not held out."""
    docs = read_table(spark, root, "documents")
    return language_id.identify_languages(docs, language_id.fit_languages(docs))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers lie on each other in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return alignment.align_tokenizers(read_table(spark, root, "documents"), *files)


def vector_codes_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as 16 codes of one byte, with the errors that they make."""
    return vector_codes.compress_vectors(read_table(spark, root, "embeddings"))
