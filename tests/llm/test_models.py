"""Quality and language models: accuracy on held-out documents, odd texts, and nothing to learn from."""

from __future__ import annotations

import os

from statlake.llm import language_id, quality_cnn
from statlake.sources.tables import read_table

ODD = [(1, None, None), (2, "", "x"), (3, "12 !! 34", "x"), (4, "a" * 200_000, "x"), (4, "é", "x"), (None, "ok then", None)]


def test_languages_of_held_out_documents(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "documents")
    model = language_id.fit_languages(docs)
    true = {r.doc_id: r.lang for r in docs.collect()}
    got = [r for r in language_id.identify_languages(docs, model).collect() if r.held_out and true[r.doc_id]]
    assert sum(r.lang_pred == true[r.doc_id] for r in got) >= 0.97 * len(got) > 0
    odd = spark.createDataFrame(ODD, "doc_id long, text string, score string")
    rows = language_id.identify_languages(odd, model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1, 2, 3}
    none = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(odd, none).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    net = quality_cnn.fit_quality(docs, labels)
    true = {r.doc_id: r.quality for r in labels.collect()}
    got = [r for r in quality_cnn.score_documents(docs, net).collect() if r.held_out and true.get(r.doc_id) is not None]
    assert sum(r.predicted == true[r.doc_id] for r in got) >= 0.88 * len(got) > 0
    odd = spark.createDataFrame(ODD, "doc_id long, text string, score string")
    rows = quality_cnn.score_documents(odd, net).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    none = quality_cnn.fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality_cnn.score_documents(odd, none).collect()} == {0.5}
