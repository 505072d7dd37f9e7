"""Vector links against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest

from statlake.llm import vector_dedup
from statlake.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


@pytest.mark.parametrize("block", [7, 512])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 16))
    x = (base[rng.integers(0, 40, 400)] + 0.25 * rng.standard_normal((400, 16))).astype(np.float32)
    x[:60] = base[0] + 0.05 * rng.standard_normal((60, 16))
    labels = rng.integers(0, 3, 400).tolist()
    labels[5] = None
    rows = [(i * 3, x[i].tolist(), labels[i], "") for i in range(400)]
    rows += [(5000, None, 1, ""), (5001, [0.0] * 16, 1, ""), (5002, [float("nan")] * 16, 1, ""), (5003, [None] * 16, 1, "")]
    rows += [(5004, [], 1, ""), (5005, [1.0], 1, ""), (5006, [2.0], 1, "")]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    label = np.array([-1 if v is None else v for v in labels])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(linked, False)
    least = np.arange(400)
    for _ in range(400):
        least = np.minimum(least, np.where(linked, least, 400).min(axis=1))
    assert [got[i * 3].n_links for i in range(400)] == linked.sum(axis=1).tolist()
    assert [got[i * 3].component_id for i in range(400)] == (least * 3).tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all(got[i].n_links == 0 for i in range(5000, 5005)) and got[5006].component_id == 5005


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
