"""Hard negatives against a search through all rows. All vectors are random numbers made up for these tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from claimscope.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string, score int"


def plain_search(ids, vectors, labels, anchors):
    scores = vectors @ vectors.T
    found = set()
    for a in anchors:
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-scores[a, i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[a, p] <= 100 * scores[a, i] <= 95 * scores[a, p]]
            found |= {(ids[a], ids[p], rank, ids[n], scores[a, p], scores[a, n]) for rank, n in enumerate(near[:3], 1)}
    return found


def test_negatives_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    values = (centres[rng.integers(0, 12, 1500)] + rng.normal(scale=0.3, size=(1500, 8))).astype(np.float32)
    values[100:600] = values[3]
    ids, labels = rng.permutation(9000)[:1500], rng.integers(0, 4, 1500)
    rows = [(int(i), v.tolist(), int(k), "own", 1) for i, v, k in zip(ids, values, labels)]
    odd = [(0, None, 1, "", 1), (50, [None] * 8, 1, "", 1), (100, [float("nan")] * 8, 1, "", 1), (150, [9.0] * 8, None, "", 1), (None, [9.0] * 8, 1, "", 1)]
    table = spark.createDataFrame(rows + odd + rows[:30], SCHEMA)
    whole = np.floor(values.astype(float) * 256).astype(int)
    expected = plain_search(ids.tolist(), whole, labels, np.flatnonzero(ids % 50 == 0))
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 50 == 0).collect()]
    assert len(found) == len(set(found)) > 100 and set(found) == expected
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_leaves_outside_the_ring_are_passed_over(monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(7)
    rows = rng.integers(0, 2000, (3000, 2)).astype(float)
    nodes = hard_negatives.plant(rows, len(rows))
    for node in nodes:
        node.least, node.most = np.full((len(node.points),) * 2, np.inf), np.full((len(node.points),) * 2, -np.inf)

    def seen(node, child, distances):
        nodes[node].least[:, child], nodes[node].most[:, child] = distances.min(axis=0), distances.max(axis=0)

    leaf = hard_negatives.descend(nodes, rows, seen)
    anchors, leaves = hard_negatives.leaves_to_search(nodes, rows[:100], np.full(100, 200.0), np.full(100, 220.0))
    searched = set(zip(anchors.tolist(), leaves.tolist()))
    for i in range(100):
        distance = np.hypot(*(rows - rows[i]).T)
        assert {(i, x) for x in leaf[(distance >= 200) & (distance <= 220)].tolist()} <= searched
    assert len(searched) < 0.5 * 100 * len(set(leaf.tolist()))
