"""Vector codes against a plain computation. All vectors are random numbers made up for these tests."""

from __future__ import annotations

import hashlib

import numpy as np

from claimscope.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, error int"


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].copy()
    for done in range(rounds + 1):
        distances = ((cut[:, None] - books[None]) ** 2).sum(axis=3)
        codes, errors = distances.argmin(axis=1), distances.min(axis=1).sum(axis=1)
        for entry, part in np.ndindex(*books.shape[:2]) if done < rounds else ():
            if (codes[:, part] == entry).any():
                books[entry, part] = cut[codes[:, part] == entry, part].sum(axis=0) // (codes[:, part] == entry).sum()
    return codes, errors, books.swapaxes(0, 1)


def test_codes_equal_a_plain_computation(spark, tmp_path):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    values = (centres[rng.integers(0, 40, 3000)] + rng.normal(scale=0.2, size=(3000, 16))).astype(np.float32)
    values[500:900] = values[7]
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3, "own", 1) for i, v in enumerate(values)]
    odd = [(-9, None, 1, "own", 1), (-8, [None] + [0.5] * 15, 1, "own", 1), (-7, [float("nan")] * 16, 1, "own", 1), (-6, [float("-inf")] * 16, 1, "own", 1)]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, books = plain_codes(np.floor(values.astype(float) * 1024).astype(int), 4, 256, 4)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    found = {r.vec_id: r for r in vector_codes.embedding_codes(spark, str(tmp_path)).collect()}
    assert sorted(found) == list(range(3000))
    label = lambda i: rows[i][2]
    sums = {k: sum(int(e) for i, e in enumerate(errors) if label(i) == k) for k in (None, 0, 1, 2)}
    for i, row in found.items():
        assert tuple(row)[1:] == (bytes(codes[i].tolist()).hex(), errors[i], sums[label(i)], digest)


def test_bounds_save_measurements():
    rng = np.random.default_rng(5)
    centres = np.arange(64)[:, None] * 1000
    rows = centres[rng.integers(0, 64, 2000)] + rng.integers(-50, 50, (2000, 4))
    books = np.stack([centres + rng.integers(-40, 40, (64, 4)) for _ in range(3)])
    codes, bounds, stamps = np.zeros(2000, np.int16), np.zeros((2000, 4), np.float32), np.zeros((2000, 4), np.int8)
    counts = []
    for now in range(3):
        drift = vector_codes._drift(books[: now + 1, None])[:, 0]
        best, measured = vector_codes.nearest(rows, books[now], drift, codes, bounds, stamps)
        plain = ((rows[:, None] - books[now]) ** 2).sum(axis=2)
        assert (codes == plain.argmin(axis=1)).all() and (best == plain.min(axis=1)).all()
        counts.append(measured)
    assert counts[0] > 4000 and counts[1] < 2400 and counts[2] < 2400


def test_few_short_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, -0.25, 1.0], 1, "", 0), (2, [], None, "", 0), (2, [], None, "", 0)], SCHEMA)
    found = vector_codes.compress(table)
    assert found.codebooks.shape == (4, 3, 1)
    assert sorted((r.id, tuple(r.codes), r.error) for r in found.rows.collect()) == [(1, (0, 0, 0, 0), 0), (2, (1, 1, 1, 0), 0), (2, (1, 1, 1, 0), 0)]
    assert vector_codes.compress(table.limit(0)).rows.count() == 0
