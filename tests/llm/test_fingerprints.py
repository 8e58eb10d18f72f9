"""Fingerprints and their links against a plain computation. All texts are random words made up for these tests."""

from __future__ import annotations

import itertools
import random
import re

import xxhash

from claimscope.llm import fingerprints


def plain_fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    parts = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(p).encode(), 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_and_long_texts(monkeypatch):
    rng = random.Random(1)
    long = " \n".join("".join(rng.choices("abcÉΣ", k=3)) for _ in range(1000))
    monkeypatch.setattr(fingerprints, "_WORDS_AT_ONCE", 7)
    for text in [None, "", " \t\v", "One", "one TWO", "É x y\x1cz  w", "a b c", long, *(long[:i] for i in range(20, 60))]:
        assert fingerprints.fingerprint(text and text.encode()) % 2**64 == plain_fingerprint(text)


def brute_pairs(values):
    return {(a, b) for a, b in itertools.combinations(sorted(values), 2) if ((a ^ b) % 2**64).bit_count() <= 3}


def test_all_near_pairs_are_found(spark):
    rng = random.Random(2)
    values = {0, -1, 2**63 - 1, -(2**63)}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(12):
            value = base
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << bit
            values.add(value - 2**64 if value >> 63 else value)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = [tuple(r) for r in fingerprints.near_pairs(table).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_pairs(values)


def test_components_of_documents(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = [None, "", "  ", "one", "ONE"] + [" ".join([*base[: 400 - i % 7], "x"]) for i in range(40)] + ["one word more"]
    docs = spark.createDataFrame([(i, t, "made up", 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, low int")
    expected = list(range(len(texts)))
    marks = [plain_fingerprint(t) for t in texts]
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (marks[a] ^ marks[b]).bit_count() <= 3 and expected[a] != expected[b]:
            low, high = sorted((expected[a], expected[b]))
            expected = [low if x == high else x for x in expected]
    rows = fingerprints.linked_fingerprints(docs.unionByName(docs)).collect()
    assert len(rows) == 2 * len(texts)
    assert {tuple(r) for r in rows} == {(i, f"{marks[i]:016x}", expected[i]) for i in range(len(texts))}
    assert fingerprints.linked_fingerprints(docs.limit(0)).count() == 0
