"""Foreign archives, clashing column names, very long words and monotonous texts. All rows are made up."""

from __future__ import annotations

import os
import random
import time

import pytest

from claimscope.llm import decontamination, licenses, near_duplicates, passages, quality, tokenization, warc

CRLF = "\r\n"


def _record(kind: str, name: str, block: str, *fields: str) -> str:
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *fields, f"Content-Length: {len(block)}"]
    return CRLF.join(head) + CRLF * 2 + block + CRLF * 2


def test_crawl_archives_of_version_1_0(spark, scratch_dir):
    http = f"HTTP/1.1 200 OK{CRLF}Transfer-Encoding: chunked{CRLF * 2}"
    text = (
        _record("request", "q1", "GET /", "WARC-Concurrent-To: <r1>")
        + _record("response", "r1", f"{http}3{CRLF}abc{CRLF}0{CRLF * 2}")
        + _record("request", "q2", "GET /2")
        + _record("response", "r2", f"{http}<p>joined already</p>{CRLF}more", "WARC-Concurrent-To: <q2>")
        + _record("metadata", "m2", "x: y", "WARC-Concurrent-To: <r2>")
        + _record("response", "r3", f"{http}2{CRLF}ab{CRLF}rest")
    )
    path = os.path.join(scratch_dir, "crawl.warc")
    with open(path, "w", newline="") as out:
        out.write(text)
    captures = warc.assemble_captures(warc.read_archives(spark, path, "1.0"), both_directions=True)
    found = {r.record_id: (bytes(r.block).decode(), r.request and r.request.record_id, r.metadata and r.metadata.record_id) for r in captures.collect()}
    assert found == {"r1": ("abc", "q1", None), "r2": (f"<p>joined already</p>{CRLF}more", "q2", "m2"), "r3": ("abrest", None, None)}


def _texts(words: int, pool: int, seed: int) -> str:
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstuvw"
    known = ["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(pool)]
    return " ".join(rng.choices(known, k=words))


def test_filters_keep_the_tables_own_columns(spark):
    names = ["kept", "n_words", "entropy", "leaks", "more_leaks", "row_key", "passages", "_row"]
    docs = spark.createDataFrame(
        [(i, _texts(300, 400, i), "en", *[f"{n}-{i}" for n in names]) for i in range(6)],
        "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names),
    )
    benchmark = spark.createDataFrame([(1, "which of these made up words is never used anywhere else")], "item_id long, text string")
    stages = [
        lambda rows: quality.keep_good_documents(spark, rows),
        lambda rows: near_duplicates.keep_one_of_each(spark, rows),
        lambda rows: passages.cut_repeated_passages(spark, rows),
        lambda rows: decontamination.drop_leaked_documents(spark, rows, benchmark),
    ]
    expected = sorted(map(tuple, docs.collect()))
    for stage in stages:
        found = stage(docs)
        assert found.columns == docs.columns
        assert sorted(map(tuple, found.collect())) == expected
        assert stage(docs.limit(0)).count() == 0


def test_texts_of_few_words_are_rejected_even_as_a_majority(spark):
    prose = (licenses.FULL_TEXTS / "GPL-3.0.txt").read_text().split()
    rng, known = random.Random(3), sorted({w for w in prose if w.isalpha() and w.islower()})
    rows = [(i, " ".join(rng.choices(rng.sample(known, 20), k=300)), "en") for i in range(30)]
    rows += [(100 + i, " ".join(prose[300 * i : 300 * i + 300]), "en") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.keep_good_documents(spark, docs).select("doc_id").collect()}
    assert kept == {100 + i for i in range(10)}


@pytest.mark.parametrize("letters", ["a", "abcdefg"])
def test_a_word_of_a_million_letters(letters):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        tokenizer = tokenization.WordTokenizer(source.read())
    word = letters * (1_000_000 // len(letters))
    begun = time.monotonic()
    ids = tokenizer.automaton.encode(word)
    assert time.monotonic() - begun < 30
    assert "".join(tokenizer.labels[i] for i in ids).removesuffix("</w>") == word
