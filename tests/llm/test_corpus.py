"""Each corpus operation against brute force or an exact round trip, over small and odd rows.

All texts are random words made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest

from claimscope.llm import chat, decontamination, language, licenses, near_duplicates, passages, quality, shingles, tokenization, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n\t ", "one", "!!! ???", "x" * 30_000]


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(words)]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, texts):
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_tokens_equal_the_tokenizers_library(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    texts = [*ODD, "It's <|endoftext|> ΣΑΣ İstanbul 東京 1234 ½", "aaaa" * 9, " ".join(prose(1, 500)), "été \x1c\x85 \U0001f600"]
    docs = documents(spark, texts).withColumnRenamed("source", "tokens")
    found = tokenization.decode(tokenization.encode(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_repeated_words():
    rng = random.Random(2)
    for _ in range(300):
        words = rng.choices("abc", k=rng.randint(0, 14))
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.repeated_words(words) == len(covered)


def test_quality_keeps_prose_and_drops_junk(spark):
    texts = [" ".join(prose(i, 200)) for i in range(60)] + ["#$%& <|> " * 90, "same words again " * 60, *ODD]
    docs = documents(spark, texts)
    kept = quality.keep_good_documents(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))
    assert quality.keep_good_documents(spark, docs.limit(0)).count() == 0


def near_copy(words: list[str], changed: int) -> str:
    return " ".join([*words[:-changed], *prose(99, changed)])


def test_near_duplicate_classes(spark):
    base = prose(3, 300)
    texts = [" ".join(base), near_copy(base, 10), " ".join(base), near_copy(base, 150), " ".join(prose(4, 300)), *ODD, None]
    docs = documents(spark, texts)
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [classes[i] for i in range(5)] == [0, 0, 0, 3, 4]
    assert classes[5] == classes[11] == 5
    kept = near_duplicates.keep_one_of_each(spark, docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6, 7, 8, 9, 10]
    assert near_duplicates.keep_one_of_each(spark, docs.limit(0)).count() == 0


def test_near_duplicates_within_a_crowded_template(spark):
    template, texts = prose(20, 240), []
    for i in range(150):
        own = prose(1000 + i, 40)
        texts += [" ".join([*template, *own]), " ".join([*template, *own[:14], *prose(3000 + i, 26)])]
    cells = [set(near_duplicates.weighted_cells(near_duplicates.shingles(near_duplicates.word_hashes(t))).tolist()) for t in texts]
    expected = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(cells[a] & cells[b]) >= 0.8 * len(cells[a] | cells[b]) and expected[a] != expected[b]:
            low, high = sorted((expected[a], expected[b]))
            expected = [low if x == high else x for x in expected]
    assert len(set(expected)) == 150
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert [classes[i] for i in range(len(texts))] == expected


def test_words_of_scripts_without_spaces(spark):
    text = "東京は、abc 12ที่นี่ x。"
    words = [text[a:b] for a, b in zip(*shingles.word_spans(text))]
    assert words == ["東", "京", "は", "、abc", "12", "ที่", "นี่", "x。"]
    assert np.count_nonzero(shingles.word_hashes(text)) == len(words)

    def chinese(seed: int, size: int) -> str:
        return "".join(map(chr, random.Random(seed).choices(range(0x4E00, 0x9000), k=size)))

    # Random characters made up for this test, not real sentences.
    base, shared = chinese(1, 300), chinese(2, 60)
    docs = documents(spark, [base, base[:150] + "一" + base[151:], chinese(3, 90) + shared + chinese(4, 90), chinese(5, 80) + shared])
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 3}
    found = {r.doc_id: r.passages for r in passages.repeated_passages(docs.where("doc_id > 1")).collect()}
    assert [(p.begin, p.end, p.first) for i in (2, 3) for p in found[i]] == [(90, 150, True), (80, 140, False)]
    benchmark = spark.createDataFrame([(7, chinese(2, 60))], "item_id long, text string")
    leaks = {r.doc_id: [x.item_id for x in r.leaks] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert leaks == {0: [], 1: [], 2: [7], 3: [7]}


def test_dart_signatures_estimate_similarity():
    cells = near_duplicates.mix(np.arange(1, 401, dtype=np.uint64))
    other = np.concatenate([cells[:360], near_duplicates.mix(np.arange(1000, 1040, dtype=np.uint64))])
    agreed = [np.equal(*near_duplicates.dart_signatures([cells ^ np.uint64(s), other ^ np.uint64(s)])).mean() for s in range(40)]
    assert np.mean(agreed) == pytest.approx(360 / 440, abs=0.02)


def test_compact_windows_cover_each_stretch_once():
    ranks = np.random.default_rng(5).permutation(60)
    windows = passages.compact_windows(ranks, 7)
    for first, last in itertools.combinations(range(60), 2):
        if last - first >= 6:
            lowest = first + int(ranks[first : last + 1].argmin())
            assert [w[1] for w in windows if w[0] <= first <= w[1] <= last <= w[2]] == [lowest]


def test_repeated_passages_are_found_and_cut(spark):
    shared = " ".join(prose(6, 51))
    texts = [" ".join([*prose(10 + i, 120), shared, *prose(50 + i, 80)]) for i in range(12)] + [" ".join(prose(7, 300)), *ODD]
    docs = documents(spark, texts)
    found = {r.doc_id: r.passages for r in passages.repeated_passages(docs).collect()}
    for i in range(12):
        assert [texts[i][p.begin : p.end] for p in found[i]] == [shared]
        assert found[i][0].first == (i == 0)
    assert not any(found[i] for i in range(12, len(texts)))
    cut = {r.doc_id: r for r in passages.cut_repeated_passages(spark, docs).collect()}
    assert [shared in cut[i].text for i in range(12)] == [True] + [False] * 11
    assert all(cut[i].n_chars == len(cut[i].text) for i in range(12))
    assert [cut[i].text for i in range(12, len(texts))] == texts[12:]


def test_passages_are_compared_with_one_partner(spark):
    # The same sentences in orders without a common neighbour: no two texts have 50 words in a row in common.
    sentences = [" ".join(prose(500 + i, 25)) for i in range(11)]
    shuffled = [" ".join(sentences[i * step % 11] for i in range(11)) for step in (1, 2, 3, 4, 5)]
    x, y, z = (" ".join(prose(520 + i, 30)) for i in range(3))
    around = lambda i, middle: " ".join([*prose(600 + i, 90), middle, *prose(700 + i, 70)])
    parted = [around(0, f"{x} {y}"), around(1, f"{x} {y}"), around(2, f"{x} {z}"), around(3, f"{x} {z}")]
    docs = documents(spark, shuffled + parted)
    found = {r.doc_id: r.passages for r in passages.repeated_passages(docs).collect()}
    assert not any(found[i] for i in range(5))
    texts = shuffled + parted
    assert [[(texts[i][p.begin : p.end], p.first) for p in found[i]] for i in range(5, 9)] == [
        [(f"{x} {y}", True)], [(f"{x} {y}", False)], [(f"{x} {z}", True)], [(f"{x} {z}", False)]
    ]


def test_passages_that_only_middle_documents_share(spark):
    # Made-up texts. All have both parts, but only the middle ones have them side by side, which makes a passage.
    x, y = prose(1380, 25), prose(1381, 26)
    texts = [" ".join([*prose(600 + i, 60), *x, *prose(700 + i, gap), *y, *prose(750 + i, 60)]) for i, gap in enumerate((7, 0, 0, 13))]
    keys = [set(passages.passage_keys(passages._sequence(text))[0].tolist()) for text in texts]
    assert keys[1] & keys[2] and keys[1] & keys[2] <= keys[0] & keys[3]
    found = {r.doc_id: r.passages for r in passages.repeated_passages(documents(spark, texts)).collect()}
    shared = " ".join([*x, *y])
    assert [[(texts[i][p.begin : p.end], p.first) for p in found[i] or ()] for i in range(4)] == [[], [(shared, True)], [(shared, False)], []]
    cut = {r.doc_id: r.text for r in passages.cut_repeated_passages(spark, documents(spark, texts)).collect()}
    assert [cut[i] == texts[i] for i in range(4)] == [True, True, False, True] and shared not in cut[2]


def test_edited_and_repetitive_passages(spark):
    base = prose(30, 400)
    edited = [w if i % 50 else "edited" for i, w in enumerate(base)]
    shifted = [*base[:200], "two", "more", *base[200:]]
    texts = [" ".join(base), " ".join([*prose(31, 60), *edited]), " ".join([*prose(32, 90), *shifted]), "again " * 60_000, "again " * 300]
    found = {r.doc_id: r.passages for r in passages.repeated_passages(documents(spark, texts)).collect()}
    words = {i: sum(len(texts[i][p.begin : p.end].split()) for p in found[i]) for i in range(5)}
    assert words[0] >= 390 and words[1] >= 380 and words[2] >= 390 and words[3] and words[4] >= 290
    assert [p.first for i in (0, 3) for p in found[i]] == [True, True] and not any(p.first for i in (1, 2, 4) for p in found[i])


def test_leaked_items(spark):
    items = [(i, " ".join(prose(100 + i, 12 + i)) + ".\n" + " ".join(prose(200 + i, 4))) for i in range(30)]
    benchmark = spark.createDataFrame([*items, (90, None), (91, "")], "item_id long, text string")
    texts = [" ".join([*prose(300 + i, 150), items[i][1], *prose(400 + i, 90)]) for i in range(0, 30, 3)]
    texts += [items[4][1].split("\n")[0], " ".join(prose(8, 400)), *ODD]
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert [found[i] for i in range(len(texts))] == [[i] for i in range(0, 30, 3)] + [[]] * (2 + len(ODD))
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_languages_on_held_out_documents(spark, sf001):
    found = language.predicted_languages(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert found.where("lang = lang_pred").count() > 0.98 * found.count()
    docs = documents(spark, ["", None, "123 !?"])
    assert {(r.lang_pred, r.score) for r in language.identify(docs, language.learn(docs)).collect()} == {("und", 0.0)}


def test_toxicity_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.93
    model = toxicity.learn(documents(spark, ODD), labels.limit(0))
    assert all(0 <= r.score <= 1 for r in toxicity.score(documents(spark, ODD), model).collect())


def test_archives_keep_pages(spark, scratch_dir):
    from pyspark.sql import functions as F

    pages = ["<p>é</p>", None, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3, "long " * 400, "long " * 400, "ends in WARC/1.1"]
    table = warc.mark_revisits(spark.createDataFrame(list(enumerate(pages)), "page long, payload string"), "page")
    stored, mine = F.col("original").isNull(), F.concat(F.lit("urn:page:"), "page")
    response = warc.record(F.when(stored, "response").otherwise("revisit"), mine, warc.http_response(F.col("payload"), stored), "application/http")
    request = warc.record("request", F.concat(mine, F.lit("?")), F.lit("GET /"), "application/http", WARC_Concurrent_To=mine, WARC_Target_URI=F.lit("x/WARC/1.1"))
    warc.write_archives(table.select(F.explode(F.array(request, response))), f"{scratch_dir}/warc")
    captures = {int(r.record_id[9:]): r for r in warc.assemble_captures(warc.read_archives(spark, f"{scratch_dir}/warc")).collect()}
    for i, page in enumerate(pages):
        assert captures[i].payload_bytes == len((page or "").encode()) and captures[i].request.block == b"GET /"
        assert captures[i].type == ("revisit" if i == 3 else "response")
        if i != 3:
            assert captures[i].payload_digest == hashlib.sha1((page or "").encode()).hexdigest()


def test_archives_are_read_whole_across_buffers(spark, scratch_dir):
    from pyspark.sql import functions as F

    # Blocks end in line breaks and grow by a byte each, so that records begin at every place of Spark's 64 KB buffers.
    size = 65_536
    for shift in range(8):
        first = warc.record("request", F.lit("a"), F.lit("x" * 100 + "\r\n\r\n"), "application/http")
        length = len(spark.range(1).select(first).first()[0])
        first = warc.record("request", F.lit("a"), F.lit("x" * (100 + size - length - 2 - shift) + "\r\n\r\n"), "application/http")
        second = warc.record("response", F.lit("b"), F.lit("HTTP/1.1 200 OK\r\n\r\npage"), "application/http")
        records = spark.range(1).select(F.explode(F.array(first, second))).coalesce(1)
        warc.write_archives(records, f"{scratch_dir}/warc-{shift}", compression="none")
    found = warc.read_archives(spark, f"{scratch_dir}/warc-*").groupBy("type").agg(F.count("*"), F.min("complete")).collect()
    assert sorted(map(tuple, found)) == [("request", 8, True), ("response", 8, True)]


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "text"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a/y.txt", None), ("z.txt", "text"), ("a/b/own.txt", "x\nThis work is licensed under the GNU General Public License, version 3."), (None, "text"),
    ]
    found = {r.path: (r.license, r.stated_in) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.txt": ("Apache-2.0", "a/b"), "a/b/COPYING": ("Apache-2.0", "a/b/COPYING"),
        "a/y.txt": ("MIT", "a"), "z.txt": (None, None), "a/b/own.txt": ("GPL-3.0", "a/b/own.txt"), None: (None, None),
    }


def _cost(roles, path) -> int:
    return sum(chat.costs(role)[a, b] for role, a, b in zip(roles, [0, *path], path))


def test_role_repair_is_cheapest(spark):
    rng = random.Random(9)
    for _ in range(100):
        roles = rng.choices(["user", "assistant", "system", None], k=rng.randint(1, 5))
        assert _cost(roles, chat.repair(roles)) == min(_cost(roles, p) for p in itertools.product((1, 2, 3), repeat=len(roles)))
    roles = rng.choices(["user", "assistant", "system"], k=2500)
    turns = spark.createDataFrame([(1, i, r, "made up") for i, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(turns.unionByName(turns)).orderBy("turn").collect()
    assert _cost(roles, [chat.STATES.index(r.role) for r in found]) == _cost(roles, chat.repair(roles))
    assert chat.format_conversations(turns.limit(0)).count() == 0
