"""Passages that repeat across documents, found with compact windows.

A text is a sequence of five-word shingles. For one hash function, the lowest
hash of a stretch is the root of its Cartesian tree, and all stretches that
include the root without leaving the subtree share it: one compact window
(first, last) stands for them all.

Stretches as long as the shortest passage are described by the lowest hashes of
several functions. Where the windows of two functions overlap, their two hashes
together are a key that changes only every dozen words. Documents with equal keys
are candidates. First, each is compared with the lowest and the highest document that
has the key, which is enough for most. Where that shows no lower document with the
passage around the key, the words around it are compared with those of all others
that have the key, and of these partners the lowest and the highest are taken too.
Texts are compared word for word where the shared hash says that they run side by
side. A passage repeats if it has at least 50 words and 80% of its shingles are at
that place in the partner too.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.batches import SLICE_ROWS, unused_name
from claimscope.llm.membership import split_by_keys
from claimscope.llm.shingles import WORDS, mix, shingles, word_hashes, word_spans
from claimscope.storage import delete_own_folder, run_folder, write_table

PASSAGE_WORDS = 50
SIMILARITY = 0.8
HASHES = 3
_LEAST = PASSAGE_WORDS - WORDS + 1
# Partners' shingles are sent in pieces of this many, with a passage's length more on both sides.
PIECE = 256
# How many words one text may have more or less than the other between matching places.
SHIFT = 5
# How far from a key's place a passage of the shortest length that includes it can reach.
REACH = _LEAST - 1
# How many places of a key are compared with as many others at once.
BLOCK = 2048


def compact_windows(ranks: np.ndarray, least: int = _LEAST, repetitive: bool = False) -> list[tuple[int, int, int]]:
    """(first, lowest, last) of each subtree of the Cartesian tree of `ranks` with at least `least` elements.

    Of equal ranks, the first is the root, and the others are the roots below it.
    With `repetitive`, they are all taken at once, which is faster if there are many.
    """
    found = []
    waiting = [(0, len(ranks))]
    while waiting:
        first, end = waiting.pop()
        if end - first < least:
            continue
        part = ranks[first:end]
        for lowest in (first + np.flatnonzero(part == part.min())).tolist() if repetitive else (first + int(part.argmin()),):
            if end - first >= least:
                found.append((first, lowest, end - 1))
            waiting.append((first, lowest))
            first = lowest + 1
        waiting.append((first, end))
    return found


def long_runs(marked: np.ndarray, least: int = _LEAST, share: float = 1.0) -> list[tuple[int, int]]:
    """Stretches (first, end) of at least `least` elements, of which at least `share` are marked.

    Runs of marked elements are joined over gaps as long as the share holds.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    runs = []
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        hits = end - first
        while runs and runs[-1][2] + hits >= share * (end - runs[-1][0]):
            first, _, before = runs.pop()
            hits += before
        runs.append((first, end, hits))
    return [(first, end) for first, end, _ in runs if end - first >= least]


def _sequence(text: str | None) -> np.ndarray:
    """The shingles of a text, over its words that aren't mere punctuation."""
    words = word_hashes(text)
    return shingles(words[words != 0])


def _slices(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def _record(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def stretch_roots(ranks: np.ndarray, repetitive: bool) -> np.ndarray:
    """For each stretch of a passage's length, by its start, where its lowest rank is."""
    windows = np.array(sorted(compact_windows(ranks, repetitive=repetitive), key=lambda w: w[1]))
    first, lowest, last = windows.T
    starts = np.maximum(first, lowest - _LEAST + 1), np.minimum(lowest, last - _LEAST + 1)
    return np.repeat(lowest, starts[1] - starts[0] + 1)


def passage_keys(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all stretches of a passage's length in the shingles `found`, and for each a place that it fixes."""
    seeds = mix(np.arange(1, HASHES + 1, dtype=np.uint64))
    repetitive = np.unique(found, return_counts=True)[1].max() > PASSAGE_WORDS
    roots = [stretch_roots(mix(found ^ seed), repetitive) for seed in seeds]
    keys, places = [], []
    for a, b in itertools.combinations(range(HASHES), 2):
        both = mix(mix(found[roots[a]] ^ seeds[a]) + (found[roots[b]] ^ seeds[b]))
        changed = np.flatnonzero(np.append(True, both[1:] != both[:-1]))
        keys.append(both[changed])
        places.append(roots[a][changed])
    return np.concatenate(keys), np.concatenate(places)


def _keys(batches):
    """(`row`, `key`, `at`) for each key of each text."""
    for part in _slices(batches):
        rows, keys, places = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            found = _sequence(text)
            if len(found) >= _LEAST:
                key, at = passage_keys(found)
                rows.append(np.full(len(key), row, np.int64))
                keys.append(key)
                places.append(at)
        yield _record([np.concatenate(rows), np.concatenate(keys).view(np.int64), np.concatenate(places).astype(np.int32)], ["row", "key", "at"])


def _short(found: np.ndarray) -> np.ndarray:
    """Shingles in 32 bits, enough to compare two texts place by place."""
    return (found >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sequences(batches):
    """(`row`, `shingles`) for each text."""
    for part in _slices(batches):
        values = [_short(_sequence(text)) for text in part.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values, pa.list_(pa.int32()))], names=["row", "shingles"])


def common_passages(found: np.ndarray, pieces: list[tuple[int, np.ndarray, list[int]]]) -> list[tuple[int, int, int]]:
    """Stretches (first, end, distance) of the shingles `found` that a partner has too, `distance` shingles further on.

    `pieces` are (number, shingles, distances to compare at) of one partner.
    """
    marked: dict[int, np.ndarray] = {}
    for number, shared, distances in pieces:
        start = max(number * PIECE - _LEAST, 0)
        for distance in distances:
            # Distances that differ by a few words are one alignment.
            near = next((d for d in marked if abs(d - distance) <= SHIFT), distance)
            marks = marked.setdefault(near, np.zeros(len(found), bool))
            for shift in range(near - SHIFT, near + SHIFT + 1):
                first, end = max(start - shift, 0), min(start + len(shared) - shift, len(found))
                if first < end:
                    marks[first:end] |= found[first:end] == shared[first + shift - start : end + shift - start]
    return [(first, end, distance) for distance, marks in marked.items() for first, end in long_runs(marks, share=SIMILARITY)]


def _verified(batches):
    """(`row`, `begin`, `end`, `first`) in shingles, for both texts of each passage that a text has in common with a partner."""
    for part in _slices(batches):
        rows = []
        for row, own, matches in zip(part.column(0).to_pylist(), part.column(1), part.column(2).to_pylist()):
            found = own.values.to_numpy()
            partners: dict[int, list] = {}
            for m in matches:
                partners.setdefault(m["partner"], []).append((m["piece"], np.array(m["shingles"], np.int32), m["distances"]))
            for partner, pieces in partners.items():
                for first, end, distance in common_passages(found, pieces):
                    rows.append((row, first, end, row < partner))
                    rows.append((partner, max(first + distance, 0), end + distance, partner < row))
        columns = list(zip(*rows)) or [()] * 4
        kinds = pa.int64(), pa.int32(), pa.int32(), pa.bool_()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["row", "begin", "end", "first"])


PASSAGE = T.StructType(
    [T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("first", T.BooleanType())]
)


def _pieces_to_compare(pairs: DataFrame) -> DataFrame:
    """`row`, `partner`, and the `piece` of the partner to compare with at which `distances`.

    `pairs` has `row`, the place `at` of a key in it, and in `other` the same of a partner.
    """
    matches = pairs.where("row != other.row").select(
        "row", F.col("other.row").alias("partner"), F.floor(F.col("other.at") / PIECE).cast("int").alias("piece"), (F.col("other.at") - F.col("at")).alias("distance")
    )
    return matches.groupBy("row", "partner", "piece").agg(F.collect_set("distance").alias("distances"))


def _matches(texts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The pieces to compare each text with first, and the keys (`key`, `row`, `at`) that have more partners than these."""
    spark = texts.sparkSession
    keys = write_table(texts.mapInArrow(_keys, "row long, key long, at int"), f"{folder}/keys")
    # The groups are stored before the join, so that Spark can split that of a very frequent key.
    holder = F.struct("row", "at")
    groups = keys.groupBy("key").agg(F.min(holder).alias("low"), F.max(holder).alias("high"), F.count("*").alias("n")).where("low.row < high.row")
    groups = write_table(groups, f"{folder}/groups")
    shared = keys.join(groups, "key")
    matches = write_table(_pieces_to_compare(shared.select("row", "at", F.explode(F.array("low", "high")).alias("other"))), f"{folder}/matches")
    # Of three places, each has been compared with both others.
    crowded = write_table(keys.join(groups.where("n > 3").select("key"), "key").select("key", "row", "at"), f"{folder}/crowded")
    for done in ("keys", "groups"):
        delete_own_folder(spark, f"{folder}/{done}")
    return matches, crowded


def partners_around(asking: list[tuple[int, int, np.ndarray]], asked: list[tuple[int, int, np.ndarray]]) -> list[tuple[int, int, int, int]]:
    """(row, at, partner, place in the partner) for the lowest and the highest partner with a passage around `at`.

    Both lists have (row, at, shingles around `at`) for places that share a key.
    """
    side = REACH + SHIFT

    def centred(places):
        lines = np.zeros((len(places), 2 * side + 1), np.int32)
        for line, (_, at, around) in zip(lines, places):
            first = side - min(at, side)
            line[first : first + len(around)] = around
        return lines

    others, rows = centred(asked), np.array([row for row, *_ in asked])
    order = np.argsort(rows, kind="stable")
    others, rows = others[order], rows[order]
    found = []
    for (row, at, _), line in zip(asking, centred(asking)):
        own = line[SHIFT:-SHIFT]
        marks = np.zeros((len(others), len(own)), bool)
        for shift in range(2 * SHIFT + 1):
            marks |= others[:, shift : shift + len(own)] == own
        marks &= own != 0
        near = np.flatnonzero((marks.sum(axis=1) >= SIMILARITY * _LEAST) & (rows != row))
        sums = np.pad(marks[near].cumsum(axis=1), ((0, 0), (1, 0)))
        near = near[(sums[:, _LEAST:] - sums[:, :-_LEAST]).max(axis=1) >= SIMILARITY * _LEAST]
        found += [(row, at, int(rows[i]), asked[order[i]][1]) for i in dict.fromkeys(near[[0, -1]].tolist() if len(near) else ())]
    return found


def _around(batches):
    """`partners_around` for each pair of blocks, whose rows (`key`, `left`, `right`, `asks`, `row`, `at`, `around`) follow each other."""

    def compared(asked, asking):
        columns = list(zip(*partners_around(asking, asked))) if asked and asking else []
        kinds = pa.int64(), pa.int32(), pa.int64(), pa.int32()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns or [()] * 4, kinds)], names=["row", "at", "partner", "place"])

    last, sides = None, ([], [])
    for batch in batches:
        for *here, asks, row, at, around in zip(*(batch.column(i).to_pylist() for i in range(6)), batch.column(6)):
            if here != last:
                yield from compared(*sides)
                last, sides = here, ([], [])
            sides[asks].append((row, at, around.values.to_numpy()))
    yield from compared(*sides)


def _other_matches(crowded: DataFrame, verified: DataFrame, sequences: DataFrame, folder: str) -> DataFrame:
    """The pieces of further partners, for the keys around which no lower document is known to have the text's passage.

    All places of a key are compared, in pairs of blocks of bounded size.
    """
    later = verified.where("not first").select(F.col("row").alias("_row"), "begin", "end")
    known = (F.col("row") == F.col("_row")) & (F.col("at") >= F.col("begin")) & (F.col("at") < F.col("end"))
    unsettled = write_table(crowded.join(later, known, "left_anti"), f"{folder}/unsettled")
    blocks = lambda places, name: places.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = write_table(blocks(unsettled, "lefts").join(blocks(crowded, "rights"), "key"), f"{folder}/sizes")
    spread = lambda count: F.pmod(F.xxhash64("row", "at"), F.col(count)).cast("int")
    all_of = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asked = crowded.join(sizes, "key").select("key", all_of("lefts").alias("left"), spread("rights").alias("right"), F.lit(False).alias("asks"), "row", "at")
    asking = unsettled.join(sizes, "key").select("key", spread("lefts").alias("left"), all_of("rights").alias("right"), F.lit(True).alias("asks"), "row", "at")
    start = F.greatest(F.col("at") - REACH - SHIFT, F.lit(0))
    around = F.slice("shingles", start + 1, F.col("at") + REACH + SHIFT + 1 - start).alias("around")
    pair = ["key", "left", "right"]
    placed = asked.unionByName(asking).join(sequences, "row").select(*pair, "asks", "row", "at", around)
    near = placed.repartition(*pair).sortWithinPartitions(*pair).mapInArrow(_around, "row long, at int, partner long, place int")
    other = F.struct(F.col("partner").alias("row"), F.col("place").alias("at"))
    ends = near.groupBy("row", "at").agg(F.array(F.min(other), F.max(other)).alias("ends"))
    return write_table(_pieces_to_compare(ends.select("row", "at", F.explode("ends").alias("other"))), f"{folder}/other-matches")


def _compare(matches: DataFrame, sequences: DataFrame, folder: str) -> DataFrame:
    """The passages (`row`, `begin`, `end`, `first`) in shingles that the texts of `matches` have in common."""
    start = F.greatest(F.col("piece") * PIECE - _LEAST, F.lit(0))
    piece = F.slice("shingles", start + 1, (F.col("piece") + 1) * PIECE + _LEAST - start)
    asked = matches.select(F.col("partner").alias("row"), "piece").distinct()
    pieces = asked.join(sequences, "row").select(F.col("row").alias("partner"), "piece", piece.alias("shingles"))
    pieces = write_table(pieces, f"{folder}/pieces")
    sent = matches.join(pieces, ["partner", "piece"]).groupBy("row").agg(
        F.collect_list(F.struct("partner", "piece", "shingles", "distances")).alias("matches")
    )
    compared = sequences.join(sent, "row").mapInArrow(_verified, "row long, begin int, end int, first boolean")
    verified = write_table(compared.distinct(), f"{folder}/verified")
    delete_own_folder(matches.sparkSession, f"{folder}/pieces")
    return verified


def repeated_passages(docs: DataFrame, row: str = "doc_id", text: str = "text", name: str = "passages") -> DataFrame:
    """`docs` with the column `name`: where text of at least 50 words also occurs in another document.

    Each passage has the character offsets `begin` and `end`, and `first`, which
    is false where a document with a lower `row` has it too. Documents without
    such a passage have a null. `row` is an integer column that tells documents
    apart: rows with equal values count as one document, and a null value, a null
    text and a text of fewer than 50 words never have passages. A column called
    `name` is replaced.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "passages")
    docs = docs.drop(name)
    texts = docs.where(F.col(row).isNotNull()).select(F.col(row).cast("long").alias("row"), F.col(text).alias("text"))
    matches, crowded = _matches(texts, folder)
    both = matches.select("row").unionByName(matches.select(F.col("partner").alias("row"))).distinct()
    compared = split_by_keys(texts, "row", both)[0].join(both, "row")
    sequences = write_table(compared.mapInArrow(_sequences, "row long, shingles array<int>"), f"{folder}/sequences")
    verified = _compare(matches, sequences, f"{folder}/first")
    rest = _other_matches(crowded, verified, sequences, folder)
    if not rest.isEmpty():
        verified = verified.unionByName(_compare(rest, sequences, f"{folder}/others")).distinct()
    found = verified.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("begin", "end", "first")).alias("_found"))
    found = write_table(found, f"{folder}/found")
    for done in ("matches", "crowded", "unsettled", "sizes", "other-matches", "sequences", "first", "others"):
        delete_own_folder(spark, f"{folder}/{done}")

    marked, others = split_by_keys(docs, F.col(row).cast("long"), found.select("_row"))
    own = F.struct(*docs.columns).alias("own")
    joined = marked.select(own, F.col(row).cast("long").alias("_key"))
    joined = joined.join(found, F.col("_key") == F.col("_row"), "left").select("own", "_found")
    schema = T.StructType([joined.schema["own"], T.StructField("found", T.ArrayType(PASSAGE))])

    docs_text = docs.columns.index(text)

    def locate(batches):
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("first", pa.bool_())]))
        for part in _slices(batches):
            passages = [
                _passages(value.as_py(), marks.as_py()) if marks.is_valid and value.is_valid else None
                for value, marks in zip(part.column(0).field(docs_text), part.column(1))
            ]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(passages, kind)], names=["own", "found"])

    located = joined.mapInArrow(locate, schema).select("own.*", F.col("found").alias(name))
    return located.union(others.select("*", F.lit(None).cast(T.ArrayType(PASSAGE)).alias(name)))


def _passages(text: str, marks: list[dict]) -> list[dict] | None:
    """The passages of a text in characters. Overlapping ones are joined, and what a lower document has too isn't first."""
    begins, ends = word_spans(text)
    size = max(len(begins) - WORDS + 1, 0)
    later, first = np.zeros(size, bool), np.zeros(size, bool)
    for m in marks:
        (first if m["first"] else later)[m["begin"] : m["end"]] = True
    found = []
    for marked, value in ((later, False), (first & ~later, True)):
        for start, end in long_runs(marked):
            found.append({"begin": int(begins[start]), "end": int(ends[end + WORDS - 2]), "first": value})
    return sorted(found, key=lambda x: (x["begin"], x["end"])) or None


def cut_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs` without the passages that a document with a lower `doc_id` has too.

    Texts keep their other words, and `n_chars`, where present, is counted anew.
    A document of which nothing is left is dropped.
    """
    name, mark = unused_name(docs, "passages"), unused_name(docs, "is_cut")
    found = repeated_passages(docs, name=name)
    later = F.filter(name, lambda p: ~p["first"])
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    kept = F.aggregate(
        later,
        start,
        lambda done, p: F.struct(
            F.concat(done["kept"], F.substr("text", done["at"] + 1, F.greatest(p["begin"] - done["at"], F.lit(0)))).alias("kept"),
            F.greatest(done["at"], p["end"]).alias("at"),
        ),
        lambda done: F.concat(done["kept"], F.substr("text", done["at"] + 1)),
    )
    changed = F.coalesce(F.size(later), F.lit(0)) > 0
    cut = found.withColumn(mark, changed).withColumn("text", F.when(changed, kept).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col(mark), size).otherwise(F.col("n_chars")))
    return cut.where(~F.col(mark) | F.col("text").rlike(r"\S")).select(*docs.columns)


def documents_with_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that shares a passage of at least 50 words with another: `doc_id` and its `passages`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return repeated_passages(docs).where("passages is not null").select("doc_id", "passages")
