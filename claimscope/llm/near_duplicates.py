"""Near-duplicate documents by weighted min-hashing with darts.

A text is a set of five-word shingles weighted by how often they occur. Darts
thrown by hash land on a plane of weight and rank for each shingle. Those within
a shingle's weight hit the text. Each dart also picks one coordinate of the
signature, which keeps its earliest hit. Two texts agree on a coordinate with
the probability of their weighted Jaccard similarity. The number of darts for a
text depends on the signature's length, not on the product of both lengths.

Texts that agree on a whole band of coordinates are compared shingle by
shingle until they are of one class or all pairs have been compared. Those with
a similarity of at least 0.8 are linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.batches import add_columns, unused_name
from claimscope.llm.components import components
from claimscope.llm.membership import split_by_keys
from claimscope.llm.shingles import mix, shingles, word_hashes
from claimscope.storage import delete_own_folder, run_folder, write_table

SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 6
COORDINATES = BANDS * BAND_ROWS
# Texts, and cells of all texts together, that are compared at once in a crowded bucket.
BLOCK_TEXTS = 2048
BLOCK_CELLS = 2_000_000


def weighted_cells(elements: np.ndarray) -> np.ndarray:
    """One hash for each unit of weight: the first, second, ... occurrence of each element."""
    ordered = np.sort(elements)
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    occurrence = np.arange(len(ordered)) - np.repeat(starts, np.diff(np.append(starts, len(ordered))))
    return mix(ordered + occurrence.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def dart_signatures(texts: list[np.ndarray], size: int = COORDINATES) -> np.ndarray:
    """For each text, given as its cells of weight, the earliest dart for each coordinate.

    Each cell is hit by darts at exponential gaps in rank. Ranks are first
    followed to where nearly every coordinate has a hit, then further for texts
    where one has none. Every text has at least one cell.
    """
    lengths = np.array([len(cells) for cells in texts])
    darts, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), lengths)
    ranks = np.zeros(len(darts))
    reach = (np.log(size) + 2) / lengths
    signature = np.zeros(len(texts) * size, np.uint64)
    earliest = np.full(len(signature), np.inf)
    while len(darts):
        later = []
        while len(darts):
            thrown = mix(darts + np.uint64(0x9E3779B97F4A7C15))
            landed = ranks - np.log(((thrown >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / size
            near = landed < reach[owner]
            later.append((darts[~near], ranks[~near], owner[~near]))
            darts, ranks, owner = thrown[near], landed[near], owner[near]
            hits = mix(darts ^ np.uint64(0x5851F42D4C957F2D))
            place = owner * size + (hits % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest, place, ranks)
            first = ranks == earliest[place]
            signature[place[first]] = hits[first]
        darts, ranks, owner = (np.concatenate(parts) for parts in zip(*later))
        incomplete = np.isinf(earliest).reshape(-1, size).any(axis=1)[owner]
        darts, ranks, owner = darts[incomplete], ranks[incomplete], owner[incomplete]
        reach = reach * 1.5
    return signature.reshape(-1, size)


def bands(texts: list[np.ndarray]) -> np.ndarray:
    """For each text, given as its cells of weight, one hash for each band of its signature."""
    rows = dart_signatures(texts).reshape(-1, BANDS, BAND_ROWS)
    joined = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(texts), 1))
    for i in range(BAND_ROWS):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
    return joined.view(np.int64)


def short_cells(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The cells in 32 bits, enough to compare two texts."""
    return [(cells >> np.uint64(32)).astype(np.uint32).view(np.int32) for cells in texts]


def _per_text(texts: DataFrame, name: str, kind: pa.DataType, spark_kind: T.DataType, compute) -> DataFrame:
    """`text_id` and an array for each text, made by `compute` from its cells of weight (empty without words)."""

    def start():
        def run(values):
            cells = []
            for value in values:
                words = word_hashes(value)
                found = shingles(words[words != 0])
                cells.append(weighted_cells(found) if len(found) else found)
            made = iter(compute([c for c in cells if len(c)]) if any(map(len, cells)) else ())
            return [pa.array([next(made) if len(c) else [] for c in cells], pa.list_(kind))]

        return run

    return add_columns(texts, "text", T.StructType([T.StructField(name, T.ArrayType(spark_kind))]), start, ["text_id"])


def _alike(a: str, b: str, similarity: float) -> Column:
    """Whether the cells in the columns `a` and `b` reach the similarity, which sizes too far apart rule out."""
    shared = F.size(F.array_intersect(a, b))
    near = F.least(F.size(a), F.size(b)) >= similarity * F.greatest(F.size(a), F.size(b))
    return near & (shared >= similarity * (F.size(a) + F.size(b) - shared))


def _rooted(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """`texts` with the `root` of each one's class so far, which is its own id if it isn't linked."""
    joined = texts.join(roots, F.col("text_id") == F.col("node"), "left")
    return joined.withColumn("root", F.coalesce("root", "text_id")).drop("node")


def similar_texts(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes (`node`, `root`) of the linked texts of a table (`text_id`, `text`) that may repeat.

    They are those that come from comparing all texts of each bucket, where a
    bucket is the texts that share a band. First every text is compared with
    the bucket's lowest and highest id, which is enough for most. Then
    `_link_the_rest` compares those that are still of different classes.
    """
    spark = texts.sparkSession
    folder = run_folder(spark, "near-duplicates")
    banded = _per_text(texts, "bands", pa.int64(), T.LongType(), bands)
    banded = write_table(banded.groupBy("text_id").agg(F.first("bands").alias("bands")), f"{folder}/bands")
    bucketed = banded.select("text_id", F.explode("bands").alias("band"))
    ends = bucketed.groupBy("band").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high"), F.count("*").alias("n"))
    ends = write_table(ends.where("low < high"), f"{folder}/ends")
    met = bucketed.join(ends, "band").select("text_id", F.explode(F.array("low", "high")).alias("other"))
    pairs = met.where("text_id != other").select(
        F.least("text_id", "other").alias("low"), F.greatest("text_id", "other").alias("high")
    )
    pairs = write_table(pairs.distinct(), f"{folder}/pairs")

    met = pairs.select(F.explode(F.array("low", "high")).alias("text_id")).distinct()
    one_each = split_by_keys(texts, "text_id", met)[0].join(met, "text_id", "left_semi")
    cells = _per_text(one_each, "cells", pa.int32(), T.IntegerType(), short_cells)
    cells = write_table(cells.groupBy("text_id").agg(F.first("cells").alias("cells")), f"{folder}/cells")
    sides = pairs.join(cells.select(F.col("text_id").alias("high"), F.col("cells").alias("a")), "high").join(
        cells.select(F.col("text_id").alias("low"), F.col("cells").alias("b")), "low"
    )
    roots = write_table(components(sides.where(_alike("a", "b", similarity)).select("low", "high")), f"{folder}/roots")
    # Up to three texts have all been compared with each other.
    between = bucketed.join(ends.where("n > 3"), "band").where("text_id != low and text_id != high").select("band", "text_id")
    found = _link_the_rest(between, cells, roots, similarity, folder)
    for name in ("bands", "ends", "pairs", "cells", "members", "buckets", "links"):
        delete_own_folder(spark, f"{folder}/{name}")
    return found


def _blocks(between: DataFrame, sizes: DataFrame, roots: DataFrame, folder: str) -> DataFrame:
    """Who is to be compared in each bucket with several classes: `band`, `left`, `right`, `asks`, `text_id`, `root`.

    The texts of a bucket's largest class need no comparison with each other, so
    only the others ask, and each is compared with all of the bucket. Both sides are
    cut into blocks of bounded size. `left` and `right` number a pair of blocks.
    """
    members = write_table(_rooted(between, roots).join(sizes, "text_id"), f"{folder}/members")
    classes = members.groupBy("band", "root").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    buckets = classes.groupBy("band").agg(
        F.max(F.struct("n", "size", "root")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size")
    )
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK_TEXTS, size / BLOCK_CELLS)).cast("int")
    buckets = buckets.where("n > main.n").select(
        "band",
        F.col("main.root").alias("main"),
        blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("lefts"),
        blocks(F.col("n"), F.col("size")).alias("rights"),
    )
    placed = members.join(write_table(buckets, f"{folder}/buckets"), "band")
    spread = lambda count: F.pmod(F.xxhash64("text_id", "band"), F.col(count)).cast("int")
    all_of = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asked = placed.select("band", all_of("lefts").alias("left"), spread("rights").alias("right"), F.lit(False).alias("asks"), "text_id", "root")
    asking = placed.where("root != main").select(
        "band", spread("lefts").alias("left"), all_of("rights").alias("right"), F.lit(True).alias("asks"), "text_id", "root"
    )
    return asked.unionByName(asking)


def links_within(asking: list, asked: list, similarity: float) -> dict[int, int]:
    """For each class whose texts turn out to be linked with another's, one of the classes that it is linked with.

    Both lists have a pair (class, cells) for each text. The cells of each asking
    text are marked, and the marks counted in all asked texts at once.
    """
    known, places = np.unique(np.concatenate([cells for _, cells in asked]), return_inverse=True)
    sizes = np.array([len(cells) for _, cells in asked])
    starts = np.cumsum(sizes) - sizes
    roots, owner = np.unique([root for root, _ in asked + asking], return_inverse=True)
    label = np.arange(len(roots))
    marks = np.zeros(len(known), bool)
    for (_, cells), own in zip(asking, owner[len(asked) :]):
        at = np.searchsorted(known, cells)
        at = at[known[np.minimum(at, len(known) - 1)] == cells]
        marks[at] = True
        shared = np.add.reduceat(marks[places], starts, dtype=np.int64)
        marks[at] = False
        alike = shared >= similarity * (len(cells) + sizes - shared)
        met = np.unique(np.append(label[owner[: len(asked)][alike]], label[own]))
        if len(met) > 1:
            label[np.isin(label, met)] = met[0]
    return {int(roots[i]): int(roots[x]) for i, x in enumerate(label) if i != x}


def _link_the_rest(between: DataFrame, cells: DataFrame, roots: DataFrame, similarity: float, folder: str) -> DataFrame:
    """`roots` after comparing all texts of each bucket (`band`, `text_id`) that are of different classes."""
    blocks = _blocks(between, cells.select("text_id", F.size("cells").alias("size")), roots, folder)
    place = ["band", "left", "right"]
    blocks = blocks.join(cells, "text_id").select(*place, "asks", "root", "cells").repartition(*place).sortWithinPartitions(*place)

    def run(batches):
        last, sides = None, ([], [])
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(5)), batch.column(5))
            for *here, asks, root, found in rows:
                if here != last:
                    yield from _linked(sides)
                    last, sides = here, ([], [])
                sides[asks].append((root, found.values.to_numpy()))
        yield from _linked(sides)

    def _linked(sides):
        asked, asking = sides
        links = links_within(asking, asked, similarity) if asked and asking else {}
        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in (links, links.values())], names=["low", "high"])

    links = write_table(blocks.mapInArrow(run, "low long, high long"), f"{folder}/links")
    if links.isEmpty():
        return roots
    return components(roots.select(F.col("root").alias("low"), F.col("node").alias("high")).unionByName(links))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`doc_id`, `text_id` and `class_id` for each row of `docs`.

    Rows are of one class if their texts are equal or linked, also through
    others. `class_id` is the lowest `doc_id` in the class. A text without words
    is like its equals only; a null text is in a class with the other null ones.
    """
    folder = run_folder(docs.sparkSession, "near-duplicate-classes")
    texts = docs.select(F.xxhash64("text").alias("text_id"), "text")
    roots = similar_texts(texts, similarity)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"))
    rooted = rows.join(roots, F.col("text_id") == F.col("node"), "left").select(
        "doc_id", "text_id", F.coalesce("root", "text_id").alias("root")
    )
    rooted = write_table(rooted, f"{folder}/rooted")
    lowest = write_table(rooted.groupBy("root").agg(F.min("doc_id").alias("class_id")), f"{folder}/classes")
    return rooted.join(lowest, "root").select("doc_id", "text_id", "class_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of `docs` for each class, that with the lowest `doc_id`, with its own columns."""
    classes = near_duplicate_classes(docs, similarity)
    key = unused_name(docs, "row_key")
    others = classes.where(~F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.xxhash64("doc_id", "text_id").alias(key))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", F.xxhash64("text")))
    return keyed.join(others, key, "left_anti").dropDuplicates([key]).select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document: `doc_id`, `class_id`."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "class_id")
