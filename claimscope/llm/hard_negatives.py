"""Hard negatives for training embeddings, found with a tree of split points.

For an anchor and one of its positives (near rows with the anchor's label), a
hard negative is a row with another label whose score, the inner product with
the anchor, is at least half of the positive's, but not so close to it that the
row may be a positive with a wrong label.

Rows get one more component that brings all of them to the same length. Then a
row's distance to an anchor follows from its score, and a window of scores is a
ring around the anchor. A tree divides the rows: each node has several split
points, and a row goes to the nearest one's subtree. For each pair of split
points, the node keeps the range of distances from the one to the rows of the
other's subtree. A subtree is passed over if some range can't meet the ring. The
split points come from a sample of bounded size, but the ranges and the leaves
cover all rows.

Each leaf is held in blocks of bounded size. Anchors are sent to the blocks that
they have to search, and every block returns its best rows for each of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.vectors import is_finite, lists, matrix
from claimscope.storage import run_folder, write_table

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# Percent of the positive's score that a negative's has to reach, and may reach.
LOWEST, HIGHEST = 50, 95

SAMPLE_ROWS = 20_000
SPLIT_POINTS = 16
BLOCK_ROWS = 8192
_SLICE = 256
_FAR = np.iinfo(np.int64).max // 200


@dataclass
class Node:
    """Split points, the subtree or the leaf's number of each, and for each pair (i, j) the least and greatest distance from i to a row of j."""

    points: np.ndarray
    below: list = field(default_factory=list)
    least: np.ndarray | None = None
    most: np.ndarray | None = None


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] - 2 * rows @ points.T + (points**2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


def _spread_points(part: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` different rows out of three times as many, each as far as possible from those before it."""
    rows = part[: 3 * count]
    chosen = [0]
    nearest = _distances(rows, rows[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 0.5:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


def plant(sample: np.ndarray, rows: int) -> list[Node]:
    """The nodes of a tree whose leaves hold about `BLOCK_ROWS` of `rows` rows, with the root first.

    Leaves have negative numbers: -1, -2 and so on. A tree with one leaf has no nodes.
    """
    nodes: list[Node] = []
    leaves = 0
    root = Node(sample[:0], [0])
    waiting = [(sample, root, 0)]
    while waiting:
        part, parent, child = waiting.pop(0)
        expected = rows * len(part) / max(len(sample), 1)
        points = _spread_points(part, min(SPLIT_POINTS, int(-(-expected // BLOCK_ROWS)))) if expected > BLOCK_ROWS else part[:1]
        if len(points) < 2:
            leaves += 1
            parent.below[child] = -leaves
            continue
        node = Node(points, [0] * len(points))
        parent.below[child] = len(nodes)
        nodes.append(node)
        owner = _distances(part, points).argmin(axis=1)
        waiting += [(part[owner == i], node, i) for i in range(len(points))]
    return nodes


def descend(nodes: list[Node], rows: np.ndarray, seen=None) -> np.ndarray:
    """The leaf of each row. `seen(node, child, distances)` is told what passes each node."""
    leaf = np.full(len(rows), -1)
    waiting = [(0, np.arange(len(rows)))] if nodes else []
    while waiting:
        number, at = waiting.pop()
        distances = _distances(rows[at], nodes[number].points)
        owner = distances.argmin(axis=1)
        for child, below in enumerate(nodes[number].below):
            mine = owner == child
            if mine.any():
                if seen:
                    seen(number, child, distances[mine])
                if below < 0:
                    leaf[at[mine]] = below
                else:
                    waiting.append((below, at[mine]))
    return leaf


def leaves_to_search(nodes: list[Node], anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, leaf) for each leaf that may hold a row between `inner` and `outer` of the anchor."""
    if not nodes:
        return np.arange(len(anchors)), np.full(len(anchors), -1)
    found = []
    waiting = [(0, np.arange(len(anchors)))]
    while waiting:
        number, at = waiting.pop()
        node = nodes[number]
        distances = _distances(anchors[at], node.points)[:, :, None]
        nearest = np.maximum(node.least - distances, distances - node.most).max(axis=1)
        farthest = (distances + node.most).min(axis=1)
        # A distance of 0.01 is far more than rounding can shift and less than rows with whole numbers differ by.
        reached = (nearest <= outer[at, None] + 0.01) & (farthest >= inner[at, None] - 0.01)
        for child, below in enumerate(node.below):
            mine = at[reached[:, child]]
            if below < 0:
                found.append((mine, np.full(len(mine), below)))
            elif len(mine):
                waiting.append((below, mine))
    return tuple(np.concatenate(x) for x in zip(*found))


@dataclass
class Tree:
    """The nodes, and what tasks need to know of the rows: the length of their vectors and the square of the longest one's norm."""

    size: int
    longest: int
    nodes: list[Node] = field(default_factory=list)

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Rows with the component that brings them to the norm of the longest one."""
        return np.column_stack([rows, np.sqrt(np.maximum(self.longest - (rows**2).sum(axis=1), 0))]).astype(float)


class Index:
    """Rows (`id`, `label`, `vector` of whole numbers) in the leaves of a tree."""

    def __init__(self, rows: DataFrame, folder: str):
        size, longest, count = rows.agg(
            F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x)), F.count("*")
        ).first()
        tree = self.tree = Tree(size or 0, longest or 0)
        share = min(1.0, SAMPLE_ROWS / max(count, 1))
        # Rows are chosen by hash, so that a task that runs again chooses the same ones.
        chosen = F.pmod(F.xxhash64("id", "vector"), F.lit(2**32)) < share * 2**32
        sample = rows.where(chosen).limit(2 * SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
        tree.nodes = plant(tree.lifted(matrix(sample, tree.size)), count)
        self._measure(rows)
        self.blocks = self._blocks(rows, folder)

    def _measure(self, rows: DataFrame) -> None:
        """Fill in the ranges of distances, from the least and greatest ones that each task finds."""
        tree = self.tree
        if not tree.nodes:
            return

        def run(batches):
            ranges: dict = {}

            def seen(node, child, distances):
                least, most = ranges.get((node, child), (np.inf, 0))
                ranges[node, child] = np.minimum(least, distances.min(axis=0)), np.maximum(most, distances.max(axis=0))

            for batch in batches:
                descend(tree.nodes, tree.lifted(matrix(batch.column(0), tree.size)), seen)
            found = [
                {"node": node, "child": child, "point": i, "least": float(a), "most": float(b)}
                for (node, child), pair in ranges.items()
                for i, (a, b) in enumerate(zip(*pair))
            ]
            schema = pa.schema([("node", pa.int32()), ("child", pa.int32()), ("point", pa.int32()), ("least", pa.float64()), ("most", pa.float64())])
            yield pa.RecordBatch.from_pylist(found, schema)

        ranges = rows.select("vector").mapInArrow(run, "node int, child int, point int, least double, most double")
        for node in tree.nodes:
            node.least, node.most = np.full((2, len(node.points), len(node.points)), np.inf)
            node.most = -node.most
        for r in ranges.groupBy("node", "child", "point").agg(F.min("least"), F.max("most")).collect():
            tree.nodes[r[0]].least[r[2], r[1]], tree.nodes[r[0]].most[r[2], r[1]] = r[3], r[4]

    def _blocks(self, rows: DataFrame, folder: str) -> DataFrame:
        """All rows with their `leaf` and `block`. A leaf has as many blocks as it takes to keep them small."""
        tree = self.tree

        def run(batches):
            for batch in batches:
                leaf = descend(tree.nodes, tree.lifted(matrix(batch.column("vector"), tree.size)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf.astype(np.int32))], names=[*batch.schema.names, "leaf"])

        placed = write_table(rows.mapInArrow(run, "id long, label long, vector array<int>, leaf int"), f"{folder}/leaves")
        sizes = placed.groupBy("leaf").agg(F.count("*").alias("n"))
        self.counts = sizes.select("leaf", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
        block = F.pmod(F.xxhash64("id", "vector"), F.col("blocks")).cast("int")
        return placed.join(F.broadcast(self.counts), "leaf").withColumn("block", block).drop("blocks")

    def search(self, anchors: DataFrame, same_label: bool, best: int, own_leaf: bool = False) -> DataFrame:
        """The `best` highest scores up to each of an anchor's limits: `anchor`, `limit`, `id`, `score` and `rank`.

        `anchors` has `id`, `label`, `vector`, `lowest` (a score) and `limits` (scores). Rows
        have the anchor's label if `same_label`, another one otherwise, and are not the anchor
        itself. Of equal scores, the lower `id` comes first. With `own_leaf`, only the leaf
        that the anchor itself is in is searched.
        """
        tree = self.tree

        def route(batches):
            for batch in batches:
                vectors = matrix(batch.column("vector"), tree.size)
                reach = tree.longest + (vectors**2).sum(axis=1)
                lowest = batch.column("lowest").to_numpy().astype(float)
                highest = np.array([max(x, default=0) for x in batch.column("limits").to_pylist()], float)
                rings = (np.sqrt(np.maximum(reach - 2 * x, 0)) for x in (highest, lowest))
                if own_leaf:
                    at, leaf = np.arange(len(vectors)), descend(tree.nodes, tree.lifted(vectors))
                else:
                    at, leaf = leaves_to_search(tree.nodes, np.pad(vectors, ((0, 0), (0, 1))).astype(float), *rings)
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns, pa.array(leaf.astype(np.int32))], names=[*batch.schema.names, "leaf"])

        names = "id long, label long, vector array<int>, lowest long, limits array<long>"
        sent = anchors.select("id", "label", "vector", "lowest", "limits").mapInArrow(route, f"{names}, leaf int")
        sent = sent.join(F.broadcast(self.counts), "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        held = self.blocks.select("leaf", "block", F.lit(False).alias("asks"), "id", "label", "vector", F.lit(0).cast("long").alias("lowest"), F.array().cast("array<long>").alias("limits"))
        met = held.unionByName(sent.withColumn("asks", F.lit(True)).drop("blocks"))
        # Each block's rows come before the anchors that search it, so a task holds one block and some anchors.
        met = met.repartition("leaf", "block").sortWithinPartitions("leaf", "block", "asks")

        def run(batches):
            place, block = None, []
            for batch in batches:
                places = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(int) for c in ("leaf", "block", "asks")])
                edges = [0, *np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1, batch.num_rows]
                for start, end in zip(edges, edges[1:]):
                    if start == end:
                        continue
                    if place != tuple(places[:2, start]):
                        place, block = tuple(places[:2, start]), []
                    part = batch.slice(start, end - start)
                    ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
                    vectors = matrix(part.column("vector"), tree.size).astype(float)
                    if not places[2, start]:
                        block.append((ids, labels, vectors))
                    elif block:
                        if len(block) > 1:
                            block = [tuple(map(np.concatenate, zip(*block)))]
                        lowest, limits = part.column("lowest").to_numpy(), part.column("limits").to_pylist()
                        for at in range(0, len(ids), _SLICE):
                            asked = slice(at, at + _SLICE)
                            yield _best(block[0], ids[asked], labels[asked], vectors[asked], lowest[asked], limits[asked], same_label, best)

        found = met.mapInArrow(run, "anchor long, limit long, id long, score long")
        order = Window.partitionBy("anchor", "limit").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _best(block, ids, labels, vectors, lowest, limits, same_label, best) -> pa.RecordBatch:
    """The `best` rows of a block for each anchor and limit."""
    others, other_labels, rows = block
    scores = (vectors @ rows.T).astype(np.int64)
    allowed = ((labels[:, None] == other_labels) == same_label) & (ids[:, None] != others) & (scores >= lowest[:, None])
    found = []
    for i, caps in enumerate(limits):
        at = np.flatnonzero(allowed[i])
        at = at[np.lexsort((others[at], -scores[i, at]))]
        for cap in caps:
            first = int(np.searchsorted(-scores[i, at], -cap))
            found += [(ids[i], cap, others[j], scores[i, j]) for j in at[first : first + best]]
    columns = np.array(found, np.int64).reshape(-1, 4).T
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "limit", "id", "score"])


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score` for the rows `is_anchor` chooses.

    `vectors` has `vec_id`, which tells rows apart, `label` and `embedding`. Rows with a
    null in any of them, or with a component that is null or not finite, take no part.
    Components are multiplied by 256 and rounded down, and shorter vectors end in
    zeros. An anchor's positives are the `positives` other rows of its label with
    the highest scores. For each, the `negatives` best rows of other labels with
    50% to 95% of its score are returned. Of equal scores, the lower `vec_id` comes
    first. Rows that are repeated whole count once.
    """
    folder = run_folder(vectors.sparkSession, "hard-negatives")
    usable = vectors.where(is_finite("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    size = usable.agg(F.max(F.size("embedding"))).first()[0] or 0

    def whole(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists(matrix(batch.column(3), size, SCALE).astype(np.int32))], names=["id", "label", "asks", "vector"])

    rows = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)), "embedding")
    rows = rows.mapInArrow(whole, "id long, label long, asks boolean, vector array<int>").distinct()
    rows = write_table(rows, f"{folder}/rows")
    index = Index(rows.drop("asks"), folder)

    # The best rows of an anchor's own leaf give a score that its positives reach at least.
    anchors = rows.where("asks").withColumn("limits", F.array(F.lit(_FAR)))
    first = index.search(anchors.withColumn("lowest", F.lit(-_FAR)), True, positives, own_leaf=True)
    known = first.where(F.col("rank") == positives).select("anchor", F.col("score").alias("lowest"))
    asked = anchors.join(known, F.col("id") == F.col("anchor"), "left").withColumn("lowest", F.coalesce("lowest", F.lit(-_FAR)))
    found = write_table(index.search(asked, True, positives), f"{folder}/positives")
    found = found.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    # With a score of p, negatives have 50 p <= 100 score <= 95 p.
    windows = found.withColumn("lowest", F.ceil(F.col("positive_score") * LOWEST / 100)).withColumn("limit", F.floor(F.col("positive_score") * HIGHEST / 100))
    windows = windows.where("lowest <= limit")
    asked = windows.groupBy("anchor").agg(F.min("lowest").alias("lowest"), F.collect_set("limit").alias("limits"))
    asked = rows.where("asks").join(asked, F.col("id") == F.col("anchor"))
    near = index.search(asked, False, negatives).select("anchor", "limit", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return windows.join(near, ["anchor", "limit"]).where("negative_score >= lowest").select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
