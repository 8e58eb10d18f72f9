"""Compress vectors to a few bytes each, with a codebook for each part of the vector.

Each vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its codebook. The codebooks are fitted in rounds: assign
every part to its nearest entry, then move each entry to the mean of its parts.

Most assignments don't change from round to round, and most entries need not be
looked at again. Entries are kept in groups. For each part and group, a lower
bound remembers the distance to the nearest entry of the group and the round in
which it was measured. As all earlier codebooks are kept, the bound is lowered by
how far the group's entries really are from where they were in that round, which
is less than the sum of their moves since then. Only groups whose bound doesn't
exceed the distance to the best entry known are measured again.

All distances are exact: components are whole numbers.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.vectors import is_finite, lists, matrix
from claimscope.operators.base import null_safe_join
from claimscope.storage import delete_own_folder, run_folder, write_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
GROUP = 16
# Bounds are stored in 32 bits; this keeps their rounding on the safe side.
_SAFE = 1e-6
_STATE = "id long, label long, vector array<int>, codes array<short>, bounds array<float>, stamps array<byte>, error long"


def _drift(history: np.ndarray) -> np.ndarray:
    """How far the entries of each group have moved at most from each codebook of `history` (round, part, entry, component) to the last."""
    moved = np.sqrt(((history - history[-1]) ** 2).sum(axis=3))
    rounds, parts, entries = moved.shape
    padded = np.zeros((rounds, parts, -(-entries // GROUP) * GROUP))
    padded[:, :, :entries] = moved
    return padded.reshape(rounds, parts, -1, GROUP).max(axis=3)


def nearest(rows: np.ndarray, codebook: np.ndarray, drift: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray):
    """Assign each of `rows` (one part of some vectors) to its nearest entry of `codebook`, the lower one of equals.

    `codes` are the last assignments, `bounds` and `stamps` what is known of each
    group; `drift` is what the bounds of each round have lost since. All three are
    brought up to date. Returns the squared distances and the number of groups
    that were measured.
    """
    now = len(drift) - 1
    best = np.full(len(rows), np.iinfo(np.int64).max)
    entry = codes.astype(np.int64)
    sizes, squares = (rows**2).sum(axis=1), (codebook**2).sum(axis=1)
    measured = 0

    def measure(group: int, at: np.ndarray) -> None:
        part = slice(group * GROUP, (group + 1) * GROUP)
        products = rows[at].astype(float) @ codebook[part].T.astype(float)
        distances = sizes[at, None] - 2 * products.astype(np.int64) + squares[part]
        first = distances.argmin(axis=1)
        least = distances[np.arange(len(at)), first]
        first += part.start
        better = (least < best[at]) | ((least == best[at]) & (first < entry[at]))
        best[at[better]], entry[at[better]] = least[better], first[better]
        bounds[at, group] = np.sqrt(least) * (1 - _SAFE)
        stamps[at, group] = now

    groups = range(bounds.shape[1])
    known = codes // GROUP
    left = np.maximum(bounds - drift[stamps, np.arange(bounds.shape[1])] * (1 + _SAFE), 0)
    for group in groups:
        measure(group, np.flatnonzero(known == group))
    for group in groups:
        at = np.flatnonzero((known != group) & (left[:, group] <= np.sqrt(best) * (1 + _SAFE)))
        measured += len(at)
        measure(group, at)
    codes[:] = entry
    return best, measured + len(rows)


def _assign(state: DataFrame, history: np.ndarray) -> DataFrame:
    """`state` with each part assigned to the last codebook of `history`."""
    drift = _drift(history)
    parts, entries, width = history.shape[1:]
    groups = drift.shape[2]

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column("vector"), parts * width).reshape(-1, parts, width)
            codes, bounds, stamps = (
                batch.column(name).flatten().to_numpy().reshape(len(vectors), parts, -1).copy() for name in ("codes", "bounds", "stamps")
            )
            errors = np.zeros(len(vectors), np.int64)
            for p in range(parts):
                errors += nearest(vectors[:, p], history[-1, p], drift[:, p], codes[:, p, 0], bounds[:, p], stamps[:, p])[0]
            new = [lists(x.reshape(len(vectors), -1)) for x in (codes, bounds, stamps)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *new, pa.array(errors)], names=batch.schema.names)

    return state.mapInArrow(run, _STATE)


def _means(state: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """The codebooks after moving each entry to the mean of its parts, rounded down. Each task adds up its own parts first."""
    parts, entries, width = codebook.shape

    def run(batches):
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = matrix(batch.column(0), parts * width).reshape(-1, parts, width)
            codes = matrix(batch.column(1), parts)
            for p in range(parts):
                np.add.at(sums[p], codes[:, p], np.pad(vectors[:, p], ((0, 0), (0, 1)), constant_values=1))
        at = np.flatnonzero(sums[:, :, -1])
        yield pa.RecordBatch.from_arrays([pa.array(at), lists(sums.reshape(-1, width + 1)[at])], names=["entry", "sums"])

    sums = state.select("vector", "codes").mapInArrow(run, "entry long, sums array<long>")
    total = F.array(*(F.sum(F.col("sums")[i]) for i in range(width + 1)))
    moved = codebook.reshape(-1, width).copy()
    for row in sums.groupBy("entry").agg(total.alias("sums")).toLocalIterator():
        moved[row.entry] = np.array(row.sums[:-1]) // row.sums[-1]
    return moved.reshape(codebook.shape)


@dataclass
class Codes:
    """`rows` has `id`, `label`, `codes` and `error` for each vector; `codebooks` is (part, entry, component)."""

    rows: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers with commas between."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codes:
    """Fit codebooks to all rows of `vectors` (`vec_id`, `label`, `embedding`) and encode each row.

    Rows with a null vector or with a null or non-finite component are left out.
    Components are multiplied by `scale` and rounded down; the results must stay
    below two million. Vectors shorter than the longest are filled up with zeros,
    and so is the length up to a multiple of `parts`. The codebooks start from the
    rows with the lowest `vec_id`, so with fewer rows than `entries` they are
    smaller. Rows may repeat. Other columns are not read.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vector-codes")
    kept = vectors.where(is_finite("embedding")).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding"
    )
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = kept.orderBy("id", "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    codebook = matrix(first, parts * width, scale).reshape(len(first), parts, width).swapaxes(0, 1)
    groups = -(-len(first) // GROUP)

    def start(batches):
        for batch in batches:
            n = batch.num_rows
            vector = lists(matrix(batch.column("embedding"), parts * width, scale).astype(np.int32))
            blank = np.zeros((n, parts), np.int16), np.zeros((n, parts * groups), np.float32), np.zeros((n, parts * groups), np.int8)
            columns = [*batch.columns[:2], vector, *map(lists, blank), pa.array(np.zeros(n, np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "vector", "codes", "bounds", "stamps", "error"])

    state = kept.mapInArrow(start, _STATE)
    history = codebook[None]
    for done in range(rounds + 1 if len(first) else 0):
        state = write_table(_assign(state, history), f"{folder}/round-{done}")
        if done:
            delete_own_folder(spark, f"{folder}/round-{done - 1}")
        if done < rounds:
            history = np.concatenate([history, _means(state, history[-1])[None]])
    return Codes(state.select("id", "label", "codes", "error"), history[-1])


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its squared error and that of all rows with its label."""
    found = compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    by_label = found.rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c.cast("long")), 2, "0")))
    return null_safe_join(found.rows, by_label, ["label"]).select(
        F.col("id").alias("vec_id"), F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256")
    )
