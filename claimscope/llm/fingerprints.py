"""Near-duplicate texts by 64-bit fingerprints of their word shingles.

A bit of a text's fingerprint is set if it is set in more than half of the
hashes of its three-word shingles, so similar texts get fingerprints that differ
in few bits. Texts are linked where at most three bits differ.

To find these pairs, each fingerprint is cut into 32 segments of two bits, and
becomes the point of its segments' bit counts. The Manhattan distance of two
points is never more than the number of bits in which their fingerprints differ.
So linked points are at most three apart, and in one half of the 32 coordinates
at most one. Each half is a grid with a cell for every combination of counts: a
point meets those in its own cell and in the cells one step away, and the
fingerprints that meet are compared bit by bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.batches import add_columns
from claimscope.llm.components import components
from claimscope.storage import delete_own_folder, run_folder, write_table

SHINGLE_WORDS = 3
SEED = 42
DIFFERING_BITS = 3
_WORDS_AT_ONCE = 50_000
_EVEN_BITS = 0x55555555
_HALF = 0xFFFFFFFF


def fingerprint(text: bytes | None) -> int:
    """The fingerprint of a UTF-8 text as a signed integer; 0 for a text without words.

    Words are parted by ASCII white space, and A to Z count as lower case. A text
    of fewer than three words is one shingle. Long texts are read piece by piece.
    """
    rest = (text or b"").lower()
    words: list[bytes] = []
    votes, hashed = np.zeros(64, np.int64), 0
    while rest:
        found = rest.split(None, _WORDS_AT_ONCE)
        rest = found.pop() if len(found) > _WORDS_AT_ONCE else b""
        words += found
        shingles = [b" ".join(x) for x in zip(*(words[i:] for i in range(SHINGLE_WORDS)))]
        if not (rest or hashed or shingles) and words:
            shingles = [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(x, SEED) for x in shingles], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        hashed += len(shingles)
        words = words[1 - SHINGLE_WORDS :]
    return int(np.packbits(2 * votes > hashed, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the column `fingerprint` in place of the text."""

    def start():
        return lambda texts: [pa.array([fingerprint(x) for x in texts], pa.int64())]

    added = T.StructType([T.StructField("fingerprint", T.LongType())])
    keep = [c for c in docs.columns if c != text]
    return add_columns(docs.withColumn(text, F.col(text).cast("binary")), text, added, start, keep)


def _cells(value: Column) -> Column:
    """The cell of a fingerprint's point in each of the two grids, with two bits for each of its coordinates."""
    halves = value.bitwiseAND(_HALF), F.shiftrightunsigned(value, 32)
    counts = (h.bitwiseAND(_EVEN_BITS) + F.shiftrightunsigned(h, 1).bitwiseAND(_EVEN_BITS) for h in halves)
    return F.array(next(counts), next(counts) + F.lit(_HALF + 1))


def _cells_above(cells: Column) -> Column:
    """The cells that are one step higher in one coordinate."""
    steps = F.array(*(F.lit(1 << at).cast("long") for at in range(0, 32, 2)))
    return F.flatten(
        F.transform(
            cells,
            # A count is at most two, which is the higher of its two bits.
            lambda cell: F.transform(F.filter(steps, lambda s: cell.bitwiseAND(s * 2) == 0), lambda s: cell + s),
        )
    )


def near_pairs(fingerprints: DataFrame) -> DataFrame:
    """All pairs (`low`, `high`) of a column of distinct `fingerprint` that differ in at most three bits."""
    value = F.col("fingerprint")
    placed = fingerprints.select("fingerprint", _cells(value).alias("cells"))
    own = placed.select(value.alias("a"), F.explode("cells").alias("cell"))
    above = placed.select(value.alias("b"), F.explode(_cells_above(F.col("cells"))).alias("cell"), F.lit(True).alias("above"))
    met = own.join(own.select(F.col("a").alias("b"), "cell", F.lit(False).alias("above")).unionByName(above), "cell")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DIFFERING_BITS
    pairs = met.where(near & (F.col("above") | (F.col("a") < F.col("b"))))
    return pairs.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct()


def linked_fingerprints(docs: DataFrame) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hexadecimal digits) and `component_id` for each row of `docs` (`doc_id`, `text`).

    `component_id` is the lowest `doc_id` that can be reached over links. Texts
    without words, null ones included, all have the fingerprint zero and are
    linked like any others. Rows may repeat, and each gives a row. Other columns
    are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "fingerprints")
    rows = write_table(with_fingerprints(docs.select("doc_id", "text")), f"{folder}/rows")
    distinct = write_table(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), f"{folder}/distinct")
    links = write_table(near_pairs(distinct.select("fingerprint")), f"{folder}/links")
    rooted = distinct.join(components(links), F.col("fingerprint") == F.col("node"), "left")
    rooted = write_table(rooted.select("fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root")), f"{folder}/roots")
    delete_own_folder(spark, f"{folder}/links")
    lowest = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return rows.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and component of every document."""
    return linked_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
