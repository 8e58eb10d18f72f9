"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its usual character trigrams. The filters
lie side by side: slot i holds one bit per language, so that one look-up of a
trigram returns all languages that contain it. A text's language is the one
that contains most of its trigrams, after taking off what a filter as full as
that language's would report by mistake.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.batches import add_columns
from claimscope.llm.letters import letter_blocks
from claimscope.storage import run_folder, write_table

SLOT_BITS = 20
# Odd multipliers of the hash functions.
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
# Share of a language's trigrams that one must have to count as usual there. It
# bounds a filter at 1 / USUAL trigrams.
USUAL = 2e-5
UNKNOWN = "und"


def trigrams(text: str | None) -> np.ndarray:
    """The trigrams around each letter of a text, each packed into one integer."""
    found = []
    for codes in letter_blocks(text, 2):
        wide = codes.astype(np.int64)
        packed = wide[:-2] << 42 | wide[1:-1] << 21 | wide[2:]
        found.append(packed[codes[1:-1] != 32])
    return found[0] if len(found) == 1 else np.concatenate(found)


def slots(grams: np.ndarray) -> list[np.ndarray]:
    unsigned = grams.view(np.uint64)
    return [(unsigned * np.uint64(m)) >> np.uint64(64 - SLOT_BITS) for m in HASHES]


@dataclass
class LanguageFilters:
    """`bits` has a row for each eight languages and a column per slot; `mistaken` is each language's false-positive rate."""

    languages: list[str]
    bits: np.ndarray
    mistaken: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and the corrected share of trigrams that it contains."""
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        at = slots(grams)
        hits = []
        for row in self.bits:
            found = row[at[0]] & row[at[1]] & row[at[2]]
            hits.append(np.bincount(found, minlength=256) @ BITS_OF_BYTE)
        rate = np.concatenate(hits)[: len(self.languages)] / len(grams)
        corrected = (rate - self.mistaken) / np.maximum(1 - self.mistaken, 1e-9)
        best = int(corrected.argmax())
        return self.languages[best], float(min(1.0, max(0.0, corrected[best])))


BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Filters of the languages in `lang`, from all rows where it isn't null.

    Counts run on the executors. The driver receives only usual trigrams, at
    most 1 / `USUAL` for each language.
    """
    schema = "lang string, gram long, n long"

    def count(batches):
        for batch in batches:
            by_lang: dict[str, list] = {}
            for value, name in zip(batch.column(0), batch.column(1)):
                by_lang.setdefault(name.as_py(), []).append(trigrams(value.as_py()))
            for name, found in by_lang.items():
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(n)], names=["lang", "gram", "n"]
                )

    labelled = docs.where(F.col(lang).isNotNull()).select(text, F.col(lang).cast("string"))
    counted = labelled.mapInArrow(count, schema).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = write_table(counted, run_folder(docs.sparkSession, "trigrams"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    usual = counts.join(totals, "lang").where(F.col("n") >= USUAL * F.col("total")).select("lang", "gram").toPandas()

    languages = sorted(usual["lang"].unique())
    bits = np.zeros(((len(languages) + 7) // 8, 1 << SLOT_BITS), np.uint8)
    mistaken = np.zeros(len(languages))
    for i, name in enumerate(languages):
        row, bit = bits[i // 8], np.uint8(1 << i % 8)
        for at in slots(usual["gram"][usual["lang"] == name].to_numpy(np.int64)):
            row[at] |= bit
        mistaken[i] = np.mean(row & bit != 0) ** len(HASHES)
    return LanguageFilters(languages, bits, mistaken)


def identify(docs: DataFrame, filters: LanguageFilters, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with `lang_pred` and `score` (0 to 1) for each whole text.

    A null text or one without a letter gets `und` and 0. Equal scores go to
    the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    added = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def start():
        def compute(texts):
            found = [shared.value.identify(x) for x in texts]
            return [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]

        return compute

    return add_columns(docs, text, added, start, keep)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them.

    `held_out` marks the documents that nothing was learnt from.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify(docs, learn(docs.where(~held_out)), keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
