"""Quality rules: repetition limits and tokeniser fertility.

Fertility is how a public vocabulary takes a text apart: characters per token,
the share of tokens that are single bytes because no piece fits, and the
entropy of the tokens used. Ordinary text of one language lies in a narrow
band of each; junk, other encodings and symbol soup fall outside. The bands are
read from the corpus itself, per language and length class (short texts scatter
more), from quartiles, so that a minority of junk hardly moves them. A floor
of entropy is the same for every corpus, so text drawn from a handful of words
is rejected even where most of a class is like it.
"""

from __future__ import annotations

import os
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.batches import add_columns
from claimscope.storage import run_folder, write_table

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
# How far from the quartiles a measure may lie, in interquartile ranges.
BAND_WIDTH = 4.0
# Texts with fewer tokens say little about their entropy and are not judged by it.
MIN_ENTROPY_TOKENS = 50
# The least entropy for a text's number of tokens, as a part of the most it could have. It grows up to 256 tokens. Prose in
# English, German, French and Spanish has at least 0.75. Where tokens are mostly letters or bytes it says nothing.
MIN_ENTROPY = 0.7
ENTROPY_TOKENS = 256
WHOLE_PIECES = 2.0  # characters per token from which tokens are more than letters
CACHED = 200_000

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BANDED = ("chars_per_token", "byte_share", "entropy_gap")
FERTILITY = (*BANDED, "entropy")
MEASURES = T.StructType(
    [T.StructField(name, T.LongType()) for name in BASE] + [T.StructField(name, T.DoubleType()) for name in FERTILITY]
)


def repeated_words(words: list) -> int:
    """Words that lie in a three-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = 0
    end = 0  # first word not yet counted
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


class Fertility:
    """Splits words by a `sentencepiece` vocabulary and remembers the pieces of frequent ones."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.pieces: dict[bytes, bytes] = {}

    def ids(self, words: list[bytes]) -> np.ndarray:
        known = self.pieces
        missing = {w for w in words if w not in known}
        if missing:
            if len(known) + len(missing) > CACHED:
                known.clear()
                missing = set(words)
            new = list(missing)
            for word, ids in zip(new, self.model.encode([w.decode() for w in new], num_threads=1)):
                known[word] = struct.pack(f"{len(ids)}i", *ids)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)

    def measure(self, words: list[bytes], word_chars: int) -> tuple[float | None, ...]:
        """Characters per token, share of byte tokens, entropy below that of as many different tokens, and entropy in bits."""
        ids = self.ids(words) if words else np.array([], np.int32)
        if not len(ids):
            return (None,) * len(FERTILITY)
        counts = np.unique(ids, return_counts=True)[1]
        entropy = np.log2(len(ids)) - float((counts * np.log2(counts)).sum()) / len(ids)
        gap = float(np.log2(len(counts)) - entropy) if len(ids) >= MIN_ENTROPY_TOKENS else None
        return word_chars / len(ids), float(self.is_byte[ids].mean()), gap, entropy


def measure(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with the measures of each whole text (null: a text without words).

    Words are runs of anything but ASCII white space. `vocabulary` is a
    `sentencepiece` model file that only the driver reads. Columns that have a
    measure's name are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def start():
        fertility = Fertility(model.value)

        def compute(texts):
            rows = []
            for value in texts:
                value = value or ""
                words = value.encode().split()
                chars = len(value) - sum(map(value.count, WHITE))
                lines = [line for line in value.split("\n") if line.strip(WHITE)]
                symbols = sum(map(value.count, SYMBOLS))
                base = len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)
                rows.append((*base, *fertility.measure(words, chars)))
            columns = zip(*rows)
            return [pa.array(c, pa.int64() if i < len(BASE) else pa.float64()) for i, c in enumerate(columns)]

        return compute

    return add_columns(docs, text, MEASURES, start, keep)


def judge(measured: DataFrame, group: str = "lang") -> DataFrame:
    """`measured` with `base_failed` and `kept`.

    A text fails the base rules with fewer than 50 words or with more than half
    of its words in repeated three-word windows. The others are kept unless a
    fertility measure lies outside the band of their `group` (null is a group
    of its own) and of their length, in classes that double, or their entropy
    is under the floor for their number of tokens. `measured` is read twice, so
    give it as a stored table.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    length = F.floor(F.log2(F.greatest("n_words", F.lit(1))))
    tokens = F.least(F.col("word_chars") / F.col("chars_per_token"), F.lit(ENTROPY_TOKENS))
    monotone = (F.col("chars_per_token") >= WHOLE_PIECES) & (F.col("entropy") < MIN_ENTROPY * F.log2(tokens))
    monotone = F.coalesce(monotone, F.lit(False))
    measured = measured.withColumns({"base_failed": base_failed, "_length": length, "_monotone": monotone})
    quartiles = (
        measured.where(~F.col("base_failed") & ~F.col("_monotone"))
        .groupBy(F.col(group).alias("_group"), F.col("_length").alias("_class"))
        .agg(*(F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"_{m}") for m in BANDED))
    )
    # A row for each language and length: stored, its size is known, and Spark broadcasts it.
    quartiles = write_table(quartiles, run_folder(measured.sparkSession, "quality-bands"))
    inside = ~F.col("_monotone")
    for name, least in zip(BANDED, (0.03, 0.005, 0.05)):
        low, middle, high = (F.col(f"_{name}")[i] for i in range(3))
        reach = BAND_WIDTH * F.greatest(high - low, F.abs(middle) * 0.015, F.lit(least))
        fits = F.col(name) <= high + reach
        if name == "chars_per_token":
            fits &= F.col(name) >= low - reach
        inside &= F.coalesce(fits, F.lit(True))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_length") == F.col("_class"))
    judged = measured.join(quartiles, same, "left").withColumn("kept", ~F.col("base_failed") & inside)
    return judged.drop("_length", "_monotone", "_class", "_group", *(f"_{m}" for m in BANDED))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def keep_good_documents(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows of `docs` that pass all rules, with their own columns."""
    rows = docs.select(F.struct(*docs.columns).alias("own"), "text", "lang")
    measured = measure(rows, vocabulary or default_vocabulary(), keep=["own", "lang"])
    stored = write_table(measured, run_folder(spark, "quality"))
    return judge(stored).where("kept").select("own.*")


def quality_report(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The measures and the verdict for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    measured = measure(docs, vocabulary or default_vocabulary(), keep=["doc_id", "lang"])
    stored = write_table(measured, run_folder(spark, "quality"))
    return judge(stored).select("doc_id", *BASE, "base_failed", "kept", *FERTILITY)
