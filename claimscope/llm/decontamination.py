"""Benchmark items that leaked into training documents.

The benchmark is held as an inverted index with BM25 weights, each divided by
the score of its item for itself, so that one threshold suits short and long
items. Every passage of every document is a query. As in block-max WAND, the
highest weight of each term per block of items bounds what a block can score,
and only items of blocks whose bound reaches the threshold are scored. What is
retrieved counts as leaked if both the item's question and its answer are found
in the passage word by word.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.batches import add_columns, unused_name
from claimscope.llm.shingles import WORDS, shingles, word_hashes

K1, B = 1.2, 0.75
# Share of an item's score for itself that a passage must reach.
THRESHOLD = 0.6
# Share of the five-word shingles of question and answer that the passage must have.
OVERLAP = 0.8
ITEMS_PER_BLOCK = 8
# A term in more blocks than this is bounded by its highest weight in all.
WIDE = 64
# Scores computed at once.
SCORES = 2_000_000
# Characters of benchmark text in one index; a larger benchmark is searched in several passes.
INDEX_CHARS = 20_000_000

LEAK = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("question_overlap", T.DoubleType()),
        T.StructField("answer_overlap", T.DoubleType()),
    ]
)
_LEAKS = pa.list_(
    pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
)


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last line, or else its last sentence, is the answer; an item of one sentence has only a question."""
    text = text.strip()
    for end in (r"\n", r"[.?!]\s"):
        if places := [m.end() for m in re.finditer(end, text)]:
            return text[: places[-1]], text[places[-1] :]
    return text, ""


def _expand(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from `first` up to `end` of several ranges, and the range that each is in."""
    lengths = end - first
    source = np.repeat(np.arange(len(first)), lengths)
    return np.arange(len(source)) + (first - np.cumsum(lengths) + lengths)[source], source


class BenchmarkIndex:
    """Postings and block maxima of a list of (item id, text) pairs."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(i, word_hashes(text), question_and_answer(text)) for i, text in items]
        split = sorted(((i, w[w != 0], qa) for i, w, qa in split if w.any()), key=lambda x: (len(x[1]), x[0]))
        self.ids = [i for i, _, _ in split]
        self.longest = max((len(w) for _, w, _ in split), default=WORDS)
        if not split:
            return
        self.parts = [tuple(shingles(h[h != 0]) for h in map(word_hashes, qa)) for _, _, qa in split]
        self.sizes = [tuple(min(WORDS, int(np.count_nonzero(word_hashes(x)))) for x in qa) for _, _, qa in split]
        lengths = np.array([len(w) for _, w, _ in split])
        self.terms, term = np.unique(np.concatenate([w for _, w, _ in split]), return_inverse=True)
        pairs, tf = np.unique(term * len(split) + np.repeat(np.arange(len(split)), lengths), return_counts=True)
        term, item = np.divmod(pairs, len(split))
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log(1 + (len(split) - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[item] / lengths.mean()))
        self.item, self.weight = item, weight / np.bincount(item, weight)[item]
        self.starts = np.concatenate([[0], np.cumsum(df)])

        self.blocks = len(split) // ITEMS_PER_BLOCK + 1
        in_block, at = np.unique(term * self.blocks + item // ITEMS_PER_BLOCK, return_index=True)
        highest = np.maximum.reduceat(self.weight, at)
        term, self.block = np.divmod(in_block, self.blocks)
        spread = np.bincount(term, minlength=len(self.terms))
        self.block_weight = highest
        self.block_starts = np.concatenate([[0], np.cumsum(spread)])
        self.anywhere = np.zeros(len(self.terms))
        np.maximum.at(self.anywhere, term, highest)
        self.wide = spread > WIDE

    def _bounds(self, chunk: np.ndarray, term: np.ndarray, chunks: int) -> np.ndarray:
        """The most that an item of each block can score in each chunk of words."""
        wide = self.wide[term]
        near = term[~wide]
        entries, source = _expand(self.block_starts[near], self.block_starts[near + 1])
        place = chunk[~wide][source] * self.blocks + self.block[entries]
        bounds = np.bincount(place, self.block_weight[entries], chunks * self.blocks).reshape(chunks, self.blocks)
        return bounds + np.bincount(chunk[wide], self.anywhere[term[wide]], chunks)[:, None]

    def search(self, texts: list[np.ndarray]) -> list[list[dict]]:
        """For each text, given as word hashes, the leaked items with the score of their best passage.

        Passages are two chunks long and begin at each chunk. A chunk has as
        many words as the longest item, so every item fits into a passage.
        """
        found: list[dict[int, dict]] = [{} for _ in texts]
        if self.ids and any(map(len, texts)):
            for text, item, score, passage in self._retrieve(texts):
                question, answer = (
                    float(np.isin(part, _grams(passage, size)).mean()) if size else 1.0
                    for part, size in zip(self.parts[item], self.sizes[item])
                )
                if min(question, answer) >= OVERLAP and score > found[text].get(item, {"score": 0})["score"]:
                    overlaps = {"question_overlap": question, "answer_overlap": answer}
                    found[text][item] = {"item_id": self.ids[item], "score": score, **overlaps}
        return [[hits[item] for item in sorted(hits, key=self.ids.__getitem__)] for hits in found]

    def _retrieve(self, texts: list[np.ndarray]):
        """(text, item, score, words of the passage) for each passage and item at or above the threshold."""
        lengths = np.array([len(words) for words in texts])
        bases = np.concatenate([[0], np.cumsum(lengths // self.longest + 2)])  # an empty chunk ends each text
        words, (at, owner) = np.concatenate(texts), _expand(np.zeros_like(lengths), lengths)
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[term] == words)
        chunk = bases[owner[known]] + at[known] // self.longest
        chunk, term = np.divmod(np.unique(chunk * len(self.terms) + term[known]), len(self.terms))
        bounds = self._bounds(chunk, term, int(bases[-1]))
        bounds[:-1] += bounds[1:]
        passages = np.flatnonzero((bounds >= THRESHOLD).any(axis=1))
        group = SCORES // len(self.ids) + 1
        for some in (passages[i : i + group] for i in range(0, len(passages), group)):
            entries, source = _expand(np.searchsorted(chunk, some), np.searchsorted(chunk, some + 2))
            source, its = np.divmod(np.unique(source * len(self.terms) + term[entries]), len(self.terms))
            entries, pair = _expand(self.starts[its], self.starts[its + 1])
            place = source[pair] * len(self.ids) + self.item[entries]
            scores = np.bincount(place, self.weight[entries])
            for hit in np.flatnonzero(scores >= THRESHOLD).tolist():
                passage, item = some[hit // len(self.ids)], hit % len(self.ids)
                text = int(np.searchsorted(bases, passage, "right")) - 1
                first = (passage - bases[text]) * self.longest
                yield text, item, min(1.0, float(scores[hit])), texts[text][first : first + 2 * self.longest]


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """All runs of `size` words, hashed as shingles are."""
    return shingles(words) if size == WORDS else np.array([shingles(words[i : i + size])[0] for i in range(len(words) - size + 1)], np.uint64)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", name: str = "leaks") -> DataFrame:
    """`docs` with a column `name`: the items of `benchmark` (`item_id`, `text`) found in each whole text.

    The array is empty for a null text and for one without leaks. Items without
    words are never found; of items with equal texts all are. A column called
    `name` is replaced.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = size // INDEX_CHARS + 1
    further = unused_name(docs, f"more_{name}")
    found = docs.drop(name).withColumn(name, F.array().cast(T.ArrayType(LEAK)))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in part.collect()]))

        def start(index=index):
            def search(texts):
                words = map(word_hashes, texts)
                return [pa.array(index.value.search([w[w != 0] for w in words]), _LEAKS)]

            return search

        more = add_columns(found, text, T.StructType([T.StructField(further, T.ArrayType(LEAK))]), start)
        found = more.withColumn(name, F.concat(name, further)).drop(further)
    return found


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` in which no benchmark item is found, with their own columns."""
    name = unused_name(docs, "leaks")
    return find_leaks(docs, benchmark, name=name).where(F.size(name) == 0).select(*docs.columns)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item found in it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
