"""Toxicity scores from a linear classifier on character n-grams.

Which n-grams a text contains is weighted by naive Bayes log-count ratios: how
much more often toxic texts contain an n-gram than others do. A logistic
regression on these scaled features gives the score. N-grams are hashed to a
fixed number of buckets, and the most telling buckets are the features.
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

SIZES = (4, 5)
BUCKET_BITS = 18
FEATURES = 512
# Labelled rows that the classifier is fitted on, at most.
MAX_TRAINING_ROWS = 40_000
PENALTY = 1e-3


def buckets(text: str | None) -> list[np.ndarray]:
    """Hash buckets of all n-grams of a text, with repeats."""
    found = []
    for size in SIZES:
        for codes in letter_blocks(text, size - 1):
            n = len(codes) - size + 1
            if n > 0:
                mixed = codes[:n].copy()
                for i in range(1, size):
                    mixed *= np.uint32(0x01000193)
                    mixed ^= codes[i : i + n]
                mixed *= np.uint32(0x9E3779B1)
                found.append(mixed >> np.uint32(32 - BUCKET_BITS))
    return found


@dataclass
class ToxicityModel:
    """`feature` names the feature of each bucket (0: none); `weight` has what each adds to the log odds."""

    feature: np.ndarray
    weight: np.ndarray
    bias: float

    def present(self, text: str | None) -> np.ndarray:
        """The features that a text contains."""
        hits = [self.feature[b] for b in buckets(text)]
        return np.unique(np.concatenate([h[h > 0] for h in hits])) if hits else np.array([], np.int64)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.bias + self.weight[self.present(text)].sum()))))


def _count(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many texts of each label (0, 1) there are, and how many of them have each bucket."""

    def count(batches):
        counts = np.zeros((2, (1 << BUCKET_BITS) + 1), np.int64)
        for batch in batches:
            for value, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                has = np.zeros(counts.shape[1], bool)
                for found in buckets(value.as_py()):
                    has[found] = True
                has[-1] = True
                counts[toxic] += has
        at = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(c[at]) for c in counts)], names=["bucket", "no", "yes"])

    found = labelled.mapInArrow(count, "bucket long, no long, yes long")
    totals = found.groupBy("bucket").agg(F.sum("no").alias("no"), F.sum("yes").alias("yes")).toPandas()
    counts = np.zeros((2, (1 << BUCKET_BITS) + 1))
    counts[:, totals["bucket"]] = totals[["no", "yes"]].to_numpy().T
    return counts[:, -1], counts[:, :-1]


def _fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a ridge-penalized logistic regression by Newton's method; the last is the bias."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], PENALTY * len(x))
    penalty[-1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-(x @ weights.astype(np.float32)).astype(float)))
        gradient = x.T @ (p - labels).astype(np.float32) + penalty * weights
        curved = x * (p * (1 - p) + 1e-6).astype(np.float32)[:, None]
        step = np.linalg.solve((x.T @ curved).astype(float) + np.diag(penalty), gradient)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """A model from the texts whose `doc_id` has a label `toxic` of 0 or 1.

    Where an id has several labels, 1 counts. If there are more than `max_rows`
    labelled ids, as many are picked by the hash of the id. Without texts of
    both labels every score is the share of toxic ones, or 0.
    """
    toxic = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = toxic.where(F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled = docs.select("doc_id", text).join(F.broadcast(picked), "doc_id").select(text, "toxic")

    texts, having = _count(labelled)
    if not texts.all():
        bias = 20.0 if texts[1] else -20.0
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.int16), np.zeros(1), bias)
    share = (having + 1) / (texts[:, None] + 2)
    ratio = np.log(share[1] / share[0])
    pooled = (having.sum(axis=0) + 1) / (texts.sum() + 2)
    telling = np.abs(share[1] - share[0]) / np.sqrt(pooled * (1 - pooled))
    chosen = np.argsort(-telling, kind="stable")[:FEATURES]
    feature = np.zeros(1 << BUCKET_BITS, np.int16)
    feature[chosen] = np.arange(1, FEATURES + 1)
    scale = np.concatenate([[0.0], ratio[chosen]])
    model = ToxicityModel(feature, scale, 0.0)

    rows = _present(labelled, model).toPandas()
    x = np.zeros((len(rows), FEATURES), np.float32)
    for i, present in enumerate(rows["present"]):
        at = np.frombuffer(present, np.int16)
        x[i, at - 1] = scale[at]
    weights = _fit(x, rows["toxic"].to_numpy(float))
    return ToxicityModel(feature, scale * np.concatenate([[0.0], weights[:-1]]), float(weights[-1]))


def _present(labelled: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda texts: [pa.array([shared.value.present(x).astype(np.int16).tobytes() for x in texts], pa.binary())]

    return add_columns(labelled, "text", T.StructType([T.StructField("present", T.BinaryType())]), start, ["toxic"])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with `score`, the estimated probability that the whole text is toxic.

    A null text is scored as an empty one. A column named `score` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda texts: [pa.array([shared.value.score(x) for x in texts], pa.float64())]

    return add_columns(docs, text, T.StructType([T.StructField("score", T.DoubleType())]), start, keep)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document, learnt from four fifths of the labelled ones.

    `held_out` marks the documents whose labels were not used.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = score(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
