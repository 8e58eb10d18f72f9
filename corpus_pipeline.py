"""Prepare a text corpus for training: from the table `documents` to token ids.

Each stage reads all that the one before it kept. Its result is stored as
Parquet under `spark.checkpoint.dir` and read again for the next stage, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimscope.llm import decontamination, near_duplicates, passages, quality, tokenization
from claimscope.storage import run_folder, write_table

# How many documents Spark sends to Python at once. Its default of 10,000 rows takes tens of megabytes for whole texts, several
# times over in each task.
BATCH_ROWS = 1000


def send_few_rows(spark: SparkSession) -> None:
    """Let this session send at most `BATCH_ROWS` rows to Python at once."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(spark.conf.get(setting))
    if rows <= 0 or rows > BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive or unlike their language."""
    send_few_rows(spark)
    return quality.keep_good_documents(spark, docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(spark, docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return passages.cut_repeated_passages(spark, docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the table `benchmark`."""
    return decontamination.drop_leaked_documents(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `tokens` (packed token ids) and `decoded`, the text that they stand for."""
    send_few_rows(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenization.decode(tokenization.encode(docs, path), path)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate documents", near_dedup),
    ("repeated passages", passage_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `<sf_dir>/documents.parquet` and return the last one's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
