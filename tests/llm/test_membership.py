"""Rows that can't meet a table of keys are told apart without a shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimscope.llm.membership import split_by_keys


def test_rows_are_split_by_keys(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit("text").alias("bitmap"))
    keys = spark.range(0, 20_000, 50).select((F.col("id") + 1).alias("key"))
    near, others = split_by_keys(rows, "id", keys)
    found, rest = ({r.id for r in part.collect()} for part in (near, others))
    assert {i + 1 for i in range(0, 20_000, 50)} <= found
    assert len(found) < 450
    assert not found & rest and found | rest == {None, *range(1, 20_000)}
    assert near.columns == rows.columns


def test_rows_are_split_without_a_shuffle_of_their_own(spark):
    rows = spark.range(100).select("id", F.lit("text").alias("text"))
    plan = split_by_keys(rows, "id", spark.range(5))[0]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
