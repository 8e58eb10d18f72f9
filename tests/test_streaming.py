"""Streaming ingest survives restarts; the monthly store always equals a full recomputation."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from claimscope.operators import risk
from claimscope.streaming import (
    claim_stream_ingest,
    sale_stream_ingest,
    sale_validity,
)
from claimscope.tables import read_tables


def _split(df, folder, parts):
    """Write `df` as `parts` files under `folder`, one sub-batch of files per call."""
    df.repartition(parts).write.mode("append").parquet(folder)


def _halves(df):
    with_pos = df.withColumn("_pos", F.monotonically_increasing_id())
    cut = with_pos.approxQuantile("_pos", [0.5], 0.0)[0]
    return with_pos.where(F.col("_pos") <= cut).drop("_pos"), with_pos.where(F.col("_pos") > cut).drop("_pos")


def test_claim_ingest_restart_keeps_each_id_once(spark, odd_dir, scratch_dir):
    tables = read_tables(spark, odd_dir)
    src, table, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "table", "ckpt"))
    first, second = _halves(tables.claims)
    _split(first, src, 4)
    claim_stream_ingest(spark, src, table, ckpt, files_per_batch=1)
    _split(second, src, 3)
    out = claim_stream_ingest(spark, src, table, ckpt, files_per_batch=2)
    claim_stream_ingest(spark, src, table, ckpt)
    out = spark.read.parquet(table)
    assert out.count() == out.select("claim_id").distinct().count() == tables.claims.select("claim_id").distinct().count()
    assert out.exceptAll(tables.claims).count() == 0


def test_sale_ingest_quarantines_with_reasons(spark, odd_dir, scratch_dir):
    tables = read_tables(spark, odd_dir)
    src, table, quarantine, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "table", "q", "ckpt"))
    first, second = _halves(tables.sales)
    as_of = "2025-01-01"
    _split(first, src, 3)
    sale_stream_ingest(spark, src, tables.stores, tables.products, table, quarantine, ckpt, as_of=as_of, files_per_batch=1)
    _split(second, src, 2)
    valid = sale_stream_ingest(spark, src, tables.stores, tables.products, table, quarantine, ckpt, as_of=as_of)
    expected = sale_validity(tables.sales, tables.stores, tables.products, as_of)
    good = expected.where(F.col("reason").isNull()).drop("reason")
    assert valid.count() == valid.select("sale_id").distinct().count() == good.select("sale_id").distinct().count()
    assert valid.exceptAll(good).count() == 0
    got_reasons = {r.reason: r["count"] for r in spark.read.parquet(quarantine).groupBy("reason").count().collect()}
    want_reasons = {r.reason: r["count"] for r in expected.where(F.col("reason").isNotNull()).groupBy("reason").count().collect()}
    assert got_reasons == want_reasons
    assert set(got_reasons) == {"null_date", "future_date", "bad_quantity", "unknown_store", "unknown_product"}
    parts = os.listdir(table)
    assert any(p.startswith("sale_year=") for p in parts)


def _batch_monthly(tables):
    return risk._period_trend(tables, F.trunc("sale_date", "month"), "month_start").select(
        "month_start", "sales_exposure", "total_claims"
    )
