"""Streaming ingest of claims and sales into stored tables.

Both ingests read Parquet files as they arrive, keep one row per id with
Structured Streaming's stateful `dropDuplicates`, and append to Parquet file
sinks. The checkpoint records which files and which ids were seen, and the
file sink commits each micro-batch exactly once, so a stop and restart
resumes without loss or repeats. No watermark is used: claims and sales may
arrive arbitrarily late and must still be taken, so the id state is kept for
good; the RocksDB state store keeps that state on executor disk, partitioned
by id, instead of in memory.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.tables import CLAIMS, DIMENSION_ROW_LIMIT, SALES, SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Reasons a sales row is quarantined, in the order they are checked.
INVALID_REASONS = ("null_date", "future_date", "bad_quantity", "unknown_store", "unknown_product")


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (set before a query first starts from its checkpoint)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _run(writer, table: str) -> None:
    query = writer.trigger(availableNow=True).start(table)
    query.awaitTermination()


def claim_stream_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Append the claims arriving in `source` to `table`, each claim_id once; return the stored table.

    Rows are never altered: null dates, null or unknown sale ids and status
    variants pass as they are. Of rows repeating a claim_id, the first seen
    is kept.
    """
    use_disk_state(spark)
    reader = spark.readStream.schema(SCHEMAS[CLAIMS])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source).dropDuplicates(["claim_id"])
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    _run(writer, table)
    return spark.read.schema(SCHEMAS[CLAIMS]).parquet(table)


def _bounded_ids(df: DataFrame, key: str, flag: str) -> DataFrame:
    ids = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return F.broadcast(ids) if ids.count() <= DIMENSION_ROW_LIMIT else ids


def sale_validity(
    stream: DataFrame, stores: DataFrame, products: DataFrame, as_of: datetime.date | str | None = None
) -> DataFrame:
    """Add `reason`: the first failing check of a sales row, or null for a valid row."""
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    checked = stream.join(_bounded_ids(stores, "store_id", "_store"), "store_id", "left").join(
        _bounded_ids(products, "product_id", "_product"), "product_id", "left"
    )
    reason = (
        F.when(F.col("sale_date").isNull(), F.lit(INVALID_REASONS[0]))
        .when(F.col("sale_date") > day, F.lit(INVALID_REASONS[1]))
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit(INVALID_REASONS[2]))
        .when(F.col("_store").isNull(), F.lit(INVALID_REASONS[3]))
        .when(F.col("_product").isNull(), F.lit(INVALID_REASONS[4]))
    )
    return checked.withColumn("reason", reason).select(*SCHEMAS[SALES].fieldNames(), "reason")


def sale_stream_ingest(
    spark: SparkSession,
    source: str,
    stores: DataFrame,
    products: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    *,
    as_of: datetime.date | str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream sales from `source`: valid rows once per sale_id into a year-partitioned table, invalid rows
    with their reason into a quarantine. Returns the stored valid sales."""
    use_disk_state(spark)
    reader = spark.readStream.schema(SCHEMAS[SALES])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    checked = sale_validity(reader.parquet(source), stores, products, as_of)
    valid = (
        checked.where(F.col("reason").isNull())
        .drop("reason")
        .dropDuplicates(["sale_id"])
        .withColumn("sale_year", F.year("sale_date"))
    )
    invalid = checked.where(F.col("reason").isNotNull())
    _run(
        valid.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("sale_year")
        .option("checkpointLocation", f"{checkpoint}/valid"),
        table,
    )
    _run(
        invalid.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint}/quarantine"),
        quarantine,
    )
    return spark.read.parquet(table).select(*SCHEMAS[SALES].fieldNames())
