"""The stored retail warehouse: load, replace and lay out the five tables.

Loading is two-phase so a bad export never damages the stored tables:

1. every CSV is parsed with its declared schema into a staging folder of this
   run (a value that does not fit fails here, before anything is replaced);
2. the stored tables are then replaced from staging, dependents first
   (claims, sales, products, categories, stores), and staging is removed.

Sales and claims are stored partitioned by year of their date and sorted by
date and keys within each file, so date filters prune partitions and row
groups and key joins read clustered data. A rerun on the same files gives the
same stored tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.sources.csv import load_typed_csv
from claimscope.storage import delete_own_folder
from claimscope.tables import CATEGORIES, CLAIMS, PRODUCTS, SALES, STORES, TABLE_NAMES, RetailTables, conform

# Replacement order: tables that refer to others come first.
REPLACE_ORDER = (CLAIMS, SALES, PRODUCTS, CATEGORIES, STORES)

# Fact-table layout: partition column derived from the date, and the sort within files.
FACT_LAYOUT = {
    SALES: ("sale_date", ("sale_date", "store_id", "product_id")),
    CLAIMS: ("claim_date", ("claim_date", "sale_id")),
}
PARTITION_COLUMN = "year"


def layout(df: DataFrame, name: str) -> DataFrame:
    """Add the year partition column and sort rows within partitions for a fact table."""
    if name not in FACT_LAYOUT:
        return df
    date_col, sort_cols = FACT_LAYOUT[name]
    # Range partitioning on (date, keys) gives each task a contiguous date range,
    # so a year directory gets a few large sorted files, and a hot date is still
    # split across tasks by its keys.
    with_year = df.withColumn(PARTITION_COLUMN, F.year(date_col))
    return with_year.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def write_fact_layout(df: DataFrame, name: str, path: str) -> None:
    """Store one table at `path`, laid out for date filters and key joins when it is a fact table."""
    writer = layout(df, name).write.mode("overwrite")
    if name in FACT_LAYOUT:
        writer = writer.partitionBy(PARTITION_COLUMN)
    writer.parquet(path)


def read_warehouse(spark: SparkSession, warehouse: str) -> RetailTables:
    """Read the stored tables. The partition column of sales is kept aside for date filters."""
    from claimscope.tables import tables_from_frames

    frames = {name: spark.read.parquet(f"{warehouse}/{name}") for name in TABLE_NAMES}
    tables = tables_from_frames(frames)
    tables.sales_by_year = frames[SALES]
    return tables


def replace_tables(spark: SparkSession, tables: RetailTables, warehouse: str) -> None:
    """Replace the stored tables with `tables`, staging them first so a failure leaves the old ones."""
    staging = f"{warehouse}/_staging-{uuid.uuid4().hex[:12]}"
    try:
        for name in TABLE_NAMES:
            conform(tables.table(name), name).write.mode("overwrite").parquet(f"{staging}/{name}")
        for name in REPLACE_ORDER:
            write_fact_layout(spark.read.parquet(f"{staging}/{name}"), name, f"{warehouse}/{name}")
    finally:
        delete_own_folder(spark, staging)


def load_retail_warehouse(spark: SparkSession, csv_folder: str, warehouse: str, *, multi_line: bool = False) -> DataFrame:
    """Load the five CSV exports into the stored warehouse and report the rows now stored per table."""
    replace_tables(spark, load_typed_csv(spark, csv_folder, multi_line=multi_line), warehouse)
    stored = read_warehouse(spark, warehouse)
    counts = [
        stored.table(name).agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(name).alias("table_name"), "record_count"
        )
        for name in TABLE_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
