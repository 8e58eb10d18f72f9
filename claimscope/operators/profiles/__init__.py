"""Exploratory profiles of stores, catalog, sales and claims.

Each profile is a single aggregation, so partial aggregation on the map side
keeps shuffles down to one row per group per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions import cents, pct, rounded_ratio
from claimscope.operators.base import reads_tables, sql_text
from claimscope.tables import TABLE_NAMES, RetailTables


def oracle(name: str) -> str:
    """DuckDB statement that states what query `name` of this module returns."""
    return sql_text(__name__, name)


@reads_tables
def eda_table_counts(tables: RetailTables) -> DataFrame:
    """Row count of each of the five source tables, repeated rows included."""
    counts = [
        tables.table(name).agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(name).alias("table_name"), "record_count"
        )
        for name in TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)


@reads_tables
def eda_stores_by_country(tables: RetailTables) -> DataFrame:
    """Stores per country value as stored, largest first."""
    out = tables.stores.groupBy("country").agg(F.count(F.lit(1)).alias("store_count"))
    return out.orderBy(F.desc("store_count"), F.asc_nulls_last("country"))


@reads_tables
def eda_stores_by_city(tables: RetailTables) -> DataFrame:
    """Stores per (country, city) pair, by country then count."""
    out = tables.stores.groupBy("country", "city").agg(F.count(F.lit(1)).alias("store_count"))
    return out.orderBy(F.asc_nulls_last("country"), F.desc("store_count"), F.asc_nulls_last("city"))


@reads_tables
def eda_catalog_totals(tables: RetailTables) -> DataFrame:
    """Number of products and of categories in one row."""
    products = tables.products.agg(F.count(F.lit(1)).alias("total_products"))
    categories = tables.categories.agg(F.count(F.lit(1)).alias("total_categories"))
    return products.crossJoin(categories)


@reads_tables
def eda_products_by_category(tables: RetailTables) -> DataFrame:
    """Products per category name, empty categories shown as zero."""
    joined = tables.categories.join(tables.dim("products").select("product_id", "category_id"), "category_id", "left")
    out = joined.groupBy("category_name").agg(F.count("product_id").alias("product_count"))
    return out.orderBy(F.desc("product_count"), F.asc_nulls_last("category_name"))


@reads_tables
def eda_price_stats(tables: RetailTables) -> DataFrame:
    """Lowest, highest and exact mean list price (rounded to cents)."""
    priced = tables.products.where(F.col("price").isNotNull())
    return priced.agg(
        F.min("price").alias("minimum_price"),
        F.max("price").alias("maximum_price"),
        rounded_ratio(F.sum(cents(F.col("price"))), F.count(F.lit(1)) * F.lit(100)).alias("average_price"),
    )


@reads_tables
def eda_launches_by_year(tables: RetailTables) -> DataFrame:
    """Product launches per calendar year, in year order."""
    out = tables.products.groupBy(F.year("launch_date").cast("int").alias("launch_year")).agg(
        F.count(F.lit(1)).alias("products_launched")
    )
    return out.orderBy(F.asc_nulls_last("launch_year"))


@reads_tables
def eda_sales_totals(tables: RetailTables) -> DataFrame:
    """Transactions, units and exact mean units per transaction."""
    return tables.sales.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        rounded_ratio(F.sum("quantity"), F.count("quantity")).alias("avg_units_per_transaction"),
    )


@reads_tables
def eda_sales_by_year(tables: RetailTables) -> DataFrame:
    """Transactions and units per calendar year of sale."""
    out = tables.sales.groupBy(F.year("sale_date").cast("int").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("quantity").cast("bigint").alias("units_sold")
    )
    return out.orderBy(F.asc_nulls_last("sale_year"))


@reads_tables
def eda_claim_total(tables: RetailTables) -> DataFrame:
    """Number of claim rows, repeats and orphans included."""
    return tables.claims.agg(F.count(F.lit(1)).alias("total_warranty_claims"))


@reads_tables
def eda_claims_by_status(tables: RetailTables) -> DataFrame:
    """Claims per repair status as stored, largest first."""
    out = tables.claims.groupBy("repair_status").agg(F.count(F.lit(1)).alias("claim_count"))
    return out.orderBy(F.desc("claim_count"), F.asc_nulls_last("repair_status"))


@reads_tables
def eda_claim_status_share(tables: RetailTables) -> DataFrame:
    """Claims per repair status and each status's percentage of all claim rows."""
    per_status = tables.claims.groupBy("repair_status").agg(F.count(F.lit(1)).alias("claim_count"))
    total = per_status.agg(F.sum("claim_count").alias("_all"))
    out = per_status.crossJoin(F.broadcast(total)).select(
        "repair_status", "claim_count", pct(F.col("claim_count"), F.col("_all")).alias("percentage_of_claims")
    )
    return out.orderBy(F.desc("claim_count"), F.asc_nulls_last("repair_status"))
