"""Data-quality checks and the constraint report.

Each `dq_*` check returns the offending rows and never removes anything.
`check_constraints` reports the declared keys, references and text lengths as
violation counts instead of rejecting a load. Orphan checks are anti joins;
the one against the large sales table first reduces sales to distinct ids
(partially aggregated before the shuffle). Checks that pair claim rows with
sale rows join collapsed (id, date, row count) sides and expand the result
only for the offending pairs.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.operators.base import reads_tables, sql_text
from claimscope.tables import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TABLE_NAMES, RetailTables
from pyspark.sql import types as T


def oracle(name: str) -> str:
    """DuckDB statement that states what query `name` of this module returns."""
    return sql_text(__name__, name)


def _repeated(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


@reads_tables
def dq_duplicate_sales(tables: RetailTables) -> DataFrame:
    """Sale ids carried by more than one sales row, with their row count."""
    return _repeated(tables.by_sale_id().sales, "sale_id").orderBy(F.desc("count"), "sale_id")


@reads_tables
def dq_duplicate_claims(tables: RetailTables) -> DataFrame:
    """Claim ids carried by more than one claim row, with their row count."""
    return _repeated(tables.claims, "claim_id").orderBy(F.desc("count"), "claim_id")


@reads_tables
def dq_sales_without_store(tables: RetailTables) -> DataFrame:
    """Sales rows whose store_id is null or matches no store exactly."""
    return tables.sales.join(tables.dim("stores").select("store_id"), "store_id", "left_anti").select(
        *tables.sales.columns
    )


@reads_tables
def dq_sales_without_product(tables: RetailTables) -> DataFrame:
    """Sales rows whose product_id is null or matches no product exactly."""
    return tables.sales.join(tables.dim("products").select("product_id"), "product_id", "left_anti").select(
        *tables.sales.columns
    )


def _sale_ids(tables: RetailTables) -> DataFrame:
    return tables.by_sale_id().sales.select("sale_id").distinct()


@reads_tables
def dq_claims_without_sale(tables: RetailTables) -> DataFrame:
    """Claim rows whose sale_id is null or matches no sale exactly."""
    return tables.claims.join(_sale_ids(tables), "sale_id", "left_anti").select(*tables.claims.columns)


@reads_tables
def dq_invalid_quantity(tables: RetailTables) -> DataFrame:
    """Sales rows with a null, zero or negative quantity."""
    return tables.sales.where(F.col("quantity").isNull() | (F.col("quantity") <= 0))


@reads_tables
def dq_invalid_price(tables: RetailTables) -> DataFrame:
    """Products with a null, zero or negative price."""
    return tables.products.where(F.col("price").isNull() | (F.col("price") <= 0))


def _expand(count: Column) -> Column:
    return F.explode(F.array_repeat(F.lit(True), count.cast("int")))


@reads_tables
def dq_claim_before_sale(tables: RetailTables) -> DataFrame:
    """One row per (claim row, sale row) pair of the same sale_id where the claim predates the sale."""
    claims = (
        tables.claims.where(F.col("claim_date").isNotNull() & F.col("sale_id").isNotNull())
        .groupBy("claim_id", "claim_date", "sale_id")
        .agg(F.count(F.lit(1)).alias("_nc"))
    )
    sales = (
        tables.by_sale_id().sales.where(F.col("sale_date").isNotNull())
        .groupBy("sale_id", "sale_date")
        .agg(F.count(F.lit(1)).alias("_ns"))
    )
    pairs = claims.join(sales, "sale_id").where(F.col("claim_date") < F.col("sale_date"))
    # Repeated claim rows and repeated sale rows are expanded one after the other, so no array holds all pairs.
    columns = ["claim_id", "claim_date", "sale_id", "sale_date"]
    return pairs.select(*columns, "_ns", _expand(F.col("_nc"))).select(*columns, _expand(F.col("_ns"))).select(*columns)


@reads_tables
def dq_sale_before_launch(tables: RetailTables) -> DataFrame:
    """Sales rows dated strictly before the launch of their product."""
    joined = tables.sales.join(tables.dim("products").select("product_id", "launch_date"), "product_id")
    return joined.where(F.col("sale_date") < F.col("launch_date")).select(
        "sale_id", "sale_date", "product_id", "launch_date"
    )


@reads_tables
def dq_store_missing_location(tables: RetailTables) -> DataFrame:
    """Stores with a null city or a null country."""
    return tables.stores.where(F.col("city").isNull() | F.col("country").isNull())


@reads_tables
def dq_product_missing_category(tables: RetailTables) -> DataFrame:
    """Products whose category_id is null."""
    return tables.products.where(F.col("category_id").isNull())


@reads_tables
def dq_sale_date_range(tables: RetailTables) -> DataFrame:
    """First and last sale date over all sales rows."""
    return tables.sales.agg(F.min("sale_date").alias("earliest_sale"), F.max("sale_date").alias("latest_sale"))


@reads_tables
def dq_future_sales(tables: RetailTables, *, as_of: datetime.date | str | None = None) -> DataFrame:
    """Sales rows dated after `as_of` (default: the day the job runs)."""
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return tables.sales.where(F.col("sale_date") > day)


# Maximum text length per column; ids use `id_length`, every other text column 30.
TEXT_LIMITS = {"product_name": 35, "repair_status": 20}
ID_COLUMNS = ("store_id", "category_id", "product_id", "sale_id", "claim_id")
DEFAULT_TEXT_LIMIT = 30


def _text_limit(column: str, id_length: int) -> int:
    if column in ID_COLUMNS:
        return id_length
    return TEXT_LIMITS.get(column, DEFAULT_TEXT_LIMIT)


def _rule_rows(table: str, counts: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Turn one row of named counts into (table_name, column_name, rule, violations) rows."""
    structs = [
        F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.col(alias).cast("bigint").alias("v"))
        for column, rule, alias in rules
    ]
    return counts.select(F.explode(F.array(*structs)).alias("r")).select(
        F.lit(table).alias("table_name"),
        F.col("r.column_name").alias("column_name"),
        F.col("r.rule").alias("rule"),
        F.coalesce(F.col("r.v"), F.lit(0)).cast("bigint").alias("violations"),
    )


@reads_tables
def check_constraints(tables: RetailTables, *, id_length: int = 10) -> DataFrame:
    """Violations of declared keys, references and text lengths, per table, column and rule.

    One row per (table_name, column_name, rule), always all of them; a clean
    rule shows 0. Null foreign keys are allowed and not counted.
    """
    parts = []
    by_id = tables.by_sale_id()
    for name in TABLE_NAMES:
        df = tables.table(name)
        pk = PRIMARY_KEYS[name]
        text_cols = [f.name for f in SCHEMAS[name].fields if isinstance(f.dataType, T.StringType)]
        aggs = [F.count_if(F.col(pk).isNull()).alias("pk_null")]
        rules = [(pk, "pk_null", "pk_null")]
        for c in text_cols:
            alias = f"too_long__{c}"
            aggs.append(F.count_if(F.length(c) > _text_limit(c, id_length)).alias(alias))
            rules.append((c, "too_long", alias))
        single = df.agg(*aggs)
        repeats = (
            by_id.table(name).where(F.col(pk).isNotNull())
            .groupBy(pk)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .agg(F.sum("n").alias("pk_repeat"))
        )
        counts = single.crossJoin(repeats)
        rules.append((pk, "pk_repeat", "pk_repeat"))
        for child, column, parent, parent_key in FOREIGN_KEYS:
            if child != name:
                continue
            parent_keys = by_id.table(parent).select(F.col(parent_key).alias(column)).distinct()
            alias = f"fk_missing__{column}"
            missing = (
                df.where(F.col(column).isNotNull())
                .select(column)
                .join(parent_keys, column, "left_anti")
                .agg(F.count(F.lit(1)).alias(alias))
            )
            counts = counts.crossJoin(missing)
            rules.append((column, "fk_missing", alias))
        parts.append(_rule_rows(name, counts, rules))
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "column_name", "rule")


# The row checks run by the data-quality audit, in report order.
ROW_CHECKS = (
    "dq_duplicate_sales",
    "dq_duplicate_claims",
    "dq_sales_without_store",
    "dq_sales_without_product",
    "dq_claims_without_sale",
    "dq_invalid_quantity",
    "dq_invalid_price",
    "dq_claim_before_sale",
    "dq_sale_before_launch",
    "dq_store_missing_location",
    "dq_product_missing_category",
    "dq_future_sales",
)


def row_check(name: str, tables: RetailTables, *, as_of=None) -> DataFrame:
    """Run the row check `name` over `tables`."""
    fn = globals()[name]
    if name == "dq_future_sales":
        return fn(tables, as_of=as_of)
    return fn(tables)


def sales_variants(tables: RetailTables) -> DataFrame:
    """Per sale_id: the smallest and largest full row (null-safe) and the row count.

    Min and max aggregate on the map side, so a group of copies collapses
    before the shuffle. A sale_id whose smallest and largest rows are equal
    has only identical rows.
    """
    row = F.struct(*[F.col(c) for c in tables.sales.columns])
    return tables.by_sale_id().sales.groupBy("sale_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))


@reads_tables
def deduplicate_sales(tables: RetailTables, *, output: str | None = None) -> DataFrame:
    """A sales table with one row per sale_id; ids whose rows disagree go to a quarantine.

    Writes `<output>/sales` (exact repeats collapsed to one row) and
    `<output>/quarantine` (every row of a sale_id whose rows differ in any
    column, nulls equal to nulls). Returns the deduplicated table read back.
    """
    from claimscope.storage import run_folder, write_table

    spark = tables.spark
    out = output or run_folder(spark, "deduplicate_sales")
    variants = sales_variants(tables)
    agree = F.col("lo").eqNullSafe(F.col("hi"))
    clean = variants.where(agree).select("lo.*")
    conflicting = variants.where(~agree).select("sale_id")
    quarantine = tables.sales.join(conflicting, "sale_id", "left_semi")
    write_table(quarantine, f"{out}/quarantine")
    return write_table(clean, f"{out}/sales")
