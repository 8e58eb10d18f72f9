"""Clean sales and claims tables, with an account of every input row.

Mistyped store and product ids are repaired, repeats are collapsed, and all
other bad rows go to a quarantine with the reason. Analyses can then read clean
tables without losing sight of what was left out.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.operators.base import null_safe_join, reads_tables, sql_text
from claimscope.storage import delete_own_folder, run_folder, write_table
from claimscope.tables import CLAIMS, SALES, RetailTables

OUTCOMES = {
    SALES: ("null_date", "future_date", "bad_quantity", "unknown_store", "unknown_product", "conflicting_id", "repeated", "clean"),
    CLAIMS: ("null_date", "future_date", "unknown_sale", "before_sale", "conflicting_id", "repeated", "clean"),
}


def oracle(name: str) -> str:
    """DuckDB statement that states what query `name` of this module returns."""
    return sql_text(__name__, name)


def folded(text: Column) -> Column:
    """`text` without spaces at its ends and with A to Z in lower case."""
    return F.trim(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def repaired_ids(rows: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """`rows` with `_<key>`: the id in `parents` that `key` stands for, or null.

    An id stands for itself if there is such a parent, and otherwise for the
    only parent id that is equal without case and spaces at the ends.
    """
    spellings = parents.where(F.col(key).isNotNull()).groupBy(folded(F.col(key)).alias("_folded"))
    spellings = spellings.agg(F.collect_set(key).alias("_ids"))
    only = F.when(F.size("_ids") == 1, F.col("_ids")[0])
    found = F.when(F.array_contains("_ids", F.col(key)), F.col(key)).otherwise(only)
    joined = rows.withColumn("_folded", folded(F.col(key))).join(spellings, "_folded", "left")
    return joined.withColumn(f"_{key}", found).drop("_folded", "_ids")


def _sort_out(name: str, judged: DataFrame, clean_row: Column, compared: Column, out: str) -> DataFrame:
    """Write the clean rows and the quarantine of one table and count all outcomes.

    `judged` has the table's own columns and `_outcome`, null for rows that have
    passed so far. Of these, the rows of one id are one clean row if their
    `compared` values are equal, and all in conflict if not.
    """
    source = judged.drop("_outcome").columns
    source = [c for c in source if not c.startswith("_")]
    key = source[0]
    passed = judged.where(F.col("_outcome").isNull()).groupBy(key)
    ids = passed.agg(
        F.min(clean_row).alias("row"), (F.min(compared) == F.max(compared)).alias("agree"), F.count("*").alias("input_rows")
    )
    ids = write_table(ids, f"{out}/_{name}_ids")
    clean = write_table(ids.where("agree").select("row.*", "input_rows"), f"{out}/{name}")
    disputed = ids.where("not agree").select(key, F.lit("conflicting_id").alias("_conflict"))
    bad = judged.where(F.col("_outcome").isNotNull()).select(*source, F.col("_outcome").alias("outcome"))
    conflicts = null_safe_join(judged.where(F.col("_outcome").isNull()).select(*source), disputed, [key])
    bad = bad.unionByName(conflicts.select(*source, F.col("_conflict").alias("outcome")))
    quarantine = write_table(bad, f"{out}/{name}_quarantine")
    delete_own_folder(judged.sparkSession, f"{out}/_{name}_ids")

    settled = clean.agg(F.count("*").alias("clean"), (F.coalesce(F.sum("input_rows"), F.lit(0)) - F.count("*")).alias("repeated"))
    settled = settled.select(F.explode(F.create_map(F.lit("clean"), "clean", F.lit("repeated"), "repeated")).alias("outcome", "n"))
    counted = quarantine.groupBy("outcome").agg(F.count("*").alias("n")).unionByName(settled)
    listed = judged.sparkSession.createDataFrame([(name, o) for o in OUTCOMES[name]], "table_name string, outcome string")
    return listed.join(counted, "outcome", "left").select("table_name", "outcome", F.coalesce("n", F.lit(0)).alias("row_count"))


@reads_tables
def clean_retail_tables(tables: RetailTables, *, as_of: datetime.date | str | None = None, output: str | None = None) -> DataFrame:
    """Write clean sales and claims, and return how many input rows had each outcome.

    Each row gets the first outcome that applies, in the order of `OUTCOMES`.
    Dates after `as_of` (default: today) are mistyped. `<output>/retail_sales` and
    `<output>/warranty_claims` have one row for each id; `input_rows` tells how many
    equal rows it stands for. Clean sales carry the ids as the parent tables spell
    them, and clean claims refer to clean sales. All other rows are in
    `<output>/<table>_quarantine`, unchanged, with their `outcome`.
    """
    out = output or run_folder(tables.spark, "clean_retail_tables")
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")

    sales = repaired_ids(repaired_ids(tables.sales, "store_id", tables.stores), "product_id", tables.products)
    sales = sales.withColumn(
        "_outcome",
        F.when(F.col("sale_date").isNull(), "null_date")
        .when(F.col("sale_date") > day, "future_date")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
        .when(F.col("_store_id").isNull(), "unknown_store")
        .when(F.col("_product_id").isNull(), "unknown_product"),
    )
    row = F.struct("sale_id", "sale_date", F.col("_store_id").alias("store_id"), F.col("_product_id").alias("product_id"), "quantity")
    counts = _sort_out(SALES, sales, row, row, out)

    known = tables.spark.read.parquet(f"{out}/{SALES}").select("sale_id", F.col("sale_date").alias("_sale_date"))
    claims = tables.claims.join(known, "sale_id", "left").select(*tables.claims.columns, "_sale_date")
    claims = claims.withColumn(
        "_outcome",
        F.when(F.col("claim_date").isNull(), "null_date")
        .when(F.col("claim_date") > day, "future_date")
        .when(F.col("_sale_date").isNull(), "unknown_sale")
        .when(F.col("claim_date") < F.col("_sale_date"), "before_sale"),
    )
    # A null status differs from any other, which a struct of both parts keeps comparable.
    status = folded(F.col("repair_status"))
    compared = F.struct("claim_date", "sale_id", status.isNull(), F.coalesce(status, F.lit("")))
    claim_counts = _sort_out(CLAIMS, claims, F.struct(*tables.claims.columns), compared, out)
    return reduce(DataFrame.unionByName, [counts, claim_counts]).orderBy("table_name", "outcome")
