"""Claims against what sales lead to expect.

Recent sales have few claims because most are still to come, some stores sell
products that fail often, and products fail most at a certain age. These analyses
allow for that before they compare months, products and stores.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions import pct
from claimscope.operators.base import reads_tables, sql_text
from claimscope.operators.exposure import sales_with_categories, sales_with_products, segment_exposure
from claimscope.tables import RetailTables


def oracle(name: str) -> str:
    """DuckDB statement that states what query `name` of this module returns."""
    return sql_text(__name__, name)


def _month(day: str) -> Column:
    """Months since the year 0."""
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def _first_day(month: str) -> Column:
    return F.make_date(F.floor(F.col(month) / 12).cast("int"), (F.col(month) % 12 + 1).cast("int"), F.lit(1))


def claims_by_sale_and_claim_month(sales: DataFrame, claims: DataFrame, as_of, keys: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What was sold and claimed in each month, up to the month of the last claim that isn't after `as_of`.

    Returns the last month (one row, `last`), the sales per `keys` and sale month
    (`sold_in`, `sold`) and the distinct claims on them (`claim_id`, `filed_in`). A
    claim counts if it isn't dated before its sale or after `as_of`.
    """
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    filed = claims.where(F.col("claim_date") <= day)
    last = filed.agg(F.max(_month("claim_date")).alias("last"))
    dated = sales.where(F.col("sale_date").isNotNull()).withColumn("sold_in", _month("sale_date"))
    dated = dated.join(F.broadcast(last), F.col("sold_in") <= F.col("last")).select(*keys, "sale_id", "sale_date", "sold_in").distinct()
    exposure = dated.groupBy(*keys, "sold_in").agg(F.count_distinct("sale_id").alias("sold"))
    filed = filed.select("claim_id", "claim_date", "sale_id").distinct()
    claimed = filed.join(dated, "sale_id").where(F.col("claim_date") >= F.col("sale_date"))
    return last, exposure, claimed.select(*keys, "sold_in", "claim_id", _month("claim_date").alias("filed_in")).distinct()


@reads_tables
def ultimate_claims_by_sale_month(tables: RetailTables, *, as_of: datetime.date | str | None = None) -> DataFrame:
    """Claims that each month's sales will have had in the end, projected from how the claims of earlier months grew.

    The growth from one month of age to the next is measured over all sale months
    that have reached it, and applied for each month that a sale month still lacks
    compared with the first. `as_of` defaults to today.
    """
    last, exposure, claimed = claims_by_sale_and_claim_month(tables.sales, tables.claims, as_of, [])
    # A claim id counts from the first month in which it was filed.
    new = claimed.groupBy("sold_in", "claim_id").agg(F.min(F.col("filed_in") - F.col("sold_in")).alias("age"))
    new = new.groupBy("sold_in", "age").agg(F.count("claim_id").alias("n"))
    by_age = new.groupBy("sold_in").agg(F.map_from_entries(F.collect_list(F.struct("age", "n"))).alias("new"))
    months = exposure.join(by_age, "sold_in", "left").crossJoin(F.broadcast(last))
    # One array for each sale month, as long as the calendar, with its claims up to each age.
    ages = F.sequence(F.lit(0), F.col("last") - F.col("sold_in"))
    counts = F.transform(ages, lambda a: F.coalesce(F.try_element_at("new", a), F.lit(0)))
    months = months.select("sold_in", "sold", F.transform(ages, lambda a: F.aggregate(F.slice(counts, 1, a + 1), F.lit(0).cast("long"), lambda x, y: x + y)).alias("claims"))
    steps = months.select(F.posexplode(F.arrays_zip(F.slice("claims", 1, F.size("claims") - 1).alias("before"), F.slice("claims", 2, F.size("claims")).alias("after"))))
    growth = steps.groupBy("pos").agg(F.coalesce(F.sum("col.after") / F.nullif(F.sum("col.before"), F.lit(0)), F.lit(1.0)).alias("growth"))
    growth = growth.agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "growth"))), lambda g: g["growth"]).alias("growth"))
    to_come = F.aggregate(F.slice("growth", F.size("claims"), F.size("growth")), F.lit(1.0), lambda x, y: x * y)
    reported = F.element_at("claims", -1)
    return (
        months.crossJoin(F.broadcast(growth))
        .select(_first_day("sold_in").alias("sale_month"), F.col("sold").alias("sales_exposure"), reported.alias("reported_claims"), (reported * to_come).alias("ultimate_claims"))
        .withColumn("ultimate_rate_pct", 100 * F.col("ultimate_claims") / F.nullif(F.col("sales_exposure"), F.lit(0)))
        .orderBy("sale_month")
    )


@reads_tables
def early_warning_claims(tables: RetailTables, *, as_of: datetime.date | str | None = None) -> DataFrame:
    """Each product's claims per month against those expected from the age of the units sold.

    The usual rate at an age (in months since the sale month) is measured over all
    products. `standard_score` is how many standard deviations a month's claims are
    above the expected number; it is null below five expected claims. `as_of`
    defaults to today.
    """
    sales = sales_with_products(tables)
    last, exposure, claimed = claims_by_sale_and_claim_month(sales, tables.claims, as_of, ["product_id"])
    filed = claimed.groupBy("product_id", "sold_in", "filed_in").agg(F.count("claim_id").alias("claims"))
    # Every sale month of a product with each month since: bounded by catalog and calendar.
    months = exposure.crossJoin(F.broadcast(last)).withColumn("filed_in", F.explode(F.sequence("sold_in", "last")))
    months = months.join(filed, ["product_id", "sold_in", "filed_in"], "left").withColumn("age", F.col("filed_in") - F.col("sold_in"))
    months = months.select("product_id", "filed_in", "age", "sold", F.coalesce("claims", F.lit(0)).alias("claims"))
    usual = months.groupBy("age").agg((F.sum("claims") / F.sum("sold")).alias("usual"))
    expected = months.join(F.broadcast(usual), "age").groupBy("product_id", "filed_in")
    expected = expected.agg(F.sum("claims").alias("claims"), F.sum(F.col("sold") * F.col("usual")).alias("expected_claims"))
    score = (F.col("claims") - F.col("expected_claims")) / F.sqrt("expected_claims")
    return expected.select(
        "product_id", _first_day("filed_in").alias("claim_month"), "claims", "expected_claims",
        F.when(F.col("expected_claims") >= 5, score).alias("standard_score"),
    ).orderBy("product_id", "claim_month")


@reads_tables
def store_claims_vs_product_mix(tables: RetailTables) -> DataFrame:
    """Each store's claims against those it would have if its products failed as often as everywhere."""
    sales = sales_with_products(tables.by_sale_id()).join(tables.dim("stores").select("store_id"), "store_id")
    sold = segment_exposure(sales.select("sale_id", "quantity", "store_id", "product_id"), tables, ["store_id", "product_id"])
    usual = sold.groupBy("product_id").agg((F.sum("total_claims") / F.nullif(F.sum("sales_exposure"), F.lit(0))).alias("usual"))
    by_store = sold.join(usual, "product_id").groupBy("store_id").agg(
        F.sum("sales_exposure").alias("sales_exposure"),
        F.sum("total_claims").alias("total_claims"),
        F.coalesce(F.sum(F.col("sales_exposure") * F.col("usual")), F.lit(0.0)).alias("expected_claims"),
    )
    return by_store.join(tables.dim("stores"), "store_id").select(
        "store_id", "store_name", "country", "sales_exposure", "total_claims", "expected_claims",
        (F.col("total_claims") / F.nullif(F.col("expected_claims"), F.lit(0.0))).alias("actual_to_expected"),
    ).orderBy("store_id")


@reads_tables
def claim_rate_by_months_since_launch(tables: RetailTables) -> DataFrame:
    """Claim frequency per category by whole months from the product's launch to the sale."""
    sales = sales_with_categories(tables.by_sale_id(), ["launch_date"]).where(F.col("sale_date") >= F.col("launch_date"))
    calendar = _month("sale_date") - _month("launch_date")
    whole = calendar - F.when(F.add_months("launch_date", calendar) > F.col("sale_date"), 1).otherwise(0)
    keyed = sales.select("sale_id", "quantity", "category_name", whole.cast("int").alias("months_since_launch"))
    rates = segment_exposure(keyed, tables, ["category_name", "months_since_launch"])
    rate = pct(F.col("total_claims"), F.col("sales_exposure"))
    return rates.withColumn("claim_rate_pct", rate).orderBy("category_name", "months_since_launch")
