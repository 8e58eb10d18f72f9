"""Business analyses of revenue, stores, products, seasons, claim timing and lifecycle.

Revenue is always the current list price times quantity (there is no price
paid). Rates and growth figures are rounded half away from zero from their
exact fractions. Windows run only over small aggregates (stores, months,
years, bands), never over sales rows, so each is partitioned by its segment
key or, for global ones, bounded by the number of periods.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions import (
    BUSINESS_BAND_LABELS,
    PRICE_EDGES,
    STAGE_LABELS,
    STAGE_MONTHS,
    cents,
    growth_pct,
    pct,
    pct_units,
    price_band_sql,
    rounded_ratio,
    stage_exact,
    stage_order,
)
from claimscope.operators.base import null_safe_join, reads_tables, sql_text
from claimscope.operators.exposure import (
    portfolio,
    sales_with_categories,
    sales_with_products,
    sales_with_stores,
    segment_exposure,
)
from claimscope.tables import RetailTables


def oracle(name: str) -> str:
    """DuckDB statement that states what query `name` of this module returns."""
    return sql_text(__name__, name)


def _revenue(price, quantity):
    return (price * quantity).cast("decimal(38,2)")


@reads_tables
def kpi_summary(tables: RetailTables, *, as_of: datetime.date | str | None = None) -> DataFrame:
    """One-row headline: sales, units, revenue, claims, claim rate and latest-year revenue growth.

    The latest year and its growth leave out sales dated after `as_of` (default: today).
    """
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    sold = sales_with_products(tables, ["price"]).select(
        "sale_id", "quantity", F.when(F.col("sale_date") <= day, F.year("sale_date")).alias("sale_year"), _revenue(F.col("price"), F.col("quantity")).alias("rev")
    )
    totals = sold.agg(
        F.count_distinct("sale_id").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum("rev").cast("decimal(38,2)").alias("total_revenue"),
    )
    claims = tables.claims.agg(F.count_distinct("claim_id").alias("total_warranty_claims"))
    yearly = sold.where(F.col("sale_year").isNotNull()).groupBy("sale_year").agg(F.sum("rev").alias("rev"))
    yearly = yearly.withColumn("prev", F.lag("rev").over(Window.orderBy("sale_year")))
    latest = yearly.agg(F.max_by(F.struct("sale_year", "rev", "prev"), F.col("sale_year")).alias("m"))
    out = totals.crossJoin(claims).crossJoin(latest)
    return out.select(
        "total_sales",
        "total_units_sold",
        "total_revenue",
        "total_warranty_claims",
        pct(F.col("total_warranty_claims"), F.col("total_sales")).alias("overall_warranty_claim_rate"),
        F.col("m.sale_year").cast("int").alias("most_recent_year"),
        growth_pct(cents(F.col("m.rev")), cents(F.col("m.prev"))).alias("most_recent_yoy_revenue_growth_pct"),
    )


@reads_tables
def store_rank_by_country(tables: RetailTables) -> DataFrame:
    """Every store with sales ranked by units within its country; ties share a rank."""
    per_store = (
        sales_with_stores(tables.sales, tables)
        .groupBy("country", "store_id", "store_name")
        .agg(F.sum("quantity").cast("bigint").alias("total_units_sold"))
    )
    w = Window.partitionBy("country").orderBy(F.desc_nulls_last("total_units_sold"))
    out = per_store.withColumn("sales_rank", F.rank().over(w))
    return out.orderBy(F.asc_nulls_last("country"), "sales_rank", "store_id")


@reads_tables
def store_yoy_growth(tables: RetailTables) -> DataFrame:
    """Units per store and sale year, the previous present year's units and the growth percentage."""
    per_year = (
        sales_with_stores(tables.sales, tables)
        .groupBy("store_id", "store_name", F.year("sale_date").cast("int").alias("sales_year"))
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    )
    w = Window.partitionBy("store_id").orderBy(F.asc_nulls_last("sales_year"))
    out = per_year.withColumn("previous_year_units", F.lag("units_sold").over(w)).withColumn(
        "yoy_growth_percentage", growth_pct(F.col("units_sold"), F.col("previous_year_units"))
    )
    return out.orderBy("store_id", F.asc_nulls_last("sales_year"))


@reads_tables
def stores_above_company_rate(tables: RetailTables, *, benchmark: DataFrame | None = None) -> DataFrame:
    """Stores whose rounded claim rate is strictly above the unrounded company rate."""
    seg = segment_exposure(
        tables.by_sale_id().sales.where("store_id is not null").select("sale_id", "quantity", "store_id"),
        tables,
        ["store_id"],
        exposure_col="total_sales",
        claims_col="warranty_claims",
    )
    b = benchmark if benchmark is not None else portfolio(tables)
    stores = tables.dim("stores")
    rate_units = pct_units(F.col("warranty_claims"), F.col("total_sales"))
    joined = seg.join(stores, "store_id").crossJoin(F.broadcast(b.select("base_exposure", "base_claims")))
    # rounded rate q/100 > 100·C0/E0  ⟺  q·E0 > 10000·C0, compared exactly in whole numbers.
    above = rate_units.cast("decimal(38,0)") * F.col("base_exposure").cast("decimal(38,0)") > F.col(
        "base_claims"
    ).cast("decimal(38,0)") * F.lit(10000)
    out = joined.where(above).select(
        "store_id",
        "store_name",
        "country",
        "total_sales",
        "warranty_claims",
        pct(F.col("warranty_claims"), F.col("total_sales")).alias("store_claim_rate"),
        pct(F.col("base_claims"), F.col("base_exposure")).alias("company_claim_rate"),
    )
    return out.orderBy(F.desc("store_claim_rate"), "store_id")


@reads_tables
def category_revenue_share(tables: RetailTables) -> DataFrame:
    """Revenue per category name and its share of all revenue."""
    per_cat = (
        sales_with_categories(tables, ["price"])
        .groupBy("category_name")
        .agg(F.sum(_revenue(F.col("price"), F.col("quantity"))).cast("decimal(38,2)").alias("total_revenue"))
    )
    total = per_cat.agg(F.sum("total_revenue").alias("_all"))
    out = per_cat.crossJoin(F.broadcast(total)).select(
        "category_name",
        "total_revenue",
        rounded_ratio(cents(F.col("total_revenue")) * F.lit(100), cents(F.col("_all"))).alias("revenue_percentage"),
    )
    return out.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category_name"))


@reads_tables
def top_products_by_country(tables: RetailTables, *, k: int = 3) -> DataFrame:
    """The k best-selling products by units in each country (never more than k)."""
    sold = sales_with_stores(sales_with_products(tables, ["product_name"]), tables)
    per_product = sold.groupBy("country", "product_id", "product_name").agg(
        F.sum("quantity").cast("bigint").alias("total_units_sold")
    )
    w = Window.partitionBy("country").orderBy(F.desc_nulls_last("total_units_sold"), "product_id")
    out = per_product.withColumn("product_rank", F.row_number().over(w)).where(F.col("product_rank") <= k)
    return out.select("country", "product_id", "product_name", "total_units_sold", "product_rank").orderBy(
        F.asc_nulls_last("country"), "product_rank"
    )


@reads_tables
def price_segment_performance(
    tables: RetailTables, *, edges: Sequence[float] = PRICE_EDGES, labels: Sequence[str] = BUSINESS_BAND_LABELS
) -> DataFrame:
    """Per list-price band: products (unsold ones as zero), mean units per product, claims and claim rate."""
    sales = tables.by_sale_id().sales.where("product_id is not null").select("sale_id", "quantity", "product_id")
    per_product = segment_exposure(sales, tables, ["product_id"], units=True)
    products = tables.dim("products").select("product_id", "price")
    metrics = products.join(per_product, "product_id", "left").select(
        price_band_sql(F.col("price"), labels, edges).alias("price_segment"),
        "price",
        F.coalesce(F.col("sales_exposure"), F.lit(0)).alias("e"),
        F.coalesce(F.col("total_claims"), F.lit(0)).alias("c"),
        F.coalesce(F.col("total_units_sold"), F.lit(0)).alias("u"),
    )
    bands = metrics.groupBy("price_segment").agg(
        F.count(F.lit(1)).alias("product_count"),
        rounded_ratio(F.sum("u"), F.count(F.lit(1))).alias("avg_units_sold"),
        F.sum("c").cast("bigint").alias("warranty_claims"),
        pct(F.sum("c"), F.sum("e")).alias("warranty_claim_rate"),
        F.min("price").alias("_low"),
    )
    return bands.orderBy(F.asc_nulls_last("_low"), "price_segment").drop("_low")


@reads_tables
def store_monthly_trend(tables: RetailTables, *, years: int = 4, as_of: datetime.date | str | None = None) -> DataFrame:
    """Monthly units per store over the last `years` years of data, running total and month-over-month growth.

    Sales dated after `as_of` (default: today) are mistyped and left out.
    """
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    dated = tables.sales.where(F.col("sale_date") <= day)
    cutoff = F.add_months(dated.agg(F.max("sale_date")).scalar(), -12 * years)
    recent = dated.where(F.col("sale_date") >= cutoff)
    monthly = (
        sales_with_stores(recent, tables)
        .groupBy("store_id", "store_name", F.trunc("sale_date", "month").alias("sales_month"))
        .agg(F.sum("quantity").cast("bigint").alias("monthly_units"))
    )
    w = Window.partitionBy("store_id").orderBy("sales_month")
    out = monthly.select(
        "store_id",
        "store_name",
        "sales_month",
        "monthly_units",
        F.sum("monthly_units").over(w).cast("bigint").alias("running_total_units"),
        F.lag("monthly_units").over(w).alias("previous_month_units"),
    ).withColumn("mom_growth_percentage", growth_pct(F.col("monthly_units"), F.col("previous_month_units")))
    return out.orderBy("store_id", "sales_month")


@reads_tables
def best_worst_months(tables: RetailTables) -> DataFrame:
    """Highest- and lowest-unit months per country and year, ties kept; a month that is both is 'Best Month'."""
    monthly = (
        sales_with_stores(tables.sales, tables)
        .groupBy(
            "country",
            F.year("sale_date").cast("int").alias("sales_year"),
            F.month("sale_date").cast("int").alias("sales_month"),
        )
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    )
    w = Window.partitionBy("country", "sales_year")
    labelled = monthly.withColumn(
        "month_performance",
        F.when(F.col("units_sold") == F.max("units_sold").over(w), F.lit("Best Month")).when(
            F.col("units_sold") == F.min("units_sold").over(w), F.lit("Worst Month")
        ),
    )
    return labelled.where(F.col("month_performance").isNotNull()).orderBy(
        F.asc_nulls_last("country"), F.asc_nulls_last("sales_year"), F.asc_nulls_last("sales_month")
    )


@reads_tables
def seasonal_months(tables: RetailTables) -> DataFrame:
    """Months of the year whose mean monthly units beat the country's mean month (compared exactly)."""
    dated = sales_with_stores(tables.sales, tables).where(
        F.col("sale_date").isNotNull() & F.col("country").isNotNull()
    )
    monthly = dated.groupBy(
        "country", F.year("sale_date").alias("y"), F.month("sale_date").cast("int").alias("month_number")
    ).agg(F.sum("quantity").alias("units"))
    per_month = monthly.groupBy("country", "month_number").agg(
        F.sum("units").alias("m_sum"), F.count("units").alias("m_n")
    )
    per_country = monthly.groupBy("country").agg(F.sum("units").alias("c_sum"), F.count("units").alias("c_n"))
    joined = per_month.join(per_country, "country")
    whole = "decimal(38,0)"
    beats = F.col("m_sum").cast(whole) * F.col("c_n").cast(whole) > F.col("c_sum").cast(whole) * F.col("m_n").cast(whole)
    out = joined.where(beats & (F.col("m_n") > 0)).select(
        "country",
        "month_number",
        rounded_ratio(F.col("m_sum"), F.col("m_n")).alias("avg_monthly_units"),
        rounded_ratio(F.col("c_sum"), F.col("c_n")).alias("country_avg_monthly_sales"),
        (F.col("m_sum").cast("double") / F.col("m_n")).alias("_exact"),
    )
    return out.orderBy("country", F.desc("_exact"), "month_number").drop("_exact")


@reads_tables
def top_claim_rate_products(tables: RetailTables, *, min_exposure: int = 100, k: int = 10) -> DataFrame:
    """The k products with the highest rounded claim rate among those with enough distinct sales."""
    keyed = sales_with_products(tables.by_sale_id(), ["product_name"]).select("sale_id", "quantity", "product_id", "product_name")
    seg = segment_exposure(
        keyed, tables, ["product_id", "product_name"], exposure_col="total_sales", claims_col="warranty_claims"
    )
    out = seg.where(F.col("total_sales") >= min_exposure).select(
        "product_id",
        "product_name",
        "total_sales",
        "warranty_claims",
        pct(F.col("warranty_claims"), F.col("total_sales")).alias("warranty_claim_rate"),
    )
    return out.orderBy(F.desc("warranty_claim_rate"), F.desc("total_sales"), "product_id").limit(k)


@reads_tables
def category_claim_rates(tables: RetailTables) -> DataFrame:
    """Distinct sales, distinct linked claims and claim rate per category name."""
    keyed = sales_with_categories(tables.by_sale_id()).select("sale_id", "quantity", "category_name")
    seg = segment_exposure(
        keyed, tables, ["category_name"], exposure_col="total_sales", claims_col="warranty_claims"
    )
    out = seg.select(
        "category_name",
        "total_sales",
        "warranty_claims",
        pct(F.col("warranty_claims"), F.col("total_sales")).alias("warranty_claim_rate"),
    )
    return out.orderBy(F.desc("warranty_claim_rate"), F.asc_nulls_last("category_name"))


def _staged_sales(tables: RetailTables, months: Sequence[int], labels: Sequence[str]) -> DataFrame:
    stage = stage_exact(F.col("sale_date"), F.col("launch_date"), months, labels)
    return (
        sales_with_products(tables.by_sale_id(), ["launch_date"])
        .select("sale_id", "product_id", "quantity", stage.alias("lifecycle_stage"))
        .where(F.col("lifecycle_stage").isNotNull())
    )


@reads_tables
def lifecycle_sales(
    tables: RetailTables, *, months: Sequence[int] = STAGE_MONTHS, labels: Sequence[str] = STAGE_LABELS
) -> DataFrame:
    """Products, transactions, units and mean units per exact lifecycle stage."""
    staged = _staged_sales(tables, months, labels)
    volume = staged.groupBy("lifecycle_stage").agg(
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        rounded_ratio(F.sum("quantity"), F.count("quantity")).alias("avg_units_per_transaction"),
    )
    transactions = staged.groupBy("lifecycle_stage").agg(F.count_distinct("sale_id").alias("sales_transactions"))
    out = volume.join(transactions, "lifecycle_stage").select(
        "lifecycle_stage", "products", "sales_transactions", "total_units_sold", "avg_units_per_transaction"
    )
    return out.orderBy(stage_order(F.col("lifecycle_stage"), labels))


@reads_tables
def lifecycle_claim_incidence(
    tables: RetailTables, *, months: Sequence[int] = STAGE_MONTHS, labels: Sequence[str] = STAGE_LABELS
) -> DataFrame:
    """Share of distinct (stage, sale) pairs with at least one claim, per exact lifecycle stage."""
    staged = _staged_sales(tables, months, labels).select("lifecycle_stage", "sale_id").distinct()
    claimed = (
        tables.claims.where(F.col("sale_id").isNotNull())
        .select("sale_id")
        .distinct()
        .withColumn("_claimed", F.lit(True))
    )
    flagged = staged.join(claimed, "sale_id", "left")
    out = flagged.groupBy("lifecycle_stage").agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.count_if(F.col("_claimed").isNotNull()).alias("sales_with_warranty_claims"),
    )
    out = out.withColumn(
        "warranty_claim_rate", pct(F.col("sales_with_warranty_claims"), F.col("total_sales"))
    )
    return out.orderBy(stage_order(F.col("lifecycle_stage"), labels))


@reads_tables
def store_units_since(tables: RetailTables, *, since: str = "2023-01-01") -> DataFrame:
    """Units per store id (as stored) over sales dated on or after `since`.

    The date predicate reaches the Parquet scan, and over the stored warehouse
    it skips the folders of earlier years.
    """
    recent = tables.sales_since(since)
    out = recent.groupBy("store_id").agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    return out.orderBy(F.asc_nulls_last("store_id"))


@reads_tables
def repair_status_by_category(tables: RetailTables) -> DataFrame:
    """Repair outcomes per category: distinct claims per repair status and their share of the category.

    Statuses are compared with case and edge spaces folded ('Completed ' and
    'completed' are 'completed'); a null status stays null. A claim's category
    is that of the sale its sale_id names (exact ids); claims whose sale,
    product or category is unknown form the null category. A claim id counts
    once per (category, status), so one recorded with two statuses counts
    under each and the shares of a category may then add up to more than 100.
    `share_of_category_claims_pct` is 100 × claims / distinct claims of the
    category, rounded half away from zero.
    """
    sale_categories = sales_with_categories(tables.by_sale_id()).select("sale_id", "category_name").distinct()
    claims = tables.claims.where(F.col("claim_id").isNotNull()).select(
        "claim_id", "sale_id", F.lower(F.trim(F.col("repair_status"))).alias("repair_status")
    )
    # Claims are the left side, so a sale id carrying many claims can be split; the right side
    # holds one row per (sale id, category).
    rows = claims.join(sale_categories, "sale_id", "left").select("category_name", "repair_status", "claim_id")
    per_status = rows.groupBy("category_name", "repair_status").agg(F.count_distinct("claim_id").alias("claims"))
    per_category = rows.groupBy("category_name").agg(F.count_distinct("claim_id").alias("_category_claims"))
    out = null_safe_join(per_status, per_category, ["category_name"]).select(
        "category_name",
        "repair_status",
        "claims",
        pct(F.col("claims"), F.col("_category_claims")).alias("share_of_category_claims_pct"),
    )
    return out.orderBy(F.asc_nulls_last("category_name"), F.desc("claims"), F.asc_nulls_last("repair_status"))
