"""Exposure and claim counts per segment: the building block of every claim rate.

A segment's exposure is the number of distinct sale ids among its sales rows,
and its claims are the distinct claim ids whose sale_id equals one of those
sale ids. Ids may repeat on several rows in both tables, so the counts are
true distinct counts. Units are summed over every (sale row, claim row) pair,
or once per unclaimed sale row, so a twice-claimed sale counts its units twice.

Where no sale id is on a large share of the sales or claims, the sales are gathered
by sale id (`RetailTables.by_sale_id`), which is their only shuffle: in each
partition they are summed to one row per sale id and segment, and left-joined to
their claims.

Otherwise one sale id may carry a large share of all rows or claims, and the plan
has this shape:

1. Sales are first aggregated to one row per (sale_id, segment key). The
   partial aggregation runs before the shuffle, so repeated rows (even a
   copy group holding a large share of the table) collapse on the map side.
   This one aggregate (and its shuffle) feeds both branches below.
2. Exposure and the units of every sale row come from that aggregate alone.
3. Claims are reduced to distinct (sale_id, claim_id) links with their row
   count (map-side combined), plus one correction row of -1 per claimed sale,
   so a sale's link rows sum to its claim rows minus one: its extra units.
4. Links are inner-joined to the (sale, key) rows. Adaptive execution can
   split a hot sale id on either side of an inner join at run time, which
   it cannot do for the null-supplying side of an outer join. The join uses
   null-safe equality so that no inferred "sale_id is not null" filter makes
   the sales branch differ from step 2's and forces a second scan.

Claims are never broadcast by the library: they grow with the sales table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions import pct, rate_minus_benchmark
from claimscope.operators.base import null_safe_join
from claimscope.tables import RetailTables


def claim_links(claims: DataFrame) -> DataFrame:
    """Distinct (sale_id, claim_id) pairs of claims naming a sale.

    `claim_rows` is how many claim rows carry the pair.
    """
    return (
        claims.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id", "claim_id")
        .agg(F.count(F.lit(1)).alias("claim_rows"))
    )


def claim_rows_per_sale(links: DataFrame) -> DataFrame:
    """One row per claimed sale id with its number of claim rows (`claim_rows`)."""
    return links.groupBy("sale_id").agg(F.sum("claim_rows").alias("claim_rows"))


def segment_exposure(
    keyed_sales: DataFrame,
    tables: RetailTables,
    keys: Sequence[str],
    *,
    units: bool = False,
    exposure_col: str = "sales_exposure",
    claims_col: str = "total_claims",
    units_col: str = "total_units_sold",
) -> DataFrame:
    """Distinct sales, distinct linked claims and (optionally) fanned-out units per key.

    `keyed_sales` holds sale_id, quantity and the key columns, made from the
    sales of `tables.by_sale_id()`. Null keys form their own group; a null sale_id adds units but no exposure. With no keys
    the result is one row, also on empty input.
    """
    keys = list(keys)
    per_sale = keyed_sales.groupBy("sale_id", *keys).agg(F.sum("quantity").alias("_qty"))
    links = claim_links(tables.claims)
    if tables.by_sale_id().gathered:
        # A sale with several claims is on as many rows. The first stands for its exposure.
        first = F.row_number().over(Window.partitionBy("sale_id").orderBy("claim_id")) == 1
        joined = per_sale.join(links.withColumn("_first", first), "sale_id", "left")
        counts = [
            F.count_if(F.col("sale_id").isNotNull() & F.coalesce("_first", F.lit(True))).alias(exposure_col),
            F.count_distinct("claim_id").alias(claims_col),
        ]
        if units:
            counts.append(F.sum(F.col("_qty") * F.coalesce("claim_rows", F.lit(1))).alias(units_col))
        return joined.groupBy(*keys).agg(*counts)

    aggs = [F.count_if(F.col("sale_id").isNotNull()).alias(exposure_col)]
    if units:
        aggs.append(F.sum("_qty").alias("_base_units"))
    exposure = per_sale.groupBy(*keys).agg(*aggs)

    claim_aggs = [F.count_distinct("claim_id").alias(claims_col)]
    if units:
        corrections = claim_rows_per_sale(links).select(
            "sale_id", F.lit(None).cast("string").alias("claim_id"), F.lit(-1).cast("bigint").alias("claim_rows")
        )
        links = links.unionByName(corrections)
        claim_aggs.append(F.sum(F.col("_qty") * F.col("claim_rows")).alias("_extra_units"))
    claimed = null_safe_join(links, per_sale, ["sale_id"])
    counts = claimed.groupBy(*keys).agg(*claim_aggs)

    out = null_safe_join(exposure, counts, keys, "left")
    out = out.withColumn(claims_col, F.coalesce(F.col(claims_col), F.lit(0)).cast("bigint"))
    if units:
        total = F.col("_base_units") + F.coalesce(F.col("_extra_units"), F.lit(0))
        out = out.withColumn(units_col, total).drop("_base_units", "_extra_units")
    return out


def portfolio(tables: RetailTables) -> DataFrame:
    """The portfolio benchmark over all sales rows, matched to dimensions or not.

    One row: `base_exposure` (distinct sale ids) and `base_claims` (distinct
    claim ids whose sale_id equals some sale's).
    """
    return segment_exposure(
        tables.by_sale_id().sales.select("sale_id", "quantity"),
        tables,
        [],
        exposure_col="base_exposure",
        claims_col="base_claims",
    )


def with_benchmark(segments: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Attach the one-row benchmark to every segment row (a broadcast one-row join)."""
    return segments.crossJoin(F.broadcast(benchmark.select("base_exposure", "base_claims")))


def rate_columns(
    exposure: str = "sales_exposure",
    claims: str = "total_claims",
    rate: str = "claim_rate_pct",
    diff: str | None = "difference_from_portfolio_pct_points",
) -> list[Column]:
    """Rounded claim rate, and optionally its rounded difference from the benchmark."""
    cols = [pct(F.col(claims), F.col(exposure)).alias(rate)]
    if diff:
        cols.append(
            rate_minus_benchmark(F.col(claims), F.col(exposure), F.col("base_claims"), F.col("base_exposure")).alias(
                diff
            )
        )
    return cols


def sales_with_products(tables: RetailTables, columns: Sequence[str] = ()) -> DataFrame:
    """Sales rows inner-joined to products on product_id (unmatched sales drop)."""
    product_cols = ["product_id", *[c for c in columns if c != "product_id"]]
    return tables.sales.join(tables.dim("products").select(*product_cols), "product_id")


def sales_with_categories(tables: RetailTables, product_columns: Sequence[str] = ()) -> DataFrame:
    """Sales joined to products and categories (inner, exact ids)."""
    cols = ["category_id", *[c for c in product_columns if c != "category_id"]]
    return sales_with_products(tables, cols).join(tables.dim("categories"), "category_id")


def sales_with_stores(sales: DataFrame, tables: RetailTables) -> DataFrame:
    """Sales joined to stores on store_id (inner, exact ids)."""
    return sales.join(tables.dim("stores"), "store_id")


def projected_distinct_counts(
    pairs: DataFrame, entity: str, dims: Sequence[str], projections: Sequence[tuple[str, Sequence[str]]], count_col: str
) -> DataFrame:
    """Distinct entities per projected cell, for several projections at once.

    `pairs` has one row for each entity (a sale or a claim) and cell (values of
    `dims`) it belongs to. They are gathered into one row per entity, which
    stays bounded by the number of cells. For each projection (a label and the
    dims it keeps), the entity's cells are projected and de-duplicated inside
    that row, so an entity counts once per projected value; rows are then
    counted per (label, projected value) with map-side combine. A null entity
    gives its cells a row but isn't counted. Output: `level`, the dims (null
    outside the projection) and `count_col`.
    """
    cells = pairs.groupBy(entity).agg(F.collect_set(F.struct(*dims)).alias("cells"))

    def projector(label: str, kept: Sequence[str]):
        def project(c: Column) -> Column:
            return F.struct(
                F.lit(label).alias("level"),
                *[(c[d] if d in kept else F.lit(None).cast("string")).alias(d) for d in dims],
            )

        return project

    per_projection = [
        F.array_distinct(F.transform("cells", projector(label, kept))) for label, kept in projections
    ]
    exploded = cells.select(entity, F.explode(F.flatten(F.array(*per_projection))).alias("p")).select(entity, "p.*")
    return exploded.groupBy("level", *dims).agg(F.count(entity).alias(count_col))
