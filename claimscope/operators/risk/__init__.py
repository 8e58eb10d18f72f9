"""Exposure-based claim-risk analyses against the portfolio benchmark.

Sales are the exposure and claims the events. Each analysis counts distinct
sale ids and distinct linked claim ids per segment (see
`claimscope.operators.exposure`), rounds rates half away from zero from the
exact fraction, and compares them with the unrounded portfolio frequency P
over all sales. Dimension joins are inner joins on exact id text.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions import (
    PRICE_EDGES,
    RISK_BAND_LABELS,
    STAGE_LABELS,
    STAGE_MONTHS,
    band_order,
    growth_pct,
    pct,
    pct_units,
    price_band_sql,
    rate_minus_benchmark,
    round_half_up,
    rounded_ratio,
    stage_exact,
    stage_order,
)
from claimscope.operators.base import null_safe_join, reads_tables, sql_text
from claimscope.operators.exposure import (
    claim_links,
    portfolio,
    projected_distinct_counts,
    rate_columns,
    sales_with_categories,
    sales_with_products,
    sales_with_stores,
    segment_exposure,
    with_benchmark,
)
from claimscope.tables import RetailTables


def oracle(name: str) -> str:
    """DuckDB statement that states what query `name` of this module returns."""
    return sql_text(__name__, name)


def _benchmark(tables: RetailTables, benchmark: DataFrame | None) -> DataFrame:
    return benchmark if benchmark is not None else portfolio(tables)


@reads_tables
def risk_portfolio(tables: RetailTables, *, benchmark: DataFrame | None = None) -> DataFrame:
    """Portfolio exposure, linked claims and claim frequency P (to 2 and to 4 places)."""
    b = _benchmark(tables, benchmark)
    return b.select(
        F.col("base_exposure").alias("total_sales"),
        F.col("base_claims").alias("total_claims"),
        pct(F.col("base_claims"), F.col("base_exposure")).alias("overall_claim_rate_pct"),
        pct(F.col("base_claims"), F.col("base_exposure"), 4).alias("overall_claim_rate_decimals"),
    )


@reads_tables
def risk_by_category(tables: RetailTables, *, benchmark: DataFrame | None = None) -> DataFrame:
    """Claim frequency per category name (ids sharing a name merge) against the portfolio."""
    keyed = sales_with_categories(tables.by_sale_id()).select("sale_id", "quantity", "category_name")
    seg = segment_exposure(keyed, tables, ["category_name"])
    out = with_benchmark(seg, _benchmark(tables, benchmark)).select(
        "category_name", "sales_exposure", "total_claims", *rate_columns()
    )
    return out.orderBy(F.desc("claim_rate_pct"), F.asc_nulls_last("category_name"))


def _top(df: DataFrame, min_exposure: int, k: int, order) -> DataFrame:
    return df.where(F.col("sales_exposure") >= min_exposure).orderBy(*order).limit(k)


@reads_tables
def risk_top_products(
    tables: RetailTables, *, min_exposure: int = 100, k: int = 10, benchmark: DataFrame | None = None
) -> DataFrame:
    """The k products with a category and enough exposure that claim most often."""
    keyed = sales_with_categories(tables.by_sale_id(), ["product_name"]).select(
        "sale_id", "quantity", "product_id", "product_name", "category_name"
    )
    seg = segment_exposure(keyed, tables, ["product_id", "product_name", "category_name"], units=True)
    scored = with_benchmark(seg, _benchmark(tables, benchmark)).select(
        "product_id",
        "product_name",
        "category_name",
        "sales_exposure",
        "total_units_sold",
        "total_claims",
        *rate_columns(),
    )
    return _top(scored, min_exposure, k, [F.desc("claim_rate_pct"), F.desc("sales_exposure"), F.asc("product_id")])


@reads_tables
def risk_top_stores(
    tables: RetailTables, *, min_exposure: int = 100, k: int = 10, benchmark: DataFrame | None = None
) -> DataFrame:
    """The k stores with enough exposure that claim most often (stores grouped by id)."""
    keyed = sales_with_stores(tables.by_sale_id().sales, tables).select("sale_id", "quantity", "store_id", "store_name", "country")
    seg = segment_exposure(keyed, tables, ["store_id", "store_name", "country"])
    scored = with_benchmark(seg, _benchmark(tables, benchmark)).select(
        "store_id", "store_name", "country", "sales_exposure", "total_claims", *rate_columns()
    )
    return _top(scored, min_exposure, k, [F.desc("claim_rate_pct"), F.desc("sales_exposure"), F.asc("store_id")])


@reads_tables
def risk_by_country(tables: RetailTables, *, benchmark: DataFrame | None = None) -> DataFrame:
    """Claim frequency and fanned-out units per country value as stored."""
    keyed = sales_with_stores(tables.by_sale_id().sales, tables).select("sale_id", "quantity", "country")
    seg = segment_exposure(keyed, tables, ["country"], units=True)
    out = with_benchmark(seg, _benchmark(tables, benchmark)).select(
        "country", "sales_exposure", "total_units_sold", "total_claims", *rate_columns()
    )
    return out.orderBy(F.desc("claim_rate_pct"), F.asc_nulls_last("country"))


@reads_tables
def risk_by_price_segment(
    tables: RetailTables, *, edges: Sequence[float] = PRICE_EDGES, labels: Sequence[str] = RISK_BAND_LABELS
) -> DataFrame:
    """Exposure, units, claims and frequency per list-price band of sold products."""
    keyed = sales_with_products(tables.by_sale_id(), ["price"]).select(
        "sale_id", "quantity", price_band_sql(F.col("price"), labels, edges).alias("price_segment")
    )
    seg = segment_exposure(
        keyed, tables, ["price_segment"], units=True, exposure_col="total_sales", claims_col="total_claims"
    )
    out = seg.select(
        "price_segment",
        "total_sales",
        "total_units_sold",
        "total_claims",
        pct(F.col("total_claims"), F.col("total_sales")).alias("claim_rate_pct"),
    )
    return out.orderBy(band_order(F.col("price_segment"), labels))


@reads_tables
def risk_by_lifecycle(
    tables: RetailTables, *, months: Sequence[int] = STAGE_MONTHS, labels: Sequence[str] = STAGE_LABELS
) -> DataFrame:
    """Claim frequency per exact lifecycle stage (sales on or after launch)."""
    stage = stage_exact(F.col("sale_date"), F.col("launch_date"), months, labels)
    keyed = (
        sales_with_products(tables.by_sale_id(), ["launch_date"])
        .select("sale_id", "quantity", stage.alias("lifecycle_stage"))
        .where(F.col("lifecycle_stage").isNotNull())
    )
    seg = segment_exposure(keyed, tables, ["lifecycle_stage"])
    out = seg.select(
        "lifecycle_stage", "sales_exposure", "total_claims", *rate_columns(diff=None)
    )
    return out.orderBy(stage_order(F.col("lifecycle_stage"), labels))


def _period_trend(tables: RetailTables, period, name: str) -> DataFrame:
    keyed = tables.by_sale_id().sales.select("sale_id", "quantity", period.alias(name))
    return segment_exposure(keyed, tables, [name])


@reads_tables
def risk_monthly_trend(tables: RetailTables) -> DataFrame:
    """Claim frequency per month of sale and the change of the rounded rate from the previous month."""
    seg = _period_trend(tables, F.trunc("sale_date", "month"), "month_start")
    rate_units = pct_units(F.col("total_claims"), F.col("sales_exposure"))
    w = Window.orderBy(F.asc_nulls_last("month_start"))
    with_prev = seg.withColumn("_q", rate_units).withColumn("_prev", F.lag("_q").over(w))
    out = with_prev.select(
        "month_start",
        "sales_exposure",
        "total_claims",
        *rate_columns(diff=None),
        growth_pct(F.col("_q"), F.col("_prev")).alias("mom_change_pct"),
    )
    return out.orderBy(F.asc_nulls_last("month_start"))


@reads_tables
def risk_yearly_trend(tables: RetailTables) -> DataFrame:
    """Claim frequency per year of sale (claims belong to the year of their sale)."""
    seg = _period_trend(tables, F.year("sale_date"), "sale_year")
    out = seg.select("sale_year", "sales_exposure", "total_claims", *rate_columns(diff=None))
    return out.orderBy(F.asc_nulls_last("sale_year"))


@reads_tables
def risk_composite_score(
    tables: RetailTables, *, min_exposure: int = 100, k: int = 10, benchmark: DataFrame | None = None
) -> DataFrame:
    """Top k products by excess claim frequency weighted by the square root of exposure."""
    keyed = sales_with_products(tables.by_sale_id(), ["product_name"]).select("sale_id", "quantity", "product_id", "product_name")
    seg = segment_exposure(keyed, tables, ["product_id", "product_name"])
    b = with_benchmark(seg, _benchmark(tables, benchmark))
    excess = F.col("total_claims").cast("double") * 100.0 / F.col("sales_exposure").cast("double") - F.col(
        "base_claims"
    ).cast("double") * 100.0 / F.col("base_exposure").cast("double")
    scored = b.select(
        "product_id",
        "product_name",
        "sales_exposure",
        "total_claims",
        *rate_columns(),
        round_half_up(excess * F.sqrt(F.col("sales_exposure").cast("double")), 2).alias("composite_risk_score"),
    )
    return _top(scored, min_exposure, k, [F.desc("composite_risk_score"), F.desc("sales_exposure"), F.asc("product_id")])


@reads_tables
def risk_stress_wide(
    tables: RetailTables, *, growth: Sequence[int] = (10, 20, 30), benchmark: DataFrame | None = None
) -> DataFrame:
    """Portfolio claims and rates if claims grew by each percentage, in one row."""
    b = _benchmark(tables, benchmark)
    cols = [F.col("base_exposure").alias("total_sales"), F.col("base_claims").alias("total_claims")]
    factors = {g: Fraction(str(g)) / 100 + 1 for g in growth}
    for g, f in factors.items():
        grown = F.col("base_claims") * F.lit(f.numerator)
        cols.append(rounded_ratio(grown, F.lit(f.denominator), 0).cast("bigint").alias(f"claims_under_{g}pct_growth"))
    for g, f in factors.items():
        grown = F.col("base_claims") * F.lit(f.numerator * 100)
        cols.append(
            rounded_ratio(grown, F.col("base_exposure") * F.lit(f.denominator)).alias(f"claim_rate_{g}pct_growth")
        )
    return b.select(*cols)


@reads_tables
def category_country_risk_matrix(tables: RetailTables, *, benchmark: DataFrame | None = None) -> DataFrame:
    """Claim frequency for every (category name, country) pair with sales, against the portfolio."""
    keyed = sales_with_stores(sales_with_categories(tables.by_sale_id()), tables).select(
        "sale_id", "quantity", "category_name", "country"
    )
    seg = segment_exposure(keyed, tables, ["category_name", "country"])
    out = with_benchmark(seg, _benchmark(tables, benchmark)).select(
        "category_name", "country", "sales_exposure", "total_claims", *rate_columns()
    )
    return out.orderBy(F.asc_nulls_last("category_name"), F.asc_nulls_last("country"))


CUBE_DIMENSIONS = ("category_name", "country", "price_segment")


@reads_tables
def segment_risk_cube(tables: RetailTables, *, edges: Sequence[float] = PRICE_EDGES) -> DataFrame:
    """Claim frequency for every combination of category, country and price band, with all subtotals.

    Exposure is not additive across subtotals (a sale id may sit in several
    cells), so each of the eight grouping sets counts distinct ids itself.
    Rather than expanding every sale into eight rows and shuffling them (what
    `cube` with distinct counts plans), sales are reduced once to distinct
    pairs of sale id and cell (repeated rows collapse on the map side), the
    eight projections are de-duplicated in one row per sale id, and only
    per-cell counts are shuffled. Claims are joined to the pairs, so that a
    sale id with many claims can be split over tasks, and then treated the same
    way per claim id.
    """
    dims = list(CUBE_DIMENSIONS)
    band = price_band_sql(F.col("price"), RISK_BAND_LABELS, edges)
    keyed = sales_with_stores(sales_with_categories(tables.by_sale_id(), ["price"]), tables).select(
        "sale_id", "category_name", "country", band.alias("price_segment")
    )
    sale_cells = keyed.distinct()
    projections = [
        (",".join(d for i, d in enumerate(dims) if mask & (1 << (len(dims) - 1 - i))),
         [d for i, d in enumerate(dims) if mask & (1 << (len(dims) - 1 - i))])
        for mask in range(2 ** len(dims))
    ]
    exposure = projected_distinct_counts(sale_cells, "sale_id", dims, projections, "sales_exposure")
    links = claim_links(tables.claims).where(F.col("claim_id").isNotNull()).select("sale_id", "claim_id")
    # Null-safe, so that no inferred filter on sale_id keeps the two uses of the pairs from sharing their shuffle.
    claim_cells = null_safe_join(links, sale_cells, ["sale_id"]).select("claim_id", *dims).distinct()
    claims = projected_distinct_counts(claim_cells, "claim_id", dims, projections, "total_claims")
    cube = null_safe_join(exposure, claims, ["level", *dims], "left")
    total_claims = F.coalesce(F.col("total_claims"), F.lit(0)).cast("bigint")
    out = cube.select(
        "level",
        *dims,
        "sales_exposure",
        total_claims.alias("total_claims"),
        pct(total_claims, F.col("sales_exposure")).alias("claim_rate_pct"),
    )
    return out.orderBy("level", *[F.asc_nulls_last(d) for d in dims])


@reads_tables
def approx_distinct_sales_by_store(tables: RetailTables, *, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct sale ids per store id as stored, for monitoring at scale.

    HyperLogLog++ sketches are built per partition and merged by register
    maxima, so the estimate does not depend on how rows are partitioned and
    only fixed-size sketches are shuffled. A relative standard deviation of
    1% keeps estimates well within a few percent of the exact count.
    """
    out = tables.sales.groupBy("store_id").agg(
        F.approx_count_distinct("sale_id", relative_sd).cast("double").alias("approx_sales_exposure")
    )
    return out.orderBy(F.asc_nulls_last("store_id"))


@reads_tables
def store_claim_rate_trend(tables: RetailTables) -> DataFrame:
    """Claim frequency per store and year of sale, against that year's portfolio and the store's previous year.

    Stores are grouped by id (sales joined to stores on exact ids) and claims
    belong to the year of their sale. `difference_from_year_pct_points` is the
    store's rate minus the rate of all sales of the same year;
    `change_from_previous_year_pct_points` is its rate minus its own rate in
    the previous year in which it sold (null in its first year and for sales
    without a date). Both are rounded once from exact fractions, so a store
    whose claim experience worsens shows positive changes.
    """
    keyed = sales_with_stores(tables.by_sale_id().sales, tables).select(
        "sale_id", "quantity", "store_id", "store_name", "country", F.year("sale_date").alias("sale_year")
    )
    store_keys = ["store_id", "store_name", "country"]
    seg = segment_exposure(keyed, tables, [*store_keys, "sale_year"])
    # One row per calendar year in the data: bounded by the calendar, so it is broadcast.
    years = _period_trend(tables, F.year("sale_date"), "sale_year").select(
        "sale_year", F.col("sales_exposure").alias("base_exposure"), F.col("total_claims").alias("base_claims")
    )
    scored = null_safe_join(seg, F.broadcast(years), ["sale_year"], "left")
    # Per-store windows see one row per year, never sales rows.
    w = Window.partitionBy(*store_keys).orderBy(F.asc_nulls_last("sale_year"))
    scored = scored.withColumns(
        {"_prev_exposure": F.lag("sales_exposure").over(w), "_prev_claims": F.lag("total_claims").over(w)}
    )
    change = rate_minus_benchmark(
        F.col("total_claims"), F.col("sales_exposure"), F.col("_prev_claims"), F.col("_prev_exposure")
    )
    out = scored.select(
        *store_keys,
        "sale_year",
        "sales_exposure",
        "total_claims",
        pct(F.col("total_claims"), F.col("sales_exposure")).alias("claim_rate_pct"),
        pct(F.col("base_claims"), F.col("base_exposure")).alias("year_claim_rate_pct"),
        rate_minus_benchmark(
            F.col("total_claims"), F.col("sales_exposure"), F.col("base_claims"), F.col("base_exposure")
        ).alias("difference_from_year_pct_points"),
        F.when(F.col("sale_year").isNotNull(), change).alias("change_from_previous_year_pct_points"),
    )
    return out.orderBy(*[F.asc_nulls_last(c) for c in [*store_keys, "sale_year"]])
