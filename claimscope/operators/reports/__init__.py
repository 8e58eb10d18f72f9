"""The risk report set, built on one joined sale-claim table.

`sale_claim_features` left-joins every sales row to its store, product,
category and every claim row with its sale_id, and derives the claim flag,
delay, calendar, price band and calendar-month lifecycle stage. The reports
aggregate that table with unrounded doubles:

* exposure is distinct sale ids of a group's rows,
* claims are the group's rows that carry a claim (rows, not distinct ids),
* the portfolio rate Pw is claims over all joined rows.

A report by a column of the sale, store, product or category needs no joined
table: a sale with n claim rows stands for n joined rows. `group_totals` sums
the sales to one row per sale id and group, joins one row per sale id with its
number of claims, and sums again. That reads the sales once, and neither side
of the join gathers a sale's rows.

Repair status and claim date work alike, with the claims summed per sale id and
value. Reports on other columns of the claims use the joined table in a compact,
weighted form: exact repeated sales rows and claim rows are first collapsed with a row
count (on the map side, before any shuffle), the collapsed sides are joined on
sale_id, and each joined row carries `_w = sale rows × claim rows`. Every
report also takes such a table as `wide`, so that a job can store it once and
make all reports from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions import (
    RISK_BAND_LABELS,
    STAGE_LABELS,
    months_since_launch,
    price_band_report,
    round_half_even,
    stage_calendar,
    stage_order,
)
from claimscope.operators.base import left_join_splittable, reads_tables, sql_text
from claimscope.tables import RetailTables

FEATURE_COLUMNS = (
    "sale_id",
    "sale_date",
    "store_id",
    "product_id",
    "quantity",
    "store_name",
    "city",
    "country",
    "product_name",
    "category_id",
    "launch_date",
    "price",
    "category_name",
    "claim_id",
    "claim_date",
    "repair_status",
    "has_claim",
    "days_to_claim",
    "sale_year",
    "sale_month",
    "launch_months_ago",
    "price_segment",
    "lifecycle_stage",
)

# Columns the report set can be grouped by, in the order of the combined dashboard.
DASHBOARD_DIMENSIONS = ("category_name", "product_name", "store_name", "country", "price_segment", "repair_status")

WEIGHT = "_w"

# The sale id of rows whose id may be on several rows, else null. Sale ids on one row need no distinct count.
REPEATED = "_repeated"

# Columns of the joined table that come from a claim.
CLAIM_COLUMNS = ("claim_id", "claim_date", "repair_status", "has_claim", "days_to_claim")

# Those of them with few values for one sale id, so that its claims can be summed per value before the join.
SUMMED_CLAIM_COLUMNS = ("claim_date", "repair_status")


def oracle(name: str) -> str:
    """DuckDB statement that states what query `name` of this module returns."""
    return sql_text(__name__, name)


def _sale_features() -> dict[str, Column]:
    """Columns derived from a sales row and its product."""
    months_ago = months_since_launch(F.col("sale_date"), F.col("launch_date"))
    return {
        "sale_year": F.year("sale_date"),
        "sale_month": F.date_format("sale_date", "yyyy-MM"),
        "launch_months_ago": months_ago,
        "price_segment": price_band_report(F.col("price")),
        "lifecycle_stage": stage_calendar(months_ago),
    }


def _described(sales: DataFrame, tables: RetailTables) -> DataFrame:
    """Rows with a store_id and a product_id, joined to their store, product and category."""
    return (
        sales.join(tables.dim("stores"), "store_id", "left")
        .join(tables.dim("products"), "product_id", "left")
        .join(tables.dim("categories"), "category_id", "left")
    )


def _features(sales: DataFrame, claims: DataFrame, tables: RetailTables) -> DataFrame:
    # Described after the join by sale id, so that only the sales' own columns are shuffled.
    joined = _described(left_join_splittable(sales, claims, "sale_id"), tables)
    return joined.withColumns(
        {
            "has_claim": F.col("claim_id").isNotNull().cast("int"),
            "days_to_claim": F.datediff("claim_date", "sale_date"),
            **_sale_features(),
        }
    )


@reads_tables
def sale_claim_features(tables: RetailTables) -> DataFrame:
    """Every sales row with its store, product, category and claims, plus derived features.

    An unclaimed sales row appears once; a claimed one once per claim row.
    Null keys never match.
    """
    return _features(tables.sales, tables.claims, tables).select(*FEATURE_COLUMNS)


def weighted_features(tables: RetailTables, *, mark_repeated: bool = False) -> DataFrame:
    """`sale_claim_features` with repeated rows collapsed; `_w` is how many full rows each row stands for.

    With `mark_repeated`, `_repeated` is the sale id of all rows whose id may be
    on several rows: claimed sales and ids with different sales rows. Reports on
    such a table need a distinct count for these only.
    """
    sales = tables.sales.groupBy(*tables.sales.columns).agg(F.count(F.lit(1)).alias("_ns"))
    claims = tables.claims.groupBy(*tables.claims.columns).agg(F.count(F.lit(1)).alias("_nc"))
    if mark_repeated:
        sales = sales.withColumn("_different", F.count(F.lit(1)).over(Window.partitionBy("sale_id")))
    wide = _features(sales, claims, tables)
    columns = [*FEATURE_COLUMNS, (F.col("_ns") * F.coalesce(F.col("_nc"), F.lit(1))).alias(WEIGHT)]
    if mark_repeated:
        several = (F.col("_different") > 1) | F.col("_nc").isNotNull()
        columns.append(F.when(several, F.col("sale_id")).alias(REPEATED))
    return wide.select(*columns)


def _as_weighted(wide: DataFrame) -> DataFrame:
    return wide if WEIGHT in wide.columns else wide.withColumn(WEIGHT, F.lit(1).cast("bigint"))


def _rows() -> Column:
    return F.sum(F.col(WEIGHT))


def _exposure(wide: DataFrame) -> Column:
    """Distinct sale ids of a joined table's rows."""
    if REPEATED not in wide.columns:
        return F.count_distinct("sale_id")
    return F.count(F.when(F.col(REPEATED).isNull(), F.col("sale_id"))) + F.count_distinct(REPEATED)


def _claims() -> Column:
    return F.sum(F.col("has_claim") * F.col(WEIGHT))


def _units() -> Column:
    return F.coalesce(F.sum(F.col("quantity").cast("long") * F.col(WEIGHT)), F.lit(0)).cast("bigint")


def _rate(claims: Column, exposure: Column) -> Column:
    return claims.cast("double") / F.nullif(exposure, F.lit(0)).cast("double") * 100.0


def portfolio_rate(wide: DataFrame) -> DataFrame:
    """One row: `pw`, the percentage of joined rows that carry a claim."""
    return _as_weighted(wide).agg(_rate(_claims(), _rows()).alias("pw"))


def _sales_with(tables: RetailTables, column: str) -> DataFrame:
    """Every sales row with `column`, joined to no more dimension tables than that column needs."""
    sales, stores, products, categories = tables.sales, *map(tables.dim, ("stores", "products", "categories"))
    if column in sales.columns or column in ("sale_year", "sale_month"):
        found = sales
    elif column in stores.columns:
        found = sales.join(stores, "store_id", "left")
    else:
        found = sales.join(products, "product_id", "left")
        if column not in products.columns and column in categories.columns:
            found = found.join(categories, "category_id", "left")
    return found.withColumn(column, _sale_features().get(column, F.col(column)))


def group_totals(source: RetailTables | DataFrame, group_col: str | None = None) -> DataFrame:
    """`sales_exposure`, `claims`, `units_sold` and joined `rows` per value of `group_col`, or over all rows.

    `source` is the retail tables, or a joined table. Null values form their own
    group. A null sale id adds rows and units but no exposure.
    """
    keys = [group_col] if group_col else []
    of_claims = group_col in SUMMED_CLAIM_COLUMNS
    if not isinstance(source, DataFrame) and group_col in CLAIM_COLUMNS and not of_claims:
        source = weighted_features(source)
    if isinstance(source, DataFrame):
        return _as_weighted(source).groupBy(*keys).agg(
            _exposure(source).alias("sales_exposure"),
            F.coalesce(_claims(), F.lit(0)).cast("bigint").alias("claims"),
            _units().alias("units_sold"),
            F.coalesce(_rows(), F.lit(0)).alias("rows"),
        )
    sales = _sales_with(source, group_col) if group_col and not of_claims else source.sales
    # A grouping by sale_id itself must not name that column twice.
    sale_keys, claim_keys = ([], keys) if of_claims else (keys, [])
    per_sale = sales.groupBy(*dict.fromkeys(["sale_id", *sale_keys])).agg(
        F.count(F.lit(1)).alias("_sales"), F.sum(F.col("quantity").cast("long")).alias("_units")
    )
    per_claimed = source.claims.groupBy("sale_id", *claim_keys).agg(
        F.count(F.lit(1)).alias("_claim_rows"), F.count("claim_id").alias("_claims")
    )
    joined = per_sale.join(per_claimed, "sale_id", "left")
    times = F.coalesce("_claim_rows", F.lit(1))
    return joined.groupBy(*keys).agg(
        F.count("sale_id").alias("sales_exposure"),
        F.coalesce(F.sum(F.col("_sales") * F.coalesce("_claims", F.lit(0))), F.lit(0)).alias("claims"),
        F.coalesce(F.sum(F.col("_units") * times), F.lit(0)).alias("units_sold"),
        F.coalesce(F.sum(F.col("_sales") * times), F.lit(0)).alias("rows"),
    )


def group_risk(
    source: RetailTables | DataFrame, group_col: str, *, min_exposure: int = 100, units: bool = True
) -> DataFrame:
    """Exposure, claims, units and unrounded claim frequency per value of `group_col`, and the portfolio rate `pw`.

    The portfolio rate sums the groups, one row per value, so the sales aren't read again for it.
    """
    everything = Window.partitionBy()
    pw = _rate(F.sum("claims").over(everything), F.sum("rows").over(everything))
    out = group_totals(source, group_col).withColumn("pw", pw).where(F.col("sales_exposure") >= min_exposure)
    cols = [group_col, "sales_exposure", "claims", *(["units_sold"] if units else [])]
    return out.select(*cols, _rate(F.col("claims"), F.col("sales_exposure")).alias("claim_rate_pct"), "pw")


def score(table: DataFrame, group_col: str) -> DataFrame:
    """Replace `pw` by the difference from it, the relative risk index and the grouping column's name."""
    diff = F.col("claim_rate_pct") - F.col("pw")
    return table.withColumns(
        {
            "difference_from_portfolio_pct_points": diff,
            "relative_risk_index": diff * F.sqrt(F.col("sales_exposure").cast("double")),
            "group_type": F.lit(group_col),
        }
    ).drop("pw")


def _by_index(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("relative_risk_index"), F.desc("sales_exposure"), F.asc_nulls_last(key))


@reads_tables
def segment_risk_table(tables: RetailTables, *, group_col: str = "repair_status", min_exposure: int = 100) -> DataFrame:
    """Exposure, claims, units and unrounded claim frequency for any column of the joined table."""
    out = group_risk(tables, group_col, min_exposure=min_exposure)
    return out.select(group_col, "sales_exposure", "claims", "units_sold", "claim_rate_pct").orderBy(
        F.desc("claim_rate_pct"), F.desc("sales_exposure"), F.asc_nulls_last(group_col)
    )


def scored_report(
    source: RetailTables | DataFrame, group_col: str, *, min_exposure: int = 100, units: bool = True
) -> DataFrame:
    """`group_risk` scored against the portfolio rate of the same joined rows."""
    return _by_index(score(group_risk(source, group_col, min_exposure=min_exposure, units=units), group_col), group_col)


@reads_tables
def score_against_portfolio(tables: RetailTables, *, group_col: str = "city", min_exposure: int = 100) -> DataFrame:
    """Segment risk for `group_col` with its difference from Pw and relative risk index."""
    return scored_report(tables, group_col, min_exposure=min_exposure)


@reads_tables
def report_portfolio(tables: RetailTables, *, wide: DataFrame | None = None) -> DataFrame:
    """Distinct sales, claim rows and the claim rate over joined rows."""
    return group_totals(tables if wide is None else wide).select(
        F.col("sales_exposure").alias("total_sales"),
        F.col("claims").alias("total_claims"),
        _rate(F.col("claims"), F.col("rows")).alias("overall_claim_rate_pct"),
    )


@reads_tables
def report_category_risk(tables: RetailTables, *, wide: DataFrame | None = None) -> DataFrame:
    """Category-name risk scored against the portfolio (exposure ≥ 100)."""
    return scored_report(tables if wide is None else wide, "category_name")


@reads_tables
def report_product_risk(tables: RetailTables, *, wide: DataFrame | None = None) -> DataFrame:
    """Product-name risk (namesakes merged) scored against the portfolio (exposure ≥ 100)."""
    return scored_report(tables if wide is None else wide, "product_name")


@reads_tables
def report_store_risk(tables: RetailTables, *, wide: DataFrame | None = None) -> DataFrame:
    """Store-name risk (namesakes merged) scored against the portfolio (exposure ≥ 100)."""
    return scored_report(tables if wide is None else wide, "store_name")


@reads_tables
def report_country_risk(tables: RetailTables, *, wide: DataFrame | None = None) -> DataFrame:
    """Country risk scored against the portfolio (exposure ≥ 100)."""
    return scored_report(tables if wide is None else wide, "country")


@reads_tables
def report_price_risk(tables: RetailTables, *, wide: DataFrame | None = None) -> DataFrame:
    """Price-band risk scored against the portfolio, with no threshold and no units."""
    return scored_report(tables if wide is None else wide, "price_segment", min_exposure=0, units=False)


@reads_tables
def report_lifecycle_risk(
    tables: RetailTables, *, wide: DataFrame | None = None, labels: Sequence[str] = STAGE_LABELS
) -> DataFrame:
    """Unrounded claim frequency per calendar-month lifecycle stage."""
    out = group_risk(tables if wide is None else wide, "lifecycle_stage", min_exposure=0, units=False)
    out = out.where(F.col("lifecycle_stage").isNotNull())
    return out.select("lifecycle_stage", "sales_exposure", "claims", "claim_rate_pct").orderBy(
        stage_order(F.col("lifecycle_stage"), labels)
    )


@reads_tables
def report_monthly_trend(tables: RetailTables, *, wide: DataFrame | None = None) -> DataFrame:
    """Unrounded claim frequency per month of sale, the previous month's rate and the relative change."""
    monthly = group_risk(tables if wide is None else wide, "sale_month", min_exposure=0, units=False)
    prev = F.lag("claim_rate_pct").over(Window.orderBy(F.asc_nulls_last("sale_month")))
    out = monthly.withColumn("prev_claim_rate_pct", prev).withColumn(
        "month_over_month_change_pct",
        (F.col("claim_rate_pct") - F.col("prev_claim_rate_pct"))
        / F.nullif(F.col("prev_claim_rate_pct"), F.lit(0.0))
        * 100.0,
    )
    return out.select(
        "sale_month",
        "sales_exposure",
        "claims",
        "claim_rate_pct",
        "prev_claim_rate_pct",
        "month_over_month_change_pct",
    ).orderBy(F.asc_nulls_last("sale_month"))


@reads_tables
def report_top_risk_scores(tables: RetailTables, *, wide: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The k product names with the highest relative risk index."""
    top = report_product_risk(tables, wide=wide).limit(k)
    return top.select(
        "product_name",
        "sales_exposure",
        "claims",
        "claim_rate_pct",
        "difference_from_portfolio_pct_points",
        "relative_risk_index",
    )


@reads_tables
def report_stress_long(
    tables: RetailTables, *, wide: DataFrame | None = None, growth: Sequence[float] = (0.10, 0.20, 0.30)
) -> DataFrame:
    """One row per claim-growth scenario: grown claims, new claim rate and extra claims."""
    base = group_totals(tables if wide is None else wide).select(
        F.col("claims").cast("double").alias("base_claims"), F.col("sales_exposure").alias("base_exposure")
    )
    scenarios = F.explode(
        F.array(*[F.struct(F.lit(round(100 * g, 10)).alias("pct"), F.lit(1.0 + g).alias("factor")) for g in growth])
    ).alias("s")
    grown = base.select("*", scenarios).withColumn("x", F.col("base_claims") * F.col("s.factor"))
    return grown.select(
        F.col("s.pct").cast("double").alias("scenario_growth_pct"),
        round_half_even(F.col("x")).alias("adjusted_claims"),
        round_half_even(F.col("x") / F.nullif(F.col("base_exposure"), F.lit(0)).cast("double") * 100.0, 2).alias(
            "new_claim_rate_pct"
        ),
        round_half_even(F.col("x") - F.col("base_claims")).alias("incremental_claims"),
    ).orderBy("scenario_growth_pct")


def _combinations(tables: RetailTables, dims: Sequence[str]) -> DataFrame:
    """Sums of the joined rows per combination of `dims`, from one scan of the sales.

    `sales` counts the sale ids that are in one combination only. Rows of the
    others carry their id as `_repeated`.
    """
    described = {"price_segment", "repair_status", "store_id", "product_id"}.union(
        *(tables.table(name).columns for name in ("stores", "products", "categories"))
    )
    if not described.issuperset(dims):
        return _wide_combinations(weighted_features(tables), dims)
    of_sale = Window.partitionBy("sale_id")
    # Windows see a sale id's different stores and products, or repair statuses, never its single rows.
    sold = tables.sales.groupBy("sale_id", "store_id", "product_id").agg(
        F.count(F.lit(1)).alias("_sales"), F.sum(F.col("quantity").cast("long")).alias("_units")
    )
    filed = tables.claims.groupBy("sale_id", "repair_status").agg(
        F.count(F.lit(1)).alias("_claim_rows"), F.count("claim_id").alias("_claims")
    )
    joined = sold.withColumn("_places", F.count(F.lit(1)).over(of_sale)).join(
        filed.withColumn("_statuses", F.count(F.lit(1)).over(of_sale)), "sale_id", "left"
    )
    several = (F.col("_places") > 1) | (F.coalesce("_statuses", F.lit(1)) > 1)
    times = F.coalesce("_claim_rows", F.lit(1))
    totals = joined.groupBy("store_id", "product_id", "repair_status", F.when(several, F.col("sale_id")).alias(REPEATED)).agg(
        F.count(F.when(~several, F.col("sale_id"))).alias("sales"),
        F.sum(F.col("_sales") * F.coalesce("_claims", F.lit(0))).alias("claims"),
        F.sum(F.col("_units") * times).alias("units_sold"),
        F.sum(F.col("_sales") * times).alias("rows"),
    )
    return _described(totals, tables).withColumn("price_segment", price_band_report(F.col("price")))


def _wide_combinations(wide: DataFrame, dims: Sequence[str]) -> DataFrame:
    """`_combinations` of a joined table, where all rows carry their sale id."""
    return _as_weighted(wide).groupBy(*dims, F.col("sale_id").alias(REPEATED)).agg(
        F.lit(0).cast("bigint").alias("sales"), _claims().alias("claims"), _units().alias("units_sold"), _rows().alias("rows")
    )


@reads_tables
def segment_risk_all_dimensions(
    tables: RetailTables,
    *,
    dimensions: Sequence[str] = DASHBOARD_DIMENSIONS,
    min_exposure: int = 100,
    wide: DataFrame | None = None,
) -> DataFrame:
    """One long table of scored segment risk across several grouping columns, with one shared Pw.

    The joined rows are first summed per combination of the columns, so that
    only these sums are repeated for each column. Exposure is not additive for
    sale ids in several combinations: their ids are kept and counted per value.
    """
    dims = list(dimensions)
    totals = _combinations(tables, dims) if wide is None else _wide_combinations(wide, dims)
    cells = [F.struct(F.lit(d).alias("group_type"), F.col(d).cast("string").alias("group_value")) for d in dims]
    per_value = totals.select(REPEATED, "sales", "claims", "units_sold", "rows", F.explode(F.array(*cells)).alias("g"))
    per_value = per_value.groupBy(F.col("g.group_type").alias("group_type"), F.col("g.group_value").alias("group_value")).agg(
        (F.sum("sales") + F.count_distinct(REPEATED)).alias("sales_exposure"),
        F.sum("claims").cast("bigint").alias("claims"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.sum("rows").alias("rows"),
    )
    # Each column's values hold all joined rows between them.
    everything = Window.partitionBy("group_type")
    table = (
        per_value.withColumn("pw", _rate(F.sum("claims").over(everything), F.sum("rows").over(everything)))
        .where(F.col("sales_exposure") >= min_exposure)
        .withColumn("claim_rate_pct", _rate(F.col("claims"), F.col("sales_exposure")))
    )
    diff = F.col("claim_rate_pct") - F.col("pw")
    out = table.select(
        "group_type",
        "group_value",
        "sales_exposure",
        "claims",
        "units_sold",
        "claim_rate_pct",
        diff.alias("difference_from_portfolio_pct_points"),
        (diff * F.sqrt(F.col("sales_exposure").cast("double"))).alias("relative_risk_index"),
    )
    order = F.create_map(*[x for i, d in enumerate(dims) for x in (F.lit(d), F.lit(i))])
    return out.orderBy(order[F.col("group_type")], F.desc("relative_risk_index"), F.desc("sales_exposure"))


REPORT_FILES = (
    ("actuarial_summary", report_portfolio),
    ("risk_by_category", report_category_risk),
    ("top_risky_products", report_product_risk),
    ("risk_by_store", report_store_risk),
    ("risk_by_country", report_country_risk),
    ("risk_by_price_segment", report_price_risk),
    ("risk_by_lifecycle_stage", report_lifecycle_risk),
    ("monthly_claim_trends", report_monthly_trend),
    ("risk_score_summary", report_top_risk_scores),
    ("stress_test_results", report_stress_long),
)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
