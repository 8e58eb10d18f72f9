"""Statistical models of claim frequency built on the exposure tables.

* `claim_frequency_glm`: Poisson relativities per category and price band.
  With only categorical factors, the per-cell exposure and claim counts are
  sufficient statistics, so the model is fit by Spark ML's IRLS on the cell
  table with `log(exposure)` as offset; the cell table is bounded by the
  number of factor levels, not by the data.
* `credibility_product_rates`: Bühlmann-Straub credibility per product.
* `claim_propensity_model`: a distributed logistic regression of one-year
  claim odds, trained on earlier sales and scoring later ones.
* `monthly_claims_forecast`: claims filed per future month from the observed
  reporting-delay pattern applied to recorded and expected sales.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.functions import RISK_BAND_LABELS, pct, price_band_sql, rounded_ratio, stage_exact
from claimscope.operators.base import reads_tables, sql_text
from claimscope.operators.exposure import sales_with_categories, segment_exposure
from claimscope.tables import RetailTables


def oracle(name: str) -> str:
    """DuckDB statement that states what query `name` of this module returns."""
    return sql_text(__name__, name)


GLM_FACTORS = ("category_name", "price_segment")


def frequency_cells(tables: RetailTables, factors: Sequence[str] = GLM_FACTORS) -> DataFrame:
    """Units (distinct sale_id per factor cell) and their claims per cell of the factors.

    A unit's claims are the distinct claim ids that name its sale, so a claim id
    that names several sales counts for each.
    """
    band = price_band_sql(F.col("price"), RISK_BAND_LABELS)
    keyed = sales_with_categories(tables, ["price"]).select("sale_id", "quantity", "category_name", band.alias("price_segment"))
    units = keyed.where(F.col("sale_id").isNotNull()).select("sale_id", *factors).distinct()
    filed = tables.claims.select("sale_id", "claim_id").distinct().groupBy("sale_id").agg(F.count("claim_id").alias("n"))
    return (
        units.join(filed, "sale_id", "left")
        .groupBy(*factors)
        .agg(F.count("sale_id").alias("units"), F.coalesce(F.sum("n"), F.lit(0)).alias("claims"))
    )


def _glm_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("term", T.StringType()),
            T.StructField("level", T.StringType()),
            T.StructField("coefficient", T.DoubleType()),
            T.StructField("relativity", T.DoubleType()),
        ]
    )


@reads_tables
def claim_frequency_glm(
    tables: RetailTables, *, factors: Sequence[str] = GLM_FACTORS, tol: float = 1e-10, max_iter: int = 100
) -> DataFrame:
    """Poisson claim-frequency model: log E[claims] = intercept + Σ factor effects, one unit of exposure per unit.

    The base level of each factor is the one with most units (ties: smaller
    name), with coefficient 0. Levels whose units have no claims have no
    finite estimate: they get null coefficients and their units are left out.
    Output: one row per (term, level) with the coefficient and its relativity
    exp(coefficient).
    """
    spark = tables.spark
    cells = frequency_cells(tables, factors).cache()
    levels: dict[str, list[tuple[str, int, int]]] = {}
    for f in factors:
        rows = cells.groupBy(f).agg(F.sum("units").alias("u"), F.sum("claims").alias("c")).collect()
        levels[f] = sorted(((r[f], r["u"], r["c"]) for r in rows), key=lambda x: (-x[1], x[0] is None, x[0] or ""))
    # Levels without claims drop out of the fit; the base is the remaining level with most units.
    kept = {f: [lv for lv, _, c in levels[f] if c > 0] for f in factors}
    base = {f: (kept[f][0] if kept[f] else None) for f in factors}
    fit_rows = cells
    for f in factors:
        fit_rows = fit_rows.where(F.col(f).isin(kept[f]) if kept[f] else F.lit(False))
    dummies = [(f, lv) for f in factors for lv in kept[f] if lv != base[f]]
    design = fit_rows.select(
        F.col("claims").cast("double").alias("label"),
        F.log(F.col("units").cast("double")).alias("offset"),
        *[F.when(F.col(f) == lv, 1.0).otherwise(0.0).alias(f"x{i}") for i, (f, lv) in enumerate(dummies)],
    )
    coefficients: dict[tuple[str, str | None], float | None] = {}
    if design.limit(1).count() == 0:
        intercept = None
        coef_values: list[float] = []
    elif dummies:
        assembled = VectorAssembler(inputCols=[f"x{i}" for i in range(len(dummies))], outputCol="features").transform(
            design
        )
        model = GeneralizedLinearRegression(
            family="poisson", link="log", offsetCol="offset", maxIter=max_iter, tol=tol, regParam=0.0
        ).fit(assembled)
        intercept = float(model.intercept)
        coef_values = [float(v) for v in model.coefficients]
    else:
        total = design.agg(F.sum("label"), F.sum(F.exp("offset"))).first()
        intercept = math.log(total[0] / total[1])
        coef_values = []
    cells.unpersist()
    coefficients[("intercept", None)] = intercept
    for f in factors:
        for lv, _, c in levels[f]:
            coefficients[(f, lv)] = None if c == 0 else (0.0 if lv == base[f] else None)
    for (f, lv), v in zip(dummies, coef_values):
        coefficients[(f, lv)] = v
    out = [
        (term, level, coef, (math.exp(coef) if coef is not None else None))
        for (term, level), coef in coefficients.items()
    ]
    return spark.createDataFrame(out, _glm_schema())


@reads_tables
def credibility_product_rates(tables: RetailTables) -> DataFrame:
    """Bühlmann-Straub credibility-weighted claim frequency per product, blended with the portfolio rate."""
    products = tables.dim("products").select("product_id")
    per_product = segment_exposure(
        tables.by_sale_id().sales.join(products, "product_id").select("sale_id", "quantity", "product_id"),
        tables,
        ["product_id"],
    ).select(
        "product_id",
        "sales_exposure",
        "total_claims",
        (F.col("total_claims").cast("double") / F.col("sales_exposure").cast("double")).alias("r"),
    )
    totals = per_product.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("sales_exposure").cast("double").alias("e"),
        F.sum("total_claims").cast("double").alias("c"),
        F.sum(F.col("sales_exposure").cast("double") ** 2).alias("e2"),
    )
    with_m = per_product.crossJoin(F.broadcast(totals)).withColumn("m", F.col("c") / F.col("e"))
    spread = with_m.agg(F.sum(F.col("sales_exposure") * (F.col("r") - F.col("m")) ** 2).alias("ss"))
    params = totals.crossJoin(spread).select(
        "n",
        (F.col("c") / F.col("e")).alias("m"),
        F.when(
            F.col("n") >= 2,
            F.greatest(
                (F.col("ss") - (F.col("n") - 1) * (F.col("c") / F.col("e"))) / (F.col("e") - F.col("e2") / F.col("e")),
                F.lit(0.0),
            ),
        )
        .otherwise(F.lit(0.0))
        .alias("a"),
    )
    scored = per_product.crossJoin(F.broadcast(params)).withColumn(
        "z",
        F.when(F.col("a") > 0, F.col("sales_exposure") / (F.col("sales_exposure") + F.col("m") / F.col("a"))).otherwise(
            F.lit(0.0)
        ),
    )
    return scored.select(
        "product_id",
        "sales_exposure",
        "total_claims",
        (F.col("r") * 100.0).alias("raw_rate_pct"),
        F.col("z").alias("credibility"),
        ((F.col("z") * F.col("r") + (1.0 - F.col("z")) * F.col("m")) * 100.0).alias("credible_rate_pct"),
    ).orderBy("product_id")


PROPENSITY_CATEGORICAL = ("category_name", "country", "lifecycle_stage", "sale_month")


def propensity_features(tables: RetailTables, first_day: str, last_day: str) -> DataFrame:
    """One row per distinct sale_id dated in a period, with model features and the one-year claim label.

    Of several rows of a sale id in the period the earliest counts.
    """
    stores = tables.dim("stores").select("store_id", "country")
    products = tables.dim("products").select("product_id", "category_id", "price", "launch_date")
    categories = tables.dim("categories")
    rows = (
        tables.by_sale_id().sales.where(F.col("sale_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
        .join(stores, "store_id", "left")
        .join(products, "product_id", "left")
        .join(categories, "category_id", "left")
    )
    one_per_sale = rows.groupBy("sale_id").agg(
        F.min_by(
            F.struct("sale_date", "quantity", "category_name", "country", "price", "launch_date"),
            F.struct("sale_date", "store_id", "product_id", "quantity"),
        ).alias("s")
    )
    # Distinct claim days per sale: bounded by the date range however many claims a sale has.
    claims = (
        tables.claims.where(F.col("sale_id").isNotNull() & F.col("claim_date").isNotNull())
        .select("sale_id", "claim_date")
        .distinct()
    )
    flagged = (
        one_per_sale.select("sale_id", "s.*")
        .join(claims, "sale_id", "left")
        .groupBy("sale_id", "sale_date", "quantity", "category_name", "country", "price", "launch_date")
        .agg(
            F.max(
                F.when(F.datediff("claim_date", "sale_date").between(0, 365), F.lit(1)).otherwise(F.lit(0))
            ).alias("label")
        )
    )
    return flagged.select(
        "sale_id",
        "sale_date",
        F.col("label").cast("double").alias("label"),
        F.coalesce(F.col("category_name"), F.lit("(none)")).alias("category_name"),
        F.coalesce(F.col("country"), F.lit("(none)")).alias("country"),
        F.coalesce(stage_exact(F.col("sale_date"), F.col("launch_date")), F.lit("(none)")).alias("lifecycle_stage"),
        F.month("sale_date").cast("string").alias("sale_month"),
        F.log1p(F.coalesce(F.col("price").cast("double"), F.lit(0.0))).alias("log_price"),
        F.coalesce(F.col("price").isNull().cast("double"), F.lit(1.0)).alias("price_missing"),
        F.log1p(F.greatest(F.coalesce(F.col("quantity").cast("double"), F.lit(1.0)), F.lit(0.0))).alias("log_quantity"),
    )


def propensity_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=list(PROPENSITY_CATEGORICAL),
        outputCols=[f"{c}_ix" for c in PROPENSITY_CATEGORICAL],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in PROPENSITY_CATEGORICAL],
        outputCols=[f"{c}_vec" for c in PROPENSITY_CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in PROPENSITY_CATEGORICAL] + ["log_price", "price_missing", "log_quantity"],
        outputCol="features",
    )
    model = LogisticRegression(maxIter=100, regParam=1e-4, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, model])


@reads_tables
def claim_propensity_model(
    tables: RetailTables,
    *,
    train_from: str = "2019-01-01",
    train_to: str = "2022-12-31",
    score_from: str = "2023-01-01",
    score_to: str = "2023-09-30",
) -> DataFrame:
    """Each later sale's probability of a claim within a year, learnt from earlier sales.

    Features come only from the sale's own row and its store, product and
    category: category, list price, country, exact lifecycle stage, quantity
    and calendar month. Training and scoring are distributed (Spark ML).
    """
    model = propensity_pipeline().fit(propensity_features(tables, train_from, train_to))
    scored = model.transform(propensity_features(tables, score_from, score_to))
    from pyspark.ml.functions import vector_to_array

    return scored.select("sale_id", vector_to_array("probability")[1].alias("claim_probability"))


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def _index_to_month(i) -> F.Column:
    return F.make_date((i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))


@reads_tables
def monthly_claims_forecast(
    tables: RetailTables,
    *,
    horizon: int = 6,
    as_of: datetime.date | str | None = None,
    history_months: int = 12,
) -> DataFrame:
    """Expected claims filed in each of the `horizon` months after the data ends.

    Claims are developed from the month of their sale: the reporting pattern
    f_k is the share of a sales month's distinct sales that file a claim k
    months later, estimated from every sales month whose k-th month is fully
    observed. A future month's expected claims are Σ_k sales(t−k) · f_k, with
    recorded monthly exposure where it exists and the mean of the last
    `history_months` recorded months for months without recorded sales. The
    data ends with the last month of claims filed on or before `as_of`.
    Output: forecast_month, expected_claims and its two parts.
    """
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    claims = tables.claims.where(F.col("claim_date").isNotNull() & (F.col("claim_date") <= day))
    end = claims.agg(F.max(_month_index(F.col("claim_date"))).alias("end"))
    sales = (
        tables.sales.where(F.col("sale_date").isNotNull())
        .select("sale_id", _month_index(F.col("sale_date")).alias("sm"))
        .crossJoin(F.broadcast(end))
        .where(F.col("sm") <= F.col("end"))
        .drop("end")
    )
    exposure = sales.groupBy("sm").agg(F.count_distinct("sale_id").alias("e"))
    filed = claims.select("claim_id", "sale_id", _month_index(F.col("claim_date")).alias("cm")).distinct()
    per_sale_month = sales.distinct()
    developed = (
        filed.join(per_sale_month, "sale_id")
        .select("claim_id", "sm", (F.col("cm") - F.col("sm")).alias("k"))
        .where(F.col("k") >= 0)
        .groupBy("sm", "k")
        .agg(F.count_distinct("claim_id").alias("n"))
    )
    # f_k over sales months whose k-th following month is observed (sm + k <= end).
    observed = exposure.crossJoin(F.broadcast(end)).select("sm", "e", "end")
    lags = developed.select("k").distinct()
    cohorts = observed.crossJoin(F.broadcast(lags)).where(F.col("sm") + F.col("k") <= F.col("end"))
    pattern = (
        cohorts.join(developed, ["sm", "k"], "left")
        .groupBy("k")
        .agg((F.sum(F.coalesce(F.col("n"), F.lit(0))) / F.sum("e")).alias("f"))
    )
    last_sales = exposure.agg(F.max("sm").alias("last_sm"))
    recent = (
        exposure.crossJoin(F.broadcast(last_sales))
        .where(F.col("sm") > F.col("last_sm") - history_months)
        .agg(F.avg("e").alias("run_rate"))
    )
    future = end.select(F.explode(F.sequence(F.col("end") + 1, F.col("end") + horizon)).alias("t"))
    grid = future.crossJoin(F.broadcast(pattern)).withColumn("sm", F.col("t") - F.col("k"))
    contrib = (
        grid.join(exposure, "sm", "left")
        .crossJoin(F.broadcast(recent))
        .crossJoin(F.broadcast(last_sales))
        .select(
            "t",
            F.when(F.col("e").isNotNull(), F.col("e") * F.col("f")).otherwise(F.lit(0.0)).alias("recorded"),
            F.when(F.col("e").isNull() & (F.col("sm") > F.col("last_sm")), F.col("run_rate") * F.col("f"))
            .otherwise(F.lit(0.0))
            .alias("expected"),
        )
    )
    out = contrib.groupBy("t").agg(
        F.sum("recorded").alias("from_recorded_sales"), F.sum("expected").alias("from_future_sales")
    )
    return out.select(
        _index_to_month(F.col("t")).alias("forecast_month"),
        (F.col("from_recorded_sales") + F.col("from_future_sales")).alias("expected_claims"),
        "from_recorded_sales",
        "from_future_sales",
    ).orderBy("forecast_month")


@reads_tables
def monthly_claims_filed(tables: RetailTables) -> DataFrame:
    """Distinct claims filed per calendar month of claim date (the series the forecast extends)."""
    return (
        tables.claims.where(F.col("claim_date").isNotNull())
        .groupBy(F.trunc("claim_date", "month").alias("claim_month"))
        .agg(F.count_distinct("claim_id").alias("claims_filed"))
        .orderBy("claim_month")
    )



@reads_tables
def claim_development_triangle(tables: RetailTables, *, as_of: datetime.date | str | None = None) -> DataFrame:
    """Claim reporting development by month of sale: the triangle the forecast is fitted on.

    A row is a calendar month of sale and a development month k (months from
    the sale month to the claim month), for k from 0 up to the last month with
    a claim filed on or before `as_of` (default: today); sale months after that
    month have nothing observed and are left out. `new_claims` counts distinct
    claims first filed k months after the sale month, `cumulative_claims`
    those filed within k months, `cumulative_claim_rate_pct` their share of the
    month's distinct sales and `development_factor` cumulative_k /
    cumulative_(k-1) (null at k = 0 or while nothing is filed), both rounded
    half away from zero. Claims dated before their sale's month do not count;
    a claim naming sales of several months counts in each.
    """
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    filed = tables.claims.where(F.col("claim_date").isNotNull() & (F.col("claim_date") <= day)).select(
        "claim_id", "sale_id", _month_index(F.col("claim_date")).alias("cm")
    )
    end = filed.agg(F.max("cm").alias("end"))
    sale_months = (
        tables.sales.where(F.col("sale_date").isNotNull() & F.col("sale_id").isNotNull())
        .select("sale_id", _month_index(F.col("sale_date")).alias("sm"))
        .distinct()
    )
    exposure = sale_months.groupBy("sm").agg(F.count(F.lit(1)).alias("sales_exposure"))
    links = filed.where(F.col("sale_id").isNotNull() & F.col("claim_id").isNotNull()).distinct()
    first = (
        links.join(sale_months, "sale_id")
        .where(F.col("cm") >= F.col("sm"))
        .groupBy("sm", "claim_id")
        .agg(F.min(F.col("cm") - F.col("sm")).alias("k"))
    )
    new = first.groupBy("sm", "k").agg(F.count(F.lit(1)).alias("new_claims"))
    # One row per observed (sale month, k): bounded by the calendar, not by the data.
    cells = (
        exposure.crossJoin(F.broadcast(end))
        .where(F.col("sm") <= F.col("end"))
        .select("sm", "sales_exposure", F.explode(F.sequence(F.lit(0), F.col("end") - F.col("sm"))).alias("k"))
    )
    grid = cells.join(new, ["sm", "k"], "left").withColumn(
        "new_claims", F.coalesce(F.col("new_claims"), F.lit(0)).cast("bigint")
    )
    running = Window.partitionBy("sm").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grid = grid.withColumn("cumulative_claims", F.sum("new_claims").over(running))
    previous = F.col("cumulative_claims") - F.col("new_claims")
    return grid.select(
        _index_to_month(F.col("sm")).alias("sale_month"),
        F.col("k").alias("development_month"),
        "sales_exposure",
        "new_claims",
        "cumulative_claims",
        pct(F.col("cumulative_claims"), F.col("sales_exposure")).alias("cumulative_claim_rate_pct"),
        F.when(F.col("k") > 0, rounded_ratio(F.col("cumulative_claims"), previous, 4)).alias("development_factor"),
    ).orderBy("sale_month", "development_month")
