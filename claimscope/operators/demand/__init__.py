"""Forecast of units per store and product category, for planning stock."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators.base import null_safe_join, reads_tables
from claimscope.operators.exposure import sales_with_categories
from claimscope.storage import run_folder, write_table
from claimscope.tables import RetailTables

# Months whose sales set a category's level: few, as launches change it quickly.
LEVEL_MONTHS = 3
# Months whose sales set the stores' shares.
SHARE_MONTHS = 12


@reads_tables
def store_category_demand_forecast(
    tables: RetailTables, *, last_day: datetime.date | str = datetime.date(2023, 12, 31), horizon: int = 6
) -> DataFrame:
    """Expected units per store, category and month for the `horizon` months after that of `last_day`.

    A category's level is its mean monthly units over the last three months, freed
    of the season. It is shared out among the stores, half by each store's
    share of the category over the last year and half by its share of all units,
    which steadies pairs with few sales. Each month then gets its usual season:
    its units relative to its year's monthly mean, averaged over all years.
    Only sales up to `last_day` are used, and each pair with such a sale is forecast.
    """
    end = F.lit(last_day).cast("date")
    # The months up to that of `last_day`, counted back from 0.
    age = (12 * (F.year(end) - F.year("sale_date")) + F.month(end) - F.month("sale_date")).alias("age")
    sold = sales_with_categories(tables).join(tables.dim("stores").select("store_id"), "store_id").where(F.col("sale_date") <= end)
    monthly = sold.groupBy("store_id", "category_name", age, F.trunc("sale_date", "month").alias("sales_month"))
    monthly = write_table(monthly.agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")), run_folder(tables.spark, "monthly-demand"))

    totals = monthly.groupBy("sales_month").agg(F.sum("units").alias("units"))
    yearly = totals.groupBy(F.year("sales_month").alias("year")).agg(F.avg("units").alias("usual")).where("usual > 0")
    season = totals.join(yearly, F.year("sales_month") == F.col("year")).groupBy(F.month("sales_month").alias("month"))
    season = season.agg(F.greatest(F.avg(F.col("units") / F.col("usual")), F.lit(0.0)).alias("season"))

    at = lambda months_back: F.add_months(F.trunc(end, "month"), -months_back)
    recent = tables.spark.range(LEVEL_MONTHS).select(F.month(at(F.col("id").cast("int"))).alias("month"))
    seasons = recent.join(season, "month", "left").agg(F.sum(F.coalesce("season", F.lit(1.0))).alias("seasons"))
    within = lambda months: F.coalesce(F.sum(F.when(F.col("age") < months, F.col("units"))), F.lit(0))
    level = monthly.groupBy("category_name").agg(within(LEVEL_MONTHS).alias("level"), within(SHARE_MONTHS).alias("of_category"))
    stores = monthly.groupBy("store_id").agg(within(SHARE_MONTHS).alias("of_store"))
    everything = monthly.agg(within(SHARE_MONTHS).alias("all")).crossJoin(seasons)
    pairs = monthly.groupBy("store_id", "category_name").agg(within(SHARE_MONTHS).alias("of_pair"))
    pairs = null_safe_join(pairs, level, ["category_name"]).join(stores, "store_id").crossJoin(F.broadcast(everything))
    share = lambda part, whole: F.coalesce(F.col(part) / F.when(F.col(whole) > 0, F.col(whole)), F.lit(0.0))
    usual = F.col("level") / F.greatest("seasons", F.lit(0.01)) * (share("of_pair", "of_category") + share("of_store", "all")) / 2

    ahead = tables.spark.range(1, horizon + 1).select(at(-F.col("id").cast("int")).alias("sales_month"))
    ahead = ahead.join(season, F.month("sales_month") == F.col("month"), "left")
    return (
        pairs.crossJoin(F.broadcast(ahead))
        .select("store_id", "category_name", "sales_month", F.greatest(usual * F.coalesce("season", F.lit(1.0)), F.lit(0.0)).alias("forecast_units"))
        .orderBy("store_id", "category_name", "sales_month")
    )
